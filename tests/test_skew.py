import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, zeroifnull

from offerlake.operators import skew
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_dataframe,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where about half the rows share a hot key and a quarter have a null key."""
    rng = random.Random(4)
    records = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(200)}"]),
            sort_key,
            rng.choice([None, rng.randrange(1000)]),
        )
        for sort_key in rng.sample(range(100_000), 2000)
    ]
    return create_dataframe(
        spark, "key string, turn bigint, value bigint", records
    ).repartition(4)


def windowed(df):
    order_col = col("turn")
    value_col = col("value")
    return skew.apply_sliced_window(
        df,
        ["key"],
        "turn",
        total=skew.sum_preceding(value_col),
        record=skew.max_preceding(value_col),
        last=skew.previous(order_col),
        next=skew.lead_value(order_col),
        lowest=skew.group_aggregate(F.min, value_col),
    )


def max_partition_fraction(df) -> float:
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_sizes = df.rdd.glom().map(len).collect()
    finally:
        df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("large", [False, True])
def test_sliced_window_matches_standard_window(request, rows, large):
    if large:
        request.getfixturevalue("as_if_large")
    ordered_window = Window.partitionBy("key").orderBy("turn")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_columns = {
        "total": zeroifnull(F.sum("value").over(preceding_window)),
        "record": F.max("value").over(preceding_window),
        "last": lag("turn").over(ordered_window),
        "next": lead("turn").over(ordered_window),
        "lowest": F.min("value").over(Window.partitionBy("key")),
    }
    assert_same_rows(windowed(rows), collect_dicts(rows.withColumns(expected_columns)))


def test_sliced_window_spreads_hot_key_across_partitions(rows, as_if_large):
    assert max_partition_fraction(windowed(rows.filter("key = 'hot'"))) < 0.35


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(spark, rows, as_if_large, how):
    lookup_df = create_dataframe(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("unused", 5)],
    )
    assert_same_rows(
        skew.lookup(rows, lookup_df, ["key"], how),
        collect_dicts(rows.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, rows, as_if_large):
    lookup_df = create_dataframe(spark, "key string, label int", [("hot", 1)])
    assert max_partition_fraction(skew.lookup(rows, lookup_df, ["key"])) < 0.35


def test_salted_join_detects_hot_keys_in_one_pass(spark, rows, as_if_large):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    skew.lookup(
        rows.mapInArrow(count_rows, rows.schema),
        create_dataframe(spark, "key string", [("hot",)]),
        ["key"],
    )
    assert rows_scanned.value == rows.count()


def test_top_n_breaks_ties_by_sort_order(spark):
    scores_df = create_dataframe(
        spark,
        "team string, name string, score int",
        [("a", "x", 1), ("a", "y", 2), ("a", "z", 2), ("b", "w", 0)],
    )
    order_by = [desc("score"), "name"]
    assert collect_sorted_tuples(
        skew.get_top_n(scores_df, 1, order_by), "name", "place"
    ) == [("y", 1)]
    assert collect_sorted_tuples(
        skew.get_top_n(scores_df, 2, order_by, ["team"]), "name", "place"
    ) == [("w", 1), ("y", 1), ("z", 2)]
