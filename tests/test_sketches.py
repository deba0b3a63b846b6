from collections import Counter

from offerlake.operators import sketches
from offerlake.sources.tables import stored_offers
from tests.support import (
    make_feed_rows,
    parametrize_queries,
    create_dataframe,
    salary_override,
    read_rows,
    skills_override,
    make_stored_rows,
    collect_sorted_tuples,
)


def test_empty_and_null_values_are_counted(spark):
    feed_df = create_dataframe(
        spark,
        "offer_feed",
        make_feed_rows(
            {"location": None}, {"location": None}, {"location": "", "company": ""}
        ),
    )
    assert collect_sorted_tuples(
        sketches.roll_up_sketches(sketches.build_monthly_sketches(feed_df))
    )[0] == (None, None, 3, 2, 2)


def test_salary_bands_require_minimum_sample_size(spark):
    valid_overrides = [
        salary_override(b2b=(value, value, "pln"))
        | skills_override("Go", f"rare {value}")
        for value in range(1, 11)
    ]
    invalid_overrides = [
        salary_override(b2b=(99, None, "pln")) | skills_override("Go"),
        salary_override(b2b=(99, 99, "pln")) | {"tech_stack": "{"},
        {"salary": None},
    ]
    offers_df = create_dataframe(
        spark, "stored_offers", make_stored_rows(*valid_overrides, *invalid_overrides)
    )
    assert collect_sorted_tuples(sketches.estimate_salary_bands(offers_df)) == [
        ("Go", "b2b", "PLN", 10, 1, 5, 9)
    ]


def assert_heavy_hitters(estimates: dict, exact_counts: Counter) -> None:
    total_rows = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= 0.003 * total_rows
    } <= set(estimates)
    assert all(
        exact_counts[title] >= 0.002 * total_rows
        and abs(exact_counts[title] - estimates[title]) <= 0.001 * total_rows
        for title in estimates
    )


@parametrize_queries("approx_top_titles")
def test_approx_top_titles_finds_heavy_hitters(result, data_dir):
    titles = [
        row["title"].strip().lower()
        for row in read_rows(data_dir, "offer_feed")
        if row["title"] is not None
    ]
    assert_heavy_hitters(dict(result.collect()), Counter(titles))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    titles = [f"rare {i}" for i in range(150_000)] + [
        f"common {n}" for n in range(40) for _ in range(20 * n)
    ]
    feed_df = create_dataframe(
        spark, "title string", [(title,) for title in [*titles, *[" \xa0"] * 900, None]]
    ).repartition(8)
    assert_heavy_hitters(
        dict(sketches.find_frequent_titles(feed_df).collect()),
        Counter([*titles, *[""] * 900]),
    )
