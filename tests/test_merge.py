import random

import pytest

from offerlake.operators.merge import drop_older_duplicates, get_latest_versions
from offerlake.plans import upkeep
from offerlake.plans.warehouse import Warehouse
from offerlake.sources import offer_table
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    make_feed_rows,
    create_dataframe,
    recorded_stages,
    make_stored_rows,
    collect_sorted_tuples,
)

JAN_1 = {"date_add": "2023-01-01"}
JAN_2 = {"date_add": "2023-01-02"}
MARCH = {"date_add": "2023-03-01"}
UNDATED = {"date_add": "recently"}
NOWHERE = {"location": None}

# Two versions of one offer, then the arrival IDs expected after merge, deduplication and complete-only deduplication.
CASES = [
    (JAN_1, JAN_2, [2], [2], [2]),
    (JAN_2, JAN_1, [1], [1], [1]),
    (JAN_1, {"date_add": "2023-01-01T02:00:00+02:00"}, [1], [1, 2], [1, 2]),
    (UNDATED, JAN_1, [2], [2], [2]),
    (JAN_1, {"date_add": None}, [1], [1], [1]),
    (UNDATED, UNDATED, [1], [1, 2], []),
    (JAN_1 | NOWHERE, JAN_2 | NOWHERE, [1, 2], [2], []),
    (JAN_1 | {"location": ""}, JAN_2 | NOWHERE, [1, 2], [1, 2], [1]),
]


@pytest.mark.parametrize("first, second, merged, cleaned, complete", CASES)
def test_merge_and_deduplication_keep_expected_versions(
    spark, first, second, merged, cleaned, complete
):
    feed_df = create_dataframe(spark, "offer_feed", make_feed_rows(first, second))
    assert collect_sorted_column(get_latest_versions(feed_df), "arrival_id") == merged
    assert (
        collect_sorted_column(
            drop_older_duplicates(feed_df, "arrival_id"), "arrival_id"
        )
        == cleaned
    )
    assert (
        collect_sorted_column(
            drop_older_duplicates(feed_df, "arrival_id", complete_only=True),
            "arrival_id",
        )
        == complete
    )


def test_latest_version_preserves_its_null_values(spark):
    feed_df = create_dataframe(
        spark,
        "offer_feed",
        make_feed_rows(JAN_1 | {"position": "lead"}, JAN_2 | {"salary": None}),
    )
    assert collect_sorted_tuples(
        get_latest_versions(feed_df), "position", "salary"
    ) == [(None, None)]


def generate_random_feed(rng: random.Random, num_rows: int) -> list[dict]:
    choices = {
        "title": [None, *"abcdefghij"],
        "location": [None, "", "łódź", "łódź"],
        "date_add": [None, "", *[f"2023-0{month}-01" for month in range(1, 7)]],
        "link": [None, *"xyz"],
        "experience": ["mid", "senior"],
    }
    return make_feed_rows(
        *[
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in range(num_rows)
        ]
    )


def test_upsert_keeps_smallest_stored_id_and_never_reuses_deleted_ids(spark, warehouse):
    stored_df = create_dataframe(
        spark,
        "stored_offers",
        make_stored_rows(JAN_1 | {"offer_id": 5}, JAN_2 | {"offer_id": 9}),
    )
    merge_result = upkeep.upsert_offers(
        warehouse,
        create_dataframe(spark, "offer_feed", make_feed_rows(JAN_2)),
        stored_df,
    )
    assert collect_sorted_tuples(
        merge_result.offers.select(
            "offer_id", merge_result.kept_id(), "origin", "origin_id"
        )
    ) == [(5, 5, "stored", 9)]

    merge_result = upkeep.upsert_offers(
        warehouse,
        create_dataframe(spark, "offer_feed", make_feed_rows(MARCH, {"title": "New"})),
    )
    updated, inserted = collect_sorted_tuples(
        merge_result.offers.select("offer_id", merge_result.kept_id(), "year_month")
    )
    assert updated == (5, 5, "2023-03")
    assert inserted[0] > 9 and inserted[1] is None


def test_insert_scans_stored_offers_only_once(spark, warehouse):
    rows = make_stored_rows(
        *[{"title": f"Role {number}"} for number in range(199)], UNDATED | NOWHERE
    )
    upkeep.upsert_offers(
        warehouse,
        create_dataframe(spark, "offer_feed", []),
        create_dataframe(spark, "stored_offers", rows),
    )
    upkeep.upsert_offers(
        warehouse,
        create_dataframe(spark, "offer_feed", make_feed_rows(UNDATED | NOWHERE)),
    )
    existing_ids = collect_sorted_column(warehouse.offers.read(), "offer_id")
    with recorded_stages(spark) as stages:
        merge_result = upkeep.upsert_offers(
            warehouse,
            create_dataframe(spark, "offer_feed", make_feed_rows({"title": "New"})),
        )
    assert (
        len(existing_ids)
        <= sum(stage.inputRecords() for stage in stages)
        < 2 * len(existing_ids)
    )
    assert (
        merge_result.last_old_id == existing_ids[-1]
        and collect_sorted_column(merge_result.offers, "offer_id")[:-1] == existing_ids
    )


def test_upsert_rewrites_only_partitions_with_replaced_offers(spark, warehouse):
    first_batch = make_feed_rows(
        JAN_1, MARCH | {"title": "Other"}, UNDATED | {"title": "Undated"}
    )
    upkeep.upsert_offers(warehouse, create_dataframe(spark, "offer_feed", first_batch))
    folders_before = set(warehouse.offers.versions.snapshot().folders)
    second_batch = make_feed_rows(
        {"date_add": "2023-02-01"},
        MARCH | {"title": "Undated"},
        MARCH | {"title": "Other"},
    )
    offers_df = upkeep.upsert_offers(
        warehouse, create_dataframe(spark, "offer_feed", second_batch)
    ).offers
    assert [
        folder[-7:]
        for folder in folders_before & set(warehouse.offers.versions.snapshot().folders)
    ] == ["2023-03"]
    assert collect_sorted_column(offers_df, "year_month") == [
        "2023-02",
        "2023-03",
        "2023-03",
    ]

    warehouse.offers.compact()
    assert collect_sorted_tuples(warehouse.offers.read()) == collect_sorted_tuples(
        offers_df
    )
    assert (len(offers_df.inputFiles()), len(warehouse.offers.read().inputFiles())) == (
        3,
        2,
    )


def test_upsert_compacts_partition_at_folder_limit(spark, warehouse, monkeypatch):
    monkeypatch.setattr(offer_table, "_FOLDERS_PER_MONTH", 2)
    for title in "abc":
        upkeep.upsert_offers(
            warehouse,
            create_dataframe(spark, "offer_feed", make_feed_rows({"title": title})),
        )
    assert len(warehouse.offers.versions.snapshot().folders) == 1
    assert collect_sorted_column(warehouse.offers.read(), "title") == ["a", "b", "c"]


def test_upsert_rejects_mismatched_merge_key(spark, warehouse):
    feed_df = create_dataframe(spark, "offer_feed", make_feed_rows({}))
    upkeep.upsert_offers(warehouse, feed_df)
    with pytest.raises(ValueError, match="link"):
        upkeep.upsert_offers(Warehouse(spark, warehouse.root, key=["link"]), feed_df)


def test_upsert_is_idempotent(spark, warehouse):
    feed_df = create_dataframe(
        spark,
        "offer_feed",
        make_feed_rows({}, NOWHERE, NOWHERE, {"source": None, "title": None}),
    )
    stored_df = create_dataframe(
        spark, "stored_offers", make_stored_rows(NOWHERE, JAN_2)
    )
    first_run_rows = collect_sorted_tuples(
        upkeep.upsert_offers(warehouse, feed_df, stored_df).offers
    )
    assert len(first_run_rows) == 4
    assert (
        collect_sorted_tuples(
            upkeep.upsert_offers(warehouse, feed_df, stored_df).offers
        )
        == first_run_rows
    )
    assert collect_sorted_tuples(
        warehouse.table("rejected_rows").read(), "arrival_id", "missing_columns"
    ) == [(4, "title,source")]


def test_validation_routes_rows_unchanged_to_accepted_or_rejected(spark, warehouse):
    rows = make_feed_rows(
        {"title": "", "location": None, "salary": "{"}, {"experience": None}
    )
    accepted_df, rejected_df = upkeep.validate_offers(
        warehouse, create_dataframe(spark, "offer_feed", rows)
    )
    assert_same_rows(accepted_df, rows[:1])
    assert_same_rows(rejected_df, [rows[1] | {"missing_columns": "experience"}])


def test_table_deduplication_is_idempotent(spark, warehouse):
    table = warehouse.table("legacy")
    table.replace(
        create_dataframe(
            spark, "stored_offers", make_stored_rows(JAN_1, MARCH, JAN_2, MARCH)
        )
    )
    assert upkeep.remove_older_duplicates(table, "offer_id").rows_deleted == 2
    assert upkeep.remove_older_duplicates(table, "offer_id").rows_deleted == 0
    assert collect_sorted_column(table.read(), "offer_id") == [2, 4]


def test_write_partitioned_by_month_is_idempotent(spark, warehouse):
    stored_df = create_dataframe(
        spark, "stored_offers", make_stored_rows(JAN_1, JAN_1, UNDATED)
    )
    upkeep.write_partitioned_by_month(warehouse, stored_df)
    offers_df = upkeep.write_partitioned_by_month(warehouse, stored_df)
    assert collect_sorted_tuples(offers_df, "offer_id", "year_month") == [
        (1, "2023-01"),
        (2, "2023-01"),
        (3, None),
    ]
    assert len({file.split("/")[-2] for file in offers_df.inputFiles()}) == 2
