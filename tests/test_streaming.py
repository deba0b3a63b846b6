from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from offerlake.operators.adhoc import run_sql
from offerlake.operators.charts import build_market_charts
from offerlake.plans import upkeep
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import OFFER_COLUMNS
from offerlake.sources.filesystem import Location
from offerlake.streaming import jobs
from offerlake.streaming.inputs import stream_table
from tests.made_up import SELECTORS, make_dump, page
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    collect_sorted_column,
    collect_dicts,
    make_feed_rows,
    create_dataframe,
    skills_override,
    make_stored_rows,
    collect_sorted_tuples,
)

FEED_ROWS = make_feed_rows(
    {
        "seen_at": datetime(2023, 1, 2),
        "date_add": "2023-01-02",
        **skills_override("Old", "SQL"),
    },
    {
        "seen_at": datetime(2023, 2, 20),
        "date_add": "2023-01-02",
        **skills_override("Ignored"),
    },
    {"location": None, "date_add": "2023-01-08", **skills_override("SQL")},
    {"title": None},
    {
        "seen_at": datetime(2023, 1, 25),
        "date_add": "2023-01-09",
        **skills_override("New", "SQL"),
    },
    {"location": None, "date_add": "2023-01-08", **skills_override("SQL")},
    {"seen_at": datetime(2020, 1, 1), "date_add": "recently"},
)

# Maps each feed job to the columns to check and their expected values for `FEED_ROWS`.
EXPECTED_RESULTS = {
    jobs.OfferUpserts: (["arrival_id"], [(3,), (5,), (6,)]),
    jobs.LiveTechnologyReport: (
        ["technology", "total_offers"],
        [("New", 1), ("SQL", 3)],
    ),
    jobs.WeeklyPostings: (
        ["week_start", "publications", "sightings"],
        [(date(2023, 1, 2), 2, 4), (date(2023, 1, 9), 1, 1)],
    ),
    jobs.ListingSpells: (
        ["first_seen", "sightings"],
        [(datetime(2020, 1, 1), 1), (datetime(2023, 1, 2), 3)],
    ),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    def write_input_file(rows: list, table: str = "offer_feed") -> None:
        pq.write_table(
            create_arrow_table(table, rows),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )

    return write_input_file


@pytest.fixture
def start(spark, inbox, warehouse):
    """Return a factory that creates a new job instance, simulating an application restart."""

    def create_job(
        job_class: type[jobs.StreamJob], *args, table: str = "offer_feed"
    ) -> jobs.StreamJob:
        stream = stream_table(spark, inbox, table, maxFilesPerTrigger=1)
        return job_class(stream, Warehouse(spark, warehouse.root), *args)

    return create_job


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_result_is_independent_of_micro_batch_order(deliver, start, job):
    assert start(job).run().isEmpty()
    for rows in (FEED_ROWS[4:], FEED_ROWS[3:4], FEED_ROWS[:3]):
        deliver(rows)
    columns, expected = EXPECTED_RESULTS[job]
    assert collect_sorted_tuples(start(job).run(), *columns) == expected
    assert collect_sorted_tuples(start(job).quarantine(), "arrival_id", "reason") == [
        (4, "missing title")
    ]


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_processes_exactly_once_despite_crash_before_any_commit(
    deliver, start, job, monkeypatch
):
    deliver(FEED_ROWS[:3])
    published_rows = collect_sorted_tuples(start(job).run())
    deliver(FEED_ROWS[3:])
    original_create_file = Location.create_file
    commit_permits = []

    def create_file_or_interrupt(folder: Location, *args):
        if not commit_permits:
            raise InterruptedError
        commit_permits.pop()
        original_create_file(folder, *args)

    monkeypatch.setattr(Location, "create_file", create_file_or_interrupt)
    with pytest.raises(InterruptedError):
        start(job).run()
    assert collect_sorted_tuples(start(job).result()) == published_rows

    # Allow exactly one more commit per restart.
    result_df = None
    while result_df is None:
        commit_permits.append(True)
        try:
            result_df = start(job).run()
        except InterruptedError:
            pass
    columns, expected = EXPECTED_RESULTS[job]
    assert collect_sorted_tuples(result_df, *columns) == expected


def test_running_job_publishes_each_micro_batch(deliver, start):
    job, published_ids = start(jobs.OfferUpserts), []
    original_apply = job.apply

    def apply_and_record_result(batch_df, increment):
        original_apply(batch_df, increment)
        published_ids.append(collect_sorted_column(job.result(), "arrival_id"))
        if len(published_ids) == 2:
            raise InterruptedError
        deliver(FEED_ROWS[4:5])

    job.apply = apply_and_record_result
    deliver(FEED_ROWS[:2])
    with pytest.raises(InterruptedError):
        job.run(interval="200 milliseconds")
    assert published_ids == [[1], [5]]


def test_warehouse_matches_batch_load_after_each_micro_batch(
    spark, deliver, start, warehouse
):
    stored_df = create_dataframe(
        spark,
        "stored_offers",
        make_stored_rows({"date_add": "2022-01-01"}, {"title": "Tied"}),
    )
    upkeep.upsert_offers(
        warehouse, create_dataframe(spark, "offer_feed", []), stored_df
    )
    delivered_rows = []
    # Two rows tie on date_add and arrive out of order; another row only ties with a stored offer.
    for rows in (
        [FEED_ROWS[1], FEED_ROWS[2]],
        [
            FEED_ROWS[0],
            *make_feed_rows({"title": "Tied", "arrival_id": 0, **skills_override()}),
        ],
    ):
        deliver(rows)
        delivered_rows += rows
        charts_df = start(jobs.LiveMarketReport).run()
        offers_df = warehouse.offers.read()
        batch_result = upkeep.upsert_offers(
            Warehouse.temporary(spark),
            create_dataframe(spark, "offer_feed", delivered_rows),
            stored_df,
        )
        assert_same_rows(
            offers_df.select(*OFFER_COLUMNS, "origin", "origin_id"),
            collect_dicts(batch_result.offers),
        )
        assert_same_rows(
            charts_df, collect_dicts(build_market_charts(batch_result.offers))
        )
        assert collect_sorted_column(
            run_sql(offers_df, "SELECT offer_id FROM job_offers WHERE location <> ''"),
            "offer_id",
        ) == [1, 2]


def test_merge_does_not_scan_quarantined_rows(deliver, start):
    for rows in (FEED_ROWS + FEED_ROWS[3:5], FEED_ROWS[3:4], FEED_ROWS[:1]):
        deliver(rows)
    job = start(jobs.OfferUpserts)
    input_row_counts = []
    original_apply = job.apply

    def count_and_apply(batch_df, increment):
        files = [file.removeprefix("file://") for file in batch_df.inputFiles()]
        input_row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
        original_apply(batch_df, increment)

    job.apply = count_and_apply
    assert collect_sorted_column(job.run(), "arrival_id") == [3, 5, 6]
    assert input_row_counts == [7, 0, 1]
    assert collect_sorted_tuples(job.quarantine(), "arrival_id", "reason") == [
        (4, "missing title")
    ]


def test_resumes_legacy_journal_with_valid_and_quarantined_rows_in_one_file(
    deliver, start, monkeypatch
):
    deliver(FEED_ROWS[:4])
    original_start = DataStreamWriter.start
    legacy_options = {"partitionBy": "increment"}
    with monkeypatch.context() as patch:
        patch.setattr(
            DataStreamWriter,
            "start",
            lambda *args, **options: original_start(*args, **options | legacy_options),
        )
        assert collect_sorted_column(start(jobs.OfferUpserts).run(), "arrival_id") == [
            1,
            3,
        ]
    deliver(FEED_ROWS[4:])
    job = start(jobs.OfferUpserts)
    assert collect_sorted_column(job.run(), "arrival_id") == [3, 5, 6]
    assert collect_sorted_column(job.quarantine(), "arrival_id") == [4]


def test_applied_micro_batches_are_not_reread(deliver, start):
    deliver(FEED_ROWS[:4])
    job = start(jobs.OfferUpserts)
    job.run()
    (processed_folder,) = job.journal.spent_folders()
    for file in Path(processed_folder).glob("*.parquet"):
        file.write_text("deliberately corrupted")
    deliver(FEED_ROWS[4:])
    assert collect_sorted_column(start(jobs.OfferUpserts).run(), "arrival_id") == [
        3,
        5,
        6,
    ]
    assert collect_sorted_column(job.quarantine(), "arrival_id") == [4]


@pytest.mark.parametrize(
    "job, table",
    [(jobs.WeeklyPostings, "publications"), (jobs.ListingSpells, "listing_spells")],
)
def test_micro_batch_prunes_unaffected_month_partitions(
    deliver, start, warehouse, job, table
):
    deliver(make_feed_rows({"seen_at": datetime(2020, 1, 1), "date_add": "2020-01-01"}))
    start(job).run()
    (old_partition,) = warehouse.table(table).snapshot().folders
    for file in Path(warehouse.root, table, "data", old_partition).glob("*.parquet"):
        file.write_text("deliberately corrupted")
    deliver(FEED_ROWS[:1])
    start(job).run()
    assert (
        len(folders := warehouse.table(table).snapshot().folders) == 2
        and old_partition in folders
    )


def test_dump_loader_reads_each_file_once_and_quarantines_only_bad_records(
    inbox, warehouse
):
    def create_loader() -> jobs.DumpLoader:
        return jobs.DumpFolderLoader(inbox, warehouse, increment_bytes=300)

    (inbox / "may").mkdir()
    (inbox / "may/b.json").write_text(make_dump({"title": None}, {}))
    assert collect_sorted_tuples(create_loader().run(), "file_path", "record_no") == [
        ("may/b.json", 1)
    ]
    (inbox / "may/b.json").write_text(make_dump({"title": "Never read"}))
    (inbox / "may/_a.json").write_text(make_dump({}))
    (inbox / "_old").mkdir()
    (inbox / "_old/.c.json").write_text(make_dump({"title": "Hidden"}))
    (inbox / "cut.json").write_text("[")
    (inbox / "empty.json").touch()
    assert collect_sorted_tuples(create_loader().run(), "file_path", "record_no") == [
        ("_old/.c.json", 0),
        ("may/_a.json", 0),
    ]
    assert collect_sorted_tuples(
        create_loader().quarantine(), "file_path", "reason"
    ) == [
        ("cut.json", "bad_file"),
        ("empty.json", "bad_file"),
        ("may/b.json", "no_title"),
    ]


def test_fetch_loader_deduplicates_redelivered_fetches(deliver, start):
    url = "https://jobs.example.com/a"
    fetched_at = datetime(2023, 1, 1)
    fetches = [
        (1, url, fetched_at, 200, page(location=None)),
        (2, url, fetched_at, 503, page()),
        (3, " " + url, fetched_at, 200, page()),
        (4, url, fetched_at, 200, ""),
        # Deliberately malformed.
        (5, url, fetched_at, 200, "<title>&#" + "1" * 5000),
    ]
    for _ in range(2):
        deliver(fetches, "page_fetches")
    job = start(jobs.FetchLoader, SELECTORS, table="page_fetches")
    assert collect_sorted_column(job.run(), "fetch_id") == [1]
    assert collect_sorted_tuples(job.quarantine(), "fetch_id", "reason") == [
        (2, "failed_fetch"),
        (3, "invalid_url"),
        (4, "missing_field"),
        (5, "missing_field"),
    ]
