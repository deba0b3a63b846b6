"""Queries that run the streaming jobs by replaying a full input table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.plans.ingest import load_candidates
from offerlake.plans.warehouse import Warehouse
from offerlake.sources.tables import read_offers_for_parsing, site_selectors
from offerlake.streaming import jobs
from offerlake.streaming.inputs import replay_table


def upsert_offers_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed and return the latest version of each offer."""
    warehouse = Warehouse.temporary(spark, keep_json=True)
    return jobs.OfferUpserts(
        replay_table(spark, data_dir, "offer_feed"), warehouse
    ).run()


def feed_to_market_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into a warehouse seeded with the stored offers and return the six charts."""
    warehouse = Warehouse.temporary(spark)
    load_candidates(warehouse, [], stored=read_offers_for_parsing(spark, data_dir))
    return jobs.LiveMarketReport(
        replay_table(spark, data_dir, "offer_feed"), warehouse
    ).run()


def ingest_dumps_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each offer in the dumps. An invalid record does not affect other records."""
    return _run_replay_job(spark, data_dir, "dump_files", jobs.DumpLoader)


def ingest_fetches_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each offer in the crawler's fetch log."""
    return _run_replay_job(
        spark,
        data_dir,
        "page_fetches",
        jobs.FetchLoader,
        site_selectors(spark, data_dir),
    )


def live_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's current offers per technology and skill level."""
    return _run_replay_job(spark, data_dir, "offer_feed", jobs.LiveTechnologyReport)


def weekly_postings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offer publications and observations per week and category."""
    return _run_replay_job(spark, data_dir, "offer_feed", jobs.WeeklyPostings)


def listing_spells_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each offer in the feed was listed."""
    return _run_replay_job(spark, data_dir, "offer_feed", jobs.ListingSpells)


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job: type[jobs.StreamJob],
    *arguments
) -> DataFrame:
    return job(
        replay_table(spark, data_dir, table), Warehouse.temporary(spark), *arguments
    ).run()
