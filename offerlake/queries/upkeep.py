"""Queries that store, merge and audit the offers in `stored_offers` and `offer_feed`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, struct

from offerlake.operators import history
from offerlake.operators.merge import null_key_discriminator
from offerlake.operators.offers import parse_offers
from offerlake.operators.quality import profile_columns
from offerlake.plans import ingest, upkeep
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import OFFER_COLUMNS, OFFER_KEY
from offerlake.sources.tables import (
    offer_feed,
    read_offers_for_parsing,
    read_table,
    site_selectors,
    stored_offers,
)

# Cutoff on `seen_at` that splits the feed into the two loads run by `assign_offer_ids`.
SECOND_LOAD_START_DATE = "2023-01-01"


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all stored offers and parse them into typed columns."""
    return parse_offers(read_offers_for_parsing(spark, data_dir))


def write_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all stored offers to a typed table partitioned by month and read them back."""
    return upkeep.write_partitioned_by_month(
        Warehouse.temporary(spark), read_offers_for_parsing(spark, data_dir)
    )


def validate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed and report whether each row was accepted and which required columns it is missing."""
    accepted, rejected = upkeep.validate_offers(
        Warehouse.temporary(spark), offer_feed(spark, data_dir)
    )
    accepted_status = accepted.select(
        "arrival_id", lit(True).alias("accepted"), lit("").alias("missing_columns")
    )
    return accepted_status.union(
        rejected.select("arrival_id", lit(False), "missing_columns")
    )


def upsert_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored offers by offer key and return the result."""
    return _upsert(spark, data_dir, OFFER_KEY)


def upsert_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the stored offers by link, so a renamed offer updates its existing row."""
    return _upsert(spark, data_dir, ["link"])


def refresh_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all dumps, saved pages and linked pages into the stored offers and return the result."""
    load_result = ingest.refresh_all_sources(
        Warehouse.temporary(spark),
        stored=read_offers_for_parsing(spark, data_dir),
        dumps=read_table(spark, data_dir, "dump_files"),
        saved_pages=read_table(spark, data_dir, "saved_pages"),
        links=read_table(spark, data_dir, "link_list"),
        fetches=read_table(spark, data_dir, "page_fetches"),
        selectors=site_selectors(spark, data_dir),
    )
    return load_result.offers.select(
        "origin", load_result.merged.kept_id(), *OFFER_COLUMNS
    )


def remove_older_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat the feed as an unmerged table and deduplicate it, keeping the latest rows for each listing."""
    table = Warehouse.temporary(spark).table("cleaned_offers")
    feed = offer_feed(spark, data_dir).select("arrival_id", *OFFER_COLUMNS)
    return upkeep.remove_older_duplicates(table, "arrival_id", feed).offers


def assign_offer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed in two batches and return each offer's ID after each load. Existing IDs must stay stable."""
    warehouse = Warehouse.temporary(spark, keep_json=True)
    feed = offer_feed(spark, data_dir)
    is_first_load = col("seen_at") < lit(SECOND_LOAD_START_DATE).cast("timestamp_ntz")
    join_key = struct(
        *OFFER_KEY, null_key_discriminator(OFFER_KEY, ["origin_id"])
    ).alias("offer")
    first_offers = upkeep.upsert_offers(warehouse, feed.filter(is_first_load)).offers
    final_offers = upkeep.upsert_offers(warehouse, feed.filter(~is_first_load)).offers
    first_ids = first_offers.select(join_key, col("offer_id").alias("first_id"))
    joined = final_offers.select(join_key, "origin_id", "offer_id").join(
        first_ids, "offer", "left"
    )
    return joined.select(
        col("origin_id").alias("arrival_id"),
        isnotnull("first_id").alias("in_first_run"),
        "first_id",
        col("offer_id").alias("final_id"),
    )


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, ignored and rejected rows in each daily load."""
    return history.upsert_outcomes(
        stored_offers(spark, data_dir), offer_feed(spark, data_dir)
    )


def offer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table, with the validity period of each offer version."""
    return upkeep.write_offer_history(
        Warehouse.temporary(spark), offer_feed(spark, data_dir)
    )


def month_end_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end snapshots of the offers by seniority and work mode."""
    return history.compute_month_end_snapshots(offer_feed(spark, data_dir))


def offer_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed for null, empty, padded and unparseable values, per source and column."""
    return profile_columns(offer_feed(spark, data_dir))


def _upsert(spark: SparkSession, data_dir: str, key: Sequence[str]) -> DataFrame:
    warehouse = Warehouse.temporary(spark, key=key, keep_json=True)
    merge_result = upkeep.upsert_offers(
        warehouse, offer_feed(spark, data_dir), stored_offers(spark, data_dir)
    )
    return merge_result.offers.select(
        "origin", "origin_id", merge_result.kept_id(), *OFFER_COLUMNS
    )
