"""Jobs that maintain offer tables from the feed of offer versions."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from offerlake.functions.times import year_month
from offerlake.operators import history
from offerlake.operators.merge import drop_older_duplicates
from offerlake.operators.offers import filter_valid_offers, rejected, parse_offers
from offerlake.plans.warehouse import Warehouse
from offerlake.session import run_in_parallel, scratch_scope
from offerlake.sources.offer_table import MergeResult, with_provenance
from offerlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


class CleanupResult(NamedTuple):
    offers: DataFrame
    rows_deleted: int


def write_partitioned_by_month(
    warehouse: Warehouse, offers: DataFrame, table_name: str = "offers_by_month"
) -> DataFrame:
    """Overwrite the table with all parsed offers, partitioned by month. Offers are not deduplicated."""
    parsed_offers = parse_offers(offers).withColumn(
        "year_month", year_month("date_add")
    )
    return warehouse.table(table_name, partition_by="year_month").replace(parsed_offers)


def quarantine_rejected_rows(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Append rows missing a required value to `rejected_rows` as is, skipping duplicates. Return the full table."""
    table = warehouse.table("rejected_rows")
    table.append_new(rejected(feed), feed.columns)
    return table.read()


def validate_offers(warehouse: Warehouse, feed: DataFrame) -> ValidationResult:
    """Overwrite `accepted_rows` with the valid feed rows and append the invalid ones to `rejected_rows`."""
    steps = [
        lambda: warehouse.table("accepted_rows").replace(filter_valid_offers(feed)),
        lambda: quarantine_rejected_rows(warehouse, feed),
    ]
    return ValidationResult(*run_in_parallel(warehouse.spark, steps))


def upsert_offers(
    warehouse: Warehouse, feed: DataFrame, stored: DataFrame | None = None
) -> MergeResult:
    """Upsert a feed into the warehouse's offer table on that table's key, and quarantine rejected rows.

    `stored` is an existing external offer table in the same format as the feed. Its rows are treated as
    arriving before the feed, and their offer IDs are preserved if the warehouse is empty.
    """
    incoming = with_provenance(filter_valid_offers(feed), "feed", number="arrival_id")
    if stored is not None:
        incoming = incoming.unionByName(
            with_provenance(stored, "stored", number="offer_id"),
            allowMissingColumns=True,
        )
    steps = [
        lambda: warehouse.offers.merge(incoming),
        lambda: quarantine_rejected_rows(warehouse, feed),
    ]
    merge_result, _ = run_in_parallel(warehouse.spark, steps)
    return merge_result


@scratch_scope()
def remove_older_duplicates(
    table: VersionedTable,
    row_id: str,
    offers: DataFrame | None = None,
    complete_only: bool = False,
) -> CleanupResult:
    """Overwrite `table` with the latest rows per listing, read from `offers` if given or else from the table."""
    offers = table.read() if offers is None else offers
    deduplicated = table.replace(
        drop_older_duplicates(offers.drop("is_complete"), row_id, complete_only)
    )
    result = CleanupResult(deduplicated, offers.count() - deduplicated.count())
    logger.info("Deleted %d older duplicates", result.rows_deleted)
    return result


@scratch_scope()
def write_offer_history(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Rebuild the `offer_history` table from the full feed."""
    return warehouse.table("offer_history").replace(history.offer_history(feed))
