"""Jobs that compute reports and publish them to the warehouse."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, isnotnull, xxhash64

from offerlake.operators.charts import (
    build_charts_per_saved_filter,
    build_market_charts,
)
from offerlake.operators.demand import facet_values
from offerlake.operators.dumps import Portal
from offerlake.operators.filters import OfferFilter, validate_saved_filters
from offerlake.operators.merge import get_latest_versions
from offerlake.operators.offers import filter_valid_offers
from offerlake.operators.salaries import compute_average_salary
from offerlake.operators.sketches import roll_up_sketches, build_monthly_sketches
from offerlake.plans.ingest import ingest_dumps
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import OFFER_KEY
from offerlake.session import run_in_parallel, scratch_scope
from offerlake.sources.files import PathOrTable, read_dump_files


class MarketReport(NamedTuple):
    charts: DataFrame
    facets: DataFrame


class SavedFilterReports(NamedTuple):
    charts: DataFrame
    rejected_filters: DataFrame


@scratch_scope()
def market_report(
    warehouse: Warehouse, offers: DataFrame, selection: OfferFilter = OfferFilter()
) -> MarketReport:
    """Publish the six charts for the selected offers, partitioned by report, and the facet values of all offers."""
    steps = [
        lambda: warehouse.table("charts", partition_by="report").replace(
            build_market_charts(selection.apply(offers))
        ),
        lambda: warehouse.table("facets").replace(facet_values(offers)),
    ]
    return MarketReport(*run_in_parallel(warehouse.spark, steps))


@scratch_scope()
def saved_filter_reports(
    warehouse: Warehouse, offers: DataFrame, filters: DataFrame
) -> SavedFilterReports:
    """Publish the six charts for each valid saved filter, and the invalid filters with their rejection reasons."""
    invalid_filters = validate_saved_filters(filters).filter(isnotnull("reason"))
    steps = [
        lambda: warehouse.table("saved_filter_charts").replace(
            build_charts_per_saved_filter(offers, filters)
        ),
        lambda: warehouse.table("rejected_filters").replace(invalid_filters),
    ]
    return SavedFilterReports(*run_in_parallel(warehouse.spark, steps))


def dumps_to_market_report(
    warehouse: Warehouse,
    dumps: PathOrTable,
    selection: OfferFilter = OfferFilter(),
    portal: Portal = Portal(),
    load_id: str | None = None,
) -> MarketReport:
    """Ingest dumps and publish the market report from the resulting table. A rerun skips a completed load.

    If `load_id` is omitted, the load is identified by a checksum of the files, which requires an extra scan.
    """
    files = read_dump_files(warehouse.spark, dumps)
    load_result = ingest_dumps(
        warehouse, files, portal, load_id=load_id or _compute_checksum(files)
    )
    return market_report(warehouse, load_result.offers, selection)


def compute_latest_offer_salaries(
    feed: DataFrame, selection: OfferFilter = OfferFilter()
) -> DataFrame:
    """Compute average salaries over the latest version of each offer. `selection` is applied after deduplication."""
    required_columns = {
        *OFFER_KEY,
        "arrival_id",
        "date_add",
        "salary",
        "experience",
        *selection.facets,
    }
    versions = filter_valid_offers(feed).select(
        [name for name in feed.columns if name in required_columns]
    )
    return compute_average_salary(selection.apply(get_latest_versions(versions)))


def estimate_distinct_offers(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Write sketches per month and category, then roll them up into approximate distinct counts."""
    return roll_up_sketches(
        warehouse.table("sighting_summaries").replace(build_monthly_sketches(feed))
    )


def _compute_checksum(files: DataFrame) -> str:
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("file_path", "content"))
    ).first()
    return f"dumps:{count}:{digest}"
