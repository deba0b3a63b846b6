"""Data quality checks: feed profiling and reconciliation of stored offers with saved pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, isnull, struct, when

from offerlake.functions.json_values import object_schema, parse
from offerlake.functions.text import trim
from offerlake.functions.times import parse_time
from offerlake.operators.merge import is_newer, get_latest_versions
from offerlake.operators.offers import parse_offers
from offerlake.operators.pages import DETAIL_LABELS
from offerlake.operators.skew import lookup
from offerlake.schema import OFFER_COLUMNS, OFFER_KEY
from offerlake.session import materialize


def profile_columns(offers: DataFrame) -> DataFrame:
    """Count null, empty, whitespace-padded, unparseable and distinct values in raw offers, per source and column.

    Rows are grouped by value first, so each distinct value is checked once.
    """
    column = col("column_name")
    value = col("value")
    is_invalid_timestamp = (column == "date_add") & parse_time(value).isNull()
    is_invalid_object = (
        column.isin("salary", "tech_stack")
        & parse(value, object_schema("any")).isNull()
    )
    conditions = {
        "null_rows": value.isNull(),
        "empty_rows": value == "",
        "padded_rows": trim(value) != value,
        "unreadable_rows": (value != "") & (is_invalid_timestamp | is_invalid_object),
    }
    profiled_columns = [name for name in OFFER_COLUMNS if name != "source"]
    return (
        offers.unpivot("source", profiled_columns, "column_name", "value")
        .groupBy("source", "column_name", "value")
        .agg(count("*").alias("total_rows"))
        .withColumns(
            {
                name: when(condition, col("total_rows")).otherwise(0)
                for name, condition in conditions.items()
            }
        )
        .groupBy("source", "column_name")
        .agg(
            *[F.sum(name).alias(name) for name in ("total_rows", *conditions)],
            count(value).alias("distinct_values"),
        )
    )


def reconcile_offers(page_offers: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Compare each valid page with the latest stored offer for its key, reporting which is newer and what differs."""
    compared_columns = ["date_add", *DETAIL_LABELS, "tech_stack"]
    version = struct(
        "date_add",
        struct(*DETAIL_LABELS).alias("details"),
        coalesce("tech_stack", array()).alias("skills"),
    )
    pages = materialize(
        page_offers.filter(col("status") == "ok").select(
            "file_name", *OFFER_KEY, version.alias("page")
        )
    )
    latest_offers = get_latest_versions(
        stored_offers.select("offer_id", *OFFER_KEY, *compared_columns), ["offer_id"]
    )
    matched_offers = latest_offers.join(
        pages.select(*OFFER_KEY).distinct(), list(OFFER_KEY), "left_semi"
    )
    stored_versions = parse_offers(matched_offers).select(
        "offer_id", *OFFER_KEY, version.alias("store")
    )

    page_date = col("page.date_add")
    store_date = col("store.date_add")
    verdict = (
        when(isnull("offer_id"), "not_stored")
        .when(page_date.eqNullSafe(store_date), "same_date")
        .when(is_newer(page_date, store_date), "page_newer")
        .otherwise("store_newer")
    )
    return lookup(pages, stored_versions, OFFER_KEY, "left").select(
        "file_name",
        "offer_id",
        verdict.alias("verdict"),
        (col("page.details") != col("store.details")).alias("details_differ"),
        (col("page.skills") != col("store.skills")).alias("skills_differ"),
    )
