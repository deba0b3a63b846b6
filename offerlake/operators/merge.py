"""Deduplication of offers to their latest versions."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    min_by,
    split,
    struct,
    when,
    xxhash64,
)

from offerlake.functions.times import interval_since_year_zero
from offerlake.operators.offers import parse_offers
from offerlake.operators.skew import lookup, apply_sliced_window, group_aggregate
from offerlake.schema import OFFER_KEY

# Rows that match on these columns are duplicates of the same listing on the same portal.
LISTING_COLUMNS = (
    "title",
    "company",
    "category",
    "location",
    "source",
    "link",
    "operating_mode",
)

# Optional columns that can be backfilled from an extracted page.
BACKFILL_COLUMNS = ("position", "salary", "tech_stack", "link")


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [isnull(name) for name in columns])


def null_key_discriminator(
    key: Sequence[str], id_columns: Sequence[Column | str]
) -> Column:
    """Return a grouping value that prevents rows with a null key column from merging, or null for complete keys."""
    return when(any_null(key), struct(*id_columns))


def is_newer(incoming_ts: Column, existing_ts: Column) -> Column:
    """Check that the incoming timestamp is non-null and the existing one is null or strictly earlier."""
    return coalesce(incoming_ts > existing_ts, incoming_ts.isNotNull())


def version_sort_key(arrival_order: Sequence[Column | str]) -> Column:
    """Build a sort key that puts the latest version first: `date_add` descending, nulls last, then arrival order."""
    age = -interval_since_year_zero(col("date_add"))
    return struct(isnull("date_add").alias("undated"), age.alias("age"), *arrival_order)


def get_latest_versions(
    versions: DataFrame,
    arrival_order: Sequence[Column | str] = ("arrival_id",),
    key: Sequence[str] = OFFER_KEY,
    id_columns: Sequence[Column | str] | None = None,
    keep_smallest: Collection[str] = (),
) -> DataFrame:
    """Deduplicate by key, keeping the entire row with the latest `date_add`, including its nulls.

    Equivalent to upserting rows one at a time, where only a strictly newer version replaces an existing
    offer. The operation is associative, so the result is independent of how the input is batched, and hot
    keys are partially aggregated within each partition before the shuffle.

    :param arrival_order: columns that order rows by arrival; ties on `date_add` go to the earliest arrival.
    :param id_columns: columns that distinguish rows with a null key column; defaults to `arrival_order`.
    :param keep_smallest: columns that take the minimum across all versions instead of the latest version's value.
    """
    value_columns = [
        name for name in versions.columns if name not in (*key, *keep_smallest)
    ]
    discriminator = null_key_discriminator(key, id_columns or arrival_order)
    # Spark uses sort-based aggregation for structs. Leading with a hash avoids most string comparisons.
    groups = parse_offers(versions, "date_add").groupBy(
        xxhash64(*key, discriminator).alias("_hash"),
        *key,
        discriminator.alias("_unmerged"),
    )
    latest_versions = groups.agg(
        min_by(struct(*value_columns), version_sort_key(arrival_order)).alias(
            "_winner"
        ),
        *[F.min(name).alias(name) for name in keep_smallest],
    )
    return latest_versions.select(
        *[
            f"_winner.{name}" if name in value_columns else name
            for name in versions.columns
        ]
    )


def drop_older_duplicates(
    offers: DataFrame, id_column: str, complete_only: bool = False
) -> DataFrame:
    """Keep all rows with the latest `date_add` per listing, or every row of a listing that has no dates.

    `LISTING_COLUMNS` are compared with null-safe equality. The added `is_complete` flags rows with no nulls in
    those columns or `date_add`, and `complete_only` drops the rest. `id_column` can be any unique column.
    """
    max_date = group_aggregate(F.max, col("date_add"))
    latest_offers = (
        apply_sliced_window(
            parse_offers(offers, "date_add"),
            LISTING_COLUMNS,
            id_column,
            latest=max_date,
        )
        .filter(col("date_add").eqNullSafe(col("latest")))
        .select(
            *offers.columns,
            (~any_null([*LISTING_COLUMNS, "date_add"])).alias("is_complete"),
        )
    )
    return latest_offers.filter("is_complete") if complete_only else latest_offers


def backfill_nulls(offers: DataFrame, pages: DataFrame) -> DataFrame:
    """Return parsed offers with nulls in `BACKFILL_COLUMNS` filled from the extracted page for the same version.

    Pages with status `ok` are joined on the offer key and `date_add`; if several match, the first by `file_name`
    is used. `filled_columns` lists the columns filled in this or earlier runs, so the backfill is idempotent.
    """
    join_keys = [*OFFER_KEY, "date_add"]
    first_page = min_by(struct("file_name", *BACKFILL_COLUMNS), "file_name").alias(
        "page"
    )
    page_lookup = (
        pages.filter(col("status") == "ok")
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(first_page)
    )
    previously_filled = split(
        col("filled_columns") if "filled_columns" in offers.columns else lit(""), ","
    )
    filled_columns = [
        when(
            (isnull(name) & isnotnull(f"page.{name}"))
            | array_contains(previously_filled, name),
            name,
        )
        for name in BACKFILL_COLUMNS
    ]
    backfilled_values = {
        name: coalesce(name, f"page.{name}") for name in BACKFILL_COLUMNS
    }
    audit_columns = {
        "file_name": col("page.file_name"),
        "filled_columns": concat_ws(",", *filled_columns),
    }
    joined = lookup(parse_offers(offers), page_lookup, join_keys, "left").select(
        *offers.columns, "page"
    )
    return joined.withColumns(backfilled_values | audit_columns).drop("page")
