"""Filters that select the offers used by the reports."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    element_at,
    explode,
    greatest,
    isnull,
    lit,
    size,
    struct,
    to_date,
    transform,
    unix_date,
    when,
    xxhash64,
)

from offerlake.functions.arrays import count_up_to
from offerlake.functions.times import parse_day
from offerlake.operators.offers import parse_offers, with_parsed_timestamp
from offerlake.operators.skew import lookup
from offerlake.schema import FACETS

# Maximum number of distinct saved-filter date bounds and facet values to collect and inline in a query plan.
_MAX_NAMED_VALUES = 5_000


@dataclass(frozen=True)
class OfferFilter:
    """Filter criteria for offers. None, an empty string or an empty list means no restriction.

    Date bounds are dates or `YYYY-MM-DD` strings and include the whole UTC day; any bound excludes undated offers.
    Facet values must match exactly, and nulls never match. An invalid date raises `ValueError`.
    """

    date_from: date | str | None = None
    date_to: date | str | None = None
    categories: Sequence[str] | None = None
    locations: Sequence[str] | None = None
    positions: Sequence[str] | None = None
    experiences: Sequence[str] | None = None
    operating_modes: Sequence[str] | None = None

    def __post_init__(self):
        for bound in (self.date_from, self.date_to):
            _parse_date_bound(bound)
        for name in FACETS.values():
            if getattr(self, name) and isinstance(getattr(self, name), str):
                raise TypeError(f"{name} must be a list of values, not a single text")

    @property
    def facets(self) -> dict[str, list[str]]:
        """Mapping of each filtered column to its allowed values."""
        return {
            column: list(getattr(self, name))
            for column, name in FACETS.items()
            if getattr(self, name)
        }

    def apply(self, offers: DataFrame) -> DataFrame:
        """Return matching offers with `date_add` as a timestamp, pruning `year_month` partitions if present."""
        conditions = [
            col(column).isin(values) for column, values in self.facets.items()
        ]
        is_partitioned = "year_month" in offers.columns
        if start_date := _parse_date_bound(self.date_from):
            conditions.append(
                to_date("date_add") >= lit(start_date.isoformat()).cast("date")
            )
            if is_partitioned:
                conditions.append(col("year_month") >= start_date.isoformat()[:7])
        if end_date := _parse_date_bound(self.date_to):
            conditions.append(
                to_date("date_add") <= lit(end_date.isoformat()).cast("date")
            )
            if is_partitioned:
                conditions.append(col("year_month") <= end_date.isoformat()[:7])
        parsed_offers = (
            with_parsed_timestamp(offers)
            if start_date or end_date
            else parse_offers(offers, "date_add")
        )
        return parsed_offers.filter(reduce(and_, conditions, lit(True)))

    def preview(self, offers: DataFrame, limit: int = 20) -> DataFrame:
        """Return the first `limit` matching offers, ordered by `offer_id`."""
        return self.apply(offers).orderBy("offer_id").limit(limit)


def _parse_date_bound(bound: date | str | None) -> date | None:
    if not bound:
        return None
    if not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", str(bound)):
        raise ValueError(f"A date bound must be written YYYY-MM-DD, not {bound!r}")
    return date.fromisoformat(str(bound))


def validate_saved_filters(filters: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each saved filter: `bad_date_from`, `bad_date_to`, or null if it is valid."""
    reasons = [
        when((col(bound) != "") & parse_day(col(bound)).isNull(), f"bad_{bound}")
        for bound in ("date_from", "date_to")
    ]
    return filters.withColumn("reason", coalesce(*reasons))


def build_segment_key(filters: DataFrame) -> Column:
    """Build a low-cardinality date and facet key that matches the same saved filters as the parsed offer itself.

    Facet values that no filter references become null, and dates between adjacent bounds share one representative.
    Falls back to the original date and facet values if the filters reference too many values to collect.
    """
    day = to_date("date_add")
    values = _collect_filter_values(filters)
    if values is None:
        return struct(day.alias("date_add"), *FACETS)
    facets = [
        when(xxhash64(column).isin(values[column]), col(column)).alias(column)
        for column in FACETS
    ]
    return struct(
        _get_period_start_day(day, values["date_add"]).alias("date_add"), *facets
    )


def match_saved_filters(offers: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per offer and valid saved filter it matches, with `filter_id` and the offer's columns.

    `filters` has an id and the fields of `OfferFilter`. The join key is each category a filter lists, or a wildcard
    if it lists none. Wildcard filters join to every row, so for large inputs pass only the distinct dates and facets.
    """
    wildcard = array().cast("array<string>")
    join_keys = transform(
        array_distinct(array_compact("categories")), lambda category: array(category)
    )
    keyed_filters = (
        validate_saved_filters(filters)
        .filter(col("reason").isNull())
        .select(
            "filter_id",
            parse_day(col("date_from")).alias("first_day"),
            parse_day(col("date_to")).alias("last_day"),
            *FACETS.values(),
            explode(
                when(_is_unrestricted("categories"), array(wildcard)).otherwise(
                    join_keys
                )
            ).alias("entry"),
        )
    )
    keyed_offers = parse_offers(offers, "date_add").withColumn(
        "entry", explode(array(array("category"), wildcard))
    )
    day = to_date("date_add")
    conditions = [
        isnull("first_day") | (day >= col("first_day")),
        isnull("last_day") | (day <= col("last_day")),
        *[
            _is_unrestricted(field) | array_contains(field, col(column))
            for column, field in FACETS.items()
        ],
    ]
    return (
        lookup(keyed_offers, keyed_filters, ["entry"])
        .filter(reduce(and_, conditions))
        .select("filter_id", *offers.columns)
    )


def _collect_filter_values(filters: DataFrame) -> dict[str, list[int]] | None:
    """Collect value hashes per facet and `date_add` range boundaries as Unix days, or None if there are too many."""
    first_day, last_day = [
        unix_date(parse_day(col(bound))) for bound in ("date_from", "date_to")
    ]
    hashes = [
        transform(field, lambda value: xxhash64(value)).alias(column)
        for column, field in FACETS.items()
    ]
    value_arrays = filters.select(
        array(first_day, last_day + 1).alias("date_add"), *hashes
    )
    pairs = (
        value_arrays.unpivot([], None, "column", "values")
        .select("column", explode("values"))
        .dropna()
    )
    rows = pairs.distinct().take(_MAX_NAMED_VALUES + 1)
    if len(rows) > _MAX_NAMED_VALUES:
        return None
    return {
        column: sorted(value for name, value in rows if name == column)
        for column in value_arrays.columns
    }


def _get_period_start_day(day: Column, boundaries: list[int]) -> Column:
    """Round `day` down to one of the sorted `boundaries` (Unix days); earlier dates map to the day before the first."""
    period_starts = lit([min(boundaries, default=0) - 1, *boundaries])
    index = greatest(
        count_up_to(period_starts, unix_date(day), len(boundaries) + 1), lit(1)
    )
    return when(day.isNotNull(), date_from_unix_date(element_at(period_starts, index)))


def _is_unrestricted(field: str) -> Column:
    return isnull(field) | (size(field) == 0)
