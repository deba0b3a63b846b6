"""Build the data for the six market charts in a common schema.

The charts show offer counts by `location` (top N), `experience`, `operating_mode` and `year_month`, the skill
levels of each top `technology`, and the average `salary`. A single scan of the offers feeds one aggregation,
whose *cells* hold counts and sums. These are additive, so cells can be rolled up before the charts are derived.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    dense_rank,
    desc,
    inline_outer,
    isnotnull,
    lit,
    nvl,
    struct,
    transform,
    try_divide,
    upper,
    when,
)

from offerlake.functions.pay import MAIN_CONTRACTS, is_comparable, midpoint
from offerlake.functions.times import year_month
from offerlake.operators.demand import TOP_LOCATIONS
from offerlake.operators.filters import match_saved_filters, build_segment_key
from offerlake.operators.offers import parse_offers
from offerlake.operators.skew import lookup
from offerlake.operators.technologies import TOP_TECHNOLOGIES
from offerlake.session import materialize

CHARTS = (
    "location",
    "experience",
    "operating_mode",
    "year_month",
    "technology",
    "salary",
)

# Maximum number of labels per chart. Charts not listed here show all labels.
_TOP_N_BY_CHART = {"location": TOP_LOCATIONS, "technology": TOP_TECHNOLOGIES}

_CELL_KEY_COLUMNS = ("report", "label", "detail")
_MEASURES = (
    "offers",
    *(
        f"{contract}_{measure}"
        for contract in MAIN_CONTRACTS
        for measure in ("entries", "pay")
    ),
)


def build_market_charts(offers: DataFrame) -> DataFrame:
    """Return one row per chart data point: `report`, `label`, `detail`, `contract` and `amount`.

    `detail` is a technology's skill level or a salary's currency. `amount` is an offer count or an average salary.
    """
    return _format_chart_rows(chart_cells(offers), [])


def build_charts_per_saved_filter(offers: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the output of `build_market_charts` for every valid saved filter, keyed by `filter_id`.

    A *segment* combines an interval between the filters' date bounds with, for each facet, either one value that
    the filters reference or all remaining values. Offers in a segment match the same filters, so they are
    pre-aggregated into cells per segment, and the filters are evaluated only against the segments.
    """
    segment_key = build_segment_key(filters)
    cells = materialize(
        chart_cells(
            parse_offers(offers, "date_add").withColumn("segment", segment_key),
            ["segment"],
        )
    )
    matched_segments = match_saved_filters(
        cells.select("segment").distinct().select("segment", "segment.*"), filters
    )
    return charts_from_cells(
        lookup(cells, matched_segments.select("segment", "filter_id"), ["segment"]),
        ["filter_id"],
    )


def chart_cells(offers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Aggregate offers into the cells of all charts, grouped by the `per` columns."""
    measures = [count("*")]
    for contract in MAIN_CONTRACTS:
        pay = when(col("contract") == contract, col("midpoint"))
        measures += [count(pay), F.sum(pay)]
    entries = (
        parse_offers(offers)
        .select(*per, _build_chart_entries().alias("entries"))
        .select(*per, inline_outer("entries"))
    )
    return entries.groupBy(*per, *_CELL_KEY_COLUMNS).agg(
        *[measure.alias(name) for measure, name in zip(measures, _MEASURES)]
    )


def charts_from_cells(cells: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Roll up finer-grained `chart_cells` into one set of charts for each group of the `per` columns."""
    return _format_chart_rows(
        cells.groupBy(*per, *_CELL_KEY_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in _MEASURES]
        ),
        per,
    )


@cache
def _build_chart_entries() -> Column:
    """Build the array of chart entries for a parsed offer."""

    def build_entry(
        report: str, label: Column, detail=None, contract=None, pay=None
    ) -> Column:
        string_fields = zip(
            (report, label, detail, contract), (*_CELL_KEY_COLUMNS, "contract")
        )
        fields = [
            lit(value).cast("string").alias(name) for value, name in string_fields
        ]
        return struct(*fields, lit(pay).cast("double").alias("midpoint"))

    def build_salary_entry(pay: Column) -> Column:
        return build_entry(
            "salary",
            col("experience"),
            upper(pay["currency"]),
            pay["contract"],
            midpoint(pay),
        )

    dimension_entries = [
        build_entry(name, col(name))
        for name in ("location", "experience", "operating_mode")
    ]
    skill_entries = transform(
        "tech_stack",
        lambda skill: build_entry(
            "technology", skill["technology"], skill["skill_level"]
        ),
    )
    entry_arrays = skill_entries, transform(
        F.filter("salary", is_comparable), build_salary_entry
    )
    return concat(
        array(*dimension_entries, build_entry("year_month", year_month("date_add"))),
        *[nvl(x, array()) for x in entry_arrays],
    )


def _format_chart_rows(cells: DataFrame, per: Sequence[str]) -> DataFrame:
    report, rank = col("report"), col("place")
    # Rank labels by total offers, breaking ties by label. In charts without a top-N limit, every label has rank 1.
    total = when(
        report.isin(*_TOP_N_BY_CHART),
        F.sum("offers").over(Window.partitionBy(*per, report, "label")),
    )
    rank_window = Window.partitionBy(*per, report).orderBy(
        desc("total"), when(isnotnull("total"), col("label"))
    )
    ranked = cells.withColumn("total", total).withColumn(
        "place", dense_rank().over(rank_window)
    )
    ranked = ranked.filter(rank <= max(_TOP_N_BY_CHART.values()))
    for name, limit in _TOP_N_BY_CHART.items():
        ranked = ranked.filter((report != name) | (rank <= limit))

    def build_data_point(contract: str | None, amount: Column) -> Column:
        return struct(
            lit(contract).cast("string").alias("contract"),
            amount.cast("double").alias("amount"),
        )

    averages = [
        build_data_point(label, F.round(try_divide(f"{c}_pay", f"{c}_entries")))
        for c, label in MAIN_CONTRACTS.items()
    ]
    data_points = when(report == "salary", array(*averages)).otherwise(
        array(build_data_point(None, col("offers")))
    )
    return ranked.select(*per, *_CELL_KEY_COLUMNS, inline_outer(data_points))
