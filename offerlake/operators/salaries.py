"""Salary statistics based on range midpoints. See `offers.explode_salaries` for which entries are included."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    least,
    try_divide,
    when,
)

from offerlake.functions.pay import MAIN_CONTRACTS, get_contract_entry, midpoint
from offerlake.functions.times import format_month_index, to_month_index
from offerlake.operators.offers import (
    with_pushdown_barrier,
    filter_dated_offers,
    explode_salaries,
    explode_skills_with_offer_rows,
    parse_offers,
)
from offerlake.operators.skew import (
    lookup,
    apply_sliced_window,
    sum_preceding,
    group_aggregate,
)
from offerlake.session import materialize

# Salary entries are comparable if they match on these columns.
PEER_GROUP_COLUMNS = ("experience", "contract", "currency")


def compute_average_salary(
    offers: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute rounded mean B2B and permanent salaries per `group_by`, seniority and currency; null if no entries."""
    averages = [
        F.round(avg(when(col("contract") == name, col("midpoint")))).alias(
            f"avg_{name}_salary"
        )
        for name in MAIN_CONTRACTS
    ]
    return (
        explode_salaries(offers, *group_by, "experience")
        .groupBy(*group_by, "experience", "currency")
        .agg(*averages)
    )


def compute_average_salary_long(
    offers: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `compute_average_salary` to one row per contract type for charting, keeping null averages."""
    averages = [
        col(f"avg_{name}_salary").alias(label) for name, label in MAIN_CONTRACTS.items()
    ]
    return compute_average_salary(offers, group_by).unpivot(
        [*group_by, "experience", "currency"], averages, "contract", "salary"
    )


def compute_exact_quantiles(
    entries: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the `entries` count and the named, linearly interpolated quantiles of `midpoint` per group.

    Spark's `percentile` collects a group's values in one task's memory. This builds a histogram of distinct
    values instead and locates each quantile in the cumulative counts.
    """
    histogram = materialize(
        entries.groupBy(*group_by, "midpoint").agg(count("*").alias("times"))
    )
    frequency = col("times")
    count_below = col("below")
    cumulative = apply_sliced_window(
        histogram,
        group_by,
        "midpoint",
        below=sum_preceding(frequency),
        total=group_aggregate(F.sum, frequency),
    )

    def get_value_at(index: Column) -> Column:
        return F.max(
            when(
                (count_below <= index) & (index < count_below + frequency),
                col("midpoint"),
            )
        )

    def compute_quantile(fraction: float) -> Column:
        position = (col("total") - 1) * float(fraction)
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position % 1)

    return cumulative.groupBy(*group_by).agg(
        F.sum(frequency).alias("entries"),
        *[compute_quantile(q).alias(name) for name, q in quantiles.items()],
    )


def salary_percentiles(offers: DataFrame) -> DataFrame:
    """Compute exact salary quartiles, minimum and maximum per category, seniority, contract and currency."""
    quantiles = {"lowest": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "highest": 1}
    return compute_exact_quantiles(
        explode_salaries(offers, "category", "experience"),
        ["category", *PEER_GROUP_COLUMNS],
        quantiles,
    )


def compute_salary_by_technology(offers: DataFrame, min_entries: int = 5) -> DataFrame:
    """Compare each technology's average salary with that of all offers in the same peer group."""
    entries = explode_salaries(offers, "experience", "tech_stack")
    averages = materialize(
        explode_skills_with_offer_rows(entries, *PEER_GROUP_COLUMNS, "midpoint")
        .groupBy("technology", *PEER_GROUP_COLUMNS)
        .agg(count("*").alias("entries"), avg("midpoint").alias("avg_salary"))
        .filter(col("entries") >= min_entries)
    )
    market_averages = averages.filter(isnull("technology")).select(
        *PEER_GROUP_COLUMNS, col("avg_salary").alias("market_salary")
    )
    return (
        averages.filter(isnotnull("technology"))
        .join(market_averages, list(PEER_GROUP_COLUMNS))
        .select(
            *averages.columns,
            "market_salary",
            try_divide("avg_salary", "market_salary").alias("pay_ratio"),
        )
    )


def compute_salary_monthly_trend(offers: DataFrame) -> DataFrame:
    """Compute monthly average salary and disclosure rate per peer group, plus rolling 3-month and year-ago averages."""
    dated_offers = filter_dated_offers(offers).withColumn(
        "month", to_month_index("date_add")
    )
    offer_counts = dated_offers.groupBy("month", "experience").agg(
        count("*").alias("offers")
    )
    salary_totals = (
        explode_salaries(dated_offers, "month", "experience")
        .groupBy("month", *PEER_GROUP_COLUMNS)
        .agg(count("*").alias("entries"), F.sum("midpoint").alias("total"))
    )

    def average_over(start_offset: int, end_offset: int) -> Column:
        window = (
            Window.partitionBy(*PEER_GROUP_COLUMNS)
            .orderBy("month")
            .rangeBetween(start_offset, end_offset)
        )
        return F.sum("total").over(window) / F.sum("entries").over(window)

    return salary_totals.join(offer_counts, ["month", "experience"]).select(
        format_month_index(col("month")).alias("year_month"),
        *PEER_GROUP_COLUMNS,
        "entries",
        (col("total") / col("entries")).alias("avg_salary"),
        (col("entries") / col("offers")).alias("disclosed_share"),
        average_over(-2, 0).alias("avg_salary_3m"),
        average_over(-12, -12).alias("avg_salary_year_ago"),
    )


def b2b_premium(offers: DataFrame) -> DataFrame:
    """Compare B2B and permanent salaries for offers that list both in the same currency."""
    entries = {
        name: get_contract_entry(col("salary"), name) for name in ("b2b", "permanent")
    }
    salaries = with_pushdown_barrier(parse_offers(offers, "salary"), **entries)
    b2b = midpoint(col("b2b"))
    permanent = midpoint(col("permanent"))
    return (
        salaries.filter(
            (b2b > 0)
            & (permanent > 0)
            & (F.upper("b2b.currency") == F.upper("permanent.currency"))
        )
        .groupBy("category", "experience", F.upper("b2b.currency").alias("currency"))
        .agg(
            count("*").alias("total_offers"),
            avg(b2b / permanent).alias("avg_ratio"),
            count_if(b2b > permanent).alias("b2b_higher"),
        )
    )


def salary_outliers(offers: DataFrame, factor: float = 4) -> DataFrame:
    """Find salary entries with invalid bounds or a midpoint more than `factor` times above or below the peer median."""
    entries = materialize(explode_salaries(offers, "offer_id", "experience"))
    medians = compute_exact_quantiles(
        entries, PEER_GROUP_COLUMNS, {"peer_median": 0.5}
    ).drop("entries")
    reason = (
        when(least("pay_from", "pay_to") <= 0, "not_positive")
        .when(col("pay_from") > col("pay_to"), "swapped")
        .when(col("midpoint") < col("peer_median") / factor, "too_low")
        .when(col("midpoint") > col("peer_median") * factor, "too_high")
    )
    return (
        lookup(entries, medians, PEER_GROUP_COLUMNS)
        .select(
            "offer_id",
            "contract",
            "currency",
            "midpoint",
            "peer_median",
            reason.alias("reason"),
        )
        .filter(isnotnull("reason"))
    )
