"""Offer change history derived from the observation feed. Rejected rows do not contribute to the history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    explode_outer,
    extract,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    product,
    sequence,
    struct,
    to_date,
    upper,
    when,
    xxhash64,
)

from offerlake.functions.pay import get_contract_entry, midpoint
from offerlake.functions.times import (
    format_month_index,
    to_month_index,
    interval_since_year_zero,
)
from offerlake.operators.merge import (
    any_null,
    is_newer,
    get_latest_versions,
    null_key_discriminator,
    version_sort_key,
)
from offerlake.operators.offers import (
    filter_valid_offers,
    with_pushdown_barrier,
    filter_dated_offers,
    has_required_columns,
    parse_offers,
)
from offerlake.operators.skew import (
    lead_value,
    max_preceding,
    previous,
    apply_sliced_window,
    sum_preceding,
)
from offerlake.schema import OFFER_KEY
from offerlake.session import materialize

UPSERT_OUTCOMES = ("inserted", "updated", "ignored", "rejected")

# An offer that is not observed for longer than this is considered off the market.
SPELL_GAP_HOURS = 720


def filter_keyed_observations(feed: DataFrame) -> DataFrame:
    """Return the valid rows with no nulls in the offer key."""
    return filter_valid_offers(feed).filter(~any_null(OFFER_KEY))


def deduplicate_versions(feed: DataFrame, *value_columns: str) -> DataFrame:
    """Deduplicate by offer key and publication time, keeping the earliest arrival."""
    versions = filter_dated_offers(filter_keyed_observations(feed)).select(
        *OFFER_KEY, "date_add", "arrival_id", *value_columns
    )
    return materialize(get_latest_versions(versions, key=[*OFFER_KEY, "date_add"]))


def offer_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each offer, with chronological version numbers and validity intervals."""
    value_columns = ("salary", "experience", "operating_mode", "tech_stack", "link")
    versions = apply_sliced_window(
        deduplicate_versions(feed, *value_columns),
        OFFER_KEY,
        "date_add",
        earlier=sum_preceding(lit(1)),
        valid_to=lead_value(col("date_add")),
    )
    version_no = (col("earlier") + 1).cast("int").alias("version_no")
    valid_from = col("date_add").alias("valid_from")
    return versions.select(
        *OFFER_KEY, version_no, "arrival_id", valid_from, "valid_to", *value_columns
    )


def salary_changes(feed: DataFrame) -> DataFrame:
    """Return the contracts whose salary midpoint changed from the offer's previous version, in the same currency."""
    previous_version = previous(struct("arrival_id", "salary"))
    versions = apply_sliced_window(
        deduplicate_versions(feed, "salary"),
        OFFER_KEY,
        "date_add",
        before=previous_version,
    )
    # Most versions have an unchanged salary string, so filter them out before parsing.
    changed_versions = versions.filter(col("salary") != col("before.salary"))
    new_entries = parse_offers(changed_versions, "salary").withColumn(
        "new", explode_outer("salary")
    )
    old_salaries = parse_offers(
        new_entries.withColumn("salary", col("before.salary")), "salary"
    )
    return (
        with_pushdown_barrier(
            old_salaries, old=get_contract_entry(col("salary"), col("new.contract"))
        )
        .filter(upper("old.currency") == upper("new.currency"))
        .select(
            "arrival_id",
            "new.contract",
            col("before.arrival_id").alias("previous_arrival_id"),
            "company",
            col("date_add").alias("changed_at"),
            upper("new.currency").alias("currency"),
            midpoint(col("old")).alias("old_midpoint"),
            midpoint(col("new")).alias("new_midpoint"),
        )
        .filter(col("old_midpoint") != col("new_midpoint"))
    )


def upsert_outcomes(existing_offers: DataFrame, feed: DataFrame) -> DataFrame:
    """Count each of the `UPSERT_OUTCOMES` per batch, as if rows were upserted one at a time in arrival order."""
    is_mergeable = has_required_columns() & ~any_null(OFFER_KEY)
    existing_versions = (
        parse_offers(existing_offers.filter(~any_null(OFFER_KEY)), "date_add")
        .groupBy(*OFFER_KEY)
        .agg(F.max("date_add").alias("date_add"))
    )
    # Existing offers have a null arrival_id, so they sort before all feed rows.
    versions = materialize(
        parse_offers(
            feed.filter(is_mergeable).select(
                *OFFER_KEY, "date_add", "arrival_id", "batch_id"
            )
        )
        .unionByName(existing_versions, allowMissingColumns=True)
        .withColumn("turn", struct("arrival_id"))
    )
    ranked_versions = apply_sliced_window(
        versions,
        OFFER_KEY,
        "turn",
        earlier=sum_preceding(lit(1)),
        newest=max_preceding(col("date_add")),
    )
    is_update = is_newer(col("date_add"), col("newest"))
    mergeable_outcome = (
        when(col("earlier") == 0, "inserted")
        .when(is_update, "updated")
        .otherwise("ignored")
    )
    unmergeable_outcome = when(has_required_columns(), "inserted").otherwise("rejected")
    outcomes = (
        ranked_versions.filter(isnotnull("arrival_id"))
        .select("batch_id", mergeable_outcome.alias("outcome"))
        .union(feed.filter(~is_mergeable).select("batch_id", unmergeable_outcome))
    )
    return outcomes.groupBy("batch_id").agg(
        count("*").alias("received"),
        *[count_if(col("outcome") == name).alias(name) for name in UPSERT_OUTCOMES],
    )


def compute_month_end_snapshots(feed: DataFrame) -> DataFrame:
    """Count offers by seniority and work mode as of the end of each month.

    Full snapshots are never built. Each offer is reduced to one row per month in which it was observed, and
    those rows are aggregated by validity range before the ranges are exploded into months.
    """
    dimensions = ["experience", "operating_mode"]
    observations = parse_offers(filter_valid_offers(feed), "date_add")
    version = struct(
        version_sort_key(["arrival_id"]),
        *dimensions,
        to_month_index("date_add").alias("dated_month"),
    )
    monthly_versions = observations.groupBy(
        xxhash64(*OFFER_KEY).alias("hash"),
        *OFFER_KEY,
        null_key_discriminator(OFFER_KEY, ["arrival_id"]).alias("unmerged"),
        to_month_index("seen_at").alias("from_month"),
    ).agg(F.min(version).alias("best"))

    offer_window = Window.partitionBy("hash", *OFFER_KEY, "unmerged").orderBy(
        "from_month"
    )
    validity_ranges = (
        monthly_versions.select(
            "from_month",
            (lead("from_month").over(offer_window) - 1).alias("to_month"),
            F.min("best").over(offer_window).alias("current"),
        )
        .groupBy(
            "from_month",
            "to_month",
            "current.dated_month",
            *[f"current.{name}" for name in dimensions],
        )
        .agg(count("*").alias("offers"))
        .withColumn(
            "to_month",
            coalesce(
                "to_month", observations.agg(to_month_index(F.max("seen_at"))).scalar()
            ),
        )
    )
    fresh_offers = when(col("dated_month") == col("month"), col("offers")).otherwise(0)
    return (
        validity_ranges.withColumn("month", explode(sequence("from_month", "to_month")))
        .groupBy(format_month_index(col("month")).alias("snapshot_month"), *dimensions)
        .agg(
            F.sum("offers").alias("total_offers"),
            F.sum(fresh_offers).alias("fresh_offers"),
        )
    )


def count_open_offers_by_day(feed: DataFrame, open_days: int = 30) -> DataFrame:
    """Count open offers per category and day, treating an offer as open for `open_days` from each observation."""
    observations = filter_keyed_observations(feed)
    observed_days = observations.select(
        *OFFER_KEY, to_date("seen_at").alias("day")
    ).distinct()
    # Cap each interval at the offer's next observation date to avoid double counting.
    offer_window = Window.partitionBy(xxhash64(*OFFER_KEY), *OFFER_KEY).orderBy("day")
    days_covered = least(
        datediff(lead("day").over(offer_window), "day"), lit(open_days)
    )
    is_newly_open = coalesce(
        datediff("day", lag("day").over(offer_window)) > open_days, lit(True)
    )
    newly_open = when(
        col("opens") & (col("market_day") == col("day")), col("offers")
    ).otherwise(0)
    return (
        observed_days.select(
            "category",
            "day",
            days_covered.alias("covered"),
            is_newly_open.alias("opens"),
        )
        .groupBy("category", "day", "covered", "opens")
        .agg(count("*").alias("offers"))
        .withColumn(
            "market_day", explode(sequence("day", date_add("day", col("covered") - 1)))
        )
        .filter(
            col("market_day") <= observations.agg(to_date(F.max("seen_at"))).scalar()
        )
        .groupBy("category", "market_day")
        .agg(
            F.sum("offers").alias("open_offers"), F.sum(newly_open).alias("newly_open")
        )
    )


def observations_to_spells(observations: DataFrame) -> DataFrame:
    """Convert each observation with a complete offer key into its own spell (listing interval) for `merge_spells`."""
    return observations.filter(~any_null(OFFER_KEY)).select(
        *OFFER_KEY,
        col("seen_at").alias("first_seen"),
        col("seen_at").alias("last_seen"),
        lit(1).cast("long").alias("sightings"),
    )


def merge_spells(spells: DataFrame, gap_hours: int = SPELL_GAP_HOURS) -> DataFrame:
    """Sessionize each offer's spells by merging those that overlap or are at most `gap_hours` apart.

    The output can be merged again with new spells, so a late-arriving observation can close a gap.
    """
    gap = make_dt_interval(hours=lit(gap_hours))
    agg_exprs = F.min("first_seen"), F.max("last_seen"), F.sum("sightings")
    agg_exprs = [
        expr.alias(name)
        for expr, name in zip(agg_exprs, ("first_seen", "last_seen", "sightings"))
    ]
    # Spells starting in the same gap-sized bucket always merge. Pre-aggregate to about 12 rows per offer per year.
    time_bucket = call_function("div", interval_since_year_zero(col("first_seen")), gap)
    bucketed_spells = spells.groupBy(
        xxhash64(*OFFER_KEY).alias("hash"), *OFFER_KEY, time_bucket
    ).agg(*agg_exprs)

    offer_window = Window.partitionBy("hash", *OFFER_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        offer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_spells.withColumn("after_gap", col("first_seen") > previous_end + gap)
        .withColumn("spell_no", count_if("after_gap").over(offer_window))
        .groupBy("hash", *OFFER_KEY, "spell_no")
        .agg(*agg_exprs)
        .drop("hash", "spell_no")
    )


def estimate_time_on_market(
    feed: DataFrame, gap_hours: int = SPELL_GAP_HOURS
) -> DataFrame:
    """Estimate, per category, the fraction of listing spells that last longer than each number of whole `days`.

    Uses the Kaplan-Meier estimator. A spell observed within `gap_hours` of the end of the feed may still be
    active, so it is right-censored: it counts as `at_risk` for its observed duration, but not as `ended`.
    Dropping such spells or treating them as ended would underestimate time on market.
    """
    observations = filter_keyed_observations(feed)
    feed_end = observations.agg(F.max("seen_at")).scalar()
    has_ended = col("last_seen") + make_dt_interval(hours=lit(gap_hours)) < feed_end
    duration_counts = (
        merge_spells(observations_to_spells(observations), gap_hours)
        .withColumns(
            {
                "days": extract(lit("day"), col("last_seen") - col("first_seen")),
                "is_over": has_ended,
            }
        )
        .groupBy("category", "days")
        .agg(count("*").alias("spells"), count_if("is_over").alias("ended"))
    )
    category_window = Window.partitionBy("category")
    survival_probability = product(1 - col("ended") / col("at_risk")).over(
        category_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(category_window.orderBy(desc("days")))
        )
        .filter(col("ended") > 0)
        .select(
            "category",
            "days",
            "at_risk",
            "ended",
            survival_probability.alias("still_listed"),
        )
    )
