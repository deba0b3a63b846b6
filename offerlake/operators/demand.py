"""Offer counts by location, seniority, work mode and time. All rows are counted, including duplicates."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from offerlake.functions.times import format_month_index, to_month_index, year_month
from offerlake.operators.offers import filter_dated_offers, parse_offers
from offerlake.operators.skew import (
    lookup,
    with_global_row_number,
    apply_sliced_window,
    sum_preceding,
    get_top_n,
)
from offerlake.schema import FACETS
from offerlake.session import materialize

TOP_LOCATIONS = 25
CUBE_DIMENSIONS = ("category", "location", "experience", "year_month")


def distinct_values(offers: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column in ascending order."""
    return offers.select(column).dropna().distinct().orderBy(column)


def most_frequent_values(values: DataFrame, limit: int) -> list:
    """Collect up to `limit` values of a single-column DataFrame, most frequent first, breaking ties by value."""
    value_counts = values.toDF("value").groupBy("value").count()
    return [
        row.value
        for row in value_counts.orderBy(desc("count"), "value").limit(limit).collect()
    ]


def facet_values(offers: DataFrame) -> DataFrame:
    """Return all filterable values, numbered from 1 within each facet, using a single scan."""
    values = (
        offers.unpivot([], list(FACETS), "facet", "facet_value").dropna().distinct()
    )
    numbered = apply_sliced_window(
        materialize(values), ["facet"], "facet_value", earlier=sum_preceding(lit(1))
    )
    return numbered.select(
        "facet", "facet_value", (col("earlier") + 1).cast("int").alias("sort_order")
    )


def offers_by(offers: DataFrame, column: str) -> DataFrame:
    """Count offers per value of a column, highest count first. Nulls form their own group."""
    counts = offers.groupBy(column).agg(count("*").alias("total_offers"))
    return counts.orderBy(desc("total_offers"), column)


def top_locations(offers: DataFrame, limit: int = TOP_LOCATIONS) -> DataFrame:
    """Return the locations with the most offers, breaking ties by name."""
    ranked = get_top_n(
        offers_by(offers, "location"), limit, [desc("total_offers"), "location"]
    )
    return ranked.select("place", "location", "total_offers")


def offers_by_month(offers: DataFrame) -> DataFrame:
    """Count offers per publication month, in chronological order. Undated offers come first, under a null month."""
    by_month = parse_offers(offers, "date_add").groupBy(
        year_month("date_add").alias("year_month")
    )
    return by_month.agg(count("*").alias("total_offers")).orderBy("year_month")


def demand_cube(offers: DataFrame) -> DataFrame:
    """Count offers and distinct employers for every grouping set of `CUBE_DIMENSIONS`, identified by `grouped_by`.

    A plain `cube` with a distinct count shuffles each row up to sixteen times. Instead, an employer's cells for
    one location, or for all locations, are co-located first. There are few of them even for the largest
    employer, and the other three dimensions are rolled up within each partition.
    """

    def expand_grouping_sets(df: DataFrame, dimension: str) -> DataFrame:
        expanded = df.withColumn(f"by_{dimension}", explode(lit([True, False])))
        return expanded.withColumn(
            dimension, when(col(f"by_{dimension}"), col(dimension))
        )

    cell_key = [*CUBE_DIMENSIONS, *[f"by_{name}" for name in CUBE_DIMENSIONS]]
    employer_counts = (
        expand_grouping_sets(
            parse_offers(offers, "date_add").withColumn(
                "year_month", year_month("date_add")
            ),
            "location",
        )
        .groupBy(*CUBE_DIMENSIONS, "by_location", "company")
        .agg(count("*").alias("offers"))
        .repartition("company", "location")
    )
    grouping_set = concat_ws(
        ",", *[when(col(f"by_{name}"), name) for name in CUBE_DIMENSIONS]
    )
    return (
        reduce(
            expand_grouping_sets,
            ("category", "experience", "year_month"),
            employer_counts,
        )
        .groupBy(*cell_key, "company")
        .agg(F.sum("offers").alias("offers"))
        .groupBy(*cell_key)
        .agg(F.sum("offers").alias("total_offers"), count("company").alias("companies"))
        .select(
            grouping_set.alias("grouped_by"),
            *CUBE_DIMENSIONS,
            "total_offers",
            "companies",
        )
    )


def operating_mode_trend(offers: DataFrame) -> DataFrame:
    """Compute each work mode's share of offers per category and month, zero-filled, with the previous month's share."""
    counts = materialize(
        filter_dated_offers(offers)
        .groupBy(
            "category", to_month_index("date_add").alias("month"), "operating_mode"
        )
        .agg(count("*").alias("offers"))
    )
    modes = materialize(
        with_global_row_number(
            counts.select("operating_mode").distinct(), "operating_mode"
        )
    )
    mode_grid = (
        counts.groupBy("category", "month")
        .agg(F.sum("offers").alias("all_modes"))
        .withColumn(
            "place", explode(sequence(lit(1), lit(modes.count())).cast("array<long>"))
        )
    )
    shares = (
        lookup(mode_grid, modes, ["place"], is_stored=True)
        .join(counts, ["category", "month", "operating_mode"], "left")
        .withColumn("share", zeroifnull("offers") / col("all_modes"))
    )
    previous_month_window = (
        Window.partitionBy("category", "operating_mode")
        .orderBy("month")
        .rangeBetween(-1, -1)
    )
    return shares.select(
        "category",
        format_month_index(col("month")).alias("year_month"),
        "operating_mode",
        zeroifnull("offers").alias("total_offers"),
        "share",
        F.max("share").over(previous_month_window).alias("previous_share"),
    )


def vacancies_by_location(offers: DataFrame) -> DataFrame:
    """Count vacancies per location, both unweighted and with a weight of 1/n for a vacancy listed in n cities.

    A vacancy is identified by title, company and category. Offers without a location are excluded.
    """
    vacancy_key = ["title", "company", "category"]
    listings = materialize(
        offers.filter(col("location") != "").select(*vacancy_key, "location").distinct()
    )
    multi_location_vacancies = (
        listings.groupBy(*vacancy_key)
        .agg(count("*").alias("reach"))
        .filter(col("reach") > 1)
    )
    return (
        lookup(listings, multi_location_vacancies, vacancy_key, "left")
        .groupBy("location")
        .agg(
            count("*").alias("vacancies"),
            count("reach").alias("shared_vacancies"),
            F.sum(1 / coalesce("reach", lit(1))).alias("weighted_vacancies"),
        )
    )
