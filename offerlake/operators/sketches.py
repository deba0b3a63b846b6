"""Approximate aggregations using fixed-size sketches, for queries whose exact result would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    lower,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from offerlake.functions.text import trim
from offerlake.functions.times import year_month
from offerlake.operators.offers import (
    filter_valid_offers,
    explode_salaries,
    explode_skills,
)
from offerlake.schema import OFFER_KEY

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_HLL_BITS = 14


def build_monthly_sketches(feed: DataFrame) -> DataFrame:
    """Count sightings and build mergeable HLL sketches of offers and companies per `seen_at` month and category."""
    # xxhash64 skips nulls, so add a null flag to avoid collisions between keys with a null in different positions.
    offer_hash = xxhash64(*OFFER_KEY, isnull("location"))
    return (
        filter_valid_offers(feed)
        .groupBy(year_month("seen_at").alias("year_month"), "category")
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg(offer_hash, _HLL_BITS).alias("offers"),
            hll_sketch_agg(xxhash64("company"), _HLL_BITS).alias("companies"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct offers and companies per month and category; a null marks the total over that dimension."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in ("offers", "companies")
    ]
    return sketches.cube("year_month", "category").agg(
        F.sum("sightings").alias("sightings"), *estimates
    )


def estimate_salary_bands(
    offers: DataFrame, min_entries: int = 10, accuracy: int = 1000
) -> DataFrame:
    """Estimate p10, p50 and p90 salaries for each technology, with a rank error of at most 1 / `accuracy`."""
    entries = explode_skills(
        explode_salaries(offers, "tech_stack"), "contract", "currency", "midpoint"
    )
    bands = entries.groupBy("technology", "contract", "currency").agg(
        count("*").alias("entries"),
        percentile_approx("midpoint", [0.1, 0.5, 0.9], accuracy).alias("band"),
    )
    quantiles = {
        name: col("band")[index] for index, name in enumerate(("p10", "p50", "p90"))
    }
    return (
        bands.filter(col("entries") >= min_entries).withColumns(quantiles).drop("band")
    )


def find_frequent_titles(feed: DataFrame, min_share: float = 0.0025) -> DataFrame:
    """Find the trimmed, lower-cased titles in roughly `min_share` or more of the rows, with estimated counts.

    A frequent-items sketch avoids shuffling rows by title. Its error stays below a tenth of
    `min_share`. Sketches are merged in two stages so that no task receives one from every partition.
    """
    max_items_tracked = int(35 / min_share)
    top_k = int(1.2 / min_share)
    titles = feed.select(lower(trim("title")).alias("title")).dropna()
    partial_sketches = titles.groupBy((spark_partition_id() % 512).alias("merger")).agg(
        expr(f"approx_top_k_accumulate(title, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Spark can't combine zero sketches, so group by a constant: an empty feed then yields no groups.
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    return (
        merged_sketch.select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(col("count") >= min_share * col("rows"))
        .select(col("item").alias("title"), col("count").alias("sightings"))
    )
