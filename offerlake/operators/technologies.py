"""Technology demand metrics. Names are matched exactly, and rows are not deduplicated."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from offerlake.functions.skills import LEVEL_NAMES, spelling_family
from offerlake.functions.times import format_month_index, to_month_index, year_month
from offerlake.operators.offers import (
    filter_dated_offers,
    explode_skills_with_offer_rows,
    explode_skills,
    technology_names,
    parse_offers,
)
from offerlake.operators.skew import lookup, get_top_n
from offerlake.session import materialize

TOP_TECHNOLOGIES = 15


def level_counts(offers: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count offers by the `per` columns, technology and required level. Null levels form their own group."""
    return (
        explode_skills(offers, *per)
        .groupBy(*per, "technology", "skill_level")
        .agg(count("*").alias("total_offers"))
    )


def with_technology_totals(counts: DataFrame) -> DataFrame:
    """Add each technology's total across all levels to the output of `level_counts`."""
    return counts.withColumn(
        "total_for_tech", F.sum("total_offers").over(Window.partitionBy("technology"))
    )


def technology_levels(offers: DataFrame) -> DataFrame:
    """Count offers per technology and level, with the most requested technologies and levels first."""
    return with_technology_totals(level_counts(offers)).orderBy(
        desc("total_for_tech"), desc("total_offers"), "technology", "skill_level"
    )


def get_top_technologies(offers: DataFrame, n: int = TOP_TECHNOLOGIES) -> DataFrame:
    """Return per-level counts for the `n` most requested technologies, breaking ties by name."""
    counts = materialize(level_counts(offers))
    totals = counts.groupBy("technology").agg(
        F.sum("total_offers").alias("total_for_tech")
    )
    top_technologies = get_top_n(totals, n, [desc("total_for_tech"), "technology"])
    return counts.join(broadcast(top_technologies), "technology").select(
        "place", *counts.columns, "total_for_tech"
    )


def get_top_technologies_per_segment(offers: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` technologies per category and seniority, with their offer share and mean valid level."""
    segment_columns = ["category", "experience"]
    valid_level = when(
        col("skill_level").between(1, len(LEVEL_NAMES)), col("skill_level")
    )
    counts = materialize(
        explode_skills_with_offer_rows(offers, *segment_columns)
        .groupBy(*segment_columns, "technology")
        .agg(count("*").alias("total_offers"), avg(valid_level).alias("avg_level"))
    )
    segment_sizes = counts.filter(isnull("technology")).select(
        *segment_columns, col("total_offers").alias("size")
    )
    top_technologies = get_top_n(
        counts.filter(isnotnull("technology")),
        n,
        [desc("total_offers"), "technology"],
        segment_columns,
    )
    share = col("total_offers") / col("size")
    return top_technologies.join(segment_sizes, segment_columns).select(
        *segment_columns,
        "place",
        "technology",
        "total_offers",
        share.alias("share"),
        "avg_level",
    )


def count_monthly_offers(offers: DataFrame) -> DataFrame:
    """Count offers per technology and `month` index. Rows with a null technology hold the monthly totals."""
    exploded = explode_skills_with_offer_rows(
        filter_dated_offers(offers).withColumn("month", to_month_index("date_add")),
        "month",
    )
    return exploded.groupBy("technology", "month").agg(count("*").alias("total_offers"))


def technology_monthly_trend(offers: DataFrame) -> DataFrame:
    """Compute each technology's monthly offer count, market share, rank and previous-month count."""
    counts = materialize(count_monthly_offers(offers))
    technology_counts = counts.filter(isnotnull("technology"))
    # Equal counts share a rank, so only each month's few distinct counts need to be ranked.
    rank_window = Window.partitionBy("month").orderBy(desc("total_offers"))
    ranks = (
        counts.groupBy("month", "total_offers")
        .agg(count("technology").alias("tied"))
        .select(
            "month",
            "total_offers",
            (col("total_offers") / F.max("total_offers").over(rank_window)).alias(
                "share"
            ),
            (F.sum("tied").over(rank_window) - col("tied") + 1)
            .cast("int")
            .alias("place"),
        )
    )
    previous_month_window = (
        Window.partitionBy("technology").orderBy("month").rangeBetween(-1, -1)
    )
    return lookup(technology_counts, ranks, ["month", "total_offers"]).select(
        "technology",
        format_month_index(col("month")).alias("year_month"),
        "total_offers",
        "share",
        "place",
        zeroifnull(F.max("total_offers").over(previous_month_window)).alias(
            "previous_offers"
        ),
    )


def find_rising_technologies(
    offers: DataFrame, before: tuple[str, str], after: tuple[str, str], n: int = 15
) -> DataFrame:
    """Find the technologies with the largest market share gains (`up`) and losses (`down`) between two periods.

    Each period is an inclusive `(first_month, last_month)` range in `YYYY-MM` format.
    """
    periods = {"before": before, "after": after}
    flagged = parse_offers(offers, "date_add").withColumns(
        {
            name: year_month("date_add").between(*months)
            for name, months in periods.items()
        }
    )
    counts = materialize(
        explode_skills_with_offer_rows(
            flagged.filter(col("before") | col("after")), *periods
        )
        .groupBy("technology")
        .agg(*[count_if(name).alias(f"offers_{name}") for name in periods])
    )

    def get_period_total(period: str) -> Column:
        return greatest(counts.agg(F.max(f"offers_{period}")).scalar(), lit(1))

    def multiply_as_decimal(left: str, right: str) -> Column:
        return col(left).cast("decimal(18,0)") * col(right).cast("decimal(18,0)")

    # Compare share changes over a common denominator so that equal changes tie exactly.
    scaled_share_change = multiply_as_decimal(
        "offers_after", "size_before"
    ) - multiply_as_decimal("offers_before", "size_after")
    share_changes = (
        counts.filter(isnotnull("technology"))
        .withColumns({f"size_{name}": get_period_total(name) for name in periods})
        .withColumn("move", scaled_share_change)
        .filter(col("move") != 0)
        .withColumn("direction", when(col("move") > 0, "up").otherwise("down"))
    )
    shares = [
        (col(f"offers_{name}") / col(f"size_{name}")).alias(f"share_{name}")
        for name in periods
    ]
    top_changes = get_top_n(
        share_changes, n, [F.abs("move").desc(), "technology"], ["direction"]
    )
    return top_changes.select("direction", "place", *counts.columns, *shares)


def technology_spellings(offers: DataFrame) -> DataFrame:
    """Map each technology spelling to the most common one in its family, with spelling and family offer counts."""
    spellings = sort_array(
        transform(
            technology_names(),
            lambda name: struct(
                spelling_family(name).alias("family"), name.alias("technology")
            ),
        )
    )

    # Flag only the first spelling in each family so that an offer counts once per family.
    def flag_first_in_family(spelling: Column, index: Column) -> Column:
        is_duplicate_family = get("spellings", index - 1)["family"].eqNullSafe(
            spelling["family"]
        )
        return spelling.withField("is_first", ~is_duplicate_family)

    counts = materialize(
        parse_offers(offers, "tech_stack")
        .select(spellings.alias("spellings"))
        .select(inline(transform("spellings", flag_first_in_family)))
        .groupBy("family", "technology")
        .agg(count("*").alias("total_offers"), count_if("is_first").alias("firsts"))
    )
    families = counts.groupBy("family").agg(
        min_by("technology", struct(-col("total_offers"), "technology")).alias(
            "canonical"
        ),
        F.sum("firsts").alias("family_offers"),
    )
    return lookup(counts, families, ["family"]).select(
        "technology", "total_offers", "canonical", "family_offers"
    )
