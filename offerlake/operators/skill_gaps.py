"""Skill gap analysis: the offers a job seeker qualifies for, and which single technology would add the most."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get,
    lit,
    map_from_arrays,
    size,
    try_divide,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from offerlake.functions.arrays import evaluate_once
from offerlake.functions.pay import get_contract_entry, midpoint
from offerlake.operators.offers import with_pushdown_barrier, parse_offers


def skill_gap_report(
    offers: DataFrame, profile: Mapping[str, int], currency: str = "PLN"
) -> DataFrame:
    """Return `(technology, skill_level, total_offers, avg_b2b_salary)` for the offers gained by closing each gap.

    `profile` maps each technology to the job seeker's level. A required skill is a gap unless the profile meets or
    exceeds its level; a null level counts as 0. Each skill that is an offer's only gap gets a row, with totals that
    are cumulative over lower levels of the same technology. An additional row with a null technology is always
    present and covers the offers with no gaps. Offers without skills are excluded.
    """
    technologies = lit(list(profile)).cast("array<string>")
    levels = lit(list(profile.values())).cast("array<int>")

    def is_gap(skill: Column) -> Column:
        profile_level = try_element_at(
            map_from_arrays(technologies, levels), skill["technology"]
        )
        return profile_level.isNull() | (
            profile_level < zeroifnull(skill["skill_level"])
        )

    gaps = evaluate_once(
        col("tech_stack"),
        lambda skills: when(size(skills) > 0, F.filter(skills, is_gap)),
    )
    b2b_salary = evaluate_once(
        get_contract_entry(col("salary"), "b2b"),
        lambda e: when(upper(e["currency"]) == currency, midpoint(e)),
    )
    gap = get("gaps", 0)
    candidate_offers = with_pushdown_barrier(
        parse_offers(offers, "tech_stack"), gaps=gaps
    ).filter(array_size("gaps") <= 1)
    offer_gaps = parse_offers(candidate_offers, "salary").select(
        gap["technology"].alias("technology"),
        when(gap.isNotNull(), zeroifnull(gap["skill_level"])).alias("skill_level"),
        b2b_salary.alias("pay"),
        lit(1).alias("offers"),
    )
    no_gap_placeholder = offers.sparkSession.range(1, numPartitions=1).select(
        lit(0).alias("offers")
    )
    cumulative_window = Window.partitionBy("technology").orderBy("skill_level")
    return (
        offer_gaps.unionByName(no_gap_placeholder, allowMissingColumns=True)
        .groupBy("technology", "skill_level")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("pay").alias("pay"),
            count("pay").alias("priced"),
        )
        .select(
            "technology",
            "skill_level",
            F.sum("offers").over(cumulative_window).alias("total_offers"),
            try_divide(
                F.sum("pay").over(cumulative_window),
                F.sum("priced").over(cumulative_window),
            ).alias("avg_b2b_salary"),
        )
    )
