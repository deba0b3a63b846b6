"""Suggest the technologies most likely to be missing from a skill list, using association rules.

A rule measures how often offers that list one technology also list another. A candidate's score is the sum of
its rules' confidences over the visible skills, and the most requested technologies fill any remaining slots.
A list duplicated across many offers says little about other lists, so it is down-weighted in the rules. Instead,
it provides completions for requests that are missing exactly one of its technologies.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_except,
    array_repeat,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    isnotnull,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from offerlake.models.holdout import HoldoutMetrics
from offerlake.operators.offers import (
    with_pushdown_barrier,
    technology_names,
    parse_offers,
)
from offerlake.operators.skew import lookup, with_global_row_number
from offerlake.operators.stacks import (
    to_bidirectional_edges,
    count_technology_pairs,
    count_technologies,
    aggregate_skill_lists,
)
from offerlake.session import materialize

NUM_SUGGESTIONS = 5

# Smoothing term added to a technology's offer count, so a rule seen once or twice doesn't get high confidence.
_PRIOR_OFFERS = 10

# Number of technologies treated as common, and number of lists scored per task. Neither affects the results.
_COMMON_TECHNOLOGIES = 2_000
_LISTS_PER_TASK = 5_000


class SkillRules(NamedTuple):
    # (source, target, confidence)
    rules: DataFrame
    # (source, target, confidence), where the source is the hash of a duplicated list without the target.
    completions: DataFrame
    # (technology, offers, place)
    demand: DataFrame


def train(offers: DataFrame, min_confidence: float = 0.01) -> SkillRules:
    """Mine all association rules with a confidence of at least `min_confidence`."""
    skill_lists = aggregate_skill_lists(offers)
    log_weighted = skill_lists.withColumn("offers", floor(log2("offers")) + 1)
    edges = to_bidirectional_edges(materialize(count_technology_pairs(log_weighted)))
    rules = (
        lookup(
            edges, count_technologies(log_weighted).toDF("source", "offers"), ["source"]
        )
        .select("source", "target", _confidence(col("weight")))
        .filter(col("confidence") >= min_confidence)
    )
    duplicated_lists = skill_lists.filter(col("offers") > 1).withColumn(
        "whole", _list_hash("technologies")
    )
    completions = duplicated_lists.withColumn("target", explode("technologies")).select(
        col("whole").bitwiseXOR(xxhash64("target")).alias("source"),
        "target",
        _confidence(col("offers")),
    )
    return SkillRules(
        rules,
        completions,
        with_global_row_number(
            count_technologies(skill_lists), -col("offers"), "technology"
        ),
    )


def suggest(model: SkillRules, requests: DataFrame) -> DataFrame:
    """Add `suggestions`, best first, and the `most_requested` baseline to rows of `(offer_id, visible)` skills."""
    requests = materialize(requests)
    # Score each distinct list once: a common list has both many requests and many completions.
    skill_lists = materialize(
        requests.select("visible")
        .distinct()
        .withColumn("list_id", monotonically_increasing_id())
    )
    # Break ties by hash to avoid a bias towards names that sort first.
    sort_key = struct(
        (-col("score")).alias("rank"), xxhash64("target").alias("tie"), "target"
    )
    ranked = (
        _compute_rule_votes(model, skill_lists)
        .groupBy("list_id", "target")
        .agg(
            F.sum("confidence").alias("score"),
            bool_or(isnull("confidence")).alias("is_visible"),
        )
        .filter(~col("is_visible"))
        .groupBy("list_id")
        .agg(
            F.slice(sort_array(collect_list(sort_key)), 1, NUM_SUGGESTIONS)[
                "target"
            ].alias("by_rules")
        )
    )

    # A list needs only enough top technologies to fill its suggestions once its own skills are excluded.
    lists_with_depth = skill_lists.withColumn(
        "depth", size("visible") + NUM_SUGGESTIONS
    )
    ranks = explode(sequence(lit(1).cast("long"), "depth")).alias("place")
    popular = (
        lookup(
            lists_with_depth.select("depth").distinct().select("depth", ranks),
            model.demand,
            ["place"],
        )
        .groupBy("depth")
        .agg(
            sort_array(collect_list(struct("place", "technology")))["technology"].alias(
                "popular"
            )
        )
    )

    def take_top_missing(*candidate_columns: str) -> Column:
        candidates = concat(*[coalesce(name, array()) for name in candidate_columns])
        return F.slice(array_except(candidates, "visible"), 1, NUM_SUGGESTIONS)

    output_columns = take_top_missing("by_rules", "popular").alias(
        "suggestions"
    ), take_top_missing("popular").alias("most_requested")
    suggestions = lookup(
        lists_with_depth.join(ranked, "list_id", "left"), popular, ["depth"], "left"
    ).select("visible", *output_columns)
    return lookup(requests, suggestions, ["visible"], "left").select(
        *requests.columns, "suggestions", "most_requested"
    )


def hold_out_one_skill(offers: DataFrame, min_skills: int = 3) -> DataFrame:
    """Build a test set: each offer's first technology by name is the `hidden_technology`, and the rest are `visible`."""
    skill_lists = with_pushdown_barrier(
        parse_offers(offers, "tech_stack"), names=technology_names()
    ).filter(size("names") >= min_skills)
    hidden = get("names", 0)
    visible = F.slice("names", 2, size("names"))
    return skill_lists.select(
        "offer_id", hidden.alias("hidden_technology"), visible.alias("visible")
    )


def quality(predictions: DataFrame) -> HoldoutMetrics:
    """Compare the suggestions' hit rate on the held-out technology with the most-requested baseline."""
    hit_rates = [
        avg(array_contains(name, col("hidden_technology")).cast("double"))
        for name in ("suggestions", "most_requested")
    ]
    return HoldoutMetrics("hit rate", *predictions.agg(count("*"), *hit_rates).first())


def _compute_rule_votes(model: SkillRules, skill_lists: DataFrame) -> DataFrame:
    """Return `(list_id, target, confidence)` for every rule and completion that matches a distinct skill list.

    Nearly all votes come from the rules of common technologies. Those rules are few enough to broadcast, so they
    are joined after repartitioning by `list_id`, and their votes are aggregated without a shuffle.
    """
    sources = model.demand.select(col("technology").alias("source"), "place")
    # Map each skill to itself with a null confidence, which excludes visible skills from the suggestions.
    self_rules = sources.withColumn("target", col("source"))
    rules = materialize(
        lookup(model.rules, sources, ["source"], "left").unionByName(
            self_rules, allowMissingColumns=True
        )
    )
    is_common = (col("place") <= _COMMON_TECHNOLOGIES).eqNullSafe(True)
    vote = struct("target", "confidence").alias("vote")

    skills = skill_lists.select("list_id", explode("visible").alias("source"))
    rare_skill_votes = lookup(skills, rules.filter(~is_common), ["source"]).select(
        "list_id", vote
    )
    # Repeat each completion vote once per skill, so it weighs as much as all the list's skills combined.
    completion_votes = (
        skill_lists.select(
            "list_id",
            _list_hash("visible").alias("source"),
            size("visible").alias("skills"),
        )
        .join(model.completions, "source")
        .select("list_id", explode(array_repeat(vote, col("skills"))).alias("vote"))
    )

    # Set the partition count explicitly: Spark would size tasks by the small input and ignore the join's fan-out.
    num_partitions = max(
        ceil(skill_lists.count() / _LISTS_PER_TASK),
        skill_lists.sparkSession.sparkContext.defaultParallelism,
    )
    repartitioned = skills.unionByName(
        rare_skill_votes.union(completion_votes), allowMissingColumns=True
    ).repartition(num_partitions, "list_id")
    return (
        lookup(
            repartitioned,
            rules.filter(is_common).select("source", vote.alias("common_vote")),
            ["source"],
            "left",
        )
        .select("list_id", coalesce("vote", "common_vote").alias("vote"))
        .filter(isnotnull("vote"))
        .select("list_id", "vote.*")
    )


def _confidence(support: Column) -> Column:
    """Compute smoothed confidence as a decimal, so sums are order-independent and equal lists get equal suggestions."""
    return (
        (support / (col("offers") + _PRIOR_OFFERS))
        .cast("decimal(8,7)")
        .alias("confidence")
    )


def _list_hash(names: str) -> Column:
    """Hash an array as the XOR of its elements' hashes, so removing an element takes a single XOR."""
    return aggregate(
        names, lit(0).cast("long"), lambda acc, name: acc.bitwiseXOR(xxhash64(name))
    )
