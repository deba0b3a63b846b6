"""Technology co-occurrence and frequent itemset mining.

Combinations are generated within each offer's skill list, never across offers. Offers with identical
lists are first aggregated into a single weighted row.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    stack,
)

from offerlake.functions.text import digest
from offerlake.operators.offers import (
    with_pushdown_barrier,
    technology_names,
    parse_offers,
)
from offerlake.operators.skew import lookup
from offerlake.session import materialize

MAX_STACK_SIZE = 4
STACK_COLUMNS = tuple(
    f"technology_{position}" for position in range(1, MAX_STACK_SIZE + 1)
)

# Skill lists longer than this are repartitioned to spread their combinations across tasks.
_LONG_LIST_THRESHOLD = 16


def aggregate_skill_lists(offers: DataFrame) -> DataFrame:
    """Count `offers` per distinct, non-empty, sorted `technologies` list."""
    skill_lists = with_pushdown_barrier(
        parse_offers(offers, "tech_stack"), technologies=technology_names()
    )
    counts = (
        skill_lists.filter(F.size("technologies") > 0)
        .groupBy("technologies")
        .agg(count("*").alias("offers"))
    )
    return materialize(counts)


def count_technologies(skill_lists: DataFrame) -> DataFrame:
    """Count `offers` per `technology` from the output of `aggregate_skill_lists`."""
    exploded = skill_lists.select(explode("technologies").alias("technology"), "offers")
    return exploded.groupBy("technology").agg(F.sum("offers").alias("offers"))


def count_technology_pairs(skill_lists: DataFrame) -> DataFrame:
    """Count `offers` per technology pair, where `technology_1` sorts before `technology_2`."""
    return _count_support(_extend_stacks(_init_stacks(skill_lists), 2), 2)


def build_technology_edges(offers: DataFrame) -> DataFrame:
    """Build the technology co-occurrence graph as `(source, target, weight)` edges in both directions."""
    return to_bidirectional_edges(count_technology_pairs(aggregate_skill_lists(offers)))


def to_bidirectional_edges(pairs: DataFrame) -> DataFrame:
    """Convert the output of `count_technology_pairs` to `(source, target, weight)` edges, one per direction."""
    first = col("technology_1")
    second = col("technology_2")
    endpoints = stack(lit(2), first, second, second, first).alias("source", "target")
    return pairs.select(endpoints, col("offers").alias("weight"))


def find_frequent_pairs(offers: DataFrame, min_offers: int = 5) -> DataFrame:
    """Find pairs listed in at least `min_offers` offers, with their lift (observed / expected co-occurrence)."""
    skill_lists = aggregate_skill_lists(offers)
    frequent_technologies = materialize(
        count_technologies(skill_lists).filter(col("offers") >= min_offers)
    )
    pairs = materialize(
        count_technology_pairs(
            _prune_skill_lists(skill_lists, frequent_technologies)
        ).filter(col("offers") >= min_offers)
    )
    pairs = pairs.toDF("technology_a", "technology_b", "both_offers")
    for suffix in "ab":
        pairs = lookup(
            pairs,
            frequent_technologies.toDF(f"technology_{suffix}", f"offers_{suffix}"),
            [f"technology_{suffix}"],
            is_stored=True,
        )
    total_offers = skill_lists.agg(F.sum("offers").cast("double")).scalar()
    lift = (
        col("both_offers")
        * total_offers
        / (col("offers_a").cast("double") * col("offers_b"))
    )
    return pairs.select(
        "technology_a",
        "technology_b",
        "both_offers",
        "offers_a",
        "offers_b",
        lift.alias("lift"),
    )


def frequent_stacks(
    offers: DataFrame, min_offers: int = 5, inverse_min_support: int = 500
) -> DataFrame:
    """Find frequent sets of two to four technologies.

    A stack must appear in at least `min_offers` offers and in at least `1 / inverse_min_support` of the offers
    with skills. As in the Apriori algorithm, only frequent stacks are extended, one technology at a time.
    FP-growth has no itemset size limit and would enumerate every subset of a long, frequently duplicated list.
    """
    skill_lists = aggregate_skill_lists(offers)
    total_offers = skill_lists.agg(F.sum("offers")).first()[0] or 1
    is_frequent = col("offers") >= max(
        min_offers, -(-total_offers // inverse_min_support)
    )
    candidates = _init_stacks(
        _prune_skill_lists(
            skill_lists, count_technologies(skill_lists).filter(is_frequent)
        )
    )
    frequent_by_size = []
    for size in range(2, MAX_STACK_SIZE + 1):
        candidates = _extend_stacks(candidates, size)
        if frequent_by_size:
            # Apriori pruning: a frequent stack must still be frequent without its first technology.
            suffixes = (
                frequent_by_size[-1]
                .select(*STACK_COLUMNS[: size - 1])
                .toDF(*STACK_COLUMNS[1:size])
            )
            candidates = lookup(
                candidates, suffixes, suffixes.columns, "left_semi", is_stored=True
            )
        frequent_by_size.append(
            materialize(_count_support(candidates, size).filter(is_frequent))
        )
        candidates = lookup(
            candidates,
            frequent_by_size[-1],
            STACK_COLUMNS[:size],
            "left_semi",
            is_stored=True,
        )
    stacks = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        frequent_by_size,
    )
    return stacks.select(
        *STACK_COLUMNS,
        F.size(array_compact(array(*STACK_COLUMNS))).alias("stack_size"),
        col("offers").alias("total_offers"),
        (col("offers") / total_offers).alias("support"),
    )


def _prune_skill_lists(
    skill_lists: DataFrame, frequent_technologies: DataFrame
) -> DataFrame:
    """Drop infrequent technologies from the skill lists and re-aggregate, since many lists become identical."""
    list_id = digest("technologies").alias("list_id")
    exploded = skill_lists.select(list_id, "offers", "technologies").withColumn(
        "technology", explode("technologies")
    )
    return materialize(
        lookup(
            exploded.drop("technologies"),
            frequent_technologies.select("technology"),
            ["technology"],
            "left_semi",
        )
        .groupBy("list_id", "offers")
        .agg(sort_array(collect_list("technology")).alias("technologies"))
        .groupBy("technologies")
        .agg(F.sum("offers").alias("offers"))
    )


def _init_stacks(skill_lists: DataFrame) -> DataFrame:
    """Explode each skill list into `technology_1`, with the technologies that follow it in `rest`."""
    skill_lists = skill_lists.withColumnRenamed("technologies", "rest")
    is_long = F.size("rest") > _LONG_LIST_THRESHOLD
    num_partitions = int(
        skill_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    long_list_stacks = _extend_stacks(skill_lists.filter(is_long), 1).repartition(
        num_partitions, "technology_1", "rest"
    )
    return _extend_stacks(skill_lists.filter(~is_long), 1).union(long_list_stacks)


def _extend_stacks(stacks: DataFrame, size: int) -> DataFrame:
    """Extend each stack to `size` technologies, producing one row per technology in its `rest` column."""
    extended = stacks.select(
        "*", posexplode("rest").alias("index", STACK_COLUMNS[size - 1])
    )
    return extended.withColumn(
        "rest", F.slice("rest", col("index") + 2, F.size("rest"))
    ).drop("index")


def _count_support(stacks: DataFrame, size: int) -> DataFrame:
    return stacks.groupBy(*STACK_COLUMNS[:size]).agg(F.sum("offers").alias("offers"))
