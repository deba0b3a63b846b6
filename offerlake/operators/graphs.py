"""Undirected graph algorithms implemented with joins and aggregations.

Each iteration is materialized to shared scratch storage. This truncates the lineage and gives an accurate size
for the node table joined to the edges: a small table is broadcast, otherwise high-degree nodes are salted.
"""

from itertools import count
from math import ceil, log, sqrt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    stack,
    struct,
    when,
    xxhash64,
)

from offerlake.operators.skew import lookup
from offerlake.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for `(source, target)` edges, labelling each component with one of its nodes.

    Each iteration contracts every node into the member of its neighbourhood with the smallest hash. Reseeding the
    hash each time shrinks any graph, including long chains, by a constant factor per iteration (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    source, target = col("source"), col("target")
    edges = materialize(edges.filter(source != target).select(source, target))
    components = edges.select(source.alias("node"), source.alias("component")).limit(0)
    contractions = []
    while not edges.isEmpty():
        pairs = stack(
            lit(4), source, target, target, source, source, source, target, target
        )
        sort_key = struct(xxhash64(lit(len(contractions)), "near"), "near")
        mapping = materialize(
            edges.select(pairs.alias("node", "near"))
            .groupBy("node")
            .agg(min_by("near", sort_key).alias("into"))
        )
        contractions.append(mapping)
        edges = materialize(
            _join_stored_tables(
                edges, mapping.toDF("source", "one"), mapping.toDF("target", "other")
            )
            .select(
                least("one", "other").alias("source"),
                greatest("one", "other").alias("target"),
            )
            .filter(source != target)
            .distinct()
        )
    for depth, mapping in enumerate(reversed(contractions)):
        if depth:
            resolved = lookup(
                mapping,
                components.toDF("into", "component"),
                ["into"],
                "left",
                is_stored=True,
            )
            mapping = materialize(
                resolved.select(
                    "node", coalesce("component", "into").alias("component")
                )
            )
        components = mapping.toDF("node", "component")
    return components


def _join_stored_tables(df: DataFrame, *tables: DataFrame) -> DataFrame:
    """Join each materialized table to `df`, using the table's first column as the join key."""
    for table in tables:
        df = lookup(df, table, table.columns[:1], is_stored=True)
    return df


def node_strengths(edges: DataFrame) -> DataFrame:
    """Compute each node's degree (`neighbours`) and `strength` from symmetric `(source, target, weight)` edges."""
    return edges.groupBy(col("source").alias("node")).agg(
        F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return `node_strengths` with each node's weighted PageRank `score`, accurate to a relative `tolerance`.

    The edges are symmetric, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies, which
    takes about a quarter of the iterations. Stops once the residuals guarantee every score is within tolerance.
    """
    edges = materialize(edges)
    nodes = materialize(node_strengths(edges))
    num_nodes, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    teleport = (1 - damping) / max(num_nodes, 1)
    initial_score = teleport + damping * col("strength") / (total_strength or 1)
    # Store momentum in a column rather than a literal so that every iteration reuses the same generated code.
    scores = nodes.withColumns(
        {"score": initial_score, "last_score": initial_score, "momentum": lit(1.0)}
    )
    agg_exprs = [F.sum(name).alias(name) for name in (*scores.columns[1:], "inflow")]
    momentum = col("momentum")
    unaccelerated_score = teleport + damping * col("inflow")
    updates = {
        "score": momentum * unaccelerated_score + (1 - momentum) * col("last_score"),
        "last_score": col("score"),
        "momentum": 1
        / (1 - damping**2 * when(momentum == 1, 0.5).otherwise(momentum / 4)),
        "residual": F.abs(unaccelerated_score - col("score")),
    }
    outflow = col("node").alias("source"), (col("score") / col("strength")).alias(
        "share"
    )
    inflow = col("target").alias("node"), (col("share") * col("weight")).alias("inflow")

    # The error decays at a known rate, which determines how many iterations to run between convergence checks.
    convergence_rate = (1 + sqrt(1 - damping**2)) / damping
    residual_ratio = 1 / tolerance
    while residual_ratio > 1:
        for _ in range(ceil(log(residual_ratio, convergence_rate))):
            contributions = _join_stored_tables(edges, scores.select(*outflow)).select(
                *inflow
            )
            totals = (
                contributions.unionByName(scores, allowMissingColumns=True)
                .groupBy("node")
                .agg(*agg_exprs)
            )
            scores = materialize(totals.withColumns(updates).drop("inflow"))
        residual_ratio = _compute_residual_ratio(scores, teleport, damping, tolerance)
    return scores.select(*nodes.columns, col("last_score").alias("score"))


def _compute_residual_ratio(
    scores: DataFrame, teleport: float, damping: float, tolerance: float
) -> float:
    """Return the largest residual-to-threshold ratio; at most 1 means every `last_score` is within tolerance.

    Residuals below a * teleport cause relative errors below a, and residuals below b * strength cause errors
    below b * strength / (1 - damping). Each term is allocated half of the relative tolerance.
    """
    min_share = scores.agg(F.min(col("last_score") / col("strength"))).scalar()
    threshold = tolerance / 2 * (teleport + (1 - damping) * min_share * col("strength"))
    return (
        scores.select((col("residual") / threshold).alias("excess"))
        .agg(F.max("excess"))
        .first()[0]
        or 0.0
    )


class _CommunityAssignment(NamedTuple):
    # (node, strength, community)
    members: DataFrame
    # (node, strength, community, other, weight): total edge weight from a node to its own and each adjacent community.
    ties: DataFrame
    # (community, volume): total strength of the community's members.
    volumes: DataFrame
    modularity: float


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Return high-modularity communities as `(node, strength, community)`, each labelled with its smallest node.

    As in the Louvain method, nodes move to the neighbouring community with the highest gain, and whole
    communities merge. Nodes move simultaneously, so a step that lowers modularity is rolled back and
    retried with fewer nodes. Stops when neither step changes modularity by `min_gain`, which therefore
    bounds the remaining gain from merging any two communities.
    """
    edges = materialize(edges)
    members = materialize(
        node_strengths(edges).select("node", "strength", col("node").alias("community"))
    )
    total_strength = float(members.agg(F.sum("strength")).first()[0] or 1)
    singletons = _CommunityAssignment(
        members,
        _compute_community_edge_weights(edges, members),
        members.select("community", col("strength").alias("volume")),
        0,
    )

    # Initially nodes may only join stronger nodes; otherwise two that select each other would just swap communities.
    is_stronger = struct("other_volume", "other") > struct("volume", "community")
    current = _evaluate_communities(
        edges, _reassign_nodes(singletons, total_strength, is_stronger), total_strength
    )
    num_buckets = 1
    for iteration in count():
        can_move = pmod(xxhash64(lit(iteration), "node"), lit(num_buckets)) == 0
        candidate = _evaluate_communities(
            edges, _reassign_nodes(current, total_strength, can_move), total_strength
        )
        modularity_delta = candidate.modularity - current.modularity
        current, num_buckets = (
            (candidate, num_buckets)
            if modularity_delta >= 0
            else (current, num_buckets * 2)
        )

        merges = materialize(_find_community_merges(current, total_strength))
        if (
            max(abs(modularity_delta), merges.agg(F.sum("gain")).first()[0] or 0)
            < min_gain
        ):
            break
        merged = lookup(current.members, merges, ["community"], "left", is_stored=True)
        current = _evaluate_communities(
            edges,
            merged.withColumn("community", coalesce("into", "community")),
            total_strength,
        )

    labels = current.members.groupBy("community").agg(F.min("node").alias("name"))
    return lookup(current.members, labels, ["community"]).select(
        "node", "strength", col("name").alias("community")
    )


def _evaluate_communities(
    edges: DataFrame, members: DataFrame, total_strength: float
) -> _CommunityAssignment:
    members = materialize(members.select("node", "strength", "community"))
    weights = materialize(_compute_community_edge_weights(edges, members))
    internal_weight = F.sum(when(col("community") == col("other"), col("weight")))
    stats = materialize(
        weights.groupBy("community").agg(
            F.sum("weight").alias("volume"), internal_weight.alias("inside")
        )
    )
    modularity = stats.agg(
        F.sum(col("inside") / total_strength - (col("volume") / total_strength) ** 2)
    ).first()[0]
    return _CommunityAssignment(
        members, weights, stats.drop("inside"), modularity or 0.0
    )


def _compute_community_edge_weights(edges: DataFrame, members: DataFrame) -> DataFrame:
    targets = members.select(
        col("node").alias("target"), col("community").alias("other")
    )
    weights = (
        _join_stored_tables(edges, targets)
        .select(col("source").alias("node"), "other", "weight")
        .union(members.select("node", "community", lit(0)))
        .groupBy("node", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    return _join_stored_tables(weights, members)


def _with_community_volumes(weights: DataFrame, volumes: DataFrame) -> DataFrame:
    return _join_stored_tables(weights, volumes, volumes.toDF("other", "other_volume"))


def _reassign_nodes(
    assignment: _CommunityAssignment, total_strength: float, can_move: Column
) -> DataFrame:
    """Assign each node to the community with the highest modularity gain: its own, or one allowed by `can_move`."""
    is_current = col("community") == col("other")
    volume_without_node = col("other_volume") - when(
        is_current, col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * (volume_without_node / total_strength)
    best_community = max_by("other", struct(gain, is_current, "other")).alias(
        "community"
    )
    return (
        _with_community_volumes(assignment.ties, assignment.volumes)
        .filter(is_current | can_move)
        .groupBy("node", "strength")
        .agg(best_community)
    )


def _find_community_merges(
    assignment: _CommunityAssignment, total_strength: float
) -> DataFrame:
    """Return `(community, into, gain)` for mutual best matches, which always include the highest-gain pair."""
    community_pairs = assignment.ties.filter(col("community") != col("other")).groupBy(
        "community", "other"
    )
    gain = 2 * (
        col("weight") / total_strength
        - (col("volume") / total_strength) * (col("other_volume") / total_strength)
    )
    pair_columns = least("community", "other").alias("into"), greatest(
        "community", "other"
    ).alias("community")
    return (
        _with_community_volumes(
            community_pairs.agg(F.sum("weight").alias("weight")), assignment.volumes
        )
        .filter(gain > 0)
        .groupBy("community")
        .agg(F.max(struct(gain.alias("gain"), *pair_columns)).alias("choice"))
        .groupBy("choice")
        .count()
        .filter(col("count") == 2)
        .select("choice.*")
    )
