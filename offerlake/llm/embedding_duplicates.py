"""Finds near-duplicate vectors with random-hyperplane LSH (Charikar, 2002), verified by exact cosine similarity.

Identical vectors are deduplicated first. Only ids are shuffled to find buckets with collisions, and full vectors
are sent only to those buckets. Each pair is counted in the first hash table where it collides, so links are
counted once without materializing the full list of pairs.

A large near-duplicate cluster would produce a skewed bucket in every table. By the triangle inequality, however,
vectors within half the threshold angle of a common centroid are all linked. Links within such a *clique* are
derived from its size, and its members are compared only with vectors outside it.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import acos, ceil, cos, log, log1p, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    greatest,
    isnull,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from offerlake.llm.components import min_value_per_component, find_local_roots
from offerlake.llm.tiles import assign_tiles, find_close_pairs, map_tiles
from offerlake.operators.skew import lookup
from offerlake.session import materialize

_HASH_BATCH_ROWS = 1_000
# Clique detection runs only on buckets with more vectors than this.
_LARGE_BUCKET_THRESHOLD = 32


@dataclass(frozen=True)
class Hyperplanes:
    """`tables` sets of `bits` random hyperplanes. Each task regenerates them deterministically from the seed."""

    tables: int
    bits: int
    seed: int = 0

    @classmethod
    def for_search(
        cls, n_vectors: int, threshold: float, miss_rate: float
    ) -> "Hyperplanes":
        """Choose enough bits to separate most unrelated vectors and enough tables to find pairs at the threshold."""
        bits = ceil(log2(max(n_vectors, 1))) + 4
        collision_prob = min((1 - acos(threshold) / pi) ** bits, 1 - miss_rate)
        return cls(ceil(log(miss_rate) / log1p(-collision_prob)), bits)

    def normals(self, dimensions: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (dimensions, self.tables * self.bits)
        )


class _HyperplaneHasher:
    """Computes LSH signatures indexed by `[vector, table]`, caching the hyperplanes for the most recent dimension."""

    def __init__(self, planes: Hyperplanes):
        self._planes = planes
        self._normals = np.empty((0, 0))

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        if len(self._normals) != vectors.shape[1]:
            self._normals = self._planes.normals(vectors.shape[1])
        signs = (vectors @ self._normals > 0).reshape(
            len(vectors), self._planes.tables, self._planes.bits
        )
        return signs @ (1 << np.arange(self._planes.bits))


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    miss_rate: float = 1e-4,
    tile_side: int = 512,
) -> DataFrame:
    """Return `n_links`, `component_id` (the smallest reachable id) and `kept` for each `(vec_id, embedding)` row.

    Rows are linked if their cosine similarity, in double precision, is at least `threshold`. There are no false
    positives. A pair exactly at the threshold is missed with probability `miss_rate`, and more similar pairs far
    less often. Null, empty and zero vectors, and vectors with null or non-finite elements, have no links. Vectors
    of different dimensions are never linked. Duplicate rows link to each other, and null ids sort last.
    `tile_side` limits how many vectors in a large bucket are compared at once and does not affect the result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError(
            "The threshold must lie in (0, 1], and the miss rate in (0, 1)"
        )
    vector = col("embedding")
    digest = when(
        _is_valid_vector(vector),
        struct(xxhash64(vector), xxhash64(size(vector), vector)),
    )
    rank = struct(
        isnull("vec_id").alias("is_null"), col("vec_id").cast("long").alias("vec_id")
    )
    rows = embeddings.select(rank.alias("rank"), digest.alias("digest"), vector)
    unique_vectors = materialize(
        rows.filter(col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(F.min("rank").alias("value"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    hasher = _HyperplaneHasher(
        Hyperplanes.for_search(unique_vectors.count(), threshold, miss_rate)
    )
    edges = materialize(
        _build_similarity_edges(
            unique_vectors.select("node", "copies", "embedding"),
            hasher,
            threshold,
            tile_side,
        )
    )

    link_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    components = min_value_per_component(
        unique_vectors,
        edges.filter("source != target").select("source", "target").distinct(),
    )
    groups = (
        unique_vectors.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
            coalesce("least", "value").alias("first"),
        )
    )
    min_rank = coalesce("first", "rank")
    return lookup(
        rows.drop("embedding"), groups.filter("n_links > 0"), ["digest"], "left"
    ).select(
        "rank.vec_id",
        zeroifnull("n_links").alias("n_links"),
        min_rank.vec_id.alias("component_id"),
        (min_rank == col("rank")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    """Check that a vector is nonzero and has no null or non-finite elements.

    NaN sorts above infinity, so checking the minimum and maximum is enough to detect non-finite values.
    """
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return is_finite & ((min_value != 0) | (max_value != 0)) & ~exists(vector, isnull)


def _build_similarity_edges(
    vectors: DataFrame, hasher: _HyperplaneHasher, threshold: float, tile_side: int
) -> DataFrame:
    """Return `(source, target, links)` edges spanning each component. `links` sums to each source's link count."""
    signatures = materialize(
        vectors.mapInArrow(
            partial(_compute_signatures, hasher=hasher),
            "node long, length int, signs array<long>",
        )
    )
    cliques = materialize(
        _find_cliques(_build_bucket_entries(signatures), vectors, threshold)
    )
    clique_totals = cliques.groupBy("clique").agg(
        F.min("node").alias("target"), F.sum("copies").alias("total")
    )
    clique_edges = lookup(cliques, clique_totals, ["clique"]).select(
        "node", "target", col("total") - col("copies")
    )

    # Members of each bucket's largest clique can be matched by probes, but do not act as probes themselves.
    entries = _build_bucket_entries(
        signatures.join(cliques.drop("copies"), "node", "left")
    )
    clique_sizes = entries.dropna().groupBy("bucket", "clique").count()
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        max_by("clique", "count").alias("largest")
    )
    is_probe = ~(col("clique") == col("largest")).eqNullSafe(True)
    role_columns = {
        "is_member": lit(True),
        "is_probe": is_probe,
        "order": when(is_probe, col("node")).otherwise(2**63 - 1),
        "clique": coalesce("clique", -1 - col("node")),
    }
    tiled = assign_tiles(
        lookup(entries, largest_cliques, ["bucket"], "left")
        .withColumns(role_columns)
        .drop("largest"),
        tile_side,
    )
    verify = partial(_verify_candidate_pairs, hasher=hasher, threshold=threshold)
    return map_tiles(
        tiled.join(vectors, "node"), verify, "source long, target long, links long"
    ).union(clique_edges)


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], hasher: _HyperplaneHasher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _HASH_BATCH_ROWS):
            for group, unit_vectors in _group_by_dimension(
                batch.slice(start, _HASH_BATCH_ROWS)
            ):
                lengths = group["embedding"].value_lengths()
                signatures = pa.array(list(hasher(unit_vectors)))
                yield pa.record_batch(
                    {"node": group["node"], "length": lengths, "signs": signatures}
                )


def _build_bucket_entries(signatures: DataFrame) -> DataFrame:
    entries = signatures.select("*", posexplode("signs").alias("table", "signature"))
    return entries.withColumn("bucket", xxhash64("length", "table", "signature")).drop(
        "length", "signs", "signature"
    )


def _find_cliques(
    entries: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return clique assignments as `(node, copies, clique)`.

    Vectors are grouped by the most frequent leader (minimum node id) of their large buckets. Only those within
    half the threshold angle of their group's centroid are retained.
    """

    def dot(left: str, right: str) -> Column:
        return aggregate(
            zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
        )

    leaders = (
        entries.groupBy("bucket")
        .agg(when(count("*") > _LARGE_BUCKET_THRESHOLD, F.min("node")).alias("leader"))
        .dropna()
    )
    candidates = materialize(
        lookup(entries, leaders, ["bucket"])
        .groupBy("node")
        .agg(mode("leader", deterministic=True).alias("clique"))
        .join(vectors, "node")
        .withColumn(
            "scale",
            greatest(array_max("embedding"), -array_min("embedding")).cast("double"),
        )
        .select(
            "node",
            "copies",
            "clique",
            transform("embedding", lambda x: x / col("scale")).alias("vector"),
        )
    )
    centroids = (
        candidates.select("clique", posexplode("vector").alias("place", "value"))
        .groupBy("clique", "place")
        .agg(avg("value").alias("value"))
        .groupBy("clique")
        .agg(
            sort_array(collect_list(struct("place", "value")))["value"].alias("centre")
        )
    )
    # The epsilon defers borderline pairs, which are sensitive to rounding error, to the exact comparison.
    min_dot_product = (cos(acos(threshold) / 2) + 1e-9) * sqrt(
        dot("vector", "vector") * dot("centre", "centre")
    )
    return (
        lookup(candidates, centroids, ["clique"])
        .filter(dot("vector", "centre") > min_dot_product)
        .drop("vector", "centre")
    )


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, hasher: _HyperplaneHasher, threshold: float
) -> pa.RecordBatch:
    """Return a link count and an edge to the local component root for each vector with links counted in these tiles."""
    edge_batches = []
    for group, unit_vectors in _group_by_dimension(tiles):
        nodes, copies, tables, cliques = (
            group[name].to_numpy() for name in ("node", "copies", "table", "clique")
        )
        pairs = find_close_pairs(
            group,
            group["order"].to_numpy(),
            lambda a, b: unit_vectors[a] @ unit_vectors[b].T >= threshold,
        )
        left, right = _filter_first_collisions(
            pairs[:, cliques[pairs[0]] != cliques[pairs[1]]],
            tables,
            hasher(unit_vectors),
        )
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        columns = [
            nodes,
            nodes[find_local_roots(len(nodes), left, right)],
            link_counts.astype(np.int64),
        ]
        edge_batches.append(
            pa.record_batch(
                [column[link_counts > 0] for column in columns],
                ["source", "target", "links"],
            )
        )
    return pa.concat_batches(edge_batches)


def _filter_first_collisions(
    pairs: np.ndarray, tables: np.ndarray, signatures: np.ndarray
) -> np.ndarray:
    """Deduplicate pairs across hash tables by keeping each only in the first table where its signatures collide."""
    first_collisions = []
    for table, column in enumerate(signatures.T):
        is_collision = column[pairs[0]] == column[pairs[1]]
        first_collisions.append(pairs[:, is_collision & (tables[pairs[0]] == table)])
        pairs = pairs[:, ~is_collision]
    return np.concatenate(first_collisions, axis=1)


def _group_by_dimension(
    rows: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and unit vectors for each dimension. Vectors are scaled first to avoid overflow in the norm."""
    lengths = rows["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        vectors = (
            group["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        yield group, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
