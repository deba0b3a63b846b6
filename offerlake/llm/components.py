"""Connected components for near-duplicate graphs, which are skewed: a few huge components and many small ones."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from offerlake.operators.skew import lookup
from offerlake.session import materialize


def min_value_per_component(
    values_df: DataFrame, edges_df: DataFrame, edges_per_task: int = 250_000
) -> DataFrame:
    """Return `(node, least)` for nodes with an edge, where `least` is the minimum `value` in the node's component.

    `values_df` holds `(node, value)` rows and `edges_df` holds undirected `(source, target)` edges. Node ids are longs.
    In each iteration, every task contracts its partition of the edges into star graphs. A node that appears in stars
    from several tasks connects their centres, producing the edges for the next iteration. A high-degree node is
    therefore spread across tasks and contributes only one row per task to the shuffle.
    """
    contractions, edges_df = [], materialize(edges_df.select("source", "target"))
    while num_edges := edges_df.count():
        # Reseed the node order in each iteration so that long chains don't shrink by only one edge at a time.
        order_cols = [
            xxhash64(lit(len(contractions)), name).alias(f"{name}_order")
            for name in edges_df.columns
        ]
        partitioned_df = edges_df.coalesce(ceil(num_edges / edges_per_task)).select(
            "*", *order_cols
        )
        stars_df = materialize(
            partitioned_df.mapInArrow(
                _EdgeContractor(edges_per_task), "node long, centre long, order long"
            )
        )
        parents_df = stars_df.groupBy("node").agg(
            min_by("centre", "order").alias("into")
        )
        contractions.append(parents_df)
        cross_edges_df = (
            stars_df.join(parents_df, "node")
            .filter(col("centre") != col("into"))
            .select("centre", "into")
        )
        edges_df = materialize(
            cross_edges_df.toDF("source", "target")
            .distinct()
            .orderBy("target", "source")
        )

    components_df = (
        contractions.pop() if contractions else edges_df.toDF("node", "into")
    )
    for parents_df in reversed(contractions):
        resolved_df = lookup(
            parents_df, components_df.toDF("into", "last"), ["into"], "left"
        )
        components_df = resolved_df.select(
            "node", coalesce("last", "into").alias("into")
        )
    members_df = materialize(
        values_df.groupBy("node")
        .agg(F.min("value").alias("value"))
        .join(components_df, "node")
    )
    return lookup(
        members_df,
        members_df.groupBy("into").agg(F.min("value").alias("least")),
        ["into"],
    ).select("node", "least")


def find_local_roots(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's component, given edges between `sources` and `targets`."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        sources, targets = roots[sources], roots[targets]
        sources, targets = sources[sources != targets], targets[sources != targets]
    return roots


class _EdgeContractor:
    """Contracts a partition's edges into star graphs, buffering a bounded number of edges at a time."""

    def __init__(self, edges_per_task: int):
        self._limit = edges_per_task

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= 2 * self._limit:
                yield self._stars(pa.concat_batches(pending))
                pending = []
        if pending:
            yield self._stars(pa.concat_batches(pending))

    @staticmethod
    def _stars(edges: pa.RecordBatch) -> pa.RecordBatch:
        sort_keys = np.concatenate([edges["source_order"], edges["target_order"]])
        sort_keys, first_indices, endpoints = np.unique(
            sort_keys, return_index=True, return_inverse=True
        )
        nodes = np.concatenate([edges["source"], edges["target"]])[first_indices]
        roots = find_local_roots(len(nodes), *endpoints.reshape(2, -1))
        return pa.record_batch(
            {"node": nodes, "centre": nodes[roots], "order": sort_keys[roots]}
        )
