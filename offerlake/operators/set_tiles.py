"""Tiled set similarity search within buckets, without loading a whole large bucket into one task.

Each bucket's matrix of query sets (searchers) by members is split into tiles distributed across the cluster. Each
pair belongs to one tile of its bucket and is scored there as a matrix cell, so pairs are never materialized as rows.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from offerlake.operators.skew import lookup

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of query sets, and of members, per tile.
_TILE_SIZE = 1_000
_HASH_BATCH_SIZE = 2_000


def closest_members(
    searchers: DataFrame, members: DataFrame, sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Return `(id, partner_id)`: each query set's best match per tile from another owner, if it meets the threshold.

    `searchers` and `members` are `(bucket, id)`, and `sets` is `(id, owner, size, hashes)`. Hashes of elements
    that no pair shares may be omitted, since the Jaccard index takes set sizes from `size`.
    """
    is_searcher = col("is_searcher")
    entries = searchers.withColumn("is_searcher", lit(True)).union(
        members.withColumn("is_searcher", lit(False))
    )
    grid_shapes = entries.groupBy("bucket").agg(
        ceil(count_if(is_searcher) / _TILE_SIZE).alias("rows"),
        ceil(count_if(~is_searcher) / _TILE_SIZE).alias("columns"),
    )

    def explode_tile_indices(count_column: str, is_partitioned: Column) -> Column:
        hashed_index = array(pmod(xxhash64("id"), count_column))
        all_indices = sequence(lit(0), col(count_column) - 1)
        return explode(when(is_partitioned, hashed_index).otherwise(all_indices))

    def find_best_matches(tile: pa.Table) -> pa.Table:
        left = tile.filter(tile["is_searcher"])
        right = tile.filter(pc.invert(tile["is_searcher"]))
        if not (len(left) and len(right)):
            return pa.table({"id": left["id"][:0], "partner_id": right["id"][:0]})
        intersection_sizes = _compute_intersection_sizes(
            left["hashes"], right["hashes"]
        )
        similarity = intersection_sizes / (
            np.add.outer(left["size"].to_numpy(), right["size"].to_numpy())
            - intersection_sizes
        )
        similarity[
            np.equal.outer(left["owner"].to_numpy(), right["owner"].to_numpy())
        ] = 0
        best_matches = pa.table(
            {
                "id": left["id"],
                "partner_id": right["id"].take(similarity.argmax(axis=1)),
            }
        )
        return best_matches.filter(similarity.max(axis=1) >= min_similarity)

    return (
        lookup(entries, grid_shapes.filter(least("rows", "columns") > 0), ["bucket"])
        .join(sets, "id")
        .withColumn("row", explode_tile_indices("rows", is_searcher))
        .withColumn("column", explode_tile_indices("columns", ~is_searcher))
        .groupBy("bucket", "row", "column")
        .applyInArrow(
            find_best_matches, sets.select("id", col("id").alias("partner_id")).schema
        )
    )


def _compute_intersection_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Count the hashes shared by each pair of left and right sets."""
    shared_hashes = np.intersect1d(
        pc.list_flatten(left).to_numpy(), pc.list_flatten(right).to_numpy()
    )
    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_hashes), _HASH_BATCH_SIZE):
        hashes = pa.array(shared_hashes[start : start + _HASH_BATCH_SIZE])
        intersection_sizes += (
            _build_incidence_matrix(left, hashes)
            @ _build_incidence_matrix(right, hashes).T
        )
    return intersection_sizes


def _build_incidence_matrix(sets: pa.ChunkedArray, hashes: pa.Array) -> np.ndarray:
    """Build a matrix with a row per set and a column per hash, with a 1 where the set contains the hash."""
    column_indices = pc.index_in(pc.list_flatten(sets), hashes)
    matrix = np.zeros((len(sets), len(hashes)), np.float32)
    matrix[
        pc.list_parent_indices(sets).filter(column_indices.is_valid()).to_numpy(),
        column_indices.drop_null().to_numpy(),
    ] = 1
    return matrix
