"""Tiled pairwise comparison within hash buckets, so that no task has to hold an entire large bucket.

Each bucket contains members, and probes that are matched against those members. The member-by-probe matrix is
split into bounded-size tiles that are distributed across the cluster. Each pair belongs to exactly one tile, where
comparisons are vectorized: pairs are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from offerlake.llm.batches import (
    frees_memory,
    sizes_to_offsets,
    find_run_boundaries,
    rebatch_by_key,
)
from offerlake.operators.skew import lookup

_BLOCK_ROWS = 2_000


def assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Replicate each `(bucket, node, is_member, is_probe, ...)` entry to every `tile` it belongs to.

    A tile holds up to roughly `tile_side` members and `tile_side` probes. Buckets with no pairs are dropped.
    """
    block_counts = [
        ceil(count_if(role) / tile_side).alias(f"{role}_blocks")
        for role in ("is_member", "is_probe")
    ]
    n_rows = col("is_member_blocks")
    n_columns = col("is_probe_blocks")
    grid_shapes = entries.groupBy("bucket").agg(*block_counts, count("*").alias("size"))
    grid_shapes = grid_shapes.filter((col("size") > 1) & (n_rows * n_columns > 0)).drop(
        "size"
    )

    member_row = when(col("is_member"), pmod(xxhash64("node"), n_rows))
    probe_column = when(col("is_probe"), pmod(xxhash64("node"), n_columns))
    row_cells = transform(
        sequence(lit(0), n_columns - 1), lambda column: member_row * n_columns + column
    )
    column_cells = transform(
        sequence(lit(0), n_rows - 1), lambda row: row * n_columns + probe_column
    )
    cell = col("cell")
    tile_exprs = {
        "tile": xxhash64("bucket", cell),
        "is_member": member_row.eqNullSafe(floor(cell / n_columns)),
        "is_probe": probe_column.eqNullSafe(cell % n_columns),
    }
    return (
        lookup(entries, grid_shapes, ["bucket"])
        .withColumn("cell", explode(array_union(row_cells, column_cells)))
        .filter(cell.isNotNull())
        .withColumns(tile_exprs)
        .select("tile", *entries.drop("bucket").columns)
    )


def map_tiles(
    tiled: DataFrame, verify: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Repartition the entries by tile and apply `verify` to batches of complete tiles."""

    @frees_memory
    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(verify, rebatch_by_key(batches, "tile", _BLOCK_ROWS))

    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_batches, schema)
    )


def find_close_pairs(
    block: pa.RecordBatch, sort_keys: np.ndarray, are_close: Callable[..., np.ndarray]
) -> np.ndarray:
    """Return the row indices of close (probe, member) pairs within each tile, where the probe has the smaller sort key.

    `are_close` takes the row indices of a tile's probes and members and returns a boolean matrix.
    """
    is_probe, is_member = (
        block[role].to_numpy(zero_copy_only=False) for role in ("is_probe", "is_member")
    )
    bounds = find_run_boundaries(block["tile"].to_numpy())
    all_probes = np.flatnonzero(is_probe)
    all_members = np.flatnonzero(is_member)
    pairs = [np.empty((2, 0), np.int64)]
    for probes, members in zip(
        pairwise(sizes_to_offsets(is_probe)[bounds]),
        pairwise(sizes_to_offsets(is_member)[bounds]),
    ):
        probes = all_probes[slice(*probes)]
        members = all_members[slice(*members)]
        probe_indices, member_indices = are_close(probes, members).nonzero()
        pairs.append((probes[probe_indices], members[member_indices]))
    pairs = np.concatenate(pairs, axis=1)
    return pairs[:, sort_keys[pairs[0]] < sort_keys[pairs[1]]]
