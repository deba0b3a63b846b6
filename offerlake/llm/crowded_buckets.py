"""Splits fingerprint buckets skewed by large near-duplicate clusters to reduce the number of candidate pairs.

Fingerprints in a cluster differ in some high-variance bits. If those bits are partitioned into d + 1 masks, any two
fingerprints within Hamming distance d match exactly under at least one mask. A bucket can therefore be replaced by
one sub-bucket per mask and masked value without losing matches. Each split fixes a fraction of the bits that still
vary, so a few iterations are enough for any bucket size.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    explode,
    getbit,
    least,
    lit,
    product,
    row_number,
    sequence,
    when,
    xxhash64,
)

from offerlake.llm.pigeonhole import FINGERPRINT_BITS
from offerlake.operators.skew import lookup
from offerlake.session import materialize

# Splitting replicates each entry once per mask, so it is only worthwhile if less than this fraction of pairs remains.
_MAX_REMAINING_PAIR_RATIO = 0.5


def split_skewed_buckets(
    entries: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Split skewed buckets of `(bucket, node, is_member, is_probe)` entries.

    Every probe and member within `max_distance` still share a bucket afterwards. A bucket is split only if tiling
    it by `tile_side` would replicate its entries more than splitting does.
    """
    n_masks, finalized = max_distance + 1, []
    while not (
        skewed_buckets := materialize(
            _find_skewed_buckets(entries, n_masks * tile_side)
        )
    ).isEmpty():
        splits = materialize(
            _select_split_masks(
                lookup(
                    entries, skewed_buckets, ["bucket"], "left_semi", is_stored=True
                ),
                n_masks,
            )
        )
        finalized.append(
            lookup(entries, splits, ["bucket"], "left_anti", is_stored=True)
        )
        masked = lookup(entries, splits, ["bucket"], is_stored=True).withColumn(
            "mask", explode("masks")
        )
        sub_bucket = xxhash64("bucket", "mask", col("node").bitwiseAND(col("mask")))
        entries = materialize(
            masked.withColumn("bucket", sub_bucket).select(entries.columns)
        )
    return reduce(DataFrame.unionByName, finalized, entries)


def _find_skewed_buckets(entries: DataFrame, max_size: int) -> DataFrame:
    """Return the buckets with more than `max_size` members and more than `max_size` probes."""
    sizes = entries.groupBy("bucket").agg(
        least(count_if("is_member"), count_if("is_probe")).alias("size")
    )
    return sizes.filter(col("size") > max_size).select("bucket")


def _select_split_masks(entries: DataFrame, n_masks: int) -> DataFrame:
    """Return `(bucket, masks)` for buckets worth splitting. Bits are assigned round-robin, highest variance first."""
    bit = call_function("shiftleft", lit(1).cast("long"), col("place"))
    ones_ratio = avg(getbit("node", "place"))
    mask_index = (
        row_number().over(Window.partitionBy("bucket").orderBy("agreement", "place"))
        % n_masks
    )
    return (
        entries.withColumn(
            "place", explode(sequence(lit(0), lit(FINGERPRINT_BITS - 1)))
        )
        .groupBy("bucket", "place")
        .agg((ones_ratio**2 + (1 - ones_ratio) ** 2).alias("agreement"))
        .withColumn("turn", mask_index)
        .groupBy("bucket", "turn")
        .agg(bit_or(bit).alias("mask"), product("agreement").alias("agreement"))
        .groupBy("bucket")
        .agg(
            when(
                F.sum("agreement") < _MAX_REMAINING_PAIR_RATIO, collect_list("mask")
            ).alias("masks")
        )
        .dropna()
    )
