"""Near-duplicate detection with SimHash. The search is exact: no pair within the Hamming distance is missed."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, xxhash64
from xxhash import xxh64_intdigest

from offerlake.llm import pigeonhole
from offerlake.llm.batches import (
    rebatch_by_bytes,
    frees_memory,
    to_utf8_bytes,
    iter_word_blocks,
)
from offerlake.llm.components import min_value_per_component, find_local_roots
from offerlake.llm.crowded_buckets import split_skewed_buckets
from offerlake.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id_from_key,
    build_key_columns,
    select_keyed_texts,
)
from offerlake.llm.pigeonhole import FINGERPRINT_BITS, ProbePlanner
from offerlake.llm.tiles import assign_tiles, find_close_pairs, map_tiles
from offerlake.operators.skew import lookup
from offerlake.session import materialize


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_side: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `DOC_KEY_COLUMNS`, `fingerprint`, `component_id` and `is_first` for each document.

    Groups are the connected components of fingerprints that differ in at most `max_distance` bits. Null and
    wordless texts get fingerprint 0 and are matched like any other. `component_id` is the group's smallest id, or
    null if all its ids are null. `is_first` marks one document per group, even with duplicate ids. `tile_side`
    limits how many fingerprints in a skewed bucket are compared at once; it doesn't affect the result.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"The distance must be from 0 to {FINGERPRINT_BITS - 1} bits")
    fingerprinted = materialize(compute_fingerprints(docs, shingle_words))
    doc_key = struct(*DOC_KEY_COLUMNS)
    nodes = materialize(
        fingerprinted.groupBy(col("fingerprint").alias("node")).agg(
            F.min(doc_key).alias("value")
        )
    )
    components = min_value_per_component(
        nodes, build_fingerprint_edges(nodes.select("node"), max_distance, tile_side)
    )
    first_keys = nodes.join(components, "node", "left").select(
        "node", coalesce("least", "value")
    )
    return lookup(
        fingerprinted, first_keys.toDF("fingerprint", "first"), ["fingerprint"]
    ).select(
        doc_id_from_key(),
        *DOC_KEY_COLUMNS,
        "fingerprint",
        doc_id_from_key(col("first")).alias("component_id"),
        (doc_key == col("first")).alias("is_first"),
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep exactly one row of `docs`, with all its columns, per group from `find_near_duplicate_groups`."""
    is_first = col("is_first")
    key_counts = groups.groupBy(*DOC_KEY_COLUMNS, is_first).count()
    duplicate_keys = materialize(
        key_counts.filter(~is_first | (col("count") > 1)).drop("count")
    )
    flagged = lookup(
        docs.select(struct("*").alias("row"), *build_key_columns()),
        duplicate_keys,
        DOC_KEY_COLUMNS,
        "left",
        is_stored=True,
    )
    deduplicated = flagged.filter(is_first.isNull())
    # The dropDuplicates shuffle is only needed when a group's first document appears in multiple rows.
    if not duplicate_keys.filter(is_first).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(is_first).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduplicated.select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return `(DOC_KEY_COLUMNS, fingerprint)`. A bit is set if over half the shingle hashes (XXH64, seed 42) set it.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle_words` consecutive words joined
    by spaces, or all the words if there are fewer. Repeated shingles count each time.
    """

    @frees_memory
    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_bytes(batches, "text"):
            fingerprints = b"".join(
                _compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(block["text"])
            )
            yield block.select(DOC_KEY_COLUMNS).append_column(
                "fingerprint", pa.array(np.frombuffer(fingerprints, "<i8"))
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_batches, "doc_rank long, doc_digest long, fingerprint long"
    )


def build_fingerprint_edges(
    nodes: DataFrame, max_distance: int, tile_side: int
) -> DataFrame:
    """Return `(source, target)` edges that span each connected component of the distinct fingerprints in `node`."""
    planner = _plan_probes(nodes, max_distance)

    @frees_memory
    def generate_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in planner.entries(batch["node"].to_numpy()):
                columns = [
                    np.ascontiguousarray(column)
                    for column in np.broadcast_arrays(*columns)
                ]
                yield pa.record_batch(
                    columns, ["part", "value", "node", "is_member", "is_probe"]
                )

    entries = nodes.mapInArrow(
        generate_entries,
        "part long, value long, node long, is_member boolean, is_probe boolean",
    )
    entries = materialize(
        entries.withColumn("bucket", xxhash64("part", "value")).drop("part", "value")
    )
    tiled = assign_tiles(
        split_skewed_buckets(entries, max_distance, tile_side), tile_side
    )
    return map_tiles(
        tiled,
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "source long, target long",
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(FINGERPRINT_BITS, np.int64), 0, []
    for block in iter_word_blocks(text.lower()):
        words = words[max(len(words) - shingle_words + 1, 0) :] + block
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
        bit_counts = bit_counts + _unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        n_shingles = n_shingles + len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), 42).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").tobytes()


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _plan_probes(nodes: DataFrame, max_distance: int) -> ProbePlanner:
    """Build a probe planner from global fingerprint statistics, whose size depends only on the number of bits."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = _unpack_bits(values).astype(float)
        return bits.T @ bits

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(pigeonhole.project_bits(values, bits), minlength=cell_size)
                for _, bits in cells
            ]
        )

    n_nodes = nodes.count()
    cell_size = 2**pigeonhole.CELL_BITS
    n_partitions = pigeonhole.partition_count(n_nodes, max_distance)
    partitions = pigeonhole.group_correlated_bits(
        _sum_batch_counts(nodes, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        n_nodes,
        n_partitions,
    )
    cells = pigeonhole.split_into_cells(partitions)
    return ProbePlanner(
        partitions,
        _sum_batch_counts(nodes, build_histograms, (len(cells), cell_size)),
        max_distance,
    )


def _sum_batch_counts(nodes: DataFrame, count_fn, shape: tuple[int, int]) -> np.ndarray:
    """Apply `count_fn` to each batch of fingerprints and sum the resulting count matrices."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch["node"].to_numpy()) for batch in batches), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"place": np.flatnonzero(counts), "count": counts[counts != 0]}
        )

    sums = (
        nodes.mapInArrow(count_partition, "place long, count double")
        .groupBy("place")
        .agg(F.sum("count"))
        .toArrow()
    )
    totals = np.zeros(shape)
    totals.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _verify_candidate_pairs(block: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    nodes = block["node"].to_numpy()
    bits = nodes.view(np.uint64)
    pairs = find_close_pairs(
        block,
        nodes,
        lambda a, b: np.bitwise_count(bits[a, None] ^ bits[b]) <= max_distance,
    )
    roots = nodes[find_local_roots(len(nodes), *pairs)]
    return pa.record_batch(
        {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
    )
