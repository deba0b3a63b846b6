"""Suffix-array deduplication: keep the first occurrence of every long passage and remove the rest.

A global suffix array would shuffle many times the corpus size. Only suffixes that share their first `min_bytes`
bytes need to be compared, and those share an anchor (minimizer), so the array is built in independent partitions:

1. Shuffle only the anchor hashes to find candidate regions that may contain duplicates.
2. Split those regions into segments and repartition them by anchor. Each task sorts the suffixes of its
   segments and finds duplicates using their longest-previous-factor array.
3. Re-split the segments of any hot anchor (too frequent for one task) using a wider anchor.

Hashes are used only for partitioning. Every removal is verified by a byte comparison.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)

from offerlake.llm.batches import (
    flatten_bytes,
    frees_memory,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    rebatch_by_key,
)
from offerlake.llm.documents import (
    DOC_KEY_COLUMNS,
    merge_overlapping_spans,
    select_keyed_texts,
)
from offerlake.llm.suffix_arrays import (
    split_anchored_segments,
    longest_previous_factors,
)
from offerlake.operators.skew import lookup
from offerlake.session import freeing_shuffles, materialize

# Anchor widths as fractions of the window size. At full width, all segments with the same anchor are identical.
_ANCHOR_SHARES = (0.5, 0.8, 0.95, 1.0)

# Bytes of text per hashing chunk, and per anchor comparison bucket.
_CHUNK_BYTES = 1 << 15
_BUCKET_BYTES = 8 << 20
# Segments per pre-aggregation batch, and per suffix sorting batch.
_SEGMENT_BATCH_ROWS = 100_000
_SORT_BATCH_ROWS = 2_000

_SPAN_DTYPE = np.dtype(
    [("doc_rank", "i8"), ("doc_digest", "i8"), ("start", "i4"), ("end", "i4")]
)
_SPAN_SCHEMA = "doc_rank long, doc_digest long, start int, end int"


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 100, max_group: int = 4_000
) -> DataFrame:
    """Return each document's `doc_id`, `n_bytes`, `removed` byte ranges as (start, end), and `kept` bytes.

    A UTF-8 byte is removed if it falls in a `min_bytes` substring that also starts earlier, in the same document
    or one with a smaller id. Matches may overlap, never cross documents, and are computed on the original input.
    A range may end mid-character, so `kept` is binary. Null, empty and shorter texts have nothing removed.
    Duplicate rows don't match each other, and different texts that share an id are ordered by hash.

    `max_group` caps the segments a task processes per anchor; it doesn't affect the result.
    """
    texts = select_keyed_texts(docs).select(
        "doc_id", *DOC_KEY_COLUMNS, col("text").cast("binary").alias("data")
    )
    with freeing_shuffles(docs.sparkSession):
        duplicates = materialize(
            merge_overlapping_spans(
                _find_duplicate_spans(
                    _find_candidate_regions(texts, min_bytes), min_bytes, max_group
                )
            )
        )
    removed = coalesce("runs", array())
    return lookup(texts, duplicates, DOC_KEY_COLUMNS, "left", is_stored=True).select(
        "doc_id",
        length("data").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _remove_byte_ranges(col("data"), removed).alias("kept"),
    )


def _find_candidate_regions(texts: DataFrame, depth: int) -> DataFrame:
    """Return `(DOC_KEY_COLUMNS, start, end, data)` regions covering the windows whose anchor repeats in the corpus."""
    total_bytes = texts.agg(F.sum(length("data"))).first()[0] or 0
    buckets = max(
        ceil(total_bytes / _BUCKET_BYTES),
        8 * texts.sparkSession.sparkContext.defaultParallelism,
    )
    pack_anchors = partial(
        _pack_anchors,
        depth=depth,
        width=ceil(depth * _ANCHOR_SHARES[0]),
        buckets=buckets,
    )
    candidates = (
        texts.select(*DOC_KEY_COLUMNS, lit(0).alias("start"), "data")
        .mapInArrow(pack_anchors, "bucket long, anchors binary, spans binary")
        .groupBy("bucket")
        .applyInArrow(_find_repeated_anchor_spans, _SPAN_SCHEMA)
    )
    regions = transform(
        "runs",
        lambda span: span.withField(
            "data", _slice_bytes(col("data"), span.start, span.end)
        ),
    )
    return lookup(texts, merge_overlapping_spans(candidates), DOC_KEY_COLUMNS).select(
        *DOC_KEY_COLUMNS, inline(regions)
    )


def _find_duplicate_spans(regions: DataFrame, depth: int, max_group: int) -> DataFrame:
    """Return `(DOC_KEY_COLUMNS, start, end)` spans covering every window in `regions` that has an earlier occurrence."""
    duplicate_dfs = []
    for fraction in _ANCHOR_SHARES:
        split_regions = partial(
            _split_into_segments, depth=depth, width=ceil(depth * fraction)
        )
        segments = materialize(
            regions.mapInArrow(
                split_regions, f"{_SPAN_SCHEMA}, anchor long, data binary"
            )
        )
        duplicate_dfs.append(segments.filter(col("anchor").isNull()))
        segments = segments.filter(col("anchor").isNotNull())
        if fraction == 1:
            duplicate_dfs.append(_exclude_first_occurrences(segments))
            break

        hot_anchors = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(col("count") > max_group)
            .select("anchor")
        )
        duplicate_dfs.append(
            lookup(segments, hot_anchors, ["anchor"], "left_anti", is_stored=True)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(partial(_find_previous_factor_spans, depth=depth), _SPAN_SCHEMA)
        )
        if hot_anchors.isEmpty():
            break
        regions = lookup(segments, hot_anchors, ["anchor"], "left_semi", is_stored=True)
    return reduce(
        DataFrame.union, [spans.select(*_SPAN_DTYPE.names) for spans in duplicate_dfs]
    )


def _exclude_first_occurrences(windows: DataFrame) -> DataFrame:
    """Drop each window's first occurrence. Identical windows tie in suffix order, so a min aggregate is enough."""
    position = struct(*DOC_KEY_COLUMNS, "start")
    first_positions = windows.groupBy("data").agg(F.min(position).alias("first"))
    return lookup(windows, first_positions, ["data"]).filter(position != col("first"))


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def _remove_byte_ranges(data: Column, ranges: Column) -> Column:
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], length(data))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")


@frees_memory
def _pack_anchors(
    batches: Iterable[pa.RecordBatch], depth: int, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack each text block's distinct anchors and their spans into one row per bucket.

    Spans whose anchor repeats within the block need no further comparison and are routed to negative buckets.
    """
    for anchors, spans, _ in _iter_segment_blocks(
        batches, depth, width, with_data=False
    ):
        first_indices, is_repeated = _find_anchor_duplicates(anchors)
        repeated_spans = _merge_adjacent_spans(spans[is_repeated])
        bucket_ids = np.concatenate(
            [
                anchors[first_indices] % buckets,
                -1 - repeated_spans["doc_digest"] % buckets,
            ]
        )
        anchors = np.concatenate(
            [anchors[first_indices], np.zeros(len(repeated_spans), np.int64)]
        )
        order = np.argsort(bucket_ids, kind="stable")
        bucket_ids, anchors, spans = (
            bucket_ids[order],
            anchors[order],
            np.concatenate([spans[first_indices], repeated_spans])[order],
        )
        bounds = find_run_boundaries(bucket_ids)
        packed = [
            [values[start:end].tobytes() for start, end in pairwise(bounds)]
            for values in (anchors, spans)
        ]
        yield pa.record_batch(
            [bucket_ids[bounds[:-1]], *packed], ["bucket", "anchors", "spans"]
        )


def _find_repeated_anchor_spans(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the spans in a bucket whose anchor repeats. Only one span per anchor is retained between batches."""
    anchors = np.empty(0, np.int64)
    spans = np.empty(0, _SPAN_DTYPE)
    for batch in batches:
        batch_spans = flatten_bytes(batch["spans"])[0].view(_SPAN_DTYPE)
        if key[0].as_py() < 0:
            yield pa.record_batch(_spans_to_columns(batch_spans))
            continue
        anchors = np.append(anchors, flatten_bytes(batch["anchors"])[0].view(np.int64))
        spans = np.append(spans, batch_spans)
        first_indices, is_repeated = _find_anchor_duplicates(anchors)
        yield pa.record_batch(_spans_to_columns(spans[is_repeated]))
        anchors = anchors[first_indices]
        spans = spans[first_indices]


def _find_anchor_duplicates(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first-occurrence indices and a mask of the anchors that occur more than once."""
    _, first_indices, inverse, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    return np.sort(first_indices), counts[inverse] > 1


@frees_memory
def _split_into_segments(
    batches: Iterable[pa.RecordBatch], depth: int, width: int
) -> Iterator[pa.RecordBatch]:
    """Split regions into segments. Duplicates confirmed within a block are emitted with null anchor and data."""
    for anchors, spans, data in _iter_segment_blocks(
        batches, depth, width, with_data=True
    ):
        first_indices, duplicates = _deduplicate_segments(spans, data)
        yield pa.record_batch(
            {
                **_spans_to_columns(spans[first_indices]),
                "anchor": anchors[first_indices],
                "data": data.take(first_indices),
            }
        )
        null_columns = {
            "anchor": pa.nulls(len(duplicates), pa.int64()),
            "data": pa.nulls(len(duplicates), pa.binary()),
        }
        yield pa.record_batch({**_spans_to_columns(duplicates), **null_columns})


@frees_memory
def _find_previous_factor_spans(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows: those whose longest previous factor covers the full window."""
    for block in rebatch_by_key(batches, "anchor", _SORT_BATCH_ROWS):
        spans = np.rec.fromarrays(
            [block[name].to_numpy() for name in _SPAN_DTYPE.names], _SPAN_DTYPE
        ).view(_SPAN_DTYPE, np.ndarray)
        first_indices, duplicates = _deduplicate_segments(spans, block["data"])
        data, offsets = flatten_bytes(block["data"].take(first_indices))
        window_counts = np.diff(offsets) - depth + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        repeated_indices = np.flatnonzero(
            longest_previous_factors(data, starts, depth, floor=depth)
        )

        segment_indices = (
            np.searchsorted(
                sizes_to_offsets(window_counts), repeated_indices, side="right"
            )
            - 1
        )
        windows = spans[first_indices[segment_indices]]
        windows["start"] += starts[repeated_indices] - offsets[segment_indices]
        windows["end"] = windows["start"] + depth
        yield pa.record_batch(
            _spans_to_columns(
                np.concatenate([duplicates, _merge_adjacent_spans(windows)])
            )
        )


def _iter_segment_blocks(
    batches: Iterable[pa.RecordBatch], depth: int, width: int, with_data: bool
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Segment `(DOC_KEY_COLUMNS, start, data)` rows and yield the anchors, spans and bytes in bounded-size blocks."""
    anchors, spans, data, n_rows = [], [], [], 0
    for rank, digest, offset, chunk in _pieces(batches, depth):
        chunk_anchors, starts, ends = split_anchored_segments(
            np.frombuffer(chunk, np.uint8), depth, width
        )
        chunk_spans = np.empty(len(chunk_anchors), _SPAN_DTYPE)
        chunk_spans["doc_rank"], chunk_spans["doc_digest"] = rank, digest
        chunk_spans["start"], chunk_spans["end"] = offset + starts, offset + ends
        anchors.append(chunk_anchors)
        spans.append(chunk_spans)
        if with_data:
            data += [
                chunk[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
        if (n_rows := n_rows + len(chunk_anchors)) >= _SEGMENT_BATCH_ROWS:
            yield np.concatenate(anchors), np.concatenate(
                spans, dtype=_SPAN_DTYPE
            ), pa.array(data, pa.binary())
            anchors, spans, data, n_rows = [], [], [], 0
    if n_rows:
        yield np.concatenate(anchors), np.concatenate(
            spans, dtype=_SPAN_DTYPE
        ), pa.array(data, pa.binary())


def _pieces(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[tuple[int, int, int, bytes]]:
    """Split each row's bytes into overlapping chunks so that every window falls in exactly one chunk."""
    for batch in batches:
        positions = zip(
            *(batch[name].to_pylist() for name in (*DOC_KEY_COLUMNS, "start"))
        )
        for (rank, digest, start), value in zip(positions, batch["data"]):
            data = value.as_py()
            for offset in range(0, len(data) - depth + 1, _CHUNK_BYTES):
                yield rank, digest, start + offset, data[
                    offset : offset + _CHUNK_BYTES + depth - 1
                ]


def _deduplicate_segments(
    spans: np.ndarray, data: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate segments by content. Return first-occurrence indices in text order and the duplicates' spans."""
    order = np.lexsort([spans["start"], spans["doc_digest"], spans["doc_rank"]])
    content_ids = data.dictionary_encode().indices.to_numpy()[order]
    spans = spans[order]
    first_indices = np.unique(content_ids, return_index=True)[1]
    return order[np.sort(first_indices)], _merge_adjacent_spans(
        spans[spans != spans[first_indices[content_ids]]]
    )


def _merge_adjacent_spans(spans: np.ndarray) -> np.ndarray:
    """Merge each span into its predecessor if it extends that span without a gap. Coverage is unchanged."""
    previous, current = spans[:-1], spans[1:]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (current[DOC_KEY_COLUMNS] != previous[DOC_KEY_COLUMNS]) | (
        current["start"] > previous["end"]
    )
    is_boundary[1:-1] |= (current["start"] < previous["start"]) | (
        current["end"] < previous["end"]
    )
    merged = spans[is_boundary[:-1]]
    merged["end"] = spans["end"][is_boundary[1:]]
    return merged


def _spans_to_columns(spans: np.ndarray) -> dict[str, np.ndarray]:
    return {name: np.ascontiguousarray(spans[name]) for name in _SPAN_DTYPE.names}
