"""Exact token counts for long documents, using overlapping chunks.

Long documents are split into overlapping chunks, which are distributed across the cluster and tokenized
independently, with offsets. Tokens near a chunk's edges may be wrong, so adjacent chunks are aligned within their
overlap at a token boundary that both share and that is provably stable: no vocabulary piece spans it in the text.
No BPE merge can cross such a boundary, so the tokens on either side are independent.

If an overlap has no stable boundary, e.g. within a long run of one letter, the document is retried with larger
overlaps. In the worst case it is tokenized as a single chunk.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    array_repeat,
    col,
    count,
    explode,
    lead,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode,
    regexp_extract_all,
    spark_partition_id,
    try_element_at,
    when,
)
from sentencepiece import SentencePieceProcessor

from offerlake.llm.batches import rebatch_by_bytes, sizes_to_offsets
from offerlake.llm.documents import DOC_KEY_COLUMNS, doc_id_from_key, select_keyed_texts
from offerlake.llm.piece_model import SPACE_MARK, PieceModel
from offerlake.operators.skew import lookup
from offerlake.session import materialize

_OVERLAP_GROWTH_FACTOR = 8
# Maximum number of stable boundaries a chunk emits per overlap for alignment with the adjacent chunk.
_MAX_BOUNDARY_CANDIDATES = 3

_PASSTHROUGH_COLUMNS = [*DOC_KEY_COLUMNS, "n_bytes", "start"]
_CHUNK_SCHEMA = "doc_rank long, doc_digest long, n_bytes long, start long, n_tokens long, head map<long,long>, tail map<long,long>"


def count_tokens(
    docs: DataFrame,
    model: PieceModel,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Return `doc_id`, UTF-8 `n_bytes` and `n_tokens` per document, matching whole-document tokenization.

    BOS and EOS tokens are not added, and special tokens are treated as plain text. Null and empty texts count as 0.
    The result is independent of chunk and overlap size.
    """
    if chunk_chars < 1 or overlap_chars < 1:
        raise ValueError("Chunks and overlaps need at least one character")
    if not model.is_bpe or model.character_map or model.squeezes_spaces:
        raise ValueError(
            "Stable boundaries can be proven only for a BPE model that doesn't rewrite its texts"
        )
    texts = pending = select_keyed_texts(docs)
    completed_dfs = []
    while True:
        counts = materialize(
            _count_in_chunks(pending, model, chunk_chars, overlap_chars)
        )
        completed_dfs.append(counts.filter(col("n_tokens").isNotNull()))
        unaligned = counts.filter(col("n_tokens").isNull())
        if unaligned.isEmpty():
            return reduce(DataFrame.union, completed_dfs).select(
                doc_id_from_key(), "n_bytes", "n_tokens"
            )
        pending = lookup(
            texts,
            unaligned.select(*DOC_KEY_COLUMNS).distinct(),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        overlap_chars *= _OVERLAP_GROWTH_FACTOR
        chunk_chars = max(chunk_chars, 2 * overlap_chars)


def _count_in_chunks(
    texts: DataFrame, model: PieceModel, size: int, overlap: int
) -> DataFrame:
    """Return the document key, `n_bytes` and `n_tokens` per row. `n_tokens` is null if chunk alignment failed."""
    encoder = _ChunkEncoder(model, size, overlap)
    docs = texts.select(
        *DOC_KEY_COLUMNS, octet_length("text").cast("long").alias("n_bytes"), "text"
    )
    is_long = col("n_bytes") > size + overlap
    short_docs = docs.filter(~is_long).withColumns(
        {"start": lit(0).cast("long"), "is_last": lit(True)}
    )
    chunks = _split_into_chunks(docs.filter(is_long), size, overlap).repartition(
        *DOC_KEY_COLUMNS, "start", spark_partition_id()
    )
    return (
        short_docs.mapInArrow(encoder, _CHUNK_SCHEMA)
        .select(*DOC_KEY_COLUMNS, "n_bytes", "n_tokens")
        .union(_merge_chunk_counts(chunks.mapInArrow(encoder, _CHUNK_SCHEMA)))
    )


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Start a chunk every `size` characters. Uses one regex pass, as `substring` would rescan for each chunk."""
    chunks = regexp_extract_all(
        "text", lit(rf"(?s)(?=(.{{1,{size + overlap}}}+)).{{1,{size}}}+"), 1
    )
    indexed_chunks = texts.select(
        *DOC_KEY_COLUMNS, "n_bytes", posexplode(chunks).alias("number", "text")
    )
    return indexed_chunks.withColumns(
        {"start": col("number").cast("long") * size, "is_last": length("text") <= size}
    )


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum each chunk's tokens up to its shared boundary with the next, minus the next chunk's tokens before it."""
    next_head = lead("head").over(Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start"))
    boundary = array_min(array_intersect(map_keys("tail"), map_keys("following")))
    net_tokens = try_element_at("tail", boundary) - try_element_at(
        "following", boundary
    )
    chunk_tokens = when(col("following").isNull(), col("n_tokens")).otherwise(
        net_tokens
    )
    return (
        chunks.groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(
            count("*").alias("rows"),
            *[F.first(name).alias(name) for name in ("n_tokens", "head", "tail")],
        )
        .withColumn("following", next_head)
        .groupBy(*DOC_KEY_COLUMNS, "n_bytes", "rows")
        .agg(
            when(count(chunk_tokens) == count("*"), F.sum(chunk_tokens)).alias(
                "n_tokens"
            )
        )
        .select(
            *DOC_KEY_COLUMNS,
            "n_bytes",
            explode(array_repeat("n_tokens", col("rows").cast("int"))).alias(
                "n_tokens"
            ),
        )
    )


class _ChunkEncoder:
    """Computes each chunk's token count and the stable boundaries in its `head` and `tail` overlaps."""

    def __init__(self, model: PieceModel, size: int, overlap: int):
        self._serialized = model.serialized
        self._size = size
        self._overlap = overlap
        self._pieces = set(model.ids)
        self._longest = model.longest_piece
        self._prefix = int(model.adds_prefix)
        # Token widths in characters. For byte-fallback tokens, a leading byte counts as 1 and continuation bytes as 0.
        self._widths = np.zeros(len(model.scores), np.int64)
        self._widths[list(model.ids.values())] = [len(piece) for piece in model.ids]
        self._widths[model.byte_ids] = [not 0x80 <= byte < 0xC0 for byte in range(256)]

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = SentencePieceProcessor(model_proto=self._serialized)
        for batch in rebatch_by_bytes(batches, "text"):
            counts, heads, tails = [], [], []
            for text, start, is_last in zip(
                *(batch[name].to_pylist() for name in ("text", "start", "is_last"))
            ):
                ids = tokenizer.encode(text)
                counts.append(len(ids))
                heads.append(
                    self._stable_boundaries(text, ids, start, 0) if start else []
                )
                tails.append(
                    []
                    if is_last
                    else self._stable_boundaries(text, ids, start, self._size)
                )
            boundary_maps = [
                pa.array(boundaries, pa.map_(pa.int64(), pa.int64()))
                for boundaries in (heads, tails)
            ]
            columns = [
                *batch.select(_PASSTHROUGH_COLUMNS).columns,
                pa.array(counts),
                *boundary_maps,
            ]
            yield pa.record_batch(
                columns, [*_PASSTHROUGH_COLUMNS, "n_tokens", "head", "tail"]
            )

    def _stable_boundaries(
        self, text: str, ids: list[int], start: int, overlap_start: int
    ) -> list[tuple[int, int]]:
        """Return the overlap's first stable boundaries as `(document offset, preceding tokens in the chunk)`."""
        offsets = sizes_to_offsets(self._widths[ids]) - self._prefix
        overlap_text = text[overlap_start : overlap_start + self._overlap].replace(
            SPACE_MARK, " "
        )
        # The stability check needs context on both sides of a boundary, except at the end of the document.
        first = self._longest
        last = self._overlap - self._longest
        if len(overlap_text) < self._overlap:
            first = min(first, len(overlap_text))
            last = len(overlap_text)
        candidates = np.unique(
            offsets[
                (offsets >= overlap_start + first) & (offsets <= overlap_start + last)
            ]
        ).tolist()
        stable = islice(
            (
                pos
                for pos in candidates
                if not self._is_spanned(overlap_text, pos - overlap_start)
            ),
            _MAX_BOUNDARY_CANDIDATES,
        )
        return [
            (start + pos, int(np.searchsorted(offsets, pos, side="right")) - 1)
            for pos in stable
        ]

    def _is_spanned(self, text: str, pos: int) -> bool:
        return any(
            text[start:end] in self._pieces
            for start in range(pos - 1, max(pos - self._longest, -1), -1)
            for end in range(pos + 1, min(start + self._longest, len(text)) + 1)
        )
