"""Learn and pool word vectors using random indexing (Sahlgren, "An introduction to random indexing", 2005).

Every word has a sparse random *index vector*. Its *context vector* is the sum of the index vectors of its left and
right neighbours, over the whole corpus. Each text yields two sequences: its words and their word shapes, such as
`Aaaa,` or `00%`, which generalize to unseen words. Words are hashed into a fixed number of slots (the hashing
trick), so no word is dropped and the table doesn't grow with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offerlake.llm.batches import (
    rebatch_by_bytes,
    frees_memory,
    to_utf8_bytes,
    iter_word_blocks,
)
from offerlake.llm.documents import select_texts

SLOTS, DIMENSIONS = 1 << 15, 64
# For both words and shapes: the mean vector, its norm, and mean neighbour similarity. Then the log word count.
POOLED_SIZE = 2 * (DIMENSIONS + 2) + 1

# Number of slot blocks that the partial sums are split into for the shuffle.
_NUM_BLOCKS = 512
_SIGNS = (1, -1)

# Non-ASCII characters are treated as lowercase: the leading byte maps to `a` and continuation bytes are dropped.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(0xC0, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x40),
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class WordVectors:
    # Unit vectors `[slot, dimension]`, in half precision to keep the table small.
    table: np.ndarray

    @classmethod
    def learn(cls, docs: DataFrame) -> "WordVectors":
        """Learn word vectors by summing contexts per partition, then merging the partial sums by block."""
        schema = "block long, sums binary"
        partial_sums = (
            select_texts(docs).mapInArrow(_count_contexts, schema).repartition("block")
        )
        contexts = np.zeros(
            (_NUM_BLOCKS, SLOTS * DIMENSIONS // _NUM_BLOCKS), np.float32
        )
        for block_id, sums in partial_sums.mapInArrow(_sum_blocks, schema).collect():
            contexts[block_id] = np.frombuffer(sums, np.int64)

        # Rare words have similar contexts, so add their own index vectors to distinguish them.
        index_vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
        index_vectors[np.arange(SLOTS), _index_vector_positions()] = np.array(_SIGNS)[
            :, None
        ]
        return cls(
            _l2_normalize(
                _l2_normalize(contexts.reshape(index_vectors.shape))
                + _l2_normalize(index_vectors)
            ).astype(np.float16)
        )

    def pool(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield `(batch, features)`, pooling over each row's full `text`. Texts without words get a zero vector."""
        table = self.table.astype(np.float32)
        for batch in rebatch_by_bytes(batches, "text"):
            yield batch, np.array(
                [_pool_features(table, text) for text in to_utf8_bytes(batch["text"])],
                np.float32,
            )


def _hash_words_and_shapes(text: bytes) -> list[np.ndarray]:
    """Return two arrays of hash slots: one for the text's words and one for their shapes."""
    sequences = []
    for seed, data in enumerate(
        [text, text.translate(_WORD_SHAPE_TABLE, _CONTINUATION_BYTES)]
    ):
        hashes = [
            np.fromiter(map(crc32, words, repeat(seed)), np.uint32, len(words))
            for words in iter_word_blocks(data)
        ]
        sequences.append(np.concatenate([np.empty(0, np.int64), *hashes]) % SLOTS)
    return sequences


def _pool_features(
    table: np.ndarray, text: bytes, chunk_size: int = 4096
) -> np.ndarray:
    features = []
    for slots in _hash_words_and_shapes(text):
        vector_sum = np.zeros(DIMENSIONS)
        similarity_sum = 0.0
        for start in range(0, len(slots), chunk_size):
            vectors = table[slots[start : start + chunk_size + 1]]
            vector_sum += vectors[:chunk_size].sum(axis=0)
            similarity_sum += np.vdot(vectors[:-1], vectors[1:])
        mean = vector_sum / max(len(slots), 1)
        features += [
            mean,
            [np.linalg.norm(mean), similarity_sum / max(len(slots) - 1, 1)],
        ]
    return np.concatenate([*features, [np.log1p(len(slots))]])


def _index_vector_positions() -> np.ndarray:
    """Return nonzero index vector positions as `[side, sign, slot]`. Left and right each use half the dimensions."""
    half = DIMENSIONS // 2
    positive, offset = np.random.default_rng(0).integers(
        [[[0]], [[1]]], half, (2, 2, SLOTS)
    )
    return (
        np.stack([positive, (positive + offset) % half], axis=1)
        + np.array([0, half])[:, None, None]
    )


@frees_memory
def _count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    positions = _index_vector_positions()
    sums = np.zeros(SLOTS * DIMENSIONS, np.int64)
    for batch in rebatch_by_bytes(batches, "text"):
        sequences = [
            slots
            for text in to_utf8_bytes(batch["text"])
            for slots in _hash_words_and_shapes(text)
        ]
        left = np.concatenate([s[:-1] for s in sequences])
        right = np.concatenate([s[1:] for s in sequences])
        for side_positions, (word, neighbour) in zip(
            positions, [(right, left), (left, right)]
        ):
            for position_by_slot, sign in zip(side_positions, _SIGNS):
                np.add.at(sums, word * DIMENSIONS + position_by_slot[neighbour], sign)
    yield _blocks_to_record_batch(
        {
            block_id: block
            for block_id, block in enumerate(sums.reshape(_NUM_BLOCKS, -1))
            if block.any()
        }
    )


@frees_memory
def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block_id, sums in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
                sums.as_buffer(), np.int64
            )
    yield _blocks_to_record_batch(totals)


def _blocks_to_record_batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array([block.tobytes() for block in sums.values()], pa.binary())
    return pa.record_batch(
        {"block": pa.array(list(sums), pa.int64()), "sums": serialized}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-12)
