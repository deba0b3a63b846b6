"""A SentencePiece model as a weighted finite-state transducer over the tropical semiring.

    text ∘ normalizer ∘ (pieces ∪ byte fallback)* ∘ merge order

An arc's weight is its piece's negated score, and the encoding is the shortest path. This is sufficient for a unigram
model. BPE merges greedily instead, but a piece sequence is a valid BPE output if and only if every adjacent pair is
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). The last automaton therefore tracks the previous
piece and assigns infinite weight to invalid pairs.

Composition is vectorized over all texts in a batch, and each distinct word is encoded only once.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.llm.batches import flatten_bytes, sizes_to_offsets
from offerlake.llm.piece_model import PieceModel
from offerlake.llm.piece_normalizer import Normalizer

_NO_ARC = -1
_MIN_VECTORIZED_SEGMENTS = 16
_SPACE = ord(" ")
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
# Maps each invalid byte escaped by `surrogateescape` to a replacement character.
_REPLACE_ESCAPES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


class BpeAcceptor:
    """Accepts the piece sequences that BPE can produce. Arcs are computed lazily and cached."""

    # Size of the arc cache, chosen to be prime.
    _CACHE_SLOTS = 1_048_573

    def __init__(self, model: PieceModel):
        self._size = len(model.scores)
        weights = {
            piece: -model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        splits = (
            (piece[:i], piece[i:]) for piece in model.ids for i in range(1, len(piece))
        )
        merges = {
            model.ids[left] * self._size + model.ids[right]: weights[left + right]
            for left, right in splits
            if left in weights and right in weights
        }
        self._merges = pd.Index(list(merges))
        self._merge_weights = np.array([*merges.values(), np.inf])

        # Merge history of each piece: the first and last symbol before each merge, and that merge's weight.
        shape = self._size, model.longest_piece
        self._first, self._last = np.full((2, *shape), model.unknown_id, np.int32)
        self._next_weight = np.full(shape, np.inf, np.float32)
        self._is_reachable = np.ones(self._size, bool)
        for piece, piece_id in model.ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._first[piece_id, step], self._last[piece_id, step] = (
                    model.ids[symbols[0]],
                    model.ids[symbols[-1]],
                )
                candidates = [
                    (weights[a + b], i)
                    for i, (a, b) in enumerate(pairwise(symbols))
                    if a + b in weights
                ]
                if not candidates:
                    break
                self._next_weight[piece_id, step], i = min(candidates)
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            self._is_reachable[piece_id] = len(symbols) == 1
        self._cache = None

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return 0 where a piece may follow the previous one, and infinity otherwise."""
        if self._cache is None:
            self._cache = np.full(self._CACHE_SLOTS, -1)
        pair_keys = prev_pieces.astype(np.int64) * self._size + pieces
        entries = self._cache[pair_keys % self._CACHE_SLOTS]
        if len(cache_misses := np.flatnonzero(entries >> 1 != pair_keys)):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            self._cache[new_keys % self._CACHE_SLOTS] = new_entries = (
                new_keys << 1 | self._stay_apart(*np.divmod(new_keys, self._size))
            )
            entries[cache_misses] = new_entries[inverse]
        return np.where(entries & 1, 0.0, np.inf)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in BPE order and check that no merge across their boundary takes priority."""
        is_valid = self._is_reachable[right]
        pair_idx, left_step, right_step = (
            np.arange(len(left)),
            np.zeros_like(left),
            np.zeros_like(right),
        )
        while len(pair_idx):
            boundary_keys = (
                self._last[left, left_step].astype(np.int64) * self._size
                + self._first[right, right_step]
            )
            boundary_weight = self._merge_weights[
                self._merges.get_indexer(boundary_keys)
            ]
            left_weight = self._next_weight[left, left_step]
            right_weight = self._next_weight[right, right_step]
            # Break ties in favor of the leftmost merge.
            crosses_boundary = (boundary_weight < left_weight) & (
                boundary_weight <= right_weight
            )
            is_valid[pair_idx[crosses_boundary]] = False
            left_step, right_step = left_step + (
                left_weight <= right_weight
            ), right_step + (left_weight > right_weight)
            active = ~crosses_boundary & np.isfinite(
                np.minimum(left_weight, right_weight)
            )
            pair_idx, left, right, left_step, right_step = (
                x[active] for x in (pair_idx, left, right, left_step, right_step)
            )
        return is_valid


class PieceTransducer:
    """Encodes and decodes Arrow arrays exactly as the SentencePiece library does."""

    def __init__(self, model: PieceModel):
        vocab_size = len(model.scores)
        self._normalize = Normalizer(model)
        self._longest = model.longest_piece
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces
        self._merge_order = BpeAcceptor(model) if model.is_bpe else None
        self._splits_at_words = not any(" " in piece.lstrip(" ") for piece in model.ids)

        # An out-of-vocabulary character takes an arc with the unknown id, which is later expanded into byte pieces.
        self._fallback = model.unknown_id
        self._byte_ids = np.array(model.byte_ids, np.int32)
        self._weights = -np.array(model.scores)
        self._lengths = np.ones(vocab_size, np.int64)
        self._lengths[list(model.ids.values())] = [len(piece) for piece in model.ids]

        # Build a trie of the vocabulary. State 0 is the root, and arc n leads to state n + 1.
        prefixes = dict.fromkeys(
            piece[:end] for piece in model.ids for end in range(len(piece) + 1)
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self._arcs = pd.Index(
            [
                ord(prefix[-1]) * len(states) + states[prefix[:-1]]
                for prefix in states
                if prefix
            ]
        )
        self._outputs = np.array(
            [model.ids.get(prefix, _NO_ARC) for prefix in states],
            np.min_scalar_type(-vocab_size),
        )

        surfaces = {piece_id: piece.encode() for piece, piece_id in model.ids.items()}
        self._starts_with_space = np.array(
            [
                surfaces.get(piece_id, b"").startswith(b" ")
                for piece_id in range(vocab_size)
            ]
        )
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(model.byte_ids)
        }
        surfaces[model.unknown_id] = model.unknown_surface.encode()
        self._surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(vocab_size)],
            pa.large_binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts into lists of piece ids."""
        words, text_offsets = self._split(self._normalize(texts))
        words = words.dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode lists of ids with the inverse transducer. Null or out-of-range ids decode as the unknown token."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._fallback)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        boundaries = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        starts = offsets[boundaries[:-1]]
        ends = offsets[boundaries[1:]]
        # Strip the first piece's leading space. If the model collapses spaces, repeat while the output is still empty.
        to_strip = np.flatnonzero(
            (starts < ends) & (self._adds_prefix or self._squeezes_spaces)
        )
        while len(to_strip):
            first = np.searchsorted(offsets, starts[to_strip], side="right") - 1
            starts[to_strip] += self._starts_with_space[ids[first]]
            to_strip = to_strip[
                self._squeezes_spaces
                & (starts[to_strip] == offsets[first + 1])
                & (starts[to_strip] < ends[to_strip])
            ]

        # Control tokens produce no output, but the bytes on either side must not combine into one character.
        control_offsets = offsets[np.flatnonzero(np.diff(offsets) == 0)]
        texts = (
            "".join(
                _decode_utf8(data[a:b].tobytes())
                for a, b in pairwise([start, *control_offsets[first:last], end])
            )
            for start, end, first, last in zip(
                starts, ends, *np.searchsorted(control_offsets, [starts, ends])
            )
        )
        return pa.array(texts, pa.string())

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at word boundaries that no piece crosses. Return the words and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._splits_at_words:
            is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return words, np.searchsorted(boundaries, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        code_points = np.frombuffer(
            flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        word_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
        ends, pieces = self._shortest_path(*self._compose(code_points, word_offsets))

        is_fallback = pieces == self._fallback
        oov_code_points = code_points[ends[is_fallback] - 1]
        sizes = np.ones(len(pieces), np.int64)
        sizes[is_fallback] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, oov_code_points, side="right"
        )
        ids = np.repeat(pieces, sizes)
        oov_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._fallback] = self._byte_ids[oov_bytes]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes)[np.searchsorted(ends, word_offsets, side="right")],
            ids,
        )

    def _compose(
        self, code_points: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice of piece ids by start position and length, and the boundaries that no arc crosses."""
        lattice = np.full(
            (len(code_points), self._longest), _NO_ARC, self._outputs.dtype
        )
        lattice[:, 0] = self._fallback
        is_interior = np.ones(len(code_points) + 1, bool)
        is_interior[word_offsets] = False
        labels = code_points.astype(np.int64) * len(self._outputs)
        starts, states = np.arange(len(code_points)), 0
        max_ends = starts + 1
        for length in range(1, self._longest + 1):
            states = self._arcs.get_indexer(labels[starts + length - 1] + states) + 1
            pieces = self._outputs[states]
            accepted = np.flatnonzero(pieces != _NO_ARC)
            sources = starts[accepted]
            lattice[sources, length - 1], max_ends[sources] = (
                pieces[accepted],
                sources + length,
            )
            active = np.flatnonzero((states > 0) & is_interior[starts + length])
            starts, states = starts[active], states[active]
        max_ends = np.concatenate([[0], np.maximum.accumulate(max_ends)])
        return lattice, np.flatnonzero(max_ends == np.arange(len(max_ends)))

    def _shortest_path(
        self, lattice: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and pieces of the Viterbi path, vectorized over the segments between boundaries.

        One state per position is enough: BPE allows only one path to it, and a unigram model is memoryless.
        """
        distance = np.full(len(lattice) + 1, np.inf)
        last_piece = np.full(len(lattice) + 1, self._fallback, np.int32)
        is_interior = np.ones(len(lattice) + 1, bool)
        is_interior[boundaries] = False

        positions = boundaries[:-1]
        path_costs = np.zeros(len(positions))
        prev_pieces = last_piece[positions]
        while len(positions) > _MIN_VECTORIZED_SEGMENTS:
            source, lengths, pieces, weights = self._leaving(
                lattice[positions], prev_pieces
            )
            new_costs = path_costs[source] + weights
            target = positions[source] + lengths
            improved = np.flatnonzero(new_costs < distance[target])
            distance[target[improved]], last_piece[target[improved]] = (
                new_costs[improved],
                pieces[improved],
            )
            positions = positions[is_interior[positions + 1]] + 1
            path_costs = distance[positions]
            prev_pieces = last_piece[positions]
        for start, end, *state in zip(
            positions,
            boundaries[np.searchsorted(boundaries, positions, side="right")],
            path_costs,
            prev_pieces,
        ):
            self._relax_alone(
                lattice[start:end],
                distance[start:].data,
                last_piece[start:].data,
                *state,
            )

        is_on_path = np.zeros(len(lattice) + 1, bool)
        positions = boundaries[1:]
        while len(positions):
            is_on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[is_interior[positions]]
        return np.flatnonzero(is_on_path), last_piece[is_on_path]

    def _leaving(
        self, rows: np.ndarray, prev_pieces: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row, length, piece and weight of the lattice rows' outgoing arcs, given the previous pieces."""
        arc_idx = np.flatnonzero(rows != _NO_ARC)
        (source, length_idx), pieces = (
            np.divmod(arc_idx, self._longest),
            rows.ravel()[arc_idx],
        )
        bpe_penalty = (
            self._merge_order.weights(prev_pieces[source], pieces)
            if self._merge_order
            else 0
        )
        return source, length_idx + 1, pieces, self._weights[pieces] + bpe_penalty

    def _relax_alone(
        self,
        rows: np.ndarray,
        distance: memoryview,
        last_piece: memoryview,
        path_cost,
        prev_piece,
    ) -> None:
        """Finish relaxing one long segment in a scalar loop, which is cheaper here. Its arcs tend to repeat, so cache them."""

        @lru_cache(maxsize=4096)
        def get_outgoing_arcs(
            row: bytes, prev_piece: int
        ) -> list[tuple[int, int, float]]:
            arc_arrays = self._leaving(
                np.frombuffer(row, rows.dtype), np.array([prev_piece])
            )
            return [
                arc
                for arc in zip(*(values.tolist() for values in arc_arrays[1:]))
                if arc[-1] < np.inf
            ]

        for position, row in enumerate(rows):
            for length, piece, weight in get_outgoing_arcs(row.tobytes(), prev_piece):
                if path_cost + weight < distance[position + length]:
                    distance[position + length], last_piece[position + length] = (
                        path_cost + weight,
                        piece,
                    )
            path_cost, prev_piece = distance[position + 1], last_piece[position + 1]


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(_REPLACE_ESCAPES)
