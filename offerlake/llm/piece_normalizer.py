"""SentencePiece text normalization: the character map and the whitespace rules.

Both are deterministic, unweighted transducers, so composing them with a text yields one path: the normalized text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offerlake.llm.batches import to_utf8_bytes
from offerlake.llm.piece_model import SPACE_MARK, PieceModel


class PrecompiledCharsMap:
    """Applies normalization rules, such as NFKC, by replacing the longest match at each position.

    The precompiled format is the size of a double-array trie over UTF-8 bytes, the trie itself, and then the
    null-terminated replacement strings.
    """

    # Bit masks for a trie unit: its incoming label, and the flag that marks the end of a rule.
    _LABEL, _IS_FINAL = 0x800000FF, 0x100

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._jumps = self._units >> 10 << (self._units >> 6 & 8)
        self._outputs = charsmap[4 + trie_size :]

    def rewrite(self, text: bytes) -> bytes:
        data = np.frombuffer(text, np.uint8)
        starts, states, length, longest_matches = (
            np.arange(len(data)),
            self._jumps[0],
            0,
            {},
        )
        while len(starts):
            labels, length = data[starts + length], length + 1
            states = states ^ labels
            has_transition = (self._units[states] & self._LABEL == labels) & (
                labels > 0
            )
            starts, states = starts[has_transition], states[has_transition]
            is_final, states = (
                self._units[states] & self._IS_FINAL > 0,
                states ^ self._jumps[states],
            )
            offsets = (self._units[states[is_final]] & 0x7FFFFFFF).tolist()
            longest_matches |= {
                start: (length, offset)
                for start, offset in zip(starts[is_final].tolist(), offsets)
            }
            has_more = starts + length < len(data)
            starts, states = starts[has_more], states[has_more]

        parts, cursor = [], 0
        for start, (length, offset) in sorted(longest_matches.items()):
            if start >= cursor:
                parts += [
                    text[cursor:start],
                    self._outputs[offset : self._outputs.index(0, offset)],
                ]
                cursor = start + length
        return b"".join([*parts, text[cursor:]])


class Normalizer:
    def __init__(self, model: PieceModel):
        self._map = (
            PrecompiledCharsMap(model.character_map) if model.character_map else None
        )
        self._adds_prefix = model.adds_prefix
        self._squeezes_spaces = model.squeezes_spaces

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Normalize texts to match the vocabulary, using plain spaces instead of whitespace markers."""
        texts, is_empty = texts.cast(pa.string()), pc.equal(texts, "")
        if self._map:
            texts = pa.array(map(self._map.rewrite, to_utf8_bytes(texts)), pa.string())
        if self._squeezes_spaces:
            texts = pc.ascii_ltrim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._adds_prefix:
            texts = pc.if_else(
                is_empty, texts, pc.binary_join_element_wise("", texts, " ")
            )
        return pc.ascii_rtrim(texts, " ") if self._squeezes_spaces else texts
