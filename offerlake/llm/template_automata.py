"""Compile SPDX templates into a single word-level nondeterministic finite automaton (NFA).

    <<beginOptional>>optional text<<endOptional>>
    <<var;name="holder";match=".+">>                  one or more words; `.*` matches zero or more
    <<var;name="year";match=".{1,2}">>                one or two words
    <<var;name="verb";match="licensed|made available">>   one of the listed alternatives

All other text is required and must match word for word. Case (A-Z), punctuation and whitespace are ignored.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

from offerlake.llm.batches import iter_word_blocks

# A region is a word, `_SINGLE_WORD_WILDCARD`, `_MULTI_WORD_WILDCARD` (one or more words), or a list of
# alternative region sequences.
Region = bytes | list[list["Region"]]
_SINGLE_WORD_WILDCARD = b"*"
_MULTI_WORD_WILDCARD = b"+"

_TAG_PATTERN = re.compile(r'(<<(?:[^">]|"[^"]*")*>>)')
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


def iter_words(text: bytes) -> Iterator[bytes]:
    """Tokenize text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return chain.from_iterable(
        iter_word_blocks(text.translate(_WORD_TRANSLATION_TABLE))
    )


class TemplateAutomaton:
    """NFA whose states match a word or wildcard and transition to a set of states. State `~n` accepts template n."""

    def __init__(self, templates: Sequence[str]):
        self._expected: list[bytes] = []
        self._following: list[set[int]] = []
        self._openings: dict[bytes, list[int]] = {}
        for template_id, markup in enumerate(templates):
            for state in self._compile(_parse_template(markup), {~template_id}):
                if state < 0 or self._expected[state] == _SINGLE_WORD_WILDCARD:
                    raise ValueError(
                        f"A template must begin with wording, and some must be mandatory: {markup!r}"
                    )
                self._openings.setdefault(self._expected[state], []).append(state)

    def scan(self, words: Iterable[bytes]) -> tuple[int, list[tuple[int, int, int]]]:
        """Return the word count and a `(template_id, start, end)` tuple for each shortest template match."""
        # Partial matches in the same state behave identically from then on, so keep only the latest start per state.
        pending, matches, position = {}, {}, -1
        for position, word in enumerate(words):
            if pending or word in self._openings:
                active = pending | dict.fromkeys(self._openings.get(word, ()), position)
                pending = {}
                for state, start in active.items():
                    if self._expected[state] in (word, _SINGLE_WORD_WILDCARD):
                        for next_state in self._following[state]:
                            if next_state < 0:
                                matches.setdefault((~next_state, start), position + 1)
                            else:
                                pending[next_state] = max(
                                    start, pending.get(next_state, start)
                                )
        return position + 1, [
            (template_id, start, end) for (template_id, start), end in matches.items()
        ]

    def _compile(self, regions: list[Region], next_states: set[int]) -> set[int]:
        """Add states that match `regions` and then transition to `next_states`. Return the entry states."""
        for region in reversed(regions):
            if isinstance(region, list):
                next_states = set().union(
                    *[self._compile(alternative, next_states) for alternative in region]
                )
            elif region == _MULTI_WORD_WILDCARD:
                # Include the index of the state about to be added, giving it a self-loop.
                next_states = self._compile(
                    [_SINGLE_WORD_WILDCARD], next_states | {len(self._expected)}
                )
            else:
                self._expected.append(region)
                self._following.append(next_states)
                next_states = {len(self._expected) - 1}
        return next_states


def _parse_template(markup: str) -> list[Region]:
    stack: list[list[Region]] = [[]]
    for part in _TAG_PATTERN.split(markup):
        if part.startswith("<<beginOptional"):
            stack.append([])
        elif part == "<<endOptional>>" and len(stack) > 1:
            optional = stack.pop()
            stack[-1].append([optional, []])
        elif part.startswith("<<var;") and (
            match_attr := re.search(r';\s*match="([^"]*)"', part)
        ):
            stack[-1] += _parse_alternatives(match_attr[1])
        elif "<<" in part:
            raise ValueError(f"Unexpected markup in a template: {part!r}")
        else:
            stack[-1] += iter_words(part.encode())
    if len(stack) > 1:
        raise ValueError(f"An optional region doesn't end: {markup!r}")
    return stack[0]


def _parse_alternatives(pattern: str) -> list[Region]:
    if pattern == ".+":
        return [_MULTI_WORD_WILDCARD]
    if pattern == ".*":
        return [[[_MULTI_WORD_WILDCARD], []]]
    if bounds := re.fullmatch(r"\.\{(\d\d?),(\d\d?)\}", pattern):
        min_words, max_words = map(int, bounds.groups())
        optional = []
        for _ in range(max_words - min_words):
            optional = [[[_SINGLE_WORD_WILDCARD, *optional], []]]
        return [_SINGLE_WORD_WILDCARD] * min_words + optional
    if re.search(r"[][(){}*+?\\]", pattern):
        raise ValueError(
            f"A replaceable region takes up to 99 words, or alternative wordings, not {pattern!r}"
        )
    return [
        [list(iter_words(alternative.encode())) for alternative in pattern.split("|")]
    ]
