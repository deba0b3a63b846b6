"""Parses HTML pages into trees of block elements with text blocks as leaves, and extracts node features."""

import re
from collections import Counter
from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
from pyspark import cloudpickle

from offerlake.functions import markup
from offerlake.functions.markup import (
    MARKUP_PATTERN,
    TAG_NAME_PATTERN,
    VOID_TAGS,
    parse_attributes,
    decode_references,
)
from offerlake.llm.batches import sizes_to_offsets
from offerlake.llm.page_parts import BOILERPLATE_NAMES, BOILERPLATE_TAGS

cloudpickle.register_pickle_by_value(markup)

# Size of the feature space. Numeric features use the lowest indices, and hashed features use the rest.
NUM_FEATURES = 1 << 16
_NUM_NUMERIC_FEATURES = 1 << 10

# Block-level HTML elements, plus form controls.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Elements whose text is not rendered as part of the page.
_NON_TEXT_TAGS = frozenset(
    "audio canvas datalist iframe noscript object select svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_ENDS = tuple('.!?…:"”»。')


class Tag(NamedTuple):
    name: str
    is_end: bool = False
    is_unseen: bool = False
    # Tokens from the class, id and role attributes.
    hints: tuple[str, ...] = ()

    def marks_side_part(self) -> bool:
        return self.name in BOILERPLATE_TAGS or not BOILERPLATE_NAMES.isdisjoint(
            self.hints
        )


TEXT, _ROOT, _NO_TAG = Tag("#text"), Tag("#page"), Tag("")


class Forest:
    """Parse trees for a batch of pages, stored as flat node arrays in document order. Roots have parent -1."""

    def __init__(self, pages: Iterable[str]):
        self.tags: list[Tag] = []
        self.texts: list[str] = []
        self._parents = []
        self._depths = []
        self._link_chars = []
        self._known_tags = {}
        for html in pages:
            self._add_page(html)
        self.parents, self.depths = np.array(self._parents, np.int64), np.array(
            self._depths, np.int64
        )
        self.chars = np.array([len(text) for text in self.texts], np.int64)
        self.is_leaf = self.chars > 0
        self.roots = np.flatnonzero(self.parents < 0)
        self.pages = np.cumsum(self.parents < 0) - 1
        # Non-root nodes, grouped by depth.
        self.levels = np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]
        self._sizes = np.ones(len(self.tags), np.int64)
        for level in reversed(self.levels):
            np.add.at(self._sizes, self.parents[level], self._sizes[level])

    def subtree_sums(self, values: Iterable[int]) -> np.ndarray:
        """Return the sum of `values` over each node and its descendants."""
        prefix_sums = sizes_to_offsets(np.fromiter(values, np.int64))
        return prefix_sums[np.arange(len(self.tags)) + self._sizes] - prefix_sums[:-1]

    def blocks(self, is_selected: np.ndarray) -> list[list[str]]:
        """Return the text of the selected leaves for each page, in document order."""
        blocks = [[] for _ in self.roots]
        for node in np.flatnonzero(is_selected & self.is_leaf).tolist():
            blocks[self.pages[node]].append(self.texts[node])
        return blocks

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all `(node, feature)` index pairs as two parallel arrays.

        Elements get their tag and hints, leaves get their parent's tag, and both get binned numeric features.
        """
        element_features, leaf_features = {}, {}
        for tag in set(self.tags):
            element_features[tag] = [
                *map(
                    _hash_feature,
                    [
                        f"<{tag.name}>",
                        *tag.hints,
                        *["side part"] * tag.marks_side_part(),
                    ],
                )
            ]
            leaf_features[tag] = [_hash_feature(f"in <{tag.name}>")]
        hashed_features = [
            leaf_features[self.tags[parent]] if tag is TEXT else element_features[tag]
            for tag, parent in zip(self.tags, self._parents)
        ]
        nodes = np.arange(len(self.tags))
        numeric_features = [
            64 * i + 32 * self.is_leaf + bins for i, bins in enumerate(self._measures())
        ]
        return (
            np.concatenate(
                [
                    nodes.repeat([len(indices) for indices in hashed_features]),
                    np.tile(nodes, len(numeric_features)),
                ]
            ),
            np.concatenate(
                [
                    np.fromiter(chain.from_iterable(hashed_features), np.int64),
                    *numeric_features,
                ]
            ),
        )

    def _measures(self) -> list[np.ndarray]:
        """Return binned text length, link density, page text ratio, sentence ratio and position relative to `h1`."""
        chars = self.subtree_sums(self.chars)
        sentence_chars = self.subtree_sums(
            len(text) * text.endswith(_SENTENCE_ENDS) for text in self.texts
        )
        is_title = np.array([tag.name == "h1" for tag in self.tags], np.int64)
        titles_before = sizes_to_offsets(is_title)[:-1]
        root = self.roots[self.pages]

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.minimum(4 * numerator // np.maximum(denominator, 1), 3)

        return [
            np.log(chars + 1).astype(np.int64).clip(max=6),
            bin_ratio(self.subtree_sums(self._link_chars), chars),
            bin_ratio(chars, chars[root]),
            bin_ratio(sentence_chars, chars),
            np.where(
                self.subtree_sums(is_title) > 0, 2, titles_before > titles_before[root]
            ),
        ]

    def _add_page(self, html: str) -> None:
        """Parse a page and append its nodes to the forest.

        An element is closed by its own or an ancestor's end tag, implicitly by a start tag, or at the end of input.
        """
        stack, open_count, hidden_depth = [self._add_node(_ROOT, [])], Counter(), 0
        text_buffer, link_chars, in_link = [], 0, False

        def flush_block() -> None:
            nonlocal link_chars
            if text_buffer and (text := " ".join("".join(text_buffer).split())):
                self._add_node(TEXT, stack, text, link_chars)
            text_buffer.clear()
            link_chars = 0

        def close_innermost() -> str:
            nonlocal hidden_depth
            closed = self.tags[stack.pop()]
            open_count[closed.name] -= 1
            hidden_depth -= closed.is_unseen
            return closed.name

        parts = MARKUP_PATTERN.split(html)
        for raw_tag, text in zip(["", *parts[1::2]], parts[::2]):
            name, is_end, is_hidden, _ = tag = self._known_tags.get(
                raw_tag
            ) or self._read_tag(raw_tag)
            if name in _BLOCK_TAGS and not hidden_depth:
                flush_block()
            if name in ("head", "body"):
                while open_count["title"]:
                    close_innermost()
            elif is_end:
                if open_count[name]:
                    while close_innermost() != name:
                        pass
            elif name in VOID_TAGS:
                text_buffer.append(
                    " " if name in ("br", "hr") and not hidden_depth else ""
                )
            elif name in _BLOCK_TAGS or is_hidden or open_count[name]:
                implied_end_tags = (
                    ("p", *_IMPLIED_END_TAGS.get(name, ()))
                    if name in _BLOCK_TAGS
                    else ()
                )
                while self.tags[stack[-1]].name in implied_end_tags:
                    close_innermost()
                stack.append(self._add_node(tag, stack))
                open_count[name] += 1
                hidden_depth += is_hidden
            if name == "a" or (is_end and name in _BLOCK_TAGS):
                in_link = not is_end
            if text and not hidden_depth:
                text_buffer.append(decode_references(text))
                link_chars += in_link * len(text.strip())
        flush_block()

    def _add_node(
        self, tag: Tag, stack: list[int], text: str = "", link_chars: int = 0
    ) -> int:
        self.tags.append(tag)
        self.texts.append(text)
        self._parents.append(stack[-1] if stack else -1)
        self._depths.append(len(stack))
        self._link_chars.append(link_chars)
        return len(self.tags) - 1

    def _read_tag(self, raw_tag: str) -> Tag:
        match = TAG_NAME_PATTERN.match(raw_tag)
        name = match[2].lower() if match else ""
        if name in ("", "script", "style") or (
            name == "svg" and raw_tag.endswith("/>")
        ):
            return _NO_TAG
        attributes = parse_attributes(raw_tag) if len(raw_tag) > match.end() + 1 else {}
        is_hidden = (
            name in _NON_TEXT_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        hints = _NAME_PART_PATTERN.findall(
            " ".join(
                attributes.get(attribute, "") for attribute in ("class", "id", "role")
            )
        )
        self._known_tags[raw_tag] = Tag(
            name, bool(match[1]), is_hidden, tuple(dict.fromkeys(map(str.lower, hints)))
        )
        return self._known_tags[raw_tag]


def _hash_feature(name: str) -> int:
    return _NUM_NUMERIC_FEATURES + crc32(name.encode()) % (
        NUM_FEATURES - _NUM_NUMERIC_FEATURES
    )
