"""Extract raw text from an HTML page using a site's selectors.

This runs row by row in Python, because where an element ends depends on all preceding tags.
The extracted text is parsed by Spark expressions in `operators.pages`.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from itertools import accumulate

# The HTML elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Browsers write this prefix before the source URL of a saved page.
SAVED_FROM = "Saved from"

_TAG_REMAINDER_PATTERN = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+>?"""
MARKUP_PATTERN = re.compile(
    rf"""(<(?: !--.*?(?:-->|\Z)
             | script(?![^\s/>]){_TAG_REMAINDER_PATTERN}.*?(?:</script\s*>|\Z)
             | style(?![^\s/>]){_TAG_REMAINDER_PATTERN}.*?(?:</style\s*>|\Z)
             | [a-z]{_TAG_REMAINDER_PATTERN}
             | [/!?][^>]*+>? ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_HIDDEN_TEXT_PATTERN = re.compile(
    rf"(?is)<!--(.*?)(?:-->)?\Z|<script(?![^\s/>]){_TAG_REMAINDER_PATTERN}(.*?)(?:</script\s*>)?\Z"
)
_LONG_CHAR_REF_PATTERN = re.compile("&#([0-9]{9,})")

_START, _END, _EMPTY = range(3)

# Tags extracted for every site, regardless of CSS class.
_ALWAYS_EXTRACTED_TAGS = ("title", "h1", "link", "meta")

# Fields whose value is the text of the first matching element.
_PLAIN_FIELDS = (
    "company",
    "location",
    "category",
    "position",
    "experience",
    "employment",
    "operating_mode",
)


class PageScanner:
    """Scans the pages of one site. `selectors` maps each field name to its (tag name, CSS class)."""

    def __init__(self, selectors: Mapping[str, tuple[str, str]]):
        self._fields = selectors
        # Cache parsed tags, since a site's pages repeat the same few.
        self._cached_meaning = lru_cache(maxsize=8192)(self._meaning)

    def scan(self, html: str) -> dict:
        """Extract the untrimmed text and attributes needed to build an offer, with entities decoded."""
        # `parts` alternates between text and markup. Elements are identified by the index of their start tag.
        parts = MARKUP_PATTERN.split(html)
        matches, parents, ends = self._find_elements(parts)

        def get_first_text(elements: Sequence[int], ancestor: int = -1) -> str | None:
            first = bisect_right(elements, ancestor)
            if first == len(elements) or elements[first] >= ends.get(
                ancestor, len(parts)
            ):
                return None
            return "".join(
                map(
                    decode_references,
                    parts[elements[first] + 1 : ends.get(elements[first]) : 2],
                )
            )

        def get_text_pairs(block: str, left: str, right: str) -> list[tuple]:
            return [
                (get_first_text(matches[left], e), get_first_text(matches[right], e))
                for e in matches[block]
            ]

        links, metas = [
            (parse_attributes(parts[element]) for element in matches[tag])
            for tag in ("<link>", "<meta>")
        ]
        return {
            "matched_fields": [field for field in self._fields if matches[field]],
            "page_title": get_first_text(matches["<title>"]),
            "title": (
                get_first_text(matches["<h1>"], matches["title"][0])
                if matches["title"]
                else None
            ),
            **{field: get_first_text(matches[field]) for field in _PLAIN_FIELDS},
            "salaries": get_text_pairs(
                "salary_block", "salary_range", "salary_contract"
            ),
            "details": [
                (
                    get_first_text([e]),
                    get_first_text(matches["detail_value"], parents[e]),
                )
                for e in matches["detail_label"]
            ],
            "skills": get_text_pairs("skill_block", "skill_name", "skill_level"),
            "canonical": next(
                (
                    a.get("href")
                    for a in links
                    if "canonical" in a.get("rel", "").split()
                ),
                None,
            ),
            "og_url": next(
                (a.get("content") for a in metas if a.get("property") == "og:url"), None
            ),
            "saved_notes": (
                _find_saved_from_notes(parts)
                if SAVED_FROM in html or "&#" in html
                else []
            ),
        }

    def inventory(self, html: str, whitespace: str) -> dict:
        """Return the `missed` fields, the text of `matched` fields and, if any field is missed, all `classed` elements.

        `classed` elements are those with a CSS class. Text is trimmed and hashed. Elements without text are omitted.
        """
        parts = MARKUP_PATTERN.split(html)
        matches, _, ends = self._find_elements(parts)
        text_nodes = [decode_references(part) for part in parts[::2]]
        page_text = "".join(text_nodes)
        offsets = list(accumulate(map(len, text_nodes)))

        @lru_cache(maxsize=1024)
        def hash_span(start: int, end: int) -> bytes:
            text = page_text[start:end].strip(whitespace).encode()
            return text and blake2b(text, digest_size=16).digest()

        def hash_element_text(element: int) -> bytes:
            return hash_span(
                offsets[element // 2], offsets[ends.get(element, len(parts)) // 2]
            )

        missed = [field for field in self._fields if not matches[field]]
        classed = set()
        for element in range(1, len(parts), 2) if missed else ():
            kind, tag, _ = self._meaning(parts[element])
            if kind == _START and (
                classes := parse_attributes(parts[element]).get("class", "").split()
            ):
                classed.add((tag, " ".join(classes), hash_element_text(element)))
        matched = {
            (field, hash_element_text(element))
            for field in self._fields
            for element in matches[field]
        }
        return {
            "missed": missed,
            "matched": [m for m in matched if m[-1]],
            "classed": [c for c in classed if c[-1]],
        }

    def _find_elements(self, parts: list[str]) -> tuple[dict, dict, dict]:
        """Return the matching elements by selector name, their parents, and the end index of each closed element."""
        matches, parents, ends = defaultdict(list), {}, {}
        open_elements = [("", -1)]
        open_count = defaultdict(int)
        for index in range(1, len(parts), 2):
            markup = parts[index]
            kind, tag, names = (
                self._cached_meaning(markup)
                if len(markup) < 256
                else self._meaning(markup)
            )
            for name in names:
                matches[name].append(index)
                parents[index] = open_elements[-1][1]
            if kind == _START:
                open_elements.append((tag, index))
                open_count[tag] += 1
            elif kind == _EMPTY:
                ends[index] = index
            elif open_count[tag]:
                closed_tag = None
                while closed_tag != tag:
                    closed_tag, element = open_elements.pop()
                    open_count[closed_tag] -= 1
                    ends[element] = index
        return matches, parents, ends

    def _meaning(self, markup: str) -> tuple[int, str, list[str]]:
        """Parse a markup token into its kind, its tag name and the names of the selectors it matches."""
        match = TAG_NAME_PATTERN.match(markup)
        if not match or (tag := match[2].lower()) in ("script", "style"):
            return _EMPTY, "", []
        if match[1]:
            return _END, tag, []
        names = [f"<{tag}>"] if tag in _ALWAYS_EXTRACTED_TAGS else []
        if candidates := [
            (name, css)
            for name, (field_tag, css) in self._fields.items()
            if field_tag.lower() == tag
        ]:
            classes = parse_attributes(markup).get("class", "").split()
            names += [
                name
                for name, css in candidates
                if css in classes or css == " ".join(classes)
            ]
        return _EMPTY if tag in VOID_TAGS else _START, tag, names


def decode_references(text: str) -> str:
    """Decode character references. Overlong numbers are safely truncated: eight digits are already out of range."""
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def parse_attributes(start_tag: str) -> dict[str, str]:
    """Return a tag's decoded attribute values, keyed by lowercase attribute name."""
    attributes = _ATTRIBUTE_PATTERN.findall(start_tag)[1:]
    return {
        name.lower(): decode_references(double or single or unquoted)
        for name, double, single, unquoted in attributes
    }


def _find_saved_from_notes(parts: list[str]) -> list[str]:
    """Return the text nodes, comments and script bodies that contain `SAVED_FROM`."""
    texts = []
    for index, part in enumerate(parts):
        if index % 2 == 0:
            texts.append(decode_references(part))
        elif SAVED_FROM in part and (match := _HIDDEN_TEXT_PATTERN.match(part)):
            texts.append(match[1] or match[2] or "")
    return [text for text in texts if SAVED_FROM in text]
