"""Extracts seed PII entities, candidate identifiers and their context patterns from a text."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Base types are detected and validated by format alone. `PII_TYPES` lists all types in sort order.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (*BASE_PII_TYPES, "secret")

# Texts that do not match this pattern cannot contain a mention.
PII_PREFILTER_PATTERN = "[0-9@]|AKIA"


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ipv4_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card_number(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    return (
        14 <= len(digits) <= 19
        and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    )


# Regex and validator for each seed type. If a match fails at the start of a character run, it fails at every later
# position in that run, so (*SKIP) skips them to keep the search linear. A secret is a cloud access key id, or a
# value that contains a digit and is assigned to a name such as `password`.
_SEED_RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
    "secret": (
        regex.compile(
            r"\bAKIA[0-9A-Z]{16}\b|"
            r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[:=] ?["']?\K(?=[^\s"']{0,64}[0-9])[\w+/-]{8,}"""
        ),
        bool,
    ),
}

# Matches candidate identifiers: delimited groups of digits, or a token containing a digit or an at sign.
_CANDIDATE_PATTERN = regex.compile(
    r"(?<![\w@])(?:\(?[0-9]++(?:[ ().-]{1,2}[0-9]++)++(*SKIP)(?![\w@])"
    r"|[^\W0-9]*+(?:[.+/-][^\W0-9]++)*+(*SKIP)(?:(?<=\w)[.+/-])?[0-9@]\w*+(?:[.@+/-]\w++)*+)"
)

_CONTEXT_CHARS = 48
_CONTEXT_TOKEN_PATTERN = regex.compile(r"\w+|[^\w\s]")
_DIGITS_TO_ZERO = str.maketrans("123456789", "0" * 9)


class Mention(NamedTuple):
    start: int
    end: int
    # The PII type for a seed, or None for a candidate.
    seed: str | None
    value: str
    patterns: list[str]


def extract_mentions(text: str) -> Iterator[Mention]:
    """Yield seed mentions (leftmost and non-overlapping within each type), then candidates that overlap no seed."""
    seed_mask = bytearray(len(text))
    for pii_type, (pattern, is_valid) in _SEED_RULES.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                seed_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield Mention(
                    *match.span(),
                    pii_type,
                    match[0],
                    _extract_context_patterns(text, *match.span())
                )
    for match in _CANDIDATE_PATTERN.finditer(text):
        if seed_mask.find(1, *match.span()) < 0:
            yield Mention(
                *match.span(),
                None,
                match[0],
                _extract_context_patterns(text, *match.span())
            )


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Two or three tokens of the same line around a slot, such as `call me at <number>`. One must be a word."""
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    value, after = text[start:end], text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    before, after = (
        _CONTEXT_TOKEN_PATTERN.findall(side.lower().translate(_DIGITS_TO_ZERO))
        for side in (before, after)
    )
    placeholder = (
        "<address>"
        if "@" in value
        else "<code>" if any(map(str.isalpha, value)) else "<number>"
    )
    contexts = [
        (before[len(before) - n_left :], after[:n_right])
        for n_left, n_right in ((3, 0), (2, 0), (1, 1), (0, 2))
        if n_left <= len(before) and n_right <= len(after)
    ]
    return [
        " ".join([*left, placeholder, *right])
        for left, right in contexts
        if any(map(str.isalpha, left + right))
    ]
