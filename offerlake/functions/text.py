"""Text expressions. Whitespace, letters and case all follow the Unicode definitions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    translate,
    unhex,
    when,
)

# The characters with the Unicode property White_Space.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Character classes for regular expressions, since Java's \s and \w cover only ASCII.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
ALPHANUMERIC = r"\p{L}\p{N}"

# Accented lowercase Latin letters and their ASCII equivalents.
_ACCENTED = "àáâãäåąçćčďèéêëęěìíîïłñńňòóôõöøőřśšťùúûüůűýźżž"
_UNACCENTED = "aaaaaaacccdeeeeeeiiiilnnnooooooorsstuuuuuuyzzz"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def split_words(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving order."""
    return regexp_extract_all(lower(text), lit(f"[{ALPHANUMERIC}]+"), 0)


def plain_words(text: Column | str) -> Column:
    """Strip both precomposed and combining accents, then tokenize with `split_words`."""
    return split_words(
        translate(regexp_replace(lower(text), r"\p{M}", ""), _ACCENTED, _UNACCENTED)
    )


def add_prefix(prefix: str, texts: Column) -> Column:
    """Format each element as `prefix:text`, so different kinds of values can share an array without collisions."""
    return transform(texts, lambda text: concat_ws(":", lit(prefix), text))


def digest(*columns: Column | str) -> Column:
    """Hash the columns to 16 bytes. Unlike with a 64-bit hash, collision risk is negligible at any table size."""
    return unhex(substring(sha2(to_json(struct(*columns)), 256), 1, 32))


def slug(title: Column | str) -> Column:
    """Convert a page title to a filename-safe slug, or `no_title` if the title is null or empty."""
    sanitized = regexp_replace(title, f"[^{ALPHANUMERIC} _-]", "")
    return when(length(title) > 0, lower(translate(sanitized, " ", "_"))).otherwise(
        "no_title"
    )
