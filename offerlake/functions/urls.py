"""URL extraction, validation and site matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_substr, when

from offerlake.functions.arrays import find_first
from offerlake.functions.text import WHITESPACE_PATTERN

# A URL in free text, and the stricter format required for ingestion: no port, and a path before any query string.
_URL_IN_TEXT_PATTERN = f"https?://[^{WHITESPACE_PATTERN}]+"
_VALID_URL_PATTERN = r"^https?://[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}(?:/[^\n]*)?\z"


def first_url(text: Column | str) -> Column:
    """Extract the first URL in the text, up to the next whitespace, or null if there is none."""
    return regexp_substr(text, lit(_URL_IN_TEXT_PATTERN))


def is_valid_url(url: Column) -> Column:
    return url.rlike(_VALID_URL_PATTERN)


def match_site(url: Column, sites: Sequence[str]) -> Column:
    """Return the first site whose name is a substring of the URL, or null if none matches or the URL is invalid."""
    site_names = lit(list(sites)).cast("array<string>")
    return when(
        is_valid_url(url), find_first(site_names, lambda site: url.contains(site))
    )
