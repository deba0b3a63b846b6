"""Extracting offers from HTML pages.

`scan_pages` parses each page once and leaves the selected raw texts in a `page` struct. The other
functions are native expressions over that struct.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    coalesce,
    col,
    exists,
    get,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from offerlake.functions import markup
from offerlake.functions.arrays import find_first, deduplicate_by_name
from offerlake.functions.pay import salary_entry
from offerlake.functions.skills import parse_skill_level, skill_struct
from offerlake.functions.text import ALPHANUMERIC, WHITESPACE_PATTERN, slug, trim
from offerlake.functions.times import parse_time
from offerlake.operators.offers import has_required_columns
from offerlake.session import limit_arrow_batch_size
from offerlake.sources.selectors import SiteSelectors

# Ship the scanner inside the task, so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(markup)

_PAGE_SCHEMA = """
    matched_fields array<string>, page_title string,
    title string, company string, location string, category string, position string,
    experience string, employment string, operating_mode string,
    salaries array<struct<range: string, terms: string>>,
    details array<struct<label: string, value: string>>,
    skills array<struct<name: string, level: string>>,
    canonical string, og_url string, saved_notes array<string>
"""

# As Python objects, the texts found in a page take more memory than the page, so only so many are held.
_PAGE_BATCH_SIZE = 250

# How pages write the publication time (in JSON inside a script's string), a pay range and its contract.
_PUBLISHED_AT_PATTERN = r'\\"publishedAt\\":\\"([^\n]*?)\\"'
_SALARY_RANGE_PATTERN = rf"^(\d[\d{WHITESPACE_PATTERN}]*\d){WHITESPACE_PATTERN}*-{WHITESPACE_PATTERN}*(\d[\d{WHITESPACE_PATTERN}]*\d){WHITESPACE_PATTERN}*([{ALPHANUMERIC}_]+)"
_CONTRACT_PATTERN = rf"-{WHITESPACE_PATTERN}*([{ALPHANUMERIC}_]+)\z"

# The offer columns that come from labelled details, each with its label.
DETAIL_LABELS = {
    "experience": "Experience",
    "employment": "Employment Type",
    "operating_mode": "Operating mode",
}


def parse_pages(
    pages: DataFrame,
    selectors: SiteSelectors | None = None,
    site: str | None = None,
    keep_html: bool = False,
) -> DataFrame:
    """Replace `html` by the `page` struct and the raw `published_at`; both are null without html.

    All pages are read with the selectors of `site`, or else each with those of its own `site` column. An
    unknown site matches no element, and a malformed page gives whatever can be found in it. Should a page defeat
    the scanner all the same, its `page` is null, and no other page is affected.

    To bound the memory of the Python workers, this applies `use_small_batches` to the session.
    """
    limit_arrow_batch_size(pages.sparkSession)
    own_site = (
        col("site")
        if site is None and "site" in pages.columns
        else lit(site).cast("string")
    )
    prepared = pages.withColumns(
        {
            "published_at": regexp_extract("html", _PUBLISHED_AT_PATTERN, 1),
            "_site": own_site,
        }
    )
    consumed = ["_site"] if keep_html else ["_site", "html"]
    page_type = DataType.fromDDL(_PAGE_SCHEMA)
    arrow_type = to_arrow_type(page_type)
    fields_by_site = selectors.fields if selectors else {}
    new_scanner = markup.PageScanner
    pages_at_once = _PAGE_BATCH_SIZE

    def scan_one(scanner: markup.PageScanner, html: str | None) -> dict | None:
        try:
            return None if html is None else scanner.scan(html)
        except (ArithmeticError, LookupError, RecursionError, ValueError):
            return None

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner_of = lru_cache(maxsize=64)(
            lambda name: new_scanner(fields_by_site.get(name, {}))
        )
        for batch in batches:
            for start in range(0, len(batch), pages_at_once):
                part = batch.slice(start, pages_at_once)
                sites = part["_site"].to_pylist()
                found = [
                    scan_one(scanner_of(name), html.as_py())
                    for html, name in zip(part["html"], sites)
                ]
                yield part.drop_columns(consumed).append_column(
                    "page", pa.array(found, arrow_type)
                )

    kept = [field for field in prepared.schema if field.name not in consumed]
    return prepared.mapInArrow(
        scan, StructType([*kept, StructField("page", page_type)])
    )


def published_at(html: Column | str) -> Column:
    """A page's publication time, straight from its raw text."""
    return parse_time(regexp_extract(html, _PUBLISHED_AT_PATTERN, 1))


def page_slug() -> Column:
    """The name under which a scanned page is archived."""
    return slug("page.page_title")


@cache
def text_fields() -> dict[str, Column]:
    """The offer key and publication time of a scanned page. A missing element gives null."""
    return {
        "title": trim("page.title"),
        "company": trim("page.company"),
        "location": lower(trim("page.location")),
        "category": lower(trim("page.category")),
        "date_add": parse_time(col("published_at")),
    }


@cache
def detail_fields() -> dict[str, Column]:
    """Seniority, contract types and work mode. A label without a value ends the reading; repeats overrule."""
    details = col("page.details")
    first_gap = array_position(
        transform(details, lambda pair: pair["value"].isNull()), True
    )
    newest_first = reverse(
        when(first_gap > 0, F.slice(details, 1, first_gap - 1)).otherwise(details)
    )

    def value_of(label: str) -> Column:
        return lower(
            trim(
                find_first(newest_first, lambda pair: trim(pair["label"]) == label)[
                    "value"
                ]
            )
        )

    return {
        column: coalesce(value_of(label), trim(f"page.{column}"))
        for column, label in DETAIL_LABELS.items()
    }


@cache
def original_url() -> dict[str, Column]:
    """The `link` from which a page was saved, and what it was `found_in`."""
    rests = transform(
        "page.saved_notes",
        lambda note: trim(substring_index(note, markup.SAVED_FROM, -1)),
    )
    candidates = {
        "canonical": col("page.canonical"),
        "og_url": col("page.og_url"),
        "saved_from": find_first(rests, lambda rest: rest.startswith("http")),
    }
    return {
        "link": coalesce(*candidates.values()),
        "found_in": coalesce(
            *[when(link.isNotNull(), place) for place, link in candidates.items()]
        ),
    }


def with_salary(scanned: DataFrame) -> DataFrame:
    """Add `salary` and its `salary_status`: `ok`, `none`, or the first faulty block's fault.

    The faults are `incomplete` and `bad_format`; with either, the salary is null.
    """
    return scanned.withColumn("salary_status", _salary_status()).withColumn(
        "salary", _salary()
    )


def with_tech_stack(scanned: DataFrame) -> DataFrame:
    """Add `tech_stack` and its `skills_status`: `ok`, `none`, or `incomplete` with a null tech stack."""
    return scanned.withColumns(_tech_stack_columns())


def extract_offers(
    scanned: DataFrame, source: str = "file", link: Column | None = None
) -> DataFrame:
    """Add the typed offer columns to scanned pages, filled as far as found, and a `status`.

    The status is `unreadable`, `bad_salary`, `missing_field`, or `ok` for an offer that can be stored.
    Without a `link`, the page's own statement of its address is used.
    """
    status = (
        when(isnull("page"), "unreadable")
        .when(col("salary_status") == "bad_format", "bad_salary")
        .when(~has_required_columns(), "missing_field")
        .otherwise("ok")
    )
    origin = {
        "link": original_url()["link"] if link is None else link,
        "source": lit(source),
    }
    offers = with_tech_stack(with_salary(scanned)).withColumns(
        text_fields() | detail_fields() | origin
    )
    return offers.withColumns({"position": trim("page.position"), "status": status})


@cache
def _salary_status() -> Column:
    def fault(block: Column) -> Column:
        well_formed = trim(block["range"]).rlike(_SALARY_RANGE_PATTERN) & trim(
            block["terms"]
        ).rlike(_CONTRACT_PATTERN)
        is_incomplete = block["range"].isNull() | block["terms"].isNull()
        return when(is_incomplete, "incomplete").when(~well_formed, "bad_format")

    first_fault = get(array_compact(transform("page.salaries", fault)), 0)
    return when(size("page.salaries") == 0, "none").otherwise(
        coalesce(first_fault, lit("ok"))
    )


@cache
def _salary() -> Column:
    def entry(block: Column) -> Column:
        pay_range = trim(block["range"])
        low, high, currency = [
            regexp_extract(pay_range, _SALARY_RANGE_PATTERN, group)
            for group in (1, 2, 3)
        ]
        bounds = [
            regexp_replace(bound, WHITESPACE_PATTERN, "").try_cast("double")
            for bound in (low, high)
        ]
        contract = regexp_extract(trim(block["terms"]), _CONTRACT_PATTERN, 1)
        return salary_entry(lower(contract), *bounds, lower(currency))

    entries = deduplicate_by_name(transform("page.salaries", entry), "contract")
    return when(col("salary_status").isin("ok", "none"), entries)


@cache
def _tech_stack_columns() -> dict[str, Column]:
    blocks = col("page.skills")
    is_incomplete = exists(
        blocks, lambda block: block["name"].isNull() | block["level"].isNull()
    )
    skills = transform(
        blocks,
        lambda block: skill_struct(
            trim(block["name"]), parse_skill_level(trim(block["level"]))
        ),
    )
    return {
        "skills_status": when(is_incomplete, "incomplete")
        .when(size(blocks) == 0, "none")
        .otherwise("ok"),
        "tech_stack": when(~is_incomplete, deduplicate_by_name(skills, "technology")),
    }
