"""Propose replacement selectors after a site redesign by finding the elements that contain known field values."""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    min_by,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from offerlake.functions.markup import PageScanner
from offerlake.functions.text import WHITESPACE_CHARS
from offerlake.operators.crawl import is_successful_fetch, route_links
from offerlake.operators.skew import lookup
from offerlake.session import materialize
from offerlake.sources.selectors import SiteSelectors

_INVENTORY_SCHEMA = """struct<
    missed: array<string>,
    matched: array<struct<field_name: string, text: binary>>,
    classed: array<struct<tag_name: string, css_class: string, text: binary>>>"""


def propose_selectors(fetches: DataFrame, selectors: SiteSelectors) -> DataFrame:
    """Count the successful fetches missing each field, per site, and propose the selector that covers the most.

    A page missing a field supports a selector (tag and CSS classes) if a matching element's text equals a value of
    that field on any page of the site. Ties are broken by tag, then class. `first_seen` is the earliest fetch time
    among the `supporting_pages`. The proposal is null if there are none.
    """
    field_key = ["site", "field_name"]
    selector_key = ["tag_name", "css_class"]
    pages = materialize(
        _build_page_inventories(fetches, selectors).dropDuplicates(["fetch_id"])
    )
    known_values = pages.select("site", inline("matched")).distinct()
    elements = pages.select(
        "site", "fetch_id", "fetched_at", "missed", inline("classed")
    )
    support = col("supporting_pages")
    proposals = (
        lookup(elements, known_values, ["site", "text"])
        .where(array_contains("missed", col("field_name")))
        .groupBy(*field_key, *selector_key)
        .agg(
            count_distinct("fetch_id").alias("supporting_pages"),
            F.min("fetched_at").alias("first_seen"),
        )
        .groupBy(*field_key)
        .agg(
            min_by(
                struct(*selector_key, support, "first_seen"),
                struct(-support, *selector_key),
            ).alias("best")
        )
        .select(*field_key, "best.*")
    )
    missing_fields = pages.select("site", explode("missed").alias("field_name"))
    missing_counts = missing_fields.groupBy(*field_key).agg(
        count("*").alias("missed_pages")
    )
    return missing_counts.join(proposals, field_key, "left").withColumn(
        "supporting_pages", zeroifnull(support)
    )


def _build_page_inventories(fetches: DataFrame, selectors: SiteSelectors) -> DataFrame:
    fields_by_site = selectors.fields
    arrow_type = to_arrow_type(DataType.fromDDL(_INVENTORY_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_scanner = lru_cache(maxsize=64)(
            lambda site: PageScanner(fields_by_site[site])
        )
        for batch in batches:
            pages = zip(batch["html"], batch["site"].to_pylist())
            inventories = [
                get_scanner(site).inventory(html.as_py(), WHITESPACE_CHARS)
                for html, site in pages
            ]
            yield batch.drop_columns("html").append_column(
                "page", pa.array(inventories, arrow_type)
            )

    routed_fetches = route_links(fetches.where(is_successful_fetch()), selectors).where(
        isnotnull("site")
    )
    schema = f"site string, fetch_id long, fetched_at timestamp_ntz, page {_INVENTORY_SCHEMA}"
    parsed_pages = routed_fetches.select(
        "site", "fetch_id", "fetched_at", "html"
    ).mapInArrow(parse_batches, schema)
    return parsed_pages.select("*", "page.*").drop("page")
