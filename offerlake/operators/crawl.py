"""Operators for link lists and the crawler's fetch log. They read the log and never fetch pages themselves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from offerlake.functions.text import trim
from offerlake.functions.times import year_month
from offerlake.functions.urls import first_url, is_valid_url, match_site
from offerlake.operators.pages import extract_offers, page_slug, parse_pages
from offerlake.operators.skew import can_broadcast
from offerlake.schema import OFFER_COLUMNS
from offerlake.session import materialize
from offerlake.sources.selectors import SiteSelectors


def parse_link_list(lines: DataFrame) -> DataFrame:
    """Return the trimmed, non-blank lines of a link list as `(line_no, url)`, keeping duplicates."""
    return lines.select("line_no", trim("line_text").alias("url")).filter(
        col("url") != ""
    )


def extract_links_from_notes(lines: DataFrame) -> DataFrame:
    """Extract the first URL from each free-text line that has one, without normalizing or validating it."""
    return lines.select("line_no", first_url("line_text").alias("url")).filter(
        isnotnull("url")
    )


def route_links(links: DataFrame, selectors: SiteSelectors) -> DataFrame:
    """Add an `is_valid` flag for each `url`, and the supported `site` it belongs to, if any."""
    url = col("url")
    return links.withColumns(
        {"is_valid": is_valid_url(url), "site": match_site(url, selectors.sites)}
    )


def routing_error_reason() -> Column:
    """Return the reason a routed link can't be loaded: `invalid_url`, `unsupported_site` or null."""
    return when(~col("is_valid"), "invalid_url").when(
        isnull("site"), "unsupported_site"
    )


def is_successful_fetch() -> Column:
    """Check whether a fetch returned a page. A null status indicates a timeout."""
    return isnotnull("http_status") & (col("http_status") < 400) & isnotnull("html")


def get_latest_fetch_ids(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the `fetch_id` of the latest successful fetch of each routed URL."""
    return (
        fetches.filter(is_successful_fetch())
        .groupBy("url")
        .agg(F.max(struct("fetched_at", "fetch_id")).alias("latest"))
        .join(
            links.filter(isnotnull("site")).select("url").distinct(), "url", "left_semi"
        )
        .select("latest.fetch_id")
    )


def get_linked_pages(
    links: DataFrame, fetches: DataFrame, selectors: SiteSelectors
) -> DataFrame:
    """Return the latest successful fetch of each routed URL, with its offer, `status` and archive `slug`.

    Page HTML is never shuffled. If there are too many fetch IDs to broadcast, it is cheaper to parse all pages in
    their existing partitions and filter the resulting offers.
    """
    latest_fetch_ids = materialize(get_latest_fetch_ids(links, fetches))

    def extract_page_offers(pages: DataFrame) -> DataFrame:
        routed = route_links(pages.filter(is_successful_fetch()), selectors).filter(
            isnotnull("site")
        )
        parsed = parse_pages(
            routed.select("url", "fetch_id", "site", "html"), selectors
        )
        offers = extract_offers(parsed, source="url", link=col("url"))
        return offers.select(
            "url", "fetch_id", "status", *OFFER_COLUMNS, page_slug().alias("slug")
        )

    if can_broadcast(latest_fetch_ids):
        return extract_page_offers(
            fetches.join(broadcast(latest_fetch_ids), "fetch_id", "left_semi")
        ).distinct()
    return (
        extract_page_offers(fetches)
        .join(latest_fetch_ids, "fetch_id", "left_semi")
        .distinct()
    )


def get_crawl_backlog(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the routed URLs that have never been fetched successfully, with listing and fetch attempt statistics."""
    link_stats = (
        links.filter(isnotnull("site"))
        .groupBy("url", "site")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("times_listed"))
    )
    fetch_stats = (
        fetches.select(
            "url",
            "fetch_id",
            "fetched_at",
            "http_status",
            is_successful_fetch().alias("is_good"),
        )
        .distinct()
        .groupBy("url")
        .agg(
            bool_or("is_good").alias("has_page"),
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            max_by("http_status", struct("fetched_at", "fetch_id")).alias(
                "last_status"
            ),
        )
    )
    backlog = link_stats.join(fetch_stats, "url", "left").filter(
        ~col("has_page").eqNullSafe(True)
    )
    return backlog.withColumn("attempts", zeroifnull("attempts")).drop("has_page")


def get_first_fetch_per_slug(pages: DataFrame) -> DataFrame:
    """Return the smallest `fetch_id` per `slug`, its `url`, and the number of other fetches as `skipped`."""
    return pages.groupBy("slug").agg(
        F.min("fetch_id").alias("fetch_id"),
        min_by("url", "fetch_id").alias("url"),
        (count_distinct("fetch_id") - 1).alias("skipped"),
    )


def get_existing_slugs(saved_pages: DataFrame) -> DataFrame:
    """Return the slugs of the `<slug>.html` files in a page folder."""
    file_name = col("file_name")
    return saved_pages.filter(file_name.endswith(".html")).select(
        left(file_name, length(file_name) - 5).alias("slug")
    )


def compute_selector_match_rates(
    fetches: DataFrame, selectors: SiteSelectors
) -> DataFrame:
    """Compute the share of fetched pages that each configured field's selector matches, per site and month."""
    routed = route_links(fetches.filter(is_successful_fetch()), selectors).filter(
        isnotnull("site")
    )
    pages = routed.select(
        "fetch_id", "site", year_month("fetched_at").alias("year_month"), "html"
    )
    fields_by_site = map_from_arrays(
        lit(selectors.sites).cast("array<string>"),
        lit([list(fields) for fields in selectors.fields.values()]).cast(
            "array<array<string>>"
        ),
    )
    # Deduplicate log rows after parsing, so the HTML is not shuffled.
    return (
        parse_pages(pages, selectors)
        .select("fetch_id", "site", "year_month", "page.matched_fields")
        .distinct()
        .withColumn("field_name", explode(fields_by_site[col("site")]))
        .groupBy("site", "year_month", "field_name")
        .agg(
            count("*").alias("total_pages"),
            count_if(array_contains("matched_fields", col("field_name"))).alias(
                "matched_pages"
            ),
        )
        .withColumn("hit_rate", col("matched_pages") / col("total_pages"))
    )
