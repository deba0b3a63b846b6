"""Queries over `link_list`, `link_notes` and the crawler's `page_fetches`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlake.functions.urls import is_valid_url
from offerlake.operators import crawl, selector_proposals
from offerlake.plans import ingest, links
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import PORTAL_COLUMNS
from offerlake.session import materialize
from offerlake.sources.tables import read_table, site_selectors


def read_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed, non-blank lines of the link list."""
    return crawl.parse_link_list(read_table(spark, data_dir, "link_list"))


def write_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned link list as plain text and read it back with its new line numbers."""
    link_list = Warehouse.temporary(spark).link_list()
    link_list.replace(read_links(spark, data_dir))
    return crawl.parse_link_list(link_list.read())


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first URL from each line of the notes."""
    return crawl.extract_links_from_notes(read_table(spark, data_dir, "link_notes"))


def rewrite_link_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the link list, overwrite it with the URLs from the notes, and return those URLs."""
    notes = read_table(spark, data_dir, "link_notes")
    previous = read_table(spark, data_dir, "link_list")
    return links.rewrite_link_list(
        Warehouse.temporary(spark).link_list(), notes, previous=previous
    )


def validate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each URL in the link list is well formed."""
    return read_links(spark, data_dir).withColumn("is_valid", is_valid_url(col("url")))


def route_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each URL in the link list and match it to a supported site."""
    return crawl.route_links(
        read_links(spark, data_dir), site_selectors(spark, data_dir)
    )


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the crawl backlog: links to supported sites that have no fetched page yet."""
    target = Warehouse.temporary(spark).link_list("backlog")
    link_list = read_table(spark, data_dir, "link_list")
    return links.write_crawl_backlog(
        target,
        link_list,
        _read_fetches(spark, data_dir),
        site_selectors(spark, data_dir),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and return the crawled pages whose slug is not in `saved_pages`."""
    saved_pages = read_table(spark, data_dir, "saved_pages")
    return links.archive_pages(
        Warehouse.temporary(spark), _read_fetches(spark, data_dir), saved_pages
    )


def selector_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selector's match rate per site and month to detect site redesigns."""
    return crawl.compute_selector_match_rates(
        _read_fetches(spark, data_dir), site_selectors(spark, data_dir)
    )


def propose_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each selector that fails on some pages, propose one that matches the field's known values on those pages."""
    return selector_proposals.propose_selectors(
        _read_fetches(spark, data_dir), site_selectors(spark, data_dir)
    )


def extract_linked_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offer from each link's latest page, or the `reason` none could be extracted."""
    routed = materialize(route_urls(spark, data_dir))
    fetched = materialize(
        crawl.get_linked_pages(
            routed, _read_fetches(spark, data_dir), site_selectors(spark, data_dir)
        )
    )
    return ingest.build_link_candidates(routed, fetched).select(
        _line_no(), "reason", "fetch_id", *PORTAL_COLUMNS
    )


def ingest_linked_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all linked offers and return the offer table with each offer's source line number and fetch ID."""
    load_result = ingest.ingest_linked_offers(
        Warehouse.temporary(spark),
        read_table(spark, data_dir, "link_list"),
        _read_fetches(spark, data_dir),
        site_selectors(spark, data_dir),
        read_table(spark, data_dir, "saved_pages"),
    )
    return load_result.offers.select(
        "offer_id", *PORTAL_COLUMNS, _line_no(), "fetch_id"
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def _line_no():
    return col("origin_id").alias("line_no")
