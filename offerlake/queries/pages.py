"""Queries over the offer pages in `saved_pages`, parsed with the default portal's selectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull, lit

from offerlake.operators import pages
from offerlake.operators.dumps import Portal
from offerlake.operators.quality import reconcile_offers
from offerlake.plans import archive, ingest
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import PORTAL_COLUMNS
from offerlake.sources.tables import (
    read_offers_for_parsing,
    read_table,
    site_selectors,
    stored_offers,
)

# HTML tag and CSS class that `backfill_from_pages` uses to extract positions.
POSITION_SELECTOR = ("div", "val-34t")


def extract_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a typed offer from each page, with a status indicating whether it can be stored."""
    return pages.extract_offers(_parse_saved_pages(spark, data_dir)).select(
        "file_name", "status", *PORTAL_COLUMNS
    )


def extract_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's title, company, location, category and publication timestamp."""
    return (
        _parse_saved_pages(spark, data_dir)
        .withColumns(pages.text_fields())
        .select("file_name", *pages.text_fields())
    )


def extract_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's publication timestamp without parsing the HTML."""
    return _read_pages_with_html(spark, data_dir).select(
        "file_name", pages.published_at("html").alias("date_add")
    )


def extract_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's salary range per contract type, or a single status row explaining why it has none."""
    salaries = pages.with_salary(_parse_saved_pages(spark, data_dir))
    entries = salaries.select(
        "file_name", col("salary_status").alias("status"), inline_outer("salary")
    )
    return entries.select(
        "file_name", "contract", "status", "pay_from", "pay_to", "currency"
    )


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's seniority, contract types and work mode."""
    return (
        _parse_saved_pages(spark, data_dir)
        .withColumns(pages.detail_fields())
        .select("file_name", *pages.detail_fields())
    )


def extract_tech_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's skill level per technology, or a single status row explaining why it has none."""
    stacks = pages.with_tech_stack(_parse_saved_pages(spark, data_dir))
    skills = stacks.select(
        "file_name", col("skills_status").alias("status"), inline_outer("tech_stack")
    )
    return skills.select("file_name", "technology", "status", "skill_level")


def resolve_original_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original URL of each saved page."""
    parsed_pages = pages.parse_pages(_read_pages_with_html(spark, data_dir))
    return parsed_pages.withColumns(pages.original_url()).select(
        "file_name", *pages.original_url()
    )


def page_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slug that each page would be archived under."""
    return pages.parse_pages(_read_pages_with_html(spark, data_dir)).select(
        "file_name", pages.page_slug().alias("slug")
    )


def reconcile_pages_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the changes that re-ingesting each page would make to `stored_offers`."""
    return reconcile_offers(
        extract_offers(spark, data_dir), stored_offers(spark, data_dir)
    )


def ingest_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all saved pages and return the offer table with each offer's source page."""
    saved_pages = read_table(spark, data_dir, "saved_pages")
    selectors = site_selectors(spark, data_dir)
    load_result = ingest.ingest_saved_pages(
        Warehouse.temporary(spark), saved_pages, selectors
    )
    return load_result.offers.select(
        "offer_id", *PORTAL_COLUMNS, col("origin_file").alias("file_name")
    )


def backfill_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored offers with missing positions, salaries, skills and links backfilled from their pages."""
    selectors = site_selectors(spark, data_dir).with_field(
        Portal.source, "position", *POSITION_SELECTOR
    )
    table = Warehouse.temporary(spark).table("filled_offers")
    saved_pages = read_table(spark, data_dir, "saved_pages")
    return archive.backfill_from_pages(
        table, saved_pages, selectors, offers=read_offers_for_parsing(spark, data_dir)
    )


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all saved and crawled pages to one directory, re-ingest them, and return each page's outcome."""
    source_warehouse = Warehouse.temporary(spark)
    target_warehouse = Warehouse.temporary(spark)
    export_dir = f"{source_warehouse.root}/pages"
    saved_pages = read_table(spark, data_dir, "saved_pages")
    skipped = archive.export_archive(
        source_warehouse,
        read_table(spark, data_dir, "page_fetches"),
        saved_pages,
        export_dir,
    )
    outcomes = archive.rebuild_from_archive(
        target_warehouse, export_dir, site_selectors(spark, data_dir)
    )
    return outcomes.unionByName(
        skipped.withColumn("outcome", lit("no_file")), allowMissingColumns=True
    )


def _read_pages_with_html(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_pages").filter(isnotnull("html"))


def _parse_saved_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.parse_pages(
        _read_pages_with_html(spark, data_dir),
        site_selectors(spark, data_dir),
        Portal.source,
    )
