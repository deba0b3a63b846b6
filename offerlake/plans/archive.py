"""Jobs that reprocess saved pages to backfill stored offers or rebuild the offer table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, octet_length

from offerlake.functions.urls import match_site
from offerlake.operators.dumps import Portal
from offerlake.operators.merge import backfill_nulls
from offerlake.operators.pages import extract_offers, original_url, parse_pages
from offerlake.plans import ingest, links
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import OFFER_KEY
from offerlake.session import materialize, scratch_scope
from offerlake.sources.files import PathOrTable, read_pages, write_pages
from offerlake.sources.selectors import SiteSelectors
from offerlake.sources.versioned import VersionedTable


@scratch_scope()
def backfill_from_pages(
    table: VersionedTable,
    pages: PathOrTable,
    selectors: SiteSelectors,
    site: str = Portal.source,
    offers: DataFrame | None = None,
) -> DataFrame:
    """Backfill the table's offers (or `offers`, if given) from one site's pages and overwrite the table.

    A regular load would ignore these pages because they aren't newer. See `merge.backfill_nulls` for what is filled.
    """
    extracted = extract_offers(
        parse_pages(read_pages(table.spark, pages), selectors, site)
    )
    return table.replace(
        backfill_nulls(table.read() if offers is None else offers, extracted)
    )


@scratch_scope()
def export_archive(
    warehouse: Warehouse, fetches: DataFrame, saved_pages: PathOrTable, folder: str
) -> DataFrame:
    """Archive newly crawled pages, then export the saved pages and the archived pages (named by slug) to a folder.

    Returns the `file_name` of each page that can't be written as a file, also saved to the `unwritten_pages` table.
    """
    saved = read_pages(warehouse.spark, saved_pages)
    links.archive_pages(warehouse, fetches, saved_pages)
    archived = warehouse.archive.read().select(concat("slug", lit(".html")), "html")
    return warehouse.table("unwritten_pages").replace(
        write_pages(saved.union(archived), folder)
    )


@scratch_scope()
def rebuild_from_archive(
    warehouse: Warehouse,
    pages: PathOrTable,
    selectors: SiteSelectors,
    default_site: str = Portal.source,
) -> DataFrame:
    """Load a folder of pages, inferring each page's site from its URL, and publish a per-file audit table.

    The `archive_account` table records each file's `outcome`: `stored`, `superseded`, or the reason it
    was quarantined.
    """
    pages_with_url = parse_pages(
        read_pages(warehouse.spark, pages), keep_html=True
    ).withColumns(original_url())
    site = coalesce(match_site(col("link"), selectors.sites), lit(default_site)).alias(
        "site"
    )
    pages_with_site = pages_with_url.select(
        "file_name", "html", site, octet_length("html").cast("long").alias("size_bytes")
    )
    candidates = materialize(
        ingest.build_page_candidates(
            parse_pages(pages_with_site, selectors), "size_bytes", "site"
        )
    )

    offers = ingest.load_candidates(warehouse, [candidates]).offers
    stored_files = (
        offers.filter(col("origin") == "file")
        .select("origin_file", lit("stored").alias("fate"))
        .distinct()
    )
    audit_report = candidates.join(stored_files, "origin_file", "left").select(
        col("origin_file").alias("file_name"),
        coalesce("reason", "fate", lit("superseded")).alias("outcome"),
        *("size_bytes", "site", *OFFER_KEY, "date_add"),
    )
    return warehouse.table("archive_account").replace(audit_report)
