"""Jobs that maintain the crawler's link list, backlog and page archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offerlake.operators import crawl
from offerlake.operators.pages import page_slug, parse_pages
from offerlake.operators.skew import lookup
from offerlake.plans.warehouse import Warehouse
from offerlake.session import materialize
from offerlake.sources.files import PathOrTable, list_page_names, read_lines
from offerlake.sources.link_list import LinkList
from offerlake.sources.selectors import SiteSelectors


def rewrite_link_list(
    link_list: LinkList,
    notes: PathOrTable,
    backup: bool = True,
    previous: PathOrTable | None = None,
) -> DataFrame:
    """Overwrite the link list with the first URL on each line of `notes`, and return those URLs.

    Raises `FileNotFoundError` before anything is written if `notes` doesn't exist.

    :param backup: keep an unmodified copy of the old list under a new name.
    :param previous: the old list, if it was previously stored outside `link_list`.
    """
    links = crawl.extract_links_from_notes(read_lines(link_list.spark, notes))
    if backup and previous is not None and not link_list.current_path():
        link_list.replace(read_lines(link_list.spark, previous), text="line_text")
    link_list.replace(links, backup=backup)
    return links


def write_crawl_backlog(
    target: LinkList, links: PathOrTable, fetches: DataFrame, selectors: SiteSelectors
) -> DataFrame:
    """Write the supported links with no fetched page as the crawler's next link list, and return the backlog."""
    routed_links = crawl.route_links(
        crawl.parse_link_list(read_lines(target.spark, links)), selectors
    )
    backlog = materialize(crawl.get_crawl_backlog(routed_links, fetches))
    target.replace(backlog, order="first_line_no", backup=False)
    return backlog


def archive_pages(
    warehouse: Warehouse, fetches: DataFrame, saved_pages: PathOrTable | None = None
) -> DataFrame:
    """Archive the first successful fetch of each new slug.

    Returns the added pages, each with a `skipped` count of the other fetches that had the same slug.
    """
    parsed_pages = parse_pages(
        fetches.filter(crawl.is_successful_fetch()).select("fetch_id", "url", "html")
    )
    return add_to_archive(
        warehouse, parsed_pages.withColumn("slug", page_slug()), fetches, saved_pages
    )


def add_to_archive(
    warehouse: Warehouse,
    slugs: DataFrame,
    fetches: DataFrame,
    saved_pages: PathOrTable | None,
) -> DataFrame:
    """Archive the first `(slug, fetch_id, url)` for each slug not already in the archive or the saved pages.

    Deduplication uses metadata only; the HTML is then joined from `fetches` for just the selected rows.
    """
    existing_slugs = warehouse.archive.read().select("slug")
    if saved_pages is not None:
        existing_slugs = existing_slugs.union(
            crawl.get_existing_slugs(list_page_names(warehouse.spark, saved_pages))
        )
    new_fetches = materialize(
        crawl.get_first_fetch_per_slug(slugs).join(existing_slugs, "slug", "left_anti")
    )
    # New pages are at the end of the fetch log, so this filter lets the scan skip most of it.
    recent_fetches = fetches.filter(
        col("fetch_id") >= new_fetches.agg(F.min("fetch_id")).scalar()
    )
    pages = lookup(
        recent_fetches.select("fetch_id", "html"),
        new_fetches,
        ["fetch_id"],
        is_stored=True,
    )
    warehouse.archive.append(pages.dropDuplicates(["fetch_id"]))
    return new_fetches
