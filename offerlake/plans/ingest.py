"""Jobs that ingest dumps, saved pages and linked pages into the offer table.

Each source is parsed once into *candidates*: rows with provenance, the offer columns and a rejection `reason`
(null for valid rows). Rejected rows are quarantined and valid rows are merged. Writes to each table are
atomic and idempotent, so an interrupted load can safely be rerun.
"""

import logging
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    nullif,
)

from offerlake.operators import crawl
from offerlake.operators.dumps import Portal, is_loadable, offer_fields, parse_dumps
from offerlake.operators.offers import parse_offers
from offerlake.operators.pages import extract_offers, parse_pages
from offerlake.operators.skew import lookup
from offerlake.plans.links import add_to_archive
from offerlake.plans.warehouse import QUARANTINE_SCHEMA, Warehouse
from offerlake.schema import OFFER_COLUMNS
from offerlake.session import run_in_parallel, materialize, scratch_scope
from offerlake.sources.files import PathOrTable, read_dump_files, read_lines, read_pages
from offerlake.sources.offer_table import MergeResult, with_provenance
from offerlake.sources.selectors import SiteSelectors

logger = logging.getLogger(__name__)

_CANDIDATE_COLUMNS = (*QUARANTINE_SCHEMA.names, *OFFER_COLUMNS)


@dataclass(frozen=True)
class LoadResult:
    """The offer table after a load, with load metrics. All counts are zero if the load was already applied."""

    merged: MergeResult
    files_loaded: int = 0
    # Rejected row counts, keyed by (origin, reason).
    rejected: dict[tuple[str, str], int] = field(default_factory=dict)

    @property
    def offers(self) -> DataFrame:
        return self.merged.offers

    def offers_per_origin(self) -> dict[str, int]:
        """Count the table's offers by source type."""
        return dict(self.offers.groupBy("origin").count().collect())


@scratch_scope()
def ingest_dumps(
    warehouse: Warehouse,
    dumps: PathOrTable,
    portal: Portal = Portal(),
    whole_files: bool = True,
    load_id: str | None = None,
) -> LoadResult:
    """Recursively load a folder of JSON dumps.

    :param whole_files: reject the entire file if any record is invalid; otherwise reject only that record.
    :param load_id: an idempotency key. If the warehouse already has it, the load is skipped without reading the dumps.
    """
    if warehouse.offers.versions.has_load(load_id) and warehouse.quarantine.has_load(
        load_id
    ):
        logger.info("Load %s is already in the warehouse", load_id)
        return LoadResult(warehouse.offers.unchanged())
    return load_candidates(
        warehouse,
        [_stage_dumps(warehouse, dumps, portal, whole_files)],
        load_id=load_id,
    )


@scratch_scope()
def ingest_saved_pages(
    warehouse: Warehouse,
    pages: PathOrTable,
    selectors: SiteSelectors,
    site: str = Portal.source,
) -> LoadResult:
    """Load a folder of offer pages saved from one site. Nothing is written if `selectors` is empty."""
    if not _can_read_pages(selectors):
        return LoadResult(warehouse.offers.unchanged())
    return load_candidates(warehouse, [_stage_pages(warehouse, pages, selectors, site)])


@scratch_scope()
def ingest_linked_offers(
    warehouse: Warehouse,
    links: PathOrTable,
    fetches: DataFrame,
    selectors: SiteSelectors,
    saved_pages: PathOrTable | None = None,
) -> LoadResult:
    """Load the latest crawled page for each listed link, and archive it unless its slug is in `saved_pages`."""
    return load_candidates(
        warehouse, [_stage_links(warehouse, links, fetches, selectors, saved_pages)]
    )


@scratch_scope()
def refresh_all_sources(
    warehouse: Warehouse,
    *,
    stored: DataFrame | None = None,
    dumps: PathOrTable | None = None,
    saved_pages: PathOrTable | None = None,
    links: PathOrTable | None = None,
    fetches: DataFrame | None = None,
    selectors: SiteSelectors | None = None,
    portal: Portal = Portal(),
) -> LoadResult:
    """Load all the given sources in a single merge and commit.

    `stored` is an existing external offer table; its offer IDs are preserved if the warehouse is empty. Ties
    between equally recent versions are broken by source priority: stored, dump, saved page, then linked page.
    """
    if (saved_pages is not None or links is not None) and not _can_read_pages(
        selectors
    ):
        saved_pages = links = None
    if links is not None and fetches is None:
        raise ValueError("Links can only be loaded together with the crawler's fetches")
    staging_steps = [
        (dumps, lambda: _stage_dumps(warehouse, dumps, portal, whole_files=True)),
        (
            saved_pages,
            lambda: _stage_pages(warehouse, saved_pages, selectors, portal.source),
        ),
        (
            links,
            lambda: _stage_links(warehouse, links, fetches, selectors, saved_pages),
        ),
    ]
    staged = run_in_parallel(
        warehouse.spark, [step for source, step in staging_steps if source is not None]
    )
    result = load_candidates(warehouse, staged, stored)
    logger.info("Offers per origin: %s", result.offers_per_origin())
    return result


def quarantine_dumps(warehouse: Warehouse, dumps: PathOrTable) -> DataFrame:
    """Quarantine invalid dump files and records without loading offers. Returns all dump rows in the quarantine."""
    candidates = build_dump_candidates(
        read_dump_files(warehouse.spark, dumps), Portal(), whole_files=False
    )
    _quarantine(warehouse, candidates)
    return warehouse.quarantine.read().filter(col("origin") == "dump")


def build_dump_candidates(
    files: DataFrame, portal: Portal, whole_files: bool
) -> DataFrame:
    """Build candidates for loadable dump records, and for invalid files and records with their raw `content`."""
    records = parse_dumps(files).filter(is_loadable(whole_files) | isnotnull("reason"))
    offers = records.withColumns(
        offer_fields(portal) | {"content": col("raw"), "position": _null_string()}
    )
    return with_provenance(offers, "dump", "file_path", "record_no").select(
        *_CANDIDATE_COLUMNS
    )


def build_page_candidates(parsed_pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one candidate per parsed page file, passing through any `extra_columns`."""
    offers = extract_offers(parsed_pages).withColumns(
        {"reason": nullif("status", lit("ok")), "content": _null_string()}
    )
    return with_provenance(offers, "file", "file_name").select(
        *_CANDIDATE_COLUMNS, *extra_columns
    )


def build_link_candidates(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Build one candidate per routed link, with the URL as `content`.

    `pages` must be the materialized output of `crawl.get_linked_pages`.
    """
    page_error = nullif(coalesce("status", lit("not_fetched")), lit("ok"))
    offers = lookup(
        links, pages.drop("slug"), ["url"], "left", is_stored=True
    ).withColumns(
        {
            "reason": coalesce(crawl.routing_error_reason(), page_error),
            "content": col("url"),
        }
    )
    return with_provenance(offers, "url", number="line_no").select(
        *_CANDIDATE_COLUMNS, "fetch_id"
    )


def _stage_dumps(
    warehouse: Warehouse, dumps: PathOrTable, portal: Portal, whole_files: bool
) -> DataFrame:
    return materialize(
        build_dump_candidates(
            read_dump_files(warehouse.spark, dumps), portal, whole_files
        )
    )


def _stage_pages(
    warehouse: Warehouse, pages: PathOrTable, selectors: SiteSelectors, site: str
) -> DataFrame:
    return materialize(
        build_page_candidates(
            parse_pages(read_pages(warehouse.spark, pages), selectors, site)
        )
    )


def _stage_links(
    warehouse: Warehouse,
    links: PathOrTable,
    fetches: DataFrame,
    selectors: SiteSelectors,
    saved_pages: PathOrTable | None,
) -> DataFrame:
    routed_links = materialize(
        crawl.route_links(
            crawl.parse_link_list(read_lines(warehouse.spark, links)), selectors
        )
    )
    pages = materialize(crawl.get_linked_pages(routed_links, fetches, selectors))
    steps = [
        lambda: materialize(build_link_candidates(routed_links, pages)),
        lambda: add_to_archive(warehouse, pages, fetches, saved_pages),
    ]
    candidates, _ = run_in_parallel(warehouse.spark, steps)
    return candidates


def load_candidates(
    warehouse: Warehouse,
    staged: list[DataFrame],
    stored: DataFrame | None = None,
    load_id: str | None = None,
) -> LoadResult:
    """Quarantine rejected candidates, and merge valid ones and any `stored` offers. `staged` must be materialized."""
    incoming = [candidates.filter(isnull("reason")) for candidates in staged]
    if stored is not None:
        incoming.append(
            with_provenance(parse_offers(stored), "stored", number="offer_id")
        )
    if not staged:
        return LoadResult(
            warehouse.offers.merge(incoming[0])
            if incoming
            else warehouse.offers.unchanged()
        )

    validation_results = _union_by_name(
        [candidates.select(QUARANTINE_SCHEMA.names) for candidates in staged]
    )
    file_count = count_distinct("origin_file").alias("files")
    load_stats = validation_results.groupBy("origin", "reason").agg(
        count("*").alias("rows"), file_count
    )
    steps = [
        load_stats.collect,
        lambda: _quarantine(warehouse, validation_results, load_id),
        lambda: warehouse.offers.merge(_union_by_name(incoming), load_id),
    ]
    counts, _, merge_result = run_in_parallel(warehouse.spark, steps)
    result = LoadResult(
        merge_result,
        files_loaded=sum(row.files for row in counts if row.reason is None),
        rejected={
            (row.origin, row.reason): row.rows
            for row in counts
            if row.reason is not None
        },
    )
    logger.info(
        "Loaded %d files; rejected: %s",
        result.files_loaded,
        result.rejected or "nothing",
    )
    return result


def _quarantine(
    warehouse: Warehouse, candidates: DataFrame, load_id: str | None = None
) -> None:
    rejected = candidates.filter(isnotnull("reason")).select(QUARANTINE_SCHEMA.names)
    warehouse.quarantine.append_new(rejected, rejected.columns, load_id)


def _null_string() -> Column:
    return lit(None).cast("string")


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _can_read_pages(selectors: SiteSelectors | None) -> bool:
    if selectors is None:
        raise ValueError("Pages can't be loaded without site selectors")
    if not selectors.sites:
        logger.error("The site configuration is empty, so no pages are loaded")
    return bool(selectors.sites)
