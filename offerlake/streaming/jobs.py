"""Streaming jobs whose results don't depend on micro-batch boundaries, input order or restarts.

Each job merges its micro-batches into regular warehouse tables, shared with batch loads, reports and SQL.
"""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    nullif,
    to_date,
    trunc,
    when,
)

from offerlake.functions.times import year_month
from offerlake.operators import charts, crawl
from offerlake.operators.dumps import (
    RECORD_KEY_COLUMNS,
    Portal,
    offer_fields,
    parse_dumps,
)
from offerlake.operators.history import (
    SPELL_GAP_HOURS,
    observations_to_spells,
    merge_spells,
)
from offerlake.operators.offers import (
    filter_dated_offers,
    has_required_columns,
    missing_columns,
    parse_offers,
)
from offerlake.operators.pages import extract_offers, parse_pages
from offerlake.operators.technologies import level_counts, with_technology_totals
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import OFFER_COLUMNS, OFFER_KEY, PORTAL_COLUMNS
from offerlake.session import run_in_parallel
from offerlake.sources.folders import LandingZone
from offerlake.sources.offer_table import with_provenance
from offerlake.sources.selectors import SiteSelectors
from offerlake.sources.versioned import VersionedTable
from offerlake.streaming.journal import Journal


class StreamJob(ABC):
    """A job that stores its tables and checkpoints in a warehouse. A new instance on that warehouse resumes it."""

    # Uniquely identifies the job within its warehouse.
    name: str

    def __init__(self, validated: DataFrame, warehouse: Warehouse):
        """`validated` is the input stream, with a non-null `reason` on every row to quarantine."""
        self.warehouse = warehouse
        self.journal = Journal(
            validated,
            f"{warehouse.root}/streams/{self.name}/journal",
            isnotnull("reason"),
        )
        self._quarantine = warehouse.table(
            f"streams/{self.name}/quarantine", validated.schema
        )

    def run(self, interval: str | None = None) -> DataFrame:
        """Process the input that has arrived since the last run and return the result.

        :param interval: if set, run continuously instead, waiting this long between polls, e.g. `"5 minutes"`.
        """
        poll_seconds = pd.Timedelta(interval or 0).total_seconds()
        self.catch_up()
        while interval:
            time.sleep(poll_seconds)
            self.catch_up()
        return self.result()

    def catch_up(self) -> None:
        """Process all currently available input."""
        self.journal.follow(self._take)

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected rows with their `reason`."""
        return self._quarantine.read()

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Apply a micro-batch to the job's tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output published so far. Safe to read at any time, from any session."""

    def _take(self, accepted: DataFrame, rejected: DataFrame, batch_id: str) -> None:
        load_id = f"{self.name}:{batch_id}"
        steps = [lambda: self.apply(accepted, load_id)]
        if rejected.inputFiles():
            steps.append(
                lambda: self._quarantine.append_new(
                    rejected.distinct(), rejected.columns, load_id
                )
            )
        run_in_parallel(self.warehouse.spark, steps)


class LiveReport:
    """A materialized report that is refreshed incrementally from a source table.

    It stores partial sums for each data folder of the table, so a refresh scans only the new folders.

    :param summarize: computes the partial sums of a DataFrame, grouped by the given columns.
    :param finalize: combines all the partial sums into the report.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: VersionedTable,
        summarize: Callable[[DataFrame, list[str]], DataFrame],
        finalize: Callable[[DataFrame], DataFrame],
    ):
        self._source = source
        self._summarize = summarize
        self._finish = finalize
        sums = summarize(source.read(with_folder=True), ["folder"])
        self._sums = warehouse.table(f"{name}_sums", sums.schema)
        self.table = warehouse.table(name, finalize(sums).schema)

    def refresh(self) -> None:
        source = self._source.snapshot()
        base = self._sums.snapshot()
        load_id = f"version {source.version}"
        unprocessed = source.only(
            sorted(set(source.folders) - set(base.notes.get("summarized", [])))
        )
        sums = self._summarize(
            self._source.read(unprocessed, with_folder=True), ["folder"]
        )
        sums = sums.unionByName(
            self._sums.read(base).where(col("folder").isin(source.folders))
        )
        self.table.replace(
            self._finish(
                self._sums.write(sums, base, [], load_id, summarized=source.folders)
            ),
            load_id,
        )


class OfferUpserts(StreamJob):
    """Upserts a stream of `offer_feed` rows into the offers table."""

    name = "offers"

    def __init__(self, feed: DataFrame, warehouse: Warehouse):
        super().__init__(_with_rejection_reason(feed), warehouse)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.warehouse.offers.merge(
            with_provenance(batch, "feed", number="arrival_id"),
            load_id,
            out_of_order=True,
        )

    def result(self) -> DataFrame:
        return self.warehouse.offers.read().select(
            col("origin_id").alias("arrival_id"), *OFFER_COLUMNS
        )


class _OfferUpsertsWithReport(OfferUpserts):
    report: LiveReport

    def catch_up(self) -> None:
        super().catch_up()
        # Even without new input, a batch load may have changed the offers.
        self.report.refresh()

    def apply(self, batch: DataFrame, load_id: str) -> None:
        super().apply(batch, load_id)
        self.report.refresh()

    def result(self) -> DataFrame:
        return self.report.table.read()


class LiveTechnologyReport(_OfferUpsertsWithReport):
    """An `OfferUpserts` job that publishes offer counts per technology and level after each micro-batch."""

    def __init__(self, feed: DataFrame, warehouse: Warehouse):
        super().__init__(feed, warehouse)
        self.report = LiveReport(
            warehouse,
            "live_technologies",
            warehouse.offers.versions,
            level_counts,
            self._finish,
        )

    @staticmethod
    def _finish(sums: DataFrame) -> DataFrame:
        return with_technology_totals(_sum_partial_counts(sums, "total_offers"))


class LiveMarketReport(_OfferUpsertsWithReport):
    """An `OfferUpserts` job that publishes the six market charts after each micro-batch."""

    def __init__(self, feed: DataFrame, warehouse: Warehouse):
        super().__init__(feed, warehouse)
        offers_table = warehouse.offers.versions
        self.report = LiveReport(
            warehouse,
            "live_charts",
            offers_table,
            charts.chart_cells,
            charts.charts_from_cells,
        )


class DumpLoader(StreamJob):
    """Upserts a stream of dump files into the offers table. Bad records are quarantined without affecting others."""

    name = "dumps"

    def __init__(
        self, files: DataFrame, warehouse: Warehouse, portal: Portal = Portal()
    ):
        records = parse_dumps(files).where(isnotnull("record_no") | isnotnull("reason"))
        validated = records.withColumns(offer_fields(portal)).select(
            *PORTAL_COLUMNS, *RECORD_KEY_COLUMNS, "reason", "raw"
        )
        super().__init__(validated, warehouse)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.warehouse.offers.merge(
            with_provenance(batch, "dump", *RECORD_KEY_COLUMNS),
            load_id,
            out_of_order=True,
        )

    def result(self) -> DataFrame:
        origin_cols = col("origin_file").alias("file_path"), col("origin_id").try_cast(
            "int"
        ).alias("record_no")
        return self.warehouse.offers.read().select(*PORTAL_COLUMNS, *origin_cols)


class DumpFolderLoader(DumpLoader):
    """A `DumpLoader` that ingests files arriving in a folder tree, in micro-batches of about `increment_bytes`."""

    name = "dump_folder"

    def __init__(
        self,
        folder: str,
        warehouse: Warehouse,
        portal: Portal = Portal(),
        increment_bytes: int | None = None,
    ):
        self._inbox = LandingZone(
            warehouse.spark,
            folder,
            f"{warehouse.root}/streams/{self.name}/ledger",
            increment_bytes,
        )
        super().__init__(
            self._inbox.stream().toDF("file_path", "content"), warehouse, portal
        )

    def catch_up(self) -> None:
        self._inbox.note_new_files()
        super().catch_up()


class FetchLoader(StreamJob):
    """Extracts offers for all supported sites from a crawler's `page_fetches` stream and upserts them."""

    name = "fetches"

    def __init__(
        self, fetches: DataFrame, warehouse: Warehouse, selectors: SiteSelectors
    ):
        skip_reason = coalesce(
            when(~crawl.is_successful_fetch(), "failed_fetch"),
            crawl.routing_error_reason(),
        )
        pages = (
            crawl.route_links(fetches, selectors)
            .withColumn("skipped", skip_reason)
            .withColumn("html", when(isnull("skipped"), col("html")))
        )
        offers = extract_offers(
            parse_pages(pages, selectors), source="url", link=col("url")
        )
        reason = coalesce("skipped", nullif("status", lit("ok"))).alias("reason")
        super().__init__(
            offers.select("fetch_id", *OFFER_COLUMNS, "http_status", reason), warehouse
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        self.warehouse.offers.merge(
            with_provenance(batch, "fetch", number="fetch_id"),
            load_id,
            out_of_order=True,
        )

    def result(self) -> DataFrame:
        return self.warehouse.offers.read().select("fetch_id", *PORTAL_COLUMNS)


class WeeklyPostings(StreamJob):
    """Counts publications and their occurrences in the feed (`sightings`) per publication week and category.

    A publication is a distinct pair of offer key and publication time. Publications are partitioned by
    month, and a micro-batch reads and overwrites only the partitions it has rows for.
    """

    name = "weekly_postings"

    def __init__(self, feed: DataFrame, warehouse: Warehouse):
        validated = parse_offers(_with_rejection_reason(feed), "date_add").select(
            "arrival_id", *OFFER_KEY, "date_add", "reason"
        )
        super().__init__(validated, warehouse)
        self.publications = warehouse.table(
            "publications", self._sightings(validated).schema, "year_month"
        )
        self.report = LiveReport(
            warehouse,
            "weekly_postings",
            self.publications,
            self._summarize,
            self._finish,
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        incoming = self._sightings(batch)
        base = self.publications.snapshot()
        months = [
            month for (month,) in incoming.select("year_month").distinct().collect()
        ]
        existing, keep = self.publications.split(base, months)
        self.publications.write(
            _sum_partial_counts(existing.unionByName(incoming), "sightings"),
            base,
            keep,
            load_id,
        )
        self.report.refresh()

    def result(self) -> DataFrame:
        return self.report.table.read()

    @staticmethod
    def _sightings(df: DataFrame) -> DataFrame:
        count_col = lit(1).cast("long").alias("sightings")
        month_col = year_month("date_add").alias("year_month")
        return filter_dated_offers(df).select(
            *OFFER_KEY, "date_add", count_col, month_col
        )

    @staticmethod
    def _summarize(publications: DataFrame, keys: list[str]) -> DataFrame:
        grouped = publications.groupBy(
            *keys, trunc(to_date("date_add"), "week").alias("week_start"), "category"
        )
        return grouped.agg(
            count("*").alias("publications"), F.sum("sightings").alias("sightings")
        )

    @staticmethod
    def _finish(sums: DataFrame) -> DataFrame:
        return _sum_partial_counts(sums, "publications", "sightings")


class ListingSpells(StreamJob):
    """Sessionizes a feed into continuous listing periods (spells) per offer; see `history.merge_spells`.

    Spells are partitioned by end month. Partitions too old to merge with a micro-batch are pruned.
    """

    name = "listing_spells"

    def __init__(self, feed: DataFrame, warehouse: Warehouse):
        validated = _with_rejection_reason(feed).select(
            "arrival_id", *OFFER_KEY, "seen_at", "reason"
        )
        super().__init__(validated, warehouse)
        self.spells = warehouse.table(
            "listing_spells",
            self._by_month(observations_to_spells(validated)).schema,
            "last_month",
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        incoming = observations_to_spells(batch)
        base = self.spells.snapshot()
        lookback_start = F.min("first_seen") - make_dt_interval(
            hours=lit(SPELL_GAP_HOURS)
        )
        if first_month := incoming.agg(year_month(lookback_start)).first()[0]:
            existing, keep = self.spells.split(
                base, [m for m in self.spells.partitions(base) if m >= first_month]
            )
            merged = merge_spells(existing.drop("last_month").unionByName(incoming))
            self.spells.write(self._by_month(merged), base, keep, load_id)

    def result(self) -> DataFrame:
        return self.spells.read().drop("last_month")

    @staticmethod
    def _by_month(spells: DataFrame) -> DataFrame:
        return spells.withColumn("last_month", year_month("last_seen"))


def _with_rejection_reason(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        "reason",
        when(~has_required_columns(), concat(lit("missing "), missing_columns())),
    )


def _sum_partial_counts(df: DataFrame, *count_cols: str) -> DataFrame:
    """Sum `count_cols` across all folders, grouped by the remaining columns."""
    return df.groupBy(df.drop("folder", *count_cols).columns).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
