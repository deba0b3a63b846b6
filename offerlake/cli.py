"""Load job offers into a warehouse folder and report on them."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from offerlake.operators.adhoc import run_sql
from offerlake.operators.dumps import Portal
from offerlake.operators.filters import OfferFilter
from offerlake.plans import ingest, links, reporting, upkeep
from offerlake.plans.warehouse import Warehouse
from offerlake.queries.catalog import QUERIES
from offerlake.schema import FACETS, INPUT_SCHEMAS
from offerlake.session import build_session
from offerlake.sources.link_list import LinkList
from offerlake.sources.selectors import SiteSelectors
from offerlake.streaming import jobs
from offerlake.streaming.inputs import stream_table

_STREAMING_JOBS = {
    "offers": jobs.OfferUpserts,
    "charts": jobs.LiveMarketReport,
    "technologies": jobs.LiveTechnologyReport,
    "weekly": jobs.WeeklyPostings,
    "spells": jobs.ListingSpells,
}


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge dumps, saved pages, linked pages and an older offer table into the warehouse."""
    ingest.refresh_all_sources(
        Warehouse(spark, args.warehouse),
        stored=_read_optional_parquet(spark, args.stored, "stored_offers"),
        dumps=args.dumps,
        saved_pages=args.pages,
        links=args.links and (LinkList(spark, args.links).current_path() or args.links),
        fetches=_read_optional_parquet(spark, args.fetches, "page_fetches"),
        selectors=args.selectors and _load_selectors(spark, args.selectors),
        portal=Portal(args.source, args.link_prefix),
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed of offer versions into the warehouse."""
    upkeep.upsert_offers(
        Warehouse(spark, args.warehouse),
        _read_optional_parquet(spark, args.feed, "offer_feed"),
    )


def rewrite_links(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace a link list with the URLs found in pasted notes."""
    return links.rewrite_link_list(
        LinkList(spark, args.link_list), args.notes, not args.no_backup, args.previous
    )


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the six charts of the selected offers, and the values to select by."""
    selection = OfferFilter(
        args.date_from,
        args.date_to,
        **{name: getattr(args, name) for name in FACETS.values()},
    )
    warehouse = Warehouse(spark, args.warehouse)
    charts = reporting.market_report(
        warehouse, _read_offers(warehouse), selection
    ).charts
    return charts.orderBy(charts.columns)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the warehouse's offers, which are named job_offers."""
    return run_sql(_read_offers(Warehouse(spark, args.warehouse)), args.statement)


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply the files that are new in an inbox folder to the warehouse's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    options = (
        {"maxBytesPerTrigger": args.increment_bytes} if args.increment_bytes else {}
    )
    if args.job == "dumps":
        job = jobs.DumpFolderLoader(
            args.inbox,
            warehouse,
            Portal(args.source, args.link_prefix),
            args.increment_bytes,
        )
    elif args.job == "fetches":
        fetches = stream_table(spark, args.inbox, "page_fetches", **options)
        job = jobs.FetchLoader(
            fetches, warehouse, _load_selectors(spark, args.selectors)
        )
    else:
        job = _STREAMING_JOBS[args.job](
            stream_table(spark, args.inbox, "offer_feed", **options), warehouse
        )
    return job.run(args.interval)


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of input tables."""
    return QUERIES[args.name](spark, args.data_dir)


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerlake").setLevel(logging.INFO)
    try:
        result = args.command(SparkSession.getActiveSession() or build_session(), args)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offerlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        function: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = function.__name__.replace("_", "-")
        added = commands.add_parser(
            name, parents=parents, help=function.__doc__, description=function.__doc__
        )
        added.set_defaults(command=function)
        return added

    warehouse, output, portal = [
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    ]
    warehouse.add_argument("warehouse", help="the folder that holds the tables")
    output.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=50, help="how many rows to show")
    portal.add_argument(
        "--selectors", help="the site configuration: a .json file or a Parquet table"
    )
    portal.add_argument(
        "--source",
        default=Portal.source,
        help="the portal that dumps and saved pages come from",
    )
    portal.add_argument(
        "--link-prefix",
        default=Portal.link_prefix,
        help="what precedes a record's id in its link",
    )

    loading = command(load, warehouse, portal)
    loading.add_argument("--dumps", help="a folder tree of JSON dumps")
    loading.add_argument("--pages", help="a folder of saved pages")
    loading.add_argument(
        "--links",
        help="a text file with one link per line, or the folder of a link list",
    )
    loading.add_argument("--fetches", help="the crawler's log, as Parquet")
    loading.add_argument(
        "--stored", help="an offer table kept elsewhere so far, as Parquet"
    )

    command(upsert, warehouse).add_argument("feed", help="offer versions, as Parquet")

    rewriting = command(rewrite_links, output)
    rewriting.add_argument("link_list", help="the folder of the link list")
    rewriting.add_argument("notes", help="a text file")
    rewriting.add_argument(
        "--previous", help="a text file that has served as the list so far"
    )
    rewriting.add_argument("--no-backup", action="store_true")

    reports = command(report, warehouse, output)
    for bound in ("--date-from", "--date-to"):
        reports.add_argument(bound, metavar="YYYY-MM-DD")
    for name in FACETS.values():
        reports.add_argument(f"--{name.replace('_', '-')}", nargs="+", metavar="VALUE")

    command(sql, warehouse, output).add_argument("statement")

    streaming = command(stream, portal, output)
    streaming.add_argument("job", choices=["dumps", "fetches", *_STREAMING_JOBS])
    streaming.add_argument(
        "inbox",
        help="where dump files arrive, or Parquet files of fetches or of the feed",
    )
    streaming.add_argument(
        "warehouse", help="the folder that holds the tables, and the job's progress"
    )
    streaming.add_argument(
        "--interval",
        help="keep running and look for input this often, as in '5 minutes'",
    )
    streaming.add_argument(
        "--increment-bytes", type=int, help="about how much input to apply at once"
    )

    querying = command(query, output)
    querying.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    querying.add_argument("data_dir", help="the folder that holds the input tables")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in QUERIES.items()
    )
    return parser


def _read_offers(warehouse: Warehouse) -> DataFrame:
    if not warehouse.offers.versions.snapshot().version:
        raise FileNotFoundError(f"No offers have been loaded into {warehouse.root}")
    return warehouse.offers.read()


def _read_optional_parquet(
    spark: SparkSession, path: str | None, table: str
) -> DataFrame | None:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(path) if path else None


def _load_selectors(spark: SparkSession, path: str | None) -> SiteSelectors:
    if not path:
        raise ValueError("Pages can't be read without --selectors")
    if path.endswith(".json"):
        return SiteSelectors.from_file(spark, path)
    return SiteSelectors.from_table(
        _read_optional_parquet(spark, path, "site_selectors")
    )
