"""Queries over the JSON dumps in `dump_files`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline_outer, isnotnull

from offerlake.operators import dumps
from offerlake.operators.dumps import RECORD_KEY_COLUMNS
from offerlake.plans import ingest, reporting
from offerlake.plans.warehouse import Warehouse
from offerlake.schema import PORTAL_COLUMNS
from offerlake.sources.tables import read_table


def read_offer_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from all readable dumps, with their source file and position."""
    return dumps.extract_raw_records(_read_dump_table(spark, data_dir))


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid files and records, and return them with their rejection reasons."""
    quarantine = ingest.quarantine_dumps(
        Warehouse.temporary(spark), _read_dump_table(spark, data_dir)
    )
    return quarantine.select(*_record_id_columns(), "reason")


def normalize_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each valid record into a typed offer."""
    return dumps.normalize_offers(_read_dump_table(spark, data_dir))


def normalize_published_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's publication timestamp in UTC."""
    return normalize_offers(spark, data_dir).select(*RECORD_KEY_COLUMNS, "date_add")


def salary_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's salary range per contract type, including undisclosed salaries."""
    entries = normalize_offers(spark, data_dir).select(
        *RECORD_KEY_COLUMNS, inline_outer("salary")
    )
    return entries.filter(isnotnull("contract"))


def employment_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's contract types as a single string."""
    return normalize_offers(spark, data_dir).select(*RECORD_KEY_COLUMNS, "employment")


def skills_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record's skill level per technology."""
    skills = normalize_offers(spark, data_dir).select(
        *RECORD_KEY_COLUMNS, inline_outer("tech_stack")
    )
    return skills.filter(isnotnull("technology"))


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dry-run ingestion summary for each file."""
    return dumps.summarize_files(_read_dump_table(spark, data_dir))


def dump_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize record fields and their JSON types by month to detect schema drift."""
    return dumps.summarize_schema_drift(_read_dump_table(spark, data_dir))


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all dumps and return the offer table with each offer's source record."""
    load_result = ingest.ingest_dumps(
        Warehouse.temporary(spark), _read_dump_table(spark, data_dir)
    )
    return load_result.offers.select("offer_id", *PORTAL_COLUMNS, *_record_id_columns())


def dumps_to_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all dumps and return the six charts for the resulting offer table."""
    return reporting.dumps_to_market_report(
        Warehouse.temporary(spark), _read_dump_table(spark, data_dir)
    ).charts


def _read_dump_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dump_files")


def _record_id_columns() -> list:
    return [
        col("origin_file").alias("file_path"),
        col("origin_id").cast("int").alias("record_no"),
    ]
