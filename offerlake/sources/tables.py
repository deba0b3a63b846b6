"""Readers for the input tables. Each is a Parquet file or folder named `<table>.parquet` in the data folder."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.schema import INPUT_SCHEMAS
from offerlake.sources.selectors import SiteSelectors

# Tables of whole documents, which take far longer to parse than to read.
_DOCUMENT_TABLES = ("dump_files", "saved_pages", "page_fetches")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
    return _use_all_cores(df) if name in _DOCUMENT_TABLES else df


def stored_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offers stored by previous loads, with dates, salaries and skills as raw strings."""
    return read_table(spark, data_dir, "stored_offers")


def read_offers_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `stored_offers` with enough partitions for JSON parsing, which costs far more than the scan."""
    return _use_all_cores(stored_offers(spark, data_dir))


def offer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unvalidated feed, with one row per offer observation. `arrival_id` defines the arrival order."""
    return read_table(spark, data_dir, "offer_feed")


def site_selectors(spark: SparkSession, data_dir: str) -> SiteSelectors:
    return SiteSelectors.from_table(read_table(spark, data_dir, "site_selectors"))


def _use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle. Large inputs are never shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )
