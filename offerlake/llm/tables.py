"""Readers for the corpus jobs' input tables. Each table is a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.sources.filesystem import Location
from offerlake.sources.tables import table_path

# Spark does not create a separate scan task for less input than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if the scan would leave cores idle. Large tables are not shuffled."""
    df = read_table(spark, data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Location(spark, table_path(data_dir, name)).size() < n_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(n_cores) if is_small else df
