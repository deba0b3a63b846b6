"""Streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.schema import INPUT_SCHEMAS
from offerlake.session import write_scratch
from offerlake.sources.tables import table_path


def stream_table(spark: SparkSession, folder: str, name: str, **options) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of the named table.

    `options` are passed to the file source. `maxBytesPerTrigger` or `maxFilesPerTrigger` sets the micro-batch size.
    """
    return spark.readStream.load(str(folder), "parquet", INPUT_SCHEMAS[name], **options)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a static input table as a stream of about `num_batches` micro-batches, to backfill a job's tables."""
    path = table_path(data_dir, name)
    df = spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)
    num_files = len(df.inputFiles())
    if num_files < max(num_batches, 2):
        # The file source reads whole files from a folder, so a table with too few must be repartitioned first.
        num_files = num_batches * -(
            -spark.sparkContext.defaultParallelism // num_batches
        )
        path = write_scratch(df.repartition(num_files))
    return stream_table(
        spark, path, name, maxFilesPerTrigger=-(-num_files // num_batches)
    )
