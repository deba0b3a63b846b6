"""Readers for folders of dumps and pages, and for text files.

Each reader accepts either a path or a DataFrame containing the same files, so jobs can use them interchangeably.
No file in a folder is skipped because of its name or size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
)

from offerlake.operators.skew import lookup, apply_sliced_window, sum_preceding
from offerlake.session import materialize
from offerlake.sources import folders
from offerlake.sources.filesystem import Location

PathOrTable = str | DataFrame


def read_dump_files(spark: SparkSession, source: PathOrTable) -> DataFrame:
    """Read a folder recursively as `(file_path, content)`. `content` is null if it is not valid UTF-8."""
    if isinstance(source, DataFrame):
        return source.select("file_path", "content")
    return folders.read_files(spark, source).toDF("file_path", "content")


def read_pages(spark: SparkSession, source: PathOrTable) -> DataFrame:
    """Read a folder's top-level files, of any extension, as `(file_name, html)`. Invalid UTF-8 is read as null."""
    if isinstance(source, DataFrame):
        return source.select("file_name", "html")
    return folders.read_files(spark, source, recursive=False).toDF("file_name", "html")


def list_page_names(spark: SparkSession, source: PathOrTable) -> DataFrame:
    """List the file names that `read_pages` would return, without reading the contents."""
    if isinstance(source, DataFrame):
        return source.select("file_name")
    return folders.list_files(spark, source, recursive=False).select(
        col("path").alias("file_name")
    )


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write `(file_name, html)` rows to a flat folder. Return the names skipped for null HTML or an invalid name."""
    is_writable = isnotnull("html") & folders.is_valid_file_name(col("file_name"))
    folders.write_files(pages.filter(is_writable).select("file_name", "html"), folder)
    return pages.filter(~is_writable).select("file_name")


def read_lines(spark: SparkSession, source: PathOrTable) -> DataFrame:
    """Read a text file, or a folder's files in name order, as `(line_no, line_text)`, numbered from 1."""
    if isinstance(source, DataFrame):
        return source.select("line_no", "line_text")
    if not Location(spark, source).exists():
        raise FileNotFoundError(f"There is no text file at {source}")
    # Blocks are read in parallel. Each block's line offset is the cumulative line count of the preceding blocks.
    block = struct("_metadata.file_path", "_metadata.file_block_start").alias("block")
    lines = materialize(
        spark.read.text(str(source)).select(
            "value", block, monotonically_increasing_id().alias("id")
        )
    )
    blocks = lines.groupBy("block").agg(
        F.min("id").alias("first_id"), count("*").alias("size")
    )
    offsets = apply_sliced_window(
        blocks.withColumn("all", lit(0)),
        ["all"],
        "block",
        start=sum_preceding(col("size")),
    )
    line_no = col("start") + col("id") - col("first_id") + 1
    return lookup(lines, offsets, ["block"]).select(
        line_no.alias("line_no"), col("value").alias("line_text")
    )
