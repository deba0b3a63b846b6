"""Distributed listing, reading and writing of folders with many small files.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and keep the whole listing
on the driver. Pages and dumps can have any name, so these functions use Arrow's file systems instead:
mounted folders, S3, GCS, Azure and HDFS.
"""

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    raise_error,
    try_validate_utf8,
    when,
    zeroifnull,
)

from offerlake.session import materialize, scratch_scope
from offerlake.sources.filesystem import Location, TemporaryFolder

_LISTING_SCHEMA = "path string, size long"
_MAX_NAME_BYTES = 255

# Target input size per task, estimated cost of opening a file, and target size of an in-memory batch.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20

# Maximum number of folder entries per listing page.
_LISTING_PAGE_SIZE = 2_000


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List files as `(path, size)`, with paths relative to `folder`. Folders at each depth are listed in parallel.

    Listings of mounted folders are paginated, so task memory doesn't grow with the file count. For other
    file systems, Arrow can only return a folder's entries all at once.
    """
    root_uri = _resolve_existing_uri(spark, folder)
    page_size = _LISTING_PAGE_SIZE
    schema = pa.schema(
        {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
    )

    def iter_listing_pages(fs: FileSystem, path: str) -> Iterator[list[FileInfo]]:
        if isinstance(fs, LocalFileSystem):
            with os.scandir(path.encode()) as children:
                while paths := [
                    child.path.decode() for child in islice(children, page_size)
                ]:
                    yield fs.get_file_info(paths)
        else:
            children = iter(fs.get_file_info(FileSelector(path)))
            while page := list(islice(children, page_size)):
                yield page

    def list_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(root_uri)
        for prefix in (prefix for batch in batches for prefix in batch[0].to_pylist()):
            for page in iter_listing_pages(fs, f"{base_path}/{prefix}"):
                entries = [
                    {
                        "path": prefix + info.base_name,
                        "size": info.size,
                        "is_folder": info.type == FileType.Directory,
                    }
                    for info in page
                    if info.type in (FileType.File, FileType.Directory)
                ]
                yield pa.RecordBatch.from_pylist(entries, schema)

    listings = []
    prefixes = spark.range(1, numPartitions=1).select(lit(""))
    while True:
        listings.append(
            materialize(
                prefixes.mapInArrow(
                    list_entries, f"{_LISTING_SCHEMA}, is_folder boolean"
                )
            )
        )
        prefixes = (
            listings[-1]
            .filter("is_folder")
            .select(concat("path", lit("/")).alias("prefix"))
        )
        if not recursive or not (num_folders := prefixes.count()):
            return (
                reduce(DataFrame.union, listings)
                .filter(~col("is_folder"))
                .drop("is_folder")
            )
        prefixes = prefixes.repartition(
            min(num_folders, spark.sparkContext.defaultParallelism)
        )


def read_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Read files of any name or size as `(path, text)`. `text` is null for inaccessible or non-UTF-8 files."""
    listing = list_files(spark, folder, recursive)
    num_files, size = listing.agg(count("*"), zeroifnull(F.sum("size"))).first()
    num_tasks = max(
        ceil((size + num_files * _OPEN_COST_BYTES) / _TASK_BYTES),
        spark.sparkContext.defaultParallelism,
    )
    return _read_file_contents(listing.repartition(num_tasks), folder)


def write_files(df: DataFrame, folder: str) -> None:
    """Write `(name, text)` rows to a flat folder as UTF-8. Each write is atomic, and existing files are skipped.

    Names must be unique and pass `is_valid_file_name`, and text must not be null.
    """
    name, text = (col(column) for column in df.columns)
    valid_name = when(is_valid_file_name(name), name).otherwise(
        raise_error(concat(lit("Not a file name: "), name))
    )
    staging_folder = TemporaryFolder(
        df.sparkSession, f"{folder}/drafts-{uuid.uuid4().hex}"
    )
    staging_uri = _resolve_existing_uri(df.sparkSession, staging_folder.path)

    def write_partition(rows: Iterable[tuple[str, str]]) -> None:
        fs, base_path = FileSystem.from_uri(staging_uri)
        for file_name, content in rows:
            temp_path = f"{base_path}/{uuid.uuid4().hex}"
            target_path = f"{base_path.rpartition('/')[0]}/{file_name}"
            if fs.get_file_info(target_path).type == FileType.NotFound:
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.encode())
                fs.move(temp_path, target_path)

    try:
        df.select(valid_name, text).foreachPartition(write_partition)
    finally:
        staging_folder.remove()


def is_valid_file_name(name: Column) -> Column:
    """Check whether a file name is valid on common file systems."""
    return (
        ~name.isin("", ".", "..")
        & (octet_length(name) <= _MAX_NAME_BYTES)
        & ~name.rlike(r"[/\x00]")
    )


class LandingZone:
    """A folder tree for incoming files. New files are recorded in a ledger that drives a streaming read.

    Each file is read only once, so it must arrive atomically, for example by being moved into the folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ledger_path: str,
        increment_bytes: int | None = None,
    ):
        self.spark = spark
        self.folder = str(folder)
        self.increment_bytes = increment_bytes
        self._ledger = Location(spark, ledger_path)
        self._ledger.make_folder()

    @scratch_scope()
    def note_new_files(self) -> None:
        """Record new files in the ledger. Each ledger file is one micro-batch, of about `increment_bytes` if set."""
        known_files = self.spark.read.schema(_LISTING_SCHEMA).parquet(self._ledger.path)
        new_files = materialize(
            list_files(self.spark, self.folder).join(known_files, "path", "left_anti")
        )
        num_files, size = new_files.agg(count("*"), F.sum("size")).first()
        if num_files:
            num_batches = (
                min(size // self.increment_bytes + 1, num_files)
                if self.increment_bytes
                else 1
            )
            new_files.repartition(num_batches).write.parquet(
                self._ledger.path, mode="append"
            )

    def stream(self) -> DataFrame:
        """Return a streaming equivalent of `read_files` that reads each recorded file once."""
        listing = self.spark.readStream.load(
            self._ledger.path, "parquet", _LISTING_SCHEMA, maxFilesPerTrigger=1
        )
        return _read_file_contents(
            listing.repartition(self.spark.sparkContext.defaultParallelism), self.folder
        )


def _read_file_contents(listing: DataFrame, folder: str) -> DataFrame:
    root_uri = _resolve_existing_uri(listing.sparkSession, folder)
    batch_bytes = _BATCH_BYTES
    schema = pa.schema({"path": pa.string(), "content": pa.binary()})

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, base_path), buffer, buffer_size = FileSystem.from_uri(root_uri), [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            # Errors not caught here may be transient, so let them fail the task and trigger a retry.
            try:
                with fs.open_input_stream(
                    f"{base_path}/{path}", compression=None
                ) as file:
                    content = file.read()
            except (FileNotFoundError, PermissionError):
                content = None
            buffer.append({"path": path, "content": content})
            if (
                buffer_size := buffer_size + len(path) + len(content or b"")
            ) >= batch_bytes:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    contents = listing.mapInArrow(read_partition, "path string, content binary")
    return contents.select(
        "path", try_validate_utf8(col("content").cast("string")).alias("text")
    )


def _resolve_existing_uri(spark: SparkSession, folder: str) -> str:
    location = Location(spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"The folder {folder} does not exist")
    return location.uri().replace("s3a://", "s3://", 1)
