"""Versioned Parquet tables with atomic commits.

Plain Parquet can't be overwritten safely: a run that fails halfway corrupts the table, and a merge can't
read the folder it overwrites. So every write goes to a new folder, and a small commit file then lists the
folders that make up the table:

    <table>/data/write=<id>/[<partition>=<value>/]*.parquet
    <table>/commits/<version>.json
    <table>/loads/<SHA-256 of a load id>/

Readers use the latest commit and never see a partial write. Nothing is ever deleted.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, struct
from pyspark.sql.types import StructType

from offerlake.sources.filesystem import Location, read_max_from_footers

# The folder name Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table, as recorded in its commit file. Version 0 is the table before its first write."""

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    # The id of the load that created this version, if any. The next write persists a marker for it.
    loads: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def only(self, folders: list[str]) -> "Snapshot":
        """Return this snapshot restricted to the given data folders."""
        return Snapshot(self.version, self.schema, folders)


class VersionedTable:
    """A single-writer table. If two writers start from the same version, the second commit fails."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        """Without a `schema`, the table uses the schema of the written rows and is unreadable until the first write."""
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._data = Location(spark, f"{path}/data")
        self._commits = Location(spark, f"{path}/commits")
        self._loads = Location(spark, f"{path}/loads")

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of the given version, or the latest one by default."""
        commit_file = (
            self._commits.last_name("*.json")
            if version is None
            else _commit_file_name(version)
        )
        return (
            Snapshot(**json.loads((self._commits / commit_file).read_text()))
            if commit_file
            else Snapshot()
        )

    def has_load(self, load_id: str | None, snapshot: Snapshot | None = None) -> bool:
        """Return whether `load_id` was ever committed, so that a restarted job can skip it."""
        return bool(load_id) and (
            load_id in (snapshot or self.snapshot()).loads
            or self._marker(load_id).exists()
        )

    def read(
        self, snapshot: Snapshot | None = None, with_folder: bool = False
    ) -> DataFrame:
        """Read the given or latest snapshot, optionally with a `folder` column. Later writes don't affect it."""
        snapshot = snapshot or self.snapshot()
        schema = (
            StructType.fromJson(snapshot.schema) if snapshot.schema else self.schema
        )
        if schema is None:
            raise FileNotFoundError(
                f"No table has been committed to {self._commits.path}"
            )
        if not snapshot.folders:
            null_cols = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return (
                self.spark.range(0)
                .select(null_cols + [lit("").alias("folder")] * with_folder)
                .filter(lit(False))
            )
        reader = self.spark.read.schema(schema).option("basePath", self._data.path)
        df = reader.parquet(
            *[f"{self._data.path}/{folder}" for folder in snapshot.folders]
        )
        folder_col = regexp_extract("_metadata.file_path", ".*/(write=.*)/", 1).alias(
            "folder"
        )
        return df.select(schema.names + [folder_col] * with_folder)

    def largest(self, snapshot: Snapshot, column: str) -> int | None:
        """Return the maximum of a `long` column in a snapshot from the Parquet footers, without scanning rows."""
        return read_max_from_footers(
            self.spark,
            [f"{self._data.path}/{folder}" for folder in snapshot.folders],
            column,
        )

    def replace(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Overwrite the table with `rows` and return the committed data."""
        return self.write(rows, self.snapshot(), keep=[], load_id=load_id)

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append `rows` and return the full table."""
        base = self.snapshot()
        return self.write(rows, base, base.folders, load_id)

    def append_new(
        self, rows: DataFrame, key_columns: Sequence[str], load_id: str | None = None
    ) -> DataFrame:
        """Append and return only the rows whose key isn't in the table yet. Key comparison is null-safe."""
        base = self.snapshot()
        if base.folders:
            existing_keys = self.read(base).select(struct(*key_columns).alias("_key"))
            rows = rows.join(
                existing_keys, struct(*key_columns) == col("_key"), "left_anti"
            )
        self.write(rows, base, base.folders, load_id)
        latest = self.snapshot()
        return self.read(latest.only(latest.folders[len(base.folders) :]))

    def partitions(self, snapshot: Snapshot) -> Counter[str]:
        """Count a snapshot's data folders per partition value."""
        return Counter(folder.rpartition("=")[2] for folder in snapshot.folders)

    def split(
        self, snapshot: Snapshot, partitions: Collection[str | None]
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of the given partitions and the folders of all others, for a partition overwrite."""
        suffixes = tuple(
            f"/{self.partition_by}={value or _NULL_PARTITION}" for value in partitions
        )
        selected_folders = [
            folder for folder in snapshot.folders if folder.endswith(suffixes)
        ]
        other_folders = [
            folder for folder in snapshot.folders if not folder.endswith(suffixes)
        ]
        return self.read(snapshot.only(selected_folders)), other_folders

    def write(
        self,
        rows: DataFrame,
        base: Snapshot,
        keep: Sequence[str],
        load_id: str | None = None,
        in_writer: Mapping[str, Column] | None = None,
        **notes,
    ) -> DataFrame:
        """Commit `rows` plus the `keep` folders as the version after `base`. A no-op if `load_id` is already committed.

        :param in_writer: columns to recompute in the same tasks that write the files. No shuffle follows, so
            a retry can't mix values from two attempts even if they are nondeterministic.
        :param notes: small metadata values to store in the commit file.
        """
        if self.has_load(load_id, base):
            return self.read(base)
        if self.schema:
            rows = rows.select(self.schema.names)
        if (
            keep
            and rows.schema.simpleString()
            != StructType.fromJson(base.schema).simpleString()
        ):
            raise ValueError(
                f"The rows don't have the columns of the table at {self._data.path}"
            )
        snapshot = Snapshot(
            version=base.version + 1,
            schema=rows.schema.jsonValue(),
            folders=[*keep, *self._write_folders(rows, in_writer or {})],
            loads=[load_id] if load_id else [],
            notes=base.notes | notes,
        )
        for previous_load_id in base.loads:
            self._marker(previous_load_id).make_folder()
        self._commits.create_file(
            _commit_file_name(snapshot.version), json.dumps(asdict(snapshot))
        )
        return self.read(snapshot)

    def unused_folders(self) -> list[str]:
        """List the data folders the latest version doesn't reference. They can be deleted once no job is using them."""
        referenced = set(self.snapshot().folders)
        all_folders = [
            folder
            for write_dir in self._data.names("write=*")
            for folder in self._folders_of(write_dir)
        ]
        return [
            f"{self._data.path}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _marker(self, load_id: str) -> Location:
        return self._loads / sha256(load_id.encode()).hexdigest()

    def _write_folders(
        self, rows: DataFrame, in_writer: Mapping[str, Column]
    ) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        if self.partition_by:
            # Rebalance to avoid small files and to split a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", self.partition_by)
        rows.withColumns(dict(in_writer)).write.parquet(
            f"{self._data.path}/{write_dir}", partitionBy=self.partition_by
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in (self._data / write_dir).names(f"{self.partition_by}=*")
        ]


def _commit_file_name(version: int) -> str:
    return f"{version:010d}.json"
