"""The offer table: the latest version of each offer, with a stable ID, partitioned by month."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructType, TimestampNTZType

from offerlake.functions.times import year_month
from offerlake.operators.merge import (
    is_newer,
    get_latest_versions,
    null_key_discriminator,
    version_sort_key,
)
from offerlake.operators.offers import parse_offers
from offerlake.operators.skew import lookup, prefilter_by_keys
from offerlake.schema import OFFER_COLUMNS, OFFER_KEY, SALARY_TYPE, TECH_STACK_TYPE
from offerlake.session import materialize, scratch_scope
from offerlake.sources.versioned import VersionedTable

# Input types, in arrival order within a load.
ORIGINS = ("stored", "feed", "dump", "file", "url", "fetch")

# The source of a row: the input type, the file if any, and the row's ID, position or line number in that input.
PROVENANCE_COLUMNS = ("origin", "origin_file", "origin_id")

# Columns that distinguish offers with a null in their key, which never merge with other offers.
_IDENTITY_COLUMNS = (*PROVENANCE_COLUMNS, "link")

# New IDs are interleaved across write tasks, so no task needs the row counts of the others.
_MAX_WRITE_TASKS = 1 << 22
_MAX_OFFER_ID = (1 << 63) - 1

# Compact a month partition once loads have added this many folders to it.
_FOLDERS_PER_MONTH = 16


def with_provenance(
    rows: DataFrame, origin: str, file_col: str | None = None, number: str | None = None
) -> DataFrame:
    """Add `PROVENANCE_COLUMNS`. `file_col` and `number` name the source columns for `origin_file` and `origin_id`."""
    return rows.withColumns(
        {
            "origin": lit(origin),
            "origin_file": (col(file_col) if file_col else lit(None)).cast("string"),
            "origin_id": (col(number) if number else lit(None)).cast("long"),
        }
    )


@dataclass(frozen=True)
class MergeResult:
    """The table contents after a merge. Newly inserted offers have IDs greater than `last_old_id`."""

    offers: DataFrame
    last_old_id: int

    def kept_id(self) -> Column:
        """Return `offer_id` for offers that existed before the merge, and null for new ones."""
        return when(col("offer_id") <= self.last_old_id, col("offer_id")).alias(
            "kept_id"
        )


class OfferTable:
    """A `VersionedTable` of offers maintained through upserts. The first merge creates the table.

    :param key: the merge key columns. A row with a null in any of them never merges with another offer.
    :param keep_json: store `salary` and `tech_stack` as raw JSON strings instead of typed columns. Ignored for an
        existing table, which keeps its schema.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = OFFER_KEY,
        keep_json: bool = False,
    ):
        self.key = tuple(key)
        if stored_schema := VersionedTable(spark, path).snapshot().schema:
            keep_json = (
                StructType.fromJson(stored_schema)["salary"].dataType == StringType()
            )
        self._typed_columns = (
            ("date_add",) if keep_json else ("date_add", "salary", "tech_stack")
        )
        self.versions = VersionedTable(
            spark, path, _build_table_schema(self._typed_columns), "year_month"
        )

    def read(self) -> DataFrame:
        """Read the offers, including `offer_id`, `PROVENANCE_COLUMNS`, `fetch_id` and `year_month`."""
        return self.versions.read()

    def unchanged(self) -> MergeResult:
        """Return the current table as the result of a no-op merge."""
        return MergeResult(self.read(), last_old_id=_MAX_OFFER_ID)

    @scratch_scope()
    def merge(
        self,
        incoming: DataFrame,
        load_id: str | None = None,
        out_of_order: bool = False,
    ) -> MergeResult:
        """Upsert offers, updating an existing offer only if the incoming version is strictly newer.

        `incoming` must contain valid offers with `PROVENANCE_COLUMNS`. These break ties and identify offers
        with an incomplete key, which makes the merge idempotent. Any `offer_id` values in the initial load
        are preserved. Only month partitions that have updates or need compaction are rewritten.

        :param out_of_order: incoming rows may have arrived before stored ones, as in a stream. If set, provenance
            also breaks ties with stored offers; otherwise a tie keeps the stored offer.
        """
        snapshot = self.versions.snapshot()
        if tuple(snapshot.notes.get("key", self.key)) != self.key:
            raise ValueError(
                f"This table holds one offer per {snapshot.notes['key']}, so it can't be merged by {self.key}"
            )
        stored = self.versions.read(snapshot)
        max_id = (
            self.versions.largest(snapshot, "offer_id")
            if snapshot.folders
            else _get_max_offer_id(incoming)
        )
        last_old_id = max(snapshot.notes.get("last_old_id", 0), max_id or 0)
        rows = self._winners(incoming)
        retained_folders = []
        if snapshot.folders:
            changes = materialize(
                self._changes(stored, materialize(rows), out_of_order)
            )
            updates = changes.filter(isnotnull("offer_id"))
            months = [
                row.old_month
                for row in updates.select("old_month").distinct().collect()
            ]
            months += [
                month
                for month, count in self.versions.partitions(snapshot).items()
                if count >= _FOLDERS_PER_MONTH
            ]
            rows_to_rewrite, retained_folders = self.versions.split(snapshot, months)
            unchanged_rows = lookup(
                rows_to_rewrite, updates.select("offer_id"), ["offer_id"], "left_anti"
            )
            rows = unchanged_rows.unionByName(changes.drop("old_month"))

        id_assignment = {
            "offer_id": coalesce("offer_id", _generate_offer_id(last_old_id))
        }
        offers = self.versions.write(
            rows,
            snapshot,
            retained_folders,
            load_id,
            in_writer=id_assignment,
            key=self.key,
            last_old_id=last_old_id,
        )
        return MergeResult(offers, last_old_id)

    def compact(self) -> None:
        """Rewrite the table to compact the small files that each load adds to the month partitions."""
        snapshot = self.versions.snapshot()
        self.versions.write(self.versions.read(snapshot), snapshot, keep=[])

    def _winners(self, incoming: DataFrame) -> DataFrame:
        """Deduplicate to the latest version of each offer, then parse those rows and align them to the table schema."""
        schema = self.versions.schema
        input_cols = set(incoming.columns)
        null_cols = {
            field.name: lit(None).cast(field.dataType)
            for field in schema
            if field.name not in input_cols
        }
        versions = incoming.select(
            [name for name in schema.names if name in input_cols]
        )
        latest = get_latest_versions(
            versions,
            _arrival_order_columns(),
            self.key,
            _IDENTITY_COLUMNS,
            keep_smallest=input_cols & {"offer_id"},
        )
        return parse_offers(latest, *self._typed_columns).withColumns(
            null_cols | {"year_month": year_month("date_add")}
        )

    def _changes(
        self, stored: DataFrame, latest: DataFrame, out_of_order: bool
    ) -> DataFrame:
        """Return the inserts and updates in `latest`. Updates carry the stored offer's ID and its `old_month`."""
        join_key = struct(
            *self.key, null_key_discriminator(self.key, _IDENTITY_COLUMNS)
        )
        rank = version_sort_key(_arrival_order_columns())
        existing = prefilter_by_keys(stored, latest, join_key).select(
            join_key, "offer_id", "date_add", "year_month", rank
        )
        should_update = (
            rank < col("old_rank")
            if out_of_order
            else is_newer(col("date_add"), col("old_date"))
        )
        return (
            latest.drop("offer_id")
            .withColumn("offer", join_key)
            .join(
                existing.toDF("offer", "offer_id", "old_date", "old_month", "old_rank"),
                "offer",
                "left",
            )
            .filter(isnull("offer_id") | should_update)
            .select(*self.versions.schema.names, "old_month")
        )


def _arrival_order_columns() -> list[Column | str]:
    return [
        array_position(lit(list(ORIGINS)), col("origin")).alias("origin"),
        "origin_file",
        "origin_id",
    ]


def _build_table_schema(typed_columns: Sequence[str]) -> StructType:
    types = {
        "date_add": TimestampNTZType(),
        "salary": SALARY_TYPE,
        "tech_stack": TECH_STACK_TYPE,
    }
    schema = StructType().add("offer_id", "long")
    for name in OFFER_COLUMNS:
        schema.add(name, types[name] if name in typed_columns else StringType())
    schema.add("origin", "string").add("origin_file", "string").add("origin_id", "long")
    return schema.add("fetch_id", "long").add("year_month", "string")


def _get_max_offer_id(offers: DataFrame) -> int:
    return (
        (offers.agg(F.max("offer_id")).first()[0] or 0)
        if "offer_id" in offers.columns
        else 0
    )


def _generate_offer_id(last_id: int) -> Column:
    """Generate an ID greater than `last_id` that is unique within this write, even if a task is retried."""
    partition_id = spark_partition_id()
    row_index = monotonically_increasing_id() % (1 << 33)
    new_id = last_id + 1 + row_index * _MAX_WRITE_TASKS + partition_id
    return when(partition_id < _MAX_WRITE_TASKS, new_id).otherwise(
        raise_error("Too many tasks to number offers")
    )
