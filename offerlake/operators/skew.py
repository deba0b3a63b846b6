"""Window functions, joins and rankings that stay parallel on skewed keys.

Sampling only determines how the work is partitioned. Results are exact regardless of the sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType

from offerlake.functions.arrays import count_up_to
from offerlake.session import materialize
from offerlake.sources.filesystem import Location

# Session configs: the target number of rows per task for a single key, and the broadcast size threshold.
ROWS_PER_SLICE_CONF = "spark.offerlake.rowsPerSlice"
BROADCAST_BYTES_CONF = "spark.offerlake.broadcastBytes"
_DEFAULT_ROWS_PER_SLICE = 100_000
_DEFAULT_BROADCAST_BYTES = 10 << 20

# Maximum number of sampled rows to broadcast, which also caps the number of slices per key.
_MAX_SAMPLE_SIZE = 20_000


@dataclass(frozen=True)
class WindowFunction:
    """A window function that can be evaluated on contiguous slices of a group and then combined."""

    value: Column
    # Applies the function over a window. Used both on the rows of a slice and on a group's slice summaries.
    over: Callable[[Column, WindowSpec], Column]
    # Aggregates a slice's value and order columns into the summary that the other slices need.
    summarize: Callable[[Column, Column], Column]
    # Merges the within-slice result with the cross-slice result (null for an unsliced group).
    combine: Callable[[Column, Column], Column]


def sum_preceding(value: Column) -> WindowFunction:
    """Sum `value` over the preceding rows of the group. The first row gets 0."""
    return WindowFunction(
        value,
        lambda values, window: zeroifnull(F.sum(values).over(_preceding_frame(window))),
        lambda values, _: F.sum(values),
        lambda within_slice, cross_slice: within_slice + zeroifnull(cross_slice),
    )


def max_preceding(value: Column) -> WindowFunction:
    """Take the maximum of `value` over the preceding rows of the group."""
    return WindowFunction(
        value,
        lambda values, window: F.max(values).over(_preceding_frame(window)),
        lambda values, _: F.max(values),
        greatest,
    )


def previous(value: Column) -> WindowFunction:
    """Take `value` from the previous row (lag). `value` must be non-null."""
    return WindowFunction(
        value, lambda values, window: lag(values).over(window), max_by, coalesce
    )


def lead_value(value: Column) -> WindowFunction:
    """Take `value` from the next row (lead). `value` must be non-null."""
    return WindowFunction(
        value, lambda values, window: lead(values).over(window), min_by, coalesce
    )


def group_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowFunction:
    """Aggregate `value` over the whole group with `F.sum`, `F.min` or `F.max`."""
    return WindowFunction(
        value,
        lambda values, window: aggregate(values).over(_unbounded_frame(window)),
        lambda values, _: aggregate(values),
        lambda within_slice, cross_slice: coalesce(cross_slice, within_slice),
    )


def apply_sliced_window(
    rows: DataFrame, keys: Sequence[str], order_by: str, **functions: WindowFunction
) -> DataFrame:
    """Add window columns partitioned by `keys` and ordered by `order_by`, splitting large groups across tasks.

    Large groups are split into contiguous slices. Each slice is evaluated independently, then combined with
    the others through one summary row per slice. `order_by` must be non-null and unique within a group.
    The input is scanned several times and shuffled once, so materialize it if it is expensive to compute.
    """
    sample = _sample_rows(rows.select(xxhash64(*keys).alias("_hash"), order_by))
    if sample is None:
        window = Window.partitionBy(*keys).orderBy(order_by)
        return rows.withColumns(
            {name: f.over(f.value, window) for name, f in functions.items()}
        )

    boundaries = sample.groupBy("_hash").agg(
        sort_array(collect_set(order_by)).alias("_cuts")
    )
    is_sliced = col("_cuts").isNotNull()
    sliced = (
        rows.withColumns({"_hash": xxhash64(*keys), "_group": struct(*keys)})
        .join(
            broadcast(materialize(boundaries.filter(size("_cuts") > 1))),
            "_hash",
            "left",
        )
        .withColumn(
            "_slice",
            when(is_sliced, count_up_to(col("_cuts"), col(order_by), _MAX_SAMPLE_SIZE)),
        )
    )

    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    cross_slice_results = (
        sliced.filter(is_sliced)
        .groupBy("_group", "_slice")
        .agg(
            *[
                f.summarize(f.value, col(order_by)).alias(name)
                for name, f in functions.items()
            ]
        )
        .select(
            "_group",
            "_slice",
            *[
                f.over(col(n), cross_slice_window).alias(f"_{n}")
                for n, f in functions.items()
            ],
        )
    )
    window = Window.partitionBy("_hash", *keys, "_slice").orderBy(order_by)
    within_slice_results = sliced.select(
        *rows.columns,
        "_slice",
        *[f.over(f.value, window).alias(name) for name, f in functions.items()],
    )
    return (
        within_slice_results.withColumn("_group", struct(*keys))
        .join(broadcast(cross_slice_results), ["_group", "_slice"], "left")
        .select(
            *rows.columns,
            *[f.combine(col(n), col(f"_{n}")).alias(n) for n, f in functions.items()],
        )
    )


def can_broadcast(table: DataFrame) -> bool:
    """Return whether a table read directly from files, such as a materialized one, is small enough to broadcast."""
    spark = table.sparkSession
    folders = {unquote(file).rpartition("/")[0] for file in table.inputFiles()}
    max_bytes = int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))
    return sum(Location(spark, folder).size() for folder in folders) <= max_bytes


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Join `rows`, which may be skewed on the join keys, to a table with few rows per key.

    The table is materialized, unless `is_stored` is set, so its size can be measured. A small table is broadcast,
    which avoids shuffling `rows`. Otherwise each hot key is salted in proportion to its share of the rows.
    `how` must be `inner`, `left`, `left_semi` or `left_anti`.
    """
    keys, table = list(keys), table if is_stored else materialize(table)
    if can_broadcast(table):
        return rows.join(broadcast(table), keys, how)

    hot_keys = materialize(_find_hot_keys(rows, keys))
    if hot_keys.isEmpty():
        return rows.join(table, keys, how)
    num_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.withColumn("_hash", xxhash64(*keys)).join(
            broadcast(hot_keys), "_hash", "left"
        )
        return with_salt_counts.select(*df.columns, salt.alias("_salt"))

    # Unlike a random salt, a hash is stable across task retries. The partition ID spreads out duplicate rows.
    atomic_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_rows = with_salt(
        rows, pmod(xxhash64(spark_partition_id(), *atomic_columns), num_salts)
    )
    replicated_table = with_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(table: DataFrame, batch: DataFrame, key: Column) -> DataFrame:
    """Filter the table to keys present in the batch. Hash collisions may cause rare false positives.

    Only key hashes are compared, so even a sizeable batch can be broadcast and the table isn't shuffled.
    """
    key_hashes = batch.select(xxhash64(key).alias("_key_hash")).distinct()
    return lookup(
        table.withColumn("_key_hash", xxhash64(key)),
        key_hashes,
        ["_key_hash"],
        "left_semi",
    ).drop("_key_hash")


def with_global_row_number(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a 1-based global row number as `place`, avoiding a single-partition sort. `order_by` must have no ties."""
    keyed = materialize(rows.withColumns({"_all": lit(0), "_order": struct(*order_by)}))
    numbered = apply_sliced_window(
        keyed, ["_all"], "_order", earlier=sum_preceding(lit(1))
    )
    return numbered.select(*rows.columns, (col("earlier") + 1).alias("place"))


def get_top_n(
    rows: DataFrame, n: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` rows, overall or per group, with a 1-based row number as `place`.

    Spark limits each input partition to `n` rows per group before the shuffle.
    """
    candidates = rows if per else rows.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("place", row_number).filter(col("place") <= n)


def _get_rows_per_slice(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_SLICE_CONF, str(_DEFAULT_ROWS_PER_SLICE))
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the top keys spanning multiple slices in one pass, as `_hash` and estimated slice count `_salts`."""
    sample = rows.select(xxhash64(*keys).alias("_hash")).sample(
        1 / _get_rows_per_slice(rows), seed=0
    )
    slice_counts = sample.groupBy("_hash").count().filter(col("count") > 1)
    hot_keys = slice_counts.orderBy(desc("count"), "_hash").limit(_MAX_SAMPLE_SIZE)
    return hot_keys.select(
        "_hash", least("count", lit(_MAX_SAMPLE_SIZE)).alias("_salts")
    )


def _sample_rows(rows: DataFrame) -> DataFrame | None:
    """Sample about one row per slice, or return None if the input fits in a single slice."""
    rows_per_slice = _get_rows_per_slice(rows)
    row_count = rows.count()
    if row_count <= rows_per_slice:
        return None
    return rows.sample(
        min(1 / rows_per_slice, 0.9 * _MAX_SAMPLE_SIZE / row_count), seed=0
    ).limit(_MAX_SAMPLE_SIZE)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
