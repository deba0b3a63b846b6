"""Document keys and helpers for joining operator results back to their source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from offerlake.operators.skew import lookup

# Composite key that identifies and orders documents even when ids are null or duplicated. It is derived only
# from the row, so task retries produce the same keys.
DOC_KEY_COLUMNS = ["doc_rank", "doc_digest"]

_NULL_ID_RANK = 2**63 - 1


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def build_key_columns() -> list[Column]:
    """Build `DOC_KEY_COLUMNS` from `doc_id` and `text`. Null ids sort last, and only they have non-negative digests."""
    doc_id = col("doc_id").cast("long")
    digest = shiftrightunsigned(xxhash64(doc_id, text_or_empty()), 1).bitwiseXOR(
        -doc_id.isNotNull().cast("long")
    )
    return [
        coalesce(doc_id, lit(_NULL_ID_RANK)).alias("doc_rank"),
        digest.alias("doc_digest"),
    ]


def doc_id_from_key(key: Column | None = None) -> Column:
    """Recover `doc_id` from a struct of `DOC_KEY_COLUMNS`, defaulting to the current row's key."""
    key = struct(*DOC_KEY_COLUMNS) if key is None else key
    return when(key.doc_digest < 0, key.doc_rank).alias("doc_id")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return the output of `select_texts` with `DOC_KEY_COLUMNS` appended."""
    return select_texts(docs).select("*", *build_key_columns())


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_keys` on `DOC_KEY_COLUMNS`, preserving all input columns."""
    packed = docs.select(struct("*").alias("row"), *build_key_columns())
    return lookup(
        packed,
        excluded_keys.select(*DOC_KEY_COLUMNS).distinct(),
        DOC_KEY_COLUMNS,
        "left_anti",
    ).select("row.*")


def merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent `[start, end)` spans into a sorted `runs` array per document key."""
    starts, ends = col("starts"), col("ends")
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    run_starts = F.filter(
        starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
    )
    run_ends = F.filter(
        ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
    )
    runs = zip_with(
        run_starts,
        run_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    # collect_set keeps group size bounded by the document, regardless of duplicate rows. Packed longs keep it cheap.
    packed = shiftleft(col("start").cast("long"), 32) + col("end")
    unpackers = {
        "starts": lambda span: shiftright(span, 32),
        "ends": lambda span: span % 2**32,
    }
    return (
        spans.groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set(packed).alias("packed"))
        .withColumns(
            {
                name: sort_array(transform("packed", unpack).cast("array<int>"))
                for name, unpack in unpackers.items()
            }
        )
        .select(*DOC_KEY_COLUMNS, runs.alias("runs"))
    )


def total_length(spans: str | Column) -> Column:
    """Return the total length of an array of disjoint spans, or 0 if it is null."""
    return zeroifnull(
        aggregate(
            spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        )
    )
