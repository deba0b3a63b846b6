"""Detects training documents that contain benchmark passages, using only DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from offerlake.llm.documents import (
    DOC_KEY_COLUMNS,
    merge_overlapping_spans,
    total_length,
    text_or_empty,
)
from offerlake.llm.positional_index import PositionalIndex, tokenize_terms
from offerlake.operators.skew import lookup
from offerlake.session import materialize


def find_contamination(
    index: PositionalIndex, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the benchmark overlap of each indexed document.

    The output has `doc_id`, `DOC_KEY_COLUMNS`, `n_words`, `hits` (merged word spans), `n_hit` and `item_ids`.

    Each n-gram of `window` words in a benchmark item `(item_id, text)` is run as a phrase query; shorter items are
    searched whole. Every word inside a match counts as a hit. A nonzero `slop` allows inserted and transposed words.
    Null and empty texts have no words and match nothing. Duplicate item ids are reported once. Items with a null
    id still produce hits but are omitted from `item_ids`.
    """
    ngrams = materialize(_build_benchmark_ngrams(benchmark, window))
    phrases = materialize(
        ngrams.select("terms")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    matches = materialize(index.search(phrases, slop))

    phrase_items = lookup(ngrams, phrases, ["terms"], is_stored=True).select(
        "phrase_id", "item_id"
    )
    matched_items = (
        lookup(
            matches.select("phrase_id", *DOC_KEY_COLUMNS).distinct(),
            phrase_items,
            ["phrase_id"],
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    contaminated_docs = merge_overlapping_spans(matches).join(
        matched_items, DOC_KEY_COLUMNS
    )
    return lookup(index.documents(), contaminated_docs, DOC_KEY_COLUMNS, "left").select(
        "doc_id",
        *DOC_KEY_COLUMNS,
        "n_words",
        coalesce("runs", array()).alias("hits"),
        total_length("runs").alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct word n-grams of each benchmark item as `(item_id, terms)`."""
    items = benchmark.select(
        "item_id", tokenize_terms(text_or_empty()).alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    terms = explode(transform(starts, lambda start: F.slice("words", start, window)))
    return items.select("item_id", terms.alias("terms")).distinct()
