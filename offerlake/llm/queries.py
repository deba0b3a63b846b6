"""Predefined `(spark, data_dir)` queries. Each runs one operator over a full table and returns a result per row."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from offerlake.llm.decontamination import find_contamination
from offerlake.llm.documents import total_length
from offerlake.llm.embedding_duplicates import find_near_duplicate_vectors
from offerlake.llm.identifiers import BASE_PII_TYPES
from offerlake.llm.licenses import scan_licenses
from offerlake.llm.main_text import extract_main_text, train_extractor
from offerlake.llm.personal_data import find_personal_data
from offerlake.llm.piece_encoding import encode_documents
from offerlake.llm.piece_model import load_piece_model
from offerlake.llm.positional_index import PositionalIndex
from offerlake.llm.quality import QUALITY_THRESHOLD, QualityModel, is_held_out
from offerlake.llm.repeated_passages import remove_repeated_passages
from offerlake.llm.simhash import find_near_duplicate_groups
from offerlake.llm.tables import read_table, read_texts
from offerlake.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4096

BENCHMARK_CONTAMINATION_SQL = (
    Path(__file__).with_name("benchmark_contamination.sql").read_text("utf-8")
)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context length."""
    counts = count_tokens(read_texts(spark, data_dir), load_piece_model())
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's plain licence phrase matches and list the labels of all its licence matches."""
    phrases = F.filter("matches", lambda match: match.is_phrase)
    return scan_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _size_as_long(phrases).alias("n_base"),
        array_min(phrases["start"]).alias("first_word"),
        array_max(phrases["start"]).alias("last_word"),
        _join_sorted_distinct(phrases["label"]).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        "score",
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as a single line of text."""
    pages = read_texts(spark, data_dir, "pages")
    text = array_join("blocks", " ")
    extracted = extract_main_text(pages, train_extractor(pages))
    return extracted.select(
        "page_id", "url", text.alias("text"), length(text).cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 100+ bytes and return each document's removal counts and a hash of the remainder."""
    return remove_repeated_passages(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        total_length("removed").alias("n_removed"),
        _size_as_long("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the held-out 20%."""
    docs = read_texts(spark, data_dir)
    model = QualityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95 and its near-duplicate group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words covered by benchmark 10-grams and the benchmark items matched."""
    index = PositionalIndex.build(read_texts(spark, data_dir))
    item_ids = _join_sorted_distinct(col("item_ids").cast("array<string>"))
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's validated PII entities by type and list the spans of all detected identifiers."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return _size_as_long(
            F.filter(base_spans, lambda span: span.kind == kind)
        ).alias(f"n_{kind}")

    docs = read_texts(spark, data_dir)
    base_spans = F.filter("spans", lambda span: span.is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    spans = format_spans(col("spans")).alias("spans")
    return (
        find_personal_data(docs)
        .spans(docs)
        .select("doc_id", *map(count_by_kind, BASE_PII_TYPES), digest, spans)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its group at Hamming distance <= 3."""
    fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return find_near_duplicate_groups(read_texts(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    return encode_documents(read_texts(spark, data_dir), load_piece_model())


QUERIES = {
    query.__name__: query
    for query in (
        token_counts,
        license_scan,
        main_text,
        repeated_passages,
        quality_scores,
        embedding_duplicates,
        benchmark_contamination,
        personal_data,
        simhash_duplicates,
        piece_encoding,
    )
}


def _size_as_long(values: str | Column) -> Column:
    return size(values).cast("long")


def _join_sorted_distinct(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values)), ",")
