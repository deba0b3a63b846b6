"""A positional inverted index of a corpus, with phrase and proximity search. It uses only DataFrame functions."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    count_distinct,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
)

from offerlake.llm.documents import DOC_KEY_COLUMNS, doc_id_from_key, select_keyed_texts
from offerlake.operators.skew import lookup
from offerlake.session import materialize, create_scratch_folder, writing_unsorted

_POSTINGS_SCHEMA = (
    "doc_rank long, doc_digest long, position int, term string, bucket int"
)
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]++"

# Sentinel term after the last word of every document, so its postings list all documents and their lengths.
_END_OF_TEXT = ""

# Each task buffers one Parquet row group per bucket. Their total stays below the default row group size of 128 MB.
_TERM_BUCKETS = 8
_ROW_GROUP_BYTES = 8 << 20


def tokenize_terms(text: Column) -> Column:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return transform(regexp_extract_all(text, lit(_WORD_PATTERN), 0), _normalize_term)


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one `(DOC_KEY_COLUMNS, position, term)` posting per word, stored as Parquet.

    The index is sharded by document. Within a shard, all postings of a term are in the file for the term's hash
    `bucket`. Building it therefore needs no shuffle or sort, and the postings list of a very frequent term is spread
    across all shards. The null bucket is reserved for the end-of-text sentinels.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> "PositionalIndex":
        """Index the documents into a new directory, by default in the scratch space."""
        path = path or f"{create_scratch_folder(docs.sparkSession, 'index')}/postings"
        tokens = posexplode(
            regexp_extract_all("text", lit(rf"{_WORD_PATTERN}|\z"), 0)
        ).alias("position", "term")
        postings = (
            select_keyed_texts(docs)
            .select(*DOC_KEY_COLUMNS, tokens)
            .withColumn("term", _normalize_term(col("term")))
        )
        bucket = when(col("term") != _END_OF_TEXT, pmod(F.hash("term"), _TERM_BUCKETS))
        writer = postings.withColumn("bucket", bucket).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        with writing_unsorted(docs.sparkSession, folders=_TERM_BUCKETS + 1):
            writer.parquet(path, partitionBy="bucket")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return `(doc_id, DOC_KEY_COLUMNS, n_words)` for every indexed row."""
        sentinels = self.postings.filter(
            isnull("bucket") & (col("term") == _END_OF_TEXT)
        )
        return sentinels.select(
            doc_id_from_key(),
            *DOC_KEY_COLUMNS,
            col("position").cast("long").alias("n_words"),
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return `(phrase_id, doc_id, DOC_KEY_COLUMNS, start, end)` for each match of a `(phrase_id, terms)` phrase.

        A match is an occurrence of the phrase's rarest term with every other term within `slop` words of its
        expected position; 0 finds exact phrases. It covers the word positions from `start` to `end` (exclusive).
        Phrase ids must be unique. A phrase without terms matches nothing.

        The postings lists of the two rarest terms are intersected first. The longer lists are then read only for the
        remaining candidate documents.
        """
        terms = self._by_rarity(phrases)
        rarity = col("rarity")
        position_columns = [
            col("position").alias(name) for name in ("pivot", "first", "last")
        ]
        rare_postings = materialize(
            _filter_postings_by_terms(self.postings, terms.filter(rarity <= 1))
        )
        matches = lookup(
            rare_postings, terms.filter(rarity == 0), ["term"], is_stored=True
        ).select("phrase_id", *DOC_KEY_COLUMNS, *position_columns)
        second_rarest = terms.filter(rarity == 1)
        remaining_terms = terms.filter(rarity > 1)
        matches = _intersect_postings(
            matches,
            second_rarest,
            _filter_postings_by_terms(rare_postings, second_rarest),
            slop,
        )
        candidate_postings = lookup(
            _filter_postings_by_terms(self.postings, remaining_terms),
            matches.select(*DOC_KEY_COLUMNS).distinct(),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        matches = _intersect_postings(
            matches, remaining_terms, candidate_postings, slop
        )
        span_columns = col("first").alias("start"), (col("last") + 1).alias("end")
        return matches.select(
            "phrase_id", doc_id_from_key(), *DOC_KEY_COLUMNS, *span_columns
        ).distinct()

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Return `(phrase_id, term, rarity, shift)`: each term's frequency rank and its offset from the rarest term."""
        terms = materialize(
            phrases.select("phrase_id", posexplode("terms").alias("offset", "term"))
        )
        term_counts = lookup(
            terms,
            _filter_postings_by_terms(self.postings, terms).groupBy("term").count(),
            ["term"],
            "left",
        )
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        rarity = row_number().over(rarity_window) - 1
        shift = col("offset") - first("offset").over(rarity_window)
        return materialize(
            term_counts.select(
                "phrase_id", "term", rarity.alias("rarity"), shift.alias("shift")
            )
        )


def _normalize_term(word: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster, but it also changes non-ASCII letters, so use it only on ASCII words."""
    is_ascii = octet_length(word) == length(word)
    return when(is_ascii, lower(word)).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )


def _filter_postings_by_terms(postings: DataFrame, terms: DataFrame) -> DataFrame:
    return lookup(
        postings.drop("bucket"), terms.select("term").distinct(), ["term"], "left_semi"
    )


def _intersect_postings(
    matches: DataFrame, terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep matches whose `terms` all occur within `slop` of their expected positions, and extend spans to cover them."""
    terms_by_phrase = materialize(
        terms.groupBy("phrase_id").agg(
            collect_list(struct("term", "shift")).alias("steps")
        )
    )
    expected_position = col("pivot") + col("shift")
    verified_matches = (
        lookup(matches, terms_by_phrase, ["phrase_id"], is_stored=True)
        .select(*matches.columns, size("steps").alias("needed"), inline("steps"))
        .withColumn(
            "position",
            explode(sequence(expected_position - slop, expected_position + slop)),
        )
        .join(postings, [*DOC_KEY_COLUMNS, "position", "term"], "left_semi")
        .groupBy("phrase_id", *DOC_KEY_COLUMNS, "pivot", "needed")
        .agg(
            F.min(least("first", "position")).alias("first"),
            F.max(greatest("last", "position")).alias("last"),
            count_distinct("shift").alias("found"),
        )
        .filter(col("found") == col("needed"))
    )
    passthrough_matches = lookup(
        matches,
        terms_by_phrase.select("phrase_id"),
        ["phrase_id"],
        "left_anti",
        is_stored=True,
    )
    return materialize(
        verified_matches.select(*matches.columns).unionByName(passthrough_matches)
    )
