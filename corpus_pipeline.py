"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, mask personal data, encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and `benchmark`
tables. All stages except the last preserve the input columns. Empty input produces empty output in every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offerlake.llm.decontamination import find_contamination
from offerlake.llm.documents import exclude_documents
from offerlake.llm.personal_data import find_personal_data
from offerlake.llm.piece_encoding import encode_documents
from offerlake.llm.piece_model import load_piece_model
from offerlake.llm.positional_index import PositionalIndex
from offerlake.llm.quality import QUALITY_THRESHOLD, QualityModel, is_held_out
from offerlake.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from offerlake.llm.tables import read_table, read_texts
from offerlake.session import (
    build_session,
    create_scratch_folder,
    scratch_scope,
    limit_arrow_batch_size,
)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality score. Null texts and texts without words are dropped; with no labels, all others are kept."""
    limit_arrow_batch_size(spark)
    model = QualityModel.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )
    return docs.filter(model.score() >= QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts without words form a single group."""
    limit_arrow_batch_size(spark)
    return deduplicate_by_group(
        docs, find_near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item's word 10-gram, or an entire shorter item. Null texts are kept."""
    contamination_df = find_contamination(
        PositionalIndex.build(docs), read_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, contamination_df.filter(col("n_hit") > 0))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute `n_chars` for modified texts. No rows are dropped."""
    limit_arrow_batch_size(spark)
    return find_personal_data(docs).mask(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into `(doc_id, token_ids, n_tokens, round_trip)`. Null and empty texts have no tokens."""
    limit_arrow_batch_size(spark)
    return encode_documents(docs, load_piece_model())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_masking", mask_personal_data),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared scratch storage for the next stage."""
    docs = read_texts(spark, sf_dir)
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)
