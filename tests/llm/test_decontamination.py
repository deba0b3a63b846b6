import random
import re
from collections import defaultdict
from hashlib import sha256

import duckdb
import pytest

from offerlake.llm import queries
from offerlake.llm.decontamination import find_contamination
from offerlake.llm.documents import DOC_KEY_COLUMNS
from offerlake.llm.positional_index import PositionalIndex
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import (
    assert_same_rows,
    create_dataframe,
    read_rows,
    recorded_stages,
    collect_sorted_tuples,
)


def tokenize_words(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(rows, items, ngram_size=10):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + ngram_size]].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_hit=len(hit_positions),
            item_ids=sorted(matched_ids),
            n_items=len(matched_ids),
            items_sha256=sha256(
                ",".join(sorted(map(str, matched_ids))).encode()
            ).hexdigest(),
            contaminated=bool(hit_positions),
        )


def test_full_table_matches_brute_force(spark, data_dir, corpus):
    items = [(row["item_id"], row["text"]) for row in read_rows(data_dir, "benchmark")]
    expected = list(brute_force_contamination(corpus, items))
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)


def test_full_table_matches_reference_sql(spark, data_root):
    folder = data_root / "sf0.001"
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = (
            connection.sql(queries.BENCHMARK_CONTAMINATION_SQL).df().to_dict("records")
        )
    assert_same_rows(queries.benchmark_contamination(spark, str(folder)), expected)


def test_handles_edge_case_documents_and_benchmark_items(spark, tmp_path):
    items = [
        (2, generate_text(904, 25)),
        (10, generate_text(904, 12)),
        (10, "ONE"),
        (3, None),
        (4, "?!"),
        (None, generate_text(905, 3)),
    ]
    items += [(5, "é İ"), (6, "É İ"), (7, "never seen"), (2, generate_text(904, 25))]
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(904, 9)),
        (
            2,
            generate_text(1, 100_000) + "_" + generate_text(904, 11).replace(" ", ", "),
        ),
    ]
    actual = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_rows(actual, brute_force_contamination(rows, items))


@pytest.mark.usefixtures("as_if_large")
def test_matches_ngrams_with_frequent_and_repeated_words(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("aabc", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("aabc", k=length)))
        for item_id, length in enumerate([2, 3, 5, 6, 9])
    ]
    index = PositionalIndex.build(documents(spark, rows + rows[:3]))
    actual = find_contamination(
        index, create_dataframe(spark, "item_id long, text string", items), window=5
    )
    assert_same_rows(
        actual.drop(*DOC_KEY_COLUMNS, "hits"),
        brute_force_contamination(rows + rows[:3], items, 5),
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "the red fox ran",
        "the red old fox ran",
        "red the fox ran",
        "the red and very old fox ran",
        "the red ran",
    ]
    PositionalIndex.build(documents(spark, enumerate(texts)), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    phrases = create_dataframe(
        spark,
        "phrase_id long, terms array<string>",
        [(1, texts[0].split()), (2, []), (3, None)],
    )
    assert collect_sorted_tuples(index.search(phrases), "doc_id", "start", "end") == [
        (0, 0, 4)
    ]
    assert collect_sorted_tuples(
        index.search(phrases, slop=1), "doc_id", "start", "end"
    ) == [(0, 0, 4), (1, 0, 5), (2, 0, 4)]


def test_index_buckets_postings_by_term_without_sorting(spark, tmp_path):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    docs = documents(spark, [(1, " ".join(map(str, [*range(500)] * 2)))])
    with recorded_stages(spark) as stages:
        index = PositionalIndex.build(docs)
    assert {stage.peakExecutionMemory() for stage in stages} == {0}
    term_files = index.postings.select("term", "_metadata.file_path").distinct()
    assert (
        term_files.count() == 501
        and term_files.select("file_path").distinct().count() > 2
    )
    assert spark.conf.get(conf_key) == original_value


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (2, "a b"), (2, "a b"), (2, "c"), (None, "a")]]
)
def test_bucketed_and_unbucketed_indexes_list_all_documents(spark, tmp_path, rows):
    bucketed_index = PositionalIndex.build(documents(spark, rows))
    bucketed_index.postings.drop("bucket").write.parquet(str(tmp_path / "flat"))
    for index in (bucketed_index, PositionalIndex.open(spark, str(tmp_path / "flat"))):
        assert_same_rows(
            index.documents().drop(*DOC_KEY_COLUMNS),
            brute_force_contamination(rows, []),
        )
