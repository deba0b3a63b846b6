from zlib import crc32

import numpy as np
import pytest

from offerlake.llm import queries, word_vectors
from offerlake.llm.quality import Network, QualityModel
from offerlake.llm.word_vectors import WordVectors
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import (
    collect_sorted_column,
    collect_dicts,
    create_dataframe,
    read_rows,
    collect_sorted_tuples,
)

# Every fourth text is deliberately corrupted by uppercasing it and inserting exclamation marks.
MIXED_QUALITY_ROWS = [
    (
        n,
        (
            generate_text(n, 50)
            if n % 4
            else generate_text(n, 50).upper().replace(" ", "!! ")
        ),
    )
    for n in range(120)
]


@pytest.mark.parametrize(
    ("data_set", "least_accuracy"), [("sf0.01", 0.95), ("sf0.1", 0.98)]
)
def test_held_out_accuracy_and_calibration(spark, data_root, data_set, least_accuracy):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_rows(data_root / data_set, "labels")
    }
    scored_rows = collect_dicts(
        queries.quality_scores(spark, str(data_root / data_set))
    )
    assert len(scored_rows) == len(read_rows(data_root / data_set, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row | {"label": labels[row["doc_id"]]}
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        np.mean([row["predicted"] == row["label"] for row in held_out_rows])
        >= least_accuracy
    )
    assert (
        np.mean([(row["score"] - row["label"]) ** 2 for row in held_out_rows])
        < 1 - least_accuracy
    )


def test_scores_ignore_held_out_labels_and_metadata_columns(spark, tmp_path_factory):
    def compute_scores(flip_held_out, source):
        labels = [
            (n, bool(n % 4) ^ (flip_held_out * (crc32(b"%d" % n) % 5 == 0)), 0)
            for n, _ in MIXED_QUALITY_ROWS
        ]
        rows = [(n, text, source, source, n) for n, text in MIXED_QUALITY_ROWS][
            :: 1 - 2 * flip_held_out
        ]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return [
            score
            for _, score in collect_sorted_tuples(
                queries.quality_scores(spark, corpus_dir), "doc_id", "score"
            )
        ]

    assert compute_scores(0, "one") == pytest.approx(compute_scores(1, "other"))


def test_handles_edge_case_documents_and_labels(spark):
    docs_df = documents(
        spark, [*MIXED_QUALITY_ROWS, *EDGE_CASE_ROWS, (500, generate_text(1, 200_000))]
    )
    labels = [(n, int(n % 4 > 0)) for n, _ in MIXED_QUALITY_ROWS] + [
        (None, 0),
        (1, None),
        (2, 1),
        (904, 0),
        (904, 1),
        (7777, 0),
    ]
    model = QualityModel.fit(
        docs_df,
        create_dataframe(spark, "doc_id long, quality int", labels),
        max_labelled=100,
    )
    scored_rows = collect_sorted_tuples(docs_df.select("doc_id", model.score()))
    scores = dict(scored_rows)
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[901] == scores[902] == scores[903] == 0
    assert [scores[n] >= 0.3 for n, _ in MIXED_QUALITY_ROWS] == [
        n % 4 > 0 for n, _ in MIXED_QUALITY_ROWS
    ]


def test_scores_are_neutral_without_labels(spark):
    docs_df = documents(spark, MIXED_QUALITY_ROWS[:3])
    model = QualityModel.fit(
        docs_df, create_dataframe(spark, "doc_id long, quality int", [])
    )
    assert (
        collect_sorted_column(docs_df.select(model.score().alias("score")), "score")
        == [0.5] * 3
    )


def test_words_in_the_same_contexts_get_similar_vectors(spark):
    texts = ["a black cat sat", "a black dog sat", "we ran far off"]
    embeddings = WordVectors.learn(documents(spark, enumerate(texts))).table
    cat, dog, far = (
        embeddings[crc32(word) % word_vectors.SLOTS].astype(float)
        for word in (b"cat", b"dog", b"far")
    )
    assert cat @ dog > 0.4 > cat @ far


def test_temperature_scaling_calibrates_overfit_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(6000, 30))
    targets = (rng.random(6000) < 1 / (1 + np.exp(-features[:, 0]))).astype(float)
    network = Network(features[:1000], targets[:1000])
    scores = network.probabilities(features[1000:])
    assert network.temperature > 1
    assert targets[1000:][scores > 0.6].mean() == pytest.approx(
        scores[scores > 0.6].mean(), abs=0.07
    )
