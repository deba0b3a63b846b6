import random

import pytest

from offerlake.llm import queries, token_counts
from offerlake.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def reference_token_counts(processor, rows):
    for doc_id, text in rows:
        n_tokens = len(processor.encode(text or ""))
        yield dict(
            doc_id=doc_id,
            n_bytes=len((text or "").encode()),
            n_tokens=n_tokens,
            over_limit=n_tokens > 4096,
        )


@pytest.fixture
def overlaps(monkeypatch) -> list[int]:
    """Record the chunk overlap used in each token counting pass."""
    recorded_overlaps = []
    original_count_in_chunks = token_counts._count_in_chunks

    def record_overlap_and_count(texts, model, size, overlap):
        recorded_overlaps.append(overlap)
        return original_count_in_chunks(texts, model, size, overlap)

    monkeypatch.setattr(token_counts, "_count_in_chunks", record_overlap_and_count)
    return recorded_overlaps


def test_full_corpus_counts_match_sentencepiece(spark, data_dir, corpus, library):
    assert_same_rows(
        queries.token_counts(spark, data_dir), reference_token_counts(library, corpus)
    )


def test_prose_chunks_merge_in_single_pass(spark, piece_model, library, overlaps):
    prefix_rows = [
        (length, generate_text(1, 200)[:length]) for length in range(150, 420)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *prefix_rows,
        (1, generate_text(2, 30_000)),
        (2, "𓀀é😀" * 500),
    ]
    counts_df = count_tokens(
        documents(spark, rows), piece_model, chunk_chars=100, overlap_chars=64
    )
    assert_same_rows(counts_df, reference_token_counts(library, rows))
    assert overlaps == [64]


def test_retries_with_larger_overlap_when_token_boundaries_are_unstable(
    spark, piece_model, library, overlaps
):
    rng = random.Random(0)
    fragments = [
        "a" * 90,
        " " * 70,
        "ab" * 30,
        "=" * 45,
        "▁",
        "\n",
        "𓀀",
        "the",
        " ",
        "1234",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for doc_id in range(150)
    ]
    rows += [(150, "a" * 5001), (150, "a" * 5001)]
    counts_df = count_tokens(
        documents(spark, rows), piece_model, chunk_chars=37, overlap_chars=5
    )
    assert_same_rows(counts_df, reference_token_counts(library, rows))
    assert overlaps == [5, 40, 320, 2560]


def test_handles_long_documents_with_default_chunk_settings(
    spark, piece_model, library
):
    rows = [(1, generate_text(3, 150_000) + "😀a" * 40_000), (2, "x" * 100_000)]
    assert_same_rows(
        count_tokens(documents(spark, rows), piece_model),
        reference_token_counts(library, rows),
    )
