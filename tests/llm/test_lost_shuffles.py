"""Test that operators that assign row IDs or clean up their own shuffles stay correct when shuffles are recomputed."""

import numpy as np
import pytest

from offerlake.llm.decontamination import find_contamination
from offerlake.llm.embedding_duplicates import find_near_duplicate_vectors
from offerlake.llm.positional_index import PositionalIndex
from offerlake.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.support import create_dataframe, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("losing_shuffles")


def test_finds_near_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(20, 32)), (2, 1)) + rng.normal(0, 0.01, (40, 32))
    result_df = find_near_duplicate_vectors(
        create_dataframe(
            spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
        )
    )
    assert collect_sorted_tuples(result_df) == [
        (n, 1, n % 20, n < 20) for n in range(40)
    ]


def test_attributes_contamination_to_correct_benchmark_items(spark):
    index = PositionalIndex.build(
        documents(spark, [(n, generate_text(n, 30)) for n in range(20)])
    )
    benchmark_df = create_dataframe(
        spark,
        "item_id long, text string",
        [(n, generate_text(n, 12)) for n in range(10)],
    )
    actual = collect_sorted_tuples(
        find_contamination(index, benchmark_df), "doc_id", "n_hit", "item_ids"
    )
    assert actual == [(n, 12, [n]) if n < 10 else (n, 0, []) for n in range(20)]


def test_keeps_first_occurrence_of_repeated_passages(spark):
    result_df = remove_repeated_passages(
        documents(spark, [(n, generate_text(n % 10, 40)) for n in range(20)])
    )
    assert collect_sorted_tuples(result_df, "doc_id", "kept") == [
        (n, generate_text(n, 40).encode() if n < 10 else b"") for n in range(20)
    ]
