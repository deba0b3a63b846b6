import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm import queries
from offerlake.llm.repeated_passages import remove_repeated_passages
from offerlake.llm.suffix_arrays import (
    split_anchored_segments,
    longest_previous_factors,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_column

small_alphabet_bytes = st.lists(
    st.sampled_from(b"\x00a\xff"), min_size=8, max_size=120
).map(bytes)


def brute_force_repeated_passages(rows, window_size=100):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        removed_spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id, text] = dict(
            doc_id=doc_id,
            n_bytes=len(data),
            removed=removed_spans,
            kept=kept_bytes,
            n_removed=len(data) - len(kept_bytes),
            n_spans=len(removed_spans),
            kept_sha256=sha256(kept_bytes).hexdigest(),
        )
    return [results[row] for row in rows]


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 8))
def test_longest_previous_factors_match_brute_force(data, depth):
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    expected = [
        max((len(commonprefix([w, prev])) for prev in windows[:i]), default=0)
        for i, w in enumerate(windows)
    ]
    assert (
        longest_previous_factors(
            np.frombuffer(data, np.uint8), np.arange(len(windows)), depth
        ).tolist()
        == expected
    )


@settings(deadline=None, database=None)
@given(small_alphabet_bytes, st.integers(1, 8))
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(data, width):
    segments = zip(*split_anchored_segments(np.frombuffer(data, np.uint8), 8, width))
    windows = [
        (i, anchor) for anchor, start, end in segments for i in range(start, end - 7)
    ]
    assert [i for i, _ in windows] == list(range(len(data) - 7))
    assert len({(data[i : i + 8], anchor) for i, anchor in windows}) == len(
        {data[i : i + 8] for i, _ in windows}
    )


def test_full_corpus_matches_brute_force(spark, data_dir, corpus):
    assert_same_rows(
        queries.repeated_passages(spark, data_dir),
        brute_force_repeated_passages(corpus),
    )


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=300))
    rows = [
        *EDGE_CASE_ROWS,
        (5, letters),
        (6, f"1{letters[:99]}2{letters[100:200]}3"),
        (7, letters[250:] + letters[:50]),
        (4, f"é{letters[201:]}"),
        (8, f"ũ{letters[201:]}"),
        (9, "z" * 100),
        (10, "y" * 101),
        (11, "ab" * 50_000),
        (
            12,
            generate_text(1, 20_000) + generate_text(2, 50) + generate_text(1, 15_000),
        ),
        (None, letters),
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        brute_force_repeated_passages(rows),
    )


@pytest.mark.usefixtures("as_if_large")
def test_widening_skewed_anchors_preserves_results(spark):
    rng = random.Random(1)
    line = "one line in many texts"
    rows = [
        (n, "".join(rng.choices(["a", "b", "c", line], [9, 9, 9, 1], k=60)))
        for n in range(200)
    ]
    rows += [(n, rows[7][1]) for n in range(-50, 0)] + rows[:20]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 24, max_group=1),
        brute_force_repeated_passages(rows, 24),
    )


def test_keeps_shared_passage_exactly_once_for_duplicate_doc_ids(spark):
    shared_passage = generate_text(1, 40)
    result_df = remove_repeated_passages(
        documents(spark, [(1, f"{shared_passage}!"), (1, f"{shared_passage}?")])
    )
    assert collect_sorted_column(result_df, "removed") == [
        [],
        [(0, len(shared_passage.encode()))],
    ]
