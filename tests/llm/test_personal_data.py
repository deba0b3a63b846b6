"""Tests for PII detection and masking. All addresses, numbers and credentials are synthetic."""

import random
import re
import time
from hashlib import sha256

import pytest

from offerlake.llm import queries
from offerlake.llm.identifiers import extract_mentions
from offerlake.llm.personal_data import find_personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    collect_dicts,
    collect_sorted_tuples,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def find_base_spans(text):
    matches = [
        (kind, m)
        for kind, pattern in PII_PATTERNS.items()
        for m in re.finditer(pattern, text or "")
        if is_valid(kind, m[0])
    ]
    return [
        f"{kind}:{m.start()}:{m.end()}"
        for kind, m in sorted(matches, key=lambda pair: pair[1].start())
    ]


def brute_force_pii(rows):
    for doc_id, text in rows:
        spans = ",".join(find_base_spans(text))
        counts = {f"n_{kind}": spans.count(kind) for kind in PII_PATTERNS}
        yield dict(
            doc_id=doc_id, **counts, base_sha256=sha256(spans.encode()).hexdigest()
        )


def test_full_corpus_scan_includes_base_spans_and_ignores_plain_prose(
    spark, data_dir, corpus
):
    pii_df = queries.personal_data(spark, data_dir)
    assert_same_rows(pii_df.drop("spans"), brute_force_pii(corpus))
    for (_, text), (_, spans) in zip(
        sorted(corpus), collect_sorted_tuples(pii_df, "doc_id", "spans")
    ):
        assert set(find_base_spans(text)) <= set(spans.split(","))
        assert not spans or re.search(r"@|[0-9]{2}", text)


def test_handles_edge_cases_and_random_digits_and_punctuation(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"12.+- (@aé😀",
        "255",
        "256",
        "0001",
        "1.2.3",
        "x@y.z",
        "4111 1111 1111 1111",
        "+48 601 234 567",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 25)))) for n in range(900)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, "a@b.c"),
        (1000, f"{generate_text(1, 100_000)} 😀 a@b.c"),
    ]
    pii_df = queries.personal_data(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(pii_df.drop("spans"), brute_force_pii(rows))


@pytest.mark.parametrize(
    "run",
    ["a", "1", "1.", "1 ", "a.", "a@", "+1 ", "(", "token=", "0", "1a-", "a-", "-"],
)
def test_long_runs_take_linear_time(run):
    start_time = time.process_time()
    list(extract_mentions(f"@ {run * 40_000}.1.1.1x @"))
    assert time.process_time() - start_time < 10


@pytest.mark.usefixtures("as_if_large")
def test_bootstrapping_discovers_new_identifiers_and_patterns_from_seeds(spark):
    texts = [f"{generate_text(n, 3)} call me at +48 601 234 {n:03}" for n in range(60)]
    texts += [
        f"{generate_text(n, 3)} call me at 22 555 01 {n:02}\nOur front desk: 22 555 01 {n:02}"
        for n in range(15)
    ]
    texts += [
        "Our front desk: 71 555 99 99",
        "Order number 123456789 was sent",
        "call me at 20200101",
    ]
    texts += [
        f"{generate_text(n, 3)} 20200101 {generate_text(n + 1, 3)}" for n in range(30)
    ]
    # A single distinct seed must not induce a pattern, no matter how often it is duplicated.
    texts += ["invoice total is 10.0.0.1"] * 50 + ["invoice total is 1234567"]
    docs_df = documents(spark, enumerate(texts))

    def collect_discovered_identifiers(pii):
        rows = collect_dicts(pii.spans(docs_df))
        spans = [
            (texts[row["doc_id"]], span)
            for row in rows
            for span in row["spans"]
            if not span["is_base"]
        ]
        return {
            (span["kind"], text[span["start"] : span["end"]]) for text, span in spans
        }

    local_numbers = {("phone", f"22 555 01 {n:02}") for n in range(15)}
    assert (
        collect_discovered_identifiers(find_personal_data(docs_df, max_passes=1))
        == local_numbers
    )
    pii = find_personal_data(docs_df)
    assert collect_discovered_identifiers(pii) == local_numbers | {
        ("phone", "71 555 99 99")
    }
    assert {"call me at <number>", "front desk : <number>"} <= set(
        collect_sorted_column(pii.patterns, "pattern")
    )


def test_short_identifiers_are_masked_by_confidence_not_length(spark):
    # Synthetic numbers. "5" mostly occurs in unrelated contexts, so one high-confidence pattern is not enough to flag it.
    texts = [
        "call me at 55501",
        "call me at 112",
        "call me at 5",
        "Order number 55502 was sent",
    ]
    texts += [f"{generate_text(n, 3)} call me at +48 601 234 {n:03}" for n in range(60)]
    texts += [f"{generate_text(n, 3)} 5 {generate_text(n + 1, 3)}" for n in range(30)]
    docs_df = documents(spark, enumerate(texts))
    masked_texts = [
        text
        for _, text in collect_sorted_tuples(
            find_personal_data(docs_df).mask(docs_df), "doc_id", "text"
        )
    ]
    assert masked_texts[:4] == ["call me at [PHONE]", "call me at [PHONE]", *texts[2:4]]
    assert masked_texts[-30:] == texts[-30:]


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    rows = [
        (1, "😀 a@b.co, 10.0.0.1@x.org or +1 555 010 9999."),
        (2, 'password = "made4test" ok'),
    ]
    rows += [(3, None), (4, "v1.2")]
    docs_df = documents(spark, rows + rows[:1])
    masked_df = find_personal_data(docs_df).mask(docs_df)
    assert masked_df.columns == docs_df.columns
    first_row = (1, "😀 [EMAIL], [EMAIL] or [PHONE].")
    assert collect_sorted_tuples(masked_df, "doc_id", "text") == [
        first_row,
        first_row,
        (2, 'password = "[SECRET]" ok'),
        *rows[2:],
    ]
