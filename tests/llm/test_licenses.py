import random
import re

import pytest

from offerlake.llm import queries
from offerlake.llm.licenses import Template, scan_licenses
from offerlake.llm.template_automata import TemplateAutomaton, iter_words
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import assert_same_rows, collect_sorted_tuples

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of {} (the "Materials"), to deal
in the Materials without restriction, including the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or {} copies of the Materials, and to permit persons to whom the Materials are furnished to do so,
subject to the following conditions:"""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. """
BSD_2 = BSD + 'THIS SOFTWARE IS PROVIDED BY {} "AS IS"'
BSD_3 = f"""{BSD} 3. Neither the name of {{}} nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def brute_force_licenses(rows):
    for doc_id, text in rows:
        words = tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )
        matches = {
            i: label
            for p, label in PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(p)] == p
        }
        yield dict(
            doc_id=doc_id,
            n_words=len(words),
            n_base=len(matches),
            first_word=min(matches, default=None),
            last_word=max(matches, default=None),
            base_labels=",".join(sorted(set(matches.values()))),
        )


def test_full_corpus_matches_brute_force(spark, data_dir, corpus):
    scanned_df = queries.license_scan(spark, data_dir)
    assert_same_rows(scanned_df.drop("labels", "score"), brute_force_licenses(corpus))
    for (_, text), (_, base_labels, labels, score) in zip(
        sorted(corpus),
        collect_sorted_tuples(scanned_df, "doc_id", *scanned_df.columns[-3:]),
    ):
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert ("mit" in labels.split(",")) == bool(
            re.search(r"(?i)released\W+under\W+the\W+mit\W+license\b", text)
        )
        assert (score > 0) == bool(labels)


def test_handles_edge_cases_and_long_documents(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "CC_BY cc cc by; All\nrights—reserved"),
        (2, generate_text(1, 100_000) + " cc by" * 20_000),
    ]
    scanned_df = queries.license_scan(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(scanned_df.drop("labels", "score"), brute_force_licenses(rows))


def test_templates_allow_variable_regions_but_require_fixed_text(spark):
    cases = {
        MIT.format("these made-up fonts", "sell"): (["mit"], 1),
        MIT.format("these made-up fonts", "rent"): ([], 0),
        MIT.format("word " * 30, "sell"): (["mit"], 1),
        MIT.format("word " * 30, "rent"): ([], 0),
        " * LICENSED under the\n * Apache License, Version 2.0": (["apache-2.0"], 1),
        "Licensed under the Apache License, Version 1.1": ([], 0),
        "available under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
            ["cc-by-nc-sa-4.0"],
            1,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc-4.0", "cc-by"], 1),
        "I have read the General Public License": (["gpl"], 0.5),
    }
    scanned_df = scan_licenses(documents(spark, enumerate(cases)))
    assert [
        row[1:]
        for row in collect_sorted_tuples(scanned_df, "doc_id", "matches.label", "score")
    ] == list(cases.values())
    custom_scan_df = scan_licenses(
        documents(spark, [(1, "for house use only")]), [Template("house", "house use")]
    )
    assert collect_sorted_tuples(custom_scan_df, "matches") == [
        ([(1, 3, "house", False)],)
    ]


def test_matches_copyright_holder_and_work_names_of_any_length(spark):
    # Synthetic names of 21 and 50,000 words.
    texts = [
        text.format("name " * n_words, "sell")
        for n_words in (21, 50_000)
        for text in (MIT, BSD_2, BSD_3)
    ]
    actual = collect_sorted_tuples(
        scan_licenses(documents(spark, enumerate(texts))), "doc_id", "matches.label"
    )
    assert [labels for _, labels in actual] == [
        ["mit"],
        ["bsd-2-clause"],
        ["bsd-3-clause"],
    ] * 2


def test_unbounded_regions_match_shortest_spans():
    automaton = TemplateAutomaton(['a <<var;match=".+">> b', 'a <<var;match=".*">> b'])
    cases = {
        b"a b": [(1, 0, 2)],
        b"a x b x b": [(0, 0, 3), (1, 0, 3)],
        b"a x a x b a x b": [(0, 2, 5), (0, 5, 8), (1, 2, 5), (1, 5, 8)],
        b"a " + b"x " * 200 + b"b": [(0, 0, 202), (1, 0, 202)],
        b"a " * 50_000: [],
    }
    assert [sorted(automaton.scan(iter_words(text))[1]) for text in cases] == list(
        cases.values()
    )


def test_automaton_matches_equivalent_regex():
    rng = random.Random(0)

    def generate_region(depth):
        word = rng.choice("abc")
        options = [(f" {word} ", f"{word} ")] * 3
        options += [
            ('<<var;match=".{1,2}">>', r"(\w ){1,2}"),
            ('<<var;name="x";match="a b|c">>', "(a b |c )"),
        ]
        if depth:
            markup, pattern = map(
                "".join, zip(*[generate_region(depth - 1) for _ in range(2)])
            )
            options += [
                (f"<<beginOptional>>{markup}<<endOptional>>", f"({pattern})?")
            ] * 2
        return rng.choice(options)

    for _ in range(100):
        markups, patterns = zip(
            *[
                map("".join, zip(("a ", "a "), *[generate_region(2) for _ in range(4)]))
                for _ in range(3)
            ]
        )
        automaton = TemplateAutomaton(markups)
        for text in (
            "".join(rng.choices(["a ", "b ", "c "], k=rng.randint(0, 12)))
            for _ in range(20)
        ):
            matched_ids = {
                template_id
                for template_id, _, _ in automaton.scan(iter_words(text.encode()))[1]
            }
            assert matched_ids == {
                template_id
                for template_id, pattern in enumerate(patterns)
                if re.search(pattern, text)
            }


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        '<<var;match=".+">> a',
        'a <<var;match="b+">>',
        "a <<other>>",
    ],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])
