"""Tests for near-duplicate offer detection and company alias resolution."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest

from offerlake.operators import companies, set_tiles
from offerlake.operators.near_duplicates import find_near_duplicates
from tests.support import (
    collect_sorted_column,
    parametrize_queries,
    create_dataframe,
    read_rows,
    skills_override,
    make_stored_rows,
    collect_sorted_tuples,
)


def test_large_duplicate_groups_avoid_pairwise_comparison(spark):
    # Pairwise comparison would produce more than 100 million pairs per group.
    group_size = 15_000
    many_skills = [f"T{number}" for number in range(25)]
    exact_duplicates = [
        {"company": f"Agency {n}", **skills_override("A", "B", "C")}
        for n in range(group_size)
    ]
    near_duplicates = [
        {
            "company": f"Agency {n}",
            "title": f"a{n} b{n}",
            **skills_override(*many_skills),
        }
        for n in range(group_size)
    ]
    same_company_duplicates = [
        {"title": f"c{n} d{n}", **skills_override(*"DEFGHIJKLMNOPQRSTUVW")}
        for n in range(group_size)
    ]
    below_threshold = {
        "company": "Other",
        "title": "e f g h",
        **skills_override(*"DEFGHIJKLMNOPQRSTUVW"),
    }
    rows = make_stored_rows(
        *exact_duplicates, *near_duplicates, *same_company_duplicates, below_threshold
    )
    matches_df = find_near_duplicates(create_dataframe(spark, "stored_offers", rows))
    assert collect_sorted_tuples(matches_df.groupBy("similarity").count()) == [
        (25 / 29, group_size),
        (1, group_size),
    ]


def test_finds_pair_in_large_group_just_below_similarity_threshold(spark, monkeypatch):
    probe_counts = []
    original_closest_members = set_tiles.closest_members
    monkeypatch.setattr(
        set_tiles,
        "closest_members",
        lambda *args: probe_counts.append(args[0].count())
        or original_closest_members(*args),
    )
    # Synthetic offers. Similarity is 20/28 within the group, 20/26 between group and pair, and 20/24 within the pair.
    titles = ["p q", "r s", *[f"a{n} b{n} c{n} d{n}" for n in range(15_000)]]
    shared_skills = skills_override(*[f"T{number}" for number in range(20)])
    rows = make_stored_rows(
        *[
            {"company": f"Firm {n}", "title": title, **shared_skills}
            for n, title in enumerate(titles)
        ]
    )
    first_id, second_id = (row["offer_id"] for row in rows[:2])
    matches_df = find_near_duplicates(create_dataframe(spark, "stored_offers", rows))
    assert collect_sorted_tuples(matches_df) == [
        (first_id, second_id, 20 / 24),
        (second_id, first_id, 20 / 24),
    ]
    assert sum(probe_counts) < 10


# Synthetic company name -> (row count, expected employer).
COMPANY_NAME_CASES = {
    "Brightmoor Systems": (40, "Brightmoor Systems"),
    "BRIGHTMOOR SYSTEMS ": (2, "Brightmoor Systems"),
    "Bright-Moor Systems Sp. z o.o. Europe": (1, "Brightmoor Systems"),
    "Brightmoor Systems GmbH Oddział w Łodzi": (1, "Brightmoor Systems"),
    "Brightmor Systems": (1, "Brightmoor Systems"),
    "Brigthmoor Systems S.A.": (1, "Brightmoor Systems"),
    "Brightmoor Sistems": (1, "Brightmoor Systems"),
    "Brightmoor Labs": (1, "Brightmoor Labs"),
    "Brightmoon Systems": (30, "Brightmoon Systems"),
    "Żuraw & Co": (3, "Żuraw & Co"),
    "Zuraw, Ltd.": (1, "Żuraw & Co"),
    "Acme": (50, "Acme"),
    "Acne": (1, "Acne"),
    "Studio 2000": (50, "Studio 2000"),
    "Studio 3000": (1, "Studio 3000"),
    "Europe": (1, "Europe"),
    "???": (1, "???"),
    "": (1, ""),
}


def test_legal_forms_branches_and_typos_resolve_to_one_employer(spark):
    offers_df = create_dataframe(
        spark,
        "company string",
        [
            (name,)
            for name, (row_count, _) in COMPANY_NAME_CASES.items()
            for _ in range(row_count)
        ]
        + [(None,)],
    )
    aliases_df = companies.company_aliases(offers_df)
    assert dict(collect_sorted_tuples(aliases_df, "company", "employer")) == {
        name: employer for name, (_, employer) in COMPANY_NAME_CASES.items()
    }
    assert set(
        collect_sorted_column(
            aliases_df.filter("employer = 'Brightmoor Systems'"), "employer_rows"
        )
    ) == {47}
    assert aliases_df.filter("matched_by = 'typo'").count() == 3
    canonical_names = collect_sorted_column(
        companies.with_employer_names(offers_df, aliases_df), "company"
    )
    assert (len(canonical_names), canonical_names.count("Brightmoor Systems")) == (
        offers_df.count(),
        47,
    )


def test_deduplicates_offers_across_aliases_unless_location_is_null(spark):
    overrides = [
        {},
        {},
        {"company": "ACME Ltd."},
        {"location": None},
        {"location": None},
        {"company": ""},
    ]
    counts_df = companies.offers_by_employer(
        create_dataframe(spark, "stored_offers", make_stored_rows(*overrides))
    )
    assert collect_sorted_tuples(counts_df) == [("", 1, 1, 1), ("Acme", 2, 4, 3)]


def extract_employer(company: str) -> str:
    """Return the lowercased first word of a company name, which identifies the employer in the input tables."""
    return re.search(r"\w+", company.lower())[0]


@parametrize_queries("company_aliases")
def test_company_aliases_maps_every_input_name_to_its_employer(result, data_dir):
    names = {
        row["company"]
        for table in ("stored_offers", "offer_feed")
        for row in read_rows(data_dir, table)
    } - {None}
    employers = dict(collect_sorted_tuples(result, "company", "employer"))
    employer_keys = {name: extract_employer(name) for name in names}
    assert set(employers) == names
    assert all(
        employer_keys[name] == employer_keys[employer]
        for name, employer in employers.items()
    )
    assert len(set(employers.values())) == len(set(employer_keys.values()))


@parametrize_queries("offers_by_employer")
def test_offers_by_employer_counts_each_offer_once_across_aliases(result, data_dir):
    keys_by_employer = defaultdict(set)
    for row in read_rows(data_dir, "stored_offers"):
        location_key = row["offer_id"] if row["location"] is None else row["location"]
        keys_by_employer[extract_employer(row["company"])].add(
            (row["company"], row["title"], location_key, row["category"])
        )
    expected = {
        name: (
            len({key[0] for key in keys}),
            len(keys),
            len({key[1:] for key in keys}),
        )
        for name, keys in keys_by_employer.items()
    }
    assert {
        extract_employer(row.employer): row[1:] for row in result.collect()
    } == expected
