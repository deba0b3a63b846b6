"""Test queries against empty tables, rows with every nullable column set to null, and data with many ties."""

import json
import random
from datetime import datetime, timedelta

import pytest

from offerlake.queries.catalog import QUERIES
from offerlake.queries.expected import load_expected_sql
from offerlake.schema import OFFER_COLUMNS, REQUIRED_COLUMNS
from tests.support import (
    assert_same_rows,
    make_feed_rows,
    parametrize_queries,
    run_duckdb,
    submit_selected_queries,
    make_stored_rows,
    write_input_tables,
)

EXPECTED_SQL = load_expected_sql()


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory) -> dict:
    return submit_selected_queries(
        request, spark, write_input_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture(scope="module")
def hollow_tables(spark, tmp_path_factory) -> str:
    null_offer = dict.fromkeys(OFFER_COLUMNS) | dict.fromkeys(REQUIRED_COLUMNS, "")
    blank_offer = dict.fromkeys(OFFER_COLUMNS, "")
    fetch = (1, "https://example.org", datetime(2023, 1, 1), 200, "")
    return write_input_tables(
        tmp_path_factory.mktemp("hollow"),
        stored_offers=make_stored_rows(
            null_offer, null_offer, blank_offer, blank_offer, {"offer_id": -5}
        ),
        offer_feed=make_feed_rows(
            null_offer,
            null_offer,
            blank_offer,
            blank_offer,
            dict.fromkeys(OFFER_COLUMNS),
            {"arrival_id": -5},
        ),
        dump_files=[
            ("a.json", None),
            ("", ""),
            (".json", '[{"title": "", "company_name": ""}]'),
            ("b.json", "[{}]"),
        ],
        saved_pages=[("", ""), (".html", None)],
        page_fetches=[fetch, fetch, (2, "", datetime(2023, 1, 1), None, None)],
        link_list=[(1, ""), (5, "https://example.org"), (7, "https://example.org/new")],
        link_notes=[(1, "")],
        site_selectors=[("example.org", 1, "title", "div", "head")],
        report_filters=[{"filter_id": 1}],
    )


@pytest.fixture(scope="module")
def hollow_results(request, spark, hollow_tables) -> dict:
    return submit_selected_queries(request, spark, hollow_tables)


@parametrize_queries(*QUERIES)
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().collect() == (
        [(None, None, 0, None)] if name == "skill_gap_report" else []
    )


def generate_edge_case_offer(rng: random.Random) -> dict:
    """Generate a random offer from a small set of edge-case values, so ties and missing values are common."""
    salary_bounds = [None, -101, 0, 7, 100, 101, "100", 99.5, "250.25", 1e9, "n/a"]
    salary_ranges = {
        contract: {
            "from": rng.choice(salary_bounds),
            "to": rng.choice(salary_bounds),
            "currency": rng.choice(["pln", "PLN", "", None]),
        }
        for contract in rng.sample(
            ["b2b", "permanent", "B2B"], rng.choice([0, 1, 2, 3, 3])
        )
    }
    technologies = rng.sample(
        ["SQL", "sql", "S.Q L", "", "-", "Go", "\uff21", "\U0001f680"], rng.randrange(7)
    )
    months = [
        "2021-10",
        "2021-12",
        "2022-01",
        "2022-09",
        "2022-12",
        "2023-01",
        "2023-07",
    ]
    choices = {
        "title": ["a", "A", "a ", ""],
        "company": ["x", "y", ""],
        "location": [None, "", "velmarów", "\uff21", "\U0001f680"],
        "category": ["java", ""],
        "position": [None, "", "developer"],
        "date_add": [
            None,
            "2023-02-30",
            *[
                f"{month}-01{time}"
                for month in months
                for time in ("", "T00:30:00+01:00")
            ],
        ],
        "salary": [json.dumps(salary_ranges)] * 8 + [None, "[]", '{"b2b": 5}'],
        "experience": ["mid", "senior"],
        "operating_mode": ["remote", "remote", "", "hybrid"],
        "tech_stack": [
            json.dumps(
                {
                    name: rng.choice([None, 0, 1, 5, 6, -1.5, "2", True])
                    for name in technologies
                }
            ),
            "{",
        ],
        "link": [None, "", f"link {rng.randrange(400)}"],
    }
    return {name: rng.choice(values) for name, values in choices.items()}


@pytest.fixture(scope="module")
def jumbled_tables(spark, tmp_path_factory) -> str:
    rng = random.Random(8)

    def generate_feed_row() -> dict:
        seen_at = datetime(2022, 1, 1) + timedelta(
            hours=rng.randrange(25) * 720 + rng.choice([0, 0, 1, 24])
        )
        return generate_edge_case_offer(rng) | {
            "seen_at": seen_at,
            "batch_id": rng.randrange(5),
            "source": rng.choice([*"sss", None]),
        }

    return write_input_tables(
        tmp_path_factory.mktemp("jumbled"),
        stored_offers=make_stored_rows(
            *[generate_edge_case_offer(rng) for _ in range(400)]
        ),
        offer_feed=rng.sample(
            make_feed_rows(*[generate_feed_row() for _ in range(1200)]), 1200
        ),
        report_filters=[
            {"filter_id": 1, "date_to": "2022-08-31", "locations": ["", None]}
        ],
    )


@pytest.fixture(scope="module")
def jumbled_results(request, spark, jumbled_tables) -> dict:
    return submit_selected_queries(request, spark, jumbled_tables)


@parametrize_queries(
    *[
        name
        for name, statement in EXPECTED_SQL.items()
        if "stored_offers" in statement or "offer_feed" in statement
    ]
)
def test_query_matches_reference_sql_on_edge_case_offers(
    jumbled_results, jumbled_tables, name
):
    assert_same_rows(
        jumbled_results[name].result(), run_duckdb(jumbled_tables, EXPECTED_SQL[name])
    )
