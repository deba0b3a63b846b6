import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit, struct

from offerlake.functions.arrays import count_up_to
from offerlake.functions.pay import midpoint, parse_salary
from offerlake.functions.skills import parse_tech_stack, spelling_family
from offerlake.functions.text import digest, plain_words, slug, trim
from offerlake.functions.times import (
    format_month_index,
    to_month_index,
    parse_day,
    parse_time,
    year_month,
)
from offerlake.functions.urls import first_url, is_valid_url, match_site
from tests.support import create_dataframe


@pytest.fixture
def evaluate(spark):
    """Provide a helper that applies a column function to strings and returns a dict of results keyed by input."""

    def apply_column_func(column_func, inputs) -> dict:
        return dict(
            create_dataframe(spark, "text string", [(text,) for text in inputs])
            .select("text", column_func(col("text")))
            .collect()
        )

    return apply_column_func


def test_parse_time_accepts_supported_formats(evaluate):
    expected = {
        "2023-01-05": datetime(2023, 1, 5),
        "2023-01-05 06:07:08": datetime(2023, 1, 5, 6, 7, 8),
        "2023-01-05T06:07:08.9Z": datetime(2023, 1, 5, 6, 7, 8, 900000),
        "2023-01-01 00:30:00.123456+02:00": datetime(2022, 12, 31, 22, 30, 0, 123456),
        "2023-01-31T23:45:00-00:30": datetime(2023, 2, 1, 0, 15),
        "2023-01-02 00:00:00+23:00": datetime(2023, 1, 1, 1),
        # This timestamp falls in a DST gap in the test session's time zone.
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert evaluate(parse_time, expected) == expected


def test_parse_time_returns_null_for_invalid_input(evaluate):
    invalid_inputs = [
        None,
        "",
        "recently",
        "05.01.2023",
        "2023-1-5",
        "2023-02-30",
        "2023-01-05 24:00:00",
        "2023-01-05 06:07",
    ]
    invalid_inputs += [
        " 2023-01-05",
        "2023-01-05\n",
        "2023-01-05Z",
        "2023-01-05 06:07:08.1234567",
        "2023-01-05 23:59:60",
    ]
    assert set(evaluate(parse_time, invalid_inputs).values()) == {None}


def test_parse_day_accepts_only_valid_iso_dates(evaluate):
    parsed_dates = evaluate(
        parse_day, ["2024-02-29", "2023-02-29", "2023-02-01 00:00:00", "2023-2-1"]
    )
    assert [text for text, parsed_date in parsed_dates.items() if parsed_date] == [
        "2024-02-29"
    ]


def test_month_index_is_consecutive_and_round_trips(evaluate):
    inputs = ["2022-12-31 23:59:59", "2023-01-01"]
    december, january = evaluate(
        lambda text: to_month_index(parse_time(text)), inputs
    ).values()
    assert january == december + 1
    for format_month in (
        year_month,
        lambda timestamp: format_month_index(to_month_index(timestamp)),
    ):
        assert list(
            evaluate(lambda text: format_month(parse_time(text)), inputs).values()
        ) == ["2022-12", "2023-01"]


def test_trim_strips_unicode_whitespace(evaluate):
    expected = {
        "\xa0\t a\xa0 b\u2003\r\n": "a\xa0 b",
        " \u3000": "",
        "\u200bx": "\u200bx",
        None: None,
    }
    assert evaluate(trim, expected) == expected


def test_slug_normalizes_titles(evaluate):
    expected = {
        " C++ Dev - Łódź (2)": "_c_dev_-_łódź_2",
        "a\xa0b\n": "ab",
        "???": "",
        "": "no_title",
        None: "no_title",
    }
    assert evaluate(slug, expected) == expected


def test_plain_words_ignores_case_accents_and_unicode_form(evaluate):
    assert (
        list(evaluate(plain_words, ["ŁÓDŹ, S.A.", "Ło\u0301dz\u0301 s a"]).values())
        == [["lodz", "s", "a"]] * 2
    )


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    assert create_dataframe(spark, "x string, y string", rows).select(
        digest("x", "y")
    ).distinct().count() == len(rows)


def test_spelling_family_normalizes_skill_names(evaluate):
    expected = {
        "Node.js": "nodejs",
        " NODE_JS\xa0": "nodejs",
        "C#": "c#",
        "C++": "c++",
        "-.": "",
    }
    assert evaluate(spelling_family, expected) == expected


def test_extracts_first_url(evaluate):
    expected = {
        "see https://jobs.example.com/a and https://jobs.example.com/b": "https://jobs.example.com/a",
        "(http://jobs.example.com/a),": "http://jobs.example.com/a),",
        "https:// xhttps://a\xa0b": "https://a",
        "HTTPS://jobs.example.com ftp://jobs.example.com": None,
    }
    assert evaluate(first_url, expected) == expected


def test_url_validation_and_site_matching(evaluate):
    expected = {
        "https://jobs.example.com": (True, "jobs.example.com"),
        "http://work.example.net/a b": (True, "work.example.net"),
        "https://work.example.net/?r=jobs.example.com": (True, "jobs.example.com"),
        "https://JOBS.example.com/": (True, None),
        "https://jobs.example.com:8443/a": (False, None),
        "https://jobs.example.com?a": (False, None),
        "https://jobs.example.com/a\n": (False, None),
    }
    sites = ["jobs.example.com", "work.example.net"]
    assert (
        evaluate(
            lambda url: struct(is_valid_url(url), match_site(url, sites)), expected
        )
        == expected
    )
    assert set(evaluate(lambda url: match_site(url, []), expected).values()) == {None}


def test_computes_salary_midpoint(spark):
    expected = {
        (10000, 15001): 12500,
        (10000.5, 15000.5): 12501,
        (-3, 0): -1,
        (-2.5, -0.5): -2,
        (9, 2): 5,
        (1e300, 1e300): 1e300,
    }
    ranges_df = create_dataframe(spark, "pay_from double, pay_to double", expected)
    assert [
        row[0] for row in ranges_df.select(midpoint(struct("*"))).collect()
    ] == list(expected.values())


def test_binary_search_matches_linear_count(spark):
    boundaries = [2, 3, 5, 7, 11, 13, 17]
    actual = (
        spark.range(20)
        .select(count_up_to(lit(boundaries), col("id"), len(boundaries)))
        .collect()
    )
    assert [row[0] for row in actual] == [
        sum(boundary <= value for boundary in boundaries) for value in range(20)
    ]


def test_json_parsers_return_null_unless_input_is_single_valid_object(evaluate):
    invalid_inputs = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        "{},{}",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": 1.50},null]} x',
        "{1.50: 1.50}",
        '{"a": 01.50}',
    ]
    for parse in (parse_salary, parse_tech_stack):
        assert evaluate(parse, [*invalid_inputs, " {} "]) == dict.fromkeys(
            invalid_inputs
        ) | {" {} ": []}
