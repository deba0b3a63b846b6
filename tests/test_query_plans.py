"""Tests for the query plan properties required to run at scale."""

import re

import pytest

from offerlake import session
from offerlake.models import suggestions
from offerlake.operators import charts, demand
from offerlake.operators.filters import OfferFilter
from offerlake.operators.merge import get_latest_versions
from offerlake.plans.upkeep import write_partitioned_by_month
from offerlake.queries.catalog import QUERIES
from offerlake.sources import tables
from offerlake.sources.tables import offer_feed, read_table, stored_offers
from tests.support import (
    collect_sorted_column,
    create_dataframe,
    skills_override,
    make_stored_rows,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("avg_salary", {"experience", "salary"}),
        ("technology_levels", {"tech_stack"}),
        ("offers_by_year_month", {"date_add"}),
        ("b2b_premium", {"category", "experience", "salary"}),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, data_dir, plan_of, name, columns
):
    plan = plan_of(QUERIES[name](spark, data_dir))
    (schema,) = re.findall("ReadSchema: (.*)", plan)
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "avg_salary",
        "b2b_premium",
        "technology_levels",
        "approx_salary_quantiles",
        "normalize_offers",
    ],
)
def test_filters_do_not_reparse_json(spark, data_dir, plan_of, name):
    assert not re.search(
        "Condition : .*from_json", plan_of(QUERIES[name](spark, data_dir))
    )


@pytest.fixture
def written(spark, monkeypatch) -> list:
    """Record the DataFrames written to scratch space."""
    written_dfs = []
    write_scratch = session.write_scratch
    monkeypatch.setattr(
        session, "write_scratch", lambda df: written_dfs.append(df) or write_scratch(df)
    )
    return written_dfs


def test_market_charts_share_single_scan(spark, data_dir, plan_of):
    plan = plan_of(
        charts.build_market_charts(
            OfferFilter("2022-01-01").apply(stored_offers(spark, data_dir))
        )
    )
    assert count_plan_operators(plan, "Scan parquet") == 1 and not re.search(
        "Condition : .*from_json", plan
    )


def test_offers_are_aggregated_before_joining_saved_filters(
    spark, data_dir, plan_of, written
):
    filters_df = read_table(spark, data_dir, "report_filters")
    charts_df = charts.build_charts_per_saved_filter(
        stored_offers(spark, data_dir), filters_df
    )
    (offers_plan,) = [
        plan for plan in map(plan_of, [*written, charts_df]) if "stored_offers" in plan
    ]
    assert (
        count_plan_operators(offers_plan, "Scan parquet") == 1
        and "partial_count" in offers_plan
        and "Join" not in offers_plan
    )


def test_offers_indistinguishable_by_saved_filters_are_aggregated_together(
    spark, written
):
    rows = make_stored_rows(
        *[
            {"date_add": f"2023-01-{day:02d}", "location": f"Town {day}"}
            for day in range(1, 31)
        ]
    )
    saved_filters = [
        {"filter_id": 1, "date_from": "2023-01-11"},
        {"filter_id": 2, "locations": ["Town 1"]},
    ]
    charts.build_charts_per_saved_filter(
        create_dataframe(spark, "stored_offers", rows),
        create_dataframe(spark, "report_filters", saved_filters),
    )
    assert collect_sorted_column(written[0].filter("label = 'SQL'"), "offers") == [
        1,
        9,
        20,
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name", ["archive_pages", "extract_linked_offers", "ingest_linked_offers"]
)
def test_page_queries_do_not_shuffle_or_materialize_html(
    spark, data_root, plan_of, written, monkeypatch, name
):
    monkeypatch.setattr(tables, "_use_all_cores", lambda df: df)
    QUERIES[name](spark, str(data_root / "sf0.001"))
    assert written and not any("html" in df.columns for df in written)
    assert not any(
        re.search(r"\) Exchange\nInput .*html", plan_of(df)) for df in written
    )


def test_operating_mode_trend_avoids_collect_list_and_subqueries(
    spark, data_dir, plan_of
):
    assert not re.search(
        "collect_list|Subquery",
        plan_of(QUERIES["operating_mode_trend"](spark, data_dir)),
    )


def test_long_skill_list_does_not_inline_vocabulary_in_plan(spark, plan_of):
    technologies = [f"Technology {number}" for number in range(40)]
    model = suggestions.train(
        create_dataframe(
            spark, "stored_offers", make_stored_rows(skills_override(*technologies))
        )
    )
    suggestions_df = suggestions.suggest(
        model,
        create_dataframe(
            spark, "offer_id long, visible array<string>", [(1, technologies[1:])]
        ),
    )
    assert "Technology 1" not in plan_of(suggestions_df) and collect_sorted_column(
        suggestions_df, "suggestions"
    ) == [technologies[:1]]


def test_value_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", plan_of(QUERIES["filter_offers"](spark, data_dir))
    )
    assert set(re.findall(r"In\((\w+)", pushed_filters)) == {
        "category",
        "location",
        "position",
        "experience",
        "operating_mode",
    }


def test_date_filters_prune_month_partitions(spark, warehouse, plan_of):
    offers_df = write_partitioned_by_month(
        warehouse, create_dataframe(spark, "stored_offers", make_stored_rows({}))
    )
    plan = plan_of(
        demand.offers_by(
            OfferFilter("2023-01-15", "2023-03-01").apply(offers_df), "location"
        )
    )
    assert re.search(
        r"PartitionFilters: .*year_month#\d+ >= 2023-01.*year_month#\d+ <= 2023-03",
        plan,
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_add,2023-01-15.*LessThan\(date_add,2023-03-02",
        plan,
    )


def test_merge_uses_partial_aggregation_and_single_shuffle(spark, data_dir, plan_of):
    plan = plan_of(get_latest_versions(offer_feed(spark, data_dir)))
    assert "partial_min_by" in plan and count_plan_operators(plan, "Exchange") == 1


def test_pages_are_parsed_once(spark, data_dir, plan_of):
    assert (
        count_plan_operators(
            plan_of(QUERIES["extract_offers"](spark, data_dir).filter("status = 'ok'")),
            "MapInArrow",
        )
        == 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, plan_of):
    assert (
        count_plan_operators(
            plan_of(QUERIES["top_locations"](spark, data_dir)), "TakeOrderedAndProject"
        )
        >= 1
    )
    plan = plan_of(
        charts.build_market_charts(
            create_dataframe(spark, "stored_offers", make_stored_rows({}))
        )
    )
    assert re.search(r"Arguments: .*dense_rank.*, Partial", plan)
