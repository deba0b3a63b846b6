from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import AnalysisException

from offerlake.operators import demand, history, salaries, stacks, technologies
from offerlake.operators.adhoc import run_sql
from offerlake.operators.charts import (
    CHARTS,
    build_charts_per_saved_filter,
    build_market_charts,
)
from offerlake.operators.filters import OfferFilter
from offerlake.operators.offers import parse_offers
from offerlake.plans import reporting
from offerlake.queries import market
from offerlake.session import run_in_parallel, materialize
from offerlake.sources.tables import stored_offers
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    collect_dicts,
    make_feed_rows,
    parametrize_queries,
    create_dataframe,
    salary_override,
    read_rows,
    skills_override,
    make_stored_rows,
    collect_sorted_tuples,
)


@pytest.fixture
def offers(spark):
    return lambda *overrides: create_dataframe(
        spark, "stored_offers", make_stored_rows(*overrides)
    )


@pytest.fixture
def feed(spark):
    return lambda *overrides: create_dataframe(
        spark, "offer_feed", make_feed_rows(*overrides)
    )


class TestFilters:
    def test_date_bounds_cover_whole_utc_days(self, offers):
        timestamps = [
            "2023-01-01 23:59:59.999",
            "2023-01-02 01:00:00+02:00",
            "2023-01-02",
            "2022-12-31 23:59:59",
            None,
        ]
        offers_df = offers(*[{"date_add": timestamp} for timestamp in timestamps])
        assert collect_sorted_column(
            OfferFilter(date(2023, 1, 1), "2023-01-01").apply(offers_df), "offer_id"
        ) == [1, 2]
        assert collect_sorted_column(
            OfferFilter(date_to="9999-12-31").apply(offers_df), "offer_id"
        ) == [1, 2, 3, 4]
        assert OfferFilter("", None, [], "").apply(offers_df).count() == 5

    def test_values_are_compared_exactly(self, offers):
        offers_df = offers(
            {"position": "lead"}, {"location": "Łódź"}, {"location": None}
        )
        assert collect_sorted_column(
            OfferFilter(locations=["łódź", None]).apply(offers_df), "offer_id"
        ) == [1]
        assert collect_sorted_column(
            OfferFilter(positions=["lead"]).apply(offers_df), "offer_id"
        ) == [1]

    @pytest.mark.parametrize(
        "bound", ["01.02.2023", "2023-02-30", "20230201", "2023-02-01 10:00:00"]
    )
    def test_rejects_invalid_date_bound(self, bound):
        with pytest.raises(ValueError):
            OfferFilter(date_from=bound)

    def test_rejects_string_in_place_of_list(self):
        with pytest.raises(TypeError):
            OfferFilter(categories="java")

    def test_filter_applies_after_deduplication(self, feed):
        versions_df = feed({}, {"date_add": "2023-02-01", "operating_mode": "office"})
        assert reporting.compute_latest_offer_salaries(
            versions_df, OfferFilter(operating_modes=["remote"])
        ).isEmpty()


class TestSalaries:
    def test_averages_are_rounded_half_away_from_zero(self, offers):
        offers_df = offers(
            salary_override(b2b=(100, 101, "pln")),
            salary_override(b2b=("101", "101", "PLN")),
        )
        assert collect_sorted_tuples(salaries.compute_average_salary(offers_df)) == [
            ("mid", "PLN", 101, None)
        ]

    def test_supports_multiple_currencies_per_offer(self, offers):
        offers_df = offers(
            salary_override(b2b=(10, 20, "eur"), permanent=(30, 40, "zł"))
        )
        assert collect_sorted_tuples(
            salaries.compute_average_salary_long(offers_df),
            "currency",
            "contract",
            "salary",
        ) == [
            ("EUR", "B2B", 15),
            ("EUR", "Permanent", None),
            ("ZŁ", "B2B", None),
            ("ZŁ", "Permanent", 35),
        ]

    def test_ignores_incomplete_salaries_and_unknown_contract_types(self, offers):
        overrides = [
            salary_override(b2b=(1, None, "pln")),
            salary_override(b2b=(1, 2, None)),
            salary_override(B2B=(1, 2, "pln")),
            salary_override(),
            {"salary": None},
        ]
        assert salaries.compute_average_salary(offers(*overrides)).isEmpty()

    def test_quantiles_interpolate_between_repeated_values(self, offers):
        offers_df = offers(
            *[salary_override(b2b=(value, value, "pln")) for value in (10, 10, 20, 50)]
        )
        assert collect_sorted_tuples(salaries.salary_percentiles(offers_df))[0][4:] == (
            4,
            10,
            10,
            15,
            27.5,
            50,
        )

    def test_outliers_are_flagged_with_first_matching_reason(self, offers):
        ranges = [(100, 100)] * 5 + [
            (5, 0),
            (900, 800),
            (24, 24),
            (25, 25),
            (400, 400),
            (401, 401),
        ]
        outliers_df = salaries.salary_outliers(
            offers(*[salary_override(b2b=(*bounds, "pln")) for bounds in ranges])
        )
        assert collect_sorted_tuples(outliers_df, "offer_id", "reason") == [
            (6, "not_positive"),
            (7, "swapped"),
            (8, "too_low"),
            (11, "too_high"),
        ]


class TestTechnologies:
    def test_offer_counts_once_per_canonical_spelling(self, offers):
        offers_df = offers(
            skills_override("Node.js", "nodejs", "R"), skills_override("nodejs")
        )
        assert collect_sorted_tuples(technologies.technology_spellings(offers_df)) == [
            ("Node.js", 1, "nodejs", 2),
            ("R", 1, "R", 1),
            ("nodejs", 2, "nodejs", 2),
        ]

    def test_empty_period_has_zero_shares(self, offers):
        rising_df = technologies.find_rising_technologies(
            offers(skills_override("Go"), skills_override()),
            ("2020-01", "2020-12"),
            ("2023-01", "2023-01"),
        )
        assert collect_sorted_tuples(rising_df) == [("up", 1, "Go", 0, 1, 0, 0.5)]

    def test_long_skill_lists_are_not_truncated(self, offers):
        offers_df = offers(
            *[skills_override(*[f"T{i}" for i in range(300)])] * 5,
            skills_override("T0", "Rare"),
        )
        assert stacks.find_frequent_pairs(offers_df).groupBy(
            "both_offers"
        ).count().collect() == [(5, 300 * 299 // 2)]

    def test_stacks_are_limited_to_four_technologies(self, offers):
        stacks_df = stacks.frequent_stacks(
            offers(*[skills_override(*"ABCDEF", f"rare {i}") for i in range(5)])
        )
        assert collect_sorted_tuples(stacks_df.groupBy("stack_size").count()) == [
            (2, 15),
            (3, 20),
            (4, 15),
        ]


class TestHistory:
    def test_snapshots_forward_fill_empty_months_and_reflect_updates(self, feed):
        senior_update = {
            "seen_at": datetime(2023, 3, 5),
            "date_add": "2023-03-01",
            "experience": "senior",
        }
        stale_update = {"seen_at": datetime(2023, 4, 1), "experience": "junior"}
        snapshots_df = history.compute_month_end_snapshots(
            feed({}, senior_update, stale_update)
        )
        assert collect_sorted_tuples(
            snapshots_df, "snapshot_month", "experience", "fresh_offers"
        ) == [
            ("2023-01", "mid", 1),
            ("2023-02", "mid", 0),
            ("2023-03", "senior", 1),
            ("2023-04", "senior", 0),
        ]

    def test_offer_counts_as_new_again_only_after_inactive_day(self, feed):
        daily_counts_df = history.count_open_offers_by_day(
            feed(*[{"seen_at": datetime(2023, 1, day)} for day in (1, 3, 6)]),
            open_days=2,
        )
        assert [
            (day.day, *counts)
            for _, day, *counts in collect_sorted_tuples(daily_counts_df)
        ] == [
            (1, 1, 1),
            (2, 1, 0),
            (3, 1, 0),
            (4, 1, 0),
            (6, 1, 1),
        ]

    def test_gap_of_exactly_720_hours_extends_spell(self, feed):
        timestamps = [
            datetime(2023, 3, 1),
            datetime(2023, 3, 31),
            datetime(2023, 4, 30, 0, 0, 0, 1),
        ]
        spells_df = history.merge_spells(
            history.observations_to_spells(
                feed(*[{"seen_at": timestamp} for timestamp in timestamps])
            )
        )
        assert collect_sorted_tuples(
            spells_df, "first_seen", "last_seen", "sightings"
        ) == [(*timestamps[:2], 2), (timestamps[2], timestamps[2], 1)]

    def test_censored_spells_count_as_at_risk_but_not_as_events(self, feed):
        observations = [
            ("a", 1, 1),
            ("b", 1, 1),
            ("b", 1, 11),
            ("c", 6, 1),
            ("c", 6, 6),
        ]
        feed_df = feed(
            *[
                {"title": title, "seen_at": datetime(2023, month, day)}
                for title, month, day in observations
            ]
        )
        assert collect_sorted_tuples(history.estimate_time_on_market(feed_df)) == [
            ("data", 0, 3, 1, pytest.approx(2 / 3)),
            ("data", 10, 1, 1, 0),
        ]


def test_adhoc_sql_queries_typed_offers_and_propagates_errors(offers):
    statement = (
        "SELECT year_month, salary[0].pay_to FROM job_offers WHERE company = :name"
    )
    assert collect_sorted_tuples(
        run_sql(offers({}, {"company": "Other"}), statement, name="Acme")
    ) == [("2023-01", 15000)]
    with pytest.raises(AnalysisException):
        run_sql(offers({}), "SELECT nothing FROM job_offers")


def combine_individual_reports(offers_df) -> list[dict]:
    """Build the rows for all six charts by combining the six individual reports."""
    count_reports = {
        "location": demand.top_locations(offers_df).drop("place"),
        "experience": demand.offers_by(offers_df, "experience"),
        "operating_mode": demand.offers_by(offers_df, "operating_mode"),
        "year_month": demand.offers_by_month(offers_df),
    }
    rows = [
        (name, label, None, None, total)
        for name, report_df in count_reports.items()
        for label, total in report_df.collect()
    ]
    for _, name, level, total, _ in technologies.get_top_technologies(
        offers_df
    ).collect():
        rows.append(
            ("technology", name, None if level is None else str(level), None, total)
        )
    rows += [
        ("salary", *row)
        for row in salaries.compute_average_salary_long(offers_df).collect()
    ]
    return [
        dict(zip(("report", "label", "detail", "contract", "amount"), row))
        for row in rows
    ]


@parametrize_queries("market_report")
def test_market_report_matches_individual_reports(result, spark, data_dir):
    expected = combine_individual_reports(
        market.FLEXIBLE_WORK.apply(stored_offers(spark, data_dir))
    )
    assert_same_rows(result, expected)


def test_charts_are_partitioned_by_report_and_facets_are_unfiltered(warehouse, offers):
    report = reporting.market_report(
        warehouse,
        offers({}, {"experience": "senior"}),
        OfferFilter(experiences=["mid"]),
    )
    assert {file.split("/")[-2] for file in report.charts.inputFiles()} == {
        f"report={name}" for name in CHARTS
    }
    assert collect_sorted_column(
        report.charts.filter("report = 'experience'"), "label"
    ) == ["mid"]
    assert collect_sorted_column(
        report.facets.filter("facet = 'experience'"), "facet_value"
    ) == ["mid", "senior"]


@parametrize_queries("saved_filter_reports")
def test_saved_filter_reports_match_individual_reports(result, spark, data_dir):
    offers_df = materialize(parse_offers(stored_offers(spark, data_dir)))

    def build_expected_rows(saved_filter: dict) -> list[dict]:
        filter_key = {"filter_id": saved_filter.pop("filter_id")}
        try:
            offer_filter = OfferFilter(**saved_filter)
        except ValueError:
            return []
        return [
            filter_key | row
            for row in combine_individual_reports(offer_filter.apply(offers_df))
        ]

    reports = run_in_parallel(
        spark,
        [
            partial(build_expected_rows, saved_filter)
            for saved_filter in read_rows(data_dir, "report_filters")
        ],
    )
    assert_same_rows(result, [row for rows in reports for row in rows])


def test_saved_filters_work_without_broadcast(request, spark, data_dir):
    expected = collect_dicts(market.saved_filter_reports(spark, data_dir))
    request.getfixturevalue("as_if_large")
    assert_same_rows(market.saved_filter_reports(spark, data_dir), expected)


def test_saved_filters_handle_date_boundaries_and_edge_cases(spark, monkeypatch):
    dates = [
        None,
        "recently",
        "0001-01-01",
        "9999-12-31",
        "2023-01-09 23:59:59",
        "2023-01-10T00:30:00+02:00",
    ]
    dates += ["2023-01-10", "2023-01-11", "2023-02-20 23:59:59", "2023-02-21"]
    rows = make_stored_rows(
        *[
            {"date_add": date_add, "location": location}
            for date_add in dates
            for location in (None, "", "łódź", "Łódź")
        ]
    )
    stored_df = create_dataframe(spark, "stored_offers", rows + rows[::3])
    filter_specs = [
        {"date_from": "", "locations": []},
        {"date_from": "2023-01-10", "date_to": "2023-02-20"},
        {
            "date_from": "2023-01-10",
            "date_to": "2023-01-10",
            "locations": ["łódź", "łódź"],
        },
        {"date_from": "2023-02-21", "date_to": "2023-01-09"},
        {"date_to": "9999-12-31", "locations": ["", None]},
        {"positions": [None]},
    ]
    filters_df = create_dataframe(
        spark,
        "report_filters",
        [
            {"filter_id": filter_id, **spec}
            for filter_id, spec in enumerate(filter_specs)
        ],
    )
    expected = [
        {"filter_id": filter_id, **row}
        for filter_id, spec in enumerate(filter_specs)
        for row in collect_dicts(
            build_market_charts(OfferFilter(**spec).apply(stored_df))
        )
    ]
    assert_same_rows(build_charts_per_saved_filter(stored_df, filters_df), expected)
    unfiltered_charts_df = build_charts_per_saved_filter(
        stored_df, filters_df.filter("filter_id = 0")
    )
    assert_same_rows(
        unfiltered_charts_df, [row for row in expected if row["filter_id"] == 0]
    )
    assert build_charts_per_saved_filter(stored_df, filters_df.limit(0)).isEmpty()

    monkeypatch.setattr("offerlake.operators.filters._MAX_NAMED_VALUES", 2)
    assert_same_rows(build_charts_per_saved_filter(stored_df, filters_df), expected)


def test_invalid_saved_filters_are_rejected_with_reason(spark, warehouse, offers):
    filters = [
        {"filter_id": 1, "date_from": "1.1.2023", "date_to": "x"},
        {"filter_id": 2, "date_to": "2023-02-30"},
        {"filter_id": 3, "categories": [None]},
        {
            "filter_id": 4,
            "date_from": "",
            "categories": ["data", None, "data"],
            "locations": [],
        },
    ]
    reports = reporting.saved_filter_reports(
        warehouse, offers({}), create_dataframe(spark, "report_filters", filters)
    )
    assert collect_sorted_tuples(reports.rejected_filters, "filter_id", "reason") == [
        (1, "bad_date_from"),
        (2, "bad_date_to"),
    ]
    assert collect_sorted_tuples(
        reports.charts.filter("report = 'location'"), "filter_id", "amount"
    ) == [(4, 1)]
