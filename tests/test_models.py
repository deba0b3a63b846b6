"""Evaluate each model on held-out offers against expected values computed independently of the library."""

import math
import random
from collections import Counter
from itertools import product
from statistics import mean

import numpy as np
import pytest

from offerlake.models import forecast, positions, ridge, salary, suggestions
from offerlake.models.profiles import cluster_profiles
from offerlake.operators.skew import lookup
from offerlake.plans import modelling
from offerlake.queries.models import CUTOFF_DATE
from tests.support import (
    collect_sorted_column,
    create_dataframe,
    salary_override,
    skills_override,
    make_stored_rows,
    collect_sorted_tuples,
)

LATER_DATE_FIELDS = {"date_add": "2023-08-01"}
EDGE_CASE_FIELDS = {
    "title": "",
    "location": None,
    "date_add": None,
    "salary": "{",
    "tech_stack": None,
    "experience": "unseen",
}


@pytest.fixture
def offers(spark):
    return lambda *overrides: create_dataframe(
        spark, "stored_offers", make_stored_rows(*overrides)
    )


def track_lookup_row_counts(monkeypatch, module) -> list[int]:
    """Patch the module's lookup join and return a list that records each call's output row count."""
    row_counts = []

    def counting_join(*args, **kwargs):
        row_counts.append((joined_df := lookup(*args, **kwargs)).count())
        return joined_df

    monkeypatch.setattr(module, "lookup", counting_join)
    return row_counts


def rank_by_demand(rows: list[dict]) -> list[str]:
    counts = Counter(name for row in rows for name in row["names"])
    return sorted(counts, key=lambda name: (-counts[name], name))


def get_b2b_salary(row: dict, contract_type: str = "b2b") -> float | None:
    for contract, low, high, currency in row["salary"] or []:
        if (
            contract == contract_type
            and None not in (low, high, currency)
            and currency.upper() == "PLN"
        ):
            midpoint = math.floor(
                (low + high) / 2
                + (0 if low.is_integer() and high.is_integer() else 0.5)
            )
            return midpoint if midpoint > 0 else None
    return None


class TestSalary:

    def test_trains_on_one_example_without_target_leakage(self, warehouse, offers):
        offers_df = offers(
            {},
            LATER_DATE_FIELDS | salary_override(b2b=(1, 1, "pln")),
            LATER_DATE_FIELDS | salary_override(b2b=(90000, 90000, "pln")),
            EDGE_CASE_FIELDS,
        )
        scored = modelling.predict_salary(warehouse, offers_df, CUTOFF_DATE)
        assert collect_sorted_column(
            scored.answers, "predicted_salary"
        ) == pytest.approx([12500] * 3)
        model = modelling.load_model(
            warehouse.spark, scored.model_path, salary.PayModel
        )
        assert salary.predict(model, salary.examples(offers_df)).count() == 4
        assert collect_sorted_tuples(
            warehouse.table("model_quality").read(), "model", "rows"
        ) == [("salary", 2)]

    def test_uses_rare_features_and_predicts_median_for_identical_offers(
        self, warehouse, offers
    ):
        common_offers = [
            skills_override(f"Common {number % 500}") for number in range(1000)
        ]
        duplicate_offer = skills_override("Copied") | salary_override(
            b2b=(7777, 7777, "pln")
        )
        training_offers = [
            *common_offers,
            *[duplicate_offer] * 500,
            skills_override("Rare") | salary_override(b2b=(40000, 40000, "pln")),
        ]
        offers_df = offers(
            *training_offers,
            LATER_DATE_FIELDS | skills_override("Rare"),
            LATER_DATE_FIELDS | skills_override("Unseen"),
            LATER_DATE_FIELDS | duplicate_offer,
        )
        (_, _, rare_pred), (_, _, unseen_pred), (_, _, duplicate_pred) = (
            collect_sorted_tuples(
                modelling.predict_salary(warehouse, offers_df, CUTOFF_DATE).answers
            )
        )
        assert rare_pred > 1.2 * unseen_pred and duplicate_pred == 7777

    def test_trains_when_all_examples_are_outliers(self, warehouse, offers):
        offers_df = offers(
            salary_override(b2b=(1, 1, "pln")),
            salary_override(b2b=(10**9, 10**9, "pln")),
            EDGE_CASE_FIELDS,
        )
        (predicted,) = collect_sorted_column(
            modelling.predict_salary(warehouse, offers_df, CUTOFF_DATE).answers,
            "predicted_salary",
        )
        assert 0 < predicted < math.inf

    def test_predicts_null_without_training_examples(self, warehouse, offers):
        assert collect_sorted_tuples(
            modelling.predict_salary(
                warehouse, offers(salary_override(), LATER_DATE_FIELDS), CUTOFF_DATE
            ).answers
        ) == [
            (1, None, None),
            (2, 12500, None),
        ]


def solve_exact_effects(observations: list[tuple[list, float]], penalty: float) -> dict:
    feature_index = {
        feature: index
        for index, feature in enumerate(
            {feature for features, _ in observations for feature in features}
        )
    }
    gram_matrix = penalty * np.eye(len(feature_index))
    target_sums = np.zeros(len(feature_index))
    for features, target in observations:
        indices = [feature_index[feature] for feature in features]
        gram_matrix[np.ix_(indices, indices)] += 1
        target_sums[indices] += target
    return dict(zip(feature_index, np.linalg.solve(gram_matrix, target_sums)))


class TestPayFactors:

    @pytest.mark.usefixtures("as_if_large")
    def test_matches_exact_solution_when_features_exceed_dense_limit(self, spark):
        rng = random.Random(0)
        rows = [
            (
                [
                    f"{rng.randrange(cardinality)} of {cardinality}"
                    for cardinality in (3, 4, 99)
                ],
                rng.random(),
            )
            for _ in range(300)
        ]
        effects_df = ridge.fit_effects(
            create_dataframe(spark, "traits array<string>, target double", rows),
            10,
            1e-3,
            dense_traits=8,
        )
        assert dict(
            collect_sorted_tuples(effects_df, "trait", "effect")
        ) == pytest.approx(solve_exact_effects(rows, 10), abs=1e-3)

    def test_solver_iterations_do_not_rescan_observations(self, spark, monkeypatch):
        rng = random.Random(0)
        rows = [
            ([f"common {n}" for n in sorted(rng.sample(range(20), 6))], rng.random())
            for _ in range(2000)
        ]
        rows += [(["common 1", "rare", "rarer"], 1.0), (["rare"], 2.0), ([], 3.0)]
        row_counts = track_lookup_row_counts(monkeypatch, ridge)
        effects_df = ridge.fit_effects(
            create_dataframe(spark, "traits array<string>, target double", rows),
            3,
            1e-3,
            dense_traits=20,
        )
        assert dict(
            collect_sorted_tuples(effects_df, "trait", "effect")
        ) == pytest.approx(solve_exact_effects(rows, 3), abs=1e-3)
        assert max(row_counts) <= 10


class TestCategory:
    def test_uses_rare_terms_with_thousands_of_categories(self, warehouse, offers):
        training_offers = [
            {
                "title": f"role{number}",
                "category": f"kind {number}",
                **skills_override(),
            }
            for number in range(5001)
        ]
        offers_df = offers(
            *training_offers,
            *training_offers[:5000],
            LATER_DATE_FIELDS | {"title": "role5000"},
            LATER_DATE_FIELDS | {"title": "role7"},
        )
        predictions_df = modelling.classify_category(
            warehouse, offers_df, CUTOFF_DATE
        ).answers
        assert collect_sorted_column(predictions_df, "predicted_category") == [
            "kind 5000",
            "kind 7",
        ]

    @pytest.mark.parametrize(
        "training, expected",
        [([], None), ([{}], "data"), ([{"title": "", **skills_override()}], "data")],
    )
    def test_handles_minimal_or_empty_training_set(
        self, warehouse, offers, training, expected
    ):
        predictions_df = modelling.classify_category(
            warehouse,
            offers(*training, {"category": ""}, EDGE_CASE_FIELDS),
            CUTOFF_DATE,
        ).answers
        assert (
            collect_sorted_column(predictions_df, "predicted_category")
            == [expected] * 2
        )


class TestForecast:

    def test_extrapolates_trend_and_caps_share_at_one(self, offers):
        history = [
            {
                "date_add": f"2023-0{month}-01",
                **(skills_override("Go") if number < 60 * month else skills_override()),
            }
            for month in range(1, 7)
            for number in range(500)
        ]
        rows = collect_sorted_tuples(
            forecast.forecast_shares(
                offers(*history, LATER_DATE_FIELDS | skills_override("New")), "2023-07"
            )
        )
        assert [row[2] for row in rows] == [None, 0, None]
        assert [row[3] for row in rows] == pytest.approx([0.84, 0.96, 1], abs=0.005)

    def test_single_month_of_history_yields_constant_forecast(self, offers):
        forecasts_df = forecast.forecast_shares(
            offers(skills_override("Go"), skills_override()), "2023-07"
        )
        assert collect_sorted_column(forecasts_df, "forecast_share") == [0.5] * 3


class TestProfiles:

    def test_fewer_profiles_than_clusters(self, offers):
        profiles = cluster_profiles(
            offers(
                skills_override("Go", "SQL"),
                skills_override("Go", "SQL"),
                skills_override("CSS"),
                EDGE_CASE_FIELDS,
            )
        )
        assert collect_sorted_tuples(
            profiles.assignments, "offer_id", "squared_distance"
        ) == [(1, 0), (2, 0), (3, 0)]
        assert collect_sorted_tuples(
            profiles.clusters, "total_offers", "leading_technologies"
        ) == [(1, ["CSS"]), (2, ["Go", "SQL"])]


class TestSuggestions:

    def test_ranks_rule_matches_first_and_falls_back_to_popular_technologies(
        self, warehouse, offers
    ):
        offers_df = offers(
            skills_override("Go", "Rare"),
            *[skills_override("SQL")] * 3,
            LATER_DATE_FIELDS | skills_override("A", "Go", "X"),
            LATER_DATE_FIELDS | skills_override("A", "SQL", "X"),
        )
        suggestions_df = modelling.suggest_skills(
            warehouse, offers_df, CUTOFF_DATE
        ).answers
        assert collect_sorted_tuples(suggestions_df, "offer_id", "suggestions") == [
            (5, ["Rare", "SQL"]),
            (6, ["Go", "Rare"]),
        ]

    @pytest.mark.parametrize("common", [1, 100])
    def test_scores_each_distinct_skill_list_once_regardless_of_common_technology_limit(
        self, offers, monkeypatch, common
    ):
        duplicate_offers = [
            skills_override("Go", "SQL", f"Tool {number}")
            for number in range(20)
            for _ in range(2 + number)
        ]
        model = suggestions.train(
            offers(*duplicate_offers, skills_override("Rare", "Rarer"))
        )
        holdout_df = suggestions.hold_out_one_skill(
            offers(
                *[skills_override("A", "Go", "SQL")] * 200,
                skills_override("A", "Rare", "X"),
            )
        )
        monkeypatch.setattr(suggestions, "_COMMON_TECHNOLOGIES", common, raising=False)
        row_counts = track_lookup_row_counts(monkeypatch, suggestions)
        assert Counter(
            map(
                tuple,
                collect_sorted_column(
                    suggestions.suggest(model, holdout_df), "suggestions"
                ),
            )
        ) == {
            ("Tool 19", "Tool 18", "Tool 17", "Tool 16", "Tool 15"): 200,
            ("Rarer", "Go", "SQL", "Tool 19", "Tool 18"): 1,
        }
        assert max(row_counts) <= 201


class TestPositions:
    ROLES = {
        "Sr. Java Developer (Manager of One) - Payments Team": "developer",
        "Senior\xa0C/C++\xa0Programmer 🚀": "developer",
        '[Remote] React Developer "R&D" <m/f/x>': "developer",
        "QA Engineer II": "engineer",
        "Inżynier wdrożeń": "engineer",
        "Engineer, Developer Tools": "engineer",
        "Developer Relations Manager": "manager",
        "Front-end - Engineer": "engineer",
        "Lead Go Developer": "team lead",
        "Barista": "other",
        "": "other",
    }

    def test_infers_position_from_title(self, offers):
        positions_df = positions.infer_positions(
            offers(*[{"title": title} for title in self.ROLES]),
            ["developer", "engineer", "manager"],
        )
        assert (
            dict(collect_sorted_tuples(positions_df, "title", "position")) == self.ROLES
        )
