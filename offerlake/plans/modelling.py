"""Jobs that train a model on earlier offers, save it, and score later offers with the reloaded model.

Each job publishes its predictions as a table and appends a row to `model_quality`.
"""

import logging
import uuid
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnotnull, lit

from offerlake.models import category, forecast, salary, suggestions
from offerlake.models.holdout import HoldoutMetrics, published_before
from offerlake.models.profiles import Profiles, cluster_profiles
from offerlake.operators.offers import with_parsed_timestamp
from offerlake.plans.warehouse import Warehouse
from offerlake.session import run_in_parallel, scratch_scope
from offerlake.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)

# Every model is a named tuple of DataFrames.
Model = TypeVar("Model", bound=tuple)


class ScoringResult(NamedTuple):
    answers: DataFrame
    quality: HoldoutMetrics
    # Path to the saved model, or None if the job doesn't produce a reusable model.
    model_path: str | None


@scratch_scope()
def predict_salary(
    warehouse: Warehouse, offers: DataFrame, cutoff: str
) -> ScoringResult:
    """Predict the B2B salary of offers outside the training set: later, undated or with no disclosed salary."""
    examples = salary.examples(offers)
    is_train = published_before(cutoff) & isnotnull("actual_salary")
    path, model = _save_and_reload(
        warehouse, "salary", salary.train(examples.filter(is_train))
    )
    predictions = warehouse.table("predicted_salaries").replace(
        salary.predict(model, examples.filter(~is_train))
    )
    return _record_result(
        warehouse,
        "salary",
        ScoringResult(
            predictions, salary.quality(predictions, examples.filter(is_train)), path
        ),
    )


@scratch_scope()
def classify_category(
    warehouse: Warehouse, offers: DataFrame, cutoff: str
) -> ScoringResult:
    """Predict the category of offers outside the training set: later, undated or uncategorized."""
    examples = category.build_examples(offers)
    is_train = published_before(cutoff) & (col("category") != "")
    path, model = _save_and_reload(
        warehouse, "category", category.train(examples.filter(is_train))
    )
    predictions = warehouse.table("predicted_categories").replace(
        category.predict(model, examples.filter(~is_train))
    )
    return _record_result(
        warehouse,
        "category",
        ScoringResult(
            predictions, category.quality(predictions, examples.filter(is_train)), path
        ),
    )


@scratch_scope()
def suggest_skills(
    warehouse: Warehouse, offers: DataFrame, cutoff: str
) -> ScoringResult:
    """Hold out one skill from each later or undated offer, and suggest missing skills from the remaining ones."""
    offers = with_parsed_timestamp(offers)
    is_train = published_before(cutoff)
    path, model = _save_and_reload(
        warehouse, "skills", suggestions.train(offers.filter(is_train))
    )
    holdout_suggestions = suggestions.suggest(
        model, suggestions.hold_out_one_skill(offers.filter(~is_train))
    )
    predictions = warehouse.table("suggested_skills").replace(holdout_suggestions)
    return _record_result(
        warehouse,
        "skills",
        ScoringResult(predictions, suggestions.quality(predictions), path),
    )


@scratch_scope()
def forecast_technology_demand(
    warehouse: Warehouse, offers: DataFrame, first_month: str
) -> ScoringResult:
    """Forecast the top technologies' market shares for three months, starting at `first_month` (`YYYY-MM`)."""
    predictions = warehouse.table("technology_forecasts").replace(
        forecast.forecast_shares(offers, first_month)
    )
    return _record_result(
        warehouse,
        "forecast",
        ScoringResult(predictions, forecast.quality(predictions), None),
    )


def cluster_offer_profiles(warehouse: Warehouse, offers: DataFrame) -> Profiles:
    """Cluster the offers by their skills, and publish each cluster's size and top technologies."""
    profiles = cluster_profiles(offers)
    clusters = warehouse.table("skill_profiles").replace(profiles.clusters)
    for cluster_id, size, top_technologies in sorted(clusters.collect()):
        logger.info(
            "Profile %d has %d offers, led by %s",
            cluster_id,
            size,
            ", ".join(top_technologies),
        )
    return profiles._replace(clusters=clusters)


def load_model(spark: SparkSession, path: str, model_class: type[Model]) -> Model:
    """Load a saved model of the given class, such as `salary.PayModel`, from a job's `model_path`."""
    return model_class(
        *[
            VersionedTable(spark, f"{path}/{table_name}").read()
            for table_name in model_class._fields
        ]
    )


def _save_and_reload(
    warehouse: Warehouse, model_name: str, model: Model
) -> tuple[str, Model]:
    spark = warehouse.spark
    path = f"{warehouse.root}/models/{model_name}/{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    tables = model._asdict().items()
    run_in_parallel(
        spark,
        [
            partial(VersionedTable(spark, f"{path}/{table_name}").replace, df)
            for table_name, df in tables
        ],
    )
    return path, load_model(spark, path, type(model))


def _record_result(
    warehouse: Warehouse, model_name: str, result: ScoringResult
) -> ScoringResult:
    metric, row_count, model_score, baseline_score = result.quality
    logger.info(
        "%s model, %s on %d rows: %s, baseline %s",
        model_name,
        metric,
        row_count,
        model_score,
        baseline_score,
    )
    metrics_row = warehouse.spark.range(1, numPartitions=1).select(
        lit(model_name).alias("model"),
        current_timestamp().alias("trained_at"),
        lit(result.model_path).cast("string").alias("model_path"),
        lit(metric).alias("measure"),
        lit(row_count).cast("long").alias("rows"),
        lit(model_score).cast("double").alias("model_value"),
        lit(baseline_score).cast("double").alias("baseline_value"),
    )
    warehouse.table("model_quality").append(metrics_row)
    return result
