"""Predict an offer's B2B salary from its non-salary attributes.

The model is a ridge regression of log salary on one-hot features for the offer's seniority, category, location,
work mode, title words, technologies and month. Every feature gets a coefficient, however rare. When several
training offers have exactly the same features, their median salary is the better estimate and is used instead.
"""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    upper,
    when,
    zeroifnull,
)

from offerlake.functions.arrays import evaluate_once
from offerlake.functions.pay import get_contract_entry, midpoint
from offerlake.functions.text import digest, add_prefix, split_words
from offerlake.functions.times import to_month_index
from offerlake.models.holdout import HoldoutMetrics
from offerlake.models.ridge import fit_effects
from offerlake.operators.offers import technology_names, parse_offers
from offerlake.operators.salaries import compute_exact_quantiles
from offerlake.operators.skew import lookup
from offerlake.session import materialize

CONTRACT, CURRENCY = "b2b", "PLN"

# L2 penalty. It shrinks the coefficient of a feature seen in only a few offers by about half.
_RIDGE_PENALTY = 3.0

# Salaries beyond this factor from the median are assumed to be hourly or yearly and excluded from the regression.
_OUTLIER_FACTOR = 5

# Minimum number of offers with identical features required to use their median as the prediction.
_MIN_COMPARABLE_OFFERS = 3


class PayModel(NamedTuple):
    # Single row: (median, last_month) of the training offers.
    overall: DataFrame
    # Regression coefficients: (trait, entries, effect)
    effects: DataFrame
    # (twins, median): median salary of each feature set shared by several offers, keyed by its digest.
    twins: DataFrame


def examples(offers: DataFrame) -> DataFrame:
    """Build each offer's model features, with its `date_add` and its `actual_salary` if disclosed."""

    def extract_salary(entry: Column) -> Column:
        return when(
            (upper(entry["currency"]) == CURRENCY) & (midpoint(entry) > 0),
            midpoint(entry),
        )

    features = concat(
        *[
            add_prefix(name, array(name))
            for name in ("experience", "category", "location", "operating_mode")
        ],
        add_prefix("word", array_distinct(split_words("title"))),
        add_prefix("skill", technology_names()),
    )
    actual_salary = evaluate_once(
        get_contract_entry(col("salary"), CONTRACT), extract_salary
    )
    columns = (
        actual_salary.alias("actual_salary"),
        features.alias("traits"),
        to_month_index("date_add").alias("month"),
    )
    return materialize(parse_offers(offers).select("offer_id", "date_add", *columns))


def train(train_df: DataFrame) -> PayModel:
    """Fit the model on dated `examples` with an actual salary. If there are none, the model predicts null."""
    # Add each row to a null-digest group as well, so the same pass computes the global median.
    group_key = explode(array(digest("traits"), lit(None))).alias("twins")
    salaries = train_df.select(group_key, col("actual_salary").alias("midpoint"))
    medians = materialize(compute_exact_quantiles(salaries, ["twins"], {"median": 0.5}))
    median = medians.filter(isnull("twins")).agg(F.max("median")).first()[0]

    observations = train_df.select(
        _append_month_feature(col("month")),
        F.log(col("actual_salary") / (median or 1)).alias("target"),
    )
    return PayModel(
        overall=train_df.agg(
            lit(median).cast("double").alias("median"),
            F.max("month").alias("last_month"),
        ),
        effects=fit_effects(
            observations.filter(F.abs("target") <= log(_OUTLIER_FACTOR)),
            _RIDGE_PENALTY,
            tolerance=0.05,
        ),
        twins=medians.filter(
            isnotnull("twins") & (col("entries") >= _MIN_COMPARABLE_OFFERS)
        ).drop("entries"),
    )


def predict(model: PayModel, examples_df: DataFrame) -> DataFrame:
    """Return `(offer_id, actual_salary, predicted_salary)`. Undated and later `examples` use the last training month."""
    median, last_month = model.overall.first()
    offers = examples_df.select(
        "offer_id", "actual_salary", digest("traits").alias("twins"), "traits", "month"
    )
    features = offers.withColumn(
        "trait", explode(_append_month_feature(least("month", lit(last_month))))
    ).drop("traits")
    total_effects = (
        lookup(features, model.effects.select("trait", "effect"), ["trait"], "left")
        .groupBy("offer_id", "actual_salary", "twins")
        .agg(zeroifnull(F.sum("effect")).alias("effect"))
    )
    factor = least(
        greatest(exp("effect"), lit(1 / _OUTLIER_FACTOR)), lit(_OUTLIER_FACTOR)
    )
    predicted_salary = coalesce("median", F.round(factor * lit(median), 2)).alias(
        "predicted_salary"
    )
    return lookup(total_effects, model.twins, ["twins"], "left").select(
        "offer_id", "actual_salary", predicted_salary
    )


def quality(predictions: DataFrame, train_df: DataFrame) -> HoldoutMetrics:
    """Compare the model's median absolute error with a baseline that always predicts the training median."""
    median = train_df.agg(percentile_approx("actual_salary", 0.5)).scalar()
    labeled = predictions.filter(isnotnull("actual_salary")).withColumn(
        "median", median
    )
    errors = [
        F.abs(col(name) - col("actual_salary"))
        for name in ("predicted_salary", "median")
    ]
    metrics = labeled.agg(
        count("*"), *[percentile_approx(error, 0.5) for error in errors]
    ).first()
    return HoldoutMetrics("median absolute error", *metrics)


def _append_month_feature(month: Column) -> Column:
    return array_append("traits", concat_ws(":", lit("month"), month)).alias("traits")
