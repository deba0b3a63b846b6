"""Predict an offer's category from its title words and technologies with multinomial naive Bayes.

Training is one aggregation over the offers and the model is two DataFrames, so there is no cap on the number of
terms or categories. An offer's candidates are the categories seen with any of its terms, plus the majority class.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    concat,
    explode,
    isnull,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from offerlake.functions.text import add_prefix, split_words
from offerlake.models.holdout import HoldoutMetrics
from offerlake.operators.demand import most_frequent_values
from offerlake.operators.offers import technology_names, parse_offers
from offerlake.operators.skew import lookup
from offerlake.session import materialize

_SMOOTHING = 0.2


class CategoryModel(NamedTuple):
    # (term, category, gain): the term's log-likelihood ratio against a term unseen in that category.
    # Each term also has a null-category row, used to count an offer's in-vocabulary terms.
    gains: DataFrame
    # (category, log_prior, log_unseen)
    categories: DataFrame


def build_examples(offers: DataFrame) -> DataFrame:
    """Extract each offer's feature `terms`, along with its `offer_id`, `date_add` and `category` label."""
    terms = concat(
        array_distinct(split_words("title")), add_prefix("skill", technology_names())
    )
    return materialize(
        parse_offers(offers).select(
            "offer_id", "date_add", "category", terms.alias("terms")
        )
    )


def train(train_df: DataFrame) -> CategoryModel:
    """Train on labelled rows from `build_examples`. With no training rows, the model predicts null."""
    count = col("count")
    is_term = col("term") != ""
    counts = materialize(
        train_df.select(_build_term_rows(), "category")
        .groupBy("term", "category")
        .count()
    )
    vocabulary = counts.filter(is_term).select("term").distinct()
    majority_class = counts.filter(~is_term).orderBy(count.desc(), "category").limit(1)
    # Decimal sums are order-independent, so identical offers always get the same prediction.
    gain = when(is_term, log1p(count / _SMOOTHING)).otherwise(0).cast("decimal(8,6)")
    gains = (
        counts.filter(is_term)
        .union(majority_class)
        .select("term", "category", gain.alias("gain"))
    )

    smoothed_total = zeroifnull(F.sum(when(is_term, count))) + _SMOOTHING * (
        vocabulary.count() + 1
    )
    categories = counts.groupBy("category").agg(
        log(F.max(count)).alias("log_prior"),
        log(_SMOOTHING / smoothed_total).alias("log_unseen"),
    )
    return CategoryModel(
        gains.unionByName(vocabulary, allowMissingColumns=True), categories
    )


def predict(model: CategoryModel, examples: DataFrame) -> DataFrame:
    """Return `(offer_id, category, predicted_category)` for rows from `build_examples`."""
    # Repartition by offer up front to avoid shuffling the much larger set of candidate rows.
    terms = examples.repartition("offer_id").select("offer_id", _build_term_rows())
    score = col("log_prior") + col("known_terms") * col("log_unseen") + col("gain")
    known_terms = F.sum(when(isnull("category"), col("terms")).otherwise(0)).over(
        Window.partitionBy("offer_id")
    )
    candidates = (
        lookup(
            terms, lookup(model.gains, model.categories, ["category"], "left"), ["term"]
        )
        .groupBy("offer_id", *model.categories.columns)
        .agg(F.sum("gain").alias("gain"), F.count("*").alias("terms"))
        .withColumn("known_terms", known_terms)
    )
    prediction = F.max(struct(score, "category"))["category"].alias(
        "predicted_category"
    )
    return examples.select("offer_id", "category").join(
        candidates.groupBy("offer_id").agg(prediction), "offer_id", "left"
    )


def quality(predictions: DataFrame, train_df: DataFrame) -> HoldoutMetrics:
    """Compare the model's error rate with a baseline that always predicts the training set's majority class."""
    majority_class = next(
        iter(most_frequent_values(train_df.select("category"), 1)), None
    )
    prediction_cols = col("predicted_category"), lit(majority_class)
    errors = [
        avg((prediction != col("category")).cast("double"))
        for prediction in prediction_cols
    ]
    return HoldoutMetrics(
        "error rate",
        *predictions.filter(col("category") != "").agg(F.count("*"), *errors).first()
    )


def _build_term_rows() -> Column:
    """Explode an offer's terms, plus an empty-string sentinel that represents the offer itself."""
    return explode(array_append("terms", "")).alias("term")
