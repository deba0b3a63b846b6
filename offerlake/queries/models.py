"""Queries that train and apply models on the offers in `stored_offers`."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.models import factors, positions
from offerlake.plans import modelling
from offerlake.plans.warehouse import Warehouse
from offerlake.sources.tables import read_offers_for_parsing

# Models are trained on offers published before this date.
CUTOFF_DATE = "2023-07-01"


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the B2B salary for new offers and for offers that don't disclose it."""
    return modelling.predict_salary(
        Warehouse.temporary(spark),
        read_offers_for_parsing(spark, data_dir),
        CUTOFF_DATE,
    ).answers


def pay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the salary multiplier for each technology, seniority, category, city, work mode, contract and month."""
    return factors.estimate_pay_factors(read_offers_for_parsing(spark, data_dir))


def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category for new offers and for uncategorized offers."""
    return modelling.classify_category(
        Warehouse.temporary(spark),
        read_offers_for_parsing(spark, data_dir),
        CUTOFF_DATE,
    ).answers


def forecast_technology_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual shares of the top 50 technologies for the three months from `CUTOFF_DATE`."""
    offers = read_offers_for_parsing(spark, data_dir)
    scored = modelling.forecast_technology_demand(
        Warehouse.temporary(spark), offers, first_month=CUTOFF_DATE[:7]
    )
    return scored.answers.drop("last_share")


def cluster_offer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each offer to one of 12 skill profile clusters and score how closely it fits that cluster."""
    return modelling.cluster_offer_profiles(
        Warehouse.temporary(spark), read_offers_for_parsing(spark, data_dir)
    ).assignments


def suggest_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five skills for each new offer, with one of its listed skills held out."""
    scored = modelling.suggest_skills(
        Warehouse.temporary(spark),
        read_offers_for_parsing(spark, data_dir),
        CUTOFF_DATE,
    )
    return scored.answers.select("offer_id", "hidden_technology", "suggestions")


def infer_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each offer's role from its title and use it to impute missing positions."""
    imputed = positions.infer_positions(read_offers_for_parsing(spark, data_dir))
    return imputed.select("offer_id", "title", "role", "position", "is_inferred")
