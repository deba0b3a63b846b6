"""Queries for salary analysis."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import history, salaries, sketches
from offerlake.plans import reporting
from offerlake.sources.tables import offer_feed, read_offers_for_parsing


def newest_offer_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average B2B and permanent salaries by seniority and currency, using each offer's latest version."""
    return reporting.compute_latest_offer_salaries(offer_feed(spark, data_dir))


def avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average B2B and permanent salaries of the stored offers, by seniority and currency."""
    return salaries.compute_average_salary(read_offers_for_parsing(spark, data_dir))


def salary_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `avg_salary` in long format, with one row per contract type."""
    return salaries.compute_average_salary_long(
        read_offers_for_parsing(spark, data_dir)
    )


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary quartiles per category and seniority."""
    return salaries.salary_percentiles(read_offers_for_parsing(spark, data_dir))


def salary_by_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare salaries for each technology with the overall market."""
    return salaries.compute_salary_by_technology(
        read_offers_for_parsing(spark, data_dir)
    )


def salary_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly salary trend and disclosure rate."""
    return salaries.compute_salary_monthly_trend(
        read_offers_for_parsing(spark, data_dir)
    )


def b2b_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the salary premium of B2B contracts over permanent employment."""
    return salaries.b2b_premium(read_offers_for_parsing(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier salary entries that skew the averages."""
    return salaries.salary_outliers(read_offers_for_parsing(spark, data_dir))


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect salary increases and decreases between versions of an offer in the feed."""
    return history.salary_changes(offer_feed(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper salary quantiles for each technology."""
    return sketches.estimate_salary_bands(read_offers_for_parsing(spark, data_dir))
