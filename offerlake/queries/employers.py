"""Queries for employer analysis and duplicate offer detection."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import companies
from offerlake.operators.identity import build_identity_clusters
from offerlake.operators.near_duplicates import find_near_duplicates
from offerlake.sources.tables import offer_feed, read_offers_for_parsing, stored_offers


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's stored offers."""
    return companies.build_company_profiles(read_offers_for_parsing(spark, data_dir))


def company_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each company name in the stored offers and the feed to its canonical employer."""
    names = (
        stored_offers(spark, data_dir)
        .select("company")
        .union(offer_feed(spark, data_dir).select("company"))
    )
    return companies.company_aliases(names)


def offers_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored offers per employer, before and after deduplicating across company aliases."""
    return companies.offers_by_employer(stored_offers(spark, data_dir))


def offer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed rows by vacancy, linking renamed and reposted offers."""
    return build_identity_clusters(offer_feed(spark, data_dir))


def near_duplicate_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored offers that are near-duplicates of another company's offers."""
    return find_near_duplicates(read_offers_for_parsing(spark, data_dir))
