"""Queries that filter and count the offers in `stored_offers`."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import demand, history, sketches
from offerlake.operators.adhoc import run_sql
from offerlake.operators.filters import OfferFilter
from offerlake.plans import reporting
from offerlake.plans.warehouse import Warehouse
from offerlake.sources.tables import (
    offer_feed,
    read_offers_for_parsing,
    read_table,
    stored_offers,
)

REPORTING_PERIOD = OfferFilter(date_from="2022-01-01", date_to="2023-06-30")
FLEXIBLE_WORK = replace(
    REPORTING_PERIOD,
    experiences=["junior", "mid", "senior"],
    operating_modes=["remote", "hybrid"],
)
BIG_CITY_ENGINEERING = replace(
    REPORTING_PERIOD,
    categories=["java", "javascript", "python", "data", "devops", "testing"],
    locations=["velmarów", "ostrzelin", "żarnowik"],
    positions=["developer", "specialist", "team lead"],
    experiences=["mid", "senior"],
    operating_modes=["remote", "hybrid"],
)
RECENT_SENIOR = OfferFilter(date_from="2023-01-01", experiences=["senior"])

SOURCES_AND_CONTRACTS_SQL = """
    SELECT source, employment,
           count(*) AS total_offers,
           count(DISTINCT company) AS companies,
           count_if(array_contains(tech_stack.technology, 'SQL')) AS with_sql,
           min(date_add) AS first_published,
           max(date_add) AS last_published
    FROM job_offers
    GROUP BY source, employment
"""


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the market report, including facets, and return the six charts for `FLEXIBLE_WORK`."""
    offers = read_offers_for_parsing(spark, data_dir)
    return reporting.market_report(
        Warehouse.temporary(spark), offers, FLEXIBLE_WORK
    ).charts


def saved_filter_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six charts for each valid filter in `report_filters`."""
    offers = read_offers_for_parsing(spark, data_dir)
    filters = read_table(spark, data_dir, "report_filters")
    return reporting.saved_filter_reports(
        Warehouse.temporary(spark), offers, filters
    ).charts


def filter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers matching `BIG_CITY_ENGINEERING`."""
    return BIG_CITY_ENGINEERING.apply(stored_offers(spark, data_dir))


def filter_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers published within `REPORTING_PERIOD`."""
    return REPORTING_PERIOD.apply(stored_offers(spark, data_dir))


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers matching `BIG_CITY_ENGINEERING` regardless of date, including undated offers."""
    return replace(BIG_CITY_ENGINEERING, date_from=None, date_to=None).apply(
        stored_offers(spark, data_dir)
    )


def preview_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 offers matching `RECENT_SENIOR`."""
    return RECENT_SENIOR.preview(stored_offers(spark, data_dir))


def query_offers(
    spark: SparkSession, data_dir: str, statement: str = SOURCES_AND_CONTRACTS_SQL
) -> DataFrame:
    """Run ad hoc SQL over the parsed offers. Defaults to a summary by source and contract types."""
    return run_sql(read_offers_for_parsing(spark, data_dir), statement)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facet values available for filtering."""
    return demand.facet_values(stored_offers(spark, data_dir))


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct categories."""
    return demand.distinct_values(stored_offers(spark, data_dir), "category")


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations."""
    return demand.distinct_values(stored_offers(spark, data_dir), "location")


def distinct_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct positions."""
    return demand.distinct_values(stored_offers(spark, data_dir), "position")


def distinct_experiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct seniority levels."""
    return demand.distinct_values(stored_offers(spark, data_dir), "experience")


def distinct_operating_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct work modes."""
    return demand.distinct_values(stored_offers(spark, data_dir), "operating_mode")


def offers_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per location."""
    return demand.offers_by(stored_offers(spark, data_dir), "location")


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 locations by offer count."""
    return demand.top_locations(stored_offers(spark, data_dir))


def offers_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per seniority level."""
    return demand.offers_by(stored_offers(spark, data_dir), "experience")


def offers_by_operating_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per work mode."""
    return demand.offers_by(stored_offers(spark, data_dir), "operating_mode")


def offers_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per publication month."""
    return demand.offers_by_month(stored_offers(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers and employers for every combination of category, location, seniority and month."""
    return demand.demand_cube(stored_offers(spark, data_dir))


def operating_mode_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of remote, hybrid and office work per category and month."""
    return demand.operating_mode_trend(stored_offers(spark, data_dir))


def multi_location_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies per location, adjusting for those listed in multiple cities."""
    return demand.vacancies_by_location(stored_offers(spark, data_dir))


def open_offers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open offers in the feed per day and category."""
    return history.count_open_offers_by_day(offer_feed(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survival curve per category: the share of feed offers that stay listed for more than N days."""
    return history.estimate_time_on_market(offer_feed(spark, data_dir))


def approx_distinct_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct offer and employer counts in the feed per month and category, with rollups."""
    return reporting.estimate_distinct_offers(
        Warehouse.temporary(spark), offer_feed(spark, data_dir)
    )


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent titles in the feed, with approximate counts."""
    return sketches.find_frequent_titles(offer_feed(spark, data_dir))
