"""Queries about the technologies required by the offers in `stored_offers`."""

from pyspark.sql import DataFrame, SparkSession

from offerlake.operators import graphs, skill_gaps, stacks, technologies
from offerlake.sources.tables import read_offers_for_parsing

# The two 12-month periods that `rising_technologies` compares, as (first month, last month).
EARLIER_YEAR = ("2021-10", "2022-09")
LATER_YEAR = ("2022-10", "2023-09")

# Job seeker profile for `skill_gap_report`, mapping technology to skill level.
SEEKER_PROFILE = {
    "Python": 4,
    "SQL": 4,
    "English": 4,
    "Git": 3,
    "Docker": 3,
    "PostgreSQL": 3,
    "Linux": 2,
}


def technology_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count offers per technology and required skill level."""
    return technologies.technology_levels(read_offers_for_parsing(spark, data_dir))


def top_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill level breakdown for the 15 most requested technologies."""
    return technologies.get_top_technologies(read_offers_for_parsing(spark, data_dir))


def top_technologies_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most requested technologies per category and seniority."""
    return technologies.get_top_technologies_per_segment(
        read_offers_for_parsing(spark, data_dir)
    )


def technology_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's monthly demand, share and rank."""
    return technologies.technology_monthly_trend(
        read_offers_for_parsing(spark, data_dir)
    )


def rising_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the technologies that gained and lost the most share from `EARLIER_YEAR` to `LATER_YEAR`."""
    return technologies.find_rising_technologies(
        read_offers_for_parsing(spark, data_dir), EARLIER_YEAR, LATER_YEAR
    )


def technology_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a technology name to its canonical (most frequent) spelling."""
    return technologies.technology_spellings(read_offers_for_parsing(spark, data_dir))


def technology_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring technology pairs, with their lift."""
    return stacks.find_frequent_pairs(read_offers_for_parsing(spark, data_dir))


def frequent_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four technologies."""
    return stacks.frequent_stacks(read_offers_for_parsing(spark, data_dir))


def technology_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's PageRank in the co-occurrence graph."""
    edges = stacks.build_technology_edges(read_offers_for_parsing(spark, data_dir))
    return graphs.page_rank(edges).withColumnRenamed("node", "technology")


def technology_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the technology co-occurrence graph."""
    edges = stacks.build_technology_edges(read_offers_for_parsing(spark, data_dir))
    return graphs.detect_communities(edges).withColumnRenamed("node", "technology")


def skill_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offers `SEEKER_PROFILE` qualifies for, and those gained with each new technology or higher level."""
    return skill_gaps.skill_gap_report(
        read_offers_for_parsing(spark, data_dir), SEEKER_PROFILE
    )
