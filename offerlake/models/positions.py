"""Normalize free-text job titles to a small set of roles, to impute the mostly empty `position` column.

With seniority and suffixes removed, a title ends in its role noun: "Sr. Java Developer (AWS) - Payments Team"
maps to developer. Roles are the nouns used by the most distinct employers, so the set is data-driven and a single
high-volume agency can't skew it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    map_from_arrays,
    nullif,
    regexp_replace,
    reverse,
    transform,
    try_element_at,
    when,
)

from offerlake.functions.arrays import find_first, evaluate_once
from offerlake.functions.text import WHITESPACE_PATTERN, plain_words

OTHER_ROLE = "other"

# A core title containing any of these words maps to LEAD_ROLE, regardless of its role noun.
LEAD_WORDS = ("lead", "leader", "lider")
LEAD_ROLE = "team lead"

# Seniority words, which carry no information about the role.
GRADE_WORDS = (
    "i",
    "ii",
    "iii",
    "intern",
    "jr",
    "junior",
    "mid",
    "principal",
    "regular",
    "senior",
    "sr",
    "trainee",
)

# Maps abbreviations, synonyms and Polish job nouns to canonical English role names.
ROLE_SYNONYMS = {
    "admin": "administrator",
    "analityk": "analyst",
    "architekt": "architect",
    "dev": "developer",
    "inzynier": "engineer",
    "kierownik": "manager",
    "konsultant": "consultant",
    "master": "scrum master",
    "owner": "product owner",
    "programista": "developer",
    "programmer": "developer",
    "projektant": "designer",
    "specjalista": "specialist",
}

# Matches the suffix after the core title: everything from a bracket, quote, comma, pipe or standalone dash onward.
_TITLE_SUFFIX_PATTERN = rf"(?s)(?<=[^{WHITESPACE_PATTERN}]){WHITESPACE_PATTERN}*+(?:[(\[<\",|]|(?<={WHITESPACE_PATTERN})[-–—]{WHITESPACE_PATTERN}).*"


def learn_roles(
    offers: DataFrame, max_roles: int = 15, min_share: float = 0.01
) -> list[str]:
    """Return the top role nouns by descending employer count, each with at least `min_share` of the highest count."""
    titles = offers.select("company", "title").distinct()
    nouns = titles.select(
        "company",
        explode(F.slice(_extract_core_title_words(col("title")), -1, 1)).alias("noun"),
    )
    employer_counts = nouns.groupBy("noun").agg(
        count_distinct("company").alias("employers")
    )
    top_nouns = (
        employer_counts.orderBy(desc("employers"), "noun").limit(max_roles).collect()
    )
    return [
        row.noun
        for row in top_nouns
        if row.employers >= min_share * top_nouns[0].employers
    ]


def infer_role(title: Column, roles: Sequence[str]) -> Column:
    """Infer a role, trying `LEAD_ROLE`, the core title's last role, the full title's first, then `OTHER_ROLE`."""

    def find_first_role(candidates: Column) -> Column:
        return find_first(candidates, lambda word: word.isin(list(roles)))

    def match_core_role(core_words: Column) -> Column:
        is_lead = arrays_overlap(core_words, lit(list(LEAD_WORDS)))
        return when(is_lead, LEAD_ROLE).otherwise(find_first_role(reverse(core_words)))

    return coalesce(
        evaluate_once(_extract_core_title_words(title), match_core_role),
        find_first_role(_extract_role_words(title)),
        lit(OTHER_ROLE),
    )


def infer_positions(offers: DataFrame, roles: Sequence[str] | None = None) -> DataFrame:
    """Add a `role` column and use it to fill null or empty `position` values, flagged by `is_inferred`."""
    stated_position = nullif("position", lit(""))
    with_roles = offers.withColumn(
        "role",
        infer_role(col("title"), learn_roles(offers) if roles is None else roles),
    )
    return with_roles.withColumns(
        {
            "position": coalesce(stated_position, "role"),
            "is_inferred": stated_position.isNull(),
        }
    )


def _extract_core_title_words(title: Column) -> Column:
    return _extract_role_words(regexp_replace(title, _TITLE_SUFFIX_PATTERN, ""))


def _extract_role_words(text: Column) -> Column:
    synonyms = map_from_arrays(
        lit(list(ROLE_SYNONYMS)), lit(list(ROLE_SYNONYMS.values()))
    )
    role_words = F.filter(plain_words(text), lambda word: ~word.isin(*GRADE_WORDS))
    return transform(
        role_words, lambda word: coalesce(try_element_at(synonyms, word), word)
    )
