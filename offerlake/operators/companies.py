"""Company profiles, and entity resolution of company name variants to a canonical employer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    exists,
    explode,
    isnotnull,
    isnull,
    length,
    levenshtein,
    lit,
    min_by,
    nullif,
    overlay,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from offerlake.functions.pay import is_priced
from offerlake.functions.text import plain_words
from offerlake.operators.offers import technology_names, parse_offers
from offerlake.operators.skew import lookup
from offerlake.session import materialize

# Suffixes that don't distinguish employers, as normalized by `plain_words`: legal forms and branch regions.
LEGAL_FORMS = (
    "ab",
    "ag",
    "b v",
    "bv",
    "co",
    "corp",
    "corporation",
    "gmbh",
    "inc",
    "kg",
    "limited",
    "llc",
    "ltd",
    "oy",
    "plc",
    "s a",
    "s c",
    "s r o",
    "sa",
    "sp j",
    "sp k",
    "sp z o o",
    "sp z oo",
    "sp zoo",
    "spolka akcyjna",
    "spolka z o o",
    "spolka z ograniczona odpowiedzialnoscia",
)
REGIONS = (
    "cee",
    "emea",
    "europe",
    "germany",
    "global",
    "international",
    "poland",
    "polska",
    "uk",
    "usa",
)

# Words that introduce a branch name, as in "Acme oddział w Łodzi".
BRANCH_WORDS = ("branch", "filia", "oddzial")

_COMPANY_SUFFIX_PATTERN = "(?: (?:{}))*(?: (?:{})(?: .*)?)?$".format(
    "|".join(LEGAL_FORMS + REGIONS), "|".join(BRANCH_WORDS)
)


def build_company_profiles(offers: DataFrame) -> DataFrame:
    """Summarize each company's offer and location counts, dates, remote share, salary disclosure and top technology."""
    offer_facts = materialize(
        parse_offers(offers).select(
            "company",
            nullif("location", lit("")).alias("location"),
            "date_add",
            col("operating_mode").eqNullSafe("remote").alias("is_remote"),
            exists("salary", is_priced).alias("discloses"),
            technology_names().alias("technologies"),
        )
    )
    profiles = offer_facts.groupBy("company").agg(
        count("*").alias("total_offers"),
        count_distinct("location").alias("locations"),
        F.min("date_add").alias("first_published"),
        F.max("date_add").alias("last_published"),
        (count_if("is_remote") / count("*")).alias("remote_share"),
        (count_if("discloses") / count("*")).alias("disclosed_share"),
    )
    top_technologies = (
        offer_facts.select("company", explode("technologies").alias("technology"))
        .groupBy("company", "technology")
        .agg(count("*").alias("offers"))
        .groupBy("company")
        .agg(
            min_by("technology", struct(-col("offers"), "technology")).alias(
                "top_technology"
            )
        )
    )
    return profiles.join(top_technologies, "company", "left")


def normalize_company_name(company: Column) -> Column:
    """Lowercase a company name and strip its accents, punctuation, spaces, legal form and branch suffix."""
    normalized = replace(
        regexp_replace(
            array_join(plain_words(company), " "), _COMPANY_SUFFIX_PATTERN, ""
        ),
        lit(" "),
    )
    return coalesce(nullif(normalized, lit("")), company)


def company_aliases(
    offers: DataFrame, min_typo_length: int = 7, min_frequency_ratio: int = 5
) -> DataFrame:
    """Map every `company` value to its canonical `employer`, which is that employer's most frequent spelling.

    Values with the same `normalize_company_name` result are the same employer. A normalized name is also treated
    as a typo of one that is a single edit away, has at least `min_typo_length` characters and is at least
    `min_frequency_ratio` times as frequent. Two well-established names therefore stay separate, however similar.
    `matched_by` is `same`, `form` or `typo`.
    """
    raw_names = materialize(
        offers.filter(isnotnull("company"))
        .groupBy("company")
        .agg(count("*").alias("total_rows"))
        .withColumn("core", normalize_company_name(col("company")))
    )
    normalized_names = materialize(
        raw_names.groupBy("core").agg(
            F.sum("total_rows").alias("core_rows"),
            min_by("company", struct(-col("total_rows"), "company")).alias(
                "usual_text"
            ),
        )
    )
    resolved = materialize(
        normalized_names.join(
            _find_typo_corrections(
                normalized_names, min_typo_length, min_frequency_ratio
            ),
            "core",
            "left",
        ).select(
            "core",
            "core_rows",
            coalesce("meant_text", "usual_text").alias("employer"),
            isnotnull("meant_text").alias("is_typo"),
        )
    )
    employers = resolved.groupBy("employer").agg(
        F.sum("core_rows").alias("employer_rows")
    )
    matched_by = (
        when(col("is_typo"), "typo")
        .when(col("company") == col("employer"), "same")
        .otherwise("form")
    )
    return lookup(raw_names.join(resolved, "core"), employers, ["employer"]).select(
        "company",
        "employer",
        matched_by.alias("matched_by"),
        "total_rows",
        "employer_rows",
    )


def with_employer_names(offers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace `company` with its employer from `company_aliases`, so its offers are merged and counted together."""
    name_mapping = aliases.filter(col("company") != col("employer")).select(
        "company", "employer"
    )
    resolved = lookup(offers, name_mapping, ["company"], "left").withColumn(
        "company", coalesce("employer", "company")
    )
    return resolved.select(*offers.columns)


def offers_by_employer(offers: DataFrame) -> DataFrame:
    """Count each employer's `spellings`, its offers deduplicated by exact name, and its `total_offers` across spellings.

    An offer listed under two spellings counts once in the total. As in every merge, rows with a null location
    are not deduplicated.
    """
    vacancy_key = ["title", "location", "category"]
    row_counts = offers.groupBy("company", *vacancy_key).agg(count("*").alias("rows"))
    aliases = materialize(company_aliases(offers))
    has_null_location = isnull("location")
    offer_counts = (
        lookup(
            materialize(row_counts), aliases.select("company", "employer"), ["company"]
        )
        .groupBy("employer", *vacancy_key)
        .agg(F.sum(when(has_null_location, col("rows")).otherwise(1)).alias("listed"))
        .groupBy("employer")
        .agg(
            F.sum("listed").alias("offers_by_name"),
            F.sum(when(has_null_location, col("listed")).otherwise(1)).alias(
                "total_offers"
            ),
        )
    )
    return (
        aliases.groupBy("employer")
        .agg(count("*").alias("spellings"))
        .join(offer_counts, "employer")
    )


def _find_typo_corrections(
    normalized_names: DataFrame, min_length: int, min_frequency_ratio: int
) -> DataFrame:
    """Return typo corrections as `(core, meant_text)`, using symmetric-delete blocking.

    Names one edit apart become equal after deleting at most one character from each. These deletion variants are
    the blocking keys, and each name is compared only with the most frequent name in each of its blocks.
    """
    normalized = col("core")
    candidate = col("meant")
    blocking_keys = transform(
        sequence(lit(1), length(normalized) + 1),
        lambda position: xxhash64(overlay(normalized, lit(""), position, 1)),
    )
    blocked_names = normalized_names.filter(
        length(normalized) >= min_length - 1
    ).withColumn("file", explode(array_distinct(blocking_keys)))
    candidate_struct = struct(
        col("core_rows").alias("meant_rows"),
        normalized.alias("meant"),
        col("usual_text").alias("meant_text"),
    )
    top_candidates = blocked_names.groupBy("file").agg(
        F.max(candidate_struct).alias("leader"), count("*").alias("names")
    )

    def sort_characters(name: Column) -> Column:
        return sort_array(split(name, ""))

    def extract_digits(name: Column) -> Column:
        return regexp_replace(name, r"\D", "")

    is_single_edit = (levenshtein(normalized, candidate, 1) == 1) | (
        sort_characters(normalized) == sort_characters(candidate)
    )
    typos = materialize(
        lookup(
            blocked_names,
            top_candidates.filter(col("names") > 1).select("file", "leader.*"),
            ["file"],
        )
        .filter(
            (col("meant_rows") >= min_frequency_ratio * col("core_rows"))
            & (length(candidate) >= min_length)
        )
        .filter(
            (normalized != candidate)
            & is_single_edit
            & (extract_digits(normalized) == extract_digits(candidate))
        )
        .groupBy("core")
        .agg(F.max(struct("meant_rows", "meant", "meant_text")).alias("best"))
        .select("core", "best.meant", "best.meant_text")
    )
    # Drop chained corrections: a typo of a typo is two edits from the real name, too far for a reliable match.
    return typos.join(
        typos.select(normalized.alias("meant")), "meant", "left_anti"
    ).drop("meant")
