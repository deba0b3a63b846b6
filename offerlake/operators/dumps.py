"""Parse JSON dumps into offers. A dump is a `.json` file containing a single array of offer records."""

from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_entries,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from offerlake.functions.arrays import deduplicate_by_name
from offerlake.functions.json_values import (
    VALUE,
    as_text,
    array_schema,
    map_schema,
    object_schema,
    parse,
    type_name,
)
from offerlake.functions.pay import PAY_RANGE_SCHEMA, entry_from_json
from offerlake.functions.skills import skill_from_json
from offerlake.functions.times import parse_time
from offerlake.operators.merge import get_latest_versions
from offerlake.schema import OFFER_KEY, PORTAL_COLUMNS
from offerlake.session import materialize

# The string fields of a record.
TEXT_MEMBERS = (
    "id",
    "title",
    "company_name",
    "city",
    "marker_icon",
    "published_at",
    "experience_level",
    "workplace_type",
)

_DUMP_SCHEMA = array_schema(
    object_schema(
        *TEXT_MEMBERS,
        employment_types=array_schema(object_schema("type", salary=PAY_RANGE_SCHEMA)),
        skills=array_schema(object_schema("name", "level")),
    )
)

# Maps each offer column to the source field that is lowercased to populate it.
_LOWERCASE_FIELD_MAP = {
    "location": "city",
    "category": "marker_icon",
    "experience": "experience_level",
    "operating_mode": "workplace_type",
}

# Columns that identify a record and define its arrival order.
RECORD_KEY_COLUMNS = ("file_path", "record_no")


@dataclass(frozen=True)
class Portal:
    """The portal that published the dumps: its name, and the URL prefix used to build an offer's link from its id."""

    source: str = "jobs.example.com"
    link_prefix: str = "https://jobs.example.com/job-offer/"


def is_dump() -> Column:
    return col("file_path").endswith(".json")


def parse_dumps(files: DataFrame) -> DataFrame:
    """Parse the dumps in `(file_path, content)` into one row per element, or a single row for a dump without elements.

    Besides the record's fields, each row has a zero-based `record_no`, a `reason` and the `raw` text if it was
    rejected, and a `file_is_sound` flag. Files are validated before being exploded, so file-level validation
    needs no shuffle.
    """
    has_no_errors = array_size(array_compact("faults")) == 0
    elements = arrays_zip("records", "faults", "texts")
    record = col("element.records")
    is_bad_file = isnull("file_is_sound")
    return (
        files.filter(is_dump())
        .withColumn("records", _parse_records())
        .withColumn("faults", _get_record_errors())
        .withColumn("file_is_sound", has_no_errors)
        # Keep raw text only for files that are rejected or contain rejected records.
        .withColumn(
            "texts",
            coalesce(when(~col("file_is_sound"), _extract_element_texts()), array()),
        )
        .withColumn("content", when(is_bad_file, col("content")))
        .select(
            "file_path",
            "content",
            "file_is_sound",
            posexplode_outer(elements).alias("record_no", "element"),
        )
        .withColumn(
            "reason", when(is_bad_file, "bad_file").otherwise(col("element.faults"))
        )
        .select(
            *RECORD_KEY_COLUMNS,
            *[as_text(record[name]).alias(name) for name in TEXT_MEMBERS],
            record["employment_types"].alias("contracts"),
            record["skills"].alias("skills"),
            "reason",
            when(isnotnull("reason"), coalesce("content", "element.texts")).alias(
                "raw"
            ),
            coalesce("file_is_sound", lit(False)).alias("file_is_sound"),
        )
    )


def is_loadable(whole_files: bool = False) -> Column:
    """Check whether a `parse_dumps` row can be loaded. With `whole_files`, one invalid record rejects its entire file."""
    return isnotnull("record_no") & (
        col("file_is_sound") if whole_files else isnull("reason")
    )


def extract_raw_records(files: DataFrame) -> DataFrame:
    """Return every element that is a JSON object, valid or not, with its string fields and array sizes."""
    is_object = isnotnull("record_no") & ~col("reason").eqNullSafe("not_object")
    array_sizes = array_size("contracts").alias("contract_count"), array_size(
        "skills"
    ).alias("skill_count")
    return (
        parse_dumps(files)
        .filter(is_object)
        .select(*RECORD_KEY_COLUMNS, *TEXT_MEMBERS, *array_sizes)
    )


@cache
def offer_fields(portal: Portal = Portal()) -> dict[str, Column]:
    """Build typed offer columns for a `parse_dumps` row, without trimming. Duplicate contracts and skills keep the last entry."""
    empty_string = lit("")

    def get_contract_type(contract: Column) -> Column:
        return coalesce(as_text(contract["type"]), empty_string)

    def build_salary_entry(contract: Column) -> Column:
        return entry_from_json(get_contract_type(contract), contract["salary"])

    skills = transform(
        "skills", lambda skill: skill_from_json(skill["name"], skill["level"])
    )
    return {
        "company": col("company_name"),
        **{
            column: coalesce(lower(field), empty_string)
            for column, field in _LOWERCASE_FIELD_MAP.items()
        },
        "date_add": parse_time(col("published_at")),
        "salary": coalesce(
            deduplicate_by_name(transform("contracts", build_salary_entry), "contract"),
            array(),
        ),
        "employment": lower(concat_ws(", ", transform("contracts", get_contract_type))),
        "tech_stack": coalesce(deduplicate_by_name(skills, "technology"), array()),
        "link": concat_ws("", lit(portal.link_prefix), "id"),
        "source": lit(portal.source),
    }


def normalize_offers(
    files: DataFrame, portal: Portal = Portal(), whole_files: bool = False
) -> DataFrame:
    """Convert each valid record to a typed offer with its file path and position, keeping duplicates."""
    records = parse_dumps(files).filter(is_loadable(whole_files))
    return records.withColumns(offer_fields(portal)).select(
        *RECORD_KEY_COLUMNS, *PORTAL_COLUMNS
    )


def summarize_files(files: DataFrame) -> DataFrame:
    """Report each file's status, its record counts, and how many of its records a load would keep."""
    records = materialize(
        parse_dumps(files)
        .withColumns(offer_fields())
        .select(*RECORD_KEY_COLUMNS, *OFFER_KEY, "date_add", "reason", "file_is_sound")
    )
    loadable = records.filter(is_loadable(whole_files=True)).select(
        *RECORD_KEY_COLUMNS, *OFFER_KEY, "date_add"
    )
    latest_versions = get_latest_versions(loadable, RECORD_KEY_COLUMNS).select(
        "file_path", lit(True).alias("is_current")
    )
    combined = (
        records.select(*RECORD_KEY_COLUMNS, "reason")
        .unionByName(latest_versions, allowMissingColumns=True)
        .unionByName(
            files.filter(~is_dump()).select("file_path"), allowMissingColumns=True
        )
    )
    total_records = count("record_no")
    bad_records = count_if(col("reason") != "bad_file")
    status = (
        when(~is_dump(), "ignored")
        .when(count_if(col("reason") == "bad_file") > 0, "bad_file")
        .when(total_records == 0, "empty")
        .when(bad_records > 0, "bad_records")
        .otherwise("loaded")
    )
    return combined.groupBy("file_path").agg(
        status.alias("status"),
        total_records.alias("total_records"),
        bad_records.alias("bad_records"),
        count("is_current").alias("current_offers"),
    )


def summarize_schema_drift(files: DataFrame) -> DataFrame:
    """Count the records and files that contain each top-level field with each JSON type, per top-level folder."""

    def describe_field(field: Column) -> Column:
        name = as_text(field["key"])
        json_type = type_name(field["value"])
        return struct(name.alias("member_name"), json_type.alias("json_type"))

    records = parse(col("content"), array_schema(map_schema(VALUE)), keep_types=True)
    # A null sentinel field is appended to each record, so the same pass counts each folder's records.
    fields = deduplicate_by_name(
        transform(map_entries("record"), describe_field), "member_name"
    )
    folder = when(
        col("file_path").contains("/"), substring_index("file_path", "/", 1)
    ).otherwise("")
    counts = materialize(
        files.filter(is_dump())
        .select("file_path", explode(records).alias("record"))
        .select("file_path", inline(array_append(fields, lit(None))))
        .groupBy("file_path", "member_name", "json_type")
        .agg(count("*").alias("records"))
        .groupBy(folder.alias("folder"), "member_name", "json_type")
        .agg(F.sum("records").alias("records"), count("*").alias("files"))
    )
    folder_totals = counts.filter(isnull("member_name")).select(
        "folder", col("records").alias("all_records")
    )
    share = col("records") / col("all_records")
    return (
        counts.dropna()
        .join(folder_totals, "folder")
        .select(*counts.columns, share.alias("share"))
    )


@cache
def _parse_records() -> Column:
    return parse(col("content"), _DUMP_SCHEMA)


@cache
def _get_record_errors() -> Column:
    def get_error_reason(record: Column) -> Column:
        return (
            when(record.isNull(), "not_object")
            .when(record["title"].isNull(), "no_title")
            .when(record["company_name"].isNull(), "no_company")
            .when(
                exists(record["skills"], lambda skill: skill["name"].isNull()),
                "no_skill_name",
            )
        )

    return transform("records", get_error_reason)


@cache
def _extract_element_texts() -> Column:
    elements = parse(col("content"), array_schema(VALUE))
    return transform(elements, lambda element: coalesce(as_text(element), lit("null")))
