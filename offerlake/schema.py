"""Column lists and explicit schemas. The library never infers a schema from data."""

from pyspark.sql.types import ArrayType, StructType

# Natural key: two rows describe the same offer if all of these columns are equal and non-null.
OFFER_KEY = ("title", "company", "location", "category")

OFFER_COLUMNS = (
    *OFFER_KEY,
    "position",
    "date_add",
    "salary",
    "experience",
    "employment",
    "operating_mode",
    "tech_stack",
    "link",
    "source",
)

# Dumps never include `position`, and pages provide it only if the site has a selector for it.
PORTAL_COLUMNS = tuple(name for name in OFFER_COLUMNS if name != "position")

# An offer with a null in any of these columns cannot be stored.
REQUIRED_COLUMNS = (
    "title",
    "company",
    "category",
    "experience",
    "employment",
    "operating_mode",
    "source",
)

# Maps each filterable column to the name of the filter that lists its selected values.
FACETS = {
    "category": "categories",
    "location": "locations",
    "position": "positions",
    "experience": "experiences",
    "operating_mode": "operating_modes",
}

SALARY_TYPE = ArrayType(
    StructType()
    .add("contract", "string")
    .add("pay_from", "double")
    .add("pay_to", "double")
    .add("currency", "string")
)
TECH_STACK_TYPE = ArrayType(
    StructType().add("technology", "string").add("skill_level", "integer")
)

_RAW_OFFER_DDL = ", ".join(f"{name} string" for name in OFFER_COLUMNS)
_FACET_ARRAYS_DDL = ", ".join(f"{name} array<string>" for name in FACETS.values())

INPUT_SCHEMAS = {
    "stored_offers": f"offer_id bigint, {_RAW_OFFER_DDL}",
    "offer_feed": f"arrival_id bigint, batch_id bigint, seen_at timestamp_ntz, {_RAW_OFFER_DDL}",
    "dump_files": "file_path string, content string",
    "saved_pages": "file_name string, html string",
    "page_fetches": "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string",
    "link_list": "line_no bigint, line_text string",
    "link_notes": "line_no bigint, line_text string",
    "site_selectors": "site string, site_rank int, field_name string, tag_name string, css_class string",
    "report_filters": f"filter_id bigint, date_from string, date_to string, {_FACET_ARRAYS_DDL}",
}
