"""Parse, validate and explode offers.

Offers come in two forms: raw, with the date, salary and skills as strings, and parsed. Every operator
accepts both. Parsing is lazy, so a query parses only the columns it reads.
"""

from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat_ws,
    explode,
    explode_outer,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from offerlake.functions.pay import is_comparable, midpoint, parse_salary
from offerlake.functions.skills import parse_tech_stack
from offerlake.functions.times import parse_time
from offerlake.schema import REQUIRED_COLUMNS

_PARSERS = {
    "date_add": parse_time,
    "salary": parse_salary,
    "tech_stack": parse_tech_stack,
}


@cache
def _parse_column(name: str) -> Column:
    return _PARSERS[name](col(name))


def parse_offers(offers: DataFrame, *columns: str) -> DataFrame:
    """Parse `date_add`, `salary` and `tech_stack`, or only the given columns, if they are still strings."""
    requested = columns or _PARSERS
    unparsed = [
        name
        for name, data_type in offers.dtypes
        if name in requested and data_type == "string"
    ]
    return (
        offers.withColumns({name: _parse_column(name) for name in unparsed})
        if unparsed
        else offers
    )


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns without letting predicate pushdown recompute them.

    The optimizer pushes a filter below a projection by inlining the projected expression. It can't push
    a filter on a generator's output, so the columns are produced by exploding a single-element array.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    computed = rows.withColumn("_computed", explode(array(values)))
    return computed.withColumns(
        {name: col("_computed")[name] for name in columns}
    ).drop("_computed")


def with_parsed_timestamp(offers: DataFrame) -> DataFrame:
    """Parse `date_add` to a timestamp once, regardless of how many filters reference it."""
    is_string = dict(offers.dtypes)["date_add"] == "string"
    return (
        with_pushdown_barrier(offers, date_add=_parse_column("date_add"))
        if is_string
        else offers
    )


def filter_dated_offers(offers: DataFrame) -> DataFrame:
    """Return the offers whose `date_add` is a valid timestamp."""
    return with_parsed_timestamp(offers).filter(isnotnull("date_add"))


def has_required_columns() -> Column:
    """Check that all required columns are non-null. Empty and blank strings pass."""
    return reduce(and_, [isnotnull(name) for name in REQUIRED_COLUMNS])


def missing_columns() -> Column:
    """Return the comma-separated names of the required columns that are null."""
    return concat_ws(",", *[when(isnull(name), name) for name in REQUIRED_COLUMNS])


def filter_valid_offers(offers: DataFrame) -> DataFrame:
    """Return the offers that have all required columns."""
    return offers.filter(has_required_columns())


def rejected(offers: DataFrame) -> DataFrame:
    """Return the offers that fail validation, with `missing_columns` added."""
    return offers.filter(~has_required_columns()).withColumn(
        "missing_columns", missing_columns()
    )


def explode_skills(offers: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per offer and skill, with the given columns, `technology` and `skill_level`."""
    # A plain `inline` makes the optimizer add a non-empty filter, which would parse the JSON two more times.
    exploded = parse_offers(offers, "tech_stack").select(
        *columns, inline_outer("tech_stack")
    )
    return exploded.filter(col("technology").isNotNull())


def explode_skills_with_offer_rows(
    offers: DataFrame, *columns: Column | str
) -> DataFrame:
    """Like `explode_skills`, but add a null-`technology` row per offer so one scan counts both skills and offers."""
    padded = array_append(coalesce("tech_stack", array()), lit(None))
    return parse_offers(offers, "tech_stack").select(*columns, inline(padded))


def technology_names() -> Column:
    """Return a parsed offer's sorted technologies, or an empty array if its tech stack is null."""
    return coalesce(col("tech_stack.technology"), array())


def explode_salaries(offers: DataFrame, *columns: str) -> DataFrame:
    """Return one row per disclosed B2B or permanent salary, with the given columns, its fields and its `midpoint`.

    Currencies are upper-cased and never converted.
    """
    entry = col("entry")
    return (
        parse_offers(offers, "salary")
        .select(*columns, explode_outer("salary").alias("entry"))
        .filter(is_comparable(entry))
        .select(
            *columns,
            "entry.contract",
            "entry.pay_from",
            "entry.pay_to",
            upper(entry["currency"]).alias("currency"),
            midpoint(entry).alias("midpoint"),
        )
    )
