"""Strict parsing of JSON with mixed-type fields, built on `from_json`.

`from_json` ignores trailing text and discards a whole array if one element has the wrong type. `parse` requires
the entire input to be well formed, and a type mismatch nulls only the affected field or element.

The leaves of a parsed document are *values*, to be read with `as_text` or `as_number`. Spark returns JSON strings
unquoted, which makes the string "[1]" indistinguishable from the array [1], and it reformats numbers such as 1.50.
Where that could matter, these values are tagged with a type marker before parsing, which `as_text` strips.
"""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    from_json,
    lit,
    map_contains_key,
    regexp_replace,
    size,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from offerlake.functions.arrays import evaluate_once

VALUE = StringType()

# Disable Spark's non-standard JSON extensions.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, which the standard reserves for internal use.
_TYPE_MARKER = "\ufdd0"
# The next character determines the marker's meaning: `!` escapes a literal marker, `#` ends a number that was
# quoted before parsing, and anything else is the start of an ambiguous string.
_TYPE_MARKER_PATTERN = (
    rf'({_TYPE_MARKER})!|"([^"{_TYPE_MARKER}]*){_TYPE_MARKER}#"|{_TYPE_MARKER}#?'
)
_LITERAL_MARKER_PATTERN = (
    rf"[\\{_TYPE_MARKER}](?:(?<={_TYPE_MARKER})|(?<!\\\\)(?:\\\\)*+u[fF][dD][dD]0)"
)

# Matches an unescaped quote followed by the start of another JSON type, or by an escape that may encode one.
# Neither can follow a closing quote, so a match is always an opening quote.
_AMBIGUOUS_QUOTE_PATTERN = (
    r'"(?=[-0-9\[{]|true"|false"|\\u00(?:2[dD]|3\d|[57][bB]))(?<!\\")'
)

# Group 2 captures the next number outside a string that has a fraction or exponent; group 1 is the preceding text.
_INEXACT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+)(?!\s*:)"
)
# Detects the few documents that may contain a number Spark would reformat.
_REFORMATTED_NUMBER_PATTERN = (
    r"[.eE](?<=\d.)(?:(?<!\.)[-+]?\d{1,3}|\d+0|\d{9,}|000\d+|(?<=\d{8}.)\d+)\s*[,\]}]"
)

_NUMBER_PATTERN = rf"^(?:{_TYPE_MARKER}?-?\d+(?:\.\d+)?|[-+.\deE]+{_TYPE_MARKER}#)\z"

# A random key, so that input data can't spoof it.
_SENTINEL = secrets.token_urlsafe(6)


def object_schema(*value_fields: str, **nested_fields: DataType) -> StructType:
    """Build an object schema with the given fields. Other keys are ignored; duplicate keys take the last value."""
    return StructType(
        [
            StructField(name, dtype)
            for name, dtype in (
                dict.fromkeys(value_fields, VALUE) | nested_fields
            ).items()
        ]
    )


def map_schema(value_type: DataType) -> MapType:
    """Build a map schema for an object with arbitrary keys. Keys are encoded like leaf values and may repeat."""
    return MapType(VALUE, value_type)


def array_schema(element_type: DataType) -> ArrayType:
    return ArrayType(element_type)


def parse(text: Column, schema: DataType, keep_types: bool = False) -> Column:
    """Parse JSON with a schema, or return null if malformed. Values that aren't the expected array or object are null.

    Nearly all documents match the schema and need a single pass. The rest fall back to parsing level by level.

    :param keep_types: preserve the type information that `type_name` needs, at the cost of an extra pass.
    """
    marked = regexp_replace(
        regexp_replace(text, _LITERAL_MARKER_PATTERN, "$0!"),
        _AMBIGUOUS_QUOTE_PATTERN,
        f'"{_TYPE_MARKER}',
    )
    marked = regexp_replace(marked, _INEXACT_NUMBER_PATTERN, f'$1"$2{_TYPE_MARKER}#"')
    needs_markers = (
        text.rlike(_REFORMATTED_NUMBER_PATTERN)
        | text.contains(_TYPE_MARKER)
        | text.contains("\\uf")
        | text.contains("\\uF")
    )
    unambiguous = marked if keep_types else when(needs_markers, marked).otherwise(text)
    return coalesce(
        _parse_strict(unambiguous, schema),
        _coerce_to_schema(_parse_strict(marked, VALUE), schema),
    )


def as_text(value: Column) -> Column:
    """Return a string's content, or the JSON text of any other non-null value."""
    return when(
        value.contains(_TYPE_MARKER),
        regexp_replace(value, _TYPE_MARKER_PATTERN, "$1$2"),
    ).otherwise(value)


def as_number(value: Column) -> Column:
    """Cast a JSON number, or a string of ASCII digits with an optional minus sign and fraction, to a double."""
    return when(
        value.rlike(_NUMBER_PATTERN),
        btrim(value, lit(f"{_TYPE_MARKER}#")).try_cast("double"),
    )


def type_name(value: Column) -> Column:
    """Return the JSON type of a value: null, object, array, boolean, number or string."""
    return (
        when(value.isNull(), "null")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(
            F.ascii(value).between(ord("0"), ord("9")) | value.startswith("-"), "number"
        )
        .otherwise("string")
    )


def _parse_strict(text: Column, schema: DataType) -> Column:
    """Parse the text, returning null unless it is exactly one JSON document that fully matches the schema.

    To detect trailing text, the input is wrapped as the first value of an object whose only other key must be
    the sentinel.
    """
    wrapper_schema = (
        StructType().add(_SENTINEL, map_schema(schema)).add("fault", "string")
    )
    options = STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"}
    prefix = '{"%s":{"":' % _SENTINEL
    suffix = ',"%s":null}}' % _SENTINEL
    wrapped = from_json(concat(lit(prefix), text, lit(suffix)), wrapper_schema, options)

    def unwrap(parsed: Column) -> Column:
        members = parsed[_SENTINEL]
        return when(
            parsed["fault"].isNull()
            & (size(members) == 2)
            & map_contains_key(members, _SENTINEL),
            members[""],
        )

    return evaluate_once(wrapped, unwrap)


def _coerce_to_schema(value: Column, schema: DataType) -> Column:
    if isinstance(schema, ArrayType):
        elements = when(value.startswith("["), from_json(value, array_schema(VALUE)))
        return transform(
            elements, lambda element: _coerce_to_schema(element, schema.elementType)
        )
    if isinstance(schema, MapType):
        members = when(value.startswith("{"), from_json(value, map_schema(VALUE)))
        return transform_values(
            members, lambda _, member: _coerce_to_schema(member, schema.valueType)
        )
    if not isinstance(schema, StructType):
        return value

    def coerce_fields(flat: Column) -> Column:
        return when(
            flat.isNotNull(),
            struct(
                [
                    _coerce_to_schema(flat[f.name], f.dataType).alias(f.name)
                    for f in schema
                ]
            ),
        )

    flat_schema = object_schema(*schema.names)
    members = when(value.startswith("{"), from_json(value, flat_schema))
    return members if schema == flat_schema else evaluate_once(members, coerce_fields)
