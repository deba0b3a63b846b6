"""Skill expressions. A parsed tech stack is an array of skills, one per technology, sorted by technology."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    from_json,
    instr,
    length,
    lit,
    lower,
    map_entries,
    regexp_replace,
    struct,
    transform,
    when,
)

from offerlake.functions import json_values
from offerlake.functions.arrays import deduplicate_by_name
from offerlake.functions.text import WHITESPACE_PATTERN
from offerlake.schema import TECH_STACK_TYPE

# Labels used on offer pages for skill levels 1 to 5.
LEVEL_NAMES = ("nice to have", "junior", "regular", "advanced", "master")


def skill_struct(technology: Column, level: Column) -> Column:
    return struct(technology.alias("technology"), level.alias("skill_level"))


def skill_from_json(name: Column, level: Column) -> Column:
    """Build a skill struct from two JSON values. The level is truncated to an integer, or null if non-numeric."""
    return skill_struct(
        json_values.as_text(name), json_values.as_number(level).try_cast("int")
    )


def parse_tech_stack(text: Column) -> Column:
    """Parse a tech stack like `{"SQL": 3, "Go": 1}`; null if not a JSON object."""
    # Fast path: most stacks have only integer levels, which Spark parses twice as fast.
    # Requiring the first closing brace to be the last character rules out trailing text.
    int_levels = when(
        instr(text, "}") == length(text),
        from_json(text, "map<string,int>", json_values.STRICT_JSON_OPTIONS),
    )
    members = map_entries(
        json_values.parse(text, json_values.map_schema(json_values.VALUE))
    )
    skills = transform(
        members, lambda member: skill_from_json(member["key"], member["value"])
    )
    return deduplicate_by_name(
        coalesce(map_entries(int_levels).cast(TECH_STACK_TYPE), skills), "technology"
    )


def parse_skill_level(label: Column) -> Column:
    """Map a label to its numeric skill level, or 0 if it has no exact match in `LEVEL_NAMES`."""
    return array_position(lit(list(LEVEL_NAMES)), label).cast("int")


def spelling_family(technology: Column | str) -> Column:
    """Normalize a technology name to group spelling variants: `Node.js` matches `nodejs`, but `C` and `C#` differ."""
    return regexp_replace(lower(technology), f"[{WHITESPACE_PATTERN}._-]", "")
