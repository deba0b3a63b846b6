"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    get,
    lit,
    reverse,
    size,
    sort_array,
    transform,
    try_element_at,
    when,
)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, no matter how often `func` references it.

    Spark doesn't eliminate common subexpressions across conditional branches or lambda functions.
    """
    return get(transform(array(expr), lambda value: func(value)), 0)


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first element matching the predicate, or null if there is none."""
    return get(F.filter(items, predicate), 0)


def deduplicate_by_name(items: Column, key_field: str) -> Column:
    """Deduplicate and sort structs by `key_field`, which must be their first field. Keep the last occurrence."""

    def drop_duplicates(structs: Column) -> Column:
        keys = structs[key_field]
        reversed_keys = reverse(keys)
        deduped = F.filter(
            structs,
            lambda item, i: array_position(reversed_keys, item[key_field])
            == size(structs) - i,
        )
        return when(
            (size(structs) > 1) & (size(array_distinct(keys)) < size(structs)), deduped
        ).otherwise(structs)

    return sort_array(evaluate_once(items, drop_duplicates))


def count_up_to(sorted_items: Column, value: Column, max_size: int) -> Column:
    """Count the elements <= `value` by binary search. The array must be ascending, with at most `max_size` elements."""
    steps = array(*[lit(1 << bit) for bit in reversed(range(max_size.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_items, count + step) <= value, count + step
        ).otherwise(count)

    return aggregate(steps, lit(0), advance)
