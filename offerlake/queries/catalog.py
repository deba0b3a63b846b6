"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlake.queries import (
    dumps,
    employers,
    links,
    market,
    models,
    pages,
    salaries,
    streams,
    technologies,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        dumps,
        pages,
        links,
        upkeep,
        market,
        salaries,
        technologies,
        employers,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
