"""Built-in reports. Each is a function that takes a Spark session and an input table source."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from laketrail.plans import (
    coverage,
    feeds,
    incremental,
    logs,
    lookups,
    mapping,
    models,
    table_usage,
    upgrade,
)

TOPICS = [
    logs,
    feeds,
    lookups,
    mapping,
    coverage,
    table_usage,
    upgrade,
    incremental,
    models,
]


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return all report functions, keyed by name and ordered by topic."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
