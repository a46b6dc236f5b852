"""Catalog for looking up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pulsemill.plans.learning import queries as learning
from pulsemill.plans.monitoring import queries as monitoring
from pulsemill.plans.quality import queries as quality
from pulsemill.plans.reports import queries as reports
from pulsemill.plans.steps import queries as steps
from pulsemill.plans.streams import queries as streams
from pulsemill.plans.upkeep import queries as upkeep

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (reports, streams, quality, upkeep, monitoring, learning, steps)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
