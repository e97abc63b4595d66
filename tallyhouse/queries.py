"""Registry of all queries that run on a directory of captured tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.code import queries as code
from tallyhouse.plans.demand import queries as demand
from tallyhouse.plans.loads import queries as loads
from tallyhouse.plans.retail import queries as retail
from tallyhouse.plans.steps import code as code_steps
from tallyhouse.plans.steps import files as file_steps
from tallyhouse.plans.steps import sales as sales_steps
from tallyhouse.plans.wines import queries as wines
from tallyhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            loads,
            wines,
            retail,
            demand,
            code,
            streams,
            file_steps,
            sales_steps,
            code_steps,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
