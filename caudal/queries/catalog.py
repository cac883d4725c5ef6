"""Discovery of built-in queries and parsing of their parameters."""

import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from caudal.queries import (
    consumption,
    dashboards,
    leads,
    loads,
    network,
    regression,
    scoring,
    steps,
    zones,
)

_QUERY_MODULES = (
    zones,
    scoring,
    regression,
    consumption,
    network,
    dashboards,
    leads,
    loads,
    steps,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_query_parameters(
    query: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse strings like 'tariff=21.5' into query arguments, based on the type of each default.

    Dates and timestamps use ISO format, durations are in hours, and all other values are JSON.
    """
    _, _, *optional_params = inspect.signature(query).parameters.values()
    defaults = {parameter.name: parameter.default for parameter in optional_params}
    raw_values = dict(assignment.partition("=")[::2] for assignment in assignments)
    if unknown := sorted(raw_values.keys() - defaults.keys()):
        known = ", ".join(defaults) or "none"
        raise ValueError(
            f"{query.__name__} has no parameter {unknown[0]}; it has {known}"
        )
    return {
        name: _parse_parameter(defaults[name], value)
        for name, value in raw_values.items()
    }


def _parse_parameter(default: object, value: str) -> object:
    if isinstance(default, date):
        return type(default).fromisoformat(value)
    if isinstance(default, timedelta):
        return timedelta(hours=float(value))
    return (
        replace(default, **json.loads(value))
        if is_dataclass(default)
        else json.loads(value)
    )
