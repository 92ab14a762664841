"""Discover named queries and parse their settings."""

import inspect
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from rostervault import plans

# A query takes a SparkSession and a data directory, plus keyword-only settings with defaults.
Query = Callable[..., DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    packages = [
        f"{plans.__name__}.{module_info.name}"
        for module_info in iter_modules(plans.__path__)
    ]
    modules = [
        import_module(f"{name}.queries")
        for name in (*packages, "rostervault.streaming")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def parse_settings(query: Query, assignments: Sequence[str]) -> dict[str, object]:
    """Parse strings such as ``size=20`` into keyword arguments, inferring types from defaults."""
    defaults = query.__kwdefaults__ or {}
    settings = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ValueError(
                f"{query.__name__} has no setting {name}; it has {valid_names}"
            )
        settings[name] = _parse_as_type_of(defaults[name], raw_value)
    return settings


def _parse_as_type_of(default: object, raw_value: str) -> object:
    if isinstance(default, tuple):
        return tuple(
            _parse_as_type_of(default[0], part) for part in raw_value.split(",")
        )
    return (
        date.fromisoformat(raw_value)
        if isinstance(default, date)
        else type(default)(raw_value)
    )
