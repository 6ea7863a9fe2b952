"""Discovery of entrypoints: the queries, jobs and streams that can be run by name on an input directory."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

_PACKAGES = ("crossfoot.plans", "crossfoot.jobs", "crossfoot.streaming")

Entrypoint = Callable[..., DataFrame]


def discover_entrypoints() -> dict[str, Entrypoint]:
    """Return the public functions whose required parameters are exactly `(spark, data_dir)`, keyed by name."""
    entrypoints = {}
    for package in map(import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(func)
                    and func.__module__ == module_info.name
                    and _is_entrypoint(func)
                ):
                    entrypoints[name] = func
    return entrypoints


def _is_entrypoint(func: Callable) -> bool:
    parameters = inspect.signature(func).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not func.__name__.startswith("_")


def get_reference_sql(entrypoint: Entrypoint) -> str | None:
    """Return the DuckDB SQL equivalent of an entrypoint with default parameters, or None if it has none.

    The queries are written for clarity rather than scale, and the tests validate the Spark results against them.
    """
    sql_path = (
        Path(inspect.getfile(entrypoint)).parent / "sql" / f"{entrypoint.__name__}.sql"
    )
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
