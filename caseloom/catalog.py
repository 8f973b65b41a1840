"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "marts", "audits", "reports", "linkage", "streaming", "learning")


def all_queries() -> dict[str, Query]:
    """Return, by name, all public functions whose first parameters are `spark` and `source_dir`."""
    queries = {}
    for package in (importlib.import_module(f"caseloom.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and not name.startswith("_")
                    and _is_query(member)
                ):
                    queries[name] = member
    return queries


def _is_query(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
