"""Registry of the built-in queries in ``phrasemill.plans``."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "reviews",
    "posts",
    "exports",
    "features",
    "similarity",
    "updates",
    "learning",
    "steps",
)


@dataclass(frozen=True)
class Query:
    """A query function and its one-line summary."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    queries = {}
    for module_name in _MODULES:
        module = importlib.import_module(f"phrasemill.plans.{module_name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                summary = (inspect.getdoc(function) or "").partition("\n")[0]
                queries[name] = Query(function, summary)
    return queries
