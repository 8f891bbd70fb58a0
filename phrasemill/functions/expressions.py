"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, from_json, lit, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name or expression to a ``Column``."""
    return col(value) if isinstance(value, str) else value


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def bind(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark inlines an expression wherever it is referenced, including inside array lambdas, so a
    text could otherwise be re-tokenized once per token.
    """
    return transform(array(value), func)[0]


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sent to the JVM as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def sql_string(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
    return f"'{escaped}'"
