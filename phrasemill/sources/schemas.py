"""Input table schemas and validation of required columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

POST_TYPES = {
    "post_id": "bigint",
    "handle": "string",
    "text": "string",
    "time": "string",
    "is_retweet": "string",
    "retweet_count": "int",
    "favorite_count": "int",
}
POST_COLUMNS = tuple(POST_TYPES)

POSTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POST_TYPES.items()
)
POST_FEED_SCHEMA = f"fetch_id bigint, fetched_at timestamp, {POSTS_SCHEMA}"
REVIEWS_SCHEMA = (
    "review_id bigint, product_id bigint, reviewer_id bigint, rating double, review string,"
    " reviewed_at timestamp"
)
PRODUCT_FEEDBACK_SCHEMA = (
    "feedback_id bigint, product_id bigint, feedback string, submitted_at timestamp"
)

# Feed columns that order the versions of a post from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def require_columns(
    df: DataFrame, required: Mapping[str, type[DataType]], source: str
) -> None:
    """Raise one ``SchemaError`` listing all required columns that are missing or wrongly typed."""
    actual_types = {field.name: field.dataType for field in df.schema}
    problems = []
    for name, expected_type in required.items():
        if name not in actual_types:
            problems.append(f"column '{name}' is missing")
        elif not isinstance(actual_types[name], expected_type):
            actual_type = actual_types[name].simpleString()
            problems.append(
                f"column '{name}' is {actual_type}, expected {expected_type.typeName()}"
            )
    if problems:
        raise SchemaError(f"Cannot use {source}: {'; '.join(problems)}.")
