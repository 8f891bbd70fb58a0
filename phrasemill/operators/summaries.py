"""Column profiling: value counts and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, stddev_samp

from phrasemill.operators.ranking import sort_descending

_STATISTICS = {
    "count": count,
    "mean": avg,
    "stddev": stddev_samp,
    "min": F.min,
    "max": F.max,
}


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each value and its count ``n``, most frequent first. Null is listed with ``n`` = 0."""
    return sort_descending(
        df.groupBy(column).agg(count(column).alias("n")), "n", column
    )


def describe_numeric(df: DataFrame, column: str) -> DataFrame:
    """Return the count, mean, sample standard deviation, min and max as ``(summary, value)`` rows.

    Unlike ``DataFrame.describe``, the values are numbers rather than strings.
    """
    agg_exprs = [
        agg_func(column).cast("double").alias(name)
        for name, agg_func in _STATISTICS.items()
    ]
    return df.agg(*agg_exprs).unpivot([], list(_STATISTICS), "summary", "value")
