"""Narrow transformations (no shuffle): projections, filters, derived columns and unions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from phrasemill.functions import measures
from phrasemill.functions.expressions import quoted_column


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.createDataFrame([], schema).limit(0)


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``column_mapping``. Names may contain any character."""
    return df.select(
        *(quoted_column(old).alias(new) for old, new in column_mapping.items())
    )


def where_equal(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. Matching is case- and whitespace-sensitive."""
    return df.where(col(column) == lit(value))


def where_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this keeps NaN."""
    return df.where(
        reduce(lambda a, b: a & b, (col(name).isNotNull() for name in columns))
    )


def filter_original_posts(df: DataFrame, repost_flag: str = "is_retweet") -> DataFrame:
    """Keep rows that are known not to be reposts."""
    return df.where(measures.is_original(repost_flag))


def with_label(
    df: DataFrame,
    rating: str = "rating",
    threshold: float = measures.MIN_POSITIVE_RATING,
) -> DataFrame:
    """Add ``is_positive``, which is true when the rating is at least ``threshold``."""
    return df.withColumn("is_positive", measures.is_positive(rating, threshold))


def with_popularity(
    df: DataFrame, favorites: str = "favorite_count", reposts: str = "retweet_count"
) -> DataFrame:
    """Add ``popularity``, the sum of favourites and reposts."""
    return df.withColumn("popularity", measures.popularity(favorites, reposts))


def prepend_constant_column(df: DataFrame, column: str, value: object) -> DataFrame:
    """Prepend a constant column, typically the source table name."""
    return df.select(lit(value).alias(column), "*")


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), others, first
    )
