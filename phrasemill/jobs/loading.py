"""Load and validate raw inputs, routing invalid records to a quarantine table.

Each run overwrites both tables, so loads are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import NumericType, StringType

from phrasemill.functions.measures import is_valid_rating
from phrasemill.functions.text import is_blank
from phrasemill.sources.exports import read_post_records
from phrasemill.sources.mixed_exports import read_by_header
from phrasemill.sources.schemas import POST_COLUMNS, require_columns
from phrasemill.sources.store import TableStore
from phrasemill.sources.tables import cache_table, register_temp_view, read_parquet
from phrasemill.workspace import materialize


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet reviews, requiring a numeric ``rating`` and a string ``review`` column."""
    reviews = read_parquet(spark, path, spread_by="review_id")
    require_columns(reviews, {"rating": NumericType, "review": StringType}, path)
    return reviews


def load_reviews(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    view_name: str = "loaded_reviews",
) -> TableStore:
    """Write valid reviews to ``accepted`` and invalid reviews to ``quarantine``.

    Both tables have a ``status`` column. Accepted reviews are also registered as the temp view
    ``view_name``.
    """
    status = (
        when(isnull("rating"), "no_rating")
        .when(~is_valid_rating(), "bad_rating")
        .when(is_blank("review"), "no_text")
        .otherwise("ok")
    )
    reviews = read_reviews(spark, input_path).withColumn("status", status)
    is_valid = col("status") == "ok"
    return _publish(
        reviews.where(is_valid), reviews.where(~is_valid), output_path, view_name
    )


def load_posts(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    view_name: str = "loaded_posts",
    cache: bool = False,
) -> TableStore:
    """Load CSV exports, writing valid records to ``accepted`` and the rest to ``quarantine``.

    Both tables include the source ``file``; the quarantine adds ``problem`` and ``raw_text``.
    Accepted posts are also registered as the temp view ``view_name``, cached if ``cache`` is set.
    """
    records = materialize(read_post_records(spark, input_path))
    accepted = records.where("is_valid").select("file", *POST_COLUMNS)
    quarantine = records.where("NOT is_valid").select("file", "problem", "raw_text")
    store = _publish(accepted, quarantine, output_path, view_name)
    if cache:
        cache_table(spark.table(view_name))
    return store


def load_posts_by_header(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    view_name: str = "numbered_posts",
    cache: bool = False,
) -> TableStore:
    """Like ``load_posts``, but for files with differing schemas where ``post_id`` is optional.

    The ``accepted`` records get a consecutive ``row_id``, and extra columns are stored in a map,
    e.g. ``SELECT other_columns['lang']``. ``skipped_files`` lists files without a valid header.
    """
    store = TableStore(spark, output_path)
    store.replace(read_by_header(spark, input_path)._asdict())
    register_temp_view(store.read("accepted"), view_name)
    if cache:
        cache_table(spark.table(view_name))
    return store


def _publish(
    accepted: DataFrame, quarantine: DataFrame, output_path: str, view_name: str
) -> TableStore:
    store = TableStore(accepted.sparkSession, output_path)
    store.replace({"accepted": accepted, "quarantine": quarantine})
    register_temp_view(store.read("accepted"), view_name)
    return store
