"""Batch and streaming Parquet readers, and helpers for querying DataFrames as temp views."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark import StorageLevel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from phrasemill.functions.text import TextPreprocessor
from phrasemill.sources.filesystem import HadoopPath

# The stop word list is serialized with every task, so its size is capped.
MAX_STOP_WORDS = 50_000

# By default, the file source ignores files over a week older than the newest file it has seen.
FILES_NEVER_EXPIRE = "36500d"

_SMALL_SHARE_BYTES = 32 << 20


def read_parquet(
    spark: SparkSession, path: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory using its stored schema.

    Tokenizing costs far more than reading, so an input too small to give every core a split is
    repartitioned by the ``spread_by`` column. Larger inputs are not shuffled.
    """
    df = spark.read.parquet(path)
    if spread_by not in df.columns:
        return df
    cores = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < cores
        and HadoopPath(spark, path).size() < cores * _SMALL_SHARE_BYTES
    ):
        return df.repartition(cores, spread_by)
    return df


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read existing and newly arriving Parquet files at ``path`` as a stream."""
    if HadoopPath(spark, path).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.option("maxFileAge", FILES_NEVER_EXPIRE).parquet(path)


def read_stop_words(spark: SparkSession, path: str | None = None) -> tuple[str, ...]:
    """Read the ``word`` column of a Parquet table, defaulting to Spark's English stop words."""
    if path is None:
        return tuple(StopWordsRemover.loadDefaultStopWords("english"))
    word_rows = (
        spark.read.schema("word string").parquet(path).dropna().take(MAX_STOP_WORDS + 1)
    )
    if len(word_rows) > MAX_STOP_WORDS:
        raise ValueError(f"{path} is no stop list: it has over {MAX_STOP_WORDS} words.")
    return tuple(sorted(row.word for row in word_rows))


def cache_table(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK
) -> DataFrame:
    """Persist a DataFrame for repeated queries, by default in memory with spill to disk.

    Lineage is preserved, so partitions are recomputed if an executor is lost.
    """
    return rows.persist(level)


def register_temp_view(rows: DataFrame, name: str) -> DataFrame:
    """Register ``rows`` as the session-scoped temp view ``name`` and return the DataFrame."""
    rows.createOrReplaceTempView(name)
    return rows


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temp views and run ``query``, binding its ``:name`` parameters.

    Values are bound rather than interpolated into the SQL, so they need no escaping.
    """
    for name, df in tables.items():
        register_temp_view(df, name)
    return spark.sql(query, args=dict(parameters or {}))


class DataFolder:
    """A directory of tables stored as ``<name>.parquet``, including ``stop_words``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table without repartitioning."""
        return read_parquet(self.spark, self.path(name))

    def stream(self, name: str, schema: str) -> DataFrame:
        """Read the named table as a stream."""
        return stream_parquet(self.spark, self.path(name), schema)

    @property
    def posts(self) -> DataFrame:
        """The posts table, repartitioned if needed for parallel text processing."""
        return read_parquet(self.spark, self.path("posts"), spread_by="post_id")

    @property
    def reviews(self) -> DataFrame:
        """The reviews table, repartitioned if needed for parallel text processing."""
        return read_parquet(self.spark, self.path("reviews"), spread_by="review_id")

    @cached_property
    def stop_words(self) -> tuple[str, ...]:
        """The words in this directory's ``stop_words`` table."""
        return read_stop_words(self.spark, self.path("stop_words"))

    @property
    def post_text(self) -> TextPreprocessor:
        """The text preprocessor for posts."""
        return TextPreprocessor.for_posts(self.stop_words)

    @property
    def review_text(self) -> TextPreprocessor:
        """The text preprocessor for reviews and feedback."""
        return TextPreprocessor.for_reviews(self.stop_words)
