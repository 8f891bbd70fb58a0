"""Shared fixtures for the Spark session, test datasets and cached query results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from phrasemill.catalog import all_queries
from phrasemill.functions.text import TextPreprocessor
from phrasemill.session import build_session
from tests import odd_tables
from tests.brute_force import ReferenceTables

pytest.register_assert_rewrite("tests.compare")


class QueryResultCache:
    """Runs catalog queries against one data directory and caches their results."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = data_dir
        self.tables = ReferenceTables(data_dir)
        self._spark = spark
        self._results: dict[str, Future] = {}

    def compute(self, names: Iterable[str]) -> None:
        """Run uncached queries concurrently, since planning dominates runtime on small data."""
        queries = all_queries()

        def run_query(name: str) -> pa.Table:
            return queries[name].run(self._spark, self.folder).toArrow()

        with ThreadPoolExecutor(4) as pool:
            self._results |= {
                n: pool.submit(run_query, n) for n in names if n not in self._results
            }

    def table(self, name: str) -> pa.Table:
        self.compute([name])
        return self._results[name].result()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving, because results must not depend on the session zone.
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        # Thousands of tiny jobs do not benefit from the optimizing JIT compiler or heap growth.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC -Xmn800m"
        ),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the session configuration for one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def text() -> TextPreprocessor:
    return TextPreprocessor.for_posts(odd_tables.STOP_WORDS)


@pytest.fixture(scope="session")
def sample(spark: SparkSession) -> QueryResultCache:
    """Query results for a dataset with thousands of realistic rows."""
    return QueryResultCache(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> QueryResultCache:
    """Query results for a dataset with hundreds of edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    return QueryResultCache(
        spark, odd_tables.write_folder(data_dir, **odd_tables.tables())
    )


@pytest.fixture(scope="session")
def empty(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> QueryResultCache:
    """Query results for an empty dataset."""
    return QueryResultCache(
        spark, odd_tables.write_folder(tmp_path_factory.mktemp("empty"))
    )
