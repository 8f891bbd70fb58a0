"""A store of Parquet tables with atomic multi-table commits.

Each commit writes to a new folder and becomes visible only once its marker file exists. Nothing
is overwritten or deleted, so a job that fails midway leaves the previous state readable and can
safely be rerun::

    <path>/00000000-full-1f0c.../<table>/      full snapshot of each table
    <path>/00000001-changes1-9a7e.../<table>/  changes to merge on read
    <path>/_published/<folder name>            commit markers

Keyed tables are hash-partitioned and sorted by key, so that lookups can skip partitions and row
groups. A store supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from phrasemill.operators.joins import join_dimension
from phrasemill.operators.relational import create_empty_df
from phrasemill.sources import shards
from phrasemill.sources.filesystem import HadoopPath

_MARKER_DIR = "_published"
_FULL = "full"
_CHANGES = "changes"
_VERSION = "_version"


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. Its ``keys`` need not be unique."""

    schema: str
    keys: Sequence[str] = ()

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Append all subsequent changes to the latest snapshot."""
        return snapshot.unionByName(changes.drop(_VERSION))


@dataclass(frozen=True)
class UpsertTable:
    """A table with one row per key, whose changes are applied as upserts."""

    schema: str
    keys: Sequence[str]

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Upsert the latest change for each key into the snapshot."""
        latest_row = max_by(struct(*snapshot.columns), _VERSION).alias("row")
        upserts = changes.groupBy(*self.keys).agg(latest_row).select("row.*")
        return join_dimension(
            snapshot, changes.select(*self.keys), self.keys, "anti"
        ).unionByName(upserts)


@dataclass(frozen=True)
class AggregateTable:
    """A table of totals per key, whose changes are increments. All-zero rows are dropped.

    Set ``found_by`` to the lookup keys if lookups use only a subset of ``keys``.
    """

    schema: str
    keys: Sequence[str]
    found_by: Sequence[str] = ()

    def merge(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Add all subsequent changes to the totals in the latest snapshot."""
        return self.add_up(snapshot.unionByName(changes.drop(_VERSION)))

    def add_up(self, df: DataFrame) -> DataFrame:
        """Sum the non-key columns by key, dropping keys whose totals are all zero."""
        value_cols = [name for name in df.columns if name not in self.keys]
        totals = df.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )
        return totals.where(" OR ".join(f"`{name}` <> 0" for name in value_cols))


TableKind = AppendTable | UpsertTable | AggregateTable


@dataclass(frozen=True, order=True)
class _Commit:
    version: int
    is_full: bool
    span: int
    folder: str
    label: str


class TableStore:
    """A folder of named tables. ``kinds`` describes those that receive incremental updates.

    Compaction runs once about ``compact_after`` change commits accumulate. It merges them with
    each other, or into a new snapshot once they reach a quarter of the snapshot's size. Tables of
    up to ``small_bytes`` are not worth pruning before a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        kinds: Mapping[str, TableKind] | None = None,
        compact_after: int = 32,
        small_bytes: int = 32 << 20,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._kinds = dict(kinds or {})
        self._compact_after = compact_after
        self._small_bytes = small_bytes
        self._schemas: dict[str, StructType] = {}
        self._bytes_in = lru_cache(1024)(
            lambda folder: HadoopPath(spark, folder).size()
        )

    def version(self) -> int:
        """Return the latest committed version, starting at 0, or -1 if there are no commits."""
        return max((commit.version for commit in self._published()), default=-1)

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self._published())

    def read(self, name: str) -> DataFrame:
        """Read the table as of the latest commit. Later commits do not affect the result."""
        snapshot, changes = self._scan(name)
        snapshot = shards.drop_shard_columns(snapshot)
        return (
            snapshot if changes is None else self._kinds[name].merge(snapshot, changes)
        )

    def read_for(
        self, name: str, lookup_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Read a superset of the rows whose ``keys`` occur in ``lookup_df``, for use in a join."""
        if self._size(self._current(), name) <= self._small_bytes:
            return self.read(name)
        snapshot, changes = self._scan(name)
        prune = shards.build_pruning_filter(snapshot, lookup_df, keys)
        if changes is None:
            return prune(snapshot)
        kind = self._kinds[name]
        # Prune changes only on key columns: updating any other column can make a row stop matching.
        return kind.merge(
            prune(snapshot), prune(changes) if set(keys) <= set(kind.keys) else changes
        )

    def last_changes(self, name: str) -> DataFrame:
        """Read the rows that the latest ``update`` wrote to the table."""
        last_update = max(commit for commit in self._published() if commit.span == 1)
        reader = self.spark.read.schema(self._kinds[name].schema)
        return reader.parquet(f"{self.path}/{last_update.folder}/{name}")

    def names(self) -> list[str]:
        """List the tables in the latest snapshot."""
        return sorted(HadoopPath(self.spark, self.location("")).names())

    def location(self, name: str) -> str:
        """Return the plain Parquet folder of the table's latest snapshot, for external tools."""
        commits = self._current()
        if not commits or not commits[0].is_full:
            raise FileNotFoundError(
                f"No complete tables have been published in {self.path}."
            )
        return f"{self.path}/{commits[0].folder}/{name}"

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Commit ``tables`` as a new full snapshot, with optional lookup ``keys`` per table."""
        self._publish(tables, self.version() + 1, keys=keys)

    def update(self, changes: Mapping[str, DataFrame], label: str = "") -> None:
        """Commit changes to every table; a ``label`` lets ``has`` identify the commit later."""
        if changes.keys() != self._kinds.keys():
            raise ValueError(
                f"Expected changes for {sorted(self._kinds)}, got {sorted(changes)}."
            )
        version = self.version() + 1
        version_col = lit(version).cast("long")
        versioned = {
            name: df.withColumn(_VERSION, version_col) for name, df in changes.items()
        }
        self._publish(versioned, version, label, span=1)

        commits = self._current()
        pending = [commit for commit in commits if not commit.is_full]
        if len(pending) < self._compact_after:
            return
        if 5 * self._size(pending) >= self._size(commits):
            self.compact()
        elif len(pending) > 1:
            # Skip leading commits larger than all later ones combined to limit write amplification.
            while len(pending) > 2 and self._size(pending[:1]) > self._size(
                pending[1:]
            ):
                del pending[0]
            compacted = {name: self._changes(pending, name) for name in self._kinds}
            self._publish(
                compacted, version, label, span=sum(commit.span for commit in pending)
            )

    def compact(self) -> None:
        """Write a merged snapshot to avoid merging on read. The version is unchanged."""
        latest = self._published()[-1]
        self._publish(
            {name: self.read(name) for name in self._kinds},
            latest.version,
            latest.label,
        )

    def unused_paths(self) -> list[str]:
        """List the markers and folders of superseded or incomplete commits.

        A retention job may delete them while nothing else is using the store.
        """
        active_folders = {commit.folder for commit in self._current()}
        return [
            f"{parent}/{name}"
            for parent in (f"{self.path}/{_MARKER_DIR}", self.path)
            for name in sorted(HadoopPath(self.spark, parent).names())
            if _parse_commit(name) and name not in active_folders
        ]

    def _scan(self, name: str) -> tuple[DataFrame, DataFrame | None]:
        """Return the table's latest snapshot and its subsequent changes, if any."""
        commits = self._current()
        pending = [commit for commit in commits if not commit.is_full]
        if pending and name not in self._kinds:
            raise ValueError(
                f"{self.path} has changes; read it with the job that writes it."
            )
        if name in self._kinds and pending == commits:
            snapshot = create_empty_df(self.spark, self._kinds[name].schema)
        else:
            location = (
                f"{self.path}/{commits[0].folder}/{name}"
                if commits
                else self.location(name)
            )
            snapshot = self.spark.read.load(
                location, "parquet", self._schemas.get(location)
            )
        return snapshot, self._changes(pending, name) if pending else None

    def _changes(self, commits: Sequence[_Commit], name: str) -> DataFrame:
        reader = self.spark.read.schema(f"{self._kinds[name].schema}, {_VERSION} long")
        return reader.parquet(
            *(f"{self.path}/{commit.folder}/{name}" for commit in commits)
        )

    def _size(self, commits: Sequence[_Commit], name: str = "") -> int:
        return sum(
            self._bytes_in(f"{self.path}/{commit.folder}/{name}") for commit in commits
        )

    def _published(self) -> list[_Commit]:
        markers = HadoopPath(self.spark, f"{self.path}/{_MARKER_DIR}").names()
        return sorted(filter(None, map(_parse_commit, markers)))

    def _current(self) -> list[_Commit]:
        active = []
        for commit in reversed(self._published()):
            if not active or commit.version <= active[-1].version - active[-1].span:
                active.append(commit)
                if commit.is_full:
                    break
        return active[::-1]

    def _publish(
        self,
        tables: Mapping[str, DataFrame],
        version: int,
        label: str = "",
        span: int = 0,
        keys: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Commit the changes of ``span`` updates up to ``version``, or a snapshot if ``span=0``."""
        commit_type = f"{_CHANGES}{span}" if span else _FULL
        folder = (
            f"{version:08d}-{commit_type}-{uuid.uuid4().hex[:12]}-{label}".removesuffix(
                "-"
            )
        )
        keys = {
            **{name: _shard_keys(kind) for name, kind in self._kinds.items()},
            **(keys or {}),
        }

        def write_table(name: str) -> None:
            location = f"{self.path}/{folder}/{name}"
            if span:
                shards.write_sorted(tables[name], location, keys[name])
            else:
                self._schemas[location] = shards.write(
                    tables[name], location, keys.get(name, ())
                )

        # Each thread needs its own copy of the caller's job group and tags.
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_table), n)
                for n in tables
            ]
        for future in futures:
            future.result()
        HadoopPath(
            self.spark, f"{self.path}/{_MARKER_DIR}/{folder}"
        ).create_empty_file()


def _shard_keys(kind: TableKind) -> Sequence[str]:
    return (
        kind.found_by
        if isinstance(kind, AggregateTable) and kind.found_by
        else kind.keys
    )


def _parse_commit(folder: str) -> _Commit | None:
    match = re.fullmatch(rf"(\d+)-(?:{_FULL}|{_CHANGES}(\d*))-[0-9a-f]+-?(.*)", folder)
    if match is None:
        return None
    is_full = match[2] is None
    return _Commit(
        int(match[1]), is_full, 0 if is_full else int(match[2] or 1), folder, match[3]
    )
