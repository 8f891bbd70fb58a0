"""Tables maintained incrementally from the post feed.

Each stores the required columns of every post's latest version alongside its derived tables. A
merge detects new posts and newer versions, then commits them atomically with the resulting changes
to the derived tables. Merges are therefore idempotent, batches can arrive in any order, and an
interrupted merge has no effect.
"""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from phrasemill.functions.text import TextPreprocessor
from phrasemill.operators.joins import join_dimension
from phrasemill.operators.phrases import explode_distinct_phrases, explode_phrases
from phrasemill.operators.relational import (
    filter_original_posts,
    where_not_null,
    with_popularity,
)
from phrasemill.operators.tfidf import IdfModel
from phrasemill.operators.versions import detect_changes, to_signed_deltas
from phrasemill.reports.engagement import TOP_POSTS, top_k_by_popularity
from phrasemill.sources.schemas import FETCH_ORDER, POST_COLUMNS, POST_TYPES
from phrasemill.sources.store import UpsertTable, TableStore, AggregateTable, TableKind
from phrasemill.workspace import materialize


class FeedTable:
    """Base class with the shared merge logic for feed tables.

    Subclasses declare the post ``columns`` they need and their ``derived`` tables, and override
    ``_effects`` to compute updates to those tables from the changed posts.
    """

    columns: ClassVar[tuple[str, ...]]
    derived: ClassVar[dict[str, TableKind]] = {}

    def __init__(self, spark: SparkSession, path: str, **store_options):
        columns_ddl = ", ".join(
            f"{name} {POST_TYPES[name]}" for name in ("post_id", *self.columns)
        )
        schema = (
            f"{columns_ddl}, fetched_at timestamp, fetch_id bigint, is_archived boolean"
        )
        table_kinds = {"posts": UpsertTable(schema, ["post_id"]), **self.derived}
        self.store = TableStore(spark, path, table_kinds, **store_options)

    def build(self, posts: DataFrame) -> None:
        """Rebuild all tables from archived posts. Any fetched version supersedes an archived one."""
        null_fetch_exprs = ["timestamp(NULL) AS fetched_at", "bigint(NULL) AS fetch_id"]
        archived = posts.selectExpr(
            "post_id", *self.columns, *null_fetch_exprs, "true AS is_archived"
        )
        row = struct(*archived.columns)
        inserts = archived.select(when(lit(False), row).alias("old"), row.alias("new"))
        self.store.replace({"posts": archived, **self._first_contents(inserts)})

    def merge(self, feed: DataFrame, label: str = "") -> DataFrame:
        """Upsert the feed and return the ``old`` and ``new`` version of each changed post."""
        incoming = feed.select("post_id", *self.columns, *FETCH_ORDER)
        existing = self.store.read_for("posts", incoming, ["post_id"])
        new_row = col("new").withField(
            "is_archived", coalesce("old.is_archived", lit(False))
        )
        changes = detect_changes(existing, incoming, "post_id", FETCH_ORDER).withColumn(
            "new", new_row
        )
        changes = materialize(changes)
        self.store.update(
            {"posts": changes.select("new.*"), **self._effects(changes)}, label
        )
        return changes

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        return {}

    def _first_contents(self, inserts: DataFrame) -> dict[str, DataFrame]:
        return self._effects(inserts)


class PostTable(FeedTable):
    """The latest version of every post."""

    columns = POST_COLUMNS[1:]

    def posts(self) -> DataFrame:
        """Return each post's latest version, with an ``outcome`` of inserted, updated or kept."""
        outcome = when(isnull("fetched_at"), "kept").when(col("is_archived"), "updated")
        outcome = outcome.otherwise("inserted").alias("outcome")
        return self.store.read("posts").select(*POST_COLUMNS, "fetched_at", outcome)


class PhraseCountTable(FeedTable):
    """Phrase counts per author. A merge tokenizes only new and edited posts."""

    columns = ("handle", "text")
    derived = {
        "counts": AggregateTable(
            "handle string, phrase string, n bigint", ["handle", "phrase"]
        )
    }

    def __init__(
        self, spark: SparkSession, path: str, text: TextPreprocessor, **store_options
    ):
        super().__init__(spark, path, **store_options)
        self._text = text

    def counts(self) -> DataFrame:
        """Return ``handle, phrase, n`` for every phrase with a nonzero count."""
        return self.store.read("counts")

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Merge the feed and return the changed counts as ``n_before`` and ``n_after``."""
        self.merge(feed)
        join_keys = ["handle", "phrase"]
        deltas = self.store.last_changes("counts").withColumnRenamed("n", "change")
        changed_counts = deltas.join(
            self.store.read_for("counts", deltas, join_keys), join_keys, "left"
        )
        n_after = zeroifnull("n")
        n_before = n_after - col("change")
        return changed_counts.select(
            *join_keys, n_before.alias("n_before"), n_after.alias("n_after")
        )

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        posts = where_not_null(to_signed_deltas(changes, self.columns), "handle")
        phrases = explode_phrases(posts, self._text.terms("text"), ["handle", "sign"])
        deltas = phrases.selectExpr("handle", "phrase", "sign AS n")
        return {"counts": self.derived["counts"].add_up(deltas)}


class IdfTable(FeedTable):
    """A global IDF model across all authors, equivalent to a full refit on the current posts."""

    columns = ("text",)
    derived = {
        "frequencies": AggregateTable("term string, doc_freq bigint", ["term"]),
        "sizes": AggregateTable("n_docs bigint", []),
    }

    def __init__(
        self, spark: SparkSession, path: str, text: TextPreprocessor, **store_options
    ):
        super().__init__(spark, path, **store_options)
        self._text = text

    def model(self) -> IdfModel:
        """Return a snapshot of the current model, unaffected by later merges."""
        sizes = self.store.read("sizes").agg(
            zeroifnull(F.sum("n_docs")).alias("n_docs")
        )
        return IdfModel(self.store.read("frequencies"), sizes)

    def refresh(self, feed: DataFrame) -> DataFrame:
        """Merge the feed and return ``term, doc_freq_before, doc_freq, idf`` for the new model."""
        old_frequencies = self.model().frequencies.withColumnRenamed(
            "doc_freq", "doc_freq_before"
        )
        self.merge(feed)
        joined = (
            self.model()
            .table()
            .join(old_frequencies, "term", "left")
            .fillna(0, ["doc_freq_before"])
        )
        return joined.select("term", "doc_freq_before", "doc_freq", "idf")

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        posts = where_not_null(to_signed_deltas(changes, self.columns), "text")
        post_terms = explode_distinct_phrases(
            posts, self._text.terms("text"), ["sign"], n_words=1
        )
        deltas = {
            "frequencies": post_terms.selectExpr("phrase AS term", "sign AS doc_freq"),
            "sizes": posts.selectExpr("sign AS n_docs"),
        }
        return {name: self.derived[name].add_up(df) for name, df in deltas.items()}


class EngagementTable(FeedTable):
    """Engagement per author, stored as sums and counts so old post versions can be retracted."""

    columns = ("handle", "is_retweet", "retweet_count", "favorite_count")
    derived = {
        "totals": AggregateTable(
            "handle string, n_posts bigint, retweets bigint, n_retweets bigint, favorites bigint,"
            " n_favorites bigint",
            ["handle"],
        )
    }

    def engagement(self) -> DataFrame:
        """Return ``handle, avg_retweets, avg_favorites, n_posts`` over current original posts."""
        return self.store.read("totals").select(
            "handle",
            try_divide("retweets", "n_retweets").alias("avg_retweets"),
            try_divide("favorites", "n_favorites").alias("avg_favorites"),
            "n_posts",
        )

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        sign = col("sign").cast("long")
        delta_cols = [sign.alias("n_posts")]
        for metric, count_col in (
            ("retweets", "retweet_count"),
            ("favorites", "favorite_count"),
        ):
            delta_cols.append((sign * zeroifnull(count_col)).alias(metric))
            delta_cols.append(
                (sign * isnotnull(count_col).cast("int")).alias(f"n_{metric}")
            )
        posts = filter_original_posts(to_signed_deltas(changes, self.columns))
        return {
            "totals": self.derived["totals"].add_up(posts.select("handle", *delta_cols))
        }


class TopPostTable(FeedTable):
    """Each author's ``k`` most popular posts.

    A top-k list is normally updated from its current entries and the changed posts. The author's
    other posts are rescanned only if a ranked post loses popularity or changes author, since one
    of them may then enter the top k.
    """

    columns = ("handle", "text", "retweet_count", "favorite_count")
    derived = {
        "lists": UpsertTable(
            "handle string,"
            " posts array<struct<rank:int, post_id:bigint, text:string, popularity:bigint>>",
            ["handle"],
        )
    }

    def __init__(
        self, spark: SparkSession, path: str, k: int = TOP_POSTS, **store_options
    ):
        super().__init__(spark, path, **store_options)
        self._k = k

    def top_posts(self) -> DataFrame:
        """Return ``handle, rank, post_id, text, popularity`` for each author's top posts."""
        return self.store.read("lists").select("handle", inline("posts"))

    def _first_contents(self, inserts: DataFrame) -> dict[str, DataFrame]:
        return {
            "lists": self._as_lists(_get_top_post_candidates(inserts.select("new.*")))
        }

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        new_candidates = _get_top_post_candidates(changes.select("new.*"))
        handles = explode(array_compact(array("old.handle", "new.handle"))).alias(
            "handle"
        )
        affected_handles = changes.select(handles).distinct()
        lists = self.store.read_for("lists", affected_handles, ["handle"]).join(
            affected_handles, "handle", "semi"
        )
        current_top = lists.select("handle", inline("posts")).drop("rank")

        new_values = new_candidates.select(
            "post_id", struct("handle", "popularity").alias("now")
        )
        has_not_decreased = expr("popularity IS NULL OR now.popularity >= popularity")
        still_qualifies = (col("now.handle") == col("handle")) & has_not_decreased
        to_rescan = current_top.join(new_values, "post_id").where(
            ~still_qualifies.eqNullSafe(True)
        )
        to_rescan = materialize(to_rescan.select("handle").distinct())
        old_candidates = current_top
        if not to_rescan.isEmpty():
            stored_posts = self.store.read_for("posts", to_rescan, ["handle"])
            rescanned = _get_top_post_candidates(
                join_dimension(stored_posts, to_rescan, "handle", "semi")
            )
            old_candidates = current_top.join(to_rescan, "handle", "anti").unionByName(
                rescanned
            )

        candidates = old_candidates.join(new_candidates, "post_id", "anti").unionByName(
            new_candidates
        )
        return {
            "lists": affected_handles.join(self._as_lists(candidates), "handle", "left")
        }

    def _as_lists(self, candidates: DataFrame) -> DataFrame:
        entry = struct("rank", "post_id", "text", "popularity")
        top_by_handle = top_k_by_popularity(candidates, self._k).groupBy("handle")
        return top_by_handle.agg(collect_list(entry).alias("posts"))


def _get_top_post_candidates(posts: DataFrame) -> DataFrame:
    return with_popularity(posts).select("handle", "post_id", "text", "popularity")
