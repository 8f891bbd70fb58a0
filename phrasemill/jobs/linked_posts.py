"""Similar post pairs and message clusters, maintained incrementally from the post feed.

The per-author IDF is fitted once, on the archive. The same author and text therefore always produce
the same vector, and each pair of vectors is compared only once: a merge runs the similarity search
for new vectors only. An edit just reassigns a post from one vector to another.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from phrasemill.functions.text import TextPreprocessor
from phrasemill.jobs.feed_tables import FeedTable
from phrasemill.operators.graph import connected_components
from phrasemill.operators.joins import (
    join_dimension,
    prefilter_by_bitmap,
    canonicalize_pair,
)
from phrasemill.operators.relational import create_empty_df, prepend_constant_column
from phrasemill.operators.tfidf import IdfModel, to_bag_of_words
from phrasemill.operators.versions import to_signed_deltas
from phrasemill.reports.post_phrases import authored
from phrasemill.session import task_count
from phrasemill.similarity import MIN_COSINE, Corpus, ExactSearch
from phrasemill.similarity.buckets import PAIR
from phrasemill.similarity.join import filter_similar_pairs
from phrasemill.similarity.prefixes import prefix_keys
from phrasemill.similarity.weighing import vectorize_with_idf, compute_rarity_grades
from phrasemill.sources.store import AppendTable, TableStore, AggregateTable
from phrasemill.workspace import materialize, materialize_as_table

# Same signature as ``TableStore.read_for``: (table name, lookup rows, key columns) -> stored rows.
Reader = Callable[[str, DataFrame, Sequence[str]], DataFrame]

_LINK_TABLES = {
    "vectors": AppendTable(
        "vector_id bigint, content struct<half0: bigint, half1: bigint>,"
        " weights map<string, double>, buckets array<bigint>"
    ),
    "links": AppendTable(
        "vector_id bigint, other_id bigint, score double", ["vector_id"]
    ),
    "members": AggregateTable(
        "vector_id bigint, post_id bigint, sign bigint",
        ["vector_id", "post_id"],
        found_by=["vector_id"],
    ),
}

_POSTS_PER_CHUNK = 256


class LinkedPostTable(FeedTable):
    """Base class storing distinct vectors, their posts and their links, including self-links.

    A link connects two similar vectors. Subclasses implement ``_follow`` to compute updates to
    their own tables from changes in vector membership.
    """

    columns = ("handle", "text")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        text: TextPreprocessor,
        min_cosine: float = MIN_COSINE,
        **store_options,
    ):
        super().__init__(spark, path, **store_options)
        self._idf = TableStore(spark, f"{self.store.path}/idf", **store_options)
        self._text = text
        self._min_cosine = min_cosine

    def build(self, posts: DataFrame) -> None:
        """Fit the per-author IDF on the archive, save it under ``idf/`` and rebuild the tables."""
        author = col("handle").alias("group")
        idf = IdfModel.fit(
            to_bag_of_words(authored(posts), self._text.terms("text"), [author]),
            ["group"],
        )
        frequencies = materialize_as_table(idf.frequencies)
        rarity = compute_rarity_grades(frequencies)
        self._idf.replace(
            {"frequencies": frequencies, "sizes": idf.sizes, "rarity": rarity}
        )
        super().build(posts)

    def _follow(
        self,
        member_deltas: DataFrame,
        get_links: Callable[[DataFrame], DataFrame],
        read_stored: Reader,
    ) -> dict[str, DataFrame]:
        raise NotImplementedError

    def _effects(self, changes: DataFrame) -> dict[str, DataFrame]:
        return self._changes(changes, self.store.read("vectors"), self.store.read_for)

    def _first_contents(self, inserts: DataFrame) -> dict[str, DataFrame]:
        def read_empty(name: str, *_) -> DataFrame:
            return create_empty_df(self.store.spark, self.derived[name].schema)

        return self._changes(inserts, read_empty("vectors"), read_empty)

    def _changes(
        self, changes: DataFrame, stored_vectors: DataFrame, read_stored: Reader
    ) -> dict[str, DataFrame]:
        posts = authored(to_signed_deltas(changes, ["post_id", *self.columns]))
        corpus = Corpus.from_terms(
            posts, "post_id", self._text.terms("text"), "handle", ["sign"]
        )
        max_id = stored_vectors.agg(F.max("vector_id")).first()[0]
        existing_ids = stored_vectors.select("content", "vector_id")
        new_docs = corpus.documents
        frequencies = self._idf.read("frequencies")
        if max_id is not None:
            existing_ids = materialize_as_table(
                prefilter_by_bitmap(existing_ids, new_docs.select("content"))
            )
            new_docs = materialize(
                join_dimension(
                    new_docs, existing_ids.select("content"), "content", "anti"
                )
            )
            used_terms = new_docs.select("group", explode("bag.term").alias("term"))
            frequencies = materialize_as_table(
                prefilter_by_bitmap(frequencies, used_terms)
            )
        vectors = self._weighed(new_docs, frequencies, (max_id or 0) + 1)
        links = self._new_links(vectors, None if max_id is None else stored_vectors)

        id_lookup = existing_ids.union(vectors.select(*existing_ids.columns))
        # Posts without weights have no vector. Negative placeholder ids avoid skew and have no links.
        vector_id = coalesce("vector_id", col("content.half0").bitwiseOR(-(2**63)))
        member_deltas = join_dimension(corpus.documents, id_lookup, "content", "left")
        member_deltas = member_deltas.select(
            vector_id.alias("vector_id"), col("id").alias("post_id"), "sign"
        )
        member_deltas = materialize_as_table(
            _LINK_TABLES["members"].add_up(member_deltas)
        )

        def get_links(lookup_df: DataFrame) -> DataFrame:
            all_links = read_stored("links", lookup_df, ["vector_id"]).unionByName(
                links
            )
            return join_dimension(
                all_links, lookup_df.select("vector_id").distinct(), "vector_id", "semi"
            )

        return {
            "vectors": vectors,
            "links": links,
            "members": member_deltas,
            **self._follow(member_deltas, get_links, read_stored),
        }

    def _weighed(
        self, documents: DataFrame, frequencies: DataFrame, first_id: int
    ) -> DataFrame:
        """Build TF-IDF rows for the ``vectors`` table, with non-consecutive ids from ``first_id``."""
        idf = IdfModel(frequencies, self._idf.read("sizes"), ("group",))
        vectors = vectorize_with_idf(documents, idf, self._idf.read("rarity"))
        vector_id = (monotonically_increasing_id() + first_id).alias("vector_id")
        buckets = prefix_keys(self._min_cosine, lit(0)).alias("buckets")
        return materialize_as_table(
            vectors.select(vector_id, "content", "weights", buckets)
        )

    def _new_links(
        self, vectors: DataFrame, stored_vectors: DataFrame | None
    ) -> DataFrame:
        """Link each new vector to itself and, in both directions, to similar new or stored ones."""
        search_vectors = new_vectors = vectors.select("vector_id", "weights")
        search = ExactSearch()
        min_cosine = self._min_cosine
        if stored_vectors is None:
            candidates = search.candidates(
                prepend_constant_column(new_vectors, "group", 0),
                min_cosine,
                lit(0),
                lit(True),
            )
        else:
            bucket = explode("buckets").alias("bucket")
            bucket_matches = prefilter_by_bitmap(
                stored_vectors.select("vector_id", bucket), vectors.select(bucket)
            )
            old_vectors = prefilter_by_bitmap(
                stored_vectors.select(*new_vectors.columns),
                materialize_as_table(bucket_matches.select("vector_id")),
            )
            candidates = search.candidates_of_new(new_vectors, old_vectors, min_cosine)
            search_vectors = new_vectors.union(old_vectors)
        similar_pairs = filter_similar_pairs(
            materialize_as_table(candidates), search_vectors, min_cosine
        ).select(*PAIR, "score")
        forward_links = materialize_as_table(similar_pairs).toDF(
            "vector_id", "other_id", "score"
        )
        reverse_links = forward_links.select("other_id", "vector_id", "score")
        return forward_links.union(reverse_links).union(
            new_vectors.select("vector_id", "vector_id", lit(1.0))
        )


class SimilarPairTable(LinkedPostTable):
    """All pairs of similar posts, scored with the IDF fitted on the archive."""

    # Store the score as a decimal so that retracting a pair cancels it exactly.
    _SCORE = "decimal(38, 15)"
    derived = _LINK_TABLES | {
        "pairs": AggregateTable(
            f"id_a bigint, id_b bigint, score {_SCORE}, n_now bigint, n_archived bigint",
            ["id_a", "id_b"],
        )
    }

    def pairs(self) -> DataFrame:
        """Return pairs with ``id_a < id_b``, their ``score`` and ``is_new`` (not in the archive)."""
        current = self.store.read("pairs").where("n_now > 0")
        score = col("score").cast("double")
        return current.select(
            "id_a", "id_b", score, (col("n_archived") == 0).alias("is_new")
        )

    def _first_contents(self, inserts: DataFrame) -> dict[str, DataFrame]:
        tables = super()._first_contents(inserts)
        return tables | {
            "pairs": tables["pairs"].withColumn("n_archived", col("n_now"))
        }

    def _follow(
        self,
        member_deltas: DataFrame,
        get_links: Callable[[DataFrame], DataFrame],
        read_stored: Reader,
    ) -> dict[str, DataFrame]:
        """Retract pairs for posts removed from a vector and add pairs for posts assigned to one."""
        links = materialize_as_table(get_links(member_deltas))
        neighbors = links.select(col("other_id").alias("vector_id")).distinct()
        neighbor_members = join_dimension(
            read_stored("members", neighbors, ["vector_id"]),
            neighbors,
            "vector_id",
            "semi",
        )
        unchanged = neighbor_members.join(member_deltas, "post_id", "anti").withColumn(
            "sign", lit(0)
        )
        right_posts = member_deltas.unionByName(unchanged).toDF(
            "other_id", "id_b", "other_sign"
        )
        right_posts = materialize_as_table(right_posts)

        # Salt the join by splitting each vector's posts into chunks, spreading its pairs across tasks.
        chunk_counts = right_posts.groupBy("other_id").agg(
            ceil(count("*") / _POSTS_PER_CHUNK).alias("chunks")
        )
        salt = pmod(xxhash64("id_b"), "chunks")
        right_posts = (
            join_dimension(right_posts, chunk_counts, "other_id")
            .withColumn("chunk", salt)
            .drop("chunks")
        )
        all_salts = explode(sequence(lit(0), col("chunks") - 1))
        links = join_dimension(links, chunk_counts, "other_id").withColumn(
            "chunk", all_salts
        )
        left_posts = join_dimension(
            member_deltas.withColumnRenamed("post_id", "id_a"), links, "vector_id"
        )
        join_keys = ["other_id", "chunk"]
        joined = left_posts.repartition(task_count(self.store.spark), *join_keys).join(
            right_posts, join_keys
        )

        deltas = joined.where(
            "other_sign = 0 OR (other_sign = sign AND id_a < id_b)"
        ).select(
            *canonicalize_pair("id_a", "id_b"),
            (col("sign") * col("score")).cast(self._SCORE).alias("score"),
            col("sign").alias("n_now"),
            lit(0).alias("n_archived"),
        )
        return {"pairs": self.derived["pairs"].add_up(deltas)}


class MessageClusterTable(LinkedPostTable):
    """Connected components of the post similarity graph, each identified by its smallest post id."""

    _TOTALS = {
        "clusters": AggregateTable(
            "cluster_id bigint, post_id bigint, vector_id bigint, n_posts bigint",
            ["cluster_id", "post_id", "vector_id"],
            found_by=["cluster_id"],
        ),
        "seats": AggregateTable(
            "vector_id bigint, cluster_id bigint, n_posts bigint",
            ["vector_id", "cluster_id"],
            found_by=["vector_id"],
        ),
        "sizes": AggregateTable("cluster_id bigint, n_posts bigint", ["cluster_id"]),
    }
    derived = _LINK_TABLES | _TOTALS

    def clusters(self) -> DataFrame:
        """Return ``post_id, cluster_id, n_posts`` for every post with an author and text."""
        assignments = self.store.read("clusters").drop("n_posts")
        with_sizes = join_dimension(assignments, self.store.read("sizes"), "cluster_id")
        return with_sizes.select("post_id", "cluster_id", "n_posts")

    def _follow(
        self,
        member_deltas: DataFrame,
        get_links: Callable[[DataFrame], DataFrame],
        read_stored: Reader,
    ) -> dict[str, DataFrame]:
        """Recompute clusters that contain or link to a changed post, as they may split or merge."""
        neighbors = get_links(member_deltas).select(col("other_id").alias("vector_id"))
        affected_vectors = materialize_as_table(
            neighbors.union(member_deltas.select("vector_id")).distinct()
        )
        vector_clusters = join_dimension(
            read_stored("seats", affected_vectors, ["vector_id"]),
            affected_vectors,
            "vector_id",
            "semi",
        )
        affected_clusters = materialize_as_table(
            vector_clusters.select("cluster_id").distinct()
        )
        old_assignments = read_stored("clusters", affected_clusters, ["cluster_id"])
        old_assignments = materialize_as_table(
            join_dimension(old_assignments, affected_clusters, "cluster_id", "semi")
        )

        unchanged = old_assignments.join(member_deltas, "post_id", "anti").select(
            "post_id", "vector_id"
        )
        posts = unchanged.unionByName(member_deltas.where("sign > 0").drop("sign"))
        new_assignments = _assign_cluster_ids(materialize_as_table(posts), get_links)
        deltas = prepend_constant_column(new_assignments, "n_posts", 1).unionByName(
            old_assignments.withColumn("n_posts", lit(-1))
        )
        net_deltas = materialize_as_table(self._TOTALS["clusters"].add_up(deltas))
        return {
            name: table_kind.add_up(net_deltas.select(*table_kind.keys, "n_posts"))
            for name, table_kind in self._TOTALS.items()
        }


def _assign_cluster_ids(
    posts: DataFrame, get_links: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add a ``cluster_id`` to each post, ignoring links to vectors that no longer have posts."""
    active_vectors = posts.select(col("vector_id").alias("other_id")).distinct()
    links = join_dimension(get_links(posts), active_vectors, "other_id", "semi").select(
        "vector_id", "other_id"
    )
    links = materialize_as_table(links)
    components = connected_components(links.where("vector_id < other_id"))
    components = components.toDF("vector_id", "component")
    labels = links.where("vector_id = other_id").join(components, "vector_id", "left")

    # A post without weights has no links, even to its duplicates, so it forms a singleton cluster.
    linked_component = coalesce("component", "other_id").cast("string")
    component = coalesce(linked_component, format_string("post %d", "post_id"))
    labelled = join_dimension(posts, labels, "vector_id", "left").withColumn(
        "component", component
    )
    labelled = materialize_as_table(labelled.drop("other_id"))
    cluster_ids = labelled.groupBy("component").agg(
        F.min("post_id").alias("cluster_id")
    )
    return join_dimension(labelled, cluster_ids, "component").drop("component")
