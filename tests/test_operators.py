"""Tests for general-purpose operators, on skewed data where one key has a third of the rows."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    sort_array,
)

from phrasemill.operators import relational
from phrasemill.operators.graph import connected_components, page_rank
from phrasemill.operators.joins import (
    enrich_cross_group_pairs,
    enrich_pairs,
    join_dimension,
    build_key_prefilter,
)
from phrasemill.operators.ranking import number_within_groups, sort_descending, top_k
from phrasemill.operators.sketches import frequent_items
from phrasemill.operators.summaries import describe_numeric, value_counts
from phrasemill.operators.tfidf import hashing_tf
from phrasemill.operators.versions import detect_changes, to_signed_deltas
from phrasemill.reports.features import build_feature_vectors
from phrasemill.sources.tables import DataFolder
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    group_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 50 <> 1 THEN concat('g', id % 17) END AS g"
    return spark.range(0, 3000, 1, 6).selectExpr(
        "id", group_expr, "nullif(id * 7919 % 101, 5) AS score"
    )


def group_rows(rows):
    return {g: [row for row in rows if row.g == g] for g in {row.g for row in rows}}


class TestRanking:
    @pytest.mark.parametrize("early_limit", ["1000", "2"], ids=["built in", "salted"])
    def test_top_k_per_group(self, skewed, configure, early_limit):
        configure({"spark.sql.optimizer.windowGroupLimitThreshold": early_limit})
        ordered = sorted(
            skewed.collect(), key=lambda r: (r.score is None, -(r.score or 0), r.id)
        )
        expected = [
            (*row, rank)
            for rows in group_rows(ordered).values()
            for rank, row in enumerate(rows[:4], 1)
        ]
        assert_same_rows(top_k(skewed, ["g"], [desc("score"), "id"], 4), expected)

    def test_row_numbers_for_group_spanning_partitions(self, skewed, configure):
        configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
        numbered = number_within_groups(skewed, "g", [desc("id")], "within", "overall")
        ordered = sorted(skewed.collect(), key=lambda r: (r.g is None, r.g, -r.id))
        group_counts = Counter()
        expected = []
        for global_index, row in enumerate(ordered):
            expected.append((row.id, group_counts[row.g], global_index))
            group_counts[row.g] += 1
        assert_same_rows(numbered.select("id", "within", "overall"), expected)

    def test_sorting_breaks_ties_and_puts_nulls_last(self, spark):
        expected = [(2, "a"), (2, "b"), (2, None), (1, "a"), (None, "a")]
        df = spark.createDataFrame(expected[::-1], "n int, name string")
        assert collect_rows(sort_descending(df, "n", "name")) == expected


class TestSummaries:
    def test_value_counts_are_sorted_and_null_count_is_zero(self, spark):
        df = spark.createDataFrame(
            [(x,) for x in (3, 5, None, 1, 5, None, None)], "x int"
        )
        assert collect_rows(value_counts(df, "x")) == [
            (5, 2),
            (1, 1),
            (3, 1),
            (None, 0),
        ]

    def test_statistics_match_dataframe_describe(self, skewed):
        expected = [
            (name, float(value)) for name, value in skewed.describe("score").collect()
        ]
        assert_same_rows(describe_numeric(skewed, "score"), expected)


class TestJoins:
    def test_null_keys_match_nulls_but_not_empty_strings(self, spark):
        df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, n int")
        assert_same_rows(join_dimension(df.select("key"), df, "key"), df)

    @pytest.mark.parametrize(("max_keys", "n_kept"), [(10, 1000), (0, 3000)])
    def test_prefilter_applies_only_up_to_max_keys(
        self, spark, skewed, max_keys, n_kept
    ):
        keys_df = spark.createDataFrame([("hot",), ("hot",), ("absent",)], "g string")
        assert (
            skewed.transform(build_key_prefilter(keys_df, ["g"], max_keys)).count()
            == n_kept
        )

    def test_enriches_both_sides_of_pairs(self, spark):
        df = spark.createDataFrame(
            [(1, "x"), (2, "x"), (3, "y"), (4, None)], "key int, g string"
        )
        pairs = spark.createDataFrame(
            [(1, 2), (1, 3), (1, 4), (1, 9)], "id_a int, id_b int"
        )
        expected = [(1, 2, "x", "x"), (1, 3, "x", "y"), (1, 4, "x", None)]
        assert_same_rows(enrich_pairs(pairs, df, "key", ["g"]), expected)
        assert_same_rows(
            enrich_cross_group_pairs(pairs, df, "key", "g"), [(1, 3, "x", "y")]
        )

    def test_supports_special_characters_in_column_names(self, spark):
        df = spark.createDataFrame([(1, 2, 3)], ["a.b", "c`d", "dropped"])
        renamed = relational.select_and_rename(
            df, {"c`d": "# of things", "a.b": "re-named"}
        )
        assert renamed.first().asDict() == {"# of things": 2, "re-named": 1}


def test_detects_only_newer_versions_and_emits_deltas_only_for_changes(spark):
    schema = "id int, at int, value string"
    stored = spark.createDataFrame(
        [(1, 5, "a"), (2, 5, "b"), (3, None, "c"), (4, 5, "d")], schema
    )
    incoming = [
        (1, 4, "late"),
        (2, 5, "b"),
        (3, 1, "x"),
        (3, 2, None),
        (4, 6, "d"),
        (5, 0, None),
    ]
    changes = detect_changes(
        stored, spark.createDataFrame(incoming, schema), "id", ["at"]
    )
    expected = [("c", 3, 2, None), ("d", 4, 6, "d"), (None, 5, 0, None)]
    assert_same_rows(changes.select("old.value", "new.*"), expected)
    assert_same_rows(
        to_signed_deltas(changes, ["value"]), [("c", -1), (None, 1), (None, 1)]
    )


def test_frequent_items_error_bounds_hold_when_sketch_overflows(spark):
    item_expr = (
        "elt(int(id % 3) + 1, 'hot', string(id), concat('n', int(sqrt(id) / 12)))"
    )
    df = spark.range(0, 60_000, 1, 5).selectExpr("id % 2 AS g", f"{item_expr} AS item")
    exact_counts = Counter(collect_rows(df))
    estimates = {
        (r.g, r.item): r for r in frequent_items(df, "item", ["g"], 0.02).collect()
    }
    assert len(exact_counts) > 20_000
    assert estimates.keys() >= {key for key, n in exact_counts.items() if n > 600}
    for key, row in estimates.items():
        assert row.total == 30_000
        assert exact_counts[key] >= 300
        assert abs(row.n_estimate - exact_counts[key]) <= 300


def test_feature_vectors_match_spark_ml_fit_per_author(spark, odd):
    folder = DataFolder(spark, odd.folder)
    vectors = build_feature_vectors(folder.posts, folder.post_text).collect()
    assert len(vectors) == len(odd.tables.authored)
    for handle in ("big", "wordless"):
        posts = folder.posts.where(col("handle") == handle).dropna(subset="text")
        term_freqs = hashing_tf(posts, folder.post_text.terms("text"), "counts")
        expected = (
            IDF(inputCol="counts", outputCol="features")
            .fit(term_freqs)
            .transform(term_freqs)
        )
        author_rows = sorted(
            (row for row in vectors if row.handle == handle), key=lambda row: row.row_id
        )
        for row, expected_row in zip(
            author_rows, expected.orderBy("post_id").collect(), strict=True
        ):
            assert (row.text, row.time, row.features.size) == (
                expected_row.text,
                expected_row.time,
                262_144,
            )
            assert list(row.features.indices) == list(expected_row.features.indices)
            assert row.features.values == pytest.approx(expected_row.features.values)


class TestGraphs:
    def test_connected_components_of_chain_star_and_clique(self, spark):
        ids = random.Random(0).sample(range(10_000), 700)
        chain = ids[:300]
        star = ids[300:680]
        clique = ids[680:]
        edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star), (-1, -1)]
        edges += [(a, b) for a in clique for b in clique]
        components = connected_components(
            spark.createDataFrame(edges, "x long, y long")
        )
        members = (
            components.groupBy("component")
            .agg(sort_array(collect_list("node")))
            .collect()
        )
        assert sorted(nodes for _, nodes in members) == sorted(
            map(sorted, (chain, star, clique))
        )
        assert all(component in nodes for component, nodes in members)

    def test_query_planning_does_not_stall_over_many_iterations(self, spark):
        components = connected_components(
            spark.range(100_000).selectExpr("id", "id + 1")
        )
        assert collect_rows(
            components.agg(count("*"), count_distinct("component"))
        ) == [(100_001, 1)]

    def test_page_rank_matches_linear_system_solution(self, spark):
        weights = np.zeros((60, 60))
        weights[0, 1:30] = 1.0
        weights[np.arange(30, 59), np.arange(31, 60)] = np.linspace(0.1, 1, 29)
        weights[45, 45] = 0.5
        transition_matrix = (weights + weights.T) / (weights + weights.T).sum(axis=0)
        edges = [
            (int(i), int(j), float(transition_matrix[i, j]))
            for i, j in np.argwhere(transition_matrix)
        ]
        ranks = page_rank(
            spark.createDataFrame(edges, "node int, source int, share double")
        )
        expected = np.linalg.solve(
            np.eye(60) - 0.85 * transition_matrix, np.full(60, 0.15)
        )
        assert_same_rows(ranks, enumerate(expected.tolist()), tolerance=5e-4)
