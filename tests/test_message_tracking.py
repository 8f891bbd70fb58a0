"""Check slogans, incremental pairs and clusters, audits and mixed exports against brute force."""

import csv
import io
import math
import random
import re
from collections import defaultdict

import pytest

from phrasemill.jobs.linked_posts import MessageClusterTable, SimilarPairTable
from phrasemill.jobs.loading import load_posts_by_header
from phrasemill.jobs.post_analysis import analyse_loaded_posts
from phrasemill.reports.slogans import find_slogans
from phrasemill.sources.tables import DataFolder
from tests.brute_force import pairs_after_feed
from tests.compare import assert_same_rows, collect_rows

QUERIES = (
    "stream_message_clusters",
    "similar_posts_refresh",
    "similar_reports_completeness",
    "author_slogans",
    "posts_load_by_header",
    "similar_posts_within_author",
    "similar_posts_across_authors",
)
REQUIRED_COLUMNS = [
    "handle",
    "text",
    "time",
    "is_retweet",
    "retweet_count",
    "favorite_count",
]
POSTS_SCHEMA = "post_id long, handle string, text string"


@pytest.fixture(scope="module", params=["odd", "sample", "empty"])
def data(request):
    results = request.getfixturevalue(request.param)
    results.compute(QUERIES)
    return results


def reference_slogans(posts, min_posts=3):
    """Grow frequent n-grams term by term, dropping any whose extension is in the same posts."""
    positions = [
        (key, start)
        for key, post in posts.items()
        for start in range(len(post["terms"]))
    ]
    slogans, length = {}, 3
    while positions:
        ngrams = defaultdict(list)
        for key, start in positions:
            if (
                len(ngram := tuple(posts[key]["terms"][start : start + length]))
                == length
            ):
                ngrams[posts[key]["handle"], ngram].append((key, start))
        positions, length = [], length + 1
        for (handle, ngram), occurrences in ngrams.items():
            if len(post_ids := {key for key, _ in occurrences}) >= min_posts:
                positions += occurrences
                slogans[handle, ngram] = post_ids
                for shorter in (ngram[1:], ngram[:-1]):
                    if slogans.get((handle, shorter)) == post_ids:
                        del slogans[handle, shorter]
    return [
        (h, " ".join(ngram), len(ngram), len(ids), min(ids))
        for (h, ngram), ids in slogans.items()
    ]


def test_long_and_repetitive_slogans_match_brute_force(spark, text):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(300)]
    term_lists = [
        words,
        words,
        words[:257],
        words[1:],
        words[44:],
        ["ha"] * 40,
        ["ha"] * 17,
    ]
    term_lists += [rng.choices(["ha", "ho"], k=rng.randrange(1, 35)) for _ in range(40)]
    posts = {
        key: {"handle": "a", "terms": terms} for key, terms in enumerate(term_lists)
    }
    posts_df = spark.createDataFrame(
        [(n, "a", " ".join(w)) for n, w in enumerate(term_lists)], POSTS_SCHEMA
    )
    assert_same_rows(
        find_slogans(posts_df, text, min_posts=2), reference_slogans(posts, min_posts=2)
    )


def test_pair_merge_with_pruned_lookups_is_idempotent(spark, odd, tmp_path):
    folder = DataFolder(spark, odd.folder)
    table = SimilarPairTable(spark, str(tmp_path), folder.post_text, small_bytes=0)
    table.build(folder.posts)
    for _ in range(2):
        table.merge(folder.table("post_feed"))
        assert_same_rows(table.pairs(), pairs_after_feed(odd.tables))


def test_edit_splits_one_cluster_and_merges_two_others(spark, text, tmp_path):
    def make_text(start):
        return " ".join(f"w{i}" for i in range(start, start + 20))

    # Texts offset by three words are similar; texts offset by six are not.
    starts = [0, 3, 6, 100, 106, *range(200, 2200, 20)]
    initial_df = spark.createDataFrame(
        [(n, "a", make_text(start)) for n, start in enumerate(starts)], POSTS_SCHEMA
    )
    table = MessageClusterTable(spark, str(tmp_path), text, small_bytes=0)
    table.build(initial_df)
    before = [(0, 0, 3), (1, 0, 3), (2, 0, 3), (3, 3, 1), (4, 4, 1)]
    assert_same_rows(table.clusters().where("post_id < 5"), before)

    update_df = spark.createDataFrame([(1, "a", make_text(103))], POSTS_SCHEMA)
    table.merge(
        update_df.selectExpr("*", "1L AS fetch_id", "current_timestamp() AS fetched_at")
    )
    after = [(0, 0, 1), (1, 1, 3), (2, 2, 1), (3, 1, 3), (4, 1, 3)]
    assert_same_rows(table.clusters().where("post_id < 5"), after)


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    # Synthetic exports, some of them deliberately malformed.
    header = ",".join(REQUIRED_COLUMNS)
    reversed_header = ",".join(reversed(REQUIRED_COLUMNS))
    files = {
        10: f'lang,{reversed_header},lang,\r\nen,2,1,False,,"two\n""lines""",bo,de,\r\n\r\nen,1K,1,,,x,bo,,',
        9: f'{header},"post_id"\nal, one ,t,False,,+3,none\nal,too few\nal, one ,t,False,,+3,none',
        11: f"{header},text\nal,twice,,,1,2,again\n",
        12: "handle,text\nal,no counts\n",
        13: "",
    }
    (input_dir := tmp_path / "inbox").mkdir()
    for file_id, content in files.items():
        (input_dir / f"{file_id}.csv").write_bytes(content.encode())
    loaded = load_posts_by_header(
        spark, str(input_dir), str(tmp_path / "out"), "mixed", cache=True
    )

    assert spark.catalog.isCached("mixed")
    assert list(
        map(tuple, spark.table("mixed").drop("file").orderBy("row_id").collect())
    ) == [
        (0, "al", " one ", "t", "False", None, 3, {"post_id": "none"}),
        (1, "al", " one ", "t", "False", None, 3, {"post_id": "none"}),
        (2, "bo", 'two\n"lines"', None, "False", 1, 2, {"lang": "en"}),
    ]
    assert_same_rows(
        loaded.read("quarantine").drop("file"),
        [
            ("wrong_field_count", "al,too few"),
            ("bad_favorite_count", "en,1K,1,,,x,bo,,"),
        ],
    )
    skipped = loaded.read("skipped_files").orderBy("file").select("problem")
    assert collect_rows(skipped) == [("bad_header",), ("bad_header",), ("empty_file",)]
    reports = analyse_loaded_posts(
        spark.table("mixed"), f"{tmp_path}/r", [], id_column="row_id"
    )
    assert_same_rows(
        reports.read("authors").select("handle", "n_posts"), [("al", 2), ("bo", 1)]
    )
