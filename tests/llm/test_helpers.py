"""Tests for the batching, tiling and connected-components helpers shared by several operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from phrasemill.llm import tasks
from phrasemill.llm.components import EDGE_SCHEMA, find_connected_components
from phrasemill.llm.minhash import compute_band_keys, required_bands
from phrasemill.llm.tiles import BOTH_SIDES, replicate_to_tiles
from phrasemill.llm.token_ids import WordEncodingCache
from tests.llm.corpus import reference_components


@pytest.mark.parametrize("links_per_task", [10_000, 150])
def test_finds_chain_star_and_small_components(spark, links_per_task):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((1000, n) for n in range(900, 1100)),
        (2000, 2001),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame([(a, b, min(a, b)) for a, b in edges], EDGE_SCHEMA)
    actual = find_connected_components(edges_df, links_per_task).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted((row.node, row.least) for row in actual) == sorted(expected.items())
    assert (
        len({row.root for row in actual})
        == len({(row.root, row.least) for row in actual})
        == 4
    )


def test_tiles_are_bounded_and_cover_each_unresolved_pair_once(spark):
    members_df = spark.range(121).selectExpr(
        "id AS node", "if(id < 100, 0, id div 2) AS bucket"
    )
    rows_by_tile = defaultdict(list)
    for row in replicate_to_tiles(members_df, 10, settled=col("node") < 70).collect():
        rows_by_tile[row.tile].append((row.node, row.side))
    pair_counts = Counter(
        (a, b)
        for rows in rows_by_tile.values()
        for (a, side_a), (b, side_b) in combinations(sorted(rows), 2)
        if side_a | side_b == BOTH_SIDES
    )
    skewed_bucket_pairs = [(a, b) for a, b in combinations(range(100), 2) if b >= 70]
    assert pair_counts == Counter(
        skewed_bucket_pairs + [(n, n + 1) for n in range(100, 120, 2)]
    )
    assert max(map(len, rows_by_tile.values())) < 40


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})

    def count_by_key(batch):
        return dict(zip(("key", "n"), np.unique_counts(batch["key"].to_numpy())))

    df = spark.range(900).selectExpr("floor(sqrt(id)) AS key")
    actual = tasks.map_groups(df, "key", count_by_key, "key long, n long").collect()
    assert sorted(actual) == [(key, 2 * key + 1) for key in range(30)]


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        tasks.map_batches(df, lambda batch: batch.to_pydict(), "text string")
        .first()
        .text
        == "a�b"
    )


def test_lsh_bands_reach_target_recall_at_threshold():
    elements = np.random.default_rng(0).integers(0, 2**64, (4000, 100), np.uint64)
    num_bands = required_bands(0.8, 4, 0.99)
    offsets = np.arange(4001) * 90
    left_keys, right_keys = (
        compute_band_keys(part.ravel(), offsets, num_bands, 4)
        for part in (elements[:, :90], elements[:, 10:])
    )
    assert (left_keys == right_keys).any(axis=1).mean() > 0.985
    assert not (left_keys == right_keys[::-1]).any()


def test_word_cache_returns_correct_ids_after_eviction():
    encoded_words = []

    def encode(words):
        encoded_words.extend(words.to_pylist())
        return words.cast(pa.binary())

    cache = WordEncodingCache(encode, max_bytes=600)
    for start in range(0, 300, 10):
        words = ["the", *map(str, range(start, start + 10)), "the"]
        assert cache.ids(pa.array(words)).to_pylist() == [
            word.encode() for word in words
        ]
    cache.ids(pa.array(["0"]))
    assert (encoded_words.count("the"), encoded_words.count("0")) == (1, 2)
