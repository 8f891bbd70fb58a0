"""Tests for the corpus pipeline on synthetic data and the catalog queries on sample data."""

import os
import re
import zlib
from html import unescape

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from phrasemill.llm import queries
from phrasemill.workspace import materialize_as_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, replace_words
from tests.llm.test_toxicity import make_synthetic_text


def write_folder(spark, data_dir, rows, labels):
    df = documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    df.withColumn("lang", lit(None).cast("string")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    long_text = generate_text(900, 40_000)
    shared_passage = generate_text(901, 55)
    rows = [(n, make_synthetic_text(n)) for n in range(300)] + list(
        enumerate(EDGE_CASE_TEXTS, 300)
    )
    rows += [
        (400, long_text),
        (401, replace_words(long_text, 7)),
        (402, long_text),
        (1, make_synthetic_text(1)),
        (None, "x"),
    ]
    rows += [(n, f"{generate_text(n, 90)} {shared_passage} end{n}") for n in (410, 411)]
    data_dir = write_folder(
        spark, tmp_path, rows, [(n, int(n % 5 == 0)) for n in range(300)]
    )

    stage_dfs = [queries.read_documents(spark, data_dir)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize_as_table(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    ids = [{row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs]
    assert ids[0] - ids[1] == set(range(0, 300, 5))
    assert ids[1] - ids[2] == {301, 302, 401, 402} and stage_dfs[2].count() == len(
        ids[2]
    )
    assert ids[2] == ids[3] == ids[4]
    changed = (
        stage_dfs[3]
        .select("doc_id", "text")
        .subtract(stage_dfs[2].select("doc_id", "text"))
    )
    assert changed.collect() == [(411, f"{generate_text(411, 90)} end411")]


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_folder(spark, tmp_path, [], [])).count() == 0
    )


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_language_model_outperforms_baseline_on_held_out_documents(spark, folder):
    scores = queries.language_model_scores(spark, folder).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % n) % 10 == 0 for n in scores.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.score > scores.base_score)[scores.held_out].mean() > 0.9


def test_toxicity_classifier_separates_held_out_documents(spark, folder):
    scores = queries.toxicity_scores(spark, folder).toArrow().to_pandas()
    test_set = scores[scores.held_out].merge(
        pd.read_parquet(f"{folder}/labels.parquet")
    )
    toxic, non_toxic = (test_set[test_set.toxic == label] for label in (1, 0))
    assert np.greater.outer(toxic.score.values, non_toxic.score.values).mean() > 0.8
    assert toxic.predicted.mean() > 0.5 and non_toxic.predicted.mean() < 0.03


def test_extracted_main_text_matches_article_content(spark, folder):
    actual = dict(
        queries.page_main_texts(spark, folder).select("page_id", "text").collect()
    )
    for page in pd.read_parquet(f"{folder}/pages.parquet").itertuples():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        assert actual[page.page_id] == " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )


def test_nearest_vectors_match_brute_force(spark, folder):
    embeddings = pd.read_parquet(f"{folder}/embeddings.parquet").sort_values("vec_id")
    ids = embeddings.vec_id.values
    quantized = np.floor(256 * np.stack(embeddings.embedding).astype(float))
    expected = []
    for query_idx in np.flatnonzero(ids % 50 == 0):
        scores = np.where(
            ids == ids[query_idx], -np.inf, quantized @ quantized[query_idx]
        )
        top_k = np.argsort(-scores, kind="stable")[:5]
        expected += [
            (ids[query_idx], rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
        ]
    assert sorted(queries.nearest_vectors(spark, folder).collect()) == expected
