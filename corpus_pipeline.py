"""Convert raw documents into packed training sequences.

    spark-submit --py-files phrasemill.zip corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage is materialized to shared storage and read back by the next, so losing an executor only
reruns that executor's tasks. Every stage except the last preserves all input columns, including
extra ones. Null and empty texts are treated as duplicates, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from phrasemill.llm import queries, simhash, substring_dedup, toxicity
from phrasemill.session import build_session
from phrasemill.workspace import materialize_as_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity tagger trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_tagger(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the document with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove paragraphs and substrings that already appear in an earlier document."""
    return substring_dedup.deduplicate_substrings(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a manifest mapping each document chunk to its position in a 4,096-token sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory ``sf_dir``."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
