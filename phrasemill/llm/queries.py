"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    format_string,
    length,
    lit,
    sha2,
    transform,
)

from phrasemill.llm import (
    bpe,
    html_extraction,
    language_model,
    packing,
    simhash,
    toxicity,
)
from phrasemill.llm.document_tokenizer import WordEndTokenizer
from phrasemill.llm.embedding_dedup import find_near_duplicate_vectors
from phrasemill.llm.license_scan import scan_licenses
from phrasemill.llm.substring_dedup import remove_duplicate_spans
from phrasemill.llm.token_ids import ID_TYPE, vocabulary_path
from phrasemill.llm.top_k_search import find_top_k_inner_products
from phrasemill.llm.vectors import is_finite
from phrasemill.sources.tables import read_parquet

# Vocabulary file names under TOKENIZER_DIR, and the end-of-document token id.
BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread_by: str | None = None
) -> DataFrame:
    """Read a Parquet table, repartitioning it by ``spread_by`` for parallelism if it is small."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", spread_by)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``data_dir``."""
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` modulo ``n_folds`` is ``fold``, or the id is null."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def train_toxicity_tagger(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityTagger:
    """Train a toxicity tagger on two thirds of the labels, holding out the rest for testing."""
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out(3, 1))
    return toxicity.fit_tagger(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    tokenizer = WordEndTokenizer.from_file(
        vocabulary_path(PACKING_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return packing.pack_documents(documents, tokenizer).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label and its group's representative."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(10, 0)
    model = language_model.fit_language_model(documents, held_out=held_out)
    return language_model.score_corpus(model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest for packing all documents into 4,096-token sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    weights = html_extraction.fit_block_classifier(read_table(spark, data_dir, "pages"))
    pages = read_table(spark, data_dir, "pages", spread_by="page_id")
    extracted = html_extraction.extract_main_text(pages, weights)
    return extracted.withColumn("n_chars", length("text").cast("long"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its ids and decoded bytes."""
    codec = bpe.BytePairCodec.from_file(vocabulary_path(BYTE_PAIR_RANKS_FILE))
    return bpe.decode(bpe.encode(read_documents(spark, data_dir), codec), codec).select(
        "doc_id",
        (length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that also occur in a document with a smaller id."""
    return remove_duplicate_spans(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document grants or mentions."""
    return scan_licenses(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_tagger(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(3, 1).alias("held_out"), "score", predicted, "spans"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 50th vector's top five neighbours by inner product, after quantizing to 1/256."""
    vector = col("embedding")
    quantized = transform(vector, lambda x: floor(256 * x.cast("double")))
    finite_embeddings = read_table(spark, data_dir, "embeddings").where(
        is_finite(vector)
    )
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return find_top_k_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))
