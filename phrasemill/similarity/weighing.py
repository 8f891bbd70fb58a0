"""L2-normalized TF-IDF vectors from a fitted or saved IDF, shuffling the documents only once.

Documents that share an IDF form a *scope*. A small scope fits in one block, where its terms are
counted locally. A large one is split into slices, whose counts are aggregated across the cluster.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    log2,
    pmod,
    struct,
    transform,
    zeroifnull,
)

from phrasemill.functions.expressions import ColumnOrName
from phrasemill.llm import ragged
from phrasemill.llm.tasks import Columns
from phrasemill.operators.blocks import (
    choose_block_count,
    partition_by_block,
    map_cogrouped_blocks,
)
from phrasemill.operators.joins import broadcast_if_small, join_dimension
from phrasemill.operators.tfidf import IdfModel

_BLOCK_ENTRIES = 1_500_000

# Documents with more copies than this are deduplicated before the shuffle, keeping the lowest id.
_MANY_COPIES = 1000

# Number of hash buckets in the lookup table of how common each term is across all groups.
_RARITY_CELLS = 1 << 20


def fit_tfidf_vectors(
    documents: DataFrame, per_group: bool, rarest_first: bool
) -> DataFrame:
    """Compute ``Corpus.vectors``, fitting the IDF on ``documents`` ``per_group`` or globally."""
    scope = (col("group") if per_group else lit(0)).alias("scope")
    scoped_docs = documents.select("id", "group", "bag", "content.*", scope)
    sizes, n_blocks = _compute_scope_sizes(scoped_docs)
    block_docs = join_dimension(scoped_docs, sizes, "scope").withColumn(
        "block", _block_id(n_blocks)
    )
    slice_freqs = IdfModel.fit(
        block_docs.where("n_slices > 1"), ["block", "scope"]
    ).frequencies
    total_freq = F.sum("doc_freq").over(Window.partitionBy("scope", "term"))
    frequencies = partition_by_block(
        slice_freqs.withColumn("doc_freq", total_freq), n_blocks
    )
    rarity = None
    if per_group and rarest_first:
        terms = documents.select(
            explode("bag.term").alias("term"), lit(1).alias("doc_freq")
        )
        rarity = compute_rarity_grades(terms)
    return _vectors(block_docs, frequencies, n_blocks, rarity, is_saved=False).drop(
        "half0", "half1"
    )


def vectorize_with_idf(
    documents: DataFrame, idf: IdfModel, rarity: DataFrame
) -> DataFrame:
    """Return ``content, weights`` for each distinct document, using a saved per-group ``idf``.

    Term order is consistent across runs that use the same ``compute_rarity_grades`` output.
    """
    scope = col("group").alias("scope")
    scoped_docs = documents.select("id", "group", "bag", "content.*", scope)
    sizes, n_blocks = _compute_scope_sizes(scoped_docs)
    sizes = sizes.drop("n_docs")
    fitted_sizes = broadcast_if_small(idf.sizes.select(scope, "n_docs"))
    block_docs = join_dimension(
        join_dimension(scoped_docs, sizes, "scope"), fitted_sizes, "scope", "left"
    ).fillna(0, ["n_docs"])
    block_docs = block_docs.withColumn("block", _block_id(n_blocks))

    saved_freqs = join_dimension(
        idf.frequencies.select(scope, "term", "doc_freq"), sizes, "scope"
    )
    unsliced_freqs = saved_freqs.where("n_slices = 1").withColumn(
        "block", _block_id(n_blocks, lit(0))
    )
    slice_terms = IdfModel.fit(
        block_docs.where("n_slices > 1"), ["block", "scope"]
    ).frequencies
    slice_freqs = join_dimension(
        slice_terms.drop("doc_freq"),
        saved_freqs.where("n_slices > 1"),
        ["scope", "term"],
    )
    frequencies = partition_by_block(
        unsliced_freqs.unionByName(slice_freqs).drop("n_slices"), n_blocks
    )
    vectors = _vectors(block_docs, frequencies, n_blocks, rarity, is_saved=True)
    return vectors.select(struct("half0", "half1").alias("content"), "weights")


def compute_rarity_grades(frequencies: DataFrame) -> DataFrame:
    """Compute a log-frequency ``grade`` per hash ``cell``. Collisions only affect performance."""
    grade = least(8 * log2(F.sum("doc_freq")), lit(255)).cast("short").alias("grade")
    return frequencies.groupBy(_rarity_cell(col("term")).alias("cell")).agg(grade)


def _compute_scope_sizes(scoped_docs: DataFrame) -> tuple[DataFrame, int]:
    """Return ``n_docs`` and ``n_slices`` per ``scope``, and the total number of blocks."""
    n_entries = F.sum(zeroifnull(array_size("bag")) + 1).alias("n_entries")
    sizes = broadcast_if_small(
        scoped_docs.groupBy("scope").agg(count("*").alias("n_docs"), n_entries)
    )
    total = sizes.agg(F.sum("n_entries")).first()[0] or 1
    n_blocks = choose_block_count(scoped_docs.sparkSession, total, _BLOCK_ENTRIES)
    n_slices = least(ceil(col("n_entries") * (2 * n_blocks / total)), lit(n_blocks))
    return sizes.select("scope", "n_docs", n_slices.alias("n_slices")), n_blocks


def _block_id(n_blocks: int, content_hash: ColumnOrName = "half0") -> Column:
    return pmod(F.hash("scope") + pmod(content_hash, "n_slices"), lit(n_blocks)).cast(
        "int"
    )


def _vectors(
    block_docs: DataFrame,
    frequencies: DataFrame,
    n_blocks: int,
    rarity: DataFrame | None,
    is_saved: bool,
) -> DataFrame:
    hash_cols = ["half0", "half1"]
    copy_counts = block_docs.groupBy(*hash_cols).agg(
        F.min("id").alias("first"), count("*").alias("copies")
    )
    hot_keys = broadcast_if_small(copy_counts.where(col("copies") > _MANY_COPIES))
    input_docs = join_dimension(block_docs, hot_keys, hash_cols, "left").where(
        "copies IS NULL OR id = first"
    )
    input_docs = partition_by_block(input_docs.drop("first", "n_slices"), n_blocks)

    grades = None
    if rarity is not None:
        rarity_table = rarity.toArrow()
        grades = np.zeros(_RARITY_CELLS, np.uint8)
        grades[rarity_table["cell"].to_numpy()] = rarity_table["grade"].to_numpy()
        input_docs = input_docs.withColumn("cells", transform("bag.term", _rarity_cell))
    term_type = (
        block_docs.schema["bag"].dataType.elementType["term"].dataType.simpleString()
    )
    types = dict(block_docs.dtypes)
    schema = f"vector_id {types['id']}, `group` {types['group']}, copies long"
    schema += f", weights map<{term_type}, double>, half0 long, half1 long"
    return map_cogrouped_blocks(
        input_docs, frequencies, partial(_vectorize_block, grades, is_saved), schema
    )


def _rarity_cell(term: Column) -> Column:
    return pmod(F.hash(term), lit(_RARITY_CELLS))


def _vectorize_block(
    rarity: np.ndarray | None,
    is_saved: bool,
    block: pa.RecordBatch,
    global_freqs: pa.RecordBatch,
) -> Columns:
    """Deduplicate one block's documents and compute their normalized TF-IDF vectors.

    ``global_freqs`` holds the saved frequencies if ``is_saved``, and otherwise the frequencies of
    scopes that span multiple blocks.
    """
    keys = block.select(["half0", "half1", "id", "copies"])
    deduplicated = (
        pa.table(keys.append_column("row", pa.array(np.arange(len(block)))))
        .group_by(["half0", "half1"], use_threads=False)
        .aggregate([("id", "min"), ("row", "min"), ("row", "count"), ("copies", "max")])
    )
    copies = pc.coalesce(
        deduplicated["copies_max"], deduplicated["row_count"]
    ).to_numpy()
    block = block.take(deduplicated["row_min"].combine_chunks())

    terms, counts = block["bag"].flatten().flatten()
    sizes = pc.list_value_length(block["bag"]).fill_null(0).to_numpy()
    doc_indices = ragged.owners(sizes)
    doc_counts = np.zeros_like(copies) if is_saved else copies
    frequencies = _document_frequencies(
        block["scope"], terms, doc_indices, doc_counts, global_freqs
    )
    idf = np.log((block["n_docs"].to_numpy()[doc_indices] + 1) / (frequencies + 1))
    weights = counts.to_numpy(zero_copy_only=False) * idf
    norms = np.sqrt(np.bincount(doc_indices, weights * weights, len(block)))

    # Bags are sorted by term, so a stable sort breaks ties by term.
    grades = (
        frequencies if rarity is None else rarity[ragged.from_lists(block["cells"])[1]]
    )
    order = np.argsort(
        doc_indices * (int(grades.max(initial=0)) + 1) + grades, kind="stable"
    )
    is_nonzero = norms > 0
    order = order[is_nonzero[doc_indices]]
    offsets = pa.array(ragged.lengths_to_offsets(sizes[is_nonzero]), pa.int32())
    normalized_weights = pa.array(weights[order] / norms[doc_indices[order]])
    return {
        "vector_id": deduplicated["id_min"].filter(is_nonzero),
        "group": block["group"].filter(is_nonzero),
        "copies": copies[is_nonzero],
        "weights": pa.MapArray.from_arrays(
            offsets, terms.take(order), normalized_weights
        ),
        "half0": block["half0"].filter(is_nonzero),
        "half1": block["half1"].filter(is_nonzero),
    }


def _document_frequencies(
    scopes: pa.Array,
    terms: pa.Array,
    doc_indices: np.ndarray,
    copies: np.ndarray,
    global_freqs: pa.RecordBatch,
) -> np.ndarray:
    """Return the document frequency of each entry in ``terms`` within its document's scope."""
    scopes, terms = scopes.dictionary_encode("encode"), terms.dictionary_encode(
        "encode"
    )

    def encode_key(scope: np.ndarray, term: pa.Array) -> np.ndarray:
        return scope.astype(np.int64) * len(terms.dictionary) + term.to_numpy()

    entry_keys = encode_key(scopes.indices.to_numpy()[doc_indices], terms.indices)
    unique_keys, inverse = np.unique(entry_keys, return_inverse=True)
    frequencies = np.bincount(inverse, copies[doc_indices]).astype(np.int64)
    global_freqs = global_freqs.filter(pc.is_in(global_freqs["term"], terms.dictionary))
    global_keys = encode_key(
        pc.index_in(global_freqs["scope"], scopes.dictionary).to_numpy(),
        pc.index_in(global_freqs["term"], terms.dictionary),
    )
    positions = np.minimum(
        np.searchsorted(unique_keys, global_keys), len(unique_keys) - 1
    )
    is_match = unique_keys[positions] == global_keys
    frequencies[positions[is_match]] = global_freqs["doc_freq"].to_numpy()[is_match]
    return frequencies[inverse]
