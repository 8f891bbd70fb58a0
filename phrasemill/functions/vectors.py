"""Column expressions for sparse vectors.

A *bag* of words is an array of ``(term, count)`` sorted by term, so bags with the same contents
compare equal. *Weights* are a map from term to weight. Spark ML's vector type is used only for
input and output.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    arrays_zip,
    coalesce,
    from_json,
    get,
    lit,
    log,
    map_filter,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    to_json,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import StructType

from phrasemill.functions.expressions import ColumnOrName, as_column, bind


def bag_of_words(terms: ColumnOrName) -> Column:
    """Count terms within each row by run-length encoding the sorted terms."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def mark_run_end(term: Column, idx: Column) -> Column:
            return when(term == get(sorted_terms, idx + 1), 0).otherwise(idx + 1)

        def to_term_counts(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_idx: struct(
                    sorted_terms[end - 1].alias("term"),
                    (end - coalesce(get(run_ends, run_idx - 1), lit(0))).alias("count"),
                ),
            )

        return bind(
            array_remove(transform(sorted_terms, mark_run_end), 0), to_term_counts
        )

    return bind(sort_array(terms), run_length_encode)


def inverse_document_frequency(n_docs: ColumnOrName, doc_freq: ColumnOrName) -> Column:
    """Compute ``ln((n_docs + 1) / (doc_freq + 1))``, which is zero for a term in every document."""
    return log((as_column(n_docs) + 1) / (as_column(doc_freq) + 1))


def elementwise_products(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two weight maps element-wise, keeping only terms present in both."""
    products = map_zip_with(left, right, lambda _, a, b: a * b)
    return map_filter(products, lambda _, product: product.isNotNull())


def dot(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the dot product of two weight maps in linear time."""
    products = map_values(map_zip_with(left, right, lambda _, a, b: a * b))
    return aggregate(products, lit(0.0), lambda acc, x: coalesce(acc + x, acc))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending ``indices`` and their ``values``.

    Spark cannot cast to ``VectorUDT``, so this round-trips through JSON to avoid a Python UDF.
    """
    vector_struct = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = to_json(struct(vector_struct.alias("vector")))
    return from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def unpack_vector(vector: ColumnOrName) -> tuple[Column, Column]:
    """Return the stored indices and values of a sparse or dense Spark ML vector."""
    vector_struct = unwrap_udt(vector)
    values = vector_struct["values"]
    return (
        coalesce(vector_struct["indices"], transform(values, lambda _, idx: idx)),
        values,
    )


def vector_as_bag(vector: ColumnOrName, count_type: str = "double") -> Column:
    """Convert a Spark ML vector to a bag of words, with indices as terms and values as counts."""
    return arrays_zip(*unpack_vector(vector)).cast(
        f"array<struct<term:int,count:{count_type}>>"
    )
