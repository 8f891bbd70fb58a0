"""Synthetic test data and simple, unoptimized reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = (
    "ba be bi bo ka ke ki ko la le li lo ma me mi mo na ne ni no ra re ri ro".split()
)

# Column names that the operators use internally, plus two that require quoting.
_CLASHING_COLUMNS = (
    "row id key node place score spans cut repeats version fingerprint component_id content kept "
    "rank tile bucket block least token_ids start length offset word window matches a.b x`y"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  edge  spaces and\ttabs\n",
    "ÉCOLE école ΟΔΟΣ İstanbul straße é ́mark",
    "no break and wide\x1fspace",
    "漢字 と 😀😀 emoji 𝔘",
    "it's we'LL don't... a,b.c 3.14 <|endoftext|> <|ENDOFTEXT|>",
    "nul\x00inside",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text whose word trigrams are unlikely to occur with another seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


def tokenize(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that expose name collisions and quoting bugs in operators."""
    return df.select("*", *(lit(name).alias(name) for name in _CLASHING_COLUMNS))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame in up to three partitions, with clashing columns."""
    df = spark.createDataFrame(list(rows), "doc_id long, text string")
    return with_clashing_columns(df.coalesce(3))


def bag(rows: DataFrame | Iterable) -> Counter:
    """Return the rows as a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
