"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from phrasemill.workspace import materialize, materialize_as_table

# Keys are broadcast as 8-byte hashes, so this limit keeps the broadcast well under 100 MB.
MAX_BROADCAST_KEYS = 2_000_000

# Equivalent limit for narrow rows, such as a name and one or two numeric columns.
MAX_BROADCAST_ROWS = 200_000

# Maximum prefilter bitmap size in 64-bit words. A million keys give a 3% false positive rate.
_SIEVE_WORDS = 1 << 19


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that has few rows per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the dimension if its runtime size is small. Otherwise
    it splits skewed fact partitions across tasks, but only if both sides come directly from a
    shuffle, which is not the case for a dimension just aggregated by the same keys. The null-safe
    comparison hashes the keys differently, forcing a separate shuffle of the dimension.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_other_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return facts.join(
        dimension.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def collect_if_small(dimension: DataFrame) -> DataFrame | None:
    """Return a local copy of a narrow DataFrame, or None if it exceeds ``MAX_BROADCAST_ROWS``."""
    first_rows = dimension.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if first_rows.num_rows > MAX_BROADCAST_ROWS:
        return None
    return dimension.sparkSession.createDataFrame(first_rows, dimension.schema)


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Eagerly evaluate a narrow DataFrame and add a broadcast hint if it is small.

    AQE would make the same decision, but only after shuffling the other side of the join.
    """
    local_df = collect_if_small(dimension)
    return materialize(dimension) if local_df is None else broadcast(local_df)


def build_key_prefilter(
    keys_df: DataFrame, keys: Sequence[str], max_keys: int = MAX_BROADCAST_KEYS
) -> Callable[[DataFrame], DataFrame]:
    """Build a prefilter that keeps at least the rows whose key appears in ``keys_df``.

    Small key sets are broadcast and applied during the scan, which avoids shuffling the large
    table. Above ``max_keys`` the filter is a no-op, and the downstream join shuffles the table.
    """
    key_hashes = materialize(
        keys_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    )
    if key_hashes.count() > max_keys:
        return lambda rows: rows
    join_condition = xxhash64(*keys) == col("_wanted")
    return lambda rows: rows.join(broadcast(key_hashes), join_condition, "semi")


def prefilter_by_bitmap(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter ``rows`` against all columns of ``keys_df``, without shuffling ``rows``.

    Key hashes are broadcast as a bitmap whose size is bounded regardless of the key count. Every
    matching row is kept, but false positives are possible.
    """
    if rows.select(*keys_df.columns).dtypes != keys_df.dtypes:
        # Equal values of different types have different hashes.
        return rows
    key_hash = xxhash64(*keys_df.columns)
    word_idx = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_idx.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = [word_idx == col("_word"), bit_mask.bitwiseAND(col("_bits")) != 0]
    return rows.join(broadcast(bitmap), is_bit_set, "semi")


def overall(rows: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``rows`` as a scalar subquery, usable in any DataFrame."""
    return rows.agg(aggregate).scalar()


def with_suffix(rows: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name to disambiguate the two sides of a pair."""
    return rows.toDF(*(name + suffix for name in rows.columns))


def canonicalize_pair(first: str, second: str) -> list[Column]:
    """Return an unordered pair with the smaller value in ``first`` and the larger in ``second``."""
    return [least(first, second).alias(first), greatest(first, second).alias(second)]


def enrich_pairs(
    pairs: DataFrame, rows: DataFrame, id_column: str, columns: Sequence[str]
) -> DataFrame:
    """Join ``columns`` onto both sides of each ``(id_a, id_b)``, suffixed ``_a`` and ``_b``."""
    attributes = rows.select(col(id_column).alias("id"), *columns)
    enriched = pairs = materialize_as_table(pairs)
    for suffix in ("_a", "_b"):
        lookup_df = prefilter_by_bitmap(
            with_suffix(attributes, suffix), pairs.select("id" + suffix)
        )
        enriched = join_dimension(enriched, lookup_df, "id" + suffix)
    return enriched


def enrich_cross_group_pairs(
    pairs: DataFrame,
    rows: DataFrame,
    id_column: str,
    group: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Apply ``enrich_pairs`` and keep the pairs whose ``group`` values are non-null and differ."""
    enriched = enrich_pairs(pairs, rows, id_column, [group, *columns])
    return enriched.where(col(f"{group}_a") != col(f"{group}_b"))
