"""Detect license text in documents using only built-in Spark functions.

Texts are split into overlapping windows, with one window size per template size class. MinHash LSH
retrieves candidate templates for each window. Candidates are then verified by exact containment:
the fraction of the template's shingles present in the window.

A window of ``W`` shingles that contains a fraction ``c`` of a template of ``m`` shingles has a
Jaccard similarity with it of at least ``cm / (W + (1 - c)m)``, which determines the number of bands.
Shingles that appear in no template are filtered out first. This can only increase the similarity,
and it leaves most windows empty, so very little data is hashed or shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from phrasemill.functions.expressions import array_literal, bind
from phrasemill.llm.license_templates import TEMPLATES, LicenseTemplate
from phrasemill.llm.minhash import required_bands

# Shingles must fit in short notices such as "All rights reserved".
SHINGLE_WORDS = 3
MIN_CONTAINMENT = 0.8

# Templates are broadcast, so their count and total size are capped.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARACTERS = 5_000_000

_BAND_ROWS = 2

# Each shingle belongs to this many windows, so any span of up to 3/4 of the window size fits
# entirely in one window.
_WINDOW_OVERLAP = 4

_MATCH_SCHEMA = (
    "struct<license: string, containment: double, first_word: int, last_word: int>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    recall: float = 0.999,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Scan each row's full text and return its ``doc_id``, sorted ``licenses`` and ``matches``.

    Each license occurrence is a match, with its ``containment`` and the zero-based positions of its
    first and last word. Words are case-insensitive runs of letters and digits. Even a worst-case
    match is retrieved with probability ``recall``. When licenses of the same family overlap, only
    the best-scoring matches are kept, including ties.

    Null or empty text has no licenses. Duplicate rows and rows with a null id are scanned normally.
    Other columns are ignored, and empty input produces empty output.
    """
    prepared_templates = _prepare_templates(documents, templates, shingle_size)
    size_stats = (
        prepared_templates.groupBy("window").agg(F.min(size("wanted"))).collect()
    )
    if not size_stats or any(min_shingles == 0 for _, min_shingles in size_stats):
        raise ValueError(
            f"There must be templates, each of at least {shingle_size} words."
        )
    size_classes = [
        struct(
            lit(window_size).alias("window"),
            lit(min_shingles).alias("smallest"),
            lit(
                required_window_bands(
                    window_size, min_shingles, min_containment, recall
                )
            ).alias("bands"),
        )
        for window_size, min_shingles in size_stats
    ]
    exploded_classes = inline(array(*size_classes))

    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("doc_id", "text").alias("row"),
        col("text").cast("string").alias("text"),
    )
    template_shingles = broadcast(
        prepared_templates.select(explode("wanted").alias("shingle"))
    )
    hits = _build_shingles(texts, ["row"], shingle_size).join(
        template_shingles, "shingle", "semi"
    )
    windows = _find_candidate_windows(
        hits.select("*", exploded_classes), min_containment
    )

    sized_templates = (
        prepared_templates.withColumnRenamed("window", "own")
        .select("*", exploded_classes)
        .where("own = window")
    )
    lsh_index = sized_templates.select(
        "template", explode(_compute_band_keys("wanted")).alias("band")
    )
    window_bands = windows.select(
        "row", "held", "hits", explode(_compute_band_keys("held")).alias("band")
    )
    candidate_pairs = (
        window_bands.join(broadcast(lsh_index), "band").drop("band").distinct()
    )
    candidates = candidate_pairs.join(broadcast(prepared_templates), "template")
    max_match_words = max(window_size for window_size, _ in size_stats) + shingle_size
    best_matches = _select_best_matches(
        _verify_candidates(candidates, min_containment, shingle_size), max_match_words
    )

    matches = coalesce("matches", array().cast(f"array<{_MATCH_SCHEMA}>"))
    return (
        texts.drop("text")
        .join(best_matches, "row", "left")
        .select(
            "doc_id",
            array_distinct(matches.license).alias("licenses"),
            matches.alias("matches"),
        )
    )


def required_window_bands(
    window_size: int, template_size: int, min_containment: float, recall: float
) -> int:
    """Return the band count that achieves ``recall`` for a full window. Sizes are in shingles."""
    n_shared = min_containment * template_size
    return required_bands(
        n_shared / (window_size + template_size - n_shared), _BAND_ROWS, recall
    )


def _prepare_templates(
    documents: DataFrame, templates: Sequence[LicenseTemplate], shingle_size: int
) -> DataFrame:
    """Compute each template's distinct shingles (``wanted``) and ``window`` size.

    The size is the smallest power of two that guarantees one window covers the whole template.
    """
    total_characters = sum(len(template.text) for template in templates)
    if len(templates) > MAX_TEMPLATES or total_characters > MAX_TEMPLATE_CHARACTERS:
        raise ValueError("The templates are too many or too long to broadcast.")
    fields = "template: int, license: string, family: string, text: string"
    records = [
        {"template": template_id, **entry._asdict()}
        for template_id, entry in enumerate(templates)
    ]
    df = documents.sparkSession.tvf.inline(array_literal(records, f"struct<{fields}>"))
    key_columns = ["template", "license", "family"]
    df = df.select(
        *key_columns,
        transform(_word_ngrams(shingle_size), _hash_shingle).alias("shingles"),
    )
    min_size = greatest(
        size("shingles") * _WINDOW_OVERLAP / (_WINDOW_OVERLAP - 1), lit(_WINDOW_OVERLAP)
    )
    window_size = F.pow(2, ceil(log2(min_size))).cast("int").alias("window")
    return df.select(
        *key_columns,
        "shingles",
        array_distinct("shingles").alias("wanted"),
        window_size,
    )


def _word_ngrams(shingle_size: int) -> Column:
    """Return the word n-grams of the ``text`` column as an array of structs."""

    def build_ngrams(words: Column) -> Column:
        count = greatest(size(words) - shingle_size + 1, lit(0))
        return arrays_zip(
            *(F.slice(words, shift + 1, count) for shift in range(shingle_size))
        )

    return bind(
        regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0), build_ngrams
    )


def _hash_shingle(words: Column) -> Column:
    return xxhash64(words)


def _build_shingles(
    texts: DataFrame, key_columns: Sequence[str], shingle_size: int
) -> DataFrame:
    # Use posexplode_outer so Spark does not tokenize each text again to check for an empty array.
    ngrams = texts.select(
        *key_columns,
        posexplode_outer(_word_ngrams(shingle_size)).alias("place", "words"),
    )
    return ngrams.select(
        *key_columns, "place", _hash_shingle(col("words")).alias("shingle")
    )


def _find_candidate_windows(hits: DataFrame, min_containment: float) -> DataFrame:
    """Group ``hits`` into windows, keeping those with enough distinct shingles (``held``) to match."""
    last_window = floor(col("place") / (col("window") / _WINDOW_OVERLAP))
    windowed_hits = hits.withColumn(
        "number", explode(sequence(last_window - _WINDOW_OVERLAP + 1, last_window))
    )
    windows = windowed_hits.groupBy("row", "window", "smallest", "bands", "number").agg(
        sort_array(collect_set(struct("place", "shingle"))).alias("hits")
    )
    with_shingles = windows.withColumn("held", array_distinct("hits.shingle"))
    return with_shingles.where(size("held") / col("smallest") >= min_containment)


def _compute_band_keys(shingles_column: str) -> Column:
    def min_hash(band: Column, row: int) -> Column:
        return array_min(
            transform(shingles_column, lambda x: xxhash64(x, band * _BAND_ROWS + row))
        )

    return transform(
        sequence(lit(1), "bands"),
        lambda band: xxhash64(
            "window", *(min_hash(band, row) for row in range(_BAND_ROWS))
        ),
    )


def _verify_candidates(
    candidates: DataFrame, min_containment: float, shingle_size: int
) -> DataFrame:
    """Return a match for each run of hits that is in template order and meets ``min_containment``.

    If only the window as a whole meets the threshold (e.g. with reordered clauses), all of its hits
    for that template form a single match.
    """

    def meets_threshold(hits: Column) -> Column:
        return size(array_distinct(hits.shingle)) / size("wanted") >= min_containment

    is_contained = (
        size(array_intersect("held", "wanted")) / size("wanted") >= min_containment
    )
    template_hits = F.filter("hits", lambda hit: array_contains("wanted", hit.shingle))
    ordered_run = explode_outer(
        F.filter(bind(template_hits, _split_ordered_runs), meets_threshold)
    )
    verified = candidates.where(is_contained).withColumn("stretch", ordered_run)
    verified = verified.withColumn("hits", coalesce("stretch", template_hits))

    n_shared = size(array_distinct("hits.shingle"))
    match = struct(
        "license",
        "family",
        (n_shared / size("wanted")).alias("containment"),
        (2 * n_shared - size("wanted")).alias("explained"),
        array_min("hits.place").alias("first_word"),
        (array_max("hits.place") + shingle_size - 1).alias("last_word"),
        "template",
        isnotnull("stretch").alias("in_order"),
    )
    return verified.select("row", match.alias("match"))


def _split_ordered_runs(hits: Column) -> Column:
    """Split ``hits`` into runs that follow the order of the template's ``shingles``."""

    def is_boundary(index: Column) -> Column:
        prev_position = array_position("shingles", get(hits, index - 1).shingle).cast(
            "int"
        )
        later_shingles = F.slice("shingles", prev_position + 1, size("shingles"))
        return coalesce(
            ~array_contains(later_shingles, get(hits, index).shingle), lit(True)
        )

    def split_at(boundaries: Column) -> Column:
        starts = F.slice(boundaries, 1, size(boundaries) - 1)
        return transform(
            starts, lambda start, i: F.slice(hits, start + 1, boundaries[i + 1] - start)
        )

    return bind(F.filter(sequence(lit(0), size(hits)), is_boundary), split_at)


def _select_best_matches(matches: DataFrame, max_match_words: int) -> DataFrame:
    """Deduplicate each text's matches and drop any that overlap a better match of the same family.

    Matches span at most ``max_match_words`` words, so only those starting within that range can
    overlap.
    """
    family_window = Window.partitionBy("row", "match.family").orderBy(
        "match.first_word"
    )
    nearby_matches = collect_list("match").over(
        family_window.rangeBetween(-max_match_words, max_match_words)
    )
    match = col("match")

    def drop_superseded(
        df: DataFrame, is_preferred: Callable[[Column], Column]
    ) -> DataFrame:
        def supersedes_match(other: Column) -> Column:
            overlaps = (other.first_word <= match.last_word) & (
                match.first_word <= other.last_word
            )
            return overlaps & is_preferred(other)

        return (
            df.withColumn("rivals", nearby_matches)
            .where(~exists("rivals", supersedes_match))
            .drop("rivals")
        )

    # Prefer in-order matches: a window spanning the end of one notice and the start of the next
    # also contains the whole template, which produces a spurious out-of-order match.
    def is_ordered_alternative(other: Column) -> Column:
        return (other.template == match.template) & other.in_order & ~match.in_order

    def ranks_higher(other: Column) -> Column:
        other_key, match_key = (
            array(m.first_word, m.last_word, m.template) for m in (other, match)
        )
        is_duplicate = (other.license == match.license) & (
            other.explained == match.explained
        )
        return (other.explained > match.explained) | (
            is_duplicate & (other_key < match_key)
        )

    best_matches = drop_superseded(
        drop_superseded(matches.repartition("row").distinct(), is_ordered_alternative),
        ranks_higher,
    )
    output_match = match.dropFields("family", "explained", "template", "in_order")
    return best_matches.groupBy("row").agg(
        sort_array(collect_list(output_match)).alias("matches")
    )
