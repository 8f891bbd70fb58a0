"""Cross-document deduplication of paragraphs and passages.

Paragraphs that collide in a MinHash band are verified by their exact Jaccard similarity and
clustered by connected components. Each cluster is kept only in its document with the smallest id.

Paragraph matching misses passages embedded in other text, so an exact substring pass then runs on
the remaining text and removes runs of words that also occur in a document with a smaller id.

Texts are shuffled twice: to fetch the candidates and to remove the duplicate spans. All other
shuffles carry 64-bit hashes instead of text.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from phrasemill.functions.expressions import bind
from phrasemill.llm import passages
from phrasemill.llm.components import EDGE_SCHEMA, find_connected_components
from phrasemill.llm.passages import DedupRules
from phrasemill.llm.tasks import (
    select_id_and_text,
    map_batches,
    map_column,
    map_groups,
    text_or_empty,
)
from phrasemill.llm.tiles import replicate_to_tiles
from phrasemill.operators.joins import join_dimension, with_suffix
from phrasemill.workspace import materialize_as_table

# The version is a hash of the text. It distinguishes different texts that share an id.
_DOCUMENT_KEYS = ["doc_id", "version"]

_SKETCH_SCHEMA = (
    "doc_id long, version int, "
    "paragraphs array<struct<start: int, length: int, node: long, bands: array<long>>>, "
    "anchors array<long>"
)
_ANCHOR_RUN_SCHEMA = "doc_id long, version int, start int, length int, node long, bucket long, windows array<long>"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_duplicate_spans(
    documents: DataFrame, rules: DedupRules = DedupRules(), block_rows: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``removed_words`` and ``removed_spans``.

    Spans are zero-based, end-exclusive code point offsets into the original text. Words are split
    on ASCII whitespace and compared without normalization. Large LSH buckets are split into tiles
    using blocks of about ``block_rows`` rows.

    Null texts and texts without duplicates are returned unchanged. Only cross-document duplicates
    are removed, not those within one text or between rows with the same id. Rows with a null id
    are excluded from matching and returned unchanged. Other columns are ignored, and empty input
    produces empty output.
    """
    return _with_dedup_result(
        documents.select("doc_id", "text"), rules, block_rows
    ).select(
        "doc_id",
        coalesce("cut.text", "row.text").alias("text"),
        coalesce("cut.removed_words", lit(0)).alias("removed_words"),
        coalesce("cut.spans", array().cast(_SPANS_SCHEMA)).alias("removed_spans"),
    )


def deduplicate_substrings(
    documents: DataFrame, rules: DedupRules = DedupRules(), block_rows: int = 1024
) -> DataFrame:
    """Deduplicate ``text`` as in ``remove_duplicate_spans``, keeping all input columns.

    ``n_chars``, if present, is recomputed for modified texts. Rows whose words are all removed are
    dropped; texts that were already null or empty are kept.
    """
    row = col("row").withField("text", coalesce("cut.text", "row.text"))
    if "n_chars" in documents.columns:
        length = F.length("cut.text").cast(documents.schema["n_chars"].dataType)
        row = row.withField("n_chars", coalesce(length, "row.n_chars"))
    retained_rows = when(~col("cut.text").eqNullSafe(""), array(row))
    # Drop rows with inline, because a filter would be planned as a second call to the removal UDF.
    return _with_dedup_result(documents, rules, block_rows).select(
        inline(retained_rows)
    )


def _with_dedup_result(
    documents: DataFrame, rules: DedupRules, block_rows: int
) -> DataFrame:
    version = F.hash("text").alias("version")
    duplicate_spans = _find_duplicate_spans(
        select_id_and_text(documents, version).dropna(subset="doc_id"),
        rules,
        block_rows,
    )
    keyed_documents = documents.select(
        col("doc_id").cast("long").alias("doc_id"), version, struct("*").alias("row")
    )
    joined = keyed_documents.join(
        _with_shuffle_hash_hint(duplicate_spans), _DOCUMENT_KEYS, "left"
    ).withColumn("text", when(isnotnull("repeats"), col("row.text")))
    result_type = f"struct<text: string, removed_words: int, spans: {_SPANS_SCHEMA}>"
    return joined.withColumn(
        "cut",
        map_column(joined, passages.cut, result_type, text_or_empty(), col("repeats")),
    )


def _find_duplicate_spans(
    texts: DataFrame, rules: DedupRules, block_rows: int
) -> DataFrame:
    """Return the duplicate word runs (``repeats``) of each text that has any."""
    sketches = materialize_as_table(
        map_batches(texts, partial(passages.sketch, rules), _SKETCH_SCHEMA)
    )
    paragraphs = sketches.select(*_DOCUMENT_KEYS, inline("paragraphs"))
    collisions = materialize_as_table(_find_band_collisions(paragraphs))
    requests = materialize_as_table(
        _build_reread_requests(paragraphs, collisions, sketches)
    )
    candidates = materialize_as_table(
        texts.join(_with_shuffle_hash_hint(requests), _DOCUMENT_KEYS).dropDuplicates(
            _DOCUMENT_KEYS
        )
    )

    shingle_sets = map_batches(
        candidates.where("size(wanted) > 0").drop("anchors"),
        partial(passages.shingle_sets, rules),
        "node long, least long, shingles array<long>",
    )
    shingle_sets = materialize_as_table(
        shingle_sets.withColumn("shingles", array_distinct("shingles"))
    )
    clusters = _cluster_similar_paragraphs(collisions, shingle_sets, rules, block_rows)
    node_doc_ids = paragraphs.select("node", "doc_id").union(
        clusters.select("node", "least")
    )
    duplicate_paragraphs = materialize_as_table(
        _find_duplicate_runs(paragraphs, node_doc_ids)
    )

    runs_by_document = duplicate_paragraphs.unionByName(
        _find_duplicate_passages(candidates, duplicate_paragraphs, rules)
    ).groupBy(*_DOCUMENT_KEYS)
    return materialize_as_table(
        runs_by_document.agg(flatten(collect_list("runs")).alias("repeats"))
    )


def _find_band_collisions(paragraphs: DataFrame) -> DataFrame:
    """Return the nodes in each LSH ``bucket`` that has several, with their minimum as ``leader``."""
    postings = paragraphs.select("node", explode("bands").alias("bucket"))
    return _filter_shared_buckets(postings, "node").distinct()


def _filter_shared_buckets(postings: DataFrame, member_col: str) -> DataFrame:
    bucket_bounds = postings.groupBy("bucket").agg(
        F.min(member_col).alias("leader"), F.max(member_col).alias("last")
    )
    return join_dimension(
        postings,
        _with_shuffle_hash_hint(bucket_bounds.where("leader < last").drop("last")),
        "bucket",
    )


def _build_reread_requests(
    paragraphs: DataFrame, collisions: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the texts to reread, with their colliding paragraphs and shared anchors.

    Each distinct paragraph is requested only at its first occurrence.
    """
    collisions_by_node = join_dimension(
        paragraphs, collisions.select("node").distinct(), "node"
    ).groupBy("node")
    first_occurrences = collisions_by_node.agg(
        F.min(struct(*_DOCUMENT_KEYS, "start", "length")).alias("at")
    )
    paragraph_requests = first_occurrences.select(
        "at.doc_id",
        "at.version",
        struct("node", "at.start", "at.length").alias("wording"),
    )
    anchors = sketches.select(*_DOCUMENT_KEYS, explode("anchors").alias("bucket"))
    shared_anchors = _filter_shared_buckets(anchors, "doc_id").drop("leader")
    return (
        paragraph_requests.unionByName(shared_anchors, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            collect_list("wording").alias("wanted"),
            collect_set("bucket").alias("anchors"),
        )
    )


def _cluster_similar_paragraphs(
    collisions: DataFrame, shingle_sets: DataFrame, rules: DedupRules, block_rows: int
) -> DataFrame:
    """Find connected components of near-duplicate paragraphs without enumerating all pairs.

    Each distinct paragraph is first compared with its buckets' leaders, which resolves most large
    buckets in linear time. Only paragraphs outside their leader's component are then compared with
    the rest of the bucket.
    """
    non_leaders = collisions.where("node <> leader")
    pairs = non_leaders.selectExpr("node AS node_a", "leader AS node_b").distinct()
    for suffix in ("_a", "_b"):
        pairs = join_dimension(
            pairs, with_suffix(shingle_sets, suffix), "node" + suffix
        )
    total_size = size("shingles_a") + size("shingles_b")
    jaccard = bind(
        size(array_intersect("shingles_a", "shingles_b")),
        lambda n: n / (total_size - n),
    )
    similar_pairs = pairs.where(jaccard >= rules.min_jaccard)
    leader_components = find_connected_components(
        similar_pairs.selectExpr("node_a", "node_b", "least(least_a, least_b) AS least")
    )

    roots = leader_components.select("node", "root")
    with_roots = join_dimension(non_leaders, roots, "node", "left")
    with_roots = join_dimension(
        with_roots, roots.toDF("leader", "leader_root"), "leader", "left"
    )
    in_leader_component = coalesce(col("root") == col("leader_root"), lit(False)).alias(
        "settled"
    )
    members = materialize_as_table(
        with_roots.select("bucket", "node", in_leader_component)
    )
    tiles = replicate_to_tiles(members, block_rows, col("settled")).select(
        "tile", "side", "node"
    )
    tile_edges = map_groups(
        join_dimension(tiles, shingle_sets, "node"),
        "tile",
        partial(passages.link_alike, rules),
        EDGE_SCHEMA,
    )
    return find_connected_components(
        tile_edges.union(leader_components.select("node", "root", "least"))
    )


def _find_duplicate_runs(occurrences: DataFrame, node_doc_ids: DataFrame) -> DataFrame:
    """Return each text's ``runs`` whose ``node`` maps to a smaller id in ``node_doc_ids``."""
    doc_id_bounds = node_doc_ids.groupBy("node").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_nodes = _with_shuffle_hash_hint(
        doc_id_bounds.where("first < last").drop("last")
    )
    duplicates_by_document = (
        join_dimension(occurrences, shared_nodes, "node")
        .where("doc_id > first")
        .groupBy(*_DOCUMENT_KEYS)
    )
    return duplicates_by_document.agg(
        collect_set(struct("start", "length")).alias("runs")
    )


def _find_duplicate_passages(
    candidates: DataFrame, removed_paragraphs: DataFrame, rules: DedupRules
) -> DataFrame:
    """Find word ``runs`` that also occur in an earlier document, outside ``removed_paragraphs``.

    Whole anchor runs are compared first. Individual windows are compared only when an anchor has
    runs with different content, and only for the first occurrence of each distinct run.
    """
    anchored_texts = candidates.where("size(anchors) > 0").drop("wanted")
    anchored_texts = anchored_texts.join(
        _with_shuffle_hash_hint(removed_paragraphs), _DOCUMENT_KEYS, "left"
    )
    anchor_runs = map_batches(
        anchored_texts, partial(passages.anchored_stretches, rules), _ANCHOR_RUN_SCHEMA
    )
    anchor_runs = materialize_as_table(anchor_runs)

    first_occurrences = anchor_runs.groupBy("bucket", "node").agg(
        F.min("doc_id").alias("doc_id")
    )
    collisions = _filter_shared_buckets(first_occurrences, "node").select(
        "node", "doc_id"
    )
    colliding_runs = materialize_as_table(
        anchor_runs.join(_with_shuffle_hash_hint(collisions), ["node", "doc_id"])
    )
    windows = colliding_runs.select(
        *_DOCUMENT_KEYS, "start", posexplode("windows").alias("shift", "node")
    )
    windows = windows.withColumns(
        {"start": expr("start + shift"), "length": lit(rules.min_words)}
    )
    return _find_duplicate_runs(anchor_runs, anchor_runs).union(
        _find_duplicate_runs(windows, windows)
    )


def _with_shuffle_hash_hint(build_side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the much smaller side to avoid sorting both sides."""
    return build_side.hint("shuffle_hash")
