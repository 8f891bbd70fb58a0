"""Reports on similar posts and reviews.

Unless stated otherwise, posts are weighted with per-author IDF, so identical texts by different
authors can score below 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    map_entries,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from phrasemill.functions.measures import round_score
from phrasemill.functions.text import TextPreprocessor
from phrasemill.functions.vectors import elementwise_products
from phrasemill.operators.joins import (
    enrich_cross_group_pairs,
    enrich_pairs,
    join_dimension,
)
from phrasemill.operators.ranking import sort_descending, top_k
from phrasemill.operators.relational import where_not_null
from phrasemill.operators.tfidf import HASH_BUCKETS
from phrasemill.reports.post_phrases import authored
from phrasemill.similarity import (
    MIN_COSINE,
    Corpus,
    ExactSearch,
    Matches,
    SampledTermSearch,
    Scope,
    Search,
    find_similar,
)
from phrasemill.similarity.buckets import PAIR
from phrasemill.similarity.join import expand_to_document_pairs, scored
from phrasemill.similarity.neighbours import closest_vectors
from phrasemill.workspace import materialize


def match_posts(
    posts: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    scope: Scope = Scope.ALL,
    search: Search = ExactSearch(),
    n_words: int = 1,
    n_buckets: int | None = None,
) -> Matches:
    """Match similar posts on their terms or n-grams, which are hashed if ``n_buckets`` is set."""
    terms = text.phrases("text", n_words)
    corpus = Corpus.from_terms(
        authored(posts), "post_id", terms, "handle", n_buckets=n_buckets
    )
    return find_similar(corpus, corpus.fit_idf(), min_cosine, scope, search)


def find_pairs_within_author(
    posts: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Find pairs of similar posts by the same author using hashed terms, highest score first."""
    scope = Scope.WITHIN_GROUPS
    matches = match_posts(
        posts, text, min_cosine, scope, search, n_buckets=HASH_BUCKETS
    )
    return build_within_author_report(
        matches.pairs(col("group_a").alias("handle")), posts
    )


def find_pairs_across_authors(
    posts: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
) -> DataFrame:
    """Find pairs of similar posts by different authors using hashed terms, highest score first."""
    scope = Scope.ACROSS_GROUPS
    matches = match_posts(
        posts, text, min_cosine, scope, search, n_buckets=HASH_BUCKETS
    )
    return build_cross_author_report(matches.pairs(), posts)


def build_within_author_report(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Build a report of scored pairs that share a ``handle``, with both posts' times and texts."""
    enriched = enrich_pairs(pairs, posts, "post_id", ["time", "text"])
    return _sort_by_score(
        enriched, "handle", "id_a", "id_b", "time_a", "text_a", "time_b", "text_b"
    )


def build_cross_author_report(pairs: DataFrame, posts: DataFrame) -> DataFrame:
    """Build a report of the scored pairs whose authors differ, with both handles and texts."""
    enriched = enrich_cross_group_pairs(pairs, posts, "post_id", "handle", ["text"])
    return _sort_by_score(
        enriched, "id_a", "id_b", "handle_a", "text_a", "handle_b", "text_b"
    )


def find_all_pairs(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Find all pairs of similar posts, within and across authors."""
    return match_posts(posts, text, min_cosine).pairs(_is_same_author())


def find_pairs_by_phrases(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Find all pairs of similarly worded posts by comparing their word trigrams."""
    n_shared = size(elementwise_products("weights_a", "weights_b")).alias("n_shared")
    matches = match_posts(posts, text, min_cosine, n_words=3)
    return matches.pairs(_is_same_author(), n_shared, from_weights=True)


def top_shared_terms(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE, k: int = 3
) -> DataFrame:
    """Return the ``k`` words contributing most to the cosine of each similar cross-author pair."""
    contributions = map_entries(elementwise_products("weights_a", "weights_b"))
    sortable = transform(
        F.filter(contributions, lambda entry: (entry.key != "") & (entry.value > 0)),
        lambda entry: struct(
            (-round_score(entry.value)).alias("order"), entry.alias("part")
        ),
    )
    top_terms = F.slice(sort_array(sortable), 1, k)["part"].alias("leading")
    matches = match_posts(posts, text, min_cosine, Scope.ACROSS_GROUPS)
    pairs = matches.pairs(top_terms, from_weights=True)
    return pairs.select("id_a", "id_b", posexplode("leading")).selectExpr(
        "id_a",
        "id_b",
        "pos + 1 AS rank",
        "col.key AS term",
        "col.value AS contribution",
    )


def compare_idf_scopes(
    posts: DataFrame, text: TextPreprocessor, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the pairs that match under per-author IDF, global IDF or both, with both scores."""
    author_matches = match_posts(posts, text, min_cosine)
    corpus = author_matches.corpus
    global_matches = find_similar(corpus, corpus.fit_idf(per_group=False), min_cosine)

    links = author_matches.candidates.union(global_matches.candidates).distinct()
    for matches, name in ((author_matches, "by_author"), (global_matches, "overall")):
        vectors = matches.vectors.select(
            "vector_id", col("copies").alias(name), "weights"
        )
        links = scored(links, vectors, vectors, "left").withColumnRenamed(
            "score", f"score_{name}"
        )
        links = links.drop("weights_a", "weights_b")
    # A post may have a vector under only one of the two IDF models.
    copies = (
        expr(f"coalesce(by_author_{side}, overall_{side}) AS copies_{side}")
        for side in "ab"
    )
    links = links.select(*PAIR, *copies, "score_by_author", "score_overall")

    is_author_match = round_score("score_by_author") >= min_cosine
    is_global_match = round_score("score_overall") >= min_cosine
    found_by = when(is_author_match & is_global_match, "both").when(
        is_author_match, "author"
    )
    links = links.where(is_author_match | is_global_match)
    return expand_to_document_pairs(
        links.withColumn("found_by", found_by.otherwise("overall")), corpus
    )


def find_nearest_posts(
    posts: DataFrame,
    text: TextPreprocessor,
    k: int = 5,
    min_cosine: float = 0.5,
    search: SampledTermSearch = SampledTermSearch(recall=0.9, draws=64),
) -> DataFrame:
    """Find each post's ``k`` approximate nearest neighbours, using a global IDF.

    Duplicate posts have the same neighbours, so the list is computed once per vector. It holds
    up to ``k + 1`` entries because each post is then excluded from its own results.
    """
    corpus = Corpus.from_terms(
        where_not_null(posts, "text"), "post_id", text.terms("text")
    )
    vectors = materialize(corpus.vectors(corpus.fit_idf()))
    links = closest_vectors(vectors, k, min_cosine, search).toDF(
        "vector_id", "other_id", "score"
    )
    links = links.union(
        vectors.where("copies > 1").selectExpr("vector_id", "vector_id", "1D")
    )
    members = materialize(corpus.members().select("vector_id", "id"))
    first_members = top_k(members, ["vector_id"], ["id"], k + 1).drop("rank")

    order_by = [round_score("score").desc(), "neighbour_id"]
    candidates = join_dimension(
        links, first_members.toDF("other_id", "neighbour_id"), "other_id"
    )
    neighbours = top_k(candidates, ["vector_id"], order_by, k + 1).groupBy("vector_id")
    entry = struct("rank", "neighbour_id", "score")
    neighbours = neighbours.agg(sort_array(collect_list(entry)).alias("closest"))
    without_self = F.filter(
        "closest", lambda neighbour: neighbour.neighbour_id != col("id")
    )
    exploded = join_dimension(members, neighbours, "vector_id").select(
        "id", posexplode(F.slice(without_self, 1, k))
    )
    return exploded.selectExpr(
        "id AS post_id", "col.neighbour_id", "pos + 1 AS rank", "col.score"
    )


def find_similar_reviews(
    reviews: DataFrame,
    text: TextPreprocessor,
    min_cosine: float = MIN_COSINE,
    search: Search = SampledTermSearch(),
    min_terms: int = 10,
) -> DataFrame:
    """Find copied or reworded reviews with a global IDF. ``min_terms`` skips short generic ones."""
    deduplicated = (
        where_not_null(reviews, "review")
        .select("review_id", "product_id", "review")
        .distinct()
    )
    corpus = Corpus.from_terms(
        deduplicated, "review_id", text.terms("review"), carry=["product_id"]
    )
    matches = find_similar(
        corpus, corpus.fit_idf(), min_cosine, search=search, min_terms=min_terms
    )
    pairs = enrich_pairs(matches.pairs(), corpus.documents, "id", ["product_id"])
    return pairs.selectExpr(
        "id_a", "id_b", "product_id_a = product_id_b AS same_product", "score"
    )


def _is_same_author() -> Column:
    return (col("group_a") == col("group_b")).alias("same_author")


def _sort_by_score(pairs: DataFrame, *columns: str) -> DataFrame:
    return sort_descending(pairs.select(*columns, "score"), "score", "id_a", "id_b")
