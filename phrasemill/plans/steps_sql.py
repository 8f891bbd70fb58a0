"""DuckDB reference SQL for the queries in ``steps`` that do not use feature hashing."""

from phrasemill.plans.posts_sql import BUSIEST_AUTHOR
from phrasemill.plans.shared_sql import (
    IS_POSITIVE,
    POPULARITY,
    POSTS_WITH_TEXT,
    document_frequencies_sql,
    prepared_posts_sql,
    prepared_reviews_sql,
    top_k_sql,
    term_weights_sql,
)
from phrasemill.plans.similarity_sql import similar_pairs

STORED_REVIEWS = "SELECT * FROM reviews"

CACHED_FEEDBACK = "SELECT DISTINCT * FROM product_feedback"

REPOST_SHARES = """
    SELECT handle, count(*) AS n_posts,
           count(*) FILTER (is_retweet = 'True') / count(*) AS repost_share
    FROM posts GROUP BY handle
"""

POSTS_WITH_HEADINGS = """
    SELECT post_id AS id, handle AS author, text AS post, retweet_count AS "# reposts" FROM posts
"""

POSTS_OF_BUSIEST_AUTHOR = f"SELECT * FROM posts WHERE handle = ({BUSIEST_AUTHOR})"

ORIGINAL_POSTS = "SELECT * FROM posts WHERE is_retweet = 'False'"

REVIEW_LABELS = f"SELECT review_id, rating, {IS_POSITIVE} AS is_positive FROM reviews"

NEGATIVE_REVIEWS = (
    f"SELECT *, false AS is_positive FROM reviews WHERE NOT {IS_POSITIVE}"
)

POST_POPULARITY = f"SELECT post_id, handle, {POPULARITY} AS popularity FROM posts"

TAGGED_ARCHIVE = "SELECT 'archive' AS origin, * FROM posts"

PRODUCT_COMMENTS = """
    SELECT product_id, review AS text, rating FROM reviews
    UNION ALL
    SELECT product_id, feedback, NULL FROM product_feedback
"""

POST_ROW_NUMBERS = (
    "SELECT post_id, row_number() OVER (ORDER BY post_id) - 1 AS row_id FROM posts"
)

REPOST_FLAG_COUNTS = (
    "SELECT is_retweet, count(is_retweet) AS n FROM posts GROUP BY is_retweet"
)

POPULARITY_STATISTICS = f"""
    SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
           unnest([count(popularity)::DOUBLE, avg(popularity), stddev_samp(popularity),
                   min(popularity), max(popularity)]) AS value
    FROM ({POST_POPULARITY})
"""

OVERALL_ENGAGEMENT = f"""
    SELECT avg(retweet_count) AS avg_retweets, avg(favorite_count) AS avg_favorites,
           count(*) AS n_posts
    FROM ({ORIGINAL_POSTS})
"""

OVERALL_TOP_POSTS = top_k_sql(
    POST_POPULARITY, "true", "popularity DESC NULLS LAST, post_id", 5
)

POST_PHRASE_OCCURRENCES = f"""
    SELECT post_id, unnest(range(len(phrases)))::INT AS pos, unnest(phrases) AS phrase
    FROM ({prepared_posts_sql(POSTS_WITH_TEXT)})
"""

LABELLED_PHRASES = (
    f"SELECT is_positive, unnest(phrases) AS phrase FROM ({prepared_reviews_sql()})"
)

_PHRASE_COUNTS = (
    f"SELECT phrase, count(*) AS n FROM ({POST_PHRASE_OCCURRENCES}) GROUP BY phrase"
)

OVERALL_TOP_PHRASES = top_k_sql(_PHRASE_COUNTS, "true", "n DESC, phrase", 10)

CLEAN_POSTS = f"SELECT post_id, clean_text FROM ({prepared_posts_sql('FROM posts')})"

REVIEW_TEXT_STAGES = f"""
    SELECT review_id, clean_text, tokens, terms, phrases FROM ({prepared_reviews_sql("FROM reviews")})
"""

REVIEW_TOKENS = f"SELECT review_id, tokens FROM ({REVIEW_TEXT_STAGES})"

REVIEW_TERMS = f"SELECT review_id, terms FROM ({REVIEW_TEXT_STAGES})"

REVIEW_TRIGRAMS = f"SELECT review_id, phrases FROM ({REVIEW_TEXT_STAGES})"

OVERALL_IDF = f"""
    SELECT *, ln((n_docs + 1) / (doc_freq + 1)) AS idf
    FROM (
        SELECT *, (SELECT count(text) FROM posts) AS n_docs
        FROM ({document_frequencies_sql(POSTS_WITH_TEXT)})
    )
"""

POST_TERM_WEIGHTS = f"SELECT handle, post_id, term, weight FROM ({term_weights_sql()})"

PAIRS_UNDER_ONE_IDF = f"""
    SELECT id_a, id_b, score FROM ({similar_pairs(term_weights_sql(POSTS_WITH_TEXT, scope="true"))})
"""

_PAIRS_WITH_POSTS = f"""
    ({similar_pairs()}) JOIN posts AS a ON a.post_id = id_a JOIN posts AS b ON b.post_id = id_b
"""

ALL_REPEATS_WITHIN_AUTHOR = f"""
    SELECT a.handle, id_a, id_b, a.time AS time_a, a.text AS text_a, b.time AS time_b,
           b.text AS text_b, score
    FROM {_PAIRS_WITH_POSTS} WHERE handle_a = handle_b
"""

ALL_REPEATS_ACROSS_AUTHORS = f"""
    SELECT id_a, id_b, handle_a, a.text AS text_a, handle_b, b.text AS text_b, score
    FROM {_PAIRS_WITH_POSTS} WHERE handle_a <> handle_b
"""
