"""DuckDB reference SQL for the queries in ``features`` that do not use hashing."""

from phrasemill.plans.shared_sql import (
    LATEST_FETCHES,
    POSTS_WITH_TEXT,
    prepared_posts_sql,
    top_k_sql,
    term_weights_sql,
    archive_idf_weights_sql,
)

_AUTHOR_SIZES = "SELECT handle, count(text) AS n_posts FROM posts GROUP BY handle"

_AUTHOR_FREQUENCIES = f"""
    SELECT handle, term, count(*) AS doc_freq
    FROM (SELECT handle, unnest(list_distinct(terms)) AS term FROM ({prepared_posts_sql()}))
    GROUP BY ALL
"""

AUTHOR_IDF_MODEL = f"""
    SELECT *, ln((n_posts + 1) / (doc_freq + 1)) AS idf
    FROM ({_AUTHOR_FREQUENCIES}) JOIN ({_AUTHOR_SIZES}) USING (handle)
"""

_NEW_POSTS = (
    f"FROM ({LATEST_FETCHES}) ANTI JOIN posts USING (post_id) WHERE handle IS NOT NULL"
)

FEED_FEATURES_FROM_SAVED_IDF = f"""
    SELECT post_id, handle, term,
           n * ln((coalesce(n_posts, 0) + 1) / (coalesce(doc_freq, 0) + 1)) AS weight,
           doc_freq IS NOT NULL AS is_known
    FROM (
        SELECT *, count(*) AS n
        FROM (SELECT post_id, handle, unnest(terms) AS term FROM ({prepared_posts_sql(_NEW_POSTS)}))
        GROUP BY ALL
    )
    LEFT JOIN ({_AUTHOR_FREQUENCIES}) USING (handle, term)
    LEFT JOIN ({_AUTHOR_SIZES}) USING (handle)
"""

_WEIGHTS = term_weights_sql(POSTS_WITH_TEXT, scope="true")
_KEYWORD_CANDIDATES = f"FROM ({_WEIGHTS}) WHERE term <> '' AND weight > 0"

POST_KEYWORDS = f"""
    SELECT post_id, rank, term, weight
    FROM ({top_k_sql(_KEYWORD_CANDIDATES, "post_id", "round(weight, 9) DESC, term", 3)})
"""

_SEARCH_SCORES = f"""
    SELECT search_id, post_id, handle, sum(asked.unit * post.unit) AS score
    FROM ({archive_idf_weights_sql("FROM search_texts", "search_id")}) AS asked
    JOIN ({_WEIGHTS}) AS post USING (term)
    GROUP BY ALL HAVING score > 0
"""

POST_SEARCH = f"""
    SELECT search_id, rank, post_id, handle, score
    FROM ({top_k_sql(_SEARCH_SCORES, "search_id", "round(score, 9) DESC, post_id", 10)})
"""
