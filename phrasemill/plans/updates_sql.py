"""DuckDB reference SQL for the queries in ``updates``, recomputing each result in full."""

from phrasemill.plans.shared_sql import (
    DISTINCT_REVIEWS,
    LABELLED_REVIEWS,
    LATEST_FETCHES,
    POST_FIELDS,
    POSTS_WITH_TEXT,
    author_phrase_counts_sql,
    document_frequencies_sql,
    engagement,
    naive_bayes_sql,
    prepared_posts_sql,
    prepared_reviews_sql,
    top_k_sql,
    term_weights_sql,
    top_posts,
    archive_idf_weights_sql,
)

POSTS_UPSERT = f"""
    SELECT {POST_FIELDS}, fetched_at,
           if(post_id IN (SELECT post_id FROM posts), 'updated', 'inserted') AS outcome
    FROM ({LATEST_FETCHES})
    UNION ALL
    SELECT {POST_FIELDS}, NULL, 'kept' FROM posts ANTI JOIN post_feed USING (post_id)
"""

PHRASE_COUNTS_REFRESH = f"""
    SELECT handle, phrase, coalesce(earlier.n, 0) AS n_before, coalesce(later.n, 0) AS n_after
    FROM ({author_phrase_counts_sql()}) AS earlier
    FULL JOIN ({author_phrase_counts_sql(POSTS_UPSERT)}) AS later USING (handle, phrase)
    WHERE handle IS NOT NULL AND n_before <> n_after
"""

IDF_REFRESH = f"""
    SELECT term, coalesce(earlier.doc_freq, 0) AS doc_freq_before, later.doc_freq,
           ln(((SELECT count(text) FROM ({POSTS_UPSERT})) + 1) / (later.doc_freq + 1)) AS idf
    FROM ({document_frequencies_sql(POSTS_UPSERT)}) AS later
    LEFT JOIN ({document_frequencies_sql(POSTS_WITH_TEXT)}) AS earlier USING (term)
"""

STREAM_DAILY_RATINGS = f"""
    SELECT make_timestamp(epoch_us(reviewed_at))::DATE AS review_date, count(*) AS n_reviews,
           count(usable) AS n_rated, count(*) FILTER (usable >= 4) AS n_positive,
           avg(usable) AS mean_rating
    FROM ({DISTINCT_REVIEWS})
    GROUP BY review_date
"""

STREAM_REVIEW_PHRASES = f"""
    SELECT phrase, count(*) FILTER (is_positive) AS n_positive,
           count(*) FILTER (NOT is_positive) AS n_negative
    FROM (
        SELECT is_positive, unnest(phrases) AS phrase
        FROM ({prepared_reviews_sql(f"SELECT DISTINCT * FROM ({LABELLED_REVIEWS})")})
    )
    GROUP BY phrase
"""

STREAM_FEEDBACK_SENTIMENT = f"""
    SELECT feedback_id, log_odds, is_positive FROM ({naive_bayes_sql("terms")})
"""

STREAM_AUTHOR_ENGAGEMENT = engagement(LATEST_FETCHES)

STREAM_TOP_POSTS = top_posts(LATEST_FETCHES)

_POSTS_PER_WINDOW = f"""
    SELECT to_timestamp(slot * 6 * 3600) AS window_start, phrase, count(DISTINCT post_id) AS n_posts
    FROM (
        SELECT post_id, phrase, floor(epoch(fetched_at) / (6 * 3600)) - unnest(range(4)) AS slot
        FROM (
            SELECT post_id, fetched_at, unnest(phrases) AS phrase
            FROM ({prepared_posts_sql("FROM post_feed")})
        )
    )
    GROUP BY ALL
"""

STREAM_TRENDING_PHRASES = f"""
    SELECT window_start, rank, phrase, n_posts
    FROM ({top_k_sql(_POSTS_PER_WINDOW, "window_start", "n_posts DESC, phrase", 10)})
"""

STREAM_SIMILAR_POST_ALERTS = f"""
    SELECT fetch_id, post_id, first(other ORDER BY cosine DESC, other) AS match_id,
           max(cosine) AS score, count(*) AS n_matches
    FROM (
        SELECT fetch_id, fetched.post_id, archived.post_id AS other,
               round(sum(fetched.unit * archived.unit), 9) AS cosine
        FROM (
            {archive_idf_weights_sql("SELECT DISTINCT * FROM post_feed", "fetch_id, post_id")}
        ) AS fetched
        JOIN ({term_weights_sql(POSTS_WITH_TEXT, scope="true")}) AS archived USING (term)
        GROUP BY ALL
    )
    WHERE cosine >= 0.75 AND other <> post_id
    GROUP BY ALL
"""
