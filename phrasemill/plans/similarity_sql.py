"""DuckDB reference SQL for the exact queries in ``similarity``, using brute-force pair scoring."""

from phrasemill.plans.shared_sql import (
    AUTHORED_POSTS,
    POSTED_AT,
    top_k_sql,
    term_weights_sql,
)


def cosines(weights_sql: str) -> str:
    """Build SQL for the cosine similarity of every post pair that shares a term.

    The query returns one row per pair (``id_a < id_b``) with both handles, ``n_shared`` and
    ``score``.
    """
    return f"""
        WITH weights AS ({weights_sql})
        SELECT a.post_id AS id_a, b.post_id AS id_b, a.handle AS handle_a, b.handle AS handle_b,
               count(*)::INT AS n_shared, sum(a.unit * b.unit) AS score
        FROM weights AS a JOIN weights AS b ON a.term = b.term AND a.post_id < b.post_id
        GROUP BY ALL
    """


def similar_pairs(weights_sql: str = term_weights_sql()) -> str:
    """Build SQL for post pairs with a cosine similarity of at least 0.75."""
    return f"FROM ({cosines(weights_sql)}) WHERE round(score, 9) >= 0.75"


_SYMMETRIC_PAIRS = f"""
    WITH pairs AS ({similar_pairs()})
    SELECT id_a, id_b, handle_a, handle_b, score FROM pairs
    UNION ALL
    SELECT id_b, id_a, handle_b, handle_a, score FROM pairs
"""

SIMILAR_POSTS_EXACT = f"""
    SELECT id_a, id_b, handle_a = handle_b AS same_author, score FROM ({similar_pairs()})
"""

SIMILAR_POSTS_BY_PHRASES = f"""
    SELECT id_a, id_b, handle_a = handle_b AS same_author, n_shared, score
    FROM ({similar_pairs(term_weights_sql(items="phrases"))})
"""

_CONTRIBUTIONS = f"""
    WITH units AS ({term_weights_sql()})
    SELECT id_a, id_b, a.term, a.unit * b.unit AS contribution
    FROM ({similar_pairs("FROM units")})
    JOIN units AS a ON a.post_id = id_a
    JOIN units AS b ON b.post_id = id_b AND b.term = a.term
    WHERE handle_a <> handle_b AND a.term <> '' AND contribution > 0
"""

SIMILAR_PAIR_SHARED_TERMS = f"""
    SELECT id_a, id_b, rank, term, contribution
    FROM ({top_k_sql(_CONTRIBUTIONS, "id_a, id_b", "round(contribution, 9) DESC, term", 3)})
"""

IDF_SCOPE_COMPARISON = f"""
    SELECT * EXCLUDE (author_finds, overall_finds),
           CASE WHEN author_finds AND overall_finds THEN 'both'
                WHEN author_finds THEN 'author' ELSE 'overall' END AS found_by
    FROM (
        SELECT id_a, id_b, own.score AS score_by_author, joint.score AS score_overall,
               round(own.score, 9) >= 0.75 AS author_finds,
               round(joint.score, 9) >= 0.75 AS overall_finds
        FROM ({cosines(term_weights_sql())}) AS own
        JOIN ({cosines(term_weights_sql(scope="true"))}) AS joint USING (id_a, id_b)
    )
    WHERE author_finds OR overall_finds
"""

AUTHOR_REPETITION_RATE = f"""
    SELECT handle, n_posts, count(id_a) // 2 AS n_pairs, count(DISTINCT id_a) AS n_repeated,
           n_repeated / n_posts AS repeated_share
    FROM (SELECT handle, count(*) AS n_posts FROM ({AUTHORED_POSTS}) GROUP BY handle)
    LEFT JOIN ({_SYMMETRIC_PAIRS}) ON handle_a = handle AND handle_b = handle
    GROUP BY handle, n_posts
"""

AUTHOR_MESSAGE_OVERLAP = f"""
    SELECT handle_a, handle_b, count(*) AS n_pairs, count(DISTINCT id_a) AS n_posts_a,
           count(DISTINCT id_b) AS n_posts_b, avg(score) AS mean_score
    FROM ({_SYMMETRIC_PAIRS}) WHERE handle_a < handle_b GROUP BY ALL
"""

MESSAGE_FIRST_SOURCE = f"""
    WITH times AS (SELECT post_id, epoch({POSTED_AT})::BIGINT AS second FROM posts)
    SELECT id_a AS post_id, handle_a AS handle, id_b AS source_id, handle_b AS source_handle,
           echo.second - source.second AS lag_seconds, score
    FROM ({_SYMMETRIC_PAIRS})
    JOIN times AS echo ON echo.post_id = id_a
    JOIN times AS source ON source.post_id = id_b
    WHERE handle_a <> handle_b AND source.second < echo.second
    QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY source.second, id_b) = 1
"""

MESSAGE_CLUSTERS = f"""
    WITH RECURSIVE edges AS MATERIALIZED ({_SYMMETRIC_PAIRS}),
    reachable AS (
        SELECT post_id, handle, post_id AS other FROM ({AUTHORED_POSTS})
        UNION
        SELECT post_id, handle, id_b FROM reachable JOIN edges ON id_a = other
    )
    SELECT post_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS n_posts,
           count(DISTINCT handle) OVER (PARTITION BY cluster_id) AS n_authors
    FROM (SELECT post_id, handle, min(other) AS cluster_id FROM reachable GROUP BY ALL)
"""
