"""Shared DuckDB SQL fragments for the ``*_sql`` modules, written for readability over speed."""

from __future__ import annotations

from phrasemill.functions.text import POST_PUNCTUATION, REVIEW_PUNCTUATION

WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"
IS_POSITIVE = "(rating >= 4 AND NOT isnan(rating))"
POPULARITY = "(favorite_count::BIGINT + retweet_count)"
POST_FIELDS = "post_id, handle, text, time, is_retweet, retweet_count, favorite_count"
POSTED_AT = """
    CASE WHEN strftime(try_strptime(time, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = time
              AND time >= '0001' AND time < ':'
         THEN try_strptime(time, '%Y-%m-%dT%H:%M:%S') END
"""

POSTS_WITH_TEXT = "SELECT * FROM posts WHERE text IS NOT NULL"
AUTHORED_POSTS = f"{POSTS_WITH_TEXT} AND handle IS NOT NULL"
LABELLED_REVIEWS = f"""
    SELECT *, {IS_POSITIVE} AS is_positive
    FROM reviews WHERE rating IS NOT NULL AND review IS NOT NULL
"""
DISTINCT_REVIEWS = """
    SELECT DISTINCT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS usable FROM reviews
"""
LATEST_FETCHES = """
    SELECT * FROM post_feed
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""


def text_stages_sql(source_sql: str, text_col: str, punctuation: str) -> str:
    """Build SQL that adds ``clean_text``, ``tokens``, ``terms`` and trigram ``phrases`` columns."""
    return f"""
        SELECT *, list_transform(
            range(1, len(terms) - 1),
            lambda i: terms[i] || ' ' || terms[i + 1] || ' ' || terms[i + 2]
        ) AS phrases
        FROM (
            SELECT * EXCLUDE (stop_list),
                   list_filter(tokens, lambda token: NOT list_contains(stop_list, token)) AS terms
            FROM (
                SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list,
                       CASE WHEN regexp_full_match(clean_text, '{WHITESPACE_PATTERN}+') THEN []
                            ELSE string_split_regex(
                                regexp_replace(lower(clean_text), '{WHITESPACE_PATTERN}+$', ''), '{WHITESPACE_PATTERN}')
                       END AS tokens
                FROM (
                    SELECT *, regexp_replace({text_col}, '[{punctuation}]', '', 'g') AS clean_text
                    FROM ({source_sql})
                )
            )
        )
    """


def prepared_posts_sql(source_sql: str = AUTHORED_POSTS) -> str:
    """Build SQL that preprocesses posts, or any source with a post-style ``text`` column."""
    return text_stages_sql(source_sql, "text", POST_PUNCTUATION)


def prepared_reviews_sql(
    source_sql: str = LABELLED_REVIEWS, text_col: str = "review"
) -> str:
    """Build SQL that preprocesses review or feedback text."""
    return text_stages_sql(source_sql, text_col, REVIEW_PUNCTUATION)


def top_k_sql(source_sql: str, partition_by: str, order_by: str, k: int) -> str:
    """Build SQL for the top ``k`` rows per partition, with a ``rank`` column."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank
        FROM ({source_sql}) QUALIFY rank <= {k}
    """


def term_weights_sql(
    posts_sql: str = AUTHORED_POSTS, scope: str = "handle", items: str = "terms"
) -> str:
    """Build SQL for TF-IDF weights, with IDF fitted per ``scope``.

    The query returns ``post_id, handle, term, weight`` and the L2-normalized weight as ``unit``.
    """
    return f"""
        SELECT *, weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY post_id)), 0) AS unit
        FROM (
            SELECT post_id, handle, term,
                   n * ln((n_docs + 1) / (count(*) OVER (PARTITION BY scope, term) + 1)) AS weight
            FROM (
                SELECT post_id, handle, scope, n_docs, term, count(*) AS n
                FROM (
                    SELECT *, unnest({items}) AS term
                    FROM (
                        SELECT post_id, handle, {items}, {scope} AS scope,
                               count(*) OVER (PARTITION BY {scope}) AS n_docs
                        FROM ({prepared_posts_sql(posts_sql)})
                    )
                )
                GROUP BY ALL
            )
        )
    """


def archive_idf_weights_sql(source_sql: str, key_cols: str) -> str:
    """Build SQL for the TF-IDF weights of ``source_sql``, using the IDF of all archived posts.

    The query returns ``key_cols``, ``term``, ``weight`` and the L2-normalized weight as ``unit``.
    """
    return f"""
        SELECT *, weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY {key_cols})), 0) AS unit
        FROM (
            SELECT {key_cols}, term, count(*) * ln(
                ((SELECT count(text) FROM posts) + 1) / (coalesce(min(doc_freq), 0) + 1)
            ) AS weight
            FROM (SELECT {key_cols}, unnest(terms) AS term FROM ({prepared_posts_sql(source_sql)}))
            LEFT JOIN ({document_frequencies_sql(POSTS_WITH_TEXT)}) USING (term)
            GROUP BY {key_cols}, term
        )
    """


def document_frequencies_sql(posts_sql: str) -> str:
    """Build SQL for each term's document frequency in ``posts_sql``, as ``term, doc_freq``."""
    return f"""
        SELECT term, count(*) AS doc_freq
        FROM (SELECT unnest(list_distinct(terms)) AS term FROM ({prepared_posts_sql(posts_sql)}))
        GROUP BY term
    """


def author_phrase_counts_sql(posts_sql: str = AUTHORED_POSTS) -> str:
    """Build SQL that counts occurrences (``n``) and posts (``n_posts``) per handle and phrase."""
    return f"""
        SELECT handle, phrase, count(*) AS n, count(DISTINCT post_id) AS n_posts
        FROM (SELECT post_id, handle, unnest(phrases) AS phrase FROM ({prepared_posts_sql(posts_sql)}))
        GROUP BY ALL
    """


def engagement(posts_sql: str) -> str:
    """Build SQL for the mean engagement and count of original posts per handle."""
    return f"""
        SELECT handle, avg(retweet_count) AS avg_retweets, avg(favorite_count) AS avg_favorites,
               count(*) AS n_posts
        FROM ({posts_sql}) WHERE is_retweet = 'False' GROUP BY handle
    """


def top_posts(posts_sql: str) -> str:
    """Build SQL for the five most popular posts per handle."""
    scored_sql = f"SELECT *, {POPULARITY} AS popularity FROM ({posts_sql}) WHERE handle IS NOT NULL"
    ranked_sql = top_k_sql(
        scored_sql, "handle", "popularity DESC NULLS LAST, post_id", 5
    )
    return f"SELECT handle, rank, post_id, text, popularity FROM ({ranked_sql})"


def naive_bayes_sql(items: str) -> str:
    """Build SQL that scores feedback with a naive Bayes model trained on the reviews.

    ``items`` names the feature column: ``terms`` or ``phrases``.
    """
    return f"""
        WITH training AS ({prepared_reviews_sql(f"SELECT DISTINCT * FROM ({LABELLED_REVIEWS})")}),
        counts AS (
            SELECT item, count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS q
            FROM (SELECT is_positive, unnest({items}) AS item FROM training) GROUP BY item
        ),
        model AS (
            SELECT item, ln((p + 1) / (sum(p) OVER () + count(*) OVER ()))
                       - ln((q + 1) / (sum(q) OVER () + count(*) OVER ())) AS evidence
            FROM counts
        ),
        prior AS (
            SELECT ln((count(*) FILTER (is_positive) + 1) / (count(*) FILTER (NOT is_positive) + 1))
            FROM training
        ),
        comments AS ({prepared_reviews_sql("SELECT DISTINCT * FROM product_feedback", "feedback")}),
        known AS (
            SELECT feedback_id, count(*) AS n, sum(evidence) AS evidence
            FROM (SELECT feedback_id, unnest({items}) AS item FROM comments) JOIN model USING (item)
            GROUP BY feedback_id
        )
        SELECT *, round(log_odds, 9) >= 0 AS is_positive
        FROM (
            SELECT feedback_id, product_id,
                   CASE WHEN feedback IS NOT NULL THEN coalesce(n, 0)::INT END AS n_known,
                   CASE WHEN feedback IS NOT NULL
                        THEN (FROM prior) + coalesce(evidence, 0) END AS log_odds
            FROM comments LEFT JOIN known USING (feedback_id)
        )
    """
