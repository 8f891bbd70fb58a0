"""DuckDB reference SQL for the queries in ``posts``."""

from phrasemill.plans.shared_sql import (
    AUTHORED_POSTS,
    POPULARITY,
    POST_FIELDS,
    POSTED_AT,
    author_phrase_counts_sql,
    engagement,
    prepared_posts_sql,
    top_k_sql,
    top_posts,
)

BUSIEST_AUTHOR = """
    SELECT handle FROM posts WHERE handle IS NOT NULL
    GROUP BY handle ORDER BY count(*) DESC, handle LIMIT 1
"""

AUTHOR_POSTS_BY_SQL = f"""
    SELECT post_id, handle, text AS post, time AS posted, {POPULARITY} AS popularity
    FROM posts WHERE handle = ({BUSIEST_AUTHOR})
"""

POSTS_TAGGED_UNION = f"""
    SELECT 'archive' AS origin, NULL AS fetched_at, {POST_FIELDS} FROM posts
    UNION ALL
    SELECT 'feed', fetched_at, {POST_FIELDS} FROM post_feed
"""

POST_DENSE_IDS = """
    SELECT post_id, handle,
           row_number() OVER (PARTITION BY handle ORDER BY post_id) - 1 AS author_row,
           row_number() OVER (ORDER BY handle NULLS LAST, post_id) - 1 AS overall_row
    FROM posts
"""

AUTHOR_ENGAGEMENT = engagement("FROM posts")

_DATED_POSTS = f"""
    SELECT *, date_trunc('week', {POSTED_AT})::DATE AS week_start
    FROM posts WHERE week_start IS NOT NULL
"""

AUTHOR_WEEKLY_ENGAGEMENT = f"""
    SELECT handle, week_start, count(*) AS n_posts, avg(retweet_count) AS avg_retweets,
           avg(favorite_count) AS avg_favorites,
           sum(count(*)) OVER (PARTITION BY handle ORDER BY week_start)::BIGINT AS posts_to_date
    FROM ({_DATED_POSTS}) WHERE handle IS NOT NULL AND is_retweet = 'False'
    GROUP BY handle, week_start
"""

AUTHOR_TOP_POSTS = top_posts("FROM posts")

POST_TOKENS_AND_PHRASES = f"""
    SELECT post_id, clean_text, tokens, terms, phrases FROM ({prepared_posts_sql("FROM posts")})
"""

AUTHOR_TOP_PHRASES = f"""
    SELECT handle, rank, phrase, n
    FROM ({top_k_sql(author_phrase_counts_sql(), "handle", "n DESC, phrase", 10)})
"""

_WEIGHTED_PHRASES = f"""
    SELECT *, n * ln((n_all + 1) / (n_authors + 1)) AS weight
    FROM (
        SELECT *, count(*) OVER (PARTITION BY phrase) AS n_authors,
               count(DISTINCT handle) OVER () AS n_all
        FROM ({author_phrase_counts_sql()})
    )
    WHERE n >= 2
"""

AUTHOR_DISTINCTIVE_PHRASES = f"""
    SELECT handle, rank, phrase, n, n_authors, weight
    FROM ({top_k_sql(_WEIGHTED_PHRASES, "handle", "round(weight, 9) DESC, phrase", 10)})
"""

_ORIGINAL_POSTS = f"{AUTHORED_POSTS} AND is_retweet = 'False'"

PHRASES_SHARED_BY_AUTHORS = f"""
    SELECT phrase, count(*) AS n_authors, sum(uses.n_posts)::BIGINT AS n_posts,
           sum(uses.n)::BIGINT AS n, first(handle ORDER BY uses.n DESC, handle) AS top_handle,
           max(uses.n) AS top_n
    FROM ({author_phrase_counts_sql(_ORIGINAL_POSTS)}) AS uses
    GROUP BY phrase HAVING count(*) >= 2
"""

PHRASE_ENGAGEMENT = f"""
    SELECT handle, phrase, count(*) AS n_posts, avg(popularity) AS avg_popularity,
           avg(popularity) / nullif(min(usual), 0) AS lift
    FROM (
        SELECT *, unnest(list_distinct(phrases)) AS phrase
        FROM (
            SELECT handle, phrases, {POPULARITY} AS popularity,
                   avg(popularity) OVER (PARTITION BY handle) AS usual
            FROM ({prepared_posts_sql(_ORIGINAL_POSTS)}) WHERE popularity IS NOT NULL
        )
    )
    GROUP BY handle, phrase HAVING count(*) >= 3
"""

_WEEKLY_GAINS = f"""
    WITH weekly AS (
        SELECT week_start, phrase, count(*) AS n_posts
        FROM (
            SELECT week_start, unnest(list_distinct(phrases)) AS phrase
            FROM ({prepared_posts_sql(_DATED_POSTS)})
        )
        GROUP BY ALL
    )
    SELECT this.*, coalesce(previous.n_posts, 0) AS n_before
    FROM weekly AS this LEFT JOIN weekly AS previous
      ON previous.phrase = this.phrase AND previous.week_start = this.week_start - 7
    WHERE this.n_posts > n_before
"""

RISING_PHRASES_WEEKLY = f"""
    SELECT week_start, rank, phrase, n_posts, n_before
    FROM ({top_k_sql(_WEEKLY_GAINS, "week_start", "n_posts - n_before DESC, phrase", 20)})
"""
