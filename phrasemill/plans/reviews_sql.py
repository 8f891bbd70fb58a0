"""DuckDB reference SQL for the queries in ``reviews``."""

from phrasemill.plans.shared_sql import (
    DISTINCT_REVIEWS,
    IS_POSITIVE,
    LABELLED_REVIEWS,
    WHITESPACE_PATTERN,
    prepared_reviews_sql,
    top_k_sql,
)

REVIEW_PHRASE_COUNTS = f"""
    SELECT is_positive, phrase, count(*) AS n
    FROM (SELECT is_positive, unnest(phrases) AS phrase FROM ({prepared_reviews_sql()}))
    GROUP BY ALL
"""

REVIEW_ANALYSIS_JOB = REVIEW_PHRASE_COUNTS

POSITIVE_PHRASES = f"""
    SELECT phrase, n FROM ({REVIEW_PHRASE_COUNTS}) WHERE is_positive ORDER BY n DESC, phrase
"""

REVIEWS_PARQUET_LOAD = f"""
    SELECT *, CASE WHEN rating IS NULL THEN 'no_rating'
                   WHEN isnan(rating) OR rating < 1 OR rating > 5 THEN 'bad_rating'
                   WHEN review IS NULL OR regexp_full_match(review, '{WHITESPACE_PATTERN}*') THEN 'no_text'
                   ELSE 'ok' END AS status
    FROM reviews
"""

RATING_HISTOGRAM = """
    SELECT rating, count(rating) AS n FROM reviews GROUP BY rating ORDER BY n DESC, rating
"""

RATING_STATISTICS = """
    SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
           unnest([
               count(rating)::DOUBLE,
               avg(rating),
               sqrt(sum(pow(rating - mean, 2)) / nullif(count(rating) - 1, 0)),
               min(rating),
               max(rating)
           ]) AS value
    FROM (SELECT rating, avg(rating) OVER () AS mean FROM reviews)
"""

PRODUCT_RATING_SUMMARY = f"""
    SELECT product_id, count(*) AS n_reviews, count(DISTINCT reviewer_id) AS n_reviewers,
           count(usable) AS n_rated, avg(usable) AS mean_rating,
           stddev_samp(usable) AS stddev_rating, min(usable) AS min_rating,
           max(usable) AS max_rating, avg((usable >= 4)::INT) AS positive_share
    FROM ({DISTINCT_REVIEWS})
    GROUP BY product_id
"""

REVIEWS_LABELLED = f"SELECT *, {IS_POSITIVE} AS is_positive FROM reviews"

REVIEW_WHITESPACE_CLEANUP = f"""
    SELECT review_id,
           trim(regexp_replace(translate(review, '!,?.', ''), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' ')
               AS clean_review,
           (length(review) - length(clean_review))::INT AS n_removed
    FROM reviews
"""

REVIEW_PHRASE_OCCURRENCES = f"""
    SELECT review_id, is_positive, unnest(range(len(phrases)))::INT AS pos,
           unnest(phrases) AS phrase
    FROM ({prepared_reviews_sql(REVIEWS_LABELLED)})
"""

_COUNTS_BY_LENGTH = f"""
    SELECT is_positive, n_words, phrase, count(*) AS n
    FROM (
        SELECT is_positive, n_words, unnest(list_transform(
            range(1, len(terms) - n_words + 2),
            lambda i: list_reduce(terms[i:i + n_words - 1], lambda a, b: a || ' ' || b)
        )) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS n_words FROM ({prepared_reviews_sql()}))
    )
    GROUP BY ALL
"""

REVIEW_NGRAMS_BY_LENGTH = f"""
    SELECT is_positive, n_words, rank, phrase, n
    FROM ({top_k_sql(_COUNTS_BY_LENGTH, "is_positive, n_words", "n DESC, phrase", 100)})
"""

_COUNTS_BY_PRODUCT = f"""
    SELECT product_id, is_positive, phrase, count(*) AS n, min(review_id) AS example_review_id
    FROM (
        SELECT product_id, is_positive, review_id, unnest(phrases) AS phrase
        FROM ({prepared_reviews_sql(f"SELECT DISTINCT * FROM ({LABELLED_REVIEWS})")})
        WHERE product_id IS NOT NULL
    )
    GROUP BY ALL
"""

PRODUCT_TOP_PHRASES = f"""
    SELECT product_id, is_positive, rank, phrase, n, example_review_id
    FROM ({top_k_sql(_COUNTS_BY_PRODUCT, "product_id, is_positive", "n DESC, phrase", 3)})
"""

PHRASE_POLARITY = f"""
    SELECT *, ((n_positive + 1) / (sum(n_positive) OVER () + count(*) OVER ()))
            / ((n_negative + 1) / (sum(n_negative) OVER () + count(*) OVER ())) AS ratio
    FROM (
        SELECT phrase, sum(if(is_positive, n, 0))::BIGINT AS n_positive,
               sum(if(is_positive, 0, n))::BIGINT AS n_negative
        FROM ({REVIEW_PHRASE_COUNTS}) GROUP BY phrase
    )
    QUALIFY n_positive + n_negative >= 5
"""

_DISTINCT_RATED_REVIEWS = (
    "SELECT DISTINCT * FROM reviews WHERE review IS NOT NULL AND rating BETWEEN 1 AND 5"
)

TERM_RATING_MEANS = f"""
    SELECT term, count(*) AS n_reviews, avg(rating) AS mean_rating,
           avg((rating >= 4)::INT) AS positive_share,
           avg(rating) / (SELECT avg(rating) FROM ({_DISTINCT_RATED_REVIEWS})) AS relative_rating
    FROM (
        SELECT rating, unnest(list_distinct(terms)) AS term FROM ({prepared_reviews_sql(_DISTINCT_RATED_REVIEWS)})
    )
    WHERE term <> ''
    GROUP BY term HAVING count(*) >= 5
"""

REVIEW_COLLOCATIONS = f"""
    SELECT *, n * sum(n) OVER ()
              / (sum(n) OVER (PARTITION BY first_term) * sum(n) OVER (PARTITION BY second_term))
              AS lift
    FROM (
        SELECT first_term, second_term, count(*) AS n
        FROM (
            SELECT unnest(terms) AS first_term, unnest(terms[2:]) AS second_term
            FROM ({prepared_reviews_sql("FROM reviews")})
        )
        WHERE first_term <> '' AND second_term <> ''
        GROUP BY ALL
    )
    QUALIFY n >= 5
"""
