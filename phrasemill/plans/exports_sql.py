"""DuckDB reference SQL for the queries in ``exports``, parsing the CSV files with regexes."""

from phrasemill.plans.shared_sql import (
    POPULARITY,
    POST_FIELDS,
    author_phrase_counts_sql,
)

_RECORDS = r"""
    SELECT file_id, list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda field: nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
    ) AS fields
    FROM (
        SELECT file_id, unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS record
        FROM post_exports
    )
"""


def _try_cast_integer(value: str, data_type: str) -> str:
    return f"if(regexp_full_match({value}, '[+-]?[0-9]+'), try_cast({value} AS {data_type}), NULL)"


POSTS_CSV_LOAD = f"""
    SELECT file_id, is_valid, if(is_valid, COLUMNS(* EXCLUDE (file_id, is_valid)), NULL)
    FROM (
        SELECT file_id, {_try_cast_integer("fields[1]", "BIGINT")} AS post_id, fields[2] AS handle,
               fields[3] AS text, fields[4] AS time, fields[5] AS is_retweet,
               {_try_cast_integer("fields[6]", "INT")} AS retweet_count,
               {_try_cast_integer("fields[7]", "INT")} AS favorite_count,
               len(fields) = 7 AND post_id IS NOT NULL
                   AND (fields[6] IS NULL OR retweet_count IS NOT NULL)
                   AND (fields[7] IS NULL OR favorite_count IS NOT NULL) AS is_valid
        FROM ({_RECORDS})
    )
"""

STREAM_CSV_INGEST = (
    f"SELECT DISTINCT {POST_FIELDS} FROM ({POSTS_CSV_LOAD}) WHERE is_valid"
)

CSV_TYPE_INFERENCE = rf"""
    WITH kinds AS (
        SELECT pos, CASE
            WHEN value IS NULL THEN 'null'
            WHEN {_try_cast_integer("value", "INT")} IS NOT NULL THEN 'int'
            WHEN {_try_cast_integer("value", "BIGINT")} IS NOT NULL THEN 'bigint'
            WHEN regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'double'
            ELSE 'string' END AS kind
        FROM (
            SELECT unnest(range(1, 8)) AS pos, unnest(fields) AS value
            FROM ({_RECORDS}) WHERE len(fields) = 7
        )
    ),
    counts AS (
        SELECT pos::INT AS pos, column_name, count(*) FILTER (kind = 'null') AS n_null,
               count(*) FILTER (kind = 'int') AS n_int,
               count(*) FILTER (kind = 'bigint') AS n_bigint,
               count(*) FILTER (kind = 'double') AS n_double,
               count(*) FILTER (kind = 'string') AS n_string
        FROM (
            SELECT unnest(range(1, 8)) AS pos,
                   unnest(string_split('{POST_FIELDS}', ', ')) AS column_name
        )
        LEFT JOIN kinds USING (pos)
        GROUP BY ALL
    )
    SELECT pos, column_name,
           CASE WHEN n_string > 0 THEN 'string' WHEN n_double > 0 THEN 'double'
                WHEN n_bigint > 0 THEN 'bigint' WHEN n_int > 0 THEN 'int' ELSE 'string'
           END AS inferred_type,
           n_null, n_int, n_bigint, n_double, n_string
    FROM counts
"""

POST_ANALYSIS_JOB = f"""
    WITH records AS (FROM ({POSTS_CSV_LOAD}) WHERE is_valid AND handle IS NOT NULL)
    SELECT *
    FROM (
        SELECT handle, count(*) AS n_posts, count(*) FILTER (is_retweet = 'False') AS n_originals,
               avg(retweet_count) FILTER (is_retweet = 'False') AS avg_retweets,
               avg(favorite_count) FILTER (is_retweet = 'False') AS avg_favorites,
               max({POPULARITY}) AS top_popularity
        FROM records GROUP BY handle
    )
    LEFT JOIN (
        SELECT handle, first(phrase ORDER BY n DESC, phrase) AS top_phrase
        FROM ({author_phrase_counts_sql("FROM records")}) GROUP BY handle
    ) USING (handle)
"""
