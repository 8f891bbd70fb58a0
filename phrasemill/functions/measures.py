"""Scalar expressions for review and post labels, popularity and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    isnan,
    lit,
    trunc,
    unix_seconds,
    when,
)

from phrasemill.functions.expressions import ColumnOrName, as_column

# Valid rating range and the threshold for a positive rating.
MIN_RATING = 1.0
MAX_RATING = 5.0
MIN_POSITIVE_RATING = 4.0

SCORE_DECIMALS = 9

_POST_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_SECONDS_PER_DAY = 86_400


def is_positive(
    rating: ColumnOrName = "rating", threshold: float = MIN_POSITIVE_RATING
) -> Column:
    """Return whether the rating is at least ``threshold``, or null if the rating is null.

    Spark orders NaN above every number, so it must be excluded explicitly.
    """
    rating = as_column(rating)
    return (rating >= threshold) & ~isnan(rating)


def is_valid_rating(rating: ColumnOrName = "rating") -> Column:
    """Return whether the rating is within the valid range. NaN is invalid."""
    return as_column(rating).between(MIN_RATING, MAX_RATING)


def is_original(repost_flag: ColumnOrName = "is_retweet") -> Column:
    """Return whether the repost flag is boolean false or exactly the string ``False``."""
    return as_column(repost_flag) == "False"


def popularity(
    favorites: ColumnOrName = "favorite_count", reposts: ColumnOrName = "retweet_count"
) -> Column:
    """Return favorites plus reposts as a long, or null if either is null."""
    return as_column(favorites).cast("long") + as_column(reposts).cast("long")


def parse_post_timestamp(raw_timestamp: ColumnOrName = "time") -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm:ss`` string as UTC, returning null for invalid input."""
    raw_timestamp = as_column(raw_timestamp)
    is_well_formed = raw_timestamp.rlike(
        _POST_TIMESTAMP_PATTERN
    ) & ~raw_timestamp.startswith("0000")
    return when(is_well_formed, concat(raw_timestamp, lit("Z")).try_cast("timestamp"))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    return trunc(utc_date(timestamp), "week")


def round_score(score: ColumnOrName) -> Column:
    """Round a score to remove floating-point noise caused by summation order."""
    return F.round(score, SCORE_DECIMALS)
