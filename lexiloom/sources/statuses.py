"""Parse raw JSON statuses from a search API into flat post records."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# retweeted_status is a string because only its presence matters. Coordinates are strings so that one malformed
# value does not null out the others.
STATUS_SCHEMA = """
    id_str string, created_at string, text string, source string,
    in_reply_to_status_id_str string, in_reply_to_user_id_str string, in_reply_to_screen_name string,
    retweet_count bigint, favorite_count bigint, truncated boolean, favorited boolean, retweeted boolean,
    user struct<screen_name: string>, coordinates struct<coordinates: array<string>>, retweeted_status string
"""

DELIVERY_COLUMNS = ("delivery_id", "pulled_at", "payload")

# Ordering columns for deduplication: the latest version of a post has the highest values.
RECENCY_COLUMNS = ("pulled_at", "delivery_id")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Random sentinel key that does not occur in any payload.
_END_MARKER = f"end{uuid.uuid4().hex}"

# Matches e.g. 'Mon Feb 10 12:00:00 +0000 2020'. The weekday is not validated against the date.
_CREATED_AT_PATTERN = (
    r"^[A-Za-z]{3} ([A-Za-z]{3} \d\d (?:[01]\d|2[0-3]):\d\d:\d\d [+-]\d{4} \d{4})\z"
)


def parse_statuses(feed: DataFrame) -> DataFrame:
    """Flatten each delivery into post columns and flag invalid rows with a rejection ``reason``.

    Optional fields that are missing or have the wrong type become null without invalidating the post. ``payload``
    is retained only for rejected rows. Supports both batch and streaming DataFrames.
    """
    status = F.from_json("payload", STATUS_SCHEMA, _STRICT_JSON_OPTIONS)
    # Using a generator prevents Catalyst from duplicating the JSON parsing in every downstream filter.
    parsed = F.struct(
        status.alias("status"), _is_complete_object("payload").alias("complete")
    )
    flattened = feed.select(*DELIVERY_COLUMNS, F.inline(F.array(parsed))).select(
        "*", "status.*"
    )
    timestamp_str = F.regexp_extract("created_at", _CREATED_AT_PATTERN, 1)
    timestamped = flattened.withColumn(
        "created", F.try_to_timestamp(timestamp_str, F.lit("MMM dd HH:mm:ss Z yyyy"))
    )
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty payload")
        .when(~F.col("complete"), "not a complete JSON object")
        .when(F.col("id_str").isNull(), "missing id_str")
        .when(~F.col("id_str").rlike(r"^[0-9]+\z"), "id_str is not all digits")
        .when(F.col("created_at").isNull(), "missing created_at")
        .when(F.col("created").isNull(), "created_at is not a real time")
    )
    return timestamped.select(
        "delivery_id",
        "pulled_at",
        F.col("id_str").alias("id"),
        "created",
        "text",
        F.col("user.screen_name").alias("screen_name"),
        F.col("retweeted_status").isNotNull().alias("is_retweet"),
        "retweet_count",
        "favorite_count",
        "favorited",
        "retweeted",
        "truncated",
        F.col("in_reply_to_status_id_str").alias("reply_to_sid"),
        F.col("in_reply_to_screen_name").alias("reply_to_sn"),
        F.col("in_reply_to_user_id_str").alias("reply_to_uid"),
        F.col("source").alias("status_source"),
        F.get("coordinates.coordinates", 0).try_cast("double").alias("longitude"),
        F.get("coordinates.coordinates", 1).try_cast("double").alias("latitude"),
        F.when(reason.isNotNull(), F.col("payload")).alias("payload"),
        reason.alias("reason"),
    )


def _is_complete_object(payload_col: str) -> Column:
    """Check that the payload is exactly one well-formed JSON object.

    Syntax is checked separately because field parsing ignores errors within fields and text after the object. The
    payload and a sentinel must form an array of exactly two objects, so a payload that closes the array itself fails.
    """
    wrapped_payload = F.concat(
        F.lit("["), payload_col, F.lit(f',{{"{_END_MARKER}":true}}]')
    )
    markers = F.from_json(
        wrapped_payload, f"array<struct<{_END_MARKER}: boolean>>", _STRICT_JSON_OPTIONS
    )[_END_MARKER]
    trimmed = F.btrim(payload_col, F.lit(" \t\r\n"))
    is_single_value = markers == F.array(F.lit(None), F.lit(True))
    return F.coalesce(
        is_single_value & trimmed.startswith("{") & trimmed.endswith("}"), F.lit(False)
    )
