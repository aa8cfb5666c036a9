"""Encoding and decoding of topic messages, and processing-time stamps.

Post messages are JSON objects ``{"tweet", "state", "state_code"}`` with no
key. Score messages are keyed by subject, with the value a JSON object of
``state, state_code, sentiment, timestamp, name`` where null members are left
out. Both directions are Spark's own JSON expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_FIELDS = ("tweet", "state", "state_code")
SCORE_FIELDS = ("state", "state_code", "sentiment", "timestamp", "name")
CORRUPT_FIELD = "_corrupt_record"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

POST_MESSAGE_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POST_FIELDS])
_DECODE_SCHEMA = T.StructType(
    list(POST_MESSAGE_SCHEMA.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_text(value: Column | str) -> Column:
    """A message value as text: binary is decoded as UTF-8, text passes."""
    return _col(value).cast("string")


def decode_post_message(value: Column | str) -> Column:
    """Struct (tweet, state, state_code, _corrupt_record) from a message value.

    Strings are unescaped, numbers and other scalars keep their JSON text, JSON
    null or a missing member gives null and extra members are ignored. A value
    that is not a JSON object fills only ``_corrupt_record``.
    """
    return F.from_json(value_text(value), _DECODE_SCHEMA,
                       {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE"})


def reject_reason(value: Column | str, decoded: Column | str) -> Column:
    """Why a message cannot be scored, or null when its tweet decoded.

    'no_value' for a null or empty value, 'bad_json' when the value is not a
    JSON object, 'no_tweet' when the tweet member is missing or null.
    """
    text = value_text(value)
    d = _col(decoded)
    return (F.when(d["tweet"].isNotNull(), F.lit(None).cast("string"))
            .when(text.isNull() | (text == ""), F.lit("no_value"))
            .when(d[CORRUPT_FIELD].isNotNull() | text.rlike(r"^\s*$"), F.lit("bad_json"))
            .otherwise(F.lit("no_tweet")))


def encode_post_message(tweet: Column | str = "tweet", state: Column | str = "state",
                        state_code: Column | str = "state_code") -> Column:
    """JSON text of a post message; null members are written as null."""
    return F.to_json(
        F.struct(_col(tweet).alias("tweet"), _col(state).alias("state"),
                 _col(state_code).alias("state_code")),
        {"ignoreNullFields": "false"})


def encode_score_message(state: Column | str = "state", state_code: Column | str = "state_code",
                         sentiment: Column | str = "sentiment",
                         timestamp: Column | str = "timestamp",
                         name: Column | str = "name") -> Column:
    """Compact JSON text of a score; null members are omitted."""
    return F.to_json(F.struct(
        _col(state).alias("state"), _col(state_code).alias("state_code"),
        _col(sentiment).alias("sentiment"), _col(timestamp).alias("timestamp"),
        _col(name).alias("name")))


SCORE_VALUE_SCHEMA = T.StructType([
    T.StructField("state", T.StringType()), T.StructField("state_code", T.StringType()),
    T.StructField("sentiment", T.IntegerType()), T.StructField("timestamp", T.StringType()),
    T.StructField("name", T.StringType()),
])


def decode_score_message(value: Column | str) -> Column:
    """Struct of the five score members from a score message value."""
    return F.from_json(value_text(value), SCORE_VALUE_SCHEMA)


def stamp_time(clock: Column | str | None = None) -> Column:
    """Processing time as 'yyyy-MM-dd HH:mm:ss' in UTC, fraction dropped.

    ``clock`` defaults to the query's current time, which Spark fixes once per
    query (so once per micro-batch); a fixed instant can be passed instead,
    as a timestamp Column or text such as '2024-03-01 12:00:00.750 UTC'.
    """
    if clock is None:
        instant = F.current_timestamp()
    elif isinstance(clock, str):
        instant = F.lit(clock).cast("timestamp")
    else:
        instant = clock
    # Seconds since 1970 don't depend on the session's zone or its summer time.
    utc_clock = F.timestamp_add("SECOND", F.unix_seconds(instant),
                                F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.date_format(utc_clock, TIME_FORMAT)


def topic_subject(topic: Column | str, prefix: str = "posts.") -> Column:
    """The subject of an input topic: the topic name without its prefix."""
    t = _col(topic)
    return F.when(t.startswith(prefix), F.substring(t, len(prefix) + 1, 1 << 20))


def subject_topic(subject: Column | str, prefix: str = "posts.") -> Column:
    """The input topic of a subject."""
    return F.concat(F.lit(prefix), _col(subject))
