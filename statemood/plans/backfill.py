"""Bulk load of historical CSV posts into the subjects' input topics.

Rows are kept when their state is exactly one of the known state names; the
file's own state code is trusted as it is. The subject is named in the file
name ('hashtag_<subject>_...'), and each row becomes a JSON post message on
'posts.<subject>'. Nothing is deduplicated: replaying history means every row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.functions import messages as msg
from statemood.operators import geo
from statemood.sources.csv_posts import read_posts_csv
from statemood.sources.topics import FolderTopics, KafkaTopics

SUBJECT_IN_FILE_NAME = r"hashtag_([^_/]+)_"


def csv_subject(file_name: Column | str) -> Column:
    """The subject named in a CSV file name, or null."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.nullif(F.regexp_extract(c, SUBJECT_IN_FILE_NAME, 1), F.lit(""))


def backfill_messages(rows: DataFrame, states: DataFrame) -> DataFrame:
    """(topic, tweet, state, state_code) for rows whose state is a known state.

    ``rows`` has file_name, tweet, state and state_code; empty cells are null.
    """
    clean = rows.select(
        "file_name", F.nullif(F.col("tweet"), F.lit("")).alias("tweet"), "state",
        F.nullif(F.col("state_code"), F.lit("")).alias("state_code"))
    known = geo.filter_known_states(clean, states)
    return known.select(msg.subject_topic(csv_subject("file_name")).alias("topic"),
                        "tweet", "state", "state_code")


def as_records(messages: DataFrame) -> DataFrame:
    """Topic records of post messages: topic, key (none), JSON value."""
    return messages.select("topic", F.lit(None).cast("string").alias("key"),
                           msg.encode_post_message().alias("value"))


def run_backfill(spark: SparkSession, csv_path: str, states: DataFrame,
                 topics: FolderTopics | KafkaTopics, write_id: str | None = None) -> DataFrame:
    """Read the CSV files, publish their messages and return the messages.

    To repeat a load that may have failed, give both attempts the same ``write_id``.
    """
    messages = backfill_messages(read_posts_csv(spark, csv_path), states)
    topics.publish(as_records(messages), write_id or f"backfill-{uuid.uuid4().hex[:12]}")
    return messages
