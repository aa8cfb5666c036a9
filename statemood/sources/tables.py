"""The registry log and the post archive: append-only parquet tables.

Both tables only ever grow. New registry rows and archive rows get keys above
every existing key, computed as one scalar subquery (the current maximum)
plus Spark's partition-local ``monotonically_increasing_id`` - unique without
a global sort or a single-partition window. The archive is partitioned by
subject, so per-subject reads prune to one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.sources.storage import read_parquet_or_empty

REGISTRY_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("dataset_id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("recorded_at", T.TimestampType()),
])

ARCHIVE_FIELDS = (
    ("id", T.LongType()), ("name", T.StringType()), ("tweet_id", T.StringType()),
    ("created_at", T.TimestampNTZType()), ("tweet", T.StringType()),
    ("likes", T.IntegerType()), ("retweet_count", T.IntegerType()),
    ("user_id", T.StringType()), ("user_name", T.StringType()),
    ("user_screen_name", T.StringType()), ("user_description", T.StringType()),
    ("user_join_date", T.TimestampNTZType()), ("user_followers_count", T.IntegerType()),
    ("user_location", T.StringType()), ("latitude", T.StringType()),
    ("longitude", T.StringType()), ("state_1", T.StringType()), ("state_2", T.StringType()),
    ("country", T.StringType()), ("status", T.IntegerType()),
)
ARCHIVE_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ARCHIVE_FIELDS])
ARCHIVE_COLUMNS = [n for n, _ in ARCHIVE_FIELDS]


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry log at ``path`` (empty when it does not exist yet)."""
    return read_parquet_or_empty(spark, path, REGISTRY_SCHEMA)


def append_registry(spark: SparkSession, path: str, rows: DataFrame) -> None:
    """Append (dataset_id, name, status) rows to the registry log with new seqs."""
    top = read_registry(spark, path).select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    out = rows.select(
        (top + F.lit(1) + F.monotonically_increasing_id()).alias("seq"),
        "dataset_id", "name", F.col("status").cast("int").alias("status"),
        F.current_timestamp().alias("recorded_at"))
    out.write.mode("append").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive table at ``path`` in archive column order (empty if absent)."""
    return read_parquet_or_empty(spark, path, ARCHIVE_SCHEMA).select(*ARCHIVE_COLUMNS)


def with_archive_ids(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Give new archive rows ids above every id already in ``archive``."""
    top = archive.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
    return rows.withColumn("id", top + F.lit(1) + F.monotonically_increasing_id()).select(
        *ARCHIVE_COLUMNS)


def append_archive(path: str, rows: DataFrame) -> None:
    """Append archive rows; the table is created on first write, split by subject."""
    rows.select(*ARCHIVE_COLUMNS).write.mode("append").partitionBy("name").parquet(path)
