"""Data-quality reports that keep the location and topic inputs healthy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.functions.messages import value_text


def unresolved_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Author locations of archived posts that the gazetteer has no hit for.

    One row per exact location string (non-empty) whose archived posts have no
    country: posts and distinct authors. These are the strings worth adding to
    the gazetteer next; the aggregate combines map-side, so a location used by
    a third of all posts costs no more than any other.
    """
    archive = Tables(spark, folder).tweet_archive
    missing = archive.where(F.col("user_location").isNotNull() & (F.col("user_location") != "")
                            & F.col("country").isNull())
    return missing.groupBy("user_location").agg(
        F.count(F.lit(1)).alias("posts"), F.countDistinct("user_id").alias("authors"))


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Input-topic messages delivered more than once (same topic and value).

    One row per repeated (topic, value): the value as text, the number of
    copies and the partition and offset of the earliest copy by append time.
    Null and empty values are rejects, not deliveries, and are left out.
    """
    records = Tables(spark, folder).topic_messages.where(
        F.col("value").isNotNull() & (F.length("value") > 0))
    first = F.min(F.struct("timestamp", "partition", "offset")).alias("first")
    groups = records.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"), first)
    return groups.where(F.col("copies") >= 2).select(
        "topic", value_text("value").alias("value"), "copies",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"))


OFFSET_BLOCK = 100_000


def late_messages(spark: SparkSession, folder: str, block: int = OFFSET_BLOCK) -> DataFrame:
    """Input-topic records appended with an earlier timestamp than an earlier record.

    A record is late when some record before it in its topic partition (lower
    offset) carries a later append timestamp. Output: topic, partition,
    offset, timestamp and ``latest_before``, the latest earlier timestamp.

    A topic partition can hold a large share of all records, so the running
    maximum is a segmented scan instead of one window per partition: offsets
    are cut into blocks of ``block``; each block's maximum is combined into a
    prefix maximum over the (few) block rows of its partition, and only rows
    of one block share a window. Every task sees at most one block.
    """
    recs = Tables(spark, folder).topic_messages.select("topic", "partition", "offset",
                                                      "timestamp")
    blocked = recs.withColumn("blk", F.floor(F.col("offset") / F.lit(block)))
    per_block = blocked.groupBy("topic", "partition", "blk").agg(
        F.max("timestamp").alias("blk_max"))
    earlier_blocks = Window.partitionBy("topic", "partition").orderBy("blk").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_block.select("topic", "partition", "blk",
                              F.max("blk_max").over(earlier_blocks).alias("before_blk"))
    in_block = Window.partitionBy("topic", "partition", "blk").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    scanned = blocked.withColumn("in_blk", F.max("timestamp").over(in_block)).join(
        prefix, ["topic", "partition", "blk"], "left")
    latest = F.greatest("before_blk", "in_blk")
    return (scanned.select("topic", "partition", "offset", "timestamp",
                           latest.alias("latest_before"))
            .where(F.col("timestamp") < F.col("latest_before")))


AUTHOR_BUCKETS = 256


def top_authors(spark: SparkSession, folder: str, k: int = 20,
                buckets: int = AUTHOR_BUCKETS) -> DataFrame:
    """The ``k`` authors with the most archived posts per subject.

    Automated accounts can write a large share of a subject's posts and skew
    its state sentiment. Output: name, rank (1 = most posts), user_id, posts
    and share of the subject's posts; ties go to the smaller user_id.

    A subject has too many authors for one window, so the top ``k`` is taken
    in two steps: within hash buckets of authors, then over the at most
    ``buckets * k`` candidates per subject.
    """
    archive = Tables(spark, folder).tweet_archive.where(F.col("user_id").isNotNull())
    counts = archive.groupBy("name", "user_id").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("user_id")]
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets))
    local = Window.partitionBy("name", bucket).orderBy(*order)
    candidates = counts.withColumn("r", F.row_number().over(local)).where(F.col("r") <= k)
    overall = Window.partitionBy("name").orderBy(*order)
    top = candidates.withColumn("rank", F.row_number().over(overall)).where(F.col("rank") <= k)
    totals = archive.groupBy("name").agg(F.count(F.lit(1)).alias("all_posts"))
    return top.join(totals, "name").select(
        "name", F.col("rank").cast("int").alias("rank"), "user_id", "posts",
        (F.col("posts") / F.col("all_posts")).alias("share"))


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
UNRESOLVED_LOCATIONS_SQL = """
SELECT user_location, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM tweet_archive
WHERE user_location IS NOT NULL AND user_location <> '' AND country IS NULL
GROUP BY user_location"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, decode(value) AS value, count(*) AS copies,
       arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM topic_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) >= 2"""

LATE_MESSAGES_SQL = """
SELECT * FROM (
  SELECT topic, "partition", "offset", "timestamp",
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM topic_messages)
WHERE "timestamp" < latest_before"""

TOP_AUTHORS_SQL = """
WITH counts AS (SELECT name, user_id, count(*) AS posts FROM tweet_archive
                WHERE user_id IS NOT NULL GROUP BY name, user_id),
totals AS (SELECT name, count(*) AS all_posts FROM tweet_archive
           WHERE user_id IS NOT NULL GROUP BY name),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name ORDER BY posts DESC, user_id) AS rank
           FROM counts)
SELECT r.name, CAST(r.rank AS INTEGER) AS rank, r.user_id, r.posts, r.posts / t.all_posts AS share
FROM ranked r JOIN totals t USING (name) WHERE r.rank <= 20"""
