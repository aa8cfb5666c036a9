"""Jobs over the dataset registry and the raw scraped posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.config import new_run_dir
from statemood.operators import posts, registry
from statemood.plans import sql_fragments as sq


def catalog_of(t: Tables) -> DataFrame:
    return registry.dataset_catalog(t.dataset_status, t.scrape_runs, t.dataset_fetches)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current registry state of each dataset in the registry log."""
    return registry.registry_state(Tables(spark, folder).dataset_status)


def pending_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Registered datasets still waiting to be fetched."""
    return registry.pending_datasets(Tables(spark, folder).dataset_status)


def register_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Listed datasets absent from the registry, as the pending rows to add."""
    return registry.new_registrations(catalog_of(Tables(spark, folder)))


def mark_datasets_done(spark: SparkSession, folder: str) -> DataFrame:
    """Status rows that mark successfully fetched pending datasets done."""
    return registry.done_rows(catalog_of(Tables(spark, folder)))


def registry_after_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every known dataset once an ingest run completes."""
    return registry.registry_after_ingest(catalog_of(Tables(spark, folder)))


def flatten_post(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posts with post and author fields extracted and renamed."""
    return posts.flatten_posts(Tables(spark, folder).tweet_items)


def quarantine_bad_items(spark: SparkSession, folder: str) -> DataFrame:
    """Raw posts that carry no post id, with the reason they are set aside."""
    return posts.quarantined_items(Tables(spark, folder).tweet_items)


def first_seen(t: Tables, payload: list[str] | None = None) -> DataFrame:
    """First occurrence per (subject, post id) across successfully fetched datasets."""
    fetched = registry.fetched_datasets(catalog_of(t))
    return posts.first_seen_posts(t.tweet_items, fetched, payload)


def dedup_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The first occurrence of each post id per subject."""
    firsts = first_seen(Tables(spark, folder), ["likeCount"])
    return firsts.select("name", "tweet_id", "dataset_id", "pos",
                         F.col("item.likeCount").alias("likes"))


def new_posts(spark: SparkSession, folder: str) -> DataFrame:
    """First-seen posts not yet archived for their subject."""
    t = Tables(spark, folder)
    firsts = first_seen(t, ["likeCount"]).select("name", "tweet_id", "dataset_id", "pos",
                                                 F.col("item.likeCount").alias("likes"))
    return posts.not_archived(firsts, t.tweet_archive)


def cross_subject_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids scraped for more than one subject."""
    return posts.cross_subject_posts(first_seen(Tables(spark, folder), []))


def archive_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Posts archived more than once for the same subject."""
    return posts.archive_duplicates(Tables(spark, folder).tweet_archive)


def refresh_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the archive anew with up-to-date likes and retweets, and list them."""
    t = Tables(spark, folder)
    path = f"{new_run_dir(spark, 'refreshed-archive')}/archive"
    posts.refreshed_counts(t.tweet_archive, t.tweet_items, t.dataset_fetches).write.parquet(path)
    return spark.read.parquet(path).select("id", "name", "tweet_id", "likes", "retweet_count")


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
REGISTRY_STATE_SQL = "WITH" + sq.CATALOG_CTES + """
SELECT dataset_id, name, status, first_seq, rows FROM cat_reg"""

PENDING_DATASETS_SQL = "WITH" + sq.CATALOG_CTES + """
SELECT dataset_id, name, first_seq FROM cat_reg WHERE status = 0"""

NEW_REGISTRATIONS_SQL = "WITH" + sq.CATALOG_CTES + """
SELECT dataset_id, name, 0 AS status, first_listed_at FROM catalog
WHERE listed AND NOT registered"""

DONE_ROWS_SQL = "WITH" + sq.CATALOG_CTES + """
SELECT dataset_id, name, 1 AS status FROM catalog WHERE pending AND first_ok IS NOT NULL"""

REGISTRY_AFTER_INGEST_SQL = "WITH" + sq.CATALOG_CTES + """
SELECT dataset_id, name, CASE WHEN status = 1 OR first_ok IS NOT NULL THEN 1 ELSE 0 END AS status
FROM catalog"""

FLAT_POSTS_SQL = """
SELECT DISTINCT ON (dataset_id, pos) dataset_id, pos, id AS tweet_id,
       "createdAt" AS created_at_text, text AS tweet, "likeCount" AS likes,
       "retweetCount" AS retweet_count, struct_extract(author, 'id') AS user_id,
       struct_extract(author, 'userName') AS user_name,
       struct_extract(author, 'name') AS user_screen_name,
       struct_extract(author, 'description') AS user_description,
       struct_extract(author, 'createdAt') AS user_join_text,
       struct_extract(author, 'followers') AS user_followers_count,
       struct_extract(author, 'location') AS user_location
FROM tweet_items"""

MISSING_ID_ITEMS_SQL = """
SELECT DISTINCT dataset_id, pos, 'missing_id' AS reason FROM tweet_items
WHERE id IS NULL OR id = ''"""

_FIRST_SEEN_CTES = "WITH" + sq.CATALOG_CTES + """,
fs_ranked AS (
  SELECT c.name, i.id AS tweet_id, i.dataset_id, i.pos, i."likeCount" AS likes,
         row_number() OVER (PARTITION BY c.name, i.id ORDER BY c.first_ok, i.dataset_id, i.pos) AS rn
  FROM tweet_items i JOIN catalog c USING (dataset_id)
  WHERE i.id IS NOT NULL AND i.id <> '' AND c.first_ok IS NOT NULL AND c.name IS NOT NULL),
first_seen AS (SELECT name, tweet_id, dataset_id, pos, likes FROM fs_ranked WHERE rn = 1)"""

FIRST_SEEN_SQL = _FIRST_SEEN_CTES + " SELECT * FROM first_seen"

NOT_ARCHIVED_SQL = _FIRST_SEEN_CTES + """
SELECT * FROM first_seen f WHERE NOT EXISTS (
  SELECT 1 FROM tweet_archive a WHERE a.name = f.name AND a.tweet_id = f.tweet_id)"""

MULTI_SUBJECT_POSTS_SQL = _FIRST_SEEN_CTES + """
SELECT tweet_id, CAST(count(DISTINCT name) AS INTEGER) AS subjects FROM first_seen
GROUP BY tweet_id HAVING count(DISTINCT name) >= 2"""

ARCHIVED_TWICE_SQL = """
SELECT name, tweet_id, count(*) AS copies, min(id) AS first_id FROM tweet_archive
WHERE tweet_id IS NOT NULL GROUP BY name, tweet_id HAVING count(*) >= 2"""

REFRESHED_COUNTS_SQL = """
WITH fetched AS (SELECT dataset_id, min(fetched_at) AS first_ok FROM dataset_fetches
                 WHERE http_status = 200 GROUP BY dataset_id),
seen AS (SELECT i.*, row_number() OVER (ORDER BY first_ok, dataset_id, pos) AS place
         FROM tweet_items i JOIN fetched USING (dataset_id)),
latest AS (SELECT id AS tweet_id,
                  arg_max("likeCount", place) FILTER ("likeCount" IS NOT NULL) AS new_likes,
                  arg_max("retweetCount", place) FILTER ("retweetCount" IS NOT NULL) AS new_retweets
           FROM seen GROUP BY id)
SELECT a.id, a.name, a.tweet_id, coalesce(new_likes, likes) AS likes,
       coalesce(new_retweets, retweet_count) AS retweet_count
FROM tweet_archive a LEFT JOIN latest USING (tweet_id)"""
