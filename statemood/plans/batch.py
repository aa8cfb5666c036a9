"""End-to-end batch jobs: new posts to state sentiment, CSV history to scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.functions import messages as msg
from statemood.operators import geo
from statemood.operators.textprep import post_parts
from statemood.plans.backfill import backfill_messages
from statemood.plans import sql_fragments as sq
from statemood.plans.ingest import new_archive_rows
from statemood.plans.scoring import ROW_KEY, scorer_for, with_row_key


def ingest_rows(t: Tables) -> DataFrame:
    """The rows one ingest run over the folder's tables would append."""
    return new_archive_rows(t.scrape_runs, t.dataset_status, t.dataset_fetches,
                            t.tweet_items, t.tweet_archive, t.geo_hits)


def state_sentiment_batch(spark: SparkSession, folder: str) -> DataFrame:
    """For each new post of an ingest run: its US state and its sentiment.

    The minimum slice of the whole system: first-seen new posts, geocoded,
    kept when in the United States with a resolved state, then scored.
    """
    t = Tables(spark, folder)
    rows = ingest_rows(t).select("name", "tweet_id", "tweet", "country", "state_1", "state_2")
    located = geo.resolved_us_posts(rows, t.us_states).where(F.col("tweet").isNotNull())
    scored = scorer_for(t).score(located, ["name", "tweet_id"], "tweet",
                                 carry=["state", "state_code"], parts=post_parts(t.tweet_items))
    return scored.select("name", "tweet_id", "state", "state_code", "sentiment")


def history_rows(t: Tables) -> DataFrame:
    return t.history_csv.select("file_name", "tweet", "state", "state_code")


def csv_to_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the subjects' scorers emit for the historical CSV posts."""
    t = Tables(spark, folder)
    messages = with_row_key(backfill_messages(history_rows(t), t.us_states)
                            .where(F.col("tweet").isNotNull()))
    scored = scorer_for(t).score(messages, [ROW_KEY], "tweet",
                                 carry=["topic", "state", "state_code"], parts=post_parts(t.history_csv))
    return scored.select("state", "state_code", "sentiment",
                         msg.topic_subject("topic").alias("name"))


def stamp_time(spark: SparkSession, folder: str, clock=None) -> DataFrame:
    """Every topic record stamped with processing time (or ``clock``) as text."""
    records = Tables(spark, folder).topic_messages
    return records.select("topic", "partition", "offset",
                          msg.stamp_time(clock).alias("timestamp"))


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
INGEST_ROWS_SQL = "WITH" + sq.INGEST_ROWS_CTES + " SELECT * FROM ingest_rows"

NEW_POST_STATE_SENTIMENT_SQL = "WITH" + sq.INGEST_ROWS_CTES + f""",
located AS (SELECT * FROM (SELECT r.name, r.tweet_id, r.tweet, {sq.RESOLVED_STATE_COLS}
                           FROM ingest_rows r {sq.RESOLVE_STATE}
                           WHERE r.country = 'United States' AND r.tweet IS NOT NULL)
            WHERE state IS NOT NULL),
docs AS (SELECT {{'n': name, 't': tweet_id}} AS k, tweet AS txt FROM located),
{sq.scoring_ctes('docs')}
SELECT l.name, l.tweet_id, l.state, l.state_code, s.sentiment
FROM located l JOIN scored_final s ON s.k = {{'n': l.name, 't': l.tweet_id}}"""

BACKFILL_MESSAGES_CTE = """
backfill AS (
  SELECT 'posts.' || nullif(regexp_extract(file_name, 'hashtag_([^_/]+)_', 1), '') AS topic,
         nullif(tweet, '') AS tweet, state, nullif(state_code, '') AS state_code
  FROM history_csv WHERE state IN (SELECT state FROM us_states))"""

CSV_SCORES_SQL = "WITH" + BACKFILL_MESSAGES_CTE + f""",
keyed AS (SELECT row_number() OVER () AS k, * FROM backfill WHERE tweet IS NOT NULL),
docs AS (SELECT k, tweet AS txt FROM keyed),
{sq.scoring_ctes('docs')}
SELECT b.state, b.state_code, s.sentiment, substr(b.topic, 7) AS name
FROM keyed b JOIN scored_final s USING (k)"""
