"""Upkeep of the archive: posts from before the first scrape, missed places, authors to forget.

Tables that change as a whole are written anew beside the old ones, and get
their names only once they are complete, so a job that stops halfway leaves
the stored tables as they were and can run again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import Tables, table_path
from statemood.config import new_run_dir
from statemood.functions.text import WHITESPACE_CLASS
from statemood.functions.timeparse import DEFAULT_ZONE
from statemood.operators import geo, posts
from statemood.operators.joins import lookup
from statemood.plans import sql_fragments as sq
from statemood.plans.backfill import SUBJECT_IN_FILE_NAME, csv_subject
from statemood.plans.ingest import post_messages
from statemood.sources import tables
from statemood.sources.csv_posts import read_posts_csv
from statemood.sources.storage import move_folder, path_exists
from statemood.sources.topics import FolderTopics, KafkaTopics

HISTORY_COLUMNS = ("created_at", "tweet_id", "tweet", "likes", "retweet_count", "source", "user_id",
                   "user_name", "user_location", "lat", "long", "country", "state", "state_code")
PLACE_COLUMNS = ("latitude", "longitude", "state_1", "state_2", "country")
# Where each stored table names a post's author.
AUTHOR_IDS = {"tweet_archive": "user_id", "tweet_items": "author.id", "history_csv": "user_id"}


def _whole_number(text: str) -> Column:
    """A count written in digits, with or without '.0' after them; null for anything else."""
    return F.when(F.col(text).rlike(r"^[0-9]+(\.0)?\z"), F.regexp_extract(text, "^[0-9]+", 0)).try_cast("int")


def history_rows(rows: DataFrame, archive: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The archive rows (without ids) of historical posts that the archive lacks.

    ``rows`` has file_name and ``HISTORY_COLUMNS`` as text; empty cells count as
    null. Of a post's rows the one with most likes counts, then the first by
    its cells. Times are read as UTC and stored in ``zone``.
    """
    cells = rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in ("file_name", *HISTORY_COLUMNS)])
    named = cells.withColumn("name", csv_subject("file_name")).where("name IS NOT NULL AND tweet_id IS NOT NULL")
    order = [F.struct(F.col(c).isNull(), c) for c in cells.columns]
    likes = _whole_number("likes")
    best = F.min_by(F.struct(*HISTORY_COLUMNS), F.struct(likes.isNull(), -likes, *order))
    kept = posts.not_archived(named, archive).groupBy("name", "tweet_id").agg(best.alias("p")).select("name", "p.*")
    written = F.when(F.col("created_at").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"), F.col("created_at"))
    own = {"created_at": F.convert_timezone(F.lit("UTC"), F.lit(zone), written.try_cast("timestamp_ntz")),
           "likes": _whole_number("likes"), "retweet_count": _whole_number("retweet_count"),
           "latitude": F.col("lat"), "longitude": F.col("long"), "state_1": F.col("state"), "status": F.lit(0)}
    same = ("name", "tweet_id", "tweet", "user_id", "user_name", "user_location", "country")
    return kept.select(*[own.get(c, F.col(c) if c in same else F.lit(None)).cast(kind).alias(c)
                         for c, kind in tables.ARCHIVE_FIELDS if c != "id"])


def import_history(spark: SparkSession, csv_path: str, archive: str, aside: str,
                   forgotten: DataFrame | None = None) -> None:
    """Append the historical posts at ``csv_path`` to the archive, those it has already left out.

    Rows without a subject or post id go to a new folder below ``aside``. Posts
    of ``forgotten`` authors (a ``user_id`` column) are left out. No messages
    are published: ``run_backfill`` does that.
    """
    rows = read_posts_csv(spark, csv_path, HISTORY_COLUMNS)
    if forgotten is not None:
        rows = posts.without_authors(rows, forgotten, "user_id")
    usable = csv_subject("file_name").isNotNull() & F.col("tweet_id").isNotNull()
    rows.where(~usable).write.parquet(f"{aside.rstrip('/')}/import={uuid.uuid4().hex[:12]}")
    stored = tables.read_archive(spark, archive)
    tables.append_archive(archive, tables.with_archive_ids(history_rows(rows, stored), stored))


def spelling_key(location: Column | str) -> Column:
    """A location in lower case, with single spaces between its words; '' if it is blank."""
    return F.btrim(F.regexp_replace(F.lower(location), WHITESPACE_CLASS + "+", " "))


def respelled_hits(locations: DataFrame, top_hits: DataFrame) -> DataFrame:
    """The best hit of each ``user_location``, as ``top_hits`` with the location as query.

    A location matches a query that differs in case and white space only. Its
    own spelling goes first, then the first in code-point order.
    """
    spelled = locations.select("user_location").distinct().withColumn("key", spelling_key("user_location"))
    hits = top_hits.withColumn("key", spelling_key("query")).where("key != ''")
    best = F.min(F.struct(F.col("query") != F.col("user_location"), *top_hits.columns)).alias("hit")
    return spelled.join(hits, "key").groupBy("user_location").agg(best).select(
        F.col("user_location").alias("query"), "hit.display_name", "hit.lat", "hit.lon")


def placed_again(archive: DataFrame, geo_hits: DataFrame) -> DataFrame:
    """The archive with places for posts that had no country, and ``placed`` where one was found.

    While the missed locations that match are few enough to broadcast, the
    archive is neither shuffled nor sorted.
    """
    missed = archive.where(F.col("country").isNull() & (spelling_key("user_location") != ""))
    places = lookup(respelled_hits(missed, geo.top_geocode_hits(geo_hits)), "respelled-locations")
    before = archive.select(*[F.col(c).alias(f"old_{c}" if c in PLACE_COLUMNS else c) for c in archive.columns],
                            F.when(F.col("country").isNull(), F.col("user_location")).alias("missed"))
    found = geo.geocode(before, places, "missed")
    placed = F.col("country").isNotNull()
    return found.select(*[F.when(placed, F.col(c)).otherwise(F.col(f"old_{c}")).alias(c) if c in PLACE_COLUMNS
                          else F.col(c) for c in archive.columns], placed.alias("placed"))


def write_placed_again(archive: DataFrame, geo_hits: DataFrame, states: DataFrame, target: str,
                       topics: FolderTopics | KafkaTopics, write_id: str) -> DataFrame:
    """Publish the posts that now have a US state, then write the archive with its new places to ``target``.

    Returns the newly placed rows. To go on after a stop, call it again with
    the same arguments: a target that is there already is complete and stays.
    """
    spark = archive.sparkSession
    rows = placed_again(archive, geo_hits)
    placed = rows.where("placed").drop("placed")
    topics.publish(post_messages(placed, states), write_id)
    if not path_exists(spark, target):
        staged = f"{target.rstrip('/')}-{uuid.uuid4().hex[:12]}"
        rows.drop("placed").write.partitionBy("name").parquet(staged)
        move_folder(spark, staged, target)
    return placed


def regeocode_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived posts without a place whose location matches the gazetteer in another spelling."""
    t = Tables(spark, folder)
    work = new_run_dir(spark, "placed-again")
    placed = write_placed_again(t.tweet_archive, t.geo_hits, t.us_states, f"{work}/archive",
                                FolderTopics(f"{work}/topics"), "placed-again")
    return placed.select("id", "name", "tweet_id", *PLACE_COLUMNS)


def forget_authors(t: Tables, forgotten: DataFrame, target: str) -> DataFrame:
    """Write all tables that hold posts to the folder ``target``, without those of the given authors.

    ``forgotten`` has a ``user_id`` column; ids compare exactly. Returns the
    rows removed per author and table. Hand the same list to later ingest runs
    and imports, which then store no new posts of these authors.
    """
    removed = []
    for name, author in AUTHOR_IDS.items():
        rows = getattr(t, name)
        posts.without_authors(rows, forgotten, author).write.parquet(table_path(target, name))
        removed.append(posts.of_authors(rows.select(F.col(author).alias("user_id")), forgotten, "user_id")
                       .groupBy("user_id").agg(F.count("*").alias("removed"))
                       .select("user_id", F.lit(name).alias("table_name"), "removed"))
    return removed[0].union(removed[1]).union(removed[2])


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
def _number_sql(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '[0-9]+([.]0)?') "
            f"THEN TRY_CAST(replace({text}, '.0', '') AS INTEGER) END")


def _spelling_sql(text: str) -> str:
    return f"regexp_replace({sq.strip(sq.lower(text))}, {sq.q(sq.WS + '+')}, ' ', 'g')"


HISTORY_ROWS_SQL = f"""
WITH cells AS (SELECT nullif(COLUMNS(*), '') FROM history_csv),
named AS (SELECT nullif(regexp_extract(file_name, '{SUBJECT_IN_FILE_NAME}', 1), '') AS name, *,
                 {_number_sql('likes')} AS n_likes FROM cells),
firsts AS (SELECT * FROM named n WHERE name IS NOT NULL AND tweet_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tweet_archive a WHERE a.name = n.name AND a.tweet_id = n.tweet_id)
  QUALIFY row_number() OVER (PARTITION BY name, tweet_id ORDER BY n_likes DESC NULLS LAST, file_name,
                             {', '.join(f'{c} NULLS LAST' for c in HISTORY_COLUMNS)}) = 1)
SELECT name, tweet_id, CASE WHEN regexp_full_match(created_at, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9:]{{8}}')
                            THEN TRY_CAST(created_at AS TIMESTAMP) + INTERVAL 7 HOUR END AS created_at,
       tweet, n_likes AS likes, {_number_sql('retweet_count')} AS retweet_count, user_id, user_name,
       NULL AS user_screen_name, NULL AS user_description, NULL AS user_join_date, NULL AS user_followers_count,
       user_location, lat AS latitude, long AS longitude, state AS state_1, NULL AS state_2, country, 0 AS status
FROM firsts"""

PLACED_AGAIN_SQL = "WITH" + sq.TOP_HITS_CTE + f""",
missed AS (SELECT id, name, tweet_id, user_location, {_spelling_sql('user_location')} AS key
           FROM tweet_archive WHERE country IS NULL),
chosen AS (SELECT m.id, m.name, m.tweet_id, h.query AS place
           FROM missed m JOIN top_hits h ON m.key = {_spelling_sql('h.query')} AND m.key <> ''
           QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY h.query <> m.user_location, h.query) = 1)
SELECT r.id, r.name, r.tweet_id, {sq.geocoded('chosen', 'place')}"""
