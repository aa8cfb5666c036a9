"""Jobs that place posts in US states, each run over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.functions.timeparse import DEFAULT_ZONE
from statemood.operators import geo, posts
from statemood.plans import sql_fragments as sq


def top_geocode_hit(spark: SparkSession, folder: str) -> DataFrame:
    """The best-ranked gazetteer hit of each location string."""
    return geo.top_geocode_hits(Tables(spark, folder).geo_hits)


def parse_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct gazetteer display name split into state_1, state_2, country."""
    return geo.parsed_addresses(Tables(spark, folder).geo_hits)


def geocode_join(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates and address parts for each raw post's author location."""
    t = Tables(spark, folder)
    items = posts.distinct_items(t.tweet_items, [F.col("author.location").alias("user_location")])
    return geo.geocode(items, geo.top_geocode_hits(t.geo_hits))


def filter_country(spark: SparkSession, folder: str) -> DataFrame:
    """Archived posts whose country is exactly United States."""
    archive = Tables(spark, folder).tweet_archive.select("id", "name", "country")
    return geo.filter_country(archive)


def resolve_state(spark: SparkSession, folder: str) -> DataFrame:
    """The US state and postal code of every archived post, or nulls."""
    t = Tables(spark, folder)
    archive = t.tweet_archive.select("id", "state_1", "state_2")
    return geo.resolve_state(archive, t.us_states).select("id", "state", "state_code")


def filter_known_states(spark: SparkSession, folder: str) -> DataFrame:
    """Historical CSV rows whose state is one of the known state names."""
    t = Tables(spark, folder)
    rows = t.history_csv.select("file_name", "tweet_id", "state",
                                F.nullif(F.col("state_code"), F.lit("")).alias("state_code"))
    return geo.filter_known_states(rows, t.us_states)


def to_local_time(spark: SparkSession, folder: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Post and author dates of raw posts as local wall-clock time."""
    return posts.local_times(Tables(spark, folder).tweet_items, zone)


def geocode_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Archived posts per subject by location-resolution outcome."""
    t = Tables(spark, folder)
    return geo.geocode_outcomes(t.tweet_archive, t.us_states)


def project_post_message(spark: SparkSession, folder: str) -> DataFrame:
    """Archived US posts with a resolved state, as (id, tweet, state, state_code)."""
    t = Tables(spark, folder)
    archive = t.tweet_archive.select("id", "tweet", "country", "state_1", "state_2")
    return geo.resolved_us_posts(archive, t.us_states).select(
        "id", "tweet", "state", "state_code")


def approx_distinct_authors_by_state(spark: SparkSession, folder: str,
                                     relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct authors per subject and resolved US state.

    HyperLogLog++ sketches merge map-side, so the estimate costs one small
    shuffle however many posts a state has.
    """
    t = Tables(spark, folder)
    archive = t.tweet_archive.select("name", "user_id", "country", "state_1", "state_2")
    located = geo.resolved_us_posts(archive.where(F.col("user_id").isNotNull()), t.us_states)
    return located.groupBy("name", "state").agg(
        F.approx_count_distinct("user_id", relative_error).cast("double").alias("authors"))


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
_PARTS = "string_split(display_name, ',')"

BEST_HIT_PER_LOCATION_SQL = "WITH" + sq.TOP_HITS_CTE + " SELECT * FROM top_hits"

ADDRESS_PARTS_SQL = f"""
WITH names AS (SELECT DISTINCT display_name, {_PARTS} AS p FROM geo_hits)
SELECT display_name, {sq.part_from_end('p', 3)} AS state_1, {sq.part_from_end('p', 2)} AS state_2,
       {sq.part_from_end('p', 1)} AS country FROM names"""

ITEM_LOCATIONS_SQL = "WITH" + sq.TOP_HITS_CTE + f""",
items AS (SELECT DISTINCT ON (dataset_id, pos) dataset_id, pos,
                 struct_extract(author, 'location') AS user_location FROM tweet_items)
SELECT r.dataset_id, r.pos, r.user_location, {sq.geocoded('items')}"""

US_POSTS_SQL = "SELECT id, name, country FROM tweet_archive WHERE country = 'United States'"

POST_STATES_SQL = f"SELECT r.id, {sq.RESOLVED_STATE_COLS} FROM tweet_archive r " + sq.RESOLVE_STATE

KNOWN_STATE_ROWS_SQL = """
SELECT file_name, tweet_id, state, nullif(state_code, '') AS state_code FROM history_csv
WHERE state IN (SELECT state FROM us_states)"""

LOCAL_TIMES_SQL = f"""
WITH items AS (SELECT DISTINCT ON (dataset_id, pos) dataset_id, pos, "createdAt" AS c,
                      struct_extract(author, 'createdAt') AS j FROM tweet_items)
SELECT dataset_id, pos, {sq.local_time('c')} AS created_local, {sq.local_time('j')} AS join_local
FROM items"""

LOCATION_OUTCOMES_SQL = f"""
WITH x AS (SELECT r.name, r.user_location, r.country, {sq.RESOLVED_STATE_COLS}
           FROM tweet_archive r {sq.RESOLVE_STATE})
SELECT name, CASE WHEN user_location IS NULL OR user_location = '' THEN 'no_location'
                  WHEN country IS NULL THEN 'no_hit'
                  WHEN country <> 'United States' THEN 'not_us'
                  WHEN state IS NULL THEN 'no_state' ELSE 'resolved' END AS outcome,
       count(*) AS posts
FROM x GROUP BY ALL"""

US_POST_MESSAGES_SQL = f"""
SELECT * FROM (SELECT r.id, r.tweet, {sq.RESOLVED_STATE_COLS} FROM tweet_archive r {sq.RESOLVE_STATE}
               WHERE r.country = 'United States') WHERE state IS NOT NULL"""

DISTINCT_AUTHORS_BY_STATE_SQL = f"""
SELECT name, state, CAST(count(DISTINCT user_id) AS DOUBLE) AS authors FROM (
  SELECT r.name, r.user_id, {sq.RESOLVED_STATE_COLS} FROM tweet_archive r {sq.RESOLVE_STATE}
  WHERE r.country = 'United States' AND r.user_id IS NOT NULL) WHERE state IS NOT NULL
GROUP BY name, state"""
