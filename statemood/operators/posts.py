"""Raw scraped posts: flattening, quarantine and first-seen deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.functions.timeparse import DEFAULT_ZONE, to_local_time
from statemood.operators.joins import lookup, measured
from statemood.operators.textprep import by_post

# Raw field -> archive column. user_name holds the handle and
# user_screen_name the display name, as in the archive this feeds.
FLAT_FIELDS = (
    ("id", "tweet_id"), ("createdAt", "created_at_text"), ("text", "tweet"),
    ("likeCount", "likes"), ("retweetCount", "retweet_count"),
    ("author.id", "user_id"), ("author.userName", "user_name"),
    ("author.name", "user_screen_name"), ("author.description", "user_description"),
    ("author.createdAt", "user_join_text"), ("author.followers", "user_followers_count"),
    ("author.location", "user_location"),
)


def flat_columns(prefix: str = "") -> list[Column]:
    """The flattened post columns, read from raw fields under ``prefix``."""
    return [F.col(prefix + src).alias(dst) for src, dst in FLAT_FIELDS]


def has_post_id(id_col: str = "id") -> Column:
    return F.col(id_col).isNotNull() & (F.col(id_col) != "")


def distinct_items(items: DataFrame, columns: list | None = None, parts: int | None = None) -> DataFrame:
    """One row per (dataset_id, pos), keeping ``columns`` (default: all).

    Rows that share (dataset_id, pos) are identical copies (a dataset landed
    twice), so a hash-based ``distinct`` over just the needed columns removes
    them, and the scan reads only those columns. Rows are hash-partitioned by
    (dataset_id, pos) first, into ``parts`` parts if given, so later per-item
    aggregations reuse the layout.
    """
    rest = columns if columns is not None else [
        c for c in items.columns if c not in ("dataset_id", "pos")]
    return by_post(items.select("dataset_id", "pos", *rest), ["dataset_id", "pos"], parts).distinct()


def flatten_posts(items: DataFrame) -> DataFrame:
    """Distinct raw items with post and author fields extracted and renamed."""
    return distinct_items(items, flat_columns())


def quarantined_items(items: DataFrame) -> DataFrame:
    """Distinct raw items that cannot be archived because they carry no post id."""
    bad = distinct_items(items.where(~has_post_id()), [])
    return bad.select("dataset_id", "pos", F.lit("missing_id").alias("reason"))


def local_times(items: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct raw items with post and author dates as local wall-clock time."""
    dates = distinct_items(items, ["createdAt", F.col("author.createdAt").alias("joined")])
    return dates.select("dataset_id", "pos",
                        to_local_time("createdAt", zone).alias("created_local"),
                        to_local_time("joined", zone).alias("join_local"))


def first_seen_posts(items: DataFrame, datasets: DataFrame,
                     payload: list[str] | None = None) -> DataFrame:
    """The first occurrence of each post id per subject.

    ``datasets`` gives (dataset_id, name, first_ok_at) for the datasets to read;
    items are ordered by their dataset's first successful fetch, then dataset
    id, then position. Output: name, tweet_id, dataset_id, pos and ``item``, a
    struct of the kept occurrence's ``payload`` columns (default: all), so a
    job carries through the shuffle only the fields it uses.

    ``min_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so a post re-scraped many times costs one row per task.
    """
    raw_cols = list(payload) if payload is not None else [
        c for c in items.columns if c not in ("dataset_id", "pos")]
    keyed = items.where(has_post_id()).join(datasets, "dataset_id", "inner")
    order = F.struct("first_ok_at", "dataset_id", "pos")
    payload = F.struct("dataset_id", "pos", *[F.col(c) for c in raw_cols])
    firsts = keyed.groupBy("name", F.col("id").alias("tweet_id")).agg(
        F.min_by(payload, order).alias("item"))
    return firsts.select("name", "tweet_id", F.col("item.dataset_id").alias("dataset_id"),
                         F.col("item.pos").alias("pos"), "item")


def first_seen_keys(items: DataFrame, datasets: DataFrame) -> DataFrame:
    """Where each post id of a subject first occurs: name, tweet_id, dataset_id, pos.

    The order is that of ``first_seen_posts``; only keys are read and shuffled.
    """
    keyed = items.where(has_post_id()).select("dataset_id", "pos", "id").join(datasets, "dataset_id")
    place = F.min(F.struct("first_ok_at", "dataset_id", "pos")).alias("place")
    return keyed.groupBy("name", F.col("id").alias("tweet_id")).agg(place).select(
        "name", "tweet_id", "place.dataset_id", "place.pos")


def unarchived_posts(items: DataFrame, datasets: DataFrame, archive: DataFrame) -> DataFrame:
    """The flattened first occurrence of each post of ``datasets`` that the archive lacks.

    Posts are chosen by their keys alone. With the keys of a usual run, which
    are few beside the archive, neither the archive nor any post's text that
    is not new is shuffled: both tables are filtered where they are read. With
    more keys, the texts of ``datasets`` alone are shuffled, and once.
    """
    firsts, small = measured(first_seen_keys(items, datasets), "first-seen")
    if small:
        keys = F.broadcast(firsts.select("name", "tweet_id"))
        known = archive.select("name", "tweet_id").join(keys, ["name", "tweet_id"], "left_semi")
        fresh = F.broadcast(not_archived(firsts, known))
    else:
        fresh = not_archived(firsts, archive)
        items = items.join(lookup(datasets.select("dataset_id"), "run-datasets"), "dataset_id", "left_semi")
    rows = items.select("dataset_id", "pos", *flat_columns()).drop("tweet_id").join(fresh, ["dataset_id", "pos"])
    # A dataset that landed twice has each post twice; with the join's keys, copies are found where it left them.
    return rows.dropDuplicates(["dataset_id", "pos", "name", "tweet_id"])


def not_archived(posts: DataFrame, archive: DataFrame) -> DataFrame:
    """Posts whose (name, tweet_id) is not yet in the archive (anti join)."""
    keys = archive.select("name", "tweet_id").where(F.col("tweet_id").isNotNull())
    return posts.join(keys, ["name", "tweet_id"], "left_anti")


def _author_join(rows: DataFrame, authors: DataFrame, author: str, how: str) -> DataFrame:
    ids = lookup(authors.select(F.col("user_id").alias("_listed")).distinct(), "authors")
    return rows.join(ids, F.col(author) == F.col("_listed"), how)


def of_authors(rows: DataFrame, authors: DataFrame, author: str) -> DataFrame:
    """Rows whose ``author`` is a ``user_id`` of ``authors``."""
    return _author_join(rows, authors, author, "left_semi")


def without_authors(rows: DataFrame, authors: DataFrame, author: str) -> DataFrame:
    """All other rows, those without an author included."""
    return _author_join(rows, authors, author, "left_anti")


def cross_subject_posts(first_seen: DataFrame) -> DataFrame:
    """Post ids kept under two or more subjects, with the number of subjects."""
    return (first_seen.groupBy("tweet_id")
            .agg(F.countDistinct("name").cast("int").alias("subjects"))
            .where(F.col("subjects") >= 2))


def archive_duplicates(archive: DataFrame) -> DataFrame:
    """(name, tweet_id) pairs archived more than once: copies and first_id."""
    return (archive.where(F.col("tweet_id").isNotNull())
            .groupBy("name", "tweet_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
            .where(F.col("copies") >= 2))


def refreshed_counts(archive: DataFrame, items: DataFrame, fetches: DataFrame) -> DataFrame:
    """The archive with likes and retweets from the latest scrape that has them.

    Scrapes of a post, for any subject, are ordered by their dataset's first
    successful fetch, then dataset_id and pos. Each count is the last one given,
    even if lower; without one the archived count stays. Other columns and rows
    don't change, and neither does a second run.
    """
    fetched = fetches.where("http_status = 200").groupBy("dataset_id").agg(
        F.min("fetched_at").alias("fetched_at"))
    seen = F.struct("fetched_at", "dataset_id", "pos")

    def last(count: str) -> Column:
        return F.max_by(count, F.when(F.col(count).isNotNull(), seen))

    latest = (items.where(F.col("id").isNotNull()).select("dataset_id", "pos", "id", "likeCount", "retweetCount")
              .join(fetched, "dataset_id").groupBy(F.col("id").alias("tweet_id"))
              .agg(last("likeCount").alias("new_likes"), last("retweetCount").alias("new_retweets")))
    return archive.join(latest, "tweet_id", "left").withColumns({
        "likes": F.coalesce("new_likes", "likes"),
        "retweet_count": F.coalesce("new_retweets", "retweet_count")}).select(archive.columns)
