"""Upkeep of the archive on small tables built here: history, missed places, forgotten authors."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from statemood.operators import joins
from statemood.plans import upkeep
from statemood.sources import tables
from statemood.sources.topics import FolderTopics
from test_ingest import GEO_SCHEMA, World, at, item, poll


def archive_of(spark, *rows):
    """Archive rows from dicts; columns left out are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in tables.ARCHIVE_COLUMNS) for r in rows],
                                 tables.ARCHIVE_SCHEMA)


def test_history_is_archived_once(spark):
    folder = tempfile.mkdtemp(prefix="history-test-")
    archive, aside = f"{folder}/archive", f"{folder}/aside"
    tables.append_archive(archive, archive_of(spark, {"id": 7, "name": "alpha", "tweet_id": "1", "likes": 3}))
    head = "tweet_id,likes,retweet_count,created_at,user_id,tweet,state\n"
    # Historical posts made up for this test: an archived one, repeats, odd counts and dates, no ids.
    rows = ["1,9,1,2023-01-01 00:00:00,u1,known,Ohio", "2,5,1.0,2023-01-01 20:00:00,u1,fewer,Ohio",
            "2,10.0,2,2023-01-01 20:00:00,u1,most,Ohio", "2,,2,2023-01-01 20:00:00,u1,none,Ohio",
            "3,1.5,99999999999,2023-02-30 00:00:00,u2,odd,Guam", ",1,1,2023-01-01 00:00:00,u1,no id,Ohio",
            "4,1,1,2023-01-01 00:00:00,u9,forgotten,Ohio"]
    for name in ("hashtag_alpha_0.csv", "other.csv"):
        with open(f"{folder}/{name}", "w") as f:
            f.write(head + "\n".join(rows))
    gone = spark.createDataFrame([("u9",)], "user_id string")
    for _ in range(2):
        upkeep.import_history(spark, [f"{folder}/hashtag_alpha_0.csv", f"{folder}/other.csv"], archive, aside, gone)
    got = {r.tweet_id: r for r in tables.read_archive(spark, archive).collect()}
    assert sorted(got) == ["1", "2", "3"] and got["1"].likes == 3 and min(got["2"].id, got["3"].id) > 7
    assert (got["2"].tweet, got["2"].likes, got["2"].retweet_count) == ("most", 10, 2)
    assert got["2"].created_at == dt.datetime(2023, 1, 2, 3)
    assert (got["3"].likes, got["3"].retweet_count, got["3"].created_at, got["3"].state_1) == (None, None, None, "Guam")
    assert spark.read.parquet(aside).count() == 2 * (1 + len(rows) - 1)


def test_respelled_locations_are_placed_and_published_once(spark, monkeypatch):
    hits = spark.createDataFrame(
        [("ohio", 0, "Ohio, United States", "1", "1"), ("OHIO", 0, "Akron, Ohio, United States", "2", "2"),
         ("New  York", 0, "New York, United States", "3", "3"), ("Paris", 0, "Paris, France", "4", "4"),
         (" ", 0, "Nowhere", "5", "5")], GEO_SCHEMA)
    states = spark.createDataFrame([("Ohio", "OH"), ("New York", "NY")], "state string, state_code string")
    places = ["ohio", "Ohio ", "new york", " PARIS", "\t", None, "Atlantis"]
    posts = [{"id": i, "name": "alpha", "tweet_id": "t", "tweet": f"post {i}", "user_location": p, "latitude": "old"}
             for i, p in enumerate(places)]
    archive = archive_of(spark, *posts, {"id": 99, "name": "beta", "user_location": "ohio", "country": "Ohio"})
    want = {0: "1", 1: "2", 2: "3", 3: "4"}
    for limit in (joins.MAX_BROADCAST_KEYS, 0):
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
        root = tempfile.mkdtemp(prefix="placed-test-")
        topics = FolderTopics(f"{root}/topics")
        # The second call stands for a run after a stop.
        for _ in range(2):
            placed = upkeep.write_placed_again(archive, hits, states, f"{root}/archive", topics, "run")
            assert {r.id: r.latitude for r in placed.collect()} == want
        assert topics.read(spark).count() == 3
        after = tables.read_archive(spark, f"{root}/archive")
        assert {r.id: r.latitude for r in after.collect()} == dict.fromkeys(range(7), "old") | {99: None} | want
        assert upkeep.placed_again(after, hits).where("placed").count() == 0


def test_forgotten_authors_stay_out_of_later_runs(spark):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    other = item("d1", 1, "t2", 1)
    w.items += [item("d1", 0, "t1", 1), (*other[:-1], ("u2", *other[-1][1:])), ("d1", 2, "t3", *other[3:-1], None)]
    job = w.job()
    gone = spark.createDataFrame([("u1",), ("u1",), (None,)], "user_id string")
    type(job)(spark, scrape_runs=job.scrape_runs, fetches=job.fetches, items=job.items, geo_hits=job.geo_hits,
              states=job.states, paths=job.paths, topics=job.topics, forgotten=gone).run()
    assert [tweet_id for _, tweet_id, _ in w.archive_rows()] == ["t2", "t3"]


def test_forgetting_twice_removes_nothing_more(spark, odd):
    from statemood.catalog import Tables, table_path
    t = Tables(spark, odd)
    gone = t.tweet_archive.where("user_id IS NOT NULL").select("user_id").orderBy("user_id").limit(5)
    target = tempfile.mkdtemp(prefix="forget-test-")
    removed = upkeep.forget_authors(t, gone, target)
    total = removed.agg(F.sum("removed")).first()[0]
    after = Tables(spark, target)
    left = {name: getattr(after, name).count() for name in upkeep.AUTHOR_IDS}
    assert total == sum(spark.read.parquet(table_path(odd, n)).count() - k for n, k in left.items()) > 0
    assert upkeep.forget_authors(after, gone, tempfile.mkdtemp(prefix="forget-test-")).count() == 0
