"""Incremental ingest on small tables built here: reruns, retries and restarts."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from statemood.operators import registry
from statemood.plans.ingest import STEPS, IngestJob, IngestPaths
from statemood.sources.topics import FolderTopics

RUNS_SCHEMA = ("poll_id bigint, name string, polled_at timestamp, data struct<total:int, "
               "items:array<struct<id:string,status:string,startedAt:string,"
               "defaultDatasetId:string>>>")
FETCH_SCHEMA = "dataset_id string, fetched_at timestamp, http_status int"
ITEM_SCHEMA = ("dataset_id string, pos int, id string, createdAt string, text string, "
               "likeCount int, retweetCount int, author struct<id:string,userName:string,"
               "name:string,description:string,createdAt:string,followers:int,location:string>")
GEO_SCHEMA = "query string, hit_rank int, display_name string, lat string, lon string"
STATES_SCHEMA = "state string, state_code string"


def at(day, hour=0):
    return dt.datetime(2023, 10, day, hour)


def poll(poll_id, name, day, *dataset_ids):
    runs = [(f"run{d}", "SUCCEEDED", "2023-10-01T00:00:00.000Z", d) for d in dataset_ids]
    return (poll_id, name, at(day), (len(runs), runs))


def item(dataset_id, pos, post_id, likes, location="Ohio"):
    # Posts and authors invented for this test.
    author = ("u1", "user_one", "User One", None, "2020-01-01", 5, location)
    return (dataset_id, pos, post_id, "Fri Nov 24 17:49:36 +0000 2023",
            f"post {post_id} is very good", likes, 0, author)


class World:
    """Landed inputs that grow between runs, plus the job's own tables."""

    def __init__(self, spark):
        self.spark = spark
        self.polls, self.fetches, self.items = [], [], []
        root = tempfile.mkdtemp(prefix="ingest-test-")
        self.paths = IngestPaths(f"{root}/registry", f"{root}/archive", f"{root}/quarantine",
                                 f"{root}/staging")
        self.topics = FolderTopics(f"{root}/topics")
        self.geo = spark.createDataFrame(
            [("Ohio", 0, "Ohio, United States", "40.4", "-82.9")], GEO_SCHEMA)
        self.states = spark.createDataFrame([("Ohio", "OH"), ("Texas", "TX")], STATES_SCHEMA)

    def job(self):
        s = self.spark
        return IngestJob(s, scrape_runs=s.createDataFrame(self.polls, RUNS_SCHEMA),
                         fetches=s.createDataFrame(self.fetches, FETCH_SCHEMA),
                         items=s.createDataFrame(self.items, ITEM_SCHEMA),
                         geo_hits=self.geo, states=self.states, paths=self.paths,
                         topics=self.topics)

    def archive_rows(self):
        return sorted((r["name"], r["tweet_id"], r["likes"]) for r in
                      self.job().archive().collect())

    def status(self):
        state = registry.registry_state(self.job().registry_log())
        return {r["dataset_id"]: r["status"] for r in state.collect()}


def test_incremental_runs(spark):
    w = World(spark)
    # Run 1: d1 listed twice, d2 listed but its fetch failed; t1 appears twice in d1.
    w.polls += [poll(1, "alpha", 1, "d1", "d1", "d2")]
    w.fetches += [("d1", at(1, 1), 200), ("d2", at(1, 1), 502)]
    w.items += [item("d1", 0, "t1", 1), item("d1", 1, "t1", 9), item("d1", 2, "t2", 0)]
    w.job().run()
    assert w.archive_rows() == [("alpha", "t1", 1), ("alpha", "t2", 0)]
    assert w.status() == {"d1": 1, "d2": 0}
    # Run 2: d2 now fetched (t2 again, t3 new); d3 fetched but empty.
    w.polls += [poll(2, "alpha", 2, "d1", "d2", "d3")]
    w.fetches += [("d2", at(2, 1), 200), ("d3", at(2, 1), 200)]
    w.items += [item("d2", 0, "t2", 4), item("d2", 1, "t3", 2)]
    w.job().run()
    assert w.archive_rows() == [("alpha", "t1", 1), ("alpha", "t2", 0), ("alpha", "t3", 2)]
    assert w.status() == {"d1": 1, "d2": 1, "d3": 1}
    # Run 3: nothing new.
    w.job().run()
    assert len(w.archive_rows()) == 3
    # Run 4: another subject scrapes t1; it is archived and published for that subject.
    w.polls += [poll(3, "beta", 3, "d4")]
    w.fetches += [("d4", at(3, 1), 200)]
    w.items += [item("d4", 0, "t1", 7)]
    w.job().run()
    assert ("beta", "t1", 7) in w.archive_rows()
    messages = w.topics.read(spark).select("topic").distinct().collect()
    assert {r["topic"] for r in messages} == {"posts.alpha", "posts.beta"}


def test_archive_ids_are_new_and_unique(spark):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", i, f"t{i}", i) for i in range(20)]
    w.job().run()
    w.polls += [poll(2, "alpha", 2, "d2")]
    w.fetches += [("d2", at(2, 1), 200)]
    w.items += [item("d2", i, f"x{i}", i) for i in range(20)]
    first_max = w.job().archive().agg(F.max("id")).first()[0]
    w.job().run()
    ids = [r["id"] for r in w.job().archive().collect()]
    assert len(ids) == len(set(ids)) == 40
    assert sorted(ids)[20] > first_max


def test_missing_ids_are_quarantined_and_missing_author_is_null(spark):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", 0, None, 1), item("d1", 1, "", 1),
                ("d1", 2, "t9", None, None, None, None, None)]
    job = w.job()
    job.run()
    assert sorted((r["pos"], r["reason"]) for r in job.quarantine().collect()) == \
        [(0, "missing_id"), (1, "missing_id")]
    row = job.archive().first()
    assert row["tweet_id"] == "t9" and row["user_id"] is None and row["latitude"] is None


@pytest.mark.parametrize("stop_after", STEPS[:-1])
def test_stop_and_rerun_appends_exactly_one_run(spark, stop_after):
    def fill(w):
        w.polls += [poll(1, "alpha", 1, "d1", "d2"), poll(2, "beta", 1, "d3")]
        w.fetches += [("d1", at(1, 1), 200), ("d2", at(1, 1), 500), ("d3", at(1, 2), 200)]
        w.items += [item("d1", i, f"t{i}", i) for i in range(6)]
        w.items += [item("d3", i, f"t{i}", 10 + i, "Nowhere") for i in range(3)]

    clean = World(spark)
    fill(clean)
    clean.job().run()

    w = World(spark)
    fill(w)
    w.job().run(stop_after=stop_after)
    if stop_after in ("register", "stage", "quarantine"):
        assert w.archive_rows() == []
    w.job().run()
    assert w.archive_rows() == clean.archive_rows()
    assert w.status() == clean.status()
    published = sorted(tuple(r) for r in w.topics.read(spark).select("topic", "value").collect())
    expected = sorted(tuple(r) for r in clean.topics.read(spark).select("topic", "value").collect())
    assert set(published) == set(expected)
    # A third run on the result appends nothing.
    w.job().run()
    assert w.archive_rows() == clean.archive_rows()


def test_dataset_is_marked_only_after_its_rows_are_archived(spark):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", 0, "t1", 1)]
    w.job().run(stop_after="publish")
    assert w.status() == {"d1": 0}
    assert len(w.archive_rows()) == 1


def test_landed_json_files_feed_the_job(spark):
    import json
    import os
    from statemood.sources.landed import nested_items, read_dataset_items
    folder = tempfile.mkdtemp(prefix="landed-test-")
    # Landed dataset files made up for this test: one with a missing key and a
    # null author, one empty, one not wanted.
    rows = [{"id": "t1", "createdAt": "2023-12-31", "text": "hi", "likeCount": 3,
             "retweetCount": 0, "author": {"id": "u1", "location": "Ohio", "extra": 1}},
            {"id": "t2", "text": "no date", "author": None}]
    with open(os.path.join(folder, "d1.json"), "w") as f:
        f.write("[\n" + ",\n".join(json.dumps(r) for r in rows) + "\n]")
    with open(os.path.join(folder, "d2.json"), "w") as f:
        f.write("[]")
    with open(os.path.join(folder, "d3.json"), "w") as f:
        f.write(json.dumps([{"id": "x"}]))
    wanted = spark.createDataFrame([("d1",), ("d2",)], "dataset_id string")
    items = nested_items(read_dataset_items(spark, folder, wanted))
    got = sorted((r["dataset_id"], r["pos"], r["id"], r["createdAt"],
                  r["author"]["location"] if r["author"] else None) for r in items.collect())
    assert got == [("d1", 0, "t1", "2023-12-31", "Ohio"), ("d1", 1, "t2", None, None)]
    assert items.schema["author"].dataType.simpleString() == \
        spark.createDataFrame([], ITEM_SCHEMA).schema["author"].dataType.simpleString()


def test_first_seen_ignores_partitioning(spark, sf001):
    from statemood.catalog import Tables
    from statemood.operators import posts
    t = Tables(spark, sf001)
    fetched = registry.fetched_datasets(registry.dataset_catalog(
        t.dataset_status, t.scrape_runs, t.dataset_fetches))
    results = []
    for n in (1, 3, 11):
        items = t.tweet_items.repartition(n).sortWithinPartitions(F.rand(n))
        firsts = posts.first_seen_posts(items, fetched, ["likeCount"])
        results.append(sorted(tuple(r) for r in firsts.select(
            "name", "tweet_id", "dataset_id", "pos", "item.likeCount").collect()))
    assert results[0] == results[1] == results[2] and results[0]


@pytest.mark.parametrize("step", ["stage", "archive", "publish"])
def test_stopped_run_is_finished_when_new_datasets_arrive(spark, step):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", 0, "t1", 1)]
    w.job().run(stop_after=step)
    w.polls += [poll(2, "alpha", 2, "d2")]
    w.fetches += [("d2", at(2, 1), 200)]
    w.items += [item("d2", 0, "t2", 1)]
    w.job().run()
    assert w.archive_rows() == [("alpha", "t1", 1), ("alpha", "t2", 1)]
    assert w.status() == {"d1": 1, "d2": 1}
    assert w.topics.read(spark).count() == 2


def test_broken_dataset_file_is_reported_and_stays_pending(spark):
    from statemood.sources.landed import (broken_datasets, nested_items, read_dataset_items,
                                          successful_fetches)
    folder = tempfile.mkdtemp(prefix="broken-test-")
    # Dataset files made up for this test; the second is cut off on purpose.
    for name, text in (("d1", '[{"id": "t1"}]'), ("d2", '[{"id": "t2"}, {"id": "t')):
        with open(f"{folder}/{name}.json", "w") as f:
            f.write(text)
    broken = broken_datasets(spark, folder)
    assert [r.dataset_id for r in broken.collect()] == ["d2"]
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1", "d2")]
    w.fetches += [("d1", at(1, 1), 200), ("d2", at(1, 1), 200)]
    job = w.job()
    job.items = nested_items(read_dataset_items(spark, folder))
    job.fetches = successful_fetches(job.fetches, broken)
    job.run()
    assert w.status() == {"d1": 1, "d2": 0}


@pytest.mark.parametrize("stop_after", [None, "stage", "archive"])
def test_lost_posts_are_recovered_once(spark, stop_after):
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1", "d2")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", 0, "t1", 1)]
    w.job().run()
    # d1 grows by posts that no run stored although it is marked; d2 is still pending.
    w.fetches += [("d2", at(1, 2), 500)]
    w.items += [item("d1", 1, "t2", 2), item("d1", 1, "t2", 2), item("d1", 2, "t2", 3), item("d1", 3, "", 3),
                item("d1", 4, "t4", 4, "Nowhere"), item("d2", 0, "t5", 5)]
    log = w.job().registry_log().count()
    w.job().recover_lost_posts(stop_after)
    assert w.job().recover_lost_posts().count() == 0
    assert w.archive_rows() == [("alpha", "t1", 1), ("alpha", "t2", 2), ("alpha", "t4", 4)]
    assert w.job().registry_log().count() == log
    texts = [r.value.decode() for r in w.topics.read(spark).collect()]
    assert sorted(t.split('"')[3] for t in texts) == ["post t1 is very good", "post t2 is very good"]
    ids = [r.id for r in w.job().archive().collect()]
    assert len(set(ids)) == len(ids)


def test_new_posts_are_the_same_without_broadcasts(spark, sf001, monkeypatch):
    from statemood.catalog import Tables
    from statemood.operators import joins
    from statemood.plans.batch import ingest_rows
    t = Tables(spark, sf001)
    small = sorted(map(repr, ingest_rows(t).collect()))
    plan = ingest_rows(t)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert sorted(map(repr, ingest_rows(t).collect())) == small
    assert "strategy=broadcast" not in ingest_rows(t)._jdf.queryExecution().optimizedPlan().toString()


def test_texts_of_a_large_run_are_shuffled_once(spark, small_splits, monkeypatch):
    from statemood.operators import joins, posts
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    # d1 landed twice; t1 comes again at its end, t3 is archived, d2 is not part of the run.
    rows = [item("d1", i, f"t{i}", i) for i in range(5)] * 2 + [item("d1", 5, "t1", 9), item("d2", 0, "t8", 1)]
    items = spark.createDataFrame(rows, ITEM_SCHEMA)
    datasets = spark.createDataFrame([("d1", "alpha", at(1))], "dataset_id string, name string, first_ok_at timestamp")
    archive = spark.createDataFrame([("alpha", "t3"), ("beta", "t0")], "name string, tweet_id string")
    new = posts.unarchived_posts(items, datasets, archive)
    assert sorted((r["name"], r["tweet_id"], r["likes"]) for r in new.collect()) == [
        ("alpha", "t0", 0), ("alpha", "t1", 1), ("alpha", "t2", 2), ("alpha", "t4", 4)]
    final = new._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The two key tables of the archive's anti join; the posts themselves stay where the join by place put them.
    assert final.count("hashpartitioning(name") == 2


@pytest.mark.parametrize("limit", [1, 1_000_000])
def test_staged_texts_stay_in_place_when_a_run_is_resumed(spark, small_splits, monkeypatch, limit):
    from statemood.operators import joins
    from statemood.sources import tables
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    w = World(spark)
    w.polls += [poll(1, "alpha", 1, "d1")]
    w.fetches += [("d1", at(1, 1), 200)]
    w.items += [item("d1", i, f"t{i}", i) for i in range(4)]
    job = w.job()
    staged = job.stage()
    # The first attempt stopped when all rows but one were archived.
    tables.append_archive(w.paths.archive, staged.where("tweet_id != 't2'"))
    plans, append = [], tables.append_archive

    def appended(path, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        append(path, rows)

    monkeypatch.setattr(tables, "append_archive", appended)
    job.append_archive()
    assert w.archive_rows() == [("alpha", f"t{i}", i) for i in range(4)]
    assert "hashpartitioning" not in plans[0]
