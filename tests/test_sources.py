"""Wide CSV files, vocabulary joins, console output and other edges of sources and sinks."""

import tempfile

from pyspark.sql import functions as F

from statemood.functions.messages import decode_post_message, reject_reason, stamp_time
from statemood.functions.timeparse import to_local_time
from statemood.operators import features
from statemood.sources.csv_posts import read_posts_csv


def test_csv_columns_are_found_at_any_position_without_a_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="wide-csv-")
    # Rows made up for this test, in files of 72 and of 2 columns.
    header = [f"c{i}" for i in range(70)] + ["tweet", "state"]
    with open(f"{folder}/a.csv", "w") as f:
        f.write(",".join(header) + "\n" + "," * 70 + '"wide, post",Ohio\n')
    with open(f"{folder}/b.csv", "w") as f:
        f.write("state,tweet\nTexas,short\n")
    rows = read_posts_csv(spark, folder)
    assert sorted(tuple(r) for r in rows.collect()) == [
        ("a.csv", "wide, post", "Ohio", None), ("b.csv", "short", "Texas", None)]
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_packed_csv_files_and_subfolders_are_read(spark):
    import gzip
    import os
    folder = tempfile.mkdtemp(prefix="packed-csv-")
    # Rows made up for this test.
    os.makedirs(f"{folder}/2023/_temporary")
    with gzip.open(f"{folder}/2023/a.csv.gz", "wt") as f:
        f.write('state,tweet\nOhio,"two\nlines"\n')
    for name in ("b.csv", "2023/_temporary/c.csv", ".d.csv"):
        with open(f"{folder}/{name}", "w") as f:
            f.write("tweet,state\nplain,Texas\n")
    assert sorted(tuple(r) for r in read_posts_csv(spark, folder).collect()) == [
        ("a.csv.gz", "two\nlines", "Ohio", None), ("b.csv", "plain", "Texas", None)]


def counted_plan(spark, sf001):
    from statemood.catalog import Tables
    from statemood.plans.scoring import scorer_for
    t = Tables(spark, sf001)
    s = scorer_for(t)
    posts = t.tweet_archive.select("id", "tweet")
    weights = features.term_weights(posts, ["id"], "tweet", s.vocabulary, s.lexicon, s.exceptions)
    return weights._jdf.queryExecution().optimizedPlan().toString()


def test_only_a_counted_vocabulary_is_broadcast(spark, sf001, monkeypatch):
    plan = counted_plan(spark, sf001)
    assert "rightHint=(strategy=broadcast)" in plan and "leftHint=(strategy=broadcast)" not in plan
    monkeypatch.setattr(features, "MAX_BROADCAST_TERMS", 0)
    plan = counted_plan(spark, sf001)
    assert "strategy=broadcast" not in plan
    # Posts are dealt out before their words are joined, and again after.
    assert plan.count("RepartitionByExpression [id") == 2


def test_dates_messages_and_clock_edges(spark):
    dates = spark.createDataFrame([("2023-12-31T20:00:00+0200",), ("2023-12-31\n",), ("2023-12-31",)], "d string")
    assert [r[0] is None for r in dates.select(to_local_time("d")).collect()] == [True, True, False]
    blank = spark.createDataFrame([("\n",), ("\t",), ("",), ("{}",)], "value string")
    reasons = blank.select(reject_reason("value", decode_post_message("value"))).collect()
    assert [r[0] for r in reasons] == ["bad_json", "bad_json", "no_value", "no_tweet"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # The hour that the end of summer time repeats there.
        for text in ("2024-11-03 05:30:00", "2024-11-03 06:30:00"):
            assert spark.range(1).select(stamp_time(f"{text} UTC")).first()[0] == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_model_vocabulary_has_every_term_of_its_posts(spark):
    from statemood.operators import model as m
    posts = spark.createDataFrame([(1, "one two", 1), (2, "two three", 0), (3, "four", 1), (4, "two", 0)],
                                  "post_id bigint, tweet string, label int")
    lexicon = spark.createDataFrame([], "lemma string")
    exceptions = spark.createDataFrame([], "form string, lemma string")
    model = m.fit_sentiment_model(posts, "post_id", "tweet", "label", lexicon, exceptions,
                                  m.ModelSettings(max_iter=1, max_depth=1))
    vocabulary = features.fit_vocabulary(posts, "post_id", "tweet", lexicon, exceptions)
    assert sorted(model.stages[0].vocabulary) == sorted(r.term for r in vocabulary.collect())


def test_large_dataset_files_are_read_in_parts(spark):
    import json
    from statemood.sources.landed import broken_datasets, read_dataset_items
    folder = tempfile.mkdtemp(prefix="datasets-")
    # Posts made up for this test; texts hold what also stands between elements.
    posts = [{"id": f"{i}", "text": f'}}, {{ [{i}], "x" \n', "author": {"id": f"a{i}"}} for i in range(2000)]
    lines = [json.dumps(p) for p in posts]
    files = {"lines": "[\n" + ",\n".join(lines) + "\n]\n", "packed": "[" + ",\r\n".join(lines) + "]",
             "commas-first": "[" + "\n,".join(lines) + "]", "one-line": json.dumps(posts),
             "indented": json.dumps(posts, indent=1), "pairs": "[" + ",\n".join(
                 ",".join(lines[i:i + 2]) for i in range(0, 2000, 2)) + "]",
             "empty": "[]", "cut": "[\n" + ",\n".join(lines), "no-comma": "[" + "\n".join(lines) + "]"}
    for name, text in files.items():
        with open(f"{folder}/{name}.json", "w", newline="") as f:
            f.write(text)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "20000")
        rows = read_dataset_items(spark, folder)
        got = {}
        for r in rows.collect():
            got.setdefault(r.dataset_id, []).append((r.pos, r.id, r.text, r.author_id))
        parts = rows.where("dataset_id = 'lines'").select(F.spark_partition_id()).distinct().count()
        broken = {r[0] for r in broken_datasets(spark, folder).collect()}
    finally:
        spark.conf.set(key, before)
    want = [(i, p["id"], p["text"], p["author"]["id"]) for i, p in enumerate(posts)]
    assert set(got) == {"lines", "packed", "commas-first", "one-line", "indented", "pairs"}
    assert all(sorted(own) == want for own in got.values())
    assert parts > 4 and broken == {"cut", "no-comma"}


def test_large_csv_files_are_read_in_parts(spark):
    import csv
    folder = tempfile.mkdtemp(prefix="large-csv-")
    # Cells made up for this test: newlines, quotes and commas where records could seem to start.
    cells = ["plain", 'a "b"\nOhio,"x"', "two\r\nlines", '"\n"', "", "long\n" * 900, " pad ", "é,\n\n"]
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(f"{folder}/{name}", "w", newline="") as f:
            rows = csv.writer(f, lineterminator=end)
            rows.writerow(["state", "tweet", "n"])
            rows.writerows([["Ohio", cells[i % 8], i] for i in range(3000)])
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    columns = ("tweet", "state", "state_code", "n")
    whole = read_posts_csv(spark, folder, columns)
    try:
        spark.conf.set(key, "3000")
        parts = sorted(map(repr, read_posts_csv(spark, folder, columns, part_bytes=10_000).collect()))
    finally:
        spark.conf.set(key, before)
    assert parts == sorted(map(repr, whole.collect())) and len(parts) == 6000
