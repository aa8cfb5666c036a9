"""Streams equal batch, survive restarts and set bad records aside (rows built here)."""

import datetime as dt
import json
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from statemood.plans.scoring import TextScorer
from statemood.sources.topics import RECORD_SCHEMA, FolderTopics, record_files_stream
from statemood.streaming.feeds import start_csv_backfill, start_topic_copy

NOW = {"availableNow": True}


def records(spark, topic, partition, values, start=0):
    rows = [(topic, partition, start + i, dt.datetime(2024, 1, 1, 0, i),
             None, None if v is None else bytearray(v.encode()))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def land(df, folder, name):
    tmp = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    shutil.move(os.path.join(tmp, part), os.path.join(folder, name))


def msg(tweet, state="Ohio", code="OH"):
    # Post messages invented for this test.
    return json.dumps({"tweet": tweet, "state": state, "state_code": code})


def scorer(spark):
    lexicon = spark.createDataFrame([("good",), ("day",)], "lemma string")
    exceptions = spark.createDataFrame([], "form string, lemma string")
    labelled = spark.createDataFrame(
        [(1, "very good day", 1), (2, "not good", 0), (3, "a day", 1), (4, "very very", 1)],
        "post_id bigint, tweet string, label int")
    return TextScorer.fit(labelled, lexicon, exceptions)


def test_topic_copy_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="copy-test-")
    watched = f"{root}/in"
    land(records(spark, "posts.alpha", 0, ["a", None, ""]), watched, "p0.parquet")
    start_topic_copy(record_files_stream(spark, watched), f"{root}/out", f"{root}/ck",
                     NOW).awaitTermination()
    land(records(spark, "posts.alpha", 1, ["b", "a"]), watched, "p1.parquet")
    start_topic_copy(record_files_stream(spark, watched), f"{root}/out", f"{root}/ck",
                     NOW).awaitTermination()
    rows = sorted((r["partition"], r["offset"], r["value"])
                  for r in spark.read.parquet(f"{root}/out").collect())
    assert rows == [(0, 0, "a"), (0, 1, None), (0, 2, ""), (1, 0, "b"), (1, 1, "a")]


def write_csv(path, header, rows, bom=False):
    def cell(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    with open(path, "w", encoding="utf-8") as f:
        f.write(("\ufeff" if bom else "") + ",".join(cell(h) for h in header) + "\n")
        for r in rows:
            f.write(",".join(cell(v) for v in r) + "\n")


def test_csv_backfill_stream_reads_by_header(spark):
    root = tempfile.mkdtemp(prefix="csv-test-")
    watched = f"{root}/in"
    os.makedirs(watched)
    # Rows invented for this test; the two files order their columns differently.
    write_csv(f"{watched}/hashtag_alpha_000.csv", ["tweet", "extra", "state", "state_code"],
              [("line one\nline two, \"quoted\"", "x", "Ohio", "OH"),
               ("no state", "x", "Ontario", "ON"), ("", "x", "Ohio", "")])
    states = spark.createDataFrame([("Ohio", "OH")], "state string, state_code string")
    topics = FolderTopics(f"{root}/topics")
    start_csv_backfill(spark, watched, states, topics, f"{root}/ck",
                       trigger=NOW).awaitTermination()
    write_csv(f"{watched}/hashtag_beta_001.csv", ["state_code", "state", "tweet"],
              [("XX", "Ohio", "beta post"), (None, " Ohio", "padded")], bom=True)
    start_csv_backfill(spark, watched, states, topics, f"{root}/ck",
                       trigger=NOW).awaitTermination()
    got = sorted((r["topic"], r["value"]) for r in
                 topics.read(spark).select("topic", F.col("value").cast("string")).collect())
    assert got == [
        ("posts.alpha", '{"tweet":"line one\\nline two, \\"quoted\\"","state":"Ohio","state_code":"OH"}'),
        ("posts.alpha", '{"tweet":null,"state":"Ohio","state_code":null}'),
        ("posts.beta", '{"tweet":"beta post","state":"Ohio","state_code":"XX"}'),
    ]


def test_printed_rows_can_be_read_back(spark, capsys, monkeypatch):
    from statemood.streaming.console import RecordedConsole, print_rows
    path = f"{tempfile.mkdtemp(prefix='console-test-')}/printed.json"
    monkeypatch.setattr(RecordedConsole, "BLOCK", 100)
    rows = spark.range(50).select("id", F.when(F.col("id") > 3, F.repeat(F.lit("é\n\u2028x"), 90)).alias("text"))
    with RecordedConsole(spark, path) as console:
        print_rows(rows, console)
    assert sorted(spark.read.schema(rows.schema).json(path).collect()[4:]) == sorted(rows.collect()[4:])
    assert capsys.readouterr().out.count("\n") == 50
