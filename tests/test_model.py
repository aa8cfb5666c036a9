"""The fitted model: deterministic, survives save/load, beats the majority class."""

import random
import tempfile

from pyspark.sql import functions as F

from statemood.operators import model as m

SETTINGS = m.ModelSettings(max_iter=15, max_depth=3)


def planted(spark, n=600, seed=3):
    # Posts invented for this test, with labels planted on two cue words.
    rnd = random.Random(seed)
    filler = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot", "golf", "hotel"]
    rows = []
    for i in range(n):
        label = rnd.random() < 0.5
        cue = "great" if label else "awful"
        if rnd.random() < 0.1:
            cue = "awful" if label else "great"
        words = rnd.sample(filler, 4) + [cue]
        rnd.shuffle(words)
        rows.append((i, " ".join(words), int(label)))
    return spark.createDataFrame(rows, "post_id bigint, tweet string, label int")


def lookups(spark):
    lexicon = spark.createDataFrame([("great",), ("awful",)], "lemma string")
    exceptions = spark.createDataFrame([], "form string, lemma string")
    return lexicon, exceptions


def test_fit_save_load_and_accuracy(spark):
    posts = planted(spark)
    lexicon, exceptions = lookups(spark)
    train = posts.where(F.col("post_id") % 5 != 0)
    test = posts.where(F.col("post_id") % 5 == 0)
    model = m.fit_sentiment_model(train, "post_id", "tweet", "label", lexicon, exceptions,
                                  SETTINGS)
    path = tempfile.mkdtemp(prefix="model-test-") + "/model"
    m.save_model(model, path)
    loaded = m.load_model(path)
    before = {r["post_id"]: r["prediction"] for r in
              m.predict_sentiment(model, test, "post_id", "tweet", lexicon, exceptions).collect()}
    after = {r["post_id"]: r["prediction"] for r in
             m.predict_sentiment(loaded, test, "post_id", "tweet", lexicon, exceptions).collect()}
    assert before == after
    labels = {r["post_id"]: r["label"] for r in test.collect()}
    accuracy = sum(after[k] == labels[k] for k in labels) / len(labels)
    majority = max(sum(labels.values()), len(labels) - sum(labels.values())) / len(labels)
    assert accuracy >= majority + 0.05


def test_same_rows_same_model(spark):
    posts = planted(spark, n=300, seed=5)
    lexicon, exceptions = lookups(spark)
    a = m.fit_sentiment_model(posts, "post_id", "tweet", "label", lexicon, exceptions, SETTINGS)
    b = m.fit_sentiment_model(posts, "post_id", "tweet", "label", lexicon, exceptions, SETTINGS)
    assert a.stages[0].vocabulary == b.stages[0].vocabulary
    # The first line names the model's random uid; the trees follow.
    assert a.stages[-1].toDebugString.split("\n", 1)[1] == \
        b.stages[-1].toDebugString.split("\n", 1)[1]


def test_model_drift_report_covers_every_dated_post(spark, sf001):
    from statemood.catalog import Tables
    from statemood.plans.models import model_drift_by_week
    report = model_drift_by_week(spark, sf001).collect()
    archive = Tables(spark, sf001).tweet_archive
    dated = archive.where(F.col("tweet").isNotNull() & F.col("created_at").isNotNull()).count()
    assert sum(r["posts"] for r in report) == dated
    for r in report:
        assert 0 <= r["fixed_positive_share"] <= 1 and 0 <= r["model_positive_share"] <= 1
        assert 0 <= r["agreement"] <= 1 and r["week"].weekday() == 0
