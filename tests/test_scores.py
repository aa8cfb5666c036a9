"""Published score rows and their summary, over all messages."""

import json
from collections import Counter

from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.plans import scoring


def test_summary_counts_every_published_score(spark, sf001):
    clock = F.lit("2024-03-01 12:00:00.750").cast("timestamp")
    rows = []
    for subject in ("alpha", "beta"):
        scores = scoring.project_scores(spark, sf001, subject, clock)
        assert scores.columns == ["state", "state_code", "sentiment", "timestamp", "name"]
        rows += scores.collect()
    assert {r.timestamp for r in rows} == {"2024-03-01 12:00:00"}
    messages = Counter((r.name, r.state) for r in rows if r.state is not None)
    positive = Counter((r.name, r.state) for r in rows if r.sentiment == 1)
    got = {(r.name, r.state): (r.messages, r.positive, r.positive_share)
           for r in scoring.state_sentiment_summary(spark, sf001).collect()}
    assert got == {k: (n, positive[k], positive[k] / n) for k, n in messages.items()}
    # Messages that are plain JSON with a text all have a score.
    sent = Counter()
    for r in Tables(spark, sf001).topic_messages.where("value IS NOT NULL").collect():
        try:
            post = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(post, dict) and isinstance(post.get("tweet"), str) and isinstance(post.get("state"), str):
            sent[r.topic.removeprefix("posts."), post["state"]] += 1
    assert sent and all(messages[k] >= n for k, n in sent.items())
