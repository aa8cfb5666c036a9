"""Batch sentiment scoring of posts and messages with the fixed-ensemble model.

The text model has four parts: the noun lexicon and its exception table
(lemmatisation), the TF-IDF vocabulary fitted on labelled posts, and a stump
ensemble. ``TextScorer`` bundles them; its ``score`` is a pure DataFrame
transform, used unchanged by batch jobs and by each streaming micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.functions import messages as msg
from statemood.operators import geo
from statemood.operators.features import (FIXED_TEST_ENSEMBLE, StumpEnsemble,
                                          ensemble_scores, fit_vocabulary, term_weights)
from statemood.operators.lemmas import lexicon_lemma_map
from statemood.operators.posts import distinct_items
from statemood.operators.textprep import post_parts
from statemood.plans import sql_fragments as sq

ROW_KEY = "_row_key"


@dataclass(frozen=True)
class TextScorer:
    """Lookup tables and ensemble that turn post text into a 0/1 sentiment."""
    lexicon: DataFrame
    exceptions: DataFrame
    vocabulary: DataFrame
    ensemble: StumpEnsemble = FIXED_TEST_ENSEMBLE
    lemma_map: DataFrame | None = None

    @classmethod
    def fit(cls, labelled: DataFrame, lexicon: DataFrame, exceptions: DataFrame,
            ensemble: StumpEnsemble = FIXED_TEST_ENSEMBLE) -> "TextScorer":
        # One lemma map serves both fitting and scoring, so a plan that does
        # both derives it once and reuses its broadcast.
        lemmas = lexicon_lemma_map(lexicon, exceptions)
        vocab = fit_vocabulary(labelled, "post_id", "tweet", lexicon, exceptions, lemmas)
        return cls(lexicon, exceptions, vocab, ensemble, lemmas)

    def saved(self, path: str) -> "TextScorer":
        """This scorer with its vocabulary and lemma map written below a new ``path``.

        A long-running stream scores many micro-batches; saved tables are
        derived once instead of once per batch.
        """
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        lemma_map = (self.lemma_map if self.lemma_map is not None
                     else lexicon_lemma_map(self.lexicon, self.exceptions))
        lemma_map.write.parquet(f"{path}/lemmas")
        return replace(self, vocabulary=spark.read.parquet(f"{path}/vocabulary"),
                       lemma_map=spark.read.parquet(f"{path}/lemmas"))

    def score(self, df: DataFrame, keys: list[str], text_col: str,
              carry: list[str] | None = None, parts: int | None = None) -> DataFrame:
        """``keys`` + ``carry`` + margin + sentiment (null margin/sentiment when text is null).

        ``keys`` must identify a row; ``carry`` columns ride along unchanged.
        Posts of a stored table are dealt into ``parts`` parts (see ``post_parts``).
        """
        carry = list(carry or [])
        scored = ensemble_scores(df.select(*keys, *carry, text_col), keys + carry, text_col,
                                 self.vocabulary, self.lexicon, self.exceptions, self.ensemble,
                                 self.lemma_map, parts)
        has = F.col("has_text")
        return scored.select(*keys, *carry,
                             F.when(has, F.col("margin")).alias("margin"),
                             F.when(has, F.col("sentiment")).alias("sentiment"))


def scorer_for(t: Tables) -> TextScorer:
    return TextScorer.fit(t.labelled_posts, t.noun_lexicon, t.noun_exceptions)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique row key to a table without one (rows may repeat)."""
    return df.withColumn(ROW_KEY, F.monotonically_increasing_id())


def fit_tfidf_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The TF-IDF vocabulary of the labelled posts: term, df, idf."""
    return scorer_for(Tables(spark, folder)).vocabulary


def tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """L2-normalised TF-IDF weights of each archived post: id, term, weight."""
    t = Tables(spark, folder)
    s = scorer_for(t)
    archive = t.tweet_archive.select("id", "tweet").where(F.col("tweet").isNotNull())
    return term_weights(archive, ["id"], "tweet", s.vocabulary, s.lexicon, s.exceptions,
                        post_parts(t.tweet_archive))


def predict_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble margin and sentiment of each archived post with text."""
    t = Tables(spark, folder)
    archive = t.tweet_archive.select("id", "tweet").where(F.col("tweet").isNotNull())
    return scorer_for(t).score(archive, ["id"], "tweet", parts=post_parts(t.tweet_archive)).select(
        "id", "margin", "sentiment")


def score_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of each raw post with text."""
    t = Tables(spark, folder)
    parts = post_parts(t.tweet_items)
    items = distinct_items(t.tweet_items.where(F.col("text").isNotNull()), ["text"], parts)
    return scorer_for(t).score(items, ["dataset_id", "pos"], "text", parts=parts).select(
        "dataset_id", "pos", "sentiment")


def rescored_archive(t: Tables, extra: list[str] | None = None) -> DataFrame:
    """Every archived post with its sentiment and, for US posts, its state."""
    archive = t.tweet_archive.select("id", "name", "tweet_id", "tweet", "country",
                                     "state_1", "state_2", *(extra or []))
    located = geo.resolve_state(archive, t.us_states)
    us = geo.is_us()
    located = located.select(
        "id", "name", "tweet_id", "tweet", *(extra or []),
        F.when(us, F.col("state")).alias("state"),
        F.when(us, F.col("state_code")).alias("state_code"))
    return scorer_for(t).score(located, ["id"], "tweet",
                               carry=["name", "tweet_id", "state", "state_code", *(extra or [])],
                               parts=post_parts(t.tweet_archive))


def rescore_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment and resolved US state of every archived post."""
    scored = rescored_archive(Tables(spark, folder))
    return scored.select("id", "name", "tweet_id", "sentiment", "state", "state_code")


def daily_state_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and positive posts per subject, local posting day and US state.

    An archived post counts once per subject (its lowest-id copy).
    """
    scored = rescored_archive(Tables(spark, folder), extra=["created_at"])
    usable = scored.where(F.col("state").isNotNull() & F.col("sentiment").isNotNull())
    firsts = usable.groupBy("name", "tweet_id").agg(
        F.min_by(F.struct("created_at", "state", "sentiment"), "id").alias("p")).select(
        "name", "p.*")
    dated = firsts.where(F.col("created_at").isNotNull())
    return dated.groupBy("name", F.to_date("created_at").alias("day"), "state").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("sentiment").cast("bigint").alias("positive"))


def subject_state_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per local day and US state, how the subjects compare.

    For each subject with archived posts that day in that state: posts,
    positive posts, its positive share, and its share of all subjects' posts
    there that day. The window runs over the already aggregated rows, one
    per subject in each (day, state), so no window partition grows with posts.
    """
    daily = daily_state_sentiment(spark, folder)
    total = F.sum("posts").over(Window.partitionBy("day", "state"))
    return daily.select("day", "state", "name", "posts", "positive",
                        (F.col("positive") / F.col("posts")).alias("positive_share"),
                        (F.col("posts") / total).alias("post_share"))


def decoded_messages(topic_messages: DataFrame) -> DataFrame:
    """topic, partition, offset, value, tweet, state, state_code, reject reason."""
    d = topic_messages.select("topic", "partition", "offset", "value",
                              msg.decode_post_message("value").alias("d"))
    return d.select("topic", "partition", "offset", "value",
                    F.col("d.tweet").alias("tweet"), F.col("d.state").alias("state"),
                    F.col("d.state_code").alias("state_code"),
                    msg.reject_reason("value", "d").alias("reason"))


def decode_message(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic record's value decoded into tweet, state and state_code."""
    d = decoded_messages(Tables(spark, folder).topic_messages)
    return d.select("topic", "partition", "offset", "tweet", "state", "state_code")


def encode_message(spark: SparkSession, folder: str) -> DataFrame:
    """Scorable records re-encoded as JSON and decoded back (a round trip)."""
    d = decoded_messages(Tables(spark, folder).topic_messages).where(F.col("tweet").isNotNull())
    enc = d.select("topic", "partition", "offset",
                   msg.encode_post_message().alias("value"))
    back = msg.decode_post_message("value")
    return enc.select("topic", "partition", "offset", "value",
                      back["tweet"].alias("tweet"), back["state"].alias("state"),
                      back["state_code"].alias("state_code"))


def reject_rows(decoded: DataFrame) -> DataFrame:
    """Records that cannot be scored: topic, partition, offset, reason."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason")


def score_message_rows(decoded: DataFrame, scorer: TextScorer,
                       clock=None, parts: int | None = None) -> DataFrame:
    """Score rows of decoded, scorable records: state, state_code, sentiment, timestamp, name."""
    ok = decoded.where(F.col("tweet").isNotNull())
    scored = scorer.score(ok, ["topic", "partition", "offset"], "tweet",
                          carry=["state", "state_code"], parts=parts)
    return scored.select("state", "state_code", "sentiment",
                         msg.stamp_time(clock).alias("timestamp"),
                         msg.topic_subject("topic").alias("name"))


def project_scores(spark: SparkSession, folder: str, subject: str, clock=None) -> DataFrame:
    """Score rows for one subject's input topic, in the published column order."""
    t = Tables(spark, folder)
    decoded = decoded_messages(t.topic_messages.where(F.col("topic") == f"posts.{subject}"))
    ok = decoded.where(F.col("tweet").isNotNull())
    scored = scorer_for(t).score(ok, ["topic", "partition", "offset"], "tweet",
                                 carry=["state", "state_code"], parts=post_parts(t.topic_messages))
    return scored.withColumn("name", F.lit(subject)).select(
        "state", "state_code", "sentiment", msg.stamp_time(clock).alias("timestamp"), "name")


def state_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, positive messages and positive share per subject and state."""
    t = Tables(spark, folder)
    scores = score_message_rows(decoded_messages(t.topic_messages), scorer_for(t),
                                parts=post_parts(t.topic_messages))
    return summarise_scores(scores)


def summarise_scores(scores: DataFrame) -> DataFrame:
    """Per (name, state) with a state: messages, positive, positive_share."""
    agg = scores.where(F.col("state").isNotNull()).groupBy("name", "state").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("sentiment").cast("bigint").alias("positive"))
    return agg.withColumn("positive_share", F.col("positive") / F.col("messages"))


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
_ARCHIVE_DOCS = "docs AS (SELECT id AS k, tweet AS txt FROM tweet_archive WHERE tweet IS NOT NULL)"

VOCABULARY_SQL = ("WITH docs AS (SELECT 1 AS k, '' AS txt WHERE false), "
                  + sq.scoring_ctes("docs") + " SELECT term, df, idf FROM vocab")

ARCHIVE_TERM_WEIGHTS_SQL = f"WITH {_ARCHIVE_DOCS}, " + sq.scoring_ctes("docs") + """
SELECT k AS id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY k)) AS weight FROM sc_tf"""

ARCHIVE_MARGINS_SQL = f"WITH {_ARCHIVE_DOCS}, " + sq.scoring_ctes("docs") + """
SELECT k AS id, margin, sentiment FROM scored_final"""

ITEM_SENTIMENT_SQL = ("WITH docs AS (SELECT DISTINCT ON (dataset_id, pos) "
                      "{'d': dataset_id, 'p': pos} AS k, text AS txt FROM tweet_items "
                      "WHERE text IS NOT NULL), " + sq.scoring_ctes("docs") + """
SELECT k.d AS dataset_id, k.p AS pos, sentiment FROM scored_final""")

ARCHIVE_RESCORED_SQL = ("WITH docs AS (SELECT id AS k, tweet AS txt FROM tweet_archive), "
                        + sq.scoring_ctes("docs") + f""",
located AS (SELECT r.id, r.name, r.tweet_id, r.country, r.created_at, {sq.RESOLVED_STATE_COLS}
            FROM tweet_archive r {sq.RESOLVE_STATE}),
rescored AS (
  SELECT l.id, l.name, l.tweet_id, s.sentiment, l.created_at,
         CASE WHEN l.country = 'United States' THEN l.state END AS state,
         CASE WHEN l.country = 'United States' THEN l.state_code END AS state_code
  FROM located l LEFT JOIN scored_final s ON s.k = l.id)""")

RESCORED_ARCHIVE_SQL = ARCHIVE_RESCORED_SQL + """
SELECT id, name, tweet_id, sentiment, state, state_code FROM rescored"""

DAILY_STATE_SENTIMENT_SQL = ARCHIVE_RESCORED_SQL + """,
firsts AS (SELECT *, row_number() OVER (PARTITION BY name, tweet_id ORDER BY id) AS rn
           FROM rescored WHERE state IS NOT NULL AND sentiment IS NOT NULL)
SELECT name, CAST(created_at AS DATE) AS day, state, count(*) AS posts,
       CAST(sum(sentiment) AS BIGINT) AS positive
FROM firsts WHERE rn = 1 AND created_at IS NOT NULL GROUP BY ALL"""

SUBJECT_STATE_SHARE_SQL = "WITH daily AS (" + DAILY_STATE_SENTIMENT_SQL + """)
SELECT day, state, name, posts, positive, positive / posts AS positive_share,
       posts / sum(posts) OVER (PARTITION BY day, state) AS post_share
FROM daily"""
