"""Jobs that fit, persist, evaluate and apply the Spark ML sentiment model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import Tables
from statemood.config import new_run_dir
from statemood.operators import model as m
from statemood.operators.textprep import post_parts

FOLDS = 5


def labelled_rows(t: Tables) -> DataFrame:
    """Labelled posts usable for training: post_id, tweet, label, fold (post_id % 5)."""
    return (t.labelled_posts.where(F.col("tweet").isNotNull())
            .select("post_id", "tweet", "label",
                    (F.col("post_id") % FOLDS).cast("int").alias("fold")))


@dataclass(frozen=True)
class ModelScorer:
    """A loaded model and the lexicon tables, scoring like ``TextScorer``."""
    model: PipelineModel
    lexicon: DataFrame
    exceptions: DataFrame
    lemma_map: DataFrame | None = None

    def score(self, df: DataFrame, keys: list[str], text_col: str,
              carry: list[str] | None = None) -> DataFrame:
        carry = list(carry or [])
        keyed = df.select(F.struct(*keys).alias("_key"), *keys, *carry, text_col)
        texts = keyed.where(F.col(text_col).isNotNull()).select("_key", text_col)
        preds = m.predict_sentiment(self.model, texts, "_key", text_col,
                                    self.lexicon, self.exceptions, self.lemma_map)
        out = keyed.join(preds, "_key", "left")
        return out.select(*keys, *carry, F.col("prediction").alias("sentiment"))


def fit_model(t: Tables, train: DataFrame, settings: m.ModelSettings = m.ModelSettings()):
    return m.fit_sentiment_model(train, "post_id", "tweet", "label",
                                 t.noun_lexicon, t.noun_exceptions, settings)


def fit_and_save(spark: SparkSession, folder: str, model_dir: str | None = None,
                 settings: m.ModelSettings = m.ModelSettings()) -> str:
    """Fit the model on the training folds (post_id % 5 != 0) and save it; returns its path."""
    t = Tables(spark, folder)
    rows = labelled_rows(t)
    model = fit_model(t, rows.where(F.col("fold") != 0), settings)
    path = model_dir or new_run_dir(spark, "sentiment-model")
    m.save_model(model, path)
    return path


def fit_save_load_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training folds, save, reload in a new session, score held-out posts.

    Output: post_id, label and the reloaded model's prediction for each
    held-out post (post_id % 5 == 0).
    """
    path = fit_and_save(spark, folder)
    fresh = spark.newSession()
    t = Tables(fresh, folder)
    held_out = labelled_rows(t).where(F.col("fold") == 0)
    preds = m.predict_sentiment(m.load_model(path, fresh), held_out, "post_id", "tweet",
                                t.noun_lexicon, t.noun_exceptions)
    return held_out.select("post_id", "label").join(preds, "post_id").select(
        "post_id", "label", "prediction")


def evaluate_sentiment_model(spark: SparkSession, folder: str,
                             settings: m.ModelSettings = m.ModelSettings(),
                             parallelism: int = FOLDS) -> DataFrame:
    """Five-fold cross-validated accuracy against each fold's majority share.

    Each fold is predicted by a model (vocabulary included) fitted on the
    other four. Up to ``parallelism`` fits are submitted at once, as Spark ML's
    cross-validator does; each fit is itself a set of distributed jobs.
    """
    t = Tables(spark, folder)
    rows = labelled_rows(t)
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        models = list(pool.map(
            lambda fold: fit_model(t, rows.where(F.col("fold") != fold), settings),
            range(FOLDS)))
    per_fold = []
    for fold, model in enumerate(models):
        test = rows.where(F.col("fold") == fold)
        preds = m.predict_sentiment(model, test, "post_id", "tweet",
                                    t.noun_lexicon, t.noun_exceptions)
        fold_result = test.join(preds, "post_id").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.sum("label").alias("_pos"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
        per_fold.append(fold_result.select(
            F.lit(fold).alias("fold"), "n_test",
            (F.greatest(F.col("_pos"), F.col("n_test") - F.col("_pos")) / F.col("n_test"))
            .alias("majority_share"), "accuracy"))
    out = per_fold[0]
    for df in per_fold[1:]:
        out = out.unionByName(df)
    return out


def model_drift_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly positive share of the fitted model against the fixed ensemble.

    Over archived posts with text and a posting time: per subject and local
    week (starting Monday), posts, the positive share of each scorer and how
    often they agree. A widening gap says the fitted model needs retraining.
    """
    from statemood.plans.scoring import scorer_for

    t = Tables(spark, folder)
    model = fit_model(t, labelled_rows(t).where(F.col("fold") != 0))
    archive = t.tweet_archive.where(F.col("tweet").isNotNull() & F.col("created_at").isNotNull())
    posts = archive.select("id", "name", "tweet",
                           F.to_date(F.date_trunc("week", "created_at")).alias("week"))
    fixed = scorer_for(t).score(posts, ["id"], "tweet", carry=["name", "week"],
                                parts=post_parts(t.tweet_archive))
    fitted = ModelScorer(model, t.noun_lexicon, t.noun_exceptions).score(posts, ["id"], "tweet")
    both = fixed.join(fitted.select("id", F.col("sentiment").alias("model_sentiment")), "id")
    return both.groupBy("name", "week").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("sentiment").alias("fixed_positive_share"),
        F.avg("model_sentiment").alias("model_positive_share"),
        F.avg((F.col("sentiment") == F.col("model_sentiment")).cast("double")).alias("agreement"))
