"""The fitted sentiment model: TF-IDF features and Spark ML boosted trees.

Post text is normalised and lemmatised with the lexicon tables (table work,
outside the model), then a ``PipelineModel`` maps the term array to a label:

    CountVectorizerModel  -> raw term counts over a fixed vocabulary
    ElementwiseProduct    -> times idf = ln((1 + N) / (1 + df)) + 1
    Normalizer(p=2)       -> unit Euclidean length
    GBTClassificationModel

The vocabulary is fitted with DataFrame aggregates and given a total order
(document frequency, then term), so the same training
rows always give the same model. Saving and loading is Spark ML's own.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.config import new_run_dir
from statemood.operators.textprep import term_arrays


@dataclass(frozen=True)
class ModelSettings:
    """Fixed training settings; equal inputs give equal models.

    At most about ``max_posts`` labelled posts are learned from, taken by a hash
    of their key. This bounds the vocabulary, which is part of the model: every
    term of those posts is in it.
    """
    max_posts: int = 50_000
    max_iter: int = 20
    max_depth: int = 3
    step_size: float = 0.3
    seed: int = 17


def post_terms(df: DataFrame, key: str, text_col: str, lexicon: DataFrame,
               exceptions: DataFrame, lemma_map: DataFrame | None = None) -> DataFrame:
    """Per post: key and its array of lower-cased lemma terms."""
    return term_arrays(df, [key], text_col, lexicon, exceptions,
                       lemma_map=lemma_map).select(key, "terms")


def vocabulary_of(terms: DataFrame, n_docs: int) -> DataFrame:
    """Every term of the posts: term, df, idf."""
    doc_freq = (terms.select(F.explode(F.array_distinct("terms")).alias("term"))
                .groupBy("term").agg(F.count(F.lit(1)).alias("df")))
    idf = F.log((1.0 + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return doc_freq.select("term", "df", idf.alias("idf"))


def training_posts(train: DataFrame, key: str, settings: ModelSettings) -> DataFrame:
    """``train``, or a part of about ``max_posts`` rows if it has more."""
    share = settings.max_posts / max(1, train.count())
    if share >= 1:
        return train
    return train.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < int(1_000_000 * share))


def fit_sentiment_model(train: DataFrame, key: str, text_col: str, label_col: str,
                        lexicon: DataFrame, exceptions: DataFrame,
                        settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit the feature stages and the boosted trees on labelled posts."""
    train = training_posts(train, key, settings).withColumn("label", F.col(label_col).cast("double"))
    # Texts are cleaned once; the vocabulary and the trees start from the result.
    path = new_run_dir(train.sparkSession, "training-terms")
    term_arrays(train, [key, "label"], text_col, lexicon, exceptions).write.parquet(path)
    labelled = train.sparkSession.read.parquet(path)
    vocab_rows = vocabulary_of(labelled, labelled.count()).orderBy(
        F.col("df").desc(), F.col("term")).collect()
    vocabulary = [r["term"] for r in vocab_rows]
    idf = Vectors.dense([r["idf"] for r in vocab_rows])
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="tf")
    weigh = ElementwiseProduct(scalingVec=idf, inputCol="tf", outputCol="tfidf")
    norm = Normalizer(p=2.0, inputCol="tfidf", outputCol="features")
    features = norm.transform(weigh.transform(counts.transform(labelled)))
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=settings.max_iter,
                          maxDepth=settings.max_depth, stepSize=settings.step_size,
                          seed=settings.seed).fit(features)
    return PipelineModel(stages=[counts, weigh, norm, trees])


def predict_sentiment(model: PipelineModel, df: DataFrame, key: str, text_col: str,
                      lexicon: DataFrame, exceptions: DataFrame,
                      lemma_map: DataFrame | None = None) -> DataFrame:
    """key and prediction (1 for class 1, else 0) for each post of ``df``."""
    terms = post_terms(df, key, text_col, lexicon, exceptions, lemma_map)
    scored = model.transform(terms)
    return scored.select(key, F.when(F.col("prediction") == 1.0, F.lit(1))
                         .otherwise(F.lit(0)).alias("prediction"))


def save_model(model: PipelineModel, path: str) -> None:
    """Save to a new ``path``; an existing model there is never replaced."""
    model.write().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    """The model saved at ``path``, read through ``spark`` or else the active session."""
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)
