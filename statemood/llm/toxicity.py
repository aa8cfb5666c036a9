"""Toxicity scores: boosted trees over dense features, with isotonic calibration."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import kept, pieces, utf8

# Labelled rows that the model learns from, at most; taken by a hash of doc_id.
MAX_LABELLED = 20_000
MAX_LEARNED_STEMS = 500

# Common insults, as a start for the lexicon; labelled texts add to it.
INSULTS = """
arrogant asshole bastard bitch brainless clown coward cretin crybaby degenerate despicable
disgusting dumb dumbass filth fool freak garbage hideous hypocrite idiot idiotic ignorant imbecile
jerk liar loser lunatic maggot moron moronic parasite pathetic pig psycho rat repulsive rubbish scum
shameful shit shut sick slob spineless stupid subhuman sucker trash ugly useless vermin vile worthless
arschloch depp dummkopf trottel abschaum connard crétin débile ordure salaud basura imbécil inútil
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr tu te toi ton ta vous votre usted ti".split()
NEAR_WORDS = 5
# Bytes of a word's start that stand for its inflected and compound forms.
STEM = 7

_UPPER = bytes(range(65, 91))
_MARKS = b"!?.,;:'\"()[]{}*#$%&@~^_=+<>/\\|-"
# Lower case, with marks that surround words as spaces ...
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if chr(b) in "!?.,;:'\"()[]{}" else b for b in range(256))
# ... and with digits and signs read as the letters that they stand in for.
_DISGUISED = bytes(ord(dict(zip("013457@$!", "oieastasi")).get(chr(b), chr(_PLAIN[b]))) for b in range(256))

FEATURES = ["words", "insults", "insult_share", "learned", "learned_share", "near_you", "disguised",
            "capitals", "shouted", "marks", "exclamations"]


def features(text: bytes, insults: set[bytes], learned: dict[bytes, float], you: set[bytes]) -> list[float]:
    """One text's FEATURES; an empty text gives zeros."""
    words = text.translate(_PLAIN).split()
    if not words:
        return [0.0] * len(FEATURES)
    bad = [i for i, w in enumerate(words) if w in insults]
    weights = [learned[w] for w in [w[:STEM] for w in words] if w in learned]
    near = sum(any(w in you for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in bad)
    disguised = sum(w in insults for w in text.translate(_DISGUISED).split()) - len(bad)
    n, size = len(words), len(text)
    capitals = size - len(text.translate(None, _UPPER))
    shouted = sum(w.isupper() and len(w) > 2 for w in text.split()) if capitals else 0
    return [math.log1p(n), len(bad), len(bad) / n, sum(weights), sum(weights) / n, near / n,
            max(0, disguised) / n, capitals / size, shouted / n,
            (size - len(text.translate(None, _MARKS))) / size, text.count(b"!") / size]


def _featured(learned: dict[bytes, float]) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, you = ({w.encode() for w in words} for words in (INSULTS, SECOND_PERSON))
        for batch in pieces(batches):
            found = [features(t, insults, learned, you) for t in utf8(batch.column("text"))]
            at = batch.schema.get_field_index("text")
            yield batch.remove_column(at).append_column("features", pa.array(found, pa.list_(pa.float64())))
    return run


def with_features(rows: DataFrame, learned: dict[bytes, float]) -> DataFrame:
    """Replace text by a vector of FEATURES."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return (rows.mapInArrow(_featured(learned), f"{schema}, features array<double>")
            .withColumn("features", array_to_vector("features")))


def _stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = [(stem, label, times)
                for text, label in zip(utf8(batch.column("text")), batch.column("label").to_pylist())
                for stem, times in Counter(w[:STEM] for w in text.translate(_PLAIN).split()).items()]
        stems, labels, times = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.binary()), pa.array(labels, pa.float64()), pa.array(times, pa.float64())],
            ["stem", "label", "times"])


def learn_stems(labelled: DataFrame, min_texts: int = 4, min_lift: float = 5.0) -> dict[bytes, float]:
    """Word stems far more frequent in toxic texts than in others, with the logarithm of the ratio."""
    rows = kept(labelled.select("text", "label").mapInArrow(_stems, "stem binary, label double, times double"),
                "stems")
    toxic, clean = F.sum(F.col("times") * F.col("label")), F.sum(F.col("times") * (1 - F.col("label")))
    sizes = rows.agg(toxic, clean).first()
    if not sizes[0] or not sizes[1]:
        return {}
    lift = ((toxic + 0.5) / sizes[0]) / ((clean + 0.5) / sizes[1])
    found = (rows.groupBy("stem").agg(F.sum("label").alias("texts"), lift.alias("lift"))
             .where((F.col("texts") >= min_texts) & (F.col("lift") >= min_lift))
             .orderBy(F.desc("texts"), "stem").limit(MAX_LEARNED_STEMS).collect())
    return {bytes(r.stem): math.log(r.lift) for r in found}


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``score``, the calibrated probability that a text is toxic, for every row of docs.

    ``labels`` has doc_id and toxic (0 or 1; null is no label); a doc_id with
    both labels counts as toxic. At most about MAX_LABELLED of them are used:
    two fifths to find telling words, two fifths to grow the trees and a fifth
    to calibrate. Returns doc_id and score. Null and empty texts are scored
    too, repeated rows alike. Without texts of both labels every score is the
    share of toxic labels.
    """
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg(F.max("toxic").cast("double").alias("label")))
    count, share = labels.agg(F.count("*"), F.avg("label")).first()
    draw = F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(1_000_000))
    chosen = labels.where(draw < int(1_000_000 * min(1, MAX_LABELLED / max(1, count))))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(5))
    sample = kept(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                  .select("text", "label", part.alias("part")), "labelled-texts").coalesce(8)
    learned = learn_stems(sample.where("part < 2"))
    examples = kept(with_features(sample.where("part >= 2"), learned), "labelled-features").coalesce(4)
    grow, fit = examples.where("part < 4"), examples.where("part = 4")
    if min(x.select("label").distinct().count() for x in (grow, fit)) < 2:
        return docs.select(F.col("doc_id").cast("long"), F.lit(float(share or 0)).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(grow)

    def raised(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    calibrated = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(raised(fit))
    scored = calibrated.transform(raised(with_features(
        docs.select(F.col("doc_id").cast("long"), "text"), learned)))
    return scored.select("doc_id", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_documents(docs, labels.where(~held_out)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
