"""TF-IDF features in long form and a fixed boosted-stump ensemble on them.

Weights follow the common smoothed TF-IDF: raw count times
``idf = ln((1 + N) / (1 + df)) + 1``, then each post's weights are divided by
their Euclidean norm. Terms outside the vocabulary are ignored.

Features stay in long form ``(post, term, weight)``: the vocabulary is a
table joined to term occurrences (broadcast while it is under Spark's size
threshold), and all per-post arithmetic happens after one hash repartition on
the post key, which both the per-term count and the per-post norm reuse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemood.config import new_run_dir
from statemood.operators.textprep import by_post, post_parts, term_positions

# A vocabulary of more terms (some 100 MB in memory) is joined by shuffle.
MAX_BROADCAST_TERMS = 1_000_000


def fit_vocabulary(docs: DataFrame, key: str, text_col: str, lexicon: DataFrame,
                   exceptions: DataFrame, lemma_map: DataFrame | None = None) -> DataFrame:
    """Vocabulary of the documents: term, df (documents containing it), idf.

    Documents are the rows with non-null text, each counted on its own even
    when texts repeat; documents without terms still count in N. They are dealt
    into parts before they become terms, so that each document's distinct terms
    are found within one part, whose size does not grow with the documents.
    """
    present = docs.where(F.col(text_col).isNotNull())
    n_docs = present.select(F.count(F.lit(1)).cast("double")).scalar()
    dealt = by_post(present.select(key, text_col), [key], post_parts(docs))
    terms = term_positions(dealt, [key], text_col, lexicon, exceptions, lemma_map).where(
        F.col("term").isNotNull())
    doc_freq = terms.select(key, "term").distinct().groupBy("term").agg(
        F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return doc_freq.select("term", "df", idf.alias("idf"))


def measured_vocabulary(vocabulary: DataFrame) -> tuple[DataFrame, bool]:
    """The vocabulary as a table of known size, and whether it is small enough to broadcast.

    Its terms are written once and counted. Spark's own choice goes by guesses,
    and can pick the posts, which grow without bound, as the side to broadcast.
    """
    path = new_run_dir(vocabulary.sparkSession, "vocabulary")
    vocabulary.select("term", "idf").write.parquet(path)
    saved = vocabulary.sparkSession.read.parquet(path)
    return saved, saved.count() <= MAX_BROADCAST_TERMS


def _counted_terms(df: DataFrame, keys: list[str], text_col: str, vocabulary: DataFrame,
                   lexicon: DataFrame, exceptions: DataFrame, keep_empty: bool,
                   lemma_map: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Per (post, term): tf and idf, after one repartition on the post key.

    Post rows are repartitioned by key before their tokens are exploded: they
    are more compact than token rows, and when the input is already
    partitioned by the key Spark drops the repartition as redundant.
    """
    terms = term_positions(by_post(df, keys, parts), keys, text_col, lexicon, exceptions,
                           lemma_map)
    vocab, small = measured_vocabulary(vocabulary)
    vocab = F.broadcast(vocab) if small else vocab
    if keep_empty:
        joined = terms.join(vocab, "term", "left")
        joined = joined.withColumn("term", F.when(F.col("idf").isNotNull(), F.col("term")))
    else:
        joined = terms.join(vocab, "term", "inner")
    if not small:
        # Joined by term: deal posts out again, so that a hot term's rows can be split.
        joined = by_post(joined, keys, parts)
    return (joined.groupBy(*keys, "term")
            .agg(F.count("term").alias("tf"), F.max("idf").alias("idf"),
                 F.max("has_text").alias("has_text")))


def term_weights(df: DataFrame, keys: list[str], text_col: str, vocabulary: DataFrame,
                 lexicon: DataFrame, exceptions: DataFrame, parts: int | None = None) -> DataFrame:
    """Long-form L2-normalised TF-IDF: keys, term, weight (> 0 only)."""
    counted = _counted_terms(df, keys, text_col, vocabulary, lexicon, exceptions, False, parts=parts)
    raw = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(raw * raw).over(Window.partitionBy(*keys)))
    return (counted.select(*keys, "term", (raw / norm).alias("weight"))
            .where(F.col("weight") > 0))


@dataclass(frozen=True)
class Stump:
    """One depth-1 tree: ``if_above`` when the term's weight exceeds the
    threshold, else ``if_not_above``. An absent term weighs 0."""
    term: str
    threshold: float
    if_not_above: float
    if_above: float


@dataclass(frozen=True)
class StumpEnsemble:
    """A boosted ensemble of stumps; class 1 when the summed margin is above 0."""
    stumps: tuple[Stump, ...]

    @property
    def terms(self) -> list[str]:
        return sorted({s.term for s in self.stumps})


# The fixed two-stump test ensemble: +0.9 when 'very' weighs over 0.05, else
# -0.4; -1.2 when 'not' weighs over 0.05, else +0.1.
FIXED_TEST_ENSEMBLE = StumpEnsemble((
    Stump("very", 0.05, -0.4, 0.9),
    Stump("not", 0.05, 0.1, -1.2),
))


def ensemble_scores(df: DataFrame, keys: list[str], text_col: str, vocabulary: DataFrame,
                    lexicon: DataFrame, exceptions: DataFrame,
                    ensemble: StumpEnsemble = FIXED_TEST_ENSEMBLE,
                    lemma_map: DataFrame | None = None, parts: int | None = None) -> DataFrame:
    """Margin and 0/1 sentiment per post: keys, has_text, margin, sentiment.

    Every post of ``df`` gets a row; one without a known term scores the sum of
    the stumps' below-threshold values. ``keys`` must identify a post.
    ``parts`` (see ``post_parts``) bounds what a task holds in memory.
    """
    counted = _counted_terms(df, keys, text_col, vocabulary, lexicon, exceptions, True,
                             lemma_map, parts)
    raw = F.col("tf") * F.col("idf")
    aggs = [F.max("has_text").alias("has_text"),
            F.sum(F.when(F.col("term").isNotNull(), raw * raw)).alias("_sumsq")]
    for i, term in enumerate(ensemble.terms):
        aggs.append(F.max(F.when(F.col("term") == F.lit(term), raw)).alias(f"_raw{i}"))
    per_post = counted.groupBy(*keys).agg(*aggs)
    norm = F.sqrt(F.col("_sumsq"))
    weight = {term: F.coalesce(F.col(f"_raw{i}") / norm, F.lit(0.0))
              for i, term in enumerate(ensemble.terms)}
    margin = F.lit(0.0)
    for s in ensemble.stumps:
        margin = margin + F.when(weight[s.term] > F.lit(s.threshold), F.lit(s.if_above)) \
                            .otherwise(F.lit(s.if_not_above))
    # Rounded so that sums such as -0.4 + 0.1 read as the decimal -0.3.
    margin = F.round(margin, 12)
    return per_post.select(
        *keys, "has_text", margin.alias("margin"),
        F.when(margin > 0, F.lit(1)).otherwise(F.lit(0)).alias("sentiment"))
