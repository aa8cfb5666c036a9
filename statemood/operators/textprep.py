"""Post text to tokens, lemmas, normalised text and model terms.

Cleaning and tokenising are per-row expressions. Lemmatising needs the
lexicon, so token occurrences are exploded with their position, joined to
the lemma map derived from the lexicon (bounded by the lexicon, so posts are
read once), and regrouped by post when a post-level result (normalised text,
term array) is needed. ``posexplode_outer`` keeps
posts without tokens, so every post yields a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemood.functions.text import tokenize
from statemood.operators.lemmas import lexicon_lemma_map

TOKEN_INDEX = "token_index"

# A task that regroups tokens by post holds some 10 kB a post in memory.
POSTS_PER_PART = 10_000


def post_parts(table: DataFrame) -> int:
    """How many parts to deal the posts of a stored ``table`` into before their texts become tokens.

    Adaptive execution sizes parts by the texts alone, which are far smaller
    than their tokens. With a number of parts that follows the number of posts
    a task's tokens fit in memory, however large the table is.
    """
    rows = table.count()
    cores = table.sparkSession.sparkContext.defaultParallelism
    return max(1, -(-rows // POSTS_PER_PART), min(cores, rows // 1000))


def by_post(df: DataFrame, keys: list[str], parts: int | None = None) -> DataFrame:
    """Posts dealt out by ``keys``, into ``parts`` parts if given."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


def token_positions(df: DataFrame, keys: list[str], text_col: str) -> DataFrame:
    """One row per token occurrence: keys, has_text, token_index, token.

    A post whose text is null or yields no token still gives one row, with a
    null token, so post-level results can be formed for it.
    """
    return df.select(
        *keys, F.col(text_col).isNotNull().alias("has_text"),
        F.posexplode_outer(tokenize(text_col)).alias(TOKEN_INDEX, "token"))


def lemma_positions(df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame,
                    exceptions: DataFrame, lemma_map: DataFrame | None = None) -> DataFrame:
    """Token occurrences with their lemma: keys, has_text, token_index, lemma.

    ``lemma_map`` is a saved ``lexicon_lemma_map``; without it the map is
    derived from ``lexicon`` and ``exceptions`` as part of the plan.
    """
    positions = token_positions(df, keys, text_col)
    lemmas = lemma_map if lemma_map is not None else lexicon_lemma_map(lexicon, exceptions)
    joined = positions.join(lemmas, "token", "left")
    return joined.select(*keys, "has_text", TOKEN_INDEX,
                         F.coalesce("lemma", "token").alias("lemma"))


def normalize_texts(df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame,
                    exceptions: DataFrame, out_col: str = "out") -> DataFrame:
    """Normalised text per post: lemmas joined by single spaces, in order.

    Null text gives null; text without words gives ''. ``keys`` must identify
    a post uniquely.
    """
    positions = lemma_positions(df, keys, text_col, lexicon, exceptions)
    lemma_entry = F.when(F.col("lemma").isNotNull(), F.struct(TOKEN_INDEX, "lemma"))
    grouped = positions.groupBy(*keys).agg(
        F.max("has_text").alias("has_text"),
        F.array_sort(F.collect_list(lemma_entry)).alias("entries"))
    text = F.array_join(F.transform("entries", lambda e: e["lemma"]), " ")
    return grouped.select(*keys, F.when(F.col("has_text"), text).alias(out_col))


def term_positions(df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame,
                   exceptions: DataFrame, lemma_map: DataFrame | None = None) -> DataFrame:
    """Model terms per occurrence: lower-cased lemmas (keys, has_text, token_index, term)."""
    positions = lemma_positions(df, keys, text_col, lexicon, exceptions, lemma_map)
    return positions.select(*keys, "has_text", TOKEN_INDEX, F.lower("lemma").alias("term"))


def term_arrays(df: DataFrame, keys: list[str], text_col: str, lexicon: DataFrame,
                exceptions: DataFrame, out_col: str = "terms",
                lemma_map: DataFrame | None = None) -> DataFrame:
    """Per post, the array of its model terms in order (empty when none)."""
    terms = term_positions(df, keys, text_col, lexicon, exceptions, lemma_map)
    entry = F.when(F.col("term").isNotNull(), F.struct(TOKEN_INDEX, "term"))
    grouped = terms.groupBy(*keys).agg(
        F.max("has_text").alias("has_text"),
        F.array_sort(F.collect_list(entry)).alias("entries"))
    return grouped.select(*keys, "has_text",
                          F.transform("entries", lambda e: e["term"]).alias(out_col))
