"""Jobs that show each text-cleaning step on the raw posts' text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemood.catalog import Tables
from statemood.functions import text as tx
from statemood.operators.lemmas import lemma_table
from statemood.operators.posts import distinct_items
from statemood.operators.textprep import normalize_texts, post_parts, token_positions
from statemood.plans import sql_fragments as sq


def _per_item(spark: SparkSession, folder: str, fn) -> DataFrame:
    items = distinct_items(Tables(spark, folder).tweet_items, ["text"])
    return items.select("dataset_id", "pos", fn("text").alias("out"))


def lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text, Unicode lower-cased."""
    return _per_item(spark, folder, tx.lowercase)


def mask_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with links replaced by URL."""
    return _per_item(spark, folder, tx.mask_urls)


def replace_emoticons(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with emoticons replaced by EMOJI words."""
    return _per_item(spark, folder, tx.replace_emoticons)


def mask_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with mentions and e-mail domains replaced by USER."""
    return _per_item(spark, folder, tx.mask_mentions)


def strip_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with every non-alphanumeric code point turned into a space."""
    return _per_item(spark, folder, tx.strip_symbols)


def squeeze_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Raw post text with runs of 3+ equal characters shortened to 2."""
    return _per_item(spark, folder, tx.squeeze_repeats)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each raw post after all cleaning steps."""
    items = distinct_items(Tables(spark, folder).tweet_items, ["text"])
    return items.select("dataset_id", "pos", tx.tokenize("text").alias("tokens"))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    """The words of each raw post that are not stop words."""
    items = distinct_items(Tables(spark, folder).tweet_items, ["text"])
    return items.select("dataset_id", "pos", tx.remove_stopwords(tx.tokenize("text")).alias("tokens"))


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    """The noun lemma of every distinct token of the raw posts."""
    t = Tables(spark, folder)
    tokens = token_positions(t.tweet_items, ["dataset_id", "pos"], "text")
    return lemma_table(tokens, t.noun_lexicon, t.noun_exceptions)


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw post's text cleaned, tokenised, lemmatised and rejoined."""
    t = Tables(spark, folder)
    items = distinct_items(t.tweet_items, ["text"], post_parts(t.tweet_items))
    return normalize_texts(items, ["dataset_id", "pos"], "text",
                           t.noun_lexicon, t.noun_exceptions)


# Reference SQL (DuckDB, tables registered as views) restating the jobs above.
_ITEMS = "(SELECT DISTINCT ON (dataset_id, pos) dataset_id, pos, text FROM tweet_items)"

LOWERCASE_SQL = f"SELECT dataset_id, pos, {sq.lower('text')} AS out FROM {_ITEMS}"
MASK_URLS_SQL = f"SELECT dataset_id, pos, {sq.mask_urls('text')} AS out FROM {_ITEMS}"
REPLACE_EMOTICONS_SQL = (f"SELECT dataset_id, pos, {sq.replace_emoticons('text')} AS out "
                         f"FROM {_ITEMS}")
MASK_MENTIONS_SQL = f"SELECT dataset_id, pos, {sq.mask_mentions('text')} AS out FROM {_ITEMS}"
STRIP_SYMBOLS_SQL = f"SELECT dataset_id, pos, {sq.strip_symbols('text')} AS out FROM {_ITEMS}"
WORDS_SQL = f"SELECT dataset_id, pos, {sq.tokens('text')} AS tokens FROM {_ITEMS}"
KEPT_WORDS_SQL = f"""
SELECT dataset_id, pos,
       list_filter(tokens, lambda w: w NOT IN ({', '.join(sq.q(w) for w in tx.STOP_WORDS)})) AS tokens
FROM ({WORDS_SQL})"""

_ITEM_DOCS = ("docs AS (SELECT DISTINCT ON (dataset_id, pos) {'d': dataset_id, 'p': pos} AS k, "
              "text AS txt FROM tweet_items)")

TOKEN_LEMMAS_SQL = f"""
WITH {_ITEM_DOCS}, {sq.token_rows('docs', 'toks')}, {sq.lemma_ctes('toks')}
SELECT t.token, coalesce(l.lemma, t.token) AS lemma
FROM lx_tokens t LEFT JOIN lemmas l USING (token)"""

NORMALIZED_TEXT_SQL = f"""
WITH {_ITEM_DOCS}, {sq.token_rows('docs', 'toks')}, {sq.lemma_ctes('toks')},
joined AS (SELECT k, string_agg(coalesce(l.lemma, t.token), ' ' ORDER BY i) AS out
           FROM toks t LEFT JOIN lemmas l USING (token) GROUP BY k)
SELECT d.k.d AS dataset_id, d.k.p AS pos,
       CASE WHEN d.txt IS NOT NULL THEN coalesce(j.out, '') END AS out
FROM docs d LEFT JOIN joined j USING (k)"""
