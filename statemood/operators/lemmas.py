"""Noun lemmatisation as table work.

Every token is treated as a noun. Its candidates are the token itself, then
either its irregular forms from the exception table or, when it has none, one
application of each regular suffix rule. The shortest candidate present in the
lexicon wins (the earliest on a tie); with none, the token stays as it is.

Lemmas are computed once per *distinct* token, never per occurrence: the
candidate rows of the distinct tokens are semi-joined to the lexicon (a fixed
dimension table that Spark broadcasts under its size threshold) and reduced
with a partial ``min_by`` aggregate.

A token can only change if one of its candidates is a lexicon entry, so the
tokens that change are found from the lexicon alone, by running each suffix
rule backwards over the lexicon and adding the exception forms
(``lexicon_forms``). Their lemma table is bounded by the lexicon, not by the
posts, so posts are read once and probe it with a (broadcast) hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regular noun suffix rules (suffix -> replacement), in the order they are tried.
SUFFIX_RULES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)


def rule_candidates(token: Column) -> Column:
    """The forms produced by each suffix rule that fits ``token``, in rule order."""
    forms = [F.when(token.endswith(old),
                    F.concat(token.substr(F.lit(1), F.length(token) - F.lit(len(old))),
                             F.lit(new)))
             for old, new in SUFFIX_RULES]
    return F.filter(F.array(*forms), lambda c: c.isNotNull())


def lexicon_forms(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """Every token that some suffix rule or exception maps onto a lexicon entry.

    A rule (old -> new) turns token t into c = t[:-len(old)] + new, so t can
    reach entry c only when c ends with ``new`` and t = c[:-len(new)] + old.
    """
    lemma = F.col("lemma")
    forms = [F.when(lemma.endswith(new) & (F.length(lemma) >= len(new)),
                    F.concat(lemma.substr(F.lit(1), F.length(lemma) - F.lit(len(new))),
                             F.lit(old)))
             for old, new in SUFFIX_RULES]
    from_rules = lexicon.select(F.explode(F.array(*forms)).alias("token")).where(
        F.col("token").isNotNull())
    return from_rules.unionByName(exceptions.select(F.col("form").alias("token"))).distinct()


def lexicon_lemma_map(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for every token whose candidates reach the lexicon.

    Bounded by the lexicon (at most one row per entry and rule, plus the
    exception forms); any token not in it keeps itself as its lemma.
    """
    return lexicon_lemmas(lexicon_forms(lexicon, exceptions), lexicon, exceptions)


def lexicon_lemmas(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for the distinct tokens that have a candidate in the lexicon.

    ``tokens`` has a ``token`` column; tokens with no lexicon candidate are
    absent (their lemma is the token itself).
    """
    distinct = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    irregular = exceptions.groupBy("form").agg(
        F.array_sort(F.collect_set("lemma")).alias("irregular"))
    token = F.col("token")
    candidates = distinct.join(irregular, token == F.col("form"), "left").select(
        "token", F.concat(F.array(token),
                          F.coalesce(F.col("irregular"), rule_candidates(token))).alias("cands"))
    exploded = candidates.select("token", F.posexplode("cands").alias("idx", "cand"))
    found = exploded.join(lexicon.select(F.col("lemma").alias("cand")), "cand", "left_semi")
    return found.groupBy("token").agg(
        F.min_by("cand", F.struct(F.length("cand"), F.col("idx"))).alias("lemma"))


def lemma_table(tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(token, lemma) for every distinct token of ``tokens``."""
    distinct = tokens.select("token").where(F.col("token").isNotNull()).distinct()
    found = lexicon_lemma_map(lexicon, exceptions)
    return distinct.join(found, "token", "left").select(
        "token", F.coalesce("lemma", "token").alias("lemma"))
