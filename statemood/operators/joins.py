"""Joins on keys that a large part of all rows may share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemood.config import new_run_dir

# A table of more keys (some 100 MB in memory) is joined by shuffle.
MAX_BROADCAST_KEYS = 1_000_000


def fresh_key(key: Column | str) -> Column:
    """A text key as a value of its own, for the smaller side of a join.

    Adaptive execution splits a hot key only if both sides were shuffled for the
    join itself. A side that was aggregated by the key would keep that layout
    and rule the split out; with a computed key it is shuffled once more.
    """
    return F.concat(key, F.lit(""))


def measured(df: DataFrame, label: str) -> tuple[DataFrame, bool]:
    """``df`` written to the shared folder once, and whether it, or any part of it, is small enough to broadcast."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    saved = df.sparkSession.read.schema(df.schema).parquet(path)
    return saved, saved.count() <= MAX_BROADCAST_KEYS


def lookup(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as the smaller side of a join: broadcast if it is small, else free to be shuffled anew."""
    saved, small = measured(df, label)
    return F.broadcast(saved) if small else saved
