"""Shared handling of texts inside Arrow tasks, and of tables kept between steps."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.config import new_run_dir

# A word is a run of characters other than ASCII white space. bytes.split()
# splits UTF-8 text by exactly the same rule.
WORD = r"[^\x20\x09-\x0D]+"

# Text handled at once by a task: word lists take about ten times its size.
PIECE_BYTES = 1 << 20


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        filled = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null is the empty text."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def shielded(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but the ``used`` columns renamed, and the columns as they were.

    Whatever else a table holds then can't clash with names that an operator adds.
    """
    names = [c if c in used else f"own_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(n).alias(c) for n, c in zip(names, docs.columns)]


def kept(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from a table that outlives any executor instead of
    repeating the work above it. The folder is new for each call and stays
    until the user of the result no longer needs it.
    """
    spark: SparkSession = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed_ids(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Remembered:
    """Ids of words or other parts of texts, kept for later texts while they fit in ``room`` bytes."""

    # A key, its ids and their place in the table, besides their own bytes.
    ENTRY_BYTES = 250

    def __init__(self, room: int):
        self.room = room
        self.known: dict = {}

    def join(self, texts: list[list], encode: Callable[[list], tuple[dict, dict]]) -> list[bytes]:
        """The ids of each text's parts, joined.

        ``encode`` gives the ids of new parts: those to keep, and those that are
        quickly put together again and so only serve these texts.
        """
        known = self.known
        lasting, passing = encode([p for p in set().union(*texts) if p not in known])
        known |= lasting
        known |= passing
        out = [b"".join(map(known.__getitem__, own)) for own in texts]
        for part in passing:
            del known[part]
        for part, ids in lasting.items():
            if self.room > 0:
                self.room -= self.ENTRY_BYTES + len(part) + len(ids)
            else:
                del known[part]
        return out


class Scratch:
    """A table that each step of a job writes anew, in a shared folder of its own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_dir(spark, label)
        self.written = 0

    def _remove(self, path: str) -> None:
        target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df``, which may read the last version, and remove that version afterwards."""
        path = f"{self.folder}/{self.written}"
        df.write.option("compression", "zstd").parquet(path)
        if self.written:
            self._remove(f"{self.folder}/{self.written - 1}")
        self.written += 1
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        """Remove the folder when nothing reads the table any more."""
        self._remove(self.folder)
