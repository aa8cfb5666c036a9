"""Documents drawn so that their words are distributed like those of a target text collection.

Every run of words is hashed to a bucket by its CRC-32. Buckets that are more
common in the target than in the documents gain, others lose, and a document's
weight is the sum over its runs. Gumbel noise on top of the weights makes the
highest scores a draw without replacement, in proportion to exp(weight).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import kept, pieces, utf8

BLOCK = 64  # bytes hashed at once; longer spans are folded block by block
SPAN_BYTES = 1 << 20  # bytes of spans looked up together, which bounds memory
ONES = 0xFFFFFFFF

# Bytes of words: ASCII letters and digits, and all parts of other characters.
_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _position_tables() -> tuple[np.ndarray, np.ndarray, list[list[int]]]:
    """What a byte adds to a CRC-32 by its distance from the end, what each length adds, and a block's shift."""
    ahead = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)

    def past_zero_byte(register: np.ndarray) -> np.ndarray:
        return register >> 8 ^ ahead[register & 255]

    by_distance = [ahead]
    for _ in range(BLOCK - 1):
        by_distance.append(past_zero_byte(by_distance[-1]))
    shift = np.arange(256, dtype=np.uint32)[None, :] << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(BLOCK):
        shift = past_zero_byte(shift)
    lengths = np.array([zlib.crc32(b"\0" * n) for n in range(BLOCK + 1)], np.uint32)
    return np.concatenate(by_distance), lengths, shift.tolist()


_BY_DISTANCE, _BY_LENGTH, _SHIFT = _position_tables()


def _block_sums(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """XOR of all bytes' contributions for each block of 1 to BLOCK bytes."""
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1])
    distance = np.repeat(ends, sizes) - place - 1
    byte = data[place + np.repeat(starts - ends + sizes, sizes)]
    return np.bitwise_xor.reduceat(_BY_DISTANCE[distance * 256 + byte], ends - sizes)


def span_crc32(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data`` (bytes); spans have one byte or more and may overlap."""
    count = -(-sizes // BLOCK)
    first = np.cumsum(count) - count  # each span's first block, the only short one
    head = sizes - (count - 1) * BLOCK
    nth = np.arange(count.sum()) - np.repeat(first, count)
    block_sizes = np.where(nth == 0, np.repeat(head, count), BLOCK)
    block_starts = np.repeat(starts + head, count) + (nth - 1) * BLOCK
    block_starts[first] = starts
    step = SPAN_BYTES // BLOCK
    sums = np.concatenate([np.zeros(0, np.uint32), *(
        _block_sums(data, block_starts[a:a + step], block_sizes[a:a + step])
        for a in range(0, len(block_starts), step))])
    out = sums[first] ^ _BY_LENGTH[head]
    for span in np.flatnonzero(count > 1).tolist():
        register = int(out[span]) ^ ONES
        for block in sums[first[span] + 1:first[span] + count[span]].tolist():
            register = (_SHIFT[0][register & 255] ^ _SHIFT[1][register >> 8 & 255]
                        ^ _SHIFT[2][register >> 16 & 255] ^ _SHIFT[3][register >> 24] ^ block)
        out[span] = register ^ ONES
    return out


def feature_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and for each run of 1 to ``longest`` words the text it is from and its bucket."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    word = _WORD[joined]
    border = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = border[::2], border[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(text_ends, starts, "right")
    n_words = np.bincount(owner, minlength=len(texts))
    # Words side by side with one space after each.
    word[ends] = True
    line = _LOWER[joined[word]]
    sizes = ends - starts
    begins = np.cumsum(sizes + 1) - sizes - 1
    line[begins + sizes] = 32
    owners, found = [], []
    for n in range(1, longest + 1):
        last = np.arange(n - 1, len(starts))
        last = last[owner[last] == owner[last - n + 1]]
        if len(last):
            a = begins[last - n + 1]
            found.append(span_crc32(line, a, begins[last] + sizes[last] - a) % buckets)
            owners.append(owner[last])
    none = np.zeros(0, np.int64)
    return n_words, np.concatenate([none, *owners]), np.concatenate([none, *found])


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts fall into each bucket; tasks count before anything is shuffled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in pieces(batches):
            total += np.bincount(feature_buckets(utf8(batch.column("text")), longest, buckets)[2],
                                 minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in sums.collect():  # one row a bucket at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's gain in thousandths: the log ratio of its shares in target and documents, one added to each count."""
    n, all_own, all_target = len(own), int(own.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_own + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def _weigh(gains: np.ndarray, longest: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = batch.num_rows
            n_words, owner, bucket = feature_buckets(utf8(batch.column("text")), longest, len(gains))
            # Sums stay far below 2^53, so doubles hold them exactly.
            weight = np.bincount(owner, gains[bucket], rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words.astype(np.int64)),
                 pa.array(np.bincount(owner, minlength=rows).astype(np.int64)), pa.array(weight)],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def gumbel_noise(seed: int, doc_id: str = "doc_id") -> Column:
    """Noise in thousandths that depends on nothing but the seed and the id; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 2,
             buckets: int = 10_000, min_words: int = 20) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    Of the documents with ``min_words`` words or more, the ``percent`` with the
    highest scores are drawn; rank numbers them from 1 and is null for all
    others. Ties go to the smaller doc_id (null first). Null and empty texts
    have no words and weight 0; rows with the same doc_id are drawn one by
    one; a word of any length counts; other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets))
    # Written before it is put in order, as finding the ranges would read all texts once more.
    weighed = kept(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _weigh(gains, longest), "doc_id long, n_words long, n_features long, weight long"), "weighed")
    order = [F.col("fit").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first(), F.col("weight")]
    scored = weighed.withColumns({"score": F.col("weight") + gumbel_noise(seed), "fit": F.col("n_words") >= min_words})
    # Parts are ranges of the order, so a rank is a place in its part after all earlier parts.
    ranked = kept(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "resampled")
    sizes = ranked.groupBy("part").agg(F.count_if("fit").alias("fit_rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("fit_rows").over(earlier), F.lit(0)).alias("before"))
    drawn = ranked.agg(F.count_if("fit")).first()[0] * percent // 100
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return (ranked.join(F.broadcast(starts), "part")  # one row a part
            .withColumn("rank", rank)
            .select("doc_id", "n_words", "n_features", "weight", "score",
                    F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank")).alias("rank")))


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like the benchmark's."""
    docs, target = (spark.read.parquet(table_path(folder, t)) for t in ("documents", "benchmark"))
    return resample(docs, target, percent=10, seed=2024, longest=1).select(
        "doc_id", "n_features", "weight", "score", "rank")
