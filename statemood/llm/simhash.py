"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from statemood.catalog import table_path
from statemood.llm.components import components
from statemood.llm.texts import kept, pieces, shielded, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Members of a bucket that one comparison holds; larger buckets are cut into
# parts of this size, and every two parts meet in a comparison of their own.
PART = 2048


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's word shingles; 0 without words.

    A bit is set if more than half of the shingles' XXH64 hashes set it. A-Z
    count as lower case, a shorter text is one shingle, and repeats count.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= size:
        return xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-size]]).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(size: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = np.array([fingerprint(t, size) for t in utf8(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fp"])
    return run


class BitPlanes:
    """Fingerprints stored by bit: plane k holds bit k of 64 fingerprints a word.

    ``near(d, same)`` finds every i whose fingerprint differs from that of i+d
    in at most ``radius`` bits. It adds the planes' differences of 64 rows at
    once into carry-save counters. These start so that they overflow just past
    the radius, and words whose rows have all overflowed are dropped.
    """

    def __init__(self, values: np.ndarray, radius: int):
        self.size, words = len(values), -(-len(values) // 64)
        bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        # One more word than rows need, for reads past the end.
        planes = np.zeros((64, (words + 1) * 8), np.uint8)
        packed = np.packbits(bits.T, axis=1, bitorder="little")
        planes[:, :packed.shape[1]] = packed
        self.planes = planes.view("<u8")
        self.counter_bits = max(1, int(radius).bit_length())
        self.start = (1 << self.counter_bits) - 1 - radius

    def near(self, distance: int, same: np.ndarray) -> np.ndarray:
        """``same[i]``: whether rows i and i+distance are to be compared."""
        mask = np.zeros(self.planes.shape[1] * 8, np.uint8)
        packed = np.packbits(same, bitorder="little")
        mask[:len(packed)] = packed
        alive = mask.view("<u8")
        at = np.flatnonzero(alive)
        alive = alive[at]
        full = np.uint64(0xFFFFFFFFFFFFFFFF)
        counters = [np.full(len(at), full if self.start >> b & 1 else 0, np.uint64)
                    for b in range(self.counter_bits)]
        skip, shift = divmod(distance, 64)
        last = self.planes.shape[1] - 1
        for first in range(0, 64, 8):
            if not len(at):
                break
            own = self.planes[first:first + 8]
            other = own[:, np.minimum(at + skip, last)] >> np.uint64(shift)
            if shift:
                other |= own[:, np.minimum(at + skip + 1, last)] << np.uint64(64 - shift)
            for carry in own[:, at] ^ other:
                for b, counter in enumerate(counters):
                    counters[b], carry = counter ^ carry, counter & carry
                alive = alive & ~carry
            left = alive != 0
            if not left.all():
                at, alive = at[left], alive[left]
                counters = [c[left] for c in counters]
        rows, bits = np.nonzero(np.unpackbits(alive.view(np.uint8).reshape(-1, 8), axis=1,
                                              bitorder="little"))
        return at[rows] * 64 + bits


def bucket_links(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all near fingerprints of each bucket; equal buckets are adjacent rows.

    Each row is linked to one other of its connected group at most, so a bucket
    gives fewer links than rows however many pairs are near.
    """
    planes, root = BitPlanes(values, radius), np.arange(len(values))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    distance = 1
    while (same := buckets[distance:] == buckets[:-distance]).any():
        near = planes.near(distance, same)
        new = root[near] != root[near + distance]
        for i in near[new].tolist():
            a, b = top(i), top(i + distance)
            root[max(a, b)] = min(a, b)
        while (up := root[root] != root).any():
            root[up] = root[root[up]]
        distance += 1
    linked = np.flatnonzero(root != np.arange(len(values)))
    return values[linked], values[root[linked]]


def _links(radius: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_b, rest_v = np.array([], np.int64), np.array([], np.int64)
        for batch in _with_end(batches):
            if batch is None:
                cut = len(rest_b)
            else:
                rest_b = np.concatenate([rest_b, batch.column("bucket").to_numpy()])
                rest_v = np.concatenate([rest_v, batch.column("fp").to_numpy()])
                # The last bucket may go on in the next batch.
                cut = int(np.searchsorted(rest_b, rest_b[-1]))
            if cut:
                a, b = bucket_links(rest_b[:cut], rest_v[:cut].view(np.uint64), radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])
                rest_b, rest_v = rest_b[cut:], rest_v[cut:]
    return run


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None


def block_keys(fp: Column, radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    The 64 bits are cut into radius + 2 blocks; at least two blocks escape
    every difference, so each pair of blocks makes a key.
    """
    n = radius + 2
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [F.shiftrightunsigned(fp, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
              for a, b in zip(edges, edges[1:])]
    return F.array(*[F.xxhash64(F.lit(i), blocks[a], blocks[b])
                     for i, (a, b) in enumerate(combinations(range(n), 2))])


def near_links(values: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fp`` within ``radius`` bits of each other."""
    keys = values.select("fp", F.explode(block_keys(F.col("fp"), radius)).alias("key"))
    shared = (keys.groupBy("key").count().where("count > 1")
              .select("key", F.ceil(F.col("count") / PART).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fp", F.lit("part")), F.col("parts")).cast("int")
    members = (keys.join(shared, "key").withColumn("part", part)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("fp", F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
                       .alias("bucket")))
    return (members.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(_links(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row: doc_id, text_hash, fp, component_id, first_hash.

    Rows belong together if a chain of fingerprints links them, each at most
    ``max_bits`` from the next. ``component_id`` is the group's smallest doc_id
    (null if it has none), ``first_hash`` the text_hash of that row. Null and
    empty texts have fingerprint 0 and are linked like any other. Repeated rows
    give repeated results; other columns are ignored.
    """
    prints = kept(docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
                  .mapInArrow(_fingerprints(shingle_words), "doc_id long, text_hash long, fp long"),
                  "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    values = kept(prints.groupBy("fp").agg(first), "distinct-fingerprints")
    roots = (values.join(components(near_links(values, max_bits)), F.col("fp") == F.col("node"), "left")
             .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    groups = roots.groupBy("root").agg(F.min("first").alias("first"))
    named = roots.select("fp", "root").join(groups, "root").select(
        "fp", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("first_hash"))
    return prints.join(named, "fp").select("doc_id", "text_hash", "fp", "component_id", "first_hash")


def first_of_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates of a document with a smaller doc_id."""
    firsts = (near_duplicates(docs)
              .where("doc_id <=> component_id and text_hash = first_hash").distinct()
              .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_first")))
    rows, columns = shielded(docs, "doc_id", "text")
    return (rows.withColumn("_hash", F.xxhash64("text"))
            .join(firsts, F.expr("cast(doc_id as long) <=> _id and _hash = _first"))
            .dropDuplicates(["doc_id", "_hash"]).select(*columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
