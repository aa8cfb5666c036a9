"""Repeated passages: runs of words that an earlier document has too are removed.

Each text is cut into super-k-mers, runs of consecutive windows that share a
minimiser. A super-k-mer travels as one string to its minimiser's bucket, so
equal windows always meet there, and the bucket sorts its windows to find them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import pieces, utf8

WINDOW = 13
# Words in the sequences of which the least hash in a window is its minimiser.
MINIMISER = 3
# Text that a task cuts up before it sends strings off, packed by bucket.
SENT_BYTES = 8 << 20
BUCKETS_PER_PARTITION = 4
LAST_ID = (1 << 63) - 1

_PACK = pa.Codec("zstd", compression_level=1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def minimisers(words: list[bytes], size: int) -> np.ndarray:
    """The minimiser of the window that starts at each word, for full windows."""
    word = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    unit = min(MINIMISER, size)
    count = len(words) - unit + 1
    least = np.zeros(count, np.uint64)
    for k in range(unit):
        least = _mixed(least + word[k:k + count])
    span, wide = 1, size - unit + 1
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def merged(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join intervals of the same owner that touch or overlap; owners are whole numbers."""
    order = np.lexsort((start, owner))
    owner, start, end = owner[order], start[order], end[order]
    if not len(owner):
        return owner, start, end
    # Ends so far, with each owner's numbers lifted above those of the one before.
    rank = np.concatenate([[0], np.cumsum(np.diff(owner) != 0)]) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + rank)
    first = np.concatenate([[True], start[1:] + rank[1:] > reach[:-1]])
    at = np.flatnonzero(first)
    last = np.concatenate([at[1:], [len(owner)]]) - 1
    return owner[at], start[at], (reach - rank)[last]


def _packed(arrays: list[np.ndarray], text: bytes) -> bytes:
    """Whole numbers and text as one compressed string, the counts first."""
    body = b"".join([np.array([len(a) for a in arrays], "<i8").tobytes(),
                     *(a.astype("<i8").tobytes() for a in arrays), text])
    return np.array([len(body)], "<i8").tobytes() + _PACK.compress(body, asbytes=True)


def _unpacked(blob: bytes, count: int) -> tuple[list[np.ndarray], bytes]:
    body = _PACK.decompress(blob[8:], int(np.frombuffer(blob[:8], "<i8")[0]), asbytes=True)
    at, found = 8 * count, []
    for n in np.frombuffer(body[:at], "<i8").tolist():
        found.append(np.frombuffer(body, "<i8", n, at))
        at += 8 * n
    return found, body[at:]


def _cut(buckets: int, size: int) -> Callable:
    """Super-k-mers of the texts by bucket; copies within the piece are settled at once."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(pieces(batches, limit=SENT_BYTES)):
            texts = utf8(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            order = np.argsort(ids, kind="stable").tolist()
            words: list[bytes] = []
            counts = []
            for i in order:
                own = texts[i].split()
                words += own
                counts.append(len(own))
            if len(words) < size:
                continue
            # Rows are named by doc_id and a checksum, in case a doc_id repeats.
            names = np.array([zlib.crc32(texts[i]) for i in order], np.int64)
            doc = np.repeat(np.arange(len(order)), counts)
            first_word = np.concatenate([[0], np.cumsum(counts)])
            least = minimisers(words, size)
            inside = doc[:len(least)] == doc[size - 1:]
            changed = np.ones(len(least), bool)
            changed[1:] = (least[1:] != least[:-1]) | (doc[1:len(least)] != doc[:len(least) - 1])
            starts = np.flatnonzero(changed & inside)
            if not len(starts):
                continue
            # A run ends before the next change; windows across documents never begin one.
            edges = np.flatnonzero(changed | ~inside)
            after = np.searchsorted(edges, starts, side="right")
            ends = np.append(edges, len(least))[after] + size - 1
            at = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
            joined = b" ".join(words)
            del words
            strings = [joined[a:b] for a, b in zip(
                np.concatenate([[0], at])[starts].tolist(), (at[ends - 1] - 1).tolist())]
            owner = doc[starts]
            owner_id = ids[order][owner]
            # Documents come in ascending order, so the first to have a string is the least.
            seen: dict[bytes, int] = {}
            holder = np.fromiter(map(seen.setdefault, strings, owner_id.tolist()), np.int64,
                                 len(strings))
            place, length = starts - first_word[owner], ends - starts
            copies = holder != owner_id
            if copies.any():
                who, a, b = merged(owner[copies], place[copies], (place + length)[copies])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1 - (number + int(ids[0])) % buckets]),
                     pa.array([_packed([ids[order][who], names[who], a, b], b"")])],
                    ["bucket", "packed"])
            sent = np.flatnonzero(~copies)
            bucket = (least[starts[sent]] >> np.uint64(20)).astype(np.int64) % buckets
            by = np.argsort(bucket, kind="stable")
            sent, bucket = sent[by], bucket[by]
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(bucket)) + 1, [len(bucket)]]).tolist()
            rows = [sent[a:b] for a, b in zip(cuts, cuts[1:]) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket[cuts[:-1]] if len(bucket) else np.array([], np.int64)),
                 pa.array([_packed([owner_id[r], names[owner[r]], place[r], length[r]],
                                   b" ".join([strings[i] for i in r.tolist()])) for r in rows],
                          pa.binary())], ["bucket", "packed"])
    return run


def repeated_windows(words: list[bytes], starts: np.ndarray, ids: np.ndarray, size: int) -> np.ndarray:
    """Which windows' words also begin a window with a smaller id.

    ``starts`` are word positions, ``ids`` the documents they belong to. Windows
    are sorted by a hash of their words' numbers; equal hashes are compared word
    by word, and by the numbers themselves should two sequences ever share one.
    """
    number: dict[bytes, int] = {}
    word = np.fromiter(map(number.setdefault, words, range(len(words))), np.int64, len(words))
    rank, span = _mixed(word.astype(np.uint64) + np.uint64(1)), 1
    while span < size:
        step = min(span, size - span)
        rank = _mixed(_mixed(rank[:-step]) + rank[step:])
        span += step
    key = rank[starts]
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    group = np.cumsum(new) - 1
    heads = starts[order][new][group]
    several = np.flatnonzero(np.bincount(group)[group] > 1)
    own, head = starts[order][several], heads[several]
    if any((word[own + k] != word[head + k]).any() for k in range(size)):
        rows = np.stack([word[starts + k] for k in range(size)], axis=1)
        _, key = np.unique(rows, axis=0, return_inverse=True)
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[True], np.diff(key[order]) != 0])
        group = np.cumsum(new) - 1
    least = np.minimum.reduceat(ids[order], np.flatnonzero(new))
    again = np.empty(len(starts), bool)
    again[order] = ids[order] > least[group]
    return again


def _match(size: int) -> Callable:
    """Intervals of words that repeat an earlier document, from one bucket's strings."""
    def run(table: pa.Table) -> pa.Table:
        blobs = table.column("packed").to_pylist()
        parts = [_unpacked(b, 4) for b in blobs]
        ids, names, place, length = (np.concatenate([p[0][k] for p in parts]) for k in range(4))
        if table.column("bucket")[0].as_py() >= 0:
            words = [w for _, text in parts for w in text.split()]
            del parts, blobs
            windows = length - size + 1
            run_of = np.repeat(np.arange(len(ids)), windows)
            within = np.arange(len(run_of)) - np.repeat(np.cumsum(windows) - windows, windows)
            starts = (np.cumsum(length) - length)[run_of] + within
            hit = np.flatnonzero(repeated_windows(words, starts, ids[run_of], size))
            row, a = run_of[hit], (place[run_of] + within)[hit]
            # Number the rows so that intervals of one document merge.
            _, owner, back = np.unique(np.stack([ids[row], names[row]]), axis=1,
                                       return_index=True, return_inverse=True)
            who, place, end = merged(back.reshape(-1), a, a + size)
            ids, names = ids[row][owner][who], names[row][owner][who]
        else:
            end = length  # already intervals
        return pa.table({"doc_key": ids, "name": names, "start": place, "end": end})
    return run


def repeated_passages(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Word intervals [start, end) to remove: doc_key, name, start, end; they may overlap.

    ``doc_key`` is the doc_id, or the largest long for null, so that texts
    without a doc_id count as the last; ``name`` is the text's CRC-32.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"), "text")
    return (keyed.mapInArrow(_cut(buckets, size), "bucket long, packed binary")
            .groupBy("bucket").applyInArrow(
                _match(size), "doc_key long, name long, start long, end long"))


def _without(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        totals, removed, left = [], [], []
        for text, cuts in zip(utf8(batch.column("text")), batch.column("cuts").to_pylist()):
            words = text.split()
            if cuts:
                edge = np.zeros(len(words) + 1, np.int64)
                for cut in cuts:
                    edge[cut["start"]] += 1
                    edge[cut["end"]] -= 1
                stay = (np.cumsum(edge)[:-1] == 0).tolist()
                rest = [w for w, s in zip(words, stay) if s]
            else:
                rest = words
            totals.append(len(words))
            removed.append(len(words) - len(rest))
            left.append(b" ".join(rest))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
             pa.array([hashlib.sha256(t).hexdigest() for t in left]),
             pa.array(left, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every row without the words of windows that begin in a document with a smaller doc_id too.

    Returns doc_id, n_words, n_removed, kept_sha256 and kept (the words left,
    joined by single spaces). A null text has no words and texts shorter than a
    window stay whole. Rows with the same doc_id don't count as earlier than
    each other; a null doc_id counts as later than all others. Other columns
    are ignored.
    """
    cuts = (repeated_passages(docs, size).groupBy("doc_key", "name")
            .agg(F.collect_list(F.struct("start", "end")).alias("cuts")))
    rows = docs.select(F.col("doc_id").cast("long"), "text").withColumns(
        {"_key": F.coalesce("doc_id", F.lit(LAST_ID)), "_name": F.crc32(F.coalesce("text", F.lit("")))})
    return (rows.join(cuts, (F.col("_key") == F.col("doc_key")) & (F.col("_name") == F.col("name")), "left")
            .select("doc_id", "text", "cuts")
            .mapInArrow(_without, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256")
