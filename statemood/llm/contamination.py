"""Benchmark items inside training texts, found with a suffix automaton of the items."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statemood.catalog import table_path
from statemood.llm.texts import pieces, shielded, utf8

WINDOW = 10
# A document with a larger share of its words inside items is dropped whole.
MAX_COVERAGE = 0.5
# Item text in one automaton, about 100 times as large in memory. More items
# make more automata, each a pass over the documents within the same tasks.
AUTOMATON_BYTES = 1 << 20
FOUND = "spans array<int>, items array<string>"

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
# A-Z count as a-z; each other byte becomes a space, so places stay the same.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
               for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORDS).split()


class SuffixAutomaton:
    """Every run of words of every item, as the smallest automaton that reads them.

    ``scan`` follows a text word by word with the longest run that ends there
    and also lies in an item, and reports each window that occurs: ``size``
    consecutive words of an item, or a shorter item's whole words.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], size: int):
        self.size = size
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.number: dict[bytes, int] = {}
        # Items of which a run ends in a state; whole short items by state.
        held: dict[int, set[str]] = {}
        self.whole: dict[int, set[str]] = {}
        self.shortest = size
        for name, words in items:
            last = 0
            for word in words:
                last = self._extend(last, self.number.setdefault(word, len(self.number)))
                held.setdefault(last, set()).add(name)
            if 0 < len(words) < size:
                self.shortest = min(self.shortest, len(words))
        for name, words in items:
            if 0 < len(words) < size:
                state = 0
                for word in words:
                    state = self.moves[state][self.number[word]]
                self.whole.setdefault(state, set()).add(name)
        # What ends in a state also ends in the state of its shorter suffixes.
        self.held: dict[int, frozenset[str]] = {}
        for state in sorted(range(len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.length[state] < size:
                break
            names = held.pop(state, set())
            if self.length[self.link[state]] >= size:
                held.setdefault(self.link[state], set()).update(names)
            else:
                self.held[state] = frozenset(names)
        # The nearest shorter suffix, or the state itself, that is a whole short item.
        self.ending = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.ending[state] = state if state in self.whole else self.ending[self.link[state]]

    def _extend(self, last: int, word: int) -> int:
        """The state of the item's words so far with ``word`` added."""
        if word in self.moves[last]:
            there = self.moves[last][word]
            return there if self.length[there] == self.length[last] + 1 else self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last >= 0:
            there = self.moves[last][word]
            self.link[new] = there if self.length[there] == self.length[last] + 1 else \
                self._split(last, word)
        return new

    def _split(self, last: int, word: int) -> int:
        """Give the shorter runs of a state, those through ``last``, a state of their own."""
        there = self.moves[last][word]
        copy = self._state(self.length[last] + 1, dict(self.moves[there]), self.link[there])
        self.link[there] = copy
        while last >= 0 and self.moves[last].get(word) == there:
            self.moves[last][word] = copy
            last = self.link[last]
        return copy

    def _state(self, length: int, moves: dict[int, int], link: int) -> int:
        self.moves.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def scan(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Starts and ends, in turn, of the words inside windows, and the items they belong to."""
        spans: list[int] = []
        names: set[str] = set()
        ids = np.fromiter((self.number.get(w, -1) for w in words), np.int64, len(words))
        # Only runs of words that items use can hold a window.
        gaps = np.concatenate([[-1], np.flatnonzero(ids < 0), [len(ids)]])
        long = np.flatnonzero(np.diff(gaps) > self.shortest)
        for a, b in zip((gaps[long] + 1).tolist(), gaps[long + 1].tolist()):
            self._scan_run(ids[a:b].tolist(), a, spans, names)
        return spans, names

    def _scan_run(self, ids: list[int], at: int, spans: list[int], names: set[str]) -> None:
        moves, link, length, size = self.moves, self.link, self.length, self.size
        state = matched = 0
        for end, word in enumerate(ids, at + 1):
            while word not in moves[state]:
                state = link[state]
                matched = length[state]
            state = moves[state][word]
            matched += 1
            found = 0
            if matched >= size:
                window = state
                while length[link[window]] >= size:
                    window = link[window]
                names |= self.held[window]
                found = size
            short = self.ending[state]
            if short == state and matched < length[state]:
                short = self.ending[link[state]]
            while short:
                names |= self.whole[short]
                found = max(found, length[short])
                short = self.ending[link[short]]
            if found:
                start = end - found
                while spans and spans[-1] >= start:
                    start = min(start, spans[-2])
                    del spans[-2:]
                spans += [start, end]


def _search(automaton) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan = automaton.value.scan
        for batch in pieces(batches):
            spans = batch.column("spans").to_pylist()
            items = batch.column("items").to_pylist()
            for i, text in enumerate(utf8(batch.column("text"))):
                found, names = scan(words_of(text))
                if found:
                    spans[i] = spans[i] + found
                    items[i] = items[i] + sorted(n for n in names if n is not None)
            at = batch.schema.get_field_index("spans")
            yield (batch.set_column(at, "spans", pa.array(spans, pa.list_(pa.int32())))
                   .set_column(at + 1, "items", pa.array(items, pa.list_(pa.string()))))
    return run


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW,
               then: Callable | None = None, schema: str | StructType | None = None) -> DataFrame:
    """Add ``spans`` and ``items``: where benchmark items occur in each text, and which.

    A window is ``size`` consecutive words of an item, or a shorter item as a
    whole. ``spans`` holds the starts and ends of the words inside occurring
    windows, in turn (they may overlap), ``items`` the item_ids as text. Items
    without words never occur; those without an item_id give spans only. Null texts have no words. Columns of docs named
    spans or items are replaced; repeated rows stay. ``then`` may turn the
    found batches into others, of ``schema`` if it differs, in the same workers.
    """
    sc = docs.sparkSession.sparkContext
    items = items.select(F.col("item_id").cast("string"), "text").where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // AUTOMATON_BYTES
    found = docs.drop("spans", "items").withColumns(
        {"spans": F.array().cast("array<int>"), "items": F.array().cast("array<string>")})
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        automaton = sc.broadcast(SuffixAutomaton([(r.item_id, words_of(r.text.encode())) for r in rows], size))
        search, last = _search(automaton), part == parts - 1
        if last and then:
            return found.mapInArrow(lambda batches: then(search(batches)), schema or found.schema)
        found = found.mapInArrow(search, found.schema)
    return found


def hit_words(spans: list[int], count: int) -> np.ndarray:
    """Whether each of ``count`` words lies inside a span."""
    edge = np.zeros(count + 1, np.int64)
    np.add.at(edge, spans[::2], 1)
    np.add.at(edge, spans[1::2], -1)
    return np.cumsum(edge)[:-1] > 0


def _summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        rows = []
        for text, spans, items in zip(utf8(batch.column("text")), batch.column("spans").to_pylist(),
                                      batch.column("items").to_pylist()):
            count = len(words_of(text))
            names = sorted(set(items))
            hit = int(hit_words(spans, count).sum()) if spans else 0
            rows.append((count, hit, len(names),
                         hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0))
        columns = list(zip(*rows))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, columns, types)],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def without_spans(text: bytes, spans: list[int], max_coverage: float) -> bytes | None:
    """The text without its hit words and what lies between them; None above the coverage."""
    line = text.translate(_WORDS)
    words = line.split()
    hit = hit_words(spans, len(words))
    if hit.sum() > max_coverage * len(words):
        return None
    left, at, place = [], 0, 0
    for i, word in enumerate(words):
        place = line.index(word, place)
        if hit[i] and not (i and hit[i - 1]):
            left.append(text[at:place])
        place += len(word)
        if hit[i]:
            at = place
    return b"".join([*left, text[at:]])


def _cleaned(max_coverage: float) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            texts = batch.column("text").to_pylist()
            stay = []
            for i, spans in enumerate(batch.column("spans").to_pylist()):
                if spans:
                    left = without_spans(texts[i].encode(), spans, max_coverage)
                    texts[i] = left if left is None else left.decode()
                    if left is None:
                        continue
                stay.append(i)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).take(pa.array(stay, pa.int64()))
    return run


def clean_documents(docs: DataFrame, items: DataFrame, size: int = WINDOW,
                    max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents without benchmark passages; those with too much of them are dropped."""
    rows, columns = shielded(docs, "text")
    return find_items(rows, items, size, _cleaned(max_coverage)).select(*columns)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark items, and the items found."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    items = spark.read.parquet(table_path(folder, "benchmark"))
    return find_items(docs, items, then=_summed, schema=(
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"))
