"""SentencePiece ids of texts, found by longest matches that step back where pieces don't fit.

A byte-pair model merges the best-scored neighbours first. Two neighbouring
pieces can stand in such an encoding only if merging their joined text again
gives the same two; and a chain of pieces whose neighbours all fit is the
encoding. So the longest piece at each place is tried first, then shorter ones,
and a place from which nothing fits is never tried again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import Remembered, packed_ids, pieces

SPACE = "▁"  # how pieces write a space
GAP = "\0"  # stands between segments that are matched together
CACHE_BYTES = 64 << 20
MAX_PAIRS = 500_000


class PieceEncoder:
    """Ids of texts for one byte-pair model, equal to those of the sentencepiece library.

    Texts are cut where no piece can reach across: before a run of spaces, and
    around characters that no piece holds, which become byte pieces. Each
    different segment is encoded once while the cache has room.
    """

    def __init__(self, path: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = sp = SentencePieceProcessor(model_file=path)
        ids = range(sp.vocab_size())
        self.byte_ids = {int(sp.id_to_piece(i)[1:-1], 16): i for i in ids if sp.is_byte(i)}
        plain = {sp.id_to_piece(i): i for i in ids
                 if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))}
        if len(self.byte_ids) < 256 or any(len(p) > 1 and GAP in p for p in plain):
            raise ValueError(f"{path} is no byte-pair model with byte pieces")
        self.cost = {p: -sp.get_score(i) for p, i in plain.items()}
        # A piece that merging never reaches is in no encoding.
        self.ids = {p: i for p, i in plain.items() if self.merged(p) == [p]}
        self.names = {i: p for p, i in self.ids.items()}
        self.size = {i: len(p) for i, p in self.names.items()}
        self.shorter = {i: next((self.ids[p[:n]] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), None)
                        for i, p in self.names.items()}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        self.segments = self._borders()
        self.fitting: dict[int, bool] = {}
        self.remembered = Remembered(CACHE_BYTES)

    def _borders(self) -> re.Pattern:
        letters = "".join(re.escape(p) for p in self.ids if len(p) == 1 and p != SPACE)
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):  # pieces of several words
            return re.compile(f"[{SPACE}{letters}]+|.", re.S)
        return re.compile(f"{SPACE}*[{letters}]+|{SPACE}+|.", re.S)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text: its best-scored neighbours merge until none can, ties from the left."""
        parts = list(text)
        while len(parts) > 1:
            costs = [self.cost.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            best = min(costs)
            if best == np.inf:
                break
            at = costs.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, pair: int) -> bool:
        """Whether two pieces can be neighbours, the left one's id in the upper 32 bits."""
        known = self.fitting.get(pair)
        if known is None:
            if len(self.fitting) >= MAX_PAIRS:
                self.fitting.clear()
            both = [self.names[pair >> 32], self.names[pair & 0xFFFFFFFF]]
            known = self.fitting[pair] = self.merged("".join(both)) == both
        return known

    def search(self, text: str) -> list[int]:
        """Ids of one segment of known characters, by stepping back."""
        size, shorter, known, fits = self.size, self.shorter, self.fitting.get, self.fits
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, i in self.matcher.iter(text):  # longer pieces end later
            longest[end + 1 - size[i]] = i
        failed = bytearray(len(text) // 8 + 1)  # one bit a place
        path: list[int] = []
        at, piece = 0, longest[0]
        while at < len(text):
            left = path[-1] << 32 if path else None
            while piece is not None:
                end = at + size[piece]
                if not failed[end >> 3] >> (end & 7) & 1:
                    if left is None:
                        break
                    fit = known(left | piece)
                    if fit or fit is None and fits(left | piece):
                        break
                piece = shorter[piece]
            if piece is not None:
                path.append(piece)
                at, piece = end, longest[end]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = path.pop()
                at, piece = at - size[last], shorter[last]
        return path

    def encode_segments(self, segments: list[str]) -> dict[str, bytes]:
        """Ids of different segments, longest matches of all in one pass; most need no stepping back."""
        strange = {s: packed_ids([self.byte_ids[b] for b in s.encode()])
                   for s in segments if len(s) == 1 and s not in self.ids}
        segments = [s for s in segments if s not in strange]
        if not segments:
            return strange
        matches = chain.from_iterable(self.matcher.iter_long(GAP.join(segments)))
        found = np.fromiter(matches, np.int64).reshape(-1, 2)
        last = np.cumsum([len(s) + 1 for s in segments]) - 2  # where each segment's last character lies
        owner = np.searchsorted(last, found[:, 0])
        ids = found[:, 1]
        pairs, which = np.unique(ids[:-1] << 32 | ids[1:], return_inverse=True)
        same = owner[:-1] == owner[1:]
        needed = np.zeros(len(pairs), bool)
        needed[which[same]] = True
        good = np.array([not n or self.fits(p) for p, n in zip(pairs.tolist(), needed.tolist())], bool)
        bad = set(owner[:-1][same & ~good[which]].tolist()) if len(pairs) else set()
        borders = np.searchsorted(owner, np.arange(len(segments) + 1)).tolist()
        packed = ids.astype("<u4").tobytes()
        return strange | {
            s: packed_ids(self.search(s)) if n in bad else packed[4 * a:4 * b]
            for n, (s, a, b) in enumerate(zip(segments, borders, borders[1:]))}

    def encode_new(self, segments: list[str]) -> tuple[dict[str, bytes], dict[str, bytes]]:
        """Ids of segments, first without a final full stop or comma; it is put back where it fits as it is."""
        ends = {s: s[:-1] for s in segments if len(s) > 1 and s[-1] in ".," and s[-2].isalpha()}
        known = self.remembered.known
        found = self.encode_segments(list({
            *(s for s in segments if s not in ends), *(s for s in ends.values() if s not in known)}))
        whole = {}
        for segment, stem in ends.items():
            ids, end = found.get(stem) or known[stem], self.ids.get(segment[-1])
            if end is not None and self.fits(int.from_bytes(ids[-4:], "little") << 32 | end):
                whole[segment] = ids + packed_ids([end])
        return found, whole | self.encode_segments([s for s in ends if s not in whole])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, without begin and end, as little-endian 32-bit integers."""
        return self.remembered.join([self.segments.findall(t) for t in self.processor.normalize(texts)],
                                    self.encode_new)


_ENCODERS: dict[str, PieceEncoder] = {}


def _encoder(path: str) -> PieceEncoder:
    """The worker's encoder for this model, kept from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_pieces(docs: DataFrame, model: str, ends: bool = True) -> DataFrame:
    """doc_id and ids of each text, as the sentencepiece library gives them.

    The ids are packed as little-endian 32-bit integers. ``ends`` puts the begin
    and end ids around them. A null text is an empty one, an empty text has only
    those two, and texts of any length are encoded whole. Null and repeated
    doc_ids keep their rows; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        first, last = (packed_ids([i]) if ends else b""
                       for i in (encoder.processor.bos_id(), encoder.processor.eos_id()))
        for batch in pieces(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = pa.array([first + own + last for own in encoder.encode(texts)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the text that the ids stand for; null ids give an empty text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_file=model)
        for batch in pieces(batches, "ids"):
            ids = [np.frombuffer(own or b"", "<u4").tolist() for own in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("ids"), pa.array(processor.decode(ids), pa.string())],
                ["doc_id", "ids", "text"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")


def piece_model(name: str = "piece_bpe_32k.model") -> str:
    """A model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again: number and digest of its ids, digest of the decoded text."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    both = decode_pieces(encode_pieces(docs, piece_model()), piece_model())
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
