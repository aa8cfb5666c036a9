"""Token ids of texts in ORC files: run-length encoded integers, row indexes, Bloom filters."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.config import new_run_dir
from statemood.llm.texts import Remembered, packed_ids, pieces, utf8

END_ID = 2
CACHE_BYTES = 192 << 20
WRITTEN = "doc_id long, n_tokens long, ids array<int>"

# How byte-level vocabularies write bytes: visible ones as the Latin-1 character,
# the others as characters from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LEVEL = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _VISIBLE)}
_LATIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class WordEncoder:
    """Ids of whole texts, encoded once for each frequent word.

    For tokenizers that never merge across white space and drop it, and that
    lower-case their input, the ids of a text are those of its words in order.
    Words of small Latin letters pass normalisation and splitting unchanged, so
    they go straight to the tokenizer's model if a trial shows the same ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = Remembered(CACHE_BYTES)
        trial = ["the", "straße", "qu", "élève", "wxyzzy", "niño", "x", "überübung"]
        self.direct = [e.ids for e in self.tokenizer.encode_batch(trial, add_special_tokens=False)] == [
            *self._by_model([w.encode() for w in trial])]

    def _by_model(self, words: list[bytes]) -> Iterator[list[int]]:
        """Ids of words that need no normalisation."""
        spelled = b"\n".join(words).decode("latin-1").translate(_BYTE_LEVEL).split(chr(_BYTE_LEVEL[10]))
        for word in spelled:
            yield [t.id for t in self.tokenizer.model.tokenize(word)]

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each word."""
        plain, other = [], []
        for word in words:
            (plain if self.direct and _LATIN_WORD.fullmatch(word.decode()) else other).append(word)
        found = dict(zip(plain, map(packed_ids, self._by_model(plain)))) if plain else {}
        rest = self.tokenizer.encode_batch([w.decode() for w in other], add_special_tokens=False)
        return found | {w: packed_ids(e.ids) for w, e in zip(other, rest)}

    def encode_new(self, words: list[bytes]) -> tuple[dict[bytes, bytes], dict[bytes, bytes]]:
        """Ids of words; one that ends in a letter and a full stop or comma is put together."""
        ends = {w: w[-1:] for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        known = self.remembered.known
        parts = {w for w in words if w not in ends} | {
            p for w, end in ends.items() for p in (w[:-1], end) if p not in known}
        found = self.encode_words(list(parts))

        def ids(part: bytes) -> bytes:
            return found[part] if part in found else known[part]

        return found, {w: ids(w[:-1]) + ids(end) for w, end in ends.items()}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        # A special token's name counts only as it is spelled.
        return self.remembered.join([(t if b"<|" in t else t.lower()).split() for t in texts], self.encode_new)


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    """The worker's encoder for this file, kept from task to task."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def _encode_rows(path: str, end_id: int) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in pieces(batches):
            ids = [own + end for own in encoder.encode(utf8(batch.column("text")))]
            counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts),
                 pa.ListArray.from_arrays(offsets, values)],
                ["doc_id", "n_tokens", "ids"])
    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                      stripe_bytes: int = 64 << 20) -> None:
    """Write the ids of every text to ORC files below ``path``, ascending by doc_id.

    File part-N holds smaller doc_ids than part-N+1, each file is sorted, and
    ``end_id`` closes each document. ORC packs the integers by run length and
    keeps minima and maxima for each stripe and each 10,000 rows, so readers
    split files by stripe and skip what a doc_id filter rules out; Bloom
    filters on doc_id settle single documents. A null text is an empty one, a
    null doc_id comes first, rows with the same doc_id are all written, and
    other columns are ignored.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text")
    (slim.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
         .mapInArrow(_encode_rows(tokenizer, end_id), WRITTEN)
         .write.option("compression", "zstd")
         .option("orc.stripe.size", stripe_bytes)
         .option("orc.row.index.stride", 10_000)
         .option("orc.bloom.filter.columns", "doc_id")
         .orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, n_tokens and ids of each document written below ``path``."""
    return spark.read.schema(WRITTEN).orc(path)


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        ends = ids.offsets.to_numpy().tolist()
        values = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
        sums = [zlib.crc32(values[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(np.diff(ends).astype(np.int64)),
             pa.array(sums, pa.int64())], ["doc_id", "part", "n_tokens", "ids_crc32"])


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """Where each document's ids lie in the whole sequence, read from the files.

    Columns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (CRC-32 of its ids as little-endian 32-bit integers). Starts
    add the totals of earlier files to the sums within a file, so no task
    orders more than one file. An empty folder of files gives no rows.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    rows = (read_token_files(spark, path).select("doc_id", "ids", part.alias("part"))
            .mapInArrow(_checksums, "doc_id long, part int, n_tokens long, ids_crc32 long"))
    sizes = (read_token_files(spark, path).select("n_tokens", part.alias("part"))
             .groupBy("part").agg(F.sum("n_tokens").alias("total")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    within = (Window.partitionBy("part").orderBy("doc_id", "n_tokens", "ids_crc32")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.coalesce(F.sum("n_tokens").over(within), F.lit(0))
    return (rows.join(starts, "part")
            .select("doc_id", (F.col("base") + before).alias("start"), "n_tokens", "ids_crc32"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' ids to new files in the shared folder; their spans, from the files."""
    path = new_run_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_file())
    return token_spans(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, and each document's place in them."""
    return encode_documents(spark, spark.read.parquet(table_path(folder, "documents")))
