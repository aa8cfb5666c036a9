"""Quality rules: repetition within a document, and lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from statemood.catalog import table_path
from statemood.llm.simhash import fingerprint, near_duplicates
from statemood.llm.texts import kept, pieces, shielded, utf8
from statemood.operators.joins import lookup

MIN_WORDS = 20
MAX_REPEATED_SHARE = 0.30
REPEAT_WINDOW = 8
# A line that more different documents of one host hold is boilerplate.
MAX_LINE_DOCUMENTS = 20
# A document with a smaller share of its words left is rejected.
MIN_LEFT_SHARE = 0.20
# Lines whose fingerprints differ in more bits have less than about half of their words in common.
MAX_EDITED_BITS = 20

_SPACES = b" \t\n\x0b\x0c\r"
_NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789",
                          b"abcdefghijklmnopqrstuvwxyz000000000")
MEASURED = ("doc_id long, text_hash long, host string, n_words long, word_chars long, "
            "n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines array<long>, line_words array<int>, line_prints array<long>")
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes], size: int = REPEAT_WINDOW) -> int:
    """Words inside windows of ``size`` words that occur twice or more in the list."""
    if len(words) <= size:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(w, len(number)) for w in words], np.int64)
    if len(number) == len(words):
        return 0
    # Rank pairs of ranks: after each step equal ranks mean equal runs of words.
    rank, span = ids, 1
    while span < size:
        step = min(span, size - span)
        pairs = rank[:-step] * (len(words) + 1) + rank[step:]
        _, rank = np.unique(pairs, return_inverse=True)
        span += step
    again = np.bincount(rank)[rank] > 1
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + size, -1)
    return int((np.cumsum(edge) > 0).sum())


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def measure(text: bytes) -> tuple:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; hash, words and fingerprint of each line."""
    words = text.split()
    chars = len(text.decode("utf-8", "replace")) - (len(text) - len(text.translate(None, _SPACES)))
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    seen: set[bytes] = set()
    repeats, lines, counts, prints = 0, [], [], []
    for line in text.split(b"\n"):
        own = line.split()
        if own:
            repeats += line in seen
            seen.add(line)
        normal = b" ".join(own).translate(_NORMAL)
        lines.append(_signed(xxh3_64_intdigest(normal)))
        counts.append(len(own))
        prints.append(_signed(fingerprint(normal, 1)))
    return len(words), chars, symbols, repeats, repeated_words(words), lines, counts, prints


def _measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, pa.int64()) for n in MEASURES]
                       + [("lines", pa.list_(pa.int64())), ("line_words", pa.list_(pa.int32())),
                          ("line_prints", pa.list_(pa.int64()))])
    for batch in pieces(batches):
        rows = zip(*map(measure, utf8(batch.column("text"))))
        columns = [pa.array(c, f.type) for c, f in zip(rows, schema)]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(n) for n in ("doc_id", "text_hash", "host")), *columns],
            ["doc_id", "text_hash", "host", *schema.names])


def has_own_lines(lines: list[int], words: list[int], prints: list[int],
                  first_lines: list[int], first_prints: list[int]) -> bool:
    """Whether most words of the lines that the first text lacks are in new lines, not in edited ones."""
    known, there = set(first_lines), np.array(first_prints, np.int64)
    changed = own = 0
    for line, count, mark in zip(lines, words, prints):
        if count and line not in known:
            changed += count
            own += count * bool(np.bitwise_count((there ^ mark).view(np.uint64)).min() > MAX_EDITED_BITS)
    return 2 * own > changed


def _with_own_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [batch.column(n) for n in ("lines", "line_words", "line_prints", "first_lines", "first_prints")]
        own = [has_own_lines(*(c[i].as_py() for c in columns)) for i in range(batch.num_rows)]
        yield batch.select(["text_hash"]).filter(pa.array(own, pa.bool_()))


def text_origins(docs: DataFrame, measured: DataFrame, texts: DataFrame) -> DataFrame:
    """text_hash and ``origin`` of the given texts: alike for copies of one document, else different.

    Near-duplicates have the first text of their group as origin. Pages that
    are mostly template are near-duplicates too, though each says something of
    its own; those with lines that are no edited lines of the first text are
    their own origin.
    """
    groups = kept(near_duplicates(docs).select("text_hash", "first_hash").distinct()
                  .join(texts.select("text_hash").distinct(), "text_hash"), "text-groups")
    variants = groups.where("text_hash != first_hash")
    compared = variants.select("text_hash").union(variants.select("first_hash")).distinct()
    layouts = kept(measured.select("text_hash", "lines", "line_words", "line_prints").join(compared, "text_hash")
                   .dropDuplicates(["text_hash"]), "line-layouts")
    firsts = layouts.select(F.col("text_hash").alias("first_hash"), F.col("lines").alias("first_lines"),
                            F.expr("transform(filter(arrays_zip(line_prints, line_words), x -> x.line_words > 0), "
                                   "x -> x.line_prints)").alias("first_prints"))
    own = (variants.join(layouts, "text_hash").join(firsts, "first_hash")
           .mapInArrow(_with_own_lines, "text_hash long").withColumn("own", F.lit(True)))
    return groups.join(own, "text_hash", "left").select(
        "text_hash", F.when(F.col("own"), F.col("text_hash")).otherwise(F.col("first_hash")).alias("origin"))


def judge_documents(docs: DataFrame, host: str = "source",
                    max_documents: int = MAX_LINE_DOCUMENTS,
                    min_left: float = MIN_LEFT_SHARE) -> DataFrame:
    """Measures and verdict of every row: kept or not, and its numbers of boilerplate lines.

    Lines are compared in lower case, with digits alike and white space
    squeezed. A line is boilerplate where more than ``max_documents`` different
    documents of one host hold it. Copies of a document, edited ones too, count
    once (see text_origins), so a group of copies doesn't condemn its own lines.
    A document is kept if its own measures pass and at least ``min_left`` of its
    words lie outside boilerplate.

    Rows are told apart by doc_id and text (text_hash); repeated rows give
    repeated results. A null text has no words and fails, a null host is a host
    of its own, a null doc_id stays null. Other columns are ignored.
    """
    measured = kept(
        docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"),
                    F.col(host).cast("string").alias("host"), "text")
        .mapInArrow(_measured, MEASURED), "line-measures")
    lines = (measured.where("n_words > 0")
             .select("doc_id", "text_hash", "host",
                     F.posexplode(F.arrays_zip("lines", "line_words")).alias("line_no", "line"))
             .select("doc_id", "text_hash", F.xxhash64("host", "line.lines").alias("line_key"),
                     "line_no", F.col("line.line_words").alias("words"))
             .where("words > 0"))
    # Only lines that enough different texts hold can be boilerplate.
    shared = lookup(lines.select("line_key", "text_hash").distinct()
                    .groupBy("line_key").count().where(F.col("count") > max_documents)
                    .select("line_key"), "shared-line-keys")
    held = kept(lines.join(shared, "line_key"), "shared-lines")
    common = lookup(held.select("line_key", "text_hash").distinct()
                    .join(text_origins(docs, measured, held), "text_hash")
                    .select("line_key", "origin").distinct()
                    .groupBy("line_key").count().where(F.col("count") > max_documents)
                    .select("line_key"), "boilerplate-keys")
    # distinct: repeated rows must not count a line twice
    marked = (held.join(common, "line_key")
              .select("doc_id", "text_hash", "line_no", "words").distinct()
              .groupBy("doc_id", "text_hash")
              .agg(F.collect_set("line_no").alias("boilerplate"),
                   F.sum("words").alias("boilerplate_words")))
    judged = measured.drop("lines", "line_words", "line_prints").alias("a").join(
        marked.alias("b"), F.expr("a.doc_id <=> b.doc_id and a.text_hash = b.text_hash"), "left")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > round(100 * MAX_REPEATED_SHARE) * F.col("n_words")))
    left = F.col("n_words") - F.coalesce("boilerplate_words", F.lit(0))
    return (judged.select("a.*", "boilerplate", failed.alias("base_failed"),
                          (~failed & (left >= min_left * F.col("n_words"))).alias("kept")))


def clean_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; columns stay as they are."""
    verdicts = (judge_documents(docs).where("kept").distinct()
                .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                        "boilerplate"))
    rest = F.array_join(F.filter(F.split("text", "\n", -1),
                                 lambda line, i: ~F.array_contains("boilerplate", i)), "\n")
    rows, columns = shielded(docs, "doc_id", "text")
    return (rows.withColumn("_text_hash", F.xxhash64("text"))
            .join(verdicts, F.expr("cast(doc_id as long) <=> _id and _text_hash = _hash"))
            .withColumn("text", F.when(F.col("boilerplate").isNull(), F.col("text")).otherwise(rest))
            .select(*columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return judge_documents(docs).select("doc_id", *MEASURES, "base_failed", "kept")
