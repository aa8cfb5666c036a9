"""The whole corpus pipeline on a small table made up for this test."""

import random
import tempfile

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, rows, items):
    folder = tempfile.mkdtemp(prefix="pipeline-test-")
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect_and_clean_documents_stay(spark):
    rnd = random.Random(6)
    vocabulary = ["".join(rnd.choices("abcdefghijklmnoprstuvw", k=rnd.randint(3, 9))) for _ in range(4000)]

    def text(n=120):
        return " ".join(rnd.choices(vocabulary, k=n)) + "."

    item = text(40)
    rows = [(i, text(), "en", f"s{i % 3}", 1) for i in range(60)]
    rows += [(100 + i, rows[0][1], "en", "s1", 1) for i in range(4)]  # copies of the first document
    rows += [(200, " ".join([text(100), item, text(100)]), "en", "s2", 1), (201, item, "en", "s0", 1)]
    rows += [(300, "again and " * 200, "en", "s0", 1), (301, "too short", "en", None, 1), (302, None, None, None, None)]
    folder = write_tables(spark, rows, [("q1", item), (None, None)])

    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = set(range(60))
    assert set(kept["quality rules"]) == clean | {*range(100, 104), 200, 201}
    assert set(kept["near-duplicates"]) == clean | {200, 201}
    assert set(kept["benchmark passages"]) == clean | {200}
    assert item[:-1] not in kept["benchmark passages"][200]
    assert all(kept["benchmark passages"][i] == rows[i][1] for i in clean)

    # The mix takes one and a half times all words, some documents twice and some of a low-weighted source not at all.
    spans = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in spans} <= clean | {200} and len(spans) > len({r.doc_id for r in spans}) > 40
    starts = sorted((r.start, r.n_tokens) for r in spans)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_empty_tables_pass_through(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0
