"""The draw towards a target's words against a plain version, on texts made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from statemood.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest, buckets):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


def test_checksums_of_spans_of_any_length():
    rnd = random.Random(2)
    for size in (1, 63, 64, 65, 128, 1000):
        data = np.frombuffer(rnd.randbytes(size), np.uint8)
        spans = [(a := rnd.randrange(size), rnd.randint(1, size - a)) for _ in range(30)] + [(0, size)]
        got = resampling.span_crc32(data, *np.array(spans).T)
        assert got.tolist() == [zlib.crc32(data[a:a + n].tobytes()) for a, n in spans]


def test_draw_equals_a_plain_one(spark):
    rnd = random.Random(3)
    vocabulary = ["Alpha", "beta2", "Élan", "中文", "x" * 200, "_", "don't", *(f"w{i}" for i in range(60))]
    texts = [rnd.choice(" \n.").join(rnd.choices(vocabulary, k=rnd.randint(0, 60))) for _ in range(150)]
    rows = [*enumerate(texts), (150, None), (151, ""), (152, texts[3]), (None, "no id " * 20)]
    rows += [rows[5], (153, "word " * 40_000)]
    goal = [" ".join(rnd.choices(vocabulary[:20], k=30)) for _ in range(20)] + [None]
    docs = spark.createDataFrame([(*r, 1, "own", 2) for r in rows],
                                 "doc_id long, text string, part int, score string, fit int").repartition(5)
    target = spark.createDataFrame([(t, "own") for t in goal], "text string, n string")
    own = {r: features(r[1], 3, 500) for r in rows}
    s = Counter(b for r in rows for b in own[r][1])
    t = Counter(b for text in goal for b in features(text, 3, 500)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
            for b in range(500)]
    want = []
    for r in rows:
        digest = hashlib.sha256(f"5:{'' if r[0] is None else r[0]}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2 ** 32)))
        weight = sum(gain[b] for b in own[r][1])
        want.append((r[0], own[r][0], len(own[r][1]), weight, weight + noise))
    order = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[4], -1 if w[0] is None else w[0]))
    drawn = [(*w, n + 1) for n, w in enumerate(order[:30 * len(order) // 100])]
    got = [tuple(r) for r in resampling.resample(docs, target, 30, 5, 3, 500).collect()]
    assert sorted(map(repr, (g[:5] for g in got))) == sorted(map(repr, want))
    assert sorted((g for g in got if g[5]), key=lambda g: g[5]) == drawn


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    assert resampling.resample(none, none, 10, 1).count() == 0
    assert resampling.resample(one, none, 10, 1).first()["rank"] is None
