"""Integer clusters against a plain version, on vectors made up for these tests."""

import hashlib
import math
import random

import numpy as np
import pytest

from statemood.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, v string, dots int, cluster string"


def plain(vectors, k, rounds, scale, seed):
    """Lloyd's rounds with all distances computed anew; vectors are (vec_id, integers) pairs."""
    order = sorted(vectors, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    heads = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(heads))

    for _ in range(rounds):
        clusters = [nearest(v)[1] for _, v in vectors]
        for c in range(len(heads)):
            own = [v for (_, v), at in zip(vectors, clusters) if at == c]
            if own:
                heads[c] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in vectors), heads


@pytest.mark.parametrize("k, scale", [(5, 256), (100, 8), (3, 100_000)])
def test_clusters_equal_plain_rounds(spark, k, scale):
    rnd = random.Random(k)
    rows = [(i, [float(np.float32(rnd.gauss(i % 4, 0.3))) for _ in range(6)]) for i in range(60)]
    rows += [(60 + i, rows[0][1]) for i in range(20)] + [rows[3]]  # one vector many times, one row twice
    odd = [(90, None), (91, []), (92, [1.0] * 5), (93, [1.0] * 5 + [None]), (94, [float("nan")] * 6),
           (95, [float("-inf")] * 6)]
    table = spark.createDataFrame([(*r, "own", 1, "own") for r in rows + odd], SCHEMA).repartition(4)
    got, heads = centroids.cluster_vectors(table, k, 4, 6, scale, seed=9)
    want, want_heads = plain([(i, [math.floor(scale * x) for x in v]) for i, v in rows], k, 4, scale, 9)
    assert sorted(map(tuple, got.collect())) == want
    assert heads.tolist() == want_heads


def test_no_vectors_and_too_large_ones(spark):
    table = spark.createDataFrame([(1, [3e38, 1.0], None, None, None)], SCHEMA)
    assert centroids.cluster_vectors(table, components=3)[0].count() == 0
    with pytest.raises(Exception, match="too large"):
        centroids.cluster_vectors(table, components=2)
