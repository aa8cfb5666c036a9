"""Clusters of embedding vectors around centroids, in exact integers.

Each vector's dot products with all centroids are kept in a table. After a round
only the components in which a centroid moved change them, so a round costs as
much as the centroids still move, and the nearest centroid follows from the dot
products alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path
from statemood.llm.texts import Scratch, kept

LARGEST = 1 << 26  # components up to here keep every distance within 64 bits
STATE = "vec_id long, v array<int>, dots array<long>"


def integer_vectors(vectors: DataFrame, components: int, scale: int) -> DataFrame:
    """vec_id and v, the integers floor(scale * x), of vectors with that many finite components.

    Vectors with another number of components, or with a null, infinite or NaN
    one, are left out. A component too large for exact sums raises an error.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    small = F.forall("v", lambda c: F.abs(c) <= LARGEST)
    return (vectors.where((F.size(x) == components) & finite)
            .select(F.col("vec_id").cast("long"), whole.alias("v"))
            .select("vec_id", F.when(small, F.col("v").cast("array<int>")).otherwise(
                F.raise_error(F.lit("a component is too large for exact distances"))).alias("v")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors whose ``seed:vec_id`` has the smallest SHA-256, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r["v"] for r in vectors.orderBy(digest, "v").limit(k).select("v").collect()], np.int64)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width).astype(np.int64)


def _product(x: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """x times the transpose of ``moved``, exactly: in doubles where they hold every sum, as that is faster."""
    if float(np.abs(x).max(initial=0)) * float(np.abs(moved).max(initial=0)) * x.shape[1] < 2 ** 53:
        return (x.astype(float) @ moved.T.astype(float)).astype(np.int64)
    return x @ moved.T


def _list(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))


def _update_dots(moved: np.ndarray) -> Callable:
    """Add what the centroids' moves change to each dot product; without any yet, they start from 0."""
    columns = np.flatnonzero(moved.any(axis=0))
    rows = np.flatnonzero(moved.any(axis=1))
    change = moved[np.ix_(rows, columns)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("v"), moved.shape[1])
            dots = (_matrix(batch.column("dots"), len(moved)) if "dots" in batch.schema.names
                    else np.zeros((len(x), len(moved)), np.int64))
            dots[:, rows] += _product(x[:, columns], change)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("v"), _list(dots, pa.int64())], ["vec_id", "v", "dots"])
    return run


def _nearest(dots: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equals, and its distance less the vector's own square."""
    apart = (centroids ** 2).sum(axis=1) - 2 * dots
    cluster = apart.argmin(axis=1)
    return cluster, apart[np.arange(len(apart)), cluster]


def _cluster_sums(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Number of vectors and exact component sums of each cluster; tasks add up before anything is shuffled."""
    k, width = centroids.shape

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            x = _matrix(batch.column("v"), width)
            cluster, _ = _nearest(_matrix(batch.column("dots"), k), centroids)
            for c in np.unique(cluster).tolist():
                own = x[cluster == c]
                total[c, :width] += own.sum(axis=0)
                total[c, width] += len(own)
        place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays([pa.array(a.ravel()) for a in (*place, total)], ["c", "i", "n"])

    sums = (state.select("v", "dots").mapInArrow(run, "c long, i long, n long")
            .groupBy("c", "i").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")))
    out = [[0] * (width + 1) for _ in range(k)]
    for row in sums.collect():  # one row a centroid and component
        out[row["c"]][row["i"]] = int(row["n"])
    return np.array([own[width] for own in out]), [own[:width] for own in out]


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, components: int = 64,
                    scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every vector, and the final centroids.

    ``vectors`` has vec_id and embedding. A centroid moves to the component-wise
    floor of its vectors' mean; one without vectors stays. Equal distances go to
    the smaller number. With fewer than k vectors, each starts a cluster.
    Repeated rows count each time, null ids keep their rows, other columns are
    ignored, and a table without usable vectors gives no rows and no centroids.
    """
    spark = vectors.sparkSession
    slim = integer_vectors(vectors, components, scale)
    centroids = first_centroids(slim, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    scratch = Scratch(spark, "centroids")
    state = scratch.replace(slim.mapInArrow(_update_dots(centroids), STATE))
    for _ in range(rounds):
        counts, sums = _cluster_sums(state, centroids)
        moved = np.array([[s // n for s in own] if n else old for n, own, old in
                          zip(counts.tolist(), sums, centroids.tolist())], np.int64) - centroids
        if not moved.any():  # no later round would change anything
            break
        centroids = centroids + moved
        state = scratch.replace(state.mapInArrow(_update_dots(moved), STATE))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, apart = _nearest(_matrix(batch.column("dots"), len(centroids)), centroids)
            own = (_matrix(batch.column("v"), components) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(own + apart)],
                ["vec_id", "cluster", "distance"])

    assigned = kept(state.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    scratch.clear()
    return assigned, centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster and distance, with the inertia of its cluster and of all."""
    assigned, centroids = cluster_vectors(spark.read.parquet(table_path(folder, "embeddings")))
    inertia = {r["cluster"]: int(r["total"]) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}  # one row a centroid
    totals = spark.createDataFrame(
        [(c, own, sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
