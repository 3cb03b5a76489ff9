"""Cluster embeddings around centroids, skipping distances that pivots rule out.

Components are scaled to integers, so sums, centroids and distances are exact and don't depend on how the
rows are spread. Each vector's distances to a few fixed pivots, the first centroids, are stored with it.
For a vector x, a centroid c and pivots p, q, Ptolemy's inequality gives
``|x - c| * |p - q| >= abs(|x - p| * |c - q| - |x - q| * |c - p|)``. A round first measures the centroid
with the least such bound and then only those whose bound, rounded down, isn't beyond that distance.

Only counts and component sums of the clusters reach the driver.

Odd input: vectors that are null, of another length, or hold null or non-finite components are left out.
Equal vectors and repeated ids are rows of their own. A vector without id never starts a centroid. With
fewer vectors than centroids, each vector starts one. A component beyond 131,072 in size can't be measured
in 64 bits and raises an error. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import documents
from strata.session import checkpoint

CENTROIDS = 8
ROUNDS = 10
SCALE = 1024
LARGEST = 1 << 27
MARGIN = 1e-9
ROWS = 4096


def scaled_vectors(table: DataFrame, size: int = 64, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and the components times ``SCALE``, rounded down, as 32-bit integers in ``vector``."""

    def scale(batches):
        for batch in batches:
            lists = batch.column(1)
            whole = np.flatnonzero(np.asarray(lists.value_lengths().fill_null(-1)) == size)
            lists = lists.take(pa.array(whole))
            x = np.asarray(lists.flatten().cast(pa.float64()).fill_null(np.nan), dtype=np.float64).reshape(-1, size)
            finite = np.isfinite(x).all(axis=1)
            x = np.floor(x[finite] * SCALE)
            if len(x) and np.abs(x).max() > LARGEST:
                raise ValueError(f"a component is larger than {LARGEST // SCALE}")
            vectors = [v.tobytes() for v in x.astype("<i4")]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(whole[finite])), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    return table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding")).mapInArrow(scale, "vec_id bigint, vector binary")


def first_centroids(vectors: DataFrame, k: int = CENTROIDS, seed: int = 3) -> np.ndarray:
    """The ``k`` vectors whose ids hash lowest, so that a choice needs no order of rows."""
    name = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    rows = vectors.where("vec_id IS NOT NULL").select(name.alias("name"), "vector").orderBy("name", "vector").limit(k).collect()
    return np.array([np.frombuffer(r.vector, "<i4") for r in rows], dtype=np.int64)


def _distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to rows, or to one row."""
    return ((x - c) ** 2).sum(axis=1)


class Pivots:
    """Fixed points and, for any centroids, lower bounds of distances from stored distances to the points."""

    def __init__(self, points: np.ndarray):
        self.points = np.unique(points, axis=0)
        self.between = self.measure(self.points)
        self.pairs = list(combinations(range(len(self.points)), 2))

    def measure(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.stack([_distances(x, p) for p in self.points], axis=1).astype(np.float64))

    def bounds(self, known: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """At most the distance of every row to every centroid; ``known`` holds the rows' distances to the points."""
        least = np.zeros((len(known), len(centroids)))
        for j, own in enumerate(self.measure(centroids)):
            near = int(own.argmin())  # pairs with the nearest pivot say most
            for p, q in self.pairs:
                if near in (p, q):
                    gap = np.abs(known[:, p] * own[q] - known[:, q] * own[p])
                    slip = MARGIN * (known[:, p] * own[q] + known[:, q] * own[p])  # rounding errors of the products are far smaller
                    np.maximum(least[:, j], (gap - slip) / self.between[p, q], out=least[:, j])
        return least * (1 - MARGIN)


def nearest(x: np.ndarray, known: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smaller one of equals) and the squared distance to it."""
    bounds = pivots.bounds(known, centroids)
    cluster = bounds.argmin(axis=1)
    distance = _distances(x, centroids[cluster])
    first = cluster.copy()
    for j, c in enumerate(centroids):
        rows = np.flatnonzero((bounds[:, j] ** 2 <= distance) & (first != j))
        exact = _distances(x[rows], c)
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (j < cluster[rows]))
        cluster[rows[better]], distance[rows[better]] = j, exact[better]
    return cluster, distance


def _blocks(batches, pivots: Pivots):
    """Ids, vectors and stored pivot distances of at most ``ROWS`` rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            x = np.frombuffer(b"".join(part.column("vector").to_pylist()), "<i4").reshape(part.num_rows, -1).astype(np.int64)
            known = np.frombuffer(b"".join(part.column("known").to_pylist()), "<f8").reshape(part.num_rows, -1)
            yield part.column("vec_id"), x, known


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, and the centroids."""
    vectors = checkpoint(vectors)
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), centroids
    pivots = Pivots(centroids)

    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                x = np.frombuffer(b"".join(batch.column("vector").to_pylist()), "<i4").reshape(batch.num_rows, -1).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([d.tobytes() for d in pivots.measure(x)], pa.binary())], ["vec_id", "vector", "known"])

    measured = checkpoint(vectors.mapInArrow(measure, "vec_id bigint, vector binary, known binary"))

    def sums(centres):
        def add(batches):
            total = np.zeros((len(centres), centres.shape[1] + 1), dtype=np.int64)
            for _, x, known in _blocks(batches, pivots):
                cluster, _ = nearest(x, known, centres, pivots)
                for j in np.unique(cluster):
                    own = x[cluster == j]
                    total[j, 0] += len(own)
                    total[j, 1:] += own.sum(axis=0)
            j, i = np.nonzero(total)
            yield pa.RecordBatch.from_pydict({"cluster": j, "part": i, "total": total[j, i]})
        return add

    for _ in range(rounds):
        found = measured.mapInArrow(sums(centroids), "cluster bigint, part bigint, total bigint")
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=object)
        for r in found.groupBy("cluster", "part").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            total[r.cluster, r.part] = int(r.total)
        moved = np.array([[s // n for s in row] if n else old.tolist() for (n, *row), old in zip(total, centroids, strict=True)], dtype=np.int64)
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved

    def assign(batches):
        for ids, x, known in _blocks(batches, pivots):
            cluster, distance = nearest(x, known, centroids, pivots)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"])

    return measured.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every embedding, with the inertia of its cluster and of all, and its centroid's digest."""
    assigned, centroids = cluster_vectors(scaled_vectors(documents(spark, data_dir, "embeddings")))
    assigned = checkpoint(assigned)
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    rows = [(j, inertia.get(j, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for j, c in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")  # one row per centroid
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
