"""Link near-duplicate embeddings by a tiled comparison in the order of their principal components.

Unit vectors are rotated so that leading dimensions carry most of their length. Cosines of at least
``THRESHOLD`` mean a distance of at most ``sqrt(2 - 2 * THRESHOLD)``, also in each dimension, so a vector is
compared only with its own and the neighbouring cells of a grid over the first two dimensions. Cells
are cut into tiles of at most ``TILE`` vectors. For two tiles, products are summed a few dimensions at a
time; what the rest can add is at most the product of the suffix norms, and vectors with no partner left
in reach are dropped from the remaining sums.

Equal vectors are compared once. Links are counted, and only those that join components leave a pair of tiles.

Odd input: vectors that are null, zero, or hold null or non-finite components have no links. All other
vectors must have the same length.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.blocks import documents
from strata.llm.components import connected_components
from strata.session import checkpoint

THRESHOLD = 0.95
TILE = 2048
TILES_PER_TASK = 16
SLAB = 16


def unit_vectors(table: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """``vec_id``, the unit vector as bytes and a digest of it; both null where a vector can't be compared."""

    def scale(batches):
        for batch in batches:
            units = []
            for values in batch.column("embedding").to_pylist():
                v = np.array(values if values is not None and None not in values else [], dtype=np.float64)
                largest = np.abs(v).max(initial=0)
                if largest > 0 and math.isfinite(largest):
                    v = v / largest
                    units.append((v / math.sqrt(v @ v) + 0.0).tobytes())
                else:
                    units.append(None)
            names = [u and hashlib.blake2b(u, digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(units, pa.binary()), pa.array(names, pa.binary())], ["vec_id", "unit", "name"])

    rows = table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("embedding"))
    return rows.mapInArrow(scale, "vec_id bigint, unit binary, name binary")


def principal_axes(vectors: DataFrame) -> np.ndarray | None:
    """Columns are the axes by falling length of the vectors along them; only one matrix per task is summed."""

    def moments(batches):
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = np.array([np.frombuffer(u) for u in batch.column("unit").to_pylist()])
                total = total + x.T @ x
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"i": np.arange(total.size), "x": total.ravel()})

    rows = vectors.select("unit").mapInArrow(moments, "i bigint, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
    if not rows:
        return None
    size = math.isqrt(len(rows))
    matrix = np.zeros(len(rows))
    matrix[[r.i for r in rows]] = [r.x for r in rows]
    return np.linalg.eigh(matrix.reshape(size, size))[1][:, ::-1]


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose cosine reaches ``threshold``, giving up early on rows that can't."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    sums = np.zeros((len(a), len(b)))
    rest = lambda x, k: np.sqrt(np.maximum((x[:, k:] ** 2).sum(axis=1), 0))
    for k in range(0, a.shape[1], SLAB):
        sums += a[rows, k:k + SLAB] @ b[columns, k:k + SLAB].T
        alive = sums + np.outer(rest(a[rows], k + SLAB), rest(b[columns], k + SLAB)) >= threshold - 1e-12
        keep, keep_columns = alive.any(axis=1), alive.any(axis=0)
        if not keep.any():
            return rows[:0], columns[:0]
        if keep.mean() < 0.8 or keep_columns.mean() < 0.8:
            rows, columns, sums = rows[keep], columns[keep_columns], sums[np.ix_(keep, keep_columns)]
    i, j = np.nonzero(sums >= threshold)
    return rows[i], columns[j]


def pack_tiles(classes: DataFrame, radius: float) -> DataFrame:
    """Classes of equal vectors (``id``, ``size``, ``unit``), rotated and packed by grid cell (``x``, ``y``) into tiles."""
    axes = principal_axes(classes)

    def rotate(batches):
        for batch in batches:
            x = np.array([np.frombuffer(u) for u in batch.column("unit").to_pylist()]).reshape(batch.num_rows, -1)
            x = x @ axes if batch.num_rows else x
            cells = np.floor(x[:, :2] / radius).astype(np.int64) if batch.num_rows else np.zeros((0, 2), np.int64)
            second = cells[:, 1] if cells.shape[1] > 1 else np.zeros(len(cells), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("size"), pa.array([v.tobytes() for v in x], pa.binary()), pa.array(cells[:, 0]), pa.array(second)],
                                             ["id", "size", "unit", "x", "y"])

    def pack(batches):
        cell, ids, sizes, units = None, [], [], []

        def tile():
            values = [np.array(ids, np.int64).tobytes(), np.array(sizes, np.int64).tobytes(), b"".join(units), *cell]
            return pa.RecordBatch.from_pylist([dict(zip(["ids", "sizes", "units", "x", "y"], values, strict=True))])

        for batch in batches:
            for one, size, unit, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ids and (place != cell or len(ids) == TILE):
                    yield tile()
                    ids, sizes, units = [], [], []
                cell = place
                ids.append(one)
                sizes.append(size)
                units.append(unit)
        if ids:
            yield tile()

    placed = classes.mapInArrow(rotate, "id bigint, size bigint, unit binary, x bigint, y bigint")
    ordered = placed.repartitionByRange("x", "y", "id").sortWithinPartitions("x", "y")
    return checkpoint(ordered.mapInArrow(pack, "ids binary, sizes binary, units binary, x bigint, y bigint").withColumn("tile", F.monotonically_increasing_id()))


def joining_links(i: np.ndarray, j: np.ndarray, hosts: int) -> tuple[np.ndarray, np.ndarray]:
    """Of links sorted by ``i``, enough to connect all that they connect."""
    labels, kept = np.arange(hosts), []
    edges = np.flatnonzero(np.diff(i, prepend=-1, append=-1)) if len(i) else []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        groups, first = np.unique(labels[j[start:end]], return_index=True)
        kept.append(start + first)
        if len(groups) > 1:
            labels[np.isin(labels, groups)] = groups[0]
    kept = np.concatenate(kept) if kept else np.zeros(0, np.int64)
    return i[kept], j[kept]


def compare_tiles(classes: DataFrame, threshold: float) -> DataFrame:
    """For classes of equal vectors (``id``, ``size``, ``unit``): rows with ``n`` links of ``a``, or a joining link ``a``-``b``.

    Tasks read the pairs of tiles that they compare from the stored tiles, so no vector is copied into a shuffle.
    """
    tiles = pack_tiles(classes, math.sqrt(2 - 2 * threshold) + 1e-9)
    spread = math.ceil(2 * math.sqrt(tiles.sparkSession.sparkContext.defaultParallelism))
    tiles = tiles.coalesce(max(spread, math.ceil(tiles.count() / TILES_PER_TASK)))
    others = tiles.select(*(F.col(c).alias(f"other_{c}") for c in tiles.columns))
    near = (F.abs(F.col("x") - F.col("other_x")) <= 1) & (F.abs(F.col("y") - F.col("other_y")) <= 1)
    met = tiles.join(others.hint("shuffle_replicate_nl"), near & (F.col("tile") <= F.col("other_tile")))

    def compare(batches):
        for batch in batches:
            for ids, sizes, units, other_ids, other_sizes, other_units, same in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, sizes, other_ids, other_sizes = (np.frombuffer(x, np.int64) for x in (ids, sizes, other_ids, other_sizes))
                i, j = linked(np.frombuffer(units).reshape(len(ids), -1), np.frombuffer(other_units).reshape(len(other_ids), -1), threshold)
                if same:
                    i, j = i[i < j], j[i < j]
                if not len(i):
                    continue
                for own, at, weights in ((ids, i, other_sizes[j]), (other_ids, j, sizes[i])):
                    counts = np.bincount(at, weights, len(own)).astype(np.int64)
                    seen = np.flatnonzero(counts)
                    yield pa.RecordBatch.from_arrays([pa.array(own[seen]), pa.nulls(len(seen), pa.int64()), pa.array(counts[seen])], ["a", "b", "n"])
                i, j = joining_links(i, j, len(other_ids))
                yield pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(other_ids[j]), pa.array(np.zeros(len(i), np.int64))], ["a", "b", "n"])

    return met.select("ids", "sizes", "units", "other_ids", "other_sizes", "other_units", (F.col("tile") == F.col("other_tile")).alias("same")).mapInArrow(
        compare, "a bigint, b bigint, n bigint")


def link_embeddings(table: DataFrame, threshold: float = THRESHOLD, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links`` and ``component_id``, the smallest id reachable over links."""
    vectors = checkpoint(unit_vectors(table, vec_id, embedding))
    classes = checkpoint(vectors.where("unit IS NOT NULL").groupBy("name").agg(F.min("vec_id").alias("id"), F.count("*").alias("size"), F.first("unit").alias("unit")))
    if classes.isEmpty():
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = checkpoint(compare_tiles(classes.drop("name"), threshold))
    counts = found.where("b IS NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("b IS NOT NULL").select("a", "b"))
    known = classes.select("name", "id", "size").join(counts, "id", "left").join(components, "id", "left").select(
        "name", (F.coalesce("n", F.lit(0)) + F.col("size") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return vectors.join(known, "name", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector; the first of each component is kept."""
    found = link_embeddings(documents(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
