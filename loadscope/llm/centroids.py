"""Clusters of vectors by Lloyd's rounds, with the dimensions dealt out to shards.

Vectors become whole numbers, so sums and distances are exact and do not depend
on the order of adding.  They are cut into blocks of rows, and each block into
column shards.  In every round

1. each shard's tasks work out its part of the squared distances, from its own
   columns of the centroids;
2. the parts of a block are added, and the nearest centroid of each row is taken;
3. each shard adds up its columns by cluster, which gives its part of the new
   centroids.

Only centroids, whose size is set by the parameters, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Greatest whole number that a component may become: squared distances then fit 64 bits.
LARGEST = 1 << 27


def packed(values: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold all of them."""
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    kind = next(k for k in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return values.astype(kind).tobytes()


def unpacked(data: bytes, rows: int, columns: int) -> np.ndarray:
    """The numbers that :func:`packed` wrote, as 64-bit ones."""
    return np.frombuffer(data, f"<i{len(data) // (rows * columns)}").reshape(rows, columns).astype(np.int64)


def whole_numbers(values: np.ndarray, scale: int) -> np.ndarray:
    numbers = np.floor(values.astype(np.float64) * scale)
    if np.abs(numbers).max(initial=0) > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // scale}, so its distances may not fit 64 bits")
    return numbers.astype(np.int64)


def column_shards(vectors: DataFrame, dims: int, width: int, scale: int, block: int) -> DataFrame:
    """Blocks of up to ``block`` vectors, one row per block and shard of ``width`` columns; shard 0 has the ids too."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                numbers = whole_numbers(part.column("embedding").flatten().to_numpy().reshape(-1, dims), scale)
                ids = part.column("vec_id").to_numpy().astype("<i8").tobytes()
                shards = [(number, i, part.num_rows, None if i else ids, packed(numbers[:, i * width : (i + 1) * width])) for i in range(-(-dims // width))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*shards, strict=True)], ["block", "shard", "n", "ids", "numbers"])
                number += 1

    return vectors.mapInArrow(cut, "block long, shard long, n long, ids binary, numbers binary")


def nearest(shards: DataFrame, centroids: np.ndarray, width: int) -> DataFrame:
    """The nearest centroid of each block's vectors and its squared distance; of equally near ones the first."""
    k, dims = centroids.shape

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, shard, n, numbers in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = centroids[:, shard * width : (shard + 1) * width]
                x = unpacked(numbers, n, own.shape[1])
                part = np.stack([((x - c) ** 2).sum(axis=1) for c in own], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (block, n, packed(part))], ["block", "n", "part"])

    def add(parts: pa.Table) -> pa.Table:
        n = parts.column("n")[0].as_py()
        total = sum(unpacked(part.as_py(), n, k) for part in parts.column("part"))
        found = [parts.column("block")[0].as_py(), packed(total.argmin(axis=1)), packed(total.min(axis=1))]
        return pa.table([pa.array([v]) for v in found], ["block", "clusters", "distances"])

    parts = shards.select("block", "shard", "n", "numbers").mapInArrow(measure, "block long, n long, part binary")
    return parts.groupBy("block").applyInArrow(add, "block long, clusters binary, distances binary")


def moved(shards: DataFrame, assigned: DataFrame, centroids: np.ndarray, width: int) -> np.ndarray:
    """Centroids moved to the mean of their vectors, rounded down; those without vectors stay."""
    k, dims = centroids.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for shard, n, numbers, clusters in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                x = unpacked(numbers, n, min(width, dims - shard * width))
                x = np.hstack([x, np.ones((n, 1), np.int64)])  # the last column counts
                np.add.at(sums.setdefault(shard, np.zeros((k, x.shape[1]), np.int64)), unpacked(clusters, n, 1)[:, 0], x)
        for shard, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([shard] * k), pa.array(range(k)), pa.array(total.tolist())], ["shard", "cluster", "sums"])

    rows = shards.join(assigned, "block").select("shard", "n", "numbers", "clusters")
    sums = rows.mapInArrow(add, "shard long, cluster long, sums array<long>").select("shard", "cluster", F.posexplode("sums").alias("column", "sum"))
    total = {tuple(r)[:3]: int(r.total) for r in sums.groupBy("shard", "cluster", "column").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("total")).collect()}
    new = centroids.copy()
    for (shard, cluster, column), value in total.items():
        at = shard * width + column
        count = total[shard, cluster, min(width, dims - shard * width)]
        if count and column < min(width, dims - shard * width):
            new[cluster, at] = value // count
    return new


def cluster_vectors(
    vectors: DataFrame, clusters: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1, width: int = 32, block: int = 1024
) -> tuple[DataFrame, DataFrame]:
    """Cluster of each vector, and the clusters.

    The first table has ``vec_id``, ``cluster`` and ``distance``, squared; the second
    has ``cluster``, ``centroid`` (``dims`` whole numbers) and ``inertia``, the sum of
    its vectors' distances, for each cluster that has vectors.  Components are
    multiplied by ``scale`` and rounded down.  The first centroids are the vectors
    whose ids have the smallest SHA-256 together with ``seed``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Rows
    without an id, and vectors that are null, of another length than ``dims`` or
    hold nulls, NaN or infinity take no part.  Repeated rows count each time.  With
    fewer vectors than ``clusters``, each starts a cluster.  A component too large
    for exact distances stops the run with an error.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    kept = vectors.where("vec_id is not null").where(F.size("embedding") == dims).where(finite).select("vec_id", "embedding")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([r.embedding for r in first]).reshape(-1, dims), scale)
    shards = column_shards(kept, dims, width, scale, block).checkpoint()
    for _ in range(rounds):
        centroids = moved(shards, nearest(shards, centroids, width), centroids, width)

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, ids, near, distances in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                columns = [np.frombuffer(ids, "<i8"), unpacked(near, n, 1)[:, 0].astype(np.int32), unpacked(distances, n, 1)[:, 0]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["vec_id", "cluster", "distance"])

    rows = shards.where("shard = 0").join(nearest(shards, centroids, width), "block").select("n", "ids", "clusters", "distances")
    assigned = rows.mapInArrow(unfold, "vec_id long, cluster int, distance long").checkpoint()
    means = vectors.sparkSession.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    inertia = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).cast("long").alias("inertia"))
    return assigned, F.broadcast(means).join(inertia, "cluster")
