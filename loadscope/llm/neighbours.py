"""Nearest neighbours among many vectors with an inverted multi-index.

Each half of a vector is quantised by its own small codebook, and the pair of
codes names the vector's cell.  A query visits cells in the order of their
summed distances until it has seen enough vectors; those are ranked by their
exact distances.

How many are enough is measured: for a few queries the true neighbours are
found by brute force, and the budget is the least that reaches the wanted
recall on them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.graphs import sized

RANKED = "query_id long, vec_id long, score double"


def usable(vector: str, size: int) -> Column:
    """Whether a vector has ``size`` finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0)


def codebook(points: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """Centres of ``k`` clusters by Lloyd's algorithm."""
    random = np.random.default_rng(seed)
    centres = points[random.permutation(len(points))[:k]]
    for _ in range(rounds):
        code = squared(points, centres).argmin(axis=1)
        n = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def cells_by_distance(near: np.ndarray, far: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of codes in the order of their summed distances, drawn one by one from a heap."""
    a, b = np.argsort(near, kind="stable"), np.argsort(far, kind="stable")
    heap = [(near[a[0]] + far[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(a[i]), int(b[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (near[a[i]] + far[b[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (near[a[i + 1]] + far[b[0]], i + 1, 0))


def nearest(ids: np.ndarray, vectors: np.ndarray, query: int, vector: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest rows but the query's own: their ids and exact distances, ties by id."""
    distance = np.sqrt(((vectors - vector) ** 2).sum(axis=1))
    at = np.flatnonzero(ids != query)
    if len(at) > 4 * k:
        at = at[distance[at] <= np.partition(distance[at], k - 1)[k - 1]]
    at = at[np.lexsort((ids[at], distance[at]))[:k]]
    return ids[at], distance[at]


def ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def brute_force(vectors: DataFrame, queries: list, size: int, k: int) -> DataFrame:
    """Exact neighbours of a short list of (vec_id, vector) among all rows."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("vec_id").to_numpy(), matrix(batch.column("vector"), size)
            for query, vector in queries:
                found, distance = nearest(ids, rows, query, np.array(vector), k)
                yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), pa.int64()), pa.array(found), pa.array(distance)], ["query_id", "vec_id", "score"])

    return ranked(vectors.select("vec_id", "vector").mapInArrow(scan, RANKED), k)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, recall: float = 0.97, sample: int = 20_000, tuning_queries: int = 100, block: int = 4096
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean distance, of the ``k`` nearest found.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``queries`` says which rows
    are queries, and all rows but the query's own are candidates.  The codebooks
    are fitted on ``sample`` vectors, and the budget on ``tuning_queries``
    queries, taken in the order of hashes of their ids.

    Vectors that are null, zero, hold a null or non-finite component, or differ
    in length from most take no part.  Repeated rows are candidates as often as
    they come; rows with the query's id count as its own.
    """
    given = vectors.where("vec_id is not null and embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), queries.alias("asks"))
    common = given.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common.size if common else 0
    given = given.where(usable("vector", size))
    total = given.count()
    if not total:
        return given.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    drawn = given.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toPandas()
    points = np.array(drawn.vector.tolist())
    half = max(1, size // 2)
    # Codes for cells of about the square root of all rows.
    codes = int(np.clip(np.ceil(total**0.25), 1, 256))
    books = [codebook(points[:, :half], codes, 1), codebook(points[:, half:], codes, 2)]
    width = len(books[1])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), size)
            cell = squared(rows[:, :half], books[0]).argmin(axis=1) * width + squared(rows[:, half:], books[1]).argmin(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], ["vec_id", "vector", "asks", "cell"])

    index = given.mapInArrow(assign, "vec_id long, vector array<double>, asks boolean, cell int").checkpoint()
    # At most 256 x 256 cells.
    held = np.zeros(len(books[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():
        held[row.cell] = row["count"]

    def visits(vector: np.ndarray) -> Iterator[int]:
        v = vector[None]
        for a, b in cells_by_distance(squared(v[:, :half], books[0])[0], squared(v[:, half:], books[1])[0]):
            if held[a * width + b]:
                yield a * width + b

    asked = index.where("asks").dropDuplicates(["vec_id"])
    tuning = asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(tuning_queries).collect()
    truth = brute_force(index, [(r.vec_id, r.vector) for r in tuning], size, k)
    homes = truth.join(index.select("vec_id", "cell"), "vec_id").groupBy("query_id").agg(F.collect_list("cell").alias("cells")).collect()
    needed = []
    by_id = {r.vec_id: np.array(r.vector) for r in tuning}
    for row in homes:
        order = list(visits(by_id[row.query_id]))
        seen = dict(zip(order, np.cumsum(held[order]) - held[order], strict=True))
        needed += [seen[c] for c in row.cells]
    # A cell is visited if the vectors seen before it are at most the budget.
    budget = float(np.quantile(needed, recall, method="higher")) if needed else 0.0

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("vector"), size)
            chosen = []
            for vector in rows:
                seen, cells = 0, []
                for cell in visits(vector):
                    if seen > budget and seen > k:
                        break
                    cells.append(cell)
                    seen += held[cell]
                chosen.append(cells)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chosen, pa.list_(pa.int32()))], ["query_id", "vector", "cells"])

    blocks = index.groupBy("cell").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    probes = asked.select(F.col("vec_id").alias("query_id"), "vector").mapInArrow(probe, "query_id long, vector array<double>, cells array<int>")
    probes = probes.select("query_id", "vector", F.explode("cells").alias("cell")).join(sized(blocks), "cell")
    probes = probes.select("query_id", "vector", "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # A cell of many vectors is searched in blocks.
    entries = index.join(sized(blocks), "cell").select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id", F.lit("block")), F.col("blocks")).cast("int").alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, rows = left.column("vec_id").to_numpy(), matrix(left.column("vector"), size)
            for query, vector in zip(right.column("query_id").to_numpy(), matrix(right.column("vector"), size), strict=True):
                near, distance = nearest(ids, rows, query, vector, k)
                found.append((np.full(len(near), query), near, distance))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return ranked(entries.groupBy("cell", "block").cogroup(probes.groupBy("cell", "block")).applyInArrow(search, RANKED), k)
