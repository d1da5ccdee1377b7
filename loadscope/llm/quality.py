"""Score how likely a text is of good quality, learnt from labelled documents.

Statistics of the whole text (shares of kinds of characters, word lengths,
repetition) go through random Fourier features, which approximate a Gaussian
kernel.  Each partition sums its part of the normal equations; their ridge
solution gives a raw score, and isotonic regression on rows that the fit did
not see turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.texts import bounded, split_words

#: Kinds of bytes counted: upper case, lower case, digits, space, line feeds, sentence marks, other marks, beyond ASCII.
KINDS = np.full(256, 6)
KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = 0
KINDS[[*b"abcdefghijklmnopqrstuvwxyz"]] = 1
KINDS[[*b"0123456789"]] = 2
KINDS[[*b" \t\r"]] = 3
KINDS[[*b"\n"]] = 4
KINDS[[*b".,;:?'\"-"]] = 5
KINDS[128:] = 7
N_STATISTICS = 13


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; null counts as empty."""
    texts = pc.fill_null(texts, "")
    size = pc.binary_length(texts).to_numpy().astype(np.int64)
    ends = np.cumsum(size)
    kinds = KINDS.astype(np.uint8)[np.frombuffer("".join(texts.to_pylist()).encode("utf-8", "surrogatepass"), np.uint8)]
    counts = np.zeros((len(size), 8))
    for k in range(8):
        total = np.concatenate([[0], np.cumsum(kinds == k)])
        counts[:, k] = total[ends] - total[ends - size]
    numbers, words, offsets = split_words(texts, lower=False)
    n = np.diff(offsets)
    doc = np.repeat(np.arange(len(n)), n)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(doc, flags, len(n)) / np.maximum(n, 1)

    again = np.zeros(len(numbers), bool)
    again[1:] = (numbers[1:] == numbers[:-1]) & (doc[1:] == doc[:-1])
    key = np.sort(doc * (len(words) + 1) + numbers)
    distinct = np.bincount(key[np.append(True, key[1:] != key[:-1])] // (len(words) + 1), minlength=len(n)) if len(key) else np.zeros(len(n))
    letters = pc.match_substring_regex(words, r"\p{L}").to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(words).to_numpy()
    upper = pc.utf8_is_upper(words).to_numpy(zero_copy_only=False) & (lengths > 1)
    return np.column_stack(
        [
            np.sqrt(counts / np.maximum(size, 1)[:, None])[:, [0, 2, 4, 5, 6, 7]],
            np.log1p(n),
            share(lengths[numbers].astype(float)) / 5,
            np.sqrt(share(upper[numbers])),
            np.sqrt(share(~letters[numbers])),
            np.sqrt(share(again)),
            distinct / np.maximum(n, 1),
            np.log1p(counts[:, 6]),
        ]
    )


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    levels: np.ndarray  # raw scores, rising
    chances: np.ndarray  # their probabilities

    def features(self, x: np.ndarray) -> np.ndarray:
        z = np.cos(((x - self.center) / self.scale) @ self.waves + self.phase) * np.sqrt(2 / len(self.phase))
        return np.column_stack([np.ones(len(z)), z])

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(x) @ self.weights, self.levels, self.chances), 0, 1)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising step values that fit ``y`` best in squares: neighbours that fall are pooled.  Equal ``x`` share one value."""
    levels, at = np.unique(x, return_inverse=True)
    blocks: list[list[float]] = []  # mean, weight, levels in it
    for mean, weight in zip(np.bincount(at, y) / np.bincount(at), np.bincount(at), strict=True):
        blocks.append([mean, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, weight, n = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * weight) / (last[1] + weight)
            last[1] += weight
            last[2] += n
    return levels, np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, features: int = 256, width: float = 3.0, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Fit on ``text`` of ``docs`` and ``quality`` (0 or 1) of ``labels``, joined by ``doc_id``.

    Up to ``sample`` labelled documents are used, those with the smallest hashes
    of their ids; every fifth of them only for the calibration.  Rows with a
    null label are left out.  Without labelled rows every score is 0.5.
    """
    spark = docs.sparkSession
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("held", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            x = statistics(batch.column("text"))
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch.column("quality"), batch.column("held")], ["x", "quality", "held"])

    # At most `sample` short rows of numbers, kept so that the texts are read once.
    measured = rows.select("text", "quality", "held").mapInArrow(measure, "x array<double>, quality double, held boolean").checkpoint()
    parts = [f(F.col("x")[i]).alias(f"{n}{i}") for i in range(N_STATISTICS) for n, f in (("mean", F.avg), ("std", F.stddev_pop))]
    spread = measured.agg(*parts).first()
    random = np.random.default_rng(seed)
    model = QualityModel(
        center=np.array([spread[f"mean{i}"] or 0.0 for i in range(N_STATISTICS)]),
        scale=np.array([max(spread[f"std{i}"] or 0.0, 1e-3) for i in range(N_STATISTICS)]),
        waves=random.normal(size=(N_STATISTICS, features)) / width,
        phase=random.uniform(0, 2 * np.pi, features),
        weights=np.zeros(features + 1),
        levels=np.array([0.0]),
        chances=np.array([0.5]),
    )

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.features(np.array(batch.column("x").to_pylist()))
                total += z.T @ np.column_stack([z, batch.column("quality").to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    # As many partitions as the bounded sample needs, each giving one matrix.
    sums = measured.where("not held").select("x", "quality").coalesce(8).mapInArrow(equations, "part binary").collect()
    total = sum((np.frombuffer(r.part).reshape(features + 1, features + 2) for r in sums), np.zeros((features + 1, features + 2)))
    if total[0, 0]:
        model.weights = np.linalg.solve(total[:, :-1] + ridge * total[0, 0] / features * np.eye(features + 1), total[:, -1])
        rest = measured.where("held").select("x", "quality").toPandas()
        if len(rest):
            raw = model.features(np.array(rest.x.tolist())) @ model.weights
            model.levels, model.chances = isotonic(raw, rest.quality.to_numpy())
        else:
            model.levels = model.chances = np.array([0.0, 1.0])
    return model


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text, one row for each row.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is scored as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(statistics(batch.column("text"))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, "doc_id long, score double")
