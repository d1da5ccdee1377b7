"""Classes of near-copies among documents of any number.

1. Texts with the same words are one; the least ``doc_id`` stands for them.
2. ProbMinHash: each distinct shingle of a text arrives at signature slots as a
   Poisson process, until no later arrival can win a slot.  All have the same
   rate, however often they occur, so two slots agree with the Jaccard
   similarity of the texts' sets of shingles.
3. Slots are banded.  Documents that share a band are linked to the least of
   them, and the linked ones form candidate groups.
4. Every pair within a candidate group is verified by the exact Jaccard
   similarity of its shingle sets.  Large groups are dealt out as pairs of
   blocks, so no task holds a whole one, and each task returns only as many
   links as it has documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.llm.graphs import components, sized
from loadscope.llm.texts import bounded, hashed, lists, mixed, shingle_hashes, split_words

SKETCH = "doc_id long, print_a long, print_b long, bands array<long>"


def distinct_shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text (48 bits of their hashes), and each one's text."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    keys = np.sort((text.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first] & np.uint64((1 << 48) - 1), (keys[first] >> np.uint64(48)).astype(np.int64)


def prob_minhash(elements: np.ndarray, weights: np.ndarray, text: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """The winning element of each of ``slots`` (a power of two) signature slots for each text.

    An element visits every slot once, in an order of its own, at the arrival
    times of a Poisson process of rate ``weights``.  It stops once its next
    arrival is later than the latest winner of its text.
    """
    best = np.full(n_texts * slots, np.inf)
    winner = np.zeros(n_texts * slots, np.uint64)
    own = mixed(elements + np.uint64(1))
    start, step = (own % np.uint64(slots)).astype(np.int64), ((own >> np.uint64(32)) % np.uint64(slots)).astype(np.int64) | 1
    time = np.zeros(len(elements))
    for i in range(slots):
        chance = ((mixed(own + np.uint64(i + 1)) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53
        time = time - np.log(chance) / weights * (slots / (slots - i))
        slot = text * slots + ((start + i * step) & (slots - 1))
        early = np.flatnonzero(time < best[slot])
        at, when = slot[early], time[early]
        np.minimum.at(best, at, when)
        won = when == best[at]
        winner[at[won]] = elements[early[won]]
        active = time < best.reshape(n_texts, slots).max(axis=1)[text]
        if not active.any():
            break
        elements, weights, text, own, start, step, time = (x[active] for x in (elements, weights, text, own, start, step, time))
    return winner.reshape(n_texts, slots)


def sketch(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Fingerprints of each text's words, and its band hashes (none for a text without words)."""
    odd = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    salt = mixed(np.arange(1, bands + 1, dtype=np.uint64) << np.uint64(20))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 2 << 20):
            numbers, words, offsets = split_words(batch.column("text"))
            codes = hashed(words)[numbers]
            n = np.diff(offsets)
            place = mixed((np.arange(len(codes)) - np.repeat(offsets[:-1], n) + 1).astype(np.uint64))
            prints = []
            for part in (mixed(codes ^ place), mixed(codes + place * np.uint64(3))):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part, dtype=np.uint64)])
                prints.append(pa.array((total[offsets[1:]] - total[offsets[:-1]]).view(np.int64)))
            elements, text = distinct_shingles(*shingle_hashes(codes, offsets))
            winners = prob_minhash(elements, np.ones(len(elements)), text, len(n), bands * rows).reshape(len(n), bands, rows)
            keys = mixed((winners * odd).sum(axis=2, dtype=np.uint64) + salt).view(np.int64)[n > 0]
            bounds = np.concatenate([[0], np.cumsum((n > 0) * bands)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *prints, lists(keys.ravel(), bounds)], ["doc_id", "print_a", "print_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(make, SKETCH)


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set, the first of those it is connected with by Jaccard similarities of ``similarity`` or more."""
    k = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, codes, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(k), sizes)
    shared = times[codes] > 1  # the others add to no intersection
    owner, column = owner[shared], np.unique(codes[shared], return_inverse=True)[1]
    common = np.zeros((k, k), np.float32)
    width = max(64, (4 << 20) // k)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((k, min(width, int(column[b - 1]) - begin + 1)), np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        common += part @ part.T
    near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(near, True)
    label = np.arange(k)
    while True:
        new = np.where(near, label, k).min(axis=1)
        if (new == label).all():
            return label
        label = new


def verified_links(docs: DataFrame, groups: DataFrame, similarity: float, block: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the documents of each candidate group which verified pairs connect."""
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    total = groups.count()
    # Groups of up to `block` documents share bins of about as many; larger ones are cut into blocks, and each pair of blocks meets.
    bins = total // block + 1
    n_blocks = F.ceil(F.col("n") / (block // 2))
    dealt = groups.join(sizes, "component").select(
        F.col("id").alias("doc_id"),
        "component",
        F.when(F.col("n") > block, n_blocks).otherwise(1).cast("int").alias("blocks"),
    )
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).checkpoint()
    members = docs.select("doc_id", "text").join(sized(dealt), "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            numbers, words, offsets = split_words(batch.column("text"))
            elements, text = distinct_shingles(*shingle_hashes(hashed(words)[numbers], offsets))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            short = elements.astype("<u4")
            sets = [np.unique(short[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "component", "blocks", "own")), pa.array(sets, pa.binary())], ["doc_id", "component", "blocks", "own", "shingles"])

    sets = members.select("doc_id", "component", "blocks", "own", "text").mapInArrow(cut, "doc_id long, component long, blocks int, own int, shingles binary")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.expr("filter(sequence(0, blocks - 1), x -> x != own)")))
    met = sets.withColumn("other", other).select(
        "doc_id",
        "component",
        "shingles",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("place"),
        F.least("own", "other").alias("low"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("own", "other")).alias("high"),
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, component = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
        shingles = table.column("shingles").to_pylist()
        order = np.lexsort((ids, component))
        a, b = [], []
        for part in np.split(order, np.flatnonzero(np.diff(component[order])) + 1):
            if len(part) > 1:
                label = linked([np.frombuffer(shingles[i], "<u4") for i in part], similarity)
                far = label != np.arange(len(part))
                a.append(ids[part[far]])
                b.append(ids[part[label[far]]])
        empty = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or empty), "b": np.concatenate(b or empty)})

    return met.groupBy("place", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 32, rows: int = 8, block: int = 512) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id among the document's near-copies, for each document.

    Two documents are near-copies if the Jaccard similarity of their sets of
    five-word shingles is at least ``similarity``; classes are what such pairs
    connect.  With 32 bands of 8 slots, a pair of similarity 0.8 becomes a
    candidate with a chance of 0.997.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text, or one without words, is a class of its own.  Rows that share an id
    count as one document; rows without an id are left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = sketch(docs, bands, rows).checkpoint()
    prints = ["print_a", "print_b"]
    worded = sketches.where(F.size("bands") > 0)
    keys = worded.groupBy(*prints).agg(F.min("doc_id").alias("id"), F.any_value("bands").alias("bands")).select("id", F.explode("bands").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select("key", "hub")
    candidates = keys.join(hubs, "key").where("id != hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct()
    groups = components(candidates).checkpoint()
    links = verified_links(docs, groups, similarity, block)
    copies = worded.groupBy(*prints).agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("last")).where("least < last").drop("last")
    same = worded.select("doc_id", *prints).join(copies, prints).select(F.col("doc_id").alias("a"), F.col("least").alias("b")).where("a != b")
    classes = components(links.union(same))
    return sketches.select("doc_id").distinct().join(classes.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("class_id"))
