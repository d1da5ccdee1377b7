"""SimHash fingerprints of texts, and the groups that small differences between them connect.

Candidates come from covering hashing.  Every bit of a fingerprint has a
non-zero code of ``radius + 1`` bits, and each non-zero vector of that length
gives one table, whose mask keeps the bits with a code of odd overlap with it.
The codes of ``radius`` differing bits leave at least one vector that overlaps
none of them oddly, so two fingerprints within the radius agree under some
mask: no pair is missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from loadscope.llm.graphs import components, sized
from loadscope.llm.texts import bounded

BITS = 64
#: How often a crowded bucket may be split; ten bits or so are then free.
LEVELS = 3
SPACE = re.compile(rb"[\x20\x09-\x0D]")


def shingles(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """Three-word shingles of a text, repeats included, for about ``size`` bytes of it at a time.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A text of one or two words is a single shingle.
    """
    kept, at, short = [], 0, True
    while at < len(text):
        gap = SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        words = kept + text[at:end].lower().split()
        if len(words) > 2:
            short = False
            yield [b" ".join(three) for three in zip(words, words[1:], words[2:], strict=False)]
        kept, at = words[-2:], end
    if short and kept:
        yield [b" ".join(kept)]


def simhash(text: bytes, seed: int = 42) -> int:
    """Each bit is set if over half of the shingles' hashes have it; zero for a text without words."""
    counts, total = np.zeros(BITS, np.int64), 0
    for some in shingles(text):
        hashes = np.frombuffer(b"".join([xxh64_digest(s, seed) for s in some]), np.uint8)
        counts += np.unpackbits(hashes).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
        total += len(some)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``print``, the 64 bits of :func:`simhash` as a long, for each row."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
            prints = pa.array([simhash(t.as_py()) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), prints], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(make, "doc_id long, print long")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """One mask per table; each level gives the bits their codes in another order."""
    vectors = range(1, 2 ** (radius + 1))
    order = np.random.default_rng(level).permutation(BITS).tolist()
    code = {bit: vectors[i % len(vectors)] for i, bit in enumerate(order)}
    masks = [sum(1 << bit for bit in range(BITS) if (code[bit] & v).bit_count() % 2) for v in vectors]
    return [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]


def linked(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the first of those that differences of up to ``radius`` bits connect it with."""
    prints = prints.view(np.uint64)  # of a negative number, bitwise_count counts the absolute value's bits
    label = np.arange(len(prints))
    left = label
    while len(left):
        first, reached, left = left[0], left[:1], left[1:]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            step = max(1, (1 << 22) // len(left))
            for i in range(0, len(reached), step):
                near |= (np.bitwise_count(prints[reached[i : i + step], None] ^ prints[left]) <= radius).any(axis=0)
            reached, left = left[near], left[~near]
            label[reached] = first
    return label


def links(prints: DataFrame, radius: int, crowd: int) -> DataFrame:
    """Pairs (``a``, ``b``) of ids that connect all fingerprints within ``radius`` bits of each other.

    ``prints`` holds distinct fingerprints (``id``, ``print``).  Those that agree
    under a mask share a bucket.  A bucket of over ``crowd`` fingerprints is
    split by another set of tables, which misses no pair either.  Each level
    leaves about half as many bits free, so after the last no bucket can be large.
    """
    key = ["mask", "value"]
    rows, small = prints.withColumn("mask", F.lit(0).cast("long")), []
    for level in range(LEVELS):
        masks = F.explode(F.array(*[F.col("mask").bitwiseOR(F.lit(m)) for m in covering_masks(radius, level)]))
        rows = rows.select("id", "print", masks.alias("mask"))
        rows = (rows.distinct() if level else rows).withColumn("value", F.col("print").bitwiseAND(F.col("mask")))
        if level == LEVELS - 1:
            break
        crowded = rows.groupBy(*key).count().where(F.col("count") > crowd).select(*key).checkpoint()
        if crowded.isEmpty():
            break
        crowded = sized(crowded)
        small.append(rows.join(crowded, key, "left_anti").select(*rows.columns))
        rows = rows.join(crowded, key, "left_semi").select("id", "print", "mask")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.zeros((4, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch:
                kept = np.hstack([kept, [batch.column(c).to_numpy() for c in (*key, "id", "print")]])
            ends = np.append(np.flatnonzero((kept[:2, 1:] != kept[:2, :-1]).any(axis=0)) + 1, kept.shape[1])
            if batch:  # the last bucket may go on in the next batch
                ends = ends[:-1]
            starts = np.append(0, ends)[: len(ends)]
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in np.flatnonzero(ends - starts > 1):
                ids, found = np.ascontiguousarray(kept[2:, starts[i] : ends[i]])
                label = linked(found, radius)
                far = label != np.arange(len(label))
                a.append(ids[far])
                b.append(ids[label[far]])
            kept = kept[:, ends[-1] if len(ends) else 0 :]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    buckets = reduce(DataFrame.union, [*small, rows]).select(*key, "id", "print")
    return buckets.repartition(*key).sortWithinPartitions(*key).mapInArrow(compare, "a long, b long").distinct()


def fingerprint_groups(docs: DataFrame, radius: int = 3, crowd: int = 1 << 16) -> DataFrame:
    """``doc_id``, its ``fingerprint`` in 16 hex digits, and ``component_id`` for each document.

    Fingerprints of up to ``radius`` differing bits are linked; the component is
    the least ``doc_id`` that links lead to, the document's own included.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null texts
    and those without words have the fingerprint zero and are linked like any
    other.  Repeated rows are each returned; rows without an id are left out.
    """
    prints = fingerprints(docs.where("doc_id is not null")).checkpoint()
    least = prints.groupBy("print").agg(F.min("doc_id").alias("id")).checkpoint()
    found = components(links(least, radius, crowd))
    roots = least.join(found, "id", "left").select("print", F.coalesce("component", "id").alias("component_id"))
    hexed = F.lpad(F.lower(F.hex("print")), BITS // 4, "0").alias("fingerprint")
    return prints.join(sized(roots), "print").select("doc_id", hexed, "component_id")
