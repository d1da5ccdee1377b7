"""Words and shingles of many texts at once, as flat NumPy arrays.

A *word* is a run of characters between white space, in lower case.  A
*shingle* is five words in a row; a text of one to four words has one shingle,
all of its words; a null or blank text has none.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SHINGLE_WORDS = 5


def release_memory() -> None:
    """Give freed memory back to the system: a worker that waits for its next task may hold much of it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Let jobs that run inside send rows to Python in batches of about ``size`` bytes.

    Spark's own limit is many times that, and each task holds a batch twice: in
    the executor and in its Python worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, size)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def bounded(batches: Iterator[pa.RecordBatch], column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``size`` bytes in each.

    A text longer than that stays whole, in a batch of its own.  Memory left over
    from earlier tasks is released before the first batch and after the last.
    """
    release_memory()
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = total[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(total, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end
    release_memory()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that their order is random."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def split_words(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Number of each word in the list of distinct words, that list, and where each text's words begin and end."""
    texts = pc.utf8_trim_whitespace(pc.fill_null(texts, ""))
    lists = pc.utf8_split_whitespace(pc.utf8_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    encoded = pc.dictionary_encode(lists.values.slice(offsets[0], offsets[-1] - offsets[0]))
    offsets -= offsets[0]
    numbers, words = encoded.indices.to_numpy(), encoded.dictionary
    blank = pc.index(words, "").as_py()
    if blank >= 0:
        keep = numbers != blank
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        numbers = numbers[keep]
    return numbers, words, offsets


def hashed(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    return pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False)


def shingles(texts: pa.Array, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in text order, and where each text's shingles begin and end."""
    numbers, distinct, offsets = split_words(texts)
    return shingle_hashes(hashed(distinct)[numbers], offsets, words)


def shingle_hashes(codes: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingles` of words that are hashed already."""
    n = np.diff(offsets)
    count = np.where(n >= words, n - words + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], count)
    end = np.repeat(offsets[1:], count)
    padded = np.concatenate([codes, np.zeros(words, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(words):
        odd = np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1)) & 0xFFFFFFFFFFFFFFFF | 1)
        total += np.where(at + k < end, padded[at + k] * odd, np.uint64(0))
    return mixed(total), bounds


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list for each text from flat values."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values))
