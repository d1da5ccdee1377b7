"""Label the languages of texts, word by word.

A model holds the trigram frequencies of each language and the scripts it is
written in.  For every word, its script leaves some languages as candidates and
its trigrams score them; Viterbi decoding with a penalty for each switch then
labels whole spans of one language, also in mixed texts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import bounded, split_words

#: First code points of the script ranges told apart, each up to the next; 0 marks characters of none of them.
SCRIPT_STARTS = {
    0x0000: 0, 0x0041: 1, 0x005B: 0, 0x0061: 1, 0x007B: 0, 0x00AA: 1, 0x00AB: 0, 0x00BA: 1, 0x00BB: 0, 0x00C0: 1, 0x0300: 0,
    0x0370: 2, 0x0400: 3, 0x0530: 4, 0x0590: 5, 0x0600: 6, 0x0700: 0, 0x0900: 7, 0x0980: 8, 0x0E00: 9, 0x0E80: 0, 0x10A0: 10,
    0x1100: 11, 0x1200: 0, 0x1E00: 1, 0x1F00: 2, 0x2000: 0, 0x3040: 12, 0x3100: 0, 0x3400: 13, 0xA000: 0, 0xAC00: 11, 0xD7B0: 0,
}
#: Script of all other letters.
OTHER_LETTERS = 14
N_SCRIPTS = 15
BUCKETS = 1 << 15
UNKNOWN = "und"
RESULT = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,first_word:int,n_words:int>>"


@dataclass
class LanguageModel:
    """``weights``: log frequency of each trigram bucket by language; ``scripts``: which languages use which script."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


@functools.cache
def _scripts() -> np.ndarray:
    """Script of every code point; 0 marks only characters that are not letters."""
    starts = np.array(list(SCRIPT_STARTS))
    found = np.repeat(np.array(list(SCRIPT_STARTS.values()), np.uint8), np.diff(np.append(starts, 0x110000)))
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    found[letters & (found == 0)] = OTHER_LETTERS
    found[~letters] = 0
    return found


def _trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram buckets of all words with a mark before and after each, where each word's begin, and each word's script."""
    marked = "".join(f"\x02{w}\x03" for w in words.to_pylist())
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    begins = np.flatnonzero(codes == 2)
    buckets = codes * np.uint64(0x9E3779B1)
    buckets[:-1] += codes[1:] * np.uint64(0x85EBCA77)
    buckets[:-2] += codes[2:] * np.uint64(0xC2B2AE3D)
    buckets = ((buckets ^ (buckets >> np.uint64(15))) % np.uint64(BUCKETS)).astype(np.int64)
    # The one starting at the mark after a word would reach into the next.
    buckets[np.append(begins[1:], len(codes)) - 1] = BUCKETS
    script = _scripts()[codes.astype(np.int64)]
    return buckets, begins, np.maximum.reduceat(script, begins) if len(begins) else script


def train(docs: DataFrame, per_language: int = 1000) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of up to ``per_language`` documents of each language.

    Those with the smallest hashes of ``doc_id`` are taken, and rows whose text
    or language is null are left out.  Without any the model knows no language.
    """
    known = docs.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    # At most per_language ids of each language.
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"], "left_semi")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                numbers, words, _ = split_words(batch.column("text").take(pa.array(np.flatnonzero(langs == lang))))
                if not len(numbers):
                    continue
                buckets, begins, script = _trigrams(words)
                times = np.bincount(numbers, minlength=len(words))
                total = totals.setdefault(lang, np.zeros(BUCKETS + 1 + N_SCRIPTS))
                lengths = np.diff(np.append(begins, len(buckets)))
                total[: BUCKETS + 1] += np.bincount(buckets, np.repeat(times, lengths), BUCKETS + 1)
                total[BUCKETS + 1 :] += np.bincount(script, times, N_SCRIPTS)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])], ["lang", "bucket", "n"])

    rows = sample.mapInArrow(count, "lang string, bucket long, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(rows.lang))
    counts = np.zeros((BUCKETS + 1 + N_SCRIPTS, len(languages)))
    counts[rows.bucket.to_numpy(), rows.lang.map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=np.int64)] = rows.n
    trigrams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS + 1 :]
    weights = np.vstack([np.log(trigrams / trigrams.sum(axis=0)), np.zeros((1, len(languages)))])
    allowed = scripts >= 0.01 * scripts[1:].sum(axis=0)
    allowed[0] = True
    return LanguageModel(languages, weights.astype(np.float32), allowed)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word; a switch within a text costs ``penalty``.  All texts advance together, word by word."""
    n = np.diff(offsets)
    order = np.argsort(-n, kind="stable")
    begin, lengths = offsets[:-1][order], n[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # texts longer than each step
    stay = np.zeros(scores.shape, bool)
    switch = np.zeros(len(scores), np.int16)
    best = np.zeros((len(n), scores.shape[1]), np.float32)
    labels = np.zeros(len(scores), np.int16)
    for t in range(longest):
        k = active[t]
        at, held = begin[:k] + t, best[:k]
        if t:
            top = held.argmax(axis=1)
            other = held[np.arange(k), top][:, None] - penalty
            stay[at] = held >= other
            switch[at] = top
            held = np.maximum(held, other)
        best[:k] = held + scores[at]
    state = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        k = active[t]
        at = begin[:k] + t
        labels[at] = state[:k]
        if t:
            state[:k] = np.where(stay[at, state[:k]], state[:k], switch[at])
    return labels


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Language of every whole text, and its spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and rows
    come back one for one.  ``lang_pred`` is the language of most letter-bearing
    words and ``score`` their share.  A text that is null or has no letter,
    or any text if the model knows no language, gets ``und``,
    score 0 and no spans.  Equal counts go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        size = len(m.languages)
        names = np.array([*m.languages, UNKNOWN], dtype=object)
        for batch in bounded(batches, "text"):
            numbers, words, offsets = split_words(batch.column("text"))
            docs_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            if len(numbers) and size:
                buckets, begins, script = _trigrams(words)
                score = np.add.reduceat(m.weights[buckets], begins)
                score = np.where(m.scripts[script], score, score.min() - 50)
                score[script == 0] = 0
                labels = viterbi(score.astype(np.float32)[numbers], offsets, penalty)
                lettered = script[numbers] > 0
            else:
                labels, lettered = np.zeros(len(numbers), np.int16), np.zeros(len(numbers), bool)
            counts = np.bincount(docs_of[lettered] * max(size, 1) + labels[lettered], minlength=(len(offsets) - 1) * max(size, 1))
            counts = counts.reshape(len(offsets) - 1, -1)
            total = counts.sum(axis=1)
            chosen = np.where(total > 0, counts.argmax(axis=1), size)
            new = np.ones(len(labels), bool)
            new[1:] = (labels[1:] != labels[:-1]) | (docs_of[1:] != docs_of[:-1])
            new &= total[docs_of] > 0
            first = np.flatnonzero(new)
            last = np.minimum(np.append(first[1:], len(labels)), offsets[1:][docs_of[first]])
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[first]], pa.string()), pa.array((first - offsets[docs_of[first]]).astype(np.int32)), pa.array((last - first).astype(np.int32))],
                ["lang", "first_word", "n_words"],
            )
            bounds = np.concatenate([[0], np.cumsum(np.bincount(docs_of[first], minlength=len(offsets) - 1))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[chosen], pa.string()), pa.array(counts.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(bounds), spans)],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(label, RESULT)
