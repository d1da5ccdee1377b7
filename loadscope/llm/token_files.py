"""Token ids of documents as compressed binary records with an offset index.

A written folder holds two Parquet tables:

``dictionary``
    One row: the zstandard dictionary, its hash and the width of an id in bytes.
``blocks``
    Runs of documents in ascending ``doc_id`` order.  ``payload`` holds one
    zstandard frame per document, one after another; ``offsets`` tells where
    each begins and ends, so one short document is read without the others.
    ``shard`` numbers the writing tasks in key order, ``start`` counts the
    shard's ids before the block, and ``dictionary_hash`` names the dictionary.

Spark's own writer commits the files, so a lost executor leaves no part of one,
and any file system that Spark can write to will do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import bounded
from loadscope.llm.tokens import load_tokenizer, shared_encoder

BLOCKS = (
    "shard int, start long, doc_ids array<long>, n_tokens array<long>, offsets array<long>, "
    "payload binary, dictionary_hash string"
)
RECORDS = "shard int, doc_id long, start_in_shard long, ids binary"


def train_dictionary(docs: DataFrame, content, width: int, sample: int, size: int) -> bytes:
    """A dictionary of about ``size`` bytes, trained on the ids of ``sample`` documents.

    The documents are those with the smallest hashes of their ids.  Of each, the
    first 16 kB of ids are used.  With too few documents the dictionary is
    empty, and frames are compressed without one.
    """

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(content.value)
        for batch in bounded(batches, "text"):
            ids = [i.astype(f"<u{width}").tobytes()[:16384] for i in encoder.encode(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    samples = sorted(r.ids for r in rows.limit(2 * sample).mapInArrow(serialized, "ids binary").collect() if r.ids)
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0, sample: int = 1000, dictionary_size: int = 65536, block_bytes: int = 1 << 20
) -> None:
    """Write the token ids of every document, each with ``end_id`` after it, into a new ``folder``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    or empty text has its end token alone.  Repeated rows are all written, and
    null ids come first.  An empty table gives a folder without blocks.
    """
    spark = docs.sparkSession
    content = load_tokenizer(spark, tokenizer_path)
    vocabulary = shared_encoder(content.value).tokenizer.get_vocab_size()
    width = 2 if max(vocabulary, end_id + 1) <= 1 << 16 else 4
    dictionary = train_dictionary(docs, content, width, sample, dictionary_size)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, bytearray(dictionary), width)], "hash string, dictionary binary, width int").coalesce(1).write.parquet(f"{folder}/dictionary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(content.value), TaskContext.get().partitionId()
        packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        start, ids, counts, frames, held = 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal start, held
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            row = {"shard": shard, "start": start, "doc_ids": ids, "n_tokens": counts, "offsets": offsets, "payload": b"".join(frames), "dictionary_hash": digest}
            made = pa.RecordBatch.from_pylist([row], schema=block_schema)
            start += sum(counts)
            held = 0
            for x in (ids, counts, frames):
                x.clear()
            return made

        for batch in bounded(batches, "text"):
            for doc, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                found = np.append(found, np.uint32(end_id))
                ids.append(doc)
                counts.append(len(found))
                frames.append(packer.compress(found.astype(f"<u{width}").tobytes()))
                held += len(frames[-1])
                if held >= block_bytes:
                    yield block()
        if ids:
            yield block()

    longs = pa.list_(pa.int64())
    block_schema = pa.schema(
        [("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", longs), ("n_tokens", longs), ("offsets", longs), ("payload", pa.binary()), ("dictionary_hash", pa.string())]
    )
    in_order = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    in_order.mapInArrow(encode, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a written folder: doc_id, start (ids of all documents before it) and ids (unsigned 32-bit, little-endian)."""
    (stored,) = spark.read.parquet(f"{folder}/dictionary").collect()
    dictionary, width, digest = bytes(stored.dictionary), stored.width, stored.hash

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                if block["dictionary_hash"] != digest:
                    raise ValueError(f"block written with dictionary {block['dictionary_hash']}, folder holds {digest}")
                ends = block["offsets"]
                frames = (block["payload"][a:b] for a, b in zip(ends, ends[1:], strict=False))
                ids = [np.frombuffer(opener.decompress(f), f"<u{width}").astype("<u4").tobytes() for f in frames]
                counts = np.array(block["n_tokens"])
                starts = block["start"] + np.cumsum(counts) - counts
                columns = [pa.array([block["shard"]] * len(ids), pa.int32()), pa.array(block["doc_ids"], pa.int64()), pa.array(starts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["shard", "doc_id", "start_in_shard", "ids"])

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # One row per shard, that is per writing task.
    sizes = blocks.groupBy("shard").agg(F.sum(F.expr("aggregate(n_tokens, 0L, (a, b) -> a + b)")).alias("n"))
    before = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (
        blocks.mapInArrow(decode, RECORDS)
        .join(F.broadcast(before), "shard")
        .select("doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "ids")
    )
