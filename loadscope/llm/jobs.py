"""Every operator applied to its whole table: ``(spark, folder) -> DataFrame``.

``folder`` holds the ``*.parquet`` tables.  The tokenizer file is
``byte_bpe_50k.json`` in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadscope.llm import centroids, decontamination, fingerprints, labelled_pages, language, main_text, near_duplicates, neighbours, packing, quality, repeated_passages, token_files
from loadscope.session import checkpoint_root


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(n: int):
    """A fixed fold of each document, 0 to n - 1, for held-out tests."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-copies that each document belongs to."""
    return near_duplicates.near_duplicate_classes(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model learnt from two thirds of them."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(fold(3) != 1))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model learnt from three quarters of the labels."""
    docs = table(spark, folder, "documents")
    model = quality.train(docs, table(spark, folder, "labels").where(fold(4) != 2))
    found = quality.score(docs, model)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    model = main_text.train(labelled_pages.labelled_pages())
    found = main_text.extract_main_text(table(spark, folder, "pages"), model)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, and how much of each item is there."""
    return decontamination.find_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def repeated_passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an older document has too."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack_documents(table(spark, folder, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as binary records, read them back, and digest each."""
    target = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(table(spark, folder, "documents"), target, tokenizer_path())
    found = token_files.read_token_files(spark, target)
    return found.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    return fingerprints.fingerprint_groups(table(spark, folder, "documents"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every vector, with a digest of the cluster's centroid."""
    assigned, clusters = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    clusters = clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"),
    )
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
