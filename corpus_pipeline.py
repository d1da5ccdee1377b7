"""Turn crawled documents into packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before kept and ``folder`` holds the other tables, and works on all of it.
``run`` writes every stage's result below the shared checkpoint folder and reads
it again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadscope.llm import decontamination, language, near_duplicates, packing, repeated_passages
from loadscope.llm.graphs import sized
from loadscope.llm.jobs import table, tokenizer_path
from loadscope.session import checkpoint_root


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but those in ``ids``, which are worked out once: both their number and the join need them."""
    return docs.join(sized(ids.select("doc_id").distinct().checkpoint()), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a language that the corpus names, and those where none holds half of the words."""
    found = language.identify(docs, language.train(docs))
    return without(docs, found.where((F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < 0.5)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of each class of near-copies, once."""
    classes = near_duplicates.near_duplicate_classes(docs)
    kept = without(docs, classes.where("doc_id != class_id"))
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    once = kept.join(sized(repeated), "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return without(kept, repeated).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut out passages that an older document has too; documents left without text go."""
    passages = repeated_passages.repeated_passages(docs)
    cut = repeated_passages.remove_passages(docs, passages)
    return cut.withColumn("n_chars", F.length("text").cast("long")).where(r"text rlike '\\S'")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without(docs, decontamination.find_items(docs, table(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
