"""Find benchmark items inside long documents, with DataFrame functions only.

Jaccard similarity can't find a short item in a long text, so the search is for
containment: the share of the item's five-word shingles that the text has.

Items are partitioned by size, in powers of two.  Of each, the smallest hashes
of its shingles are its MinHash sketch; a partition's upper size bound decides
how many, so that a text which has the wanted share of an item must have one of
them.  Texts are probed with the sketches, and what they hit is verified by the
exact containment.  No item above the threshold can be missed.

Words are runs of letters and digits, in lower case, so neither punctuation nor
line breaks hide an item.  In scripts without spaces each letter is a word.  A
text of under five words has one shingle, all of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadscope.llm.graphs import sized

WIDTH = 5
#: Letters of scripts that put no spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def word_list(text: str) -> Column:
    lower = F.lower(text)
    spaced = F.when(F.rlike(lower, F.lit(UNSPACED)), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def shingle_at(words: str, at: Column) -> Column:
    """Hash of the five words from position ``at`` on, or of fewer at the end."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(WIDTH)))


def shingle_rows(texts: DataFrame, key: str) -> DataFrame:
    """``key`` and ``shingle``: a row for every shingle of every text."""
    words = texts.select(key, word_list("text").alias("words")).where(F.size("words") > 0)
    return words.select(key, "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - WIDTH, F.lit(0)))).alias("at")).select(
        key, shingle_at("words", F.col("at")).alias("shingle")
    )


def find_items(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shingles`` of the item and its ``containment`` in the document, where it is ``containment`` or more.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  Texts and items that are null or have
    no words match nothing, and an item of under five words only a text of the
    same words: so few occur anywhere.  Rows that share an id count as one document or item; rows without an id are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    shingles = shingle_rows(items.where("item_id is not null"), "item_id").distinct()
    sizes = shingles.groupBy("item_id").agg(F.count("*").alias("n_shingles"), F.sort_array(F.collect_list("shingle")).alias("in_order"))
    sizes = sizes.checkpoint()  # an item is short, and read for both steps
    # The partition of items with 2^p to 2^(p+1) - 1 shingles.
    bound = F.pow(F.lit(2.0), F.floor(F.log2("n_shingles")) + 1) - 1
    sketch = F.slice("in_order", F.lit(1), F.floor(bound * (1 - containment) + 1e-9).cast("int") + 1)
    probes = sizes.select(F.explode(sketch).alias("shingle")).distinct()
    found = shingle_rows(docs, "doc_id").join(sized(probes), "shingle", "left_semi").select("doc_id").distinct().checkpoint()

    own = sizes.select("item_id", "n_shingles", F.explode("in_order").alias("shingle"))
    texts = docs.join(sized(found), "doc_id", "left_semi")
    common = shingle_rows(texts, "doc_id").join(sized(own), "shingle").distinct()
    share = F.count("*") / F.col("n_shingles")
    return common.groupBy("doc_id", "item_id", "n_shingles").agg(share.alias("containment")).where(F.col("containment") >= containment - 1e-9)
