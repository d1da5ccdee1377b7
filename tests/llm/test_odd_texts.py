"""Texts, items and addresses of unusual form, made up for the test."""

import datetime as dt
import random

import pyarrow as pa
import pytest

from loadscope.llm import decontamination, language, texts, url_filters


def test_only_letters_have_a_language(spark):
    learnt = spark.createDataFrame([(1, "the cat sat on the mat", "en"), (2, "die Katze sass auf der Matte", "de")], "doc_id long, text string, lang string")
    texts = ["3 \u00d7 4 = 12", "\u00f7", "\u0661\u0662\u0663", "!?", "the mat"]
    found = language.identify(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), language.train(learnt))
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["und"] * 4 + ["en"]


def test_repeated_slashes_do_not_hide_a_path(spark):
    day = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame([("bad.example/good", "block", day), ("other.example//a//b/", "block", day)], "pattern string, verdict string, dated timestamp")
    urls = ["http://bad.example//good/one", "http://bad.example/good", "http://bad.example//goods", "http://other.example/a///b/c"]
    captures = spark.createDataFrame([(i, u, day) for i, u in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    assert {r.page_id: r.blocked for r in url_filters.judge_captures(captures, entries).collect()} == {0: True, 1: True, 2: False, 3: True}


def plain_words(text):
    """Runs of letters and digits; Chinese letters stand alone."""
    spaced = "".join(f" {c} " if "\u4e00" <= c <= "\u9fff" else c if c.isalnum() else " " for c in (text or "").lower())
    return spaced.split()


def plain_shingles(text):
    words = plain_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_benchmark_items_against_every_pair(spark):
    draw = random.Random(11)
    word = lambda: draw.choice(["alpha", "beta", "gamma", "delta", "\u00e9t\u00e9", "7"]) + str(draw.randrange(30))
    items = [" ".join(word() for _ in range(n)) for n in (5, 6, 9, 20, 60)] + ["What is it?", "one", "\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed", "", None]
    docs = ["what is IT", "well what is it", "one", None, "", "\u4ed6\u8bf4\u4eca\u5929\u5929\u6c14\u5f88\u597d\u6211\u4eec\u53bb\u516c\u56ed\u5427"]
    for item in items[:5]:
        words = item.split()
        for changes in range(4):
            some = list(words)
            for i in draw.sample(range(len(some)), changes):
                some[i] = word()
            docs.append(", ".join([word() for _ in range(40)] + some + [word() for _ in range(40)]))
    table = lambda rows, name: spark.createDataFrame(list(enumerate(rows)), f"{name} long, text string")
    want = {}
    for i, doc in enumerate(docs):
        for j, item in enumerate(items):
            own = plain_shingles(item)
            share = len(own & plain_shingles(doc)) / len(own) if own else 0
            if share >= 0.8:
                want[i, j] = share
    got = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_items(table(docs, "doc_id"), table(items, "item_id")).collect()}
    assert got == pytest.approx(want) and {(0, 5), (2, 6), (5, 7)} <= want.keys() and (1, 5) not in want


def test_rows_reach_python_in_small_batches(spark):
    def size(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before, rows = spark.conf.get(name), spark.range(0, 2000, 1, 1).selectExpr("repeat('made up ', 1000) as text")
    with texts.small_batches(spark, 1 << 20):
        sizes = [r.size for r in rows.mapInArrow(size, "size long").collect()]
    assert len(sizes) > 10 and max(sizes) < 2 << 20
    assert spark.conf.get(name) == before
