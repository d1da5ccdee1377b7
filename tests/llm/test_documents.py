"""Document operators against brute force on small made-up texts, odd rows included."""

import itertools
import os
import random
import tracemalloc
import zlib

import numpy as np
import pytest

import corpus_pipeline
from loadscope.llm import decontamination, language, near_duplicates, packing, quality, token_files, tokens
from loadscope.llm.jobs import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Names that operators use for columns of their own.
CLASHING = ["ids", "key", "component", "class_id", "cuts", "cut_id", "score", "start", "words", "at", "n", "count"]


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("etaoinshrdlu", k=draw.randint(3, 8))) for _ in range(n)]


def changed(words: list[str], seed: int, n: int) -> list[str]:
    words = list(words)
    for i in random.Random(seed).sample(range(len(words)), n):
        words[i] = f"new{seed}x{i}"
    return words


def table(spark, texts):
    """(id, text) as documents with extra columns whose names clash."""
    df = spark.createDataFrame([(i, t, "en", "made up", len(t or "")) for i, t in texts], SCHEMA)
    return df.selectExpr("*", *[f"'extra' as {c}" for c in CLASHING])


@pytest.fixture(scope="module")
def odd(spark):
    """Null, blank, short, very long, repeated and emoji-only texts, and a repeated row."""
    long = " ".join(prose(1, 60_000))
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, long), (6, "same words here"), (7, "same words here"), (7, "same words here"), (8, "\U0001f600 \U0001f601"), (9, "a  b \n c ")]
    return table(spark, texts)


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, [])


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_classes(texts):
    top = {i: i for i, _ in texts}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    sets = {i: shingles(t) for i, t in texts}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    return {i: root(i) for i in top}


def test_near_duplicates_match_brute_force(spark):
    base = prose(2, 300)
    texts = [(i, " ".join(changed(base, i, i % 5))) for i in range(60)] + [(100 + i, " ".join(prose(100 + i, 80))) for i in range(30)]
    texts += [(200 + i, " ".join(base)) for i in range(40)] + [(300, "short one"), (301, "Short  ONE")]
    got = near_duplicates.near_duplicate_classes(table(spark, texts), block=16)  # small blocks, so that groups are split
    assert {r.doc_id: r.class_id for r in got.collect()} == brute_classes(texts)


def test_near_duplicates_of_odd_rows(odd, none):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(odd).collect()}
    assert got == {i: 6 if i == 7 else i for i in range(1, 10)}
    assert near_duplicates.near_duplicate_classes(none).count() == 0


def test_near_duplicates_with_a_line_repeated_often(spark):
    texts = []
    for i in range(12):
        base = prose(800 + i, 100)
        texts += [(2 * i, " ".join(base)), (2 * i + 1, " ".join(base[:40] + base[28:40] * 1000 + base[40:]))]
    got = near_duplicates.near_duplicate_classes(table(spark, texts))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i - i % 2 for i in range(24)}


def test_minhash_estimates_probability_jaccard():
    draw = np.random.default_rng(0)
    shared, a, b = (draw.integers(1, 1 << 48, n).astype(np.uint64) for n in (300, 60, 60))
    elements = np.concatenate([shared, a, shared, b])
    weights = np.concatenate([np.full(300, 2.0), np.full(60, 1.0)] * 2)
    found = near_duplicates.prob_minhash(elements, weights, np.repeat([0, 1], 360), 2, 4096)
    assert abs((found[0] == found[1]).mean() - 600 / 720) < 0.03


def test_items_are_found_inside_long_texts(spark, odd, none):
    items = [(i, " ".join(prose(500 + i, 20 + 7 * i))) for i in range(6)] + [(7, None), (8, "too short")]
    bench = spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "'x' as shingle", "'x' as doc_id")
    hidden = items[3][1].upper().replace(" ", ", ")
    part = " ".join(items[5][1].split()[:30])  # 26 of 51 shingles
    texts = [(1, " ".join(prose(7, 4000)) + " " + hidden + " " + " ".join(prose(8, 4000))), (2, part), (3, items[0][1])]
    got = decontamination.find_items(table(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id, r.containment) for r in got} == {(1, 3, 1.0), (3, 0, 1.0)}
    assert decontamination.find_items(odd, bench).count() == 0
    assert decontamination.find_items(none, bench.limit(0)).count() == 0


def test_languages_and_their_spans(spark, odd, none):
    words = {"aa": ["kalo", "mika", "tolak", "kimal"], "bb": ["schwerz", "grunze", "scherb", "wurzen"]}
    text = lambda lang, n, seed: " ".join(random.Random(seed).choices(words[lang], k=n))
    docs = spark.createDataFrame([(i, text(lang, 50, i), lang) for i, lang in enumerate(["aa", "bb"] * 20)], "doc_id long, text string, lang string")
    model = language.train(docs)
    mixed = table(spark, [(1, text("aa", 30, 1) + " " + text("bb", 10, 2)), (2, text("bb", 9, 3))])
    got = {r.doc_id: r for r in language.identify(mixed, model).collect()}
    assert (got[1].lang_pred, got[1].score, [tuple(s) for s in got[1].spans]) == ("aa", 0.75, [("aa", 0, 30), ("bb", 30, 10)])
    assert (got[2].lang_pred, got[2].score) == ("bb", 1.0)
    strange = language.identify(odd, model).collect()
    assert len(strange) == 10 and {r.doc_id for r in strange if r.lang_pred == "und"} == {1, 2, 3, 8}
    assert {r.lang_pred for r in language.identify(odd, language.train(none)).collect()} == {"und"}


def test_languages_of_scripts_without_a_range_of_their_own(spark):
    words = {"lo": "ສະບາຍດີ ຂອບໃຈ", "km": "សួស្តី អរគុណ", "am": "ሰላም አመሰግናለሁ"}
    docs = spark.createDataFrame([(i, text, lang) for i, (lang, text) in enumerate(words.items())], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.train(docs)).collect()}
    assert got == dict(enumerate(words))


def test_quality_on_held_out_texts(spark, odd, none):
    good = [(i, " ".join(prose(i, 60)).capitalize() + ".") for i in range(200)]
    bad = [(i + 1000, " ".join(w.upper() + "!!" for w in prose(i, 60))) for i in range(200)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 4] + [(5000, None)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    got = {r.doc_id: r.score for r in quality.score(docs, model).collect()}
    assert all((got[i] > 0.7) == (i < 1000) for i in got if i % 4 == 0)
    scores = [r.score for r in quality.score(odd, model).collect()]
    assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
    assert {r.score for r in quality.score(odd, quality.train(none, labels)).collect()} == {0.5}


def test_isotonic_pools_falling_neighbours():
    levels, values = quality.isotonic(np.array([3.0, 1, 2, 4, 4]), np.array([0.0, 0, 1, 1, 0]))
    assert levels.tolist() == [1, 2, 3, 4] and values.tolist() == [0, 0.5, 0.5, 0.5]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_path())


def expected_ids(docs, tokenizer, end):
    return sorted((r.doc_id, np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [end], "<u4").tobytes()) for r in docs.select("doc_id", "text").collect())


def test_added_tokens_in_texts_keep_their_ids(tokenizer):
    with open(tokenizer_path(), encoding="utf-8") as f:
        encoder = tokens.TextEncoder(f.read())
    # Made up for the test.
    for text in ("one text<|endoftext|>and another", "<|endoftext|>", "a <|endoftext|> b"):
        assert np.frombuffer(encoder.encode_text(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_hold_every_token_once(odd, none, tokenizer):
    docs = odd.where("doc_id != 7")
    rows = packing.pack_documents(docs, tokenizer_path(), max_open=4).collect()
    pieces, windows = {}, {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
        windows.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    assert sorted((i, b"".join(x for _, x in sorted(p))) for i, p in pieces.items()) == expected_ids(docs, tokenizer, 1)
    for window in windows.values():
        ends = np.cumsum([n for _, n in sorted(window)])
        assert [o for o, _ in sorted(window)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0  # no padding at all
    assert packing.pack_documents(none, tokenizer_path()).count() == 0


def test_token_files_give_back_every_document(spark, odd, none, tokenizer, tmp_path):
    token_files.write_token_files(odd, f"{tmp_path}/odd", tokenizer_path(), block_bytes=1000)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/odd").collect(), key=lambda r: r.start)
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == expected_ids(odd, tokenizer, 0)
    assert [r.start for r in rows] == [0, *np.cumsum([len(r.ids) // 4 for r in rows])[:-1]]
    token_files.write_token_files(none, f"{tmp_path}/none", tokenizer_path())
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    base, passage, item = prose(5, 200), prose(6, 60), " ".join(prose(9, 30))
    texts = [(i, " ".join(prose(700 + i, 90))) for i in range(12)]
    texts += [(20, " ".join(base)), (21, " ".join(changed(base, 1, 2))), (22, None), (23, "12 34"), (24, f"{' '.join(prose(24, 50))} {item}")]
    texts += [(30 + i, " ".join(prose(30 + i, 80) + passage)) for i in range(2)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = table(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    every = {i for i, _ in texts}
    assert kept["language"] == every - {22, 23}
    assert kept["near_duplicates"] == kept["repeated_passages"] == every - {21, 22, 23}
    assert kept["decontamination"] == every - {21, 22, 23, 24}
    cut = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert cut[31].strip() == " ".join(prose(31, 80)) and cut[30] == dict(texts)[30]


def test_whole_tables_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sum(len(r.ids) for r in rows) > 0 and zlib.crc32(bytes(rows[0].ids))
