"""Page, URL and vector operators on small made-up rows."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from loadscope.llm import labelled_pages, main_text, neighbours, url_filters

PAGE = """<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies, as everybody does.</p></div><article><h1>Salt &amp; pepper</h1>
<p>The first   paragraph of the story is long enough,<br>and has <b>bold</b> words.<p>The second one was never closed.
<script>var x = "</p>";</script><ul><li>One thing</li><li>Another thing</li></ul></article>
<div id="comments"><p>I liked this story very much, thank you.</p></div><footer>&copy; nobody</footer></body>"""
TEXT = "Salt & pepper\nThe first paragraph of the story is long enough, and has bold words.\nThe second one was never closed.\nOne thing\nAnother thing"


def test_main_text(spark):
    model = main_text.train(labelled_pages.labelled_pages())
    right = total = 0
    for seed in range(9000, 9200):  # not among the pages learnt from
        html, labels = labelled_pages.compose_page(seed)
        right += sum(a == b for a, b in zip(model.decode(main_text.text_blocks(html)), labels, strict=True))
        total += len(labels)
    assert right / total > 0.98
    broken = "<article><p>Cut off in the middle of a long enough sentence &am"
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", broken), (5, "u", "<article>" + "<p>Many words, in many paragraphs.</p>" * 20_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("extra"))
    got = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages, model).collect())
    assert got[0] == (1, TEXT) and [t for _, t in got[1:4]] == ["", "", ""]
    assert got[4][1].startswith("Cut off") and got[5][1].count("\n") == 19_999
    assert main_text.extract_main_text(pages.limit(0), model).count() == 0


def test_formulas_stay_in_their_line():
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x = 2</annotation></semantics></math>"
    assert [b.text for b in main_text.text_blocks(f"<p>Here {formula} holds.</p><p>Next.</p>")] == ["Here x=2 holds.", "Next."]


def test_captures_are_judged_as_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("Bad.example", "block", day(5)), ("bad.example", None, day(9)), ("https://bad.example/good/", "allow", day(6)), ("a.b.example", "block", day(1)), (None, "block", day(1)), ("x", "block", None)]
    captures = [
        (1, "http://bad.example/x", day(4)), (2, "http://www.BAD.example:80/x?y", day(5)), (3, "https://bad.example/good/one", day(7)),
        (4, "https://bad.example/goodness", day(7)), (5, "http://bad.example", day(9)), (6, "http://b.example/", day(3)), (7, None, day(3)),
        (8, "not a url", day(3)), (9, "http://a.b.example/", None), (2, "http://www.BAD.example:80/x?y", day(5)),
    ]
    df = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp").withColumn("key", F.lit(1)).withColumn("pattern", F.lit(1))
    log = spark.createDataFrame(entries, "pattern string, verdict string, dated timestamp")
    got = {r.page_id: (r.blocked, r.verdict) for r in url_filters.judge_captures(df, log).collect()}
    assert got == {i: (False, None) for i in range(1, 10)} | {2: (True, "block"), 3: (False, "allow"), 4: (True, "block")}
    assert url_filters.judge_captures(df, log.limit(0)).where("blocked").count() == 0
    assert url_filters.judge_captures(df.limit(0), log).count() == 0


def test_neighbours_against_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(20, 16))
    points = np.vstack([centres[i % 20] + draw.normal(size=16) * 0.3 for i in range(1500)] + [np.ones((300, 16))])
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0, None] * 8), (5400, [1.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cell", F.lit("x"))
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0, block=128).collect()
    found = {}
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 1800, 100))
    hits = 0
    for q, near in found.items():
        distance = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((np.arange(len(points)), distance)) if i != q][:10]
        near.sort()
        assert [n for n, _, _ in near] == list(range(1, 11)) and all(s == distance[i] for _, i, s in near)
        hits += len(set(order) & {i for _, i, _ in near})
    assert hits >= 0.9 * 10 * len(found)
    few = neighbours.nearest_neighbours(df.where("vec_id < 3 or vec_id > 4000"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
