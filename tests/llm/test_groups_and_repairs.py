"""Fingerprint groups, conversation repair and vector clusters against plain versions on small made-up rows."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from loadscope.llm import centroids, conversations, fingerprints

# ---- fingerprints


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in found]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    top = {i: i for i in prints}

    def root(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, j in product(prints, prints):
        if i < j and (prints[i] ^ prints[j]).bit_count() <= 3:
            a, b = sorted((root(i), root(j)))
            top[b] = a
    return {i: root(i) for i in prints}


def test_masks_cover_every_difference():
    """Three differing bits are all outside some mask, in each level's tables."""
    draw = random.Random(1)
    for level in range(3):
        masks = fingerprints.covering_masks(3, level)
        assert len(masks) == 15
        for _ in range(5000):
            difference = sum(1 << bit for bit in draw.sample(range(64), 3))
            assert any(m & difference == 0 for m in masks)


def test_linked_finds_what_brute_force_does():
    draw = random.Random(2)
    base = [draw.getrandbits(64) for _ in range(20)]
    prints = [p ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) for p in base * 15]
    values = np.array(prints, np.uint64).view(np.int64)
    groups = plain_groups(dict(enumerate(prints)))
    assert fingerprints.linked(values, 3).tolist() == [groups[i] for i in range(len(prints))]


@pytest.mark.parametrize("crowd", [1 << 16, 2])
def test_fingerprint_groups(spark, crowd):
    """Small buckets and split ones give the same groups; odd texts are linked like any other."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdeÄß", k=4))
    texts = [None, "", " \t\n", "one", "ONE", "two Words", "two\x0bwords", " ", "a b c", "a  b\nc"]
    for _ in range(15):
        words = [word() for _ in range(draw.randint(20, 400))]
        texts += [" ".join(words), " ".join(words[:-1]), " ".join([*words, word()]), " ".join(words).upper()]
    texts.append(" ".join([word() for _ in range(300_000)]))  # more than is read at once
    rows = list(enumerate(texts, 5))
    df = spark.createDataFrame([*rows, rows[3], (None, "x")], "doc_id long, text string").selectExpr("*", "'x' as print", "1 as id", "2 as mask")
    got = fingerprints.fingerprint_groups(df, crowd=crowd).collect()
    prints = {i: plain_simhash(t) for i, t in rows[:-1]}
    prints[rows[-1][0]] = int(next(r.fingerprint for r in got if r.doc_id == rows[-1][0]), 16)
    groups = plain_groups(prints)
    assert len(got) == len(rows) + 1
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", groups[i]) for i, p in prints.items()}
    assert fingerprints.fingerprint_groups(df.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces():
    text = " ".join(str(i) for i in range(50_000)).encode()
    whole = next(fingerprints.shingles(text, len(text)))
    assert [s for some in fingerprints.shingles(text, 100) for s in some] == whole


# ---- conversations


def every_plan(turns, last="", cost=0, audit="", inserted=0):
    """All plans with up to two insertions in a row, as (cost, audit)."""
    if not turns and last in ("", "a"):
        yield cost, audit
    follower = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
    if inserted < 2:
        yield from every_plan(turns, follower, cost + 5, audit + "I", inserted + 1)
    if turns:
        (role, fault), rest = (turns[0][0], turns[0][1:]), turns[1:]
        yield from every_plan(rest, last, cost + 2, audit + "D")
        if fault not in ("b", "d"):
            extra = 5 * (fault == "t")
            yield from every_plan(rest, follower, cost + 1 + extra, audit + "R")
            if role == follower or (last, role) == ("", "s"):
                yield from every_plan(rest, role, cost + extra, audit + "K")


def test_cheapest_edits_against_every_plan():
    draw = random.Random(4)
    for _ in range(60):
        turns = tuple(draw.choice("uuaas-") + draw.choice(["", "", "", "t", "b", "d"]) for _ in range(draw.randint(0, 4)))
        assert conversations.cheapest_edits(turns, "", ("", "a")) == min(every_plan(turns)), turns


def test_long_conversations_are_planned_in_blocks():
    """Plans that pass from block to block equal one search over the whole conversation."""
    draw = random.Random(5)
    for weights in ([9, 9, 1, 1], [1, 0, 0, 0], [0, 1, 0, 0], [0, 0, 1, 0], [0, 0, 0, 1]):
        turns = tuple(draw.choices("uas-", weights)[0] + draw.choice(["", "", "", "t", "b"]) for _ in range(5 * conversations.BLOCK + 7))
        assert conversations.plan_conversation(iter(turns)) == conversations.cheapest_edits(turns, "", ("", "a"))


def test_repair_of_made_up_conversations(spark):
    """Made-up chat turns, damaged on purpose."""
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"),  # sound
        (2, 1, "user", "Hi."), (2, 1, "user", "Hi."), (2, 5, "user", "Yes."), (2, 6, "assistant", "No"),  # repeated, a gap, wrong role, cut off
        (3, None, "assistant", " \n"), (3, None, None, None),  # blank
        (4, 3, "user", "Alone."), (None, 1, "user", "Nobody's."),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' as print", "1 as place", "2 as audit")
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_report(df).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hello!")),
        2: (3, 0, 1, 1, 2, 5, "KDRD", digest("user:Hi.", "assistant:Yes.")),
        3: (0, 2, 0, 0, 1, 4, "DD", digest()),
        4: (0, 0, 0, 0, 0, 2, "D", digest()),
    }
    repaired = conversations.repaired_turns(df, conversations.plan_repairs(df)).where("conv_id = 2").collect()
    assert [tuple(r) for r in repaired] == [(2, 0, "K", "user", "Hi."), (2, 1, "R", "assistant", "Yes.")]
    assert conversations.repair_report(df.limit(0)).count() == 0


# ---- vector clusters


def plain_lloyd(ids, x, k, rounds):
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:k]
    means = [list(x[i]) for i in first]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), c) for c, m in enumerate(means))
    for _ in range(rounds):
        own = [near(v)[1] for v in x]
        for c in range(len(means)):
            rows = [v for v, o in zip(x, own, strict=True) if o == c]
            means[c] = [sum(column) // len(rows) for column in zip(*rows, strict=True)] if rows else means[c]
    return {i: near(v)[::-1] for i, v in zip(ids, x, strict=True)}, means


@pytest.mark.parametrize(("dims", "width", "n"), [(6, 4, 300), (6, 6, 300), (5, 1, 3)])
def test_vector_clusters(spark, dims, width, n):
    """Shards of equal and unequal width, and fewer vectors than clusters; ties and rows that take no part."""
    draw = np.random.default_rng(6)
    rows = [(i, draw.integers(-3, 4, dims).astype(float).tolist()) for i in range(n)]
    odd = [(900, None), (901, []), (902, [1.0] * (dims + 1)), (903, [None] * dims), (904, [float("nan")] * dims), (905, [float("-inf")] * dims), (None, [1.0] * dims)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 as block", "'x' as cluster")
    assigned, clusters = centroids.cluster_vectors(df, clusters=7, dims=dims, width=width, scale=2, block=37)
    want, means = plain_lloyd([i for i, _ in rows], [[int(2 * v) for v in e] for _, e in rows], 7, 3)
    got = {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()}
    assert got == want
    for r in clusters.collect():
        assert r.centroid == means[r.cluster]
        assert r.inertia == sum(d for c, d in want.values() if c == r.cluster)
    assert centroids.cluster_vectors(df.limit(0), dims=dims)[0].count() == 0


def test_packed_numbers_come_back():
    for top in (0, 127, 128, 40_000, 2**40):
        x = np.array([[top, -1], [0, -top]])
        assert (centroids.unpacked(centroids.packed(x), 2, 2) == x).all()
