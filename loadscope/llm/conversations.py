"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn, then one or more pairs of a
user's and an assistant's turn; an empty one is sound too.  :func:`plan_repairs`
finds the cheapest edits that make each conversation sound, and
:func:`repaired_turns` applies them.

Edits and costs: Keep a turn 0, Rerole it to user or assistant 1, Delete it 2,
Insert an empty turn 5.  Blank and repeated turns must be deleted; keeping or
reroling a turn that is cut off costs 5 more.  Among equally cheap plans, the one
whose edits' initials come first in ASCII order wins.

Turns are taken by ``turn``, nulls first, then by role and a hash of the text.
They are streamed in that order and never gathered, so a conversation may have
any number of them.  Null roles and texts count as empty; rows without
``conv_id`` are left out; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.texts import bounded

#: ASCII white space; nothing else makes a text blank.
BLANKS = " \t\n\x0b\x0c\r"
INSERT, DELETE, REROLE, CUT_OFF = 5, 2, 1, 5
#: Which role follows no turn, a system turn, a user's and an assistant's; and after which a conversation may end.
FOLLOWER = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_ENDS = ("", "a")
NAMES = {"u": "user", "a": "assistant"}
#: Turns planned at once; the best plan for each role that a block may end with goes on to the next.
BLOCK = 64


@lru_cache(None)
def edits(turn: str, last: str) -> tuple[tuple[str, int, str], ...]:
    """Initial, cost and the role then last, of each edit that takes ``turn`` after the role ``last``."""
    role, fault = turn[:1], turn[1:]
    found = [("D", DELETE, last)]
    if fault not in ("b", "d"):
        extra = CUT_OFF if fault else 0
        found.append(("R", REROLE + extra, FOLLOWER[last]))
        if role == FOLLOWER[last] or role == "s" and last == "":
            found.append(("K", extra, role))
    return tuple(found)


def suffix_bounds(turns: tuple[str, ...], ends: tuple[str, ...]) -> list[dict[str, float]]:
    """The least cost of the turns from each place on, by the role before them."""

    def with_insertions(costs: dict[str, float]) -> dict[str, float]:
        for _ in range(2):  # two insertions lead to any role that insertions can lead to
            costs = {last: min(cost, INSERT + costs[FOLLOWER[last]]) for last, cost in costs.items()}
        return costs

    bounds = [with_insertions({last: 0 if last in ends else float("inf") for last in FOLLOWER})]
    for turn in reversed(turns):
        bounds.append(with_insertions({last: min(cost + bounds[-1][role] for _, cost, role in edits(turn, last)) for last in FOLLOWER}))
    return bounds[::-1]


@lru_cache(1 << 16)
def cheapest_edits(turns: tuple[str, ...], before: str, ends: tuple[str, ...]) -> tuple[int, str] | None:
    """Cost and initials of the best edits that lead from the role ``before`` to one of ``ends``, if any do.

    ``turns`` holds each turn's role initial, then ``b``, ``d`` or ``t`` if it is
    blank, a duplicate or truncated.  Depth-first branch and bound: partial plans
    lie on a stack, the most promising on top.  One is given up if it cannot beat
    the best whole plan even at the least cost of its remaining turns, or if a
    better one has reached the same turn after the same role.
    """
    bounds = suffix_bounds(turns, ends)
    best, reached, stack = None, {}, [(0, "", 0, before)]
    while stack:
        cost, audit, i, last = stack.pop()
        hopeless = best and (cost + bounds[i][last], audit) > (best[0], best[1][: len(audit)])
        dominated = (i, last) in reached and reached[i, last] <= (cost, audit)
        if hopeless or dominated:
            continue
        reached[i, last] = cost, audit
        if i == len(turns) and last in ends and (not best or (cost, audit) < best):
            best = cost, audit
        moves = [(cost + INSERT, audit + "I", i, FOLLOWER[last])]
        if i < len(turns):
            moves += [(cost + more, audit + name, i + 1, role) for name, more, role in edits(turns[i], last)]
        moves = [(c + bounds[j][role], a, c, j, role) for c, a, j, role in moves]
        stack += [(c, a, j, role) for total, a, c, j, role in sorted(moves, reverse=True) if total < float("inf")]
    return best


def plan_conversation(turns: Iterator[str]) -> tuple[int, str]:
    """Cost and initials of the best edits of a whole conversation, read in blocks."""
    plans, settled = {"": (0, "")}, []
    block = tuple(islice(turns, BLOCK))
    while block:
        following = tuple(islice(turns, BLOCK))
        options = {}
        for ends in [(role,) for role in FOLLOWER] if following else [SOUND_ENDS]:
            found = [(cost + more[0], audit + more[1]) for last, (cost, audit) in plans.items() if (more := cheapest_edits(block, last, ends))]
            if found:
                options[ends[0]] = min(found)
        # Two insertions make up for any difference in roles, so a plan dearer than that can't win.
        least = min(options.values())[0]
        plans = {last: plan for last, plan in options.items() if plan[0] <= least + 2 * INSERT}
        shared = commonprefix([audit for _, audit in plans.values()])
        settled.append(shared)
        plans = {last: (cost, audit[len(shared) :]) for last, (cost, audit) in plans.items()}
        block = following
    cost, audit = min(plans.values())
    return cost, "".join(settled) + audit


def summarise(rows: Iterator[tuple]) -> tuple:
    """Counts, cost and audit of one conversation from its ordered rows (``conv_id``, ``turn``, code)."""
    faults, numbers = {"b": 0, "d": 0, "t": 0}, {"first": None, "last": None, "distinct": 0}
    pairs = {"last": None, "illegal": 0}

    def codes() -> Iterator[str]:
        for _, turn, code in rows:
            if turn is not None and turn != numbers["last"]:
                numbers.update(first=turn if numbers["last"] is None else numbers["first"], last=turn, distinct=numbers["distinct"] + 1)
            if code[1:]:
                faults[code[1:]] += 1
            if pairs["last"] and pairs["last"] + code[0] not in ("su", "ua", "au"):
                pairs["illegal"] += 1
            pairs["last"] = code[0]
            yield code

    cost, audit = plan_conversation(codes())
    gaps = numbers["last"] - numbers["first"] + 1 - numbers["distinct"] if numbers["distinct"] else 0
    return gaps, faults["b"], faults["d"], faults["t"], pairs["illegal"], cost, audit


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))


def batches_of(rows: Iterator[tuple], names: list[str], size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of rows whose last value is a text, each with texts of about ``size`` characters."""
    some, held = [], 0
    for row in chain(rows, [None]):
        if row:
            some.append(row)
            held += len(row[-1]) + 100
        if some and (held > size or not row):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some, strict=True)], names)
            some, held = [], 0


def cleaned(turns: DataFrame) -> DataFrame:
    """The columns in use, without nulls but in ``turn``, and a hash of the text that decides ties."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"), F.md5(text).alias("print"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that mend it.

    Returns ``conv_id``, ``gaps`` (numbers that ``turn`` skips), how many turns are
    ``blank``, ``duplicate`` (role and text came before) or else ``truncated`` (no
    ``.``, ``!`` or ``?`` at the end), ``illegal`` (neighbours whose roles may not
    follow each other), the plan's ``cost``, and ``audit``, its edits' initials.
    """
    initial, end = F.left("role", F.lit(1)), F.rtrim("text", F.lit(BLANKS))
    short = cleaned(turns).select(
        "conv_id",
        "turn",
        "role",
        "print",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(".", "!", "?"), "").otherwise("t").alias("fault"),
    )
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "print").orderBy("turn")) > 1
    ordered = short.repartition("conv_id").withColumn("repeated", earlier).sortWithinPartitions("conv_id", "turn", "role", "print", "repeated")
    fault = F.when((F.col("fault") != "b") & F.col("repeated"), "d").otherwise(F.col("fault"))
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *summarise(rows)) for conv_id, rows in groupby(rows_of(batches), itemgetter(0)))
        return batches_of(found, names)

    schema = ", ".join(f"{n} {'string' if n == 'audit' else 'long'}" for n in names)
    return ordered.select("conv_id", "turn", F.concat("initial", fault).alias("code")).mapInArrow(plan, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that remain or are new: ``conv_id``, ``place`` from 0, ``edit``, ``role`` and ``text``.

    ``plans`` comes from :func:`plan_repairs` over the same turns.  A
    conversation's turns follow each other in one partition.
    """
    steps = plans.select("conv_id", "audit", F.lit(None).cast("long").alias("turn"), *[F.lit("").alias(c) for c in ("role", "text", "print")])
    rows = steps.unionByName(cleaned(turns).withColumn("audit", F.lit(None).cast("string")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "print")

    def apply(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            last, place = "", 0
            for edit in next(group)[1]:
                role, text = ("", "") if edit == "I" else next(group)[2:]
                if edit != "D":
                    last = role[0] if edit == "K" else FOLLOWER[last]
                    yield conv_id, place, edit, role if edit == "K" else NAMES[last], text
                    place += 1

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(apply(rows_of(bounded(batches, "text"))), ["conv_id", "place", "edit", "role", "text"])

    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, as :func:`repaired_turns` gives them."""

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            total = hashlib.sha256()
            for _, place, role, text in group:
                total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, total.hexdigest()

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(digest(rows_of(bounded(batches, "text"))), ["conv_id", "repaired_sha256"])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(make, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """:func:`plan_repairs` with ``repaired_sha256``, the digest of each repaired conversation."""
    plans = plan_repairs(turns).checkpoint()
    found = plans.join(digests(repaired_turns(turns, plans)), "conv_id", "left")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
