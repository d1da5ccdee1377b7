"""Judge page captures by the URL lists that were in force when they were fetched.

A list is a log of dated entries, so a past crawl can be judged again as it was
then.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadscope.llm.graphs import sized

#: Host and path of a URL, without scheme, user, port, query and fragment.
WEB_ADDRESS = r"(?i)^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``verdict``, ``valid_from`` and ``valid_until`` (null: still valid) from dated list entries.

    An entry (``pattern``, ``verdict``, ``dated``) holds until the next one for
    the same pattern; a null verdict takes the pattern off the list.  Of entries
    for one pattern and time, ``block`` wins.  Entries without a pattern or date
    are left out.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "^[a-z][a-z0-9+.-]*://|/+$", "")
    pattern = F.regexp_replace(pattern, "/+", "/")
    clean = entries.select(pattern.alias("pattern"), "verdict", "dated").where("pattern != '' and dated is not null")
    clean = clean.groupBy("pattern", "dated").agg(F.max("verdict").alias("verdict"))
    later = F.lead("dated").over(Window.partitionBy("pattern").orderBy("dated"))
    return clean.select("pattern", "verdict", F.col("dated").alias("valid_from"), later.alias("valid_until")).where("verdict is not null")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """For each capture the deciding ``pattern``, its ``verdict``, and whether it is ``blocked``.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at``; ``entries`` needs
    ``pattern``, ``verdict`` (``block``, ``allow`` or null) and ``dated``.  A
    pattern is a host, which holds for its subdomains too, or a host with the
    first segments of a path.  Of those in force at the time of the fetch, the
    longest decides.  Captures that nothing matches, or whose URL or time is
    null or not a web address, are not blocked.  Captures equal in all three
    columns give one row.
    """
    intervals = validity_intervals(entries).checkpoint()
    # No longer path than the longest of a pattern needs to be looked up.
    depth = intervals.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    part = lambda n: F.coalesce(F.regexp_extract("url", WEB_ADDRESS, n), F.lit(""))
    parsed = captures.select("page_id", "url", "fetched_at", F.rtrim(F.lower(part(1)), F.lit(".")).alias("host"), F.regexp_replace(F.lower(part(2)), "/+", "/").alias("path"))
    split = parsed.select("page_id", "url", "fetched_at", "host", F.split("host", r"\.").alias("labels"), F.array_remove(F.split("path", "/", depth + 2), "").alias("segments"))
    hosts = F.expr("transform(sequence(1, size(labels)), i -> array_join(slice(labels, i, size(labels)), '.'))")
    paths = F.expr(f"transform(filter(sequence(1, {max(depth, 1)}), i -> i <= size(segments)), i -> concat(host, '/', array_join(slice(segments, 1, i), '/')))")
    keyed = split.select("page_id", "url", "fetched_at", F.explode(F.concat(hosts, paths)).alias("key"))
    active = (F.col("key") == F.col("pattern")) & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until")))
    matched = keyed.join(sized(intervals), active, "left")
    decided = F.max(F.when(F.col("pattern").isNotNull(), F.struct(F.length("pattern").alias("n"), "pattern", "verdict"))).alias("by")
    return (
        matched.groupBy("page_id", "url", "fetched_at")
        .agg(decided)
        .select("page_id", "url", "fetched_at", "by.pattern", "by.verdict", F.coalesce(F.col("by.verdict") == "block", F.lit(False)).alias("blocked"))
    )
