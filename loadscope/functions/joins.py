"""Joins with tables that are small as a rule, but not by nature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized(small: DataFrame, rows: int = 10_000) -> DataFrame:
    """``small`` as a table for broadcast if it has at most ``rows`` short rows; else as it is, for Spark to join.

    A small one is worked out here, once, so the query that uses it does not do so again.
    """
    found = small.limit(rows + 1).collect()
    return F.broadcast(small.sparkSession.createDataFrame(found, small.schema)) if len(found) <= rows else small
