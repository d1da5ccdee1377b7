"""Missing-value helpers.

Readings spell a missing measure two ways: SQL NULL and floating NaN.  In
Spark NaN is not null, sorts above every number and poisons ``avg`` and
``regr_*``, so analyses turn NaN into NULL once, right after the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Measure columns of the readings table that may hold NaN.
MEASURES = ("energy", "energy_normalized", "t_f", "lmp", "total_lmp")


def nan_to_null(c: Column | str) -> Column:
    """NULL where the value is NaN, else the value itself."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def present(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN (never NULL itself)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c)


def nan_as_null(df: DataFrame, columns=None) -> DataFrame:
    """Replace NaN with NULL in the given double columns (default: all doubles)."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    cols = set(columns)
    return df.select(*[nan_to_null(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, columns) -> DataFrame:
    """Keep rows where every named column is present (not NULL, not NaN)."""
    cond = F.lit(True)
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            cond = cond & present(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)
