"""Column expressions on numbers: NaN handling, truncation, guarded statistics, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """A floating-point value with NaN turned into null (NaN compares greater than 15 in Spark)."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def is_known(c: str | Column) -> Column:
    """True when a double is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def truncate_minutes(c: str | Column) -> Column:
    """Minutes as an integer, truncated toward zero (-3.5 gives -3); null stays null."""
    return col_of(c).cast("int")


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation that is null, never an error, for fewer than 2 rows or a constant column."""
    x, y = col_of(x), col_of(y)
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def minutes_label(c: str | Column, signed: bool = False) -> Column:
    """Minutes to one decimal followed by ' min'; differences carry an explicit sign. Null gives null."""
    c = col_of(c)
    fmt = "%+.1f min" if signed else "%.1f min"
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string(fmt, c))


def percent(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100, dividing first as the reports do."""
    return col_of(part) / col_of(whole) * 100
