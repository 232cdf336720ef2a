"""Small helpers shared by the expression builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_as_zero(c) -> Column:
    return F.coalesce(col_of(c), F.lit(0.0))


def row_sum(*cols) -> Column:
    """Row-wise sum in which a null counts as 0 (so all-null gives 0)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + null_as_zero(c)
    return total


def year_month(c) -> Column:
    """'YYYY-MM' of a date or timestamp column."""
    return F.date_format(col_of(c), "yyyy-MM")
