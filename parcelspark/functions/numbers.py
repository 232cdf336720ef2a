"""Parsing numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.util import col_of

# A plain decimal written with '.', optionally signed: '12', '-3.99', '.5', '7.'.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+(\.0*)?$"


def parse_decimal(c) -> Column:
    """Text → double when it is a plain '.' decimal; anything else (comma decimals too) → null."""
    c = col_of(c)
    return F.when(c.rlike(_DECIMAL), c.cast("double"))


def parse_european_decimal(c) -> Column:
    """Text → double with comma or point as decimal mark; points before a comma group thousands ('1.204,50')."""
    c = col_of(c)
    return parse_decimal(F.when(c.contains(","), F.translate(c, ",.", ".")).otherwise(c))


def whole_or_null(c) -> Column:
    """A double holding a whole number → bigint; a fraction → null."""
    c = col_of(c)
    return F.when(c == F.floor(c), c.cast("bigint"))
