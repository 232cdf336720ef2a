"""Parsing dates written as text, one explicit format at a time.

Each format is one built-in ``try_to_timestamp`` pattern (a single JVM
expression, so whole-stage code stays small); an impossible date such as
31/02 or text in another format is null rather than an error.  Formats are
tried in the order given and the first that yields a value wins.  Results
are zone-less timestamps (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.services import sql_name, sql_string
from parcelspark.functions.util import col_of

# Spark datetime patterns per named format; within a format the patterns are
# alternatives (with and without a time of day).
_PATTERNS = {
    "iso": ["yyyy-M-d", "yyyy-M-d H:mm", "yyyy-M-d H:mm:ss", "yyyy-M-d'T'H:mm", "yyyy-M-d'T'H:mm:ss",
            "yyyy-M-d H:mm:ss.SSSSSS", "yyyy-M-d'T'H:mm:ss.SSSSSS"],
    "dmy_slash": ["d/M/yyyy", "d/M/yyyy H:mm", "d/M/yyyy H:mm:ss"],
    "mdy_slash": ["M/d/yyyy", "M/d/yyyy H:mm", "M/d/yyyy H:mm:ss"],
    "dmy_dot": ["d.M.yyyy"],
    "d_mon_y": ["d MMM yyyy"],
    "dmy_short_year": ["dd/MM/yy"],
    "dmy_compact": ["ddMMyyyy"],
}

# Cheap shape tests that keep each pattern from being tried on text it cannot match.
_SHAPES = {
    "iso": r"^[0-9]{4}-",
    "dmy_slash": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "mdy_slash": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}",
    "dmy_dot": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$",
    "d_mon_y": r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}$",
    "dmy_short_year": r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$",
    "dmy_compact": r"^[0-9]{8}$",
}


def parse_format_sql(value_sql: str, fmt: str) -> str:
    """One named format as a SQL expression over ``value_sql``."""
    v = value_sql
    if fmt == "dmy_compact":
        v = f"CASE WHEN {value_sql} RLIKE '^[0-9]{{7}}$' THEN lpad({value_sql}, 8, '0') ELSE {value_sql} END"
    if fmt == "d_mon_y":
        v = f"initcap(lower({value_sql}))"
    tries = [f"CAST(try_to_timestamp({v}, {sql_string(p)}) AS TIMESTAMP_NTZ)" for p in _PATTERNS[fmt]]
    parsed = tries[0] if len(tries) == 1 else f"coalesce({', '.join(tries)})"
    return f"CASE WHEN {v} RLIKE {sql_string(_SHAPES[fmt])} THEN {parsed} END"


def parse_date_sql(value_sql: str, formats: list[str]) -> str:
    parts = [parse_format_sql(value_sql, f) for f in formats]
    return parts[0] if len(parts) == 1 else f"coalesce({', '.join(parts)})"


def _try(c: Column, pattern: str) -> Column:
    return F.try_to_timestamp(c, F.lit(pattern)).cast("timestamp_ntz")


def parse_format(c, fmt: str) -> Column:
    """Parse with one named format: iso, dmy_slash, mdy_slash, dmy_dot, d_mon_y
    (English month abbreviation), dmy_short_year (dd/mm/yy, year 20yy) or
    dmy_compact (ddmmyyyy; 7 digits are zero-padded to 8 first).  ``c`` is a
    column name (compiled to one SQL expression) or a Column."""
    if isinstance(c, str):
        return F.expr(parse_format_sql(sql_name(c), fmt))
    c = col_of(c)
    if fmt == "dmy_compact":
        c = F.when(c.rlike(r"^[0-9]{7}$"), F.lpad(c, 8, "0")).otherwise(c)
    if fmt == "d_mon_y":
        c = F.initcap(F.lower(c))
    tries = [_try(c, p) for p in _PATTERNS[fmt]]
    parsed = tries[0] if len(tries) == 1 else F.coalesce(*tries)
    return F.when(c.rlike(_SHAPES[fmt]), parsed)


def parse_date(c, formats: list[str]) -> Column:
    """First format in ``formats`` that parses the value; null when none does."""
    if isinstance(c, str):
        return F.expr(parse_date_sql(sql_name(c), formats))
    return F.coalesce(*[parse_format(c, f) for f in formats])


# Format lists used across feeds.
MIXED_FORMATS = ["iso", "dmy_slash", "dmy_dot", "d_mon_y", "dmy_compact"]
US_MIXED_FORMATS = ["iso", "dmy_slash", "dmy_dot", "d_mon_y", "dmy_compact", "mdy_slash"]

PLAUSIBLE_FROM = "2018-01-01"
PLAUSIBLE_TO = "2035-12-31"
