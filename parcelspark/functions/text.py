"""Text cleaning expressions for identifiers, codes and lookup keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.util import col_of

# Unicode white space (tabs, line breaks, no-break and other wide spaces, and the
# ASCII separator controls), trimmed from both ends of text values.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
               "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def trim_sql(value_sql: str) -> str:
    """SQL trimming every white-space character from both ends (a character scan, no regex)."""
    chars = "".join(f"\\u{ord(ch):04x}" for ch in WHITE_SPACE)
    return f"trim(BOTH '{chars}' FROM {value_sql})"

# Accented Latin letters and the plain letters they fold to, position by position.
_ACCENTED = "ÁÀÂÄÃÅáàâäãåÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÖÕóòôöõÚÙÛÜúùûüÑñÇçÝýÿ"
_PLAIN = "AAAAAAaaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuNnCcYyy"


def trim_space(c) -> Column:
    """Trim every kind of white space from both ends."""
    return F.trim(col_of(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Trim, turn '' and '<NA>' into null, and drop the '.0' of a float-rendered integer."""
    t = trim_space(c)
    return F.when((t == "") | (t == "<NA>"), F.lit(None).cast("string")).when(
        t.like("%.0") & t.rlike(r"^[0-9]+[.]0$"), F.substring_index(t, ".", 1)
    ).otherwise(t)


def strip_accents(c) -> Column:
    """Drop combining marks (decomposed accents) and fold precomposed accented letters."""
    no_marks = F.regexp_replace(col_of(c), r"\p{M}+", "")
    return F.translate(no_marks, _ACCENTED, _PLAIN)


def fold_key(c) -> Column:
    """Join-key folding: accents removed, trimmed, upper-cased; null becomes ''."""
    return F.coalesce(F.upper(trim_space(strip_accents(c))), F.lit(""))


def pad_digits(c, width: int) -> Column:
    """Left-pad an all-digit value shorter than ``width`` with zeros; never truncate."""
    t = trim_space(c)
    return F.when(
        t.rlike(r"^[0-9]+$") & (F.length(t) < width), F.lpad(t, width, "0")
    ).otherwise(col_of(c))


def clean_all_text(df, exclude: tuple[str, ...] = ("source_path",)):
    """Apply :func:`clean_text` to every string column of ``df``.

    Values are trimmed in a projection of their own, so that each is trimmed once, however often the next one uses it.
    """
    texts = {f.name for f in df.schema.fields if f.dataType.typeName() == "string" and f.name not in exclude}
    trimmed = df.selectExpr(*[f"{trim_sql(f'`{c}`')} AS `{c}`" if c in texts else f"`{c}`" for c in df.columns])
    return trimmed.selectExpr(*[
        f"CASE WHEN `{c}` IN ('', '<NA>') THEN CAST(NULL AS STRING) "
        f"WHEN `{c}` LIKE '%.0' AND `{c}` RLIKE '^[0-9]+[.]0$' THEN substr(`{c}`, 1, length(`{c}`) - 2) "
        f"ELSE `{c}` END AS `{c}`" if c in texts else f"`{c}`" for c in df.columns
    ])
