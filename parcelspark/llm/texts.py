"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPANS = "array<struct<kind:string,start:int,end:int>>"


def per_text(function: Callable[[bytes], object], returns: str) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to the UTF-8 bytes of each whole text, in Arrow batches.

    A null text counts as an empty one.  For a struct, ``function`` returns a tuple in the order of its fields.
    """
    fields = StructType.fromDDL(returns).names if ":" in returns.split("<")[0] else None

    def apply(texts: pd.Series) -> pd.Series:
        return pd.Series([function(x or b"") for x in texts], dtype=object)

    def apply_to_fields(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([function(x or b"") for x in texts], columns=fields)

    udf = F.pandas_udf(apply_to_fields if fields else apply, returns)
    return lambda text: udf(text.cast("binary"))


def broadcast_if_small(table: DataFrame, rows: int = 500_000) -> DataFrame:
    """``table`` with a hint to send it to all executors if it has at most ``rows`` rows; else Spark shuffles it."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


#: The last place in a bit array that tells which digests a table may have (16 MB).
LAST_MARK = (1 << 27) - 1


def mark_digests(table: DataFrame, digest: str = "digest") -> np.ndarray:
    """A bit array of fixed size with a mark for each digest in the table: what has no mark there isn't in it."""
    place = F.col(digest).bitwiseAND(F.lit(LAST_MARK))
    blocks = table.groupBy(F.shiftright(place, 15).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("marks")
    )
    bits = np.zeros((LAST_MARK + 1) >> 3, dtype=np.uint8)
    for block, marks in blocks.collect():
        bits[block << 12 : (block + 1) << 12] = np.frombuffer(marks, dtype=np.uint8)
    return bits


def is_marked(bits: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """Whether each digest (a signed number of 64 bits) has a mark."""
    return (bits[(digests & LAST_MARK) >> 3] >> (digests & 7).astype(np.uint8) & 1).astype(bool)


def keys_of(*values: Column) -> list[Column]:
    """Two hashes, ``key`` and ``key_2``, that stand for the values."""
    return [F.xxhash64(*values).alias("key"), F.xxhash64(F.lit(1), *values).alias("key_2")]


def join_few(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the columns of ``found`` (one row for each pair of keys), null where it has none.

    Only rows that may have a partner are shuffled, at any size of both; so ``rows`` are read twice.
    """
    bits = mark_digests(found, "key")

    @F.pandas_udf("boolean")
    def may_have(keys: pd.Series) -> pd.Series:
        return pd.Series(is_marked(bits, keys.to_numpy()))

    added = [F.lit(None).cast(f.dataType).alias(f.name) for f in found.schema.fields if f.name not in ("key", "key_2")]
    alone = rows.filter(~may_have("key")).select("*", *added)
    return alone.unionByName(rows.filter(may_have("key")).join(found.hint("merge"), ["key", "key_2"], "left"))


def code_points(data: bytes, positions: Iterable[int]) -> dict[int, int]:
    """For each byte position that starts a character, the number of code points before it."""
    found, before, last = {}, 0, 0
    for at in sorted(set(positions)):
        before += len(data[last:at].decode("utf-8", "replace"))
        found[at], last = before, at
    return found


def written_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def span_report(found: DataFrame, key: str, spans: str, base: list[str]) -> DataFrame:
    """One row per text: counts and a digest of the spans whose kind is in ``base``, and all spans as text."""
    span = F.col(spans)
    kinds = F.transform(span, lambda s: s.kind)
    return found.select(
        key,
        *((F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(written_spans(F.filter(span, lambda s: s.kind.isin(base))), 256).alias("base_sha256"),
        written_spans(span).alias("spans"),
    )


#: Matches that are placed one after the other before their list is joined with the others.
_RUN = 1_000


def find_matches(text: Column, pattern: str) -> Column:
    """All matches of a Java regular expression as an array of (start, end, value), in code points.

    The lengths of the matches and of what lies between them give the places, so everything stays in the JVM.
    They are added up in runs, as a list that grows by one match at a time would be copied for each.  Null for a
    null text.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    pairs = F.filter(F.arrays_zip(values.alias("value"), gaps.alias("gap")), lambda x: x.value.isNotNull())
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(done: Column, x: Column) -> Column:
        start = done.at + x.gap
        end = start + F.length(x.value)
        found = F.struct(start.alias("start"), end.alias("end"), x.value.alias("value"))
        return F.struct(end.alias("at"), F.concat(done.found, F.array(found)).alias("found"))

    def placed(pairs: Column) -> Column:
        def add_run(done: Column, first: Column) -> Column:
            run = F.aggregate(F.slice(pairs, first, _RUN), F.struct(done.at.alias("at"), none.alias("found")), add)
            return F.transform(F.array(run), lambda r: F.struct(
                r.at.alias("at"), F.concat(done.runs, F.array(r.found)).alias("runs"),
            ))[0]

        firsts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(pairs)), F.lit(_RUN))
        return F.aggregate(
            firsts, F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,end:int,value:string>>>").alias("runs")),
            add_run, lambda done: F.flatten(done.runs),
        )

    # Arguments of functions are values: thus the text is searched once, and not for each run.
    return F.transform(F.array(pairs), placed)[0]
