"""Quality rules for web texts, with a limit on lines that many documents of a host share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.texts import join_few, per_text
from parcelspark.session import materialize

#: A line is boilerplate if so many different texts of a host have it, however large the host is.
LINE_TEXTS = 20
#: A document is depleted if less than this share of its characters is left without boilerplate lines.
LEFT_SHARE = 0.5
#: Words of a document at least, and the most of 100 words that may lie in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED = 50

MEASURES = "n_words:long,word_chars:long,n_symbols:long,n_dup_lines:long,n_repeat_words:long"
_SPACES = b" \t\n\r\x0b\x0c"


def measure(data: bytes) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in three-word windows that occur twice."""
    words = data.split()
    symbols = len(data) - len(data.translate(None, b"#*$%&|<>"))
    letters = data.translate(None, _SPACES)
    seen, repeated = set(), 0
    for line in data.split(b"\n"):
        if line in seen:
            repeated += 1
        elif line.strip():
            seen.add(line)
    return len(words), len(letters.decode("utf-8", "replace")), symbols, repeated, _repeated_words(words)


def _repeated_words(words: list[bytes]) -> int:
    if len(words) < 3:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words])
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1].reshape(-1)
    _, windows, counts = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice = counts[windows.reshape(-1)] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def _line_keys(text: Column) -> Column:
    """A hash of each line, without differences of case, white space and numbers; null for a line without letters."""
    def key(line: Column) -> Column:
        plain = F.lower(F.regexp_replace(line, r"[\s\d]+", " "))
        return F.when(F.length(F.trim(plain)) > 0, F.xxhash64(F.trim(plain)))

    return F.transform(F.split(text, "\n"), key)


def _host(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def _lines(docs: DataFrame, text: str, host: str) -> DataFrame:
    """(host, text_key, line) for the different lines of each text."""
    keys = F.array_distinct(F.array_compact(_line_keys(F.col(text))))
    return docs.filter(F.col(text).isNotNull()).select(_host(host).alias("host"), F.xxhash64(text).alias("text_key"), F.explode(keys).alias("line"))


def boilerplate_lines(docs: DataFrame, text: str = "text", host: str = "source", least: int = LINE_TEXTS) -> DataFrame:
    """(host, line) for the hashes of lines that ``least`` texts of a host have; a null host has an empty name.

    Copies of a text count once, so that a text isn't boilerplate because it was copied.
    """
    counts = _lines(docs, text, host).distinct().groupBy("host", "line").agg(F.count("*").alias("texts"))
    return counts.filter(F.col("texts") >= least).select("host", "line")


def assess_quality(
    docs: DataFrame, text: str = "text", host: str = "source", into: str = "quality", clean: str = "clean_text"
) -> DataFrame:
    """``docs`` with ``into``, a struct of measures and verdicts, and the text without boilerplate lines as ``clean``.

    ``base_failed``: too few words or too many repeated ones.  ``kept``: neither that nor depleted by the removal
    of boilerplate lines.  A null text counts as empty and fails; its ``clean`` text is null.  Columns that already
    have these names are replaced; others may have any name.  Only texts with boilerplate lines are shuffled.
    """
    common = materialize(boilerplate_lines(docs, text, host))
    # The boilerplate lines of each text that has any; copies of a text share them.
    common = _lines(docs, text, host).join(common, ["host", "line"]).groupBy("host", "text_key").agg(F.collect_set("line").alias("common"))
    common = materialize(common.select(F.col("text_key").alias("key"), F.xxhash64("host").alias("key_2"), "common"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(text).alias("key"), F.xxhash64(_host(host)).alias("key_2"))
    joined = join_few(rows, common)

    whole = F.col("row")[text]
    left = F.filter(F.arrays_zip(F.split(whole, "\n").alias("line"), _line_keys(whole).alias("key")),
                    lambda x: x.key.isNull() | ~F.array_contains(F.col("common"), x.key))
    left = F.array_join(F.transform(left, lambda x: x.line), "\n")
    joined = joined.select("row", F.when(F.col("common").isNull(), whole).otherwise(left).alias("clean"), per_text(measure, MEASURES)(whole).alias("m"))
    m = F.col("m")
    failed = (m.n_words < LEAST_WORDS) | (100 * m.n_repeat_words > MOST_REPEATED * m.n_words)
    depleted = F.coalesce(F.length("clean") < LEFT_SHARE * F.length(whole), F.lit(False))
    names = [x.split(":")[0] for x in MEASURES.split(",")]
    quality = F.struct(*(m[x].alias(x) for x in names), failed.alias("base_failed"), (~failed & ~depleted).alias("kept"))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in (into.lower(), clean.lower())]
    return joined.select(*kept, F.col("clean").alias(clean), quality.alias(into))


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass :func:`assess_quality`, without their boilerplate lines.  Null texts fail."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), F.col(host).alias("host"))
    good = assess_quality(rows, "text", "host").filter("quality.kept")
    return good.select(*((F.col("clean_text") if c == text else F.col("row")[c]).alias(c) for c in docs.columns))
