"""Benchmark passages in training texts, found by winnowed fingerprints.

Of each run of neighbouring word k-grams, a text keeps the one with the least hash.  Two texts that share a long
enough span keep the same k-gram of it, so a join of equal fingerprints leads to every such span.  Each fingerprint
brings the words around it, by which a hit is extended after the join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.llm.texts import is_marked, join_few, keys_of, mark_digests, per_text
from parcelspark.session import materialize

#: Words of a shared span at least; a shorter item counts where it occurs whole.
WINDOW = 13
#: Words of a fingerprint; that of a shorter item has all its words.
GRAM = 7
#: Words on either side of a fingerprint by which it is extended: a span of WINDOW words around it reaches no further.
_AROUND = WINDOW - GRAM

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORDS_ONLY = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
_BASE, _MIX = np.uint64(0xD1342543DE82EF95), np.uint64(0x9E3779B97F4A7C15)
_FOUND = "at:array<int>,size:array<int>,digest:array<long>,before:array<array<long>>,after:array<array<long>>"


def hash_words(data: bytes) -> np.ndarray:
    """A hash of each word."""
    letters = np.frombuffer(data.translate(_WORDS_ONLY), dtype=np.uint8)
    inside = letters != 32
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    ends = np.flatnonzero(inside & ~np.append(inside[1:], False)) + 1
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths  # of the words, without what lies between them
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    hashes = np.add.reduceat(letters[inside] * powers[np.arange(lengths.sum()) - np.repeat(firsts, lengths)], firsts)
    return (hashes ^ hashes >> np.uint64(32)) * _MIX


def _digests(words: np.ndarray, size: int, need: int) -> np.ndarray:
    """A hash of each run of ``size`` words; those for spans of other lengths differ."""
    count = max(0, len(words) - size + 1)
    hashes = np.full(count, need, dtype=np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i : i + count]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def _winnowed(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and digests of the k-grams kept: the least of each run of them that fills a window."""
    digests = _digests(words, GRAM, WINDOW)
    runs = np.lib.stride_tricks.sliding_window_view(digests, _AROUND + 1)
    at = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return at, digests[at]


def _with_words_around(words: np.ndarray, found: list[tuple[np.ndarray, np.ndarray, int]]) -> tuple[list, ...]:
    """Columns of the fingerprints ``found``, given as places, digests and their number of words."""
    numbers = words.view(np.int64)
    rows = [(int(p), size, int(d)) for places, digests, size in found for p, d in zip(places, digests)]
    long = [size == GRAM and len(words) >= WINDOW for _, size, _ in rows]
    before = [numbers[max(0, at - _AROUND) : at][::-1].tolist() if wide else [] for (at, _, _), wide in zip(rows, long)]
    after = [numbers[at + size : at + size + _AROUND].tolist() if wide else [] for (at, size, _), wide in zip(rows, long)]
    return *([row[i] for row in rows] for i in range(3)), before, after


def _of_item(data: bytes) -> tuple[list, ...]:
    words = hash_words(data)
    if len(words) >= WINDOW:
        return _with_words_around(words, [(*_winnowed(words), GRAM)])
    whole = [(np.zeros(1, dtype=int), _digests(words, len(words), len(words)), len(words))] if len(words) else []
    return _with_words_around(words, whole)


def _equal_words(a: str, b: str) -> Column:
    """How many words at the start of both lists are the same."""
    shared = F.least(F.size(a), F.size(b))
    same = F.zip_with(F.slice(a, 1, shared), F.slice(b, 1, shared), lambda x, y: x == y)
    return F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, shared).cast("int")


def shared_spans(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str) -> DataFrame:
    """(key, key_2, spans) of the different texts that share a span with an item."""
    items = benchmark.filter(F.col(item).isNotNull()).select(
        F.col(item).cast("string").alias("item_id"), per_text(_of_item, _FOUND)(F.col(item_text)).alias("f"))
    columns = [c.split(":")[0] for c in _FOUND.split(",")]
    items = materialize(items.select("item_id", F.inline(F.arrays_zip(*[F.col(f"f.{c}").alias(c) for c in columns]))))
    bits = mark_digests(items)
    # At most WINDOW - 1 lengths of short items.
    short = [r.size for r in items.filter(F.size("before") + F.size("after") == 0).select("size").distinct().collect()]

    def of_text(data: bytes) -> tuple[list, ...]:
        words = hash_words(data)
        found = [(*_winnowed(words), GRAM)] if len(words) >= WINDOW else []
        wide = len(found)
        for size in short:
            digests = _digests(words, size, size)
            found.append((np.arange(len(digests)), digests, size))
        kept = [is_marked(bits, digests) for _, digests, _ in found]
        found = [(places[k], digests[k], size) for (places, digests, size), k in zip(found, kept)]
        parts = [_with_words_around(words, found[:wide]), _with_words_around(words[:0], found[wide:])]
        return tuple(a + b for a, b in zip(*parts))

    hits = docs.filter(F.col(text).isNotNull()).select(*keys_of(F.col(text)), per_text(of_text, _FOUND)(F.col(text)).alias("f"))
    hits = hits.select("key", "key_2", F.inline(F.arrays_zip(*[F.col(f"f.{c}").alias(c) for c in columns if c != "size"])))
    pairs = hits.withColumnsRenamed({c: f"text_{c}" for c in ("at", "before", "after")}).join(items, "digest")
    low, high = _equal_words("text_before", "before"), _equal_words("text_after", "after")
    whole = F.size("before") + F.size("after") == 0
    spans = pairs.select("key", "key_2", "item_id", (F.col("text_at") - low).alias("start"), (F.col("text_at") + F.col("size") + high).alias("end"), whole.alias("whole"))
    spans = spans.filter(F.col("whole") | (F.col("end") - F.col("start") >= WINDOW)).drop("whole").distinct()

    # Spans of one item that overlap or touch are one.
    in_order = Window.partitionBy("key", "key_2", "item_id").orderBy("start", "end")
    apart = F.col("start") > F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    numbered = spans.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(in_order))
    merged = numbered.groupBy("key", "key_2", "item_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return merged.groupBy("key", "key_2").agg(F.array_sort(F.collect_list(F.struct("item_id", "start", "end"))).alias("spans"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    into: str = "contamination",
) -> DataFrame:
    """``docs`` with ``into``: n_words, and spans of (item_id, first word, end word) shared with benchmark items.

    Words are runs of letters, digits and non-ASCII characters, lower-cased in A-Z.  A span has ``WINDOW`` words at
    least, or holds a whole shorter item.  Null texts have no words; null items and an empty benchmark match nothing.
    Equal texts are compared once.  A column already named ``into`` is replaced; other columns may have any name.
    """
    found = materialize(shared_spans(docs, benchmark, text, item, item_text))
    rows = join_few(docs.select(F.struct(*docs.columns).alias("row"), *keys_of(F.col(text))), found)
    n_words = per_text(lambda data: len(data.translate(_WORDS_ONLY).split()), "long")(F.col("row")[text])
    none = F.array().cast("array<struct<item_id:string,start:int,end:int>>")
    result = F.struct(n_words.alias("n_words"), F.coalesce("spans", none).alias("spans"))
    return rows.select(*(F.col("row")[c].alias(c) for c in docs.columns if c.lower() != into.lower()), result.alias(into))


def words_hit(spans: Column) -> Column:
    """Words in at least one of ``spans``."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.end)))
    zero = F.struct(F.lit(0).alias("count"), F.lit(0).alias("upto"))
    return F.aggregate(
        ordered, zero,
        lambda a, s: F.struct(
            (a["count"] + F.greatest(F.lit(0), s.end - F.greatest(s.start, a.upto))).alias("count"),
            F.greatest(a.upto, s.end).alias("upto"),
        ),
        lambda a: a["count"].cast("long"),
    )


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether a twentieth of the words or more occurs in the benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the texts that :func:`is_contaminated` tells; the others, null ones too, stay as they are."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    found = find_contamination(rows, benchmark)
    shared = F.col("contamination")
    clean = found.filter(~is_contaminated(words_hit(shared.spans), shared.n_words))
    return clean.select(*(F.col("row")[c].alias(c) for c in docs.columns))
