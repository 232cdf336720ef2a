"""Groups of spelling variants: rare words that differ by one letter from a frequent one.

Words are compared by sets of words, kept as bits: for each position and letter, which words have that letter there.
While the letters of a word are read, one set holds the words that agree so far, and three more hold those that agree but
for one letter replaced, added or missing; every step updates all of them for all words at once.

Two words that differ by one letter agree in their first or in their last half.  So the vocabulary is cut into small parts
by these halves, and words are only compared within them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.session import materialize

#: Entries of words that are compared in one task's step, as far as their number can be planned.
TOGETHER = 2_000

#: Letters of which words consist.
LETTERS = r"A-Za-zÀ-ÿ"

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_of(text: Column, least_letters: int) -> Column:
    """The maximal runs of at least so many letters, with A to Z in lower case; none for a null text."""
    lower = F.translate(text, _CAPITALS, _CAPITALS.lower())
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]{{{least_letters},}}"), F.lit(0))


def _bits(chosen: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit sets."""
    packed = np.packbits(chosen, axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")


class _Letters:
    """The letters of many words by position, without padding short words."""

    def __init__(self, words: list[str]):
        self.lengths = np.array([len(word) for word in words], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)

    def at(self, position: int) -> np.ndarray:
        """The letter of each word at a position, 0 where it has none."""
        found = np.zeros(len(self.lengths), dtype=np.uint32)
        longer = self.lengths > position
        found[longer] = self.codes[self.starts[longer] + position]
        return found


def compare_words(entries: pd.DataFrame) -> pd.DataFrame:
    """For each word that asks, how many words of its part are near, and the most frequent of them.

    ``entries`` has ``word``, its number of occurrences ``n``, and the half that it was entered for: ``half`` (the text),
    ``last`` (whether it is the last half) and ``shorter`` (the length of the shorter word of a pair).  ``listed`` words
    are found, and words that ``ask`` look for others.
    """
    # Frequent words first, equal ones in the order of their letters: the first bit of a set is the best word.
    listed = entries[entries["listed"]].sort_values(["n", "word"], ascending=[False, True])
    asking = entries[entries["asks"]]
    asking = asking.iloc[np.argsort(-asking["word"].str.len().to_numpy(), kind="stable")]
    if not len(listed) or not len(asking):
        return pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})
    parts = pd.concat([listed, asking]).groupby(["half", "last", "shorter"]).ngroup().to_numpy()
    index, words = _Letters(listed["word"].tolist()), _Letters(asking["word"].tolist())
    last, shorter = asking["last"].to_numpy(), asking["shorter"].to_numpy()

    agree = _bits(parts[len(listed):, None] == parts[None, : len(listed)])
    replaced, added, missing, seen, near = (np.zeros_like(agree) for _ in range(5))
    before = None

    def sets_at(position: int) -> tuple[np.ndarray, np.ndarray]:
        letters, which = np.unique(index.at(position), return_inverse=True)
        return letters, _bits(np.arange(len(letters))[:, None] == which[None, :])

    def having(sets: tuple[np.ndarray, np.ndarray] | None, letters: np.ndarray) -> np.ndarray:
        """The listed words with each of these letters at the position of the sets."""
        if sets is None:
            return np.zeros((len(letters), agree.shape[1]), dtype=agree.dtype)
        known, bits = sets
        place = np.minimum(np.searchsorted(known, letters), len(known) - 1)
        return np.where((known[place] == letters)[:, None], bits[place], 0)

    lengths = {length: _bits((index.lengths == length)[None, :])[0] for length in np.unique(index.lengths).tolist()}
    none = np.zeros(agree.shape[1], dtype=agree.dtype)
    here, reading = sets_at(0), len(asking)
    for position in range(int(words.lengths[0]) + 1):
        # A pair that agrees in its first half is found there, and not again in the part of its last half.
        half = last[:reading] & (shorter[:reading] // 2 == position)
        seen[:reading][half] = agree[:reading][half]
        # Words are in order of length, so those that end here are the last ones still being read.
        longer = int(np.searchsorted(-words.lengths[:reading], -position, side="left"))
        if longer < reading:
            row = slice(longer, reading)
            same = replaced[row] & lengths.get(position, none) | (added[row] | agree[row]) & lengths.get(position + 1, none)
            near[row] = np.where((shorter[row] == position)[:, None], same, missing[row] & lengths.get(position - 1, none)) & ~seen[row]
        reading = longer
        if not reading:
            break
        after, letters = sets_at(position + 1), words.at(position)[:reading]
        match, alike = having(here, letters), agree[:reading].copy()
        added[:reading] = (added[:reading] | alike) & having(after, letters)
        missing[:reading] = missing[:reading] & having(before, letters) | alike
        replaced[:reading] = replaced[:reading] & match | alike & ~match
        agree[:reading] = alike & match
        before, here = here, after

    n_near = np.bitwise_count(near).sum(axis=1, dtype=np.int64)
    found = np.flatnonzero(n_near)
    block = (near[found] != 0).argmax(axis=1)
    bits = near[found, block]
    best = listed.iloc[block * 64 + np.bitwise_count((bits & -bits) - np.uint64(1))]
    return pd.DataFrame({
        "word": asking["word"].to_numpy()[found], "n_near": n_near[found], "form": best["word"].to_numpy(), "form_n": best["n"].to_numpy(),
    })


def _entries(words: DataFrame, least_letters: int, together: int) -> DataFrame:
    """Each word once for either half and each length that the shorter word of a pair can have.

    A task takes the entries whose halves have the same hash.  Where far more meet than planned, since many words share a
    half, they are dealt to a square of tasks: listed along its rows, and asking along its columns.
    """
    length = F.length("word")
    lengths = F.array_compact(F.array(length, F.when(length > least_letters, length - 1)))
    entries = words.withColumn("shorter", F.explode(lengths)).withColumn("last", F.explode(F.array(F.lit(False), F.lit(True))))
    first_half = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("last"), F.expr("right(word, shorter - int(shorter / 2))")).otherwise(F.substring("word", F.lit(1), first_half))
    tasks = F.lit(4 * words.count() // together + 1)
    entries = entries.withColumn("half", half).withColumn("task", F.pmod(F.xxhash64("half", "last", "shorter"), tasks))

    sizes = entries.groupBy("task").count().filter(F.col("count") > 2 * together)
    sides = sizes.select("task", F.ceil(F.col("count") / together).cast("int").alias("side"))
    dealt = entries.join(sides, "task", "left").withColumn("side", F.coalesce("side", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("side")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("turn", F.explode(F.sequence(F.lit(0), 2 * F.col("side") - 2)))
    listed = F.col("turn") < F.col("side")
    row = F.when(listed, F.col("own")).otherwise((F.col("own") + F.col("turn") - F.col("side") + 1) % F.col("side"))
    column = F.when(listed, F.col("turn")).otherwise(F.col("own"))
    return dealt.select(
        "word", "n", "half", "last", "shorter", listed.alias("listed"), (column == F.col("own")).alias("asks"),
        "task", row.alias("row"), column.alias("column"),
    )


def group_spellings(
    docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2, times: int = 10, together: int = TOGETHER
) -> DataFrame:
    """(word, root, n, n_near, form, form_n) for each word of the texts with enough letters and occurrences.

    Two words are near if one letter replaced, added or removed makes them equal.  ``n_near`` counts a word's near words.
    Its ``form`` is the most frequent of them (of equal ones, the first in the order of their letters) if that occurs at
    least ``times`` as often as the word, which must be above 1; else null.  ``root`` is where the forms lead to from word to
    word: all variants of a word share it.  A word without a form is its own root.  Null texts have no words; other
    columns don't matter.
    """
    words = docs.select(F.explode(words_of(F.col(text), least_letters)).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(words.filter(F.col("n") >= least_count))
    parts = _entries(words, least_letters, together).groupBy("task", "row", "column")
    found = parts.applyInPandas(compare_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form").alias("word")))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").withColumn("form_n", -F.col("best.order"))
    frequent = F.col("form_n") >= times * F.col("n")
    near = materialize(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(frequent, F.col("best.word")).alias("form"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ))

    # Each round doubles the way that a word has gone; as counts grow with every form, ways are short.
    roots = near.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(onward, "root", "left"))
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            break
    return near.join(roots, "word", "left").select(
        "word", F.coalesce("root", "word").alias("root"), "n", "n_near", "form", "form_n"
    )
