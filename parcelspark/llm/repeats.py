"""Passages that stand in several texts: only the first occurrence stays.

Texts are cut into sentences and lines, and long ones of these after the word with the least hash of each run of
neighbours, so that the same words are cut alike wherever they stand, in any language.  A digest of each one's words is
grouped over the whole corpus, and all occurrences but the one in the least document are repeats.  Neighbouring repeats
form a passage.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.texts import is_marked, mark_digests, per_text
from parcelspark.session import materialize

#: Words of a removed passage at least; shorter repeats are phrases that texts may share by chance.
PASSAGE_WORDS = 20

#: Of so many neighbouring words in a sentence, one ends a unit.  At each end of a passage that two texts share, at most
#: so many words can lie in units that differ; thus every one of PASSAGE_WORDS + 2 * NEIGHBOURS words is found.
NEIGHBOURS = 15
#: A digest takes in so many words at least, from before a shorter unit, as a few words recur anywhere by chance.
LEAST_COMPARED = 7

#: White space and punctuation.
_BETWEEN = (
    r"\s\x00-/:-@\[-`{-\xa1\xa7\xab\xb6\xb7\xbb\xbf\u060c\u061b\u061f\u06d4\u0964\u0965"
    r"\u2010-\u206f\u3000-\u3004\u3008-\u3030\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
)
#: Scripts that put no spaces between words (Thai to Burmese, Khmer, Chinese and Japanese): each character is a word.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u2fff\u3005-\u3007\u3031-\u312f\u31a0-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_SENTENCE_END = r".!?\n\u2026\u061f\u06d4\u0964\u0965\u3002\uff01\uff0e\uff1f\uff61"

BETWEEN, ENDS_SENTENCE, LETTER, WHOLE_WORD = range(4)
#: The kind of each character and the way to its lower case; those from the last one on count as that, an ideograph.
_CHARACTERS = [chr(code) for code in range(0x20001)]
_KIND = np.full(len(_CHARACTERS), LETTER, dtype=np.uint8)
for _kind, _signs in ((BETWEEN, _BETWEEN), (ENDS_SENTENCE, _SENTENCE_END), (WHOLE_WORD, _UNSPACED)):
    _KIND[[ord(sign) for sign in re.findall(f"[{_signs}]", "".join(_CHARACTERS))]] = _kind
_TO_LOWER = np.array([ord(c.lower()) - ord(c) if len(c.lower()) == 1 else 0 for c in _CHARACTERS], dtype=np.int32)

_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1342543DE82EF95)
_HALF, _LOWER = np.uint64(32), np.uint64(0xFFFFFFFF)
#: Shifts by which the least of each pair becomes the least of NEIGHBOURS.
_STEPS = (1, 2, 4, 7)


def _cut(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words, and where each unit ends, in words and in code points."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    known = np.minimum(codes, len(_KIND) - 1)
    kinds = _KIND[known]
    first = kinds >= LETTER
    first[1:] &= (kinds[1:] == WHOLE_WORD) | (kinds[:-1] != LETTER)
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    after = np.append(starts[1:], len(codes))
    codes, kinds = (codes + _TO_LOWER[known])[starts[0] :].astype(np.uint64) * _MIX, kinds[starts[0] :]
    codes ^= codes >> np.uint64(29)
    lengths = after - starts
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    codes *= powers[np.arange(len(codes)) - np.repeat(starts - starts[0], lengths)]
    codes[kinds < LETTER] = 0
    hashes = np.add.reduceat(codes, starts - starts[0])
    hashes = (hashes ^ hashes >> _HALF) * _MIX
    last = np.logical_or.reduceat(kinds == ENDS_SENTENCE, starts - starts[0])
    last[-1] = True
    if len(hashes) >= NEIGHBOURS:
        sentence = np.cumsum(last) - last
        # The place in the lower half tells equal ones apart: the last of them counts as the least.
        least = hashes >> _HALF << _HALF | np.arange(len(hashes), 0, -1, dtype=np.uint64)
        for step in _STEPS:
            least = np.minimum(least[:-step], least[step:])
        inside = sentence[: 1 - NEIGHBOURS] == sentence[NEIGHBOURS - 1 :]
        last[len(hashes) - (least[inside] & _LOWER).astype(np.int64)] = True
    ends = np.flatnonzero(last)
    return hashes, ends + 1, after[ends]


def units(text: str) -> list[str]:
    """Sentences, lines and parts of long ones with what follows them; joined they are ``text``."""
    places = [0, *_cut(text)[2].tolist()]
    return [text[start:end] for start, end in zip(places, places[1:])] or [text]


def _digests(data: bytes) -> np.ndarray:
    """A hash of the words of each unit, with those before it if it is short."""
    hashes, ends, _ = _cut(data.decode("utf-8", "replace"))
    starts = np.maximum(np.minimum(np.concatenate([[0], ends[:-1]]), ends - LEAST_COMPARED), 0) if len(ends) else ends
    words, size = hashes.tobytes(), hashes.itemsize
    found = [xxhash.xxh3_64_intdigest(words[size * a : size * b]) for a, b in zip(starts.tolist(), ends.tolist())]
    return np.array(found, dtype=np.uint64).view(np.int64)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "removed", least_words: int = PASSAGE_WORDS
) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and their places in the text as it was as ``into``.

    ``into`` is an array of (start, end) in code points.  Of equal units, the one with the least key,
    then the first in its text, stays; letter case and punctuation within sentences don't matter.  Neighbouring repeats
    are cut if they have ``least_words`` words together.  Rows that share key and text count as one document, and those that
    share only the key as several.  Rows without a key stay as they are, and null texts stay null.  A column already named
    ``into`` is replaced.
    """
    document = [F.col(key).alias("id"), F.xxhash64(text).alias("version")]  # rows with one key may have different texts
    found = docs.filter(F.col(key).isNotNull()).select(*document, F.posexplode(per_text(_digests, "array<long>")(F.col(text))))
    place = F.struct("id", "version", F.col("pos").alias("unit")).alias("place")
    first = found.select(F.col("col").alias("digest"), place).groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    first = materialize(first.filter("n > 1").select("digest", "first"))
    bits = mark_digests(first)

    def marked(data: bytes) -> tuple[np.ndarray, np.ndarray]:
        digests = _digests(data)
        units = np.flatnonzero(is_marked(bits, digests))
        return units, digests[units]

    found = docs.filter(F.col(key).isNotNull()).select(*document, per_text(marked, "unit:array<int>,digest:array<long>")(F.col(text)).alias("found"))
    found = found.select("id", "version", F.inline(F.arrays_zip("found.unit", "found.digest")))
    # Merge joins at every size, as what is joined grows with the texts.
    repeats = found.join(first.hint("merge"), "digest").filter(F.struct("id", "version", "unit") != F.col("first"))
    repeats = repeats.groupBy("id", "version").agg(F.collect_set("unit").alias("units"))

    def cut(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, numbers in zip(texts, repeated):
            if whole is None or numbers is None or not len(numbers):
                rows.append((whole, []))
                continue
            _, words, places = _cut(whole)
            words, places = [0, *words.tolist()], [0, *places.tolist()]
            marked, kept, spans, done = sorted({int(n) for n in numbers}), [], [], 0
            first = 0  # of the open passage, as a place in ``marked``
            for at, number in enumerate(marked, 1):
                if at < len(marked) and marked[at] == number + 1:
                    continue
                start, end = marked[first], number + 1
                first = at
                if words[end] - words[start] >= least_words:
                    spans.append({"start": places[start], "end": places[end]})
                    kept.append(whole[done : places[start]])
                    done = places[end]
            kept.append(whole[done:])
            rows.append(("".join(kept), spans))
        return pd.DataFrame(rows, columns=["text", "removed"])

    udf = F.pandas_udf(cut, "text:string,removed:array<struct<start:int,end:int>>")
    rows = docs.select(F.struct(*docs.columns).alias("row"), *document)
    joined = rows.join(repeats.hint("merge"), ["id", "version"], "left").select("row", udf(F.col("row")[text], F.col("units")).alias("cut"))
    kept = {name: F.col("row")[name] for name in docs.columns} | {text: F.col("cut.text"), into: F.col("cut.removed")}
    return joined.select(*(column.alias(name) for name, column in kept.items()))
