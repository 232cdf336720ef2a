"""Near-duplicate texts: all links between word-shingle sets of high Jaccard similarity, as components.

Texts with the same shingles are one set.  MinHash bands then gather sets that could be similar into families.
Within a family the shingles of all sets form a matrix: the union of a group's shingles bounds how much a set can
share with any member, groups whose bound is too low stay closed for it, and the others are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.llm.components import connected_components
from parcelspark.llm.texts import broadcast_if_small, per_text
from parcelspark.session import materialize

#: MinHash values of a set, and how many of them form a band at most.
VALUES, MOST_ROWS = 576, 8
#: Two sets that are just similar enough share no band in at most this share of cases.
MISSED = 2e-6
#: A family with more shingles or sets than these is compared in parts, two at a time.
PART_SHINGLES, PART_SETS = 400_000, 1_000
#: Columns of the matrix that are multiplied at once.
COLUMNS = 4096

_MIX = np.uint64(0x9E3779B97F4A7C15)
_RANDOM = np.random.default_rng(20_177)
_FACTORS = _RANDOM.integers(0, 1 << 31, (VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, (VALUES, 1), dtype=np.uint32)


def shingles(data: bytes, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text that has words is one run."""
    found = data.lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    words = min(words, len(found))
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    runs = np.full(len(ids) - words + 1, words, dtype=np.uint64)
    for i in range(words):
        runs = (runs ^ ids[i : i + len(runs)]) * _MIX
        runs ^= runs >> np.uint64(32)
    return np.unique(runs)


def rows_in_band(percent: int) -> int:
    """The longest bands that still find sets with a similarity of ``percent``: longer ones gather fewer other sets."""
    fitting = (rows for rows in range(MOST_ROWS, 1, -1) if (1 - (percent / 100) ** rows) ** (VALUES // rows) <= MISSED)
    return next(fitting, 1)


def bands(members: np.ndarray, rows: int) -> np.ndarray:
    """A hash for each band of ``rows`` MinHash values."""
    short = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(VALUES, 0xFFFFFFFF, dtype=np.uint32)
    for i in range(0, len(short), 256):
        np.minimum(least, (short[i : i + 256] * _FACTORS + _OFFSETS).min(axis=1), out=least)
    count = VALUES // rows
    keys = np.arange(count, dtype=np.uint64)
    for column in least[: count * rows].reshape(count, rows).T:
        keys = (keys ^ column.astype(np.uint64)) * _MIX
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one of its component, by exact similarity of at least ``percent``."""
    sizes, roots = np.array([len(s) for s in sets]), np.arange(len(sets))
    owner = np.repeat(roots, sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = column.reshape(-1)
    # A shingle that no other set of the group has can't be shared, so this bounds the overlap with any member.
    shared = counts[column] > 1
    bound = np.bincount(owner[shared], minlength=len(sets))
    open_ = np.flatnonzero(100 * bound >= percent * sizes)
    if len(open_) < 2:
        return roots
    place = np.full(len(sets), -1)
    place[open_] = np.arange(len(open_))
    use = shared & (place[owner] >= 0)
    names, column = np.unique(column[use], return_inverse=True)
    column, row = column.reshape(-1), place[owner[use]]
    order = np.argsort(column, kind="stable")
    column, row = column[order], row[order]
    overlap = np.zeros((len(open_), len(open_)), dtype=np.float32)
    for start in range(0, len(names), COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        matrix = np.zeros((len(open_), min(COLUMNS, len(names) - start)), dtype=np.float32)
        matrix[row[low:high], column[low:high] - start] = 1
        overlap += matrix @ matrix.T
    union = sizes[open_][:, None] + sizes[open_][None, :] - overlap
    links = 100 * overlap.astype(np.float64) >= percent * union.astype(np.float64)
    free = np.ones(len(open_), dtype=bool)
    for first in range(len(open_)):
        if free[first]:
            reached = np.array([first])
            free[first] = False
            while len(reached):
                roots[open_[reached]] = open_[first]
                reached = np.flatnonzero(links[reached].any(axis=0) & free)
                free[reached] = False
    return roots


def similar_documents(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(key, n_shingles, component_id) for each row of ``docs``; ``component_id`` is the least linked key.

    Two documents link when their sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more;
    words end at ASCII white space and are lower-cased in A-Z.  A shorter text is one shingle.  A text without
    words, or a null one, links with nothing.  Rows that share a key count as one document.
    """
    rows = rows_in_band(percent)

    def sketch(data: bytes) -> tuple[int, str | None, np.ndarray | None]:
        members = shingles(data, words)
        return (len(members), xxhash.xxh3_128_hexdigest(members.tobytes()), bands(members, rows)) if len(members) else (0, None, None)

    sketches = docs.select(F.col(key).alias("id"), per_text(sketch, "size:long,set:string,bands:array<long>")(F.col(text)).alias("s"))
    sketches = materialize(sketches.select("id", "s.*"))
    sets = sketches.filter("set is not null and id is not null").groupBy("set").agg(F.min("id").alias("first"))

    # Families: sets that share a band with its least one, and on from there.
    firsts = sketches.join(sets.select(F.col("first").alias("id"), "set"), ["id", "set"])
    in_bands = firsts.select("id", F.explode("bands").alias("band"))
    heads = in_bands.groupBy("band").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head != last")
    heads = materialize(heads.select("band", "head"))  # read again, so that Spark can split a band with many sets
    stars = in_bands.join(heads, "band").filter("id != head").select("id", "head").distinct()
    families = connected_components(stars, "id", "head").withColumnRenamed("component", "family")
    families = materialize(families.join(sketches.select("id", "size").distinct(), "id"))

    totals = families.groupBy("family").agg(F.sum("size").alias("shingles"), F.count("*").alias("sets"))
    parts = F.ceil(F.greatest(F.col("shingles") / PART_SHINGLES, F.col("sets") / PART_SETS)).cast("int")
    bundles = int((totals.agg(F.sum("shingles")).first()[0] or 0) // PART_SHINGLES + 1)
    members = families.select("id", "family").join(totals.select("family", parts.alias("parts")), "family")

    # Small families share a task; of a large one, each task gets two parts.
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    partners = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: other != part)
    tasks = F.when(F.col("parts") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("family"), F.lit(bundles)).alias("task"), F.lit(-1).alias("low"), F.lit(-1).alias("high"),
    ))).otherwise(F.transform(partners, lambda other: F.struct(
        F.xxhash64("family").alias("task"), F.least(part, other).alias("low"), F.greatest(part, other).alias("high"),
    )))
    members = broadcast_if_small(materialize(members))
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(members, "id")
    texts = texts.select("id", "family", "parts", per_text(lambda data: shingles(data, words).tobytes(), "binary")(F.col("text")).alias("members"))
    blocks = texts.select("id", "family", "members", F.explode(tasks).alias("t")).select("id", "family", "members", "t.*")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        def links() -> Iterator[pd.DataFrame]:
            for _, family in block.groupby("family", sort=False):
                if len(family) > 1:
                    ids = family["id"].to_numpy()
                    order = np.argsort(ids, kind="stable")
                    found = [np.frombuffer(family["members"].iat[i], dtype=np.uint64) for i in order]
                    roots = linked_sets(found, percent)
                    changed = roots != np.arange(len(roots))
                    yield pd.DataFrame({"id": ids[order][changed], "to": ids[order][roots[changed]]})
        return pd.concat([pd.DataFrame({"id": [], "to": []}, dtype=block["id"].dtype), *links()])

    kind = dict(sketches.dtypes)["id"]
    links = blocks.groupBy("task", "low", "high").applyInPandas(compare, f"id {kind}, to {kind}")
    found = connected_components(links, "id", "to").withColumnRenamed("id", "first")
    of_set = sets.join(found, "first", "left").select("set", F.coalesce("component", "first").alias("component"))
    return sketches.join(of_set, "set", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def keep_one_of_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` without those that :func:`similar_documents` links to a lesser key; rows with a null key stay."""
    found = similar_documents(docs, key, text, words, percent)
    repeated = materialize(found.filter(F.col(key) != F.col("component_id")).select(key).distinct())
    return docs.join(broadcast_if_small(repeated), key, "left_anti").select(docs.columns)
