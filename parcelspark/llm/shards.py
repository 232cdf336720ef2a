"""A uniform shuffle of a whole table into shards whose sizes differ by one row at most.

How many rows each partition sends to each part of a shard follows a multivariate hypergeometric law, given the sizes
on both sides.  These numbers are drawn first.  Then each partition deals its rows in random order, the rows are
exchanged, and each part of a shard is put into random order again.  Every order of the table is equally likely.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.session import materialize

#: Parts that all shards have together, at least a thousand rows each: one task sorts a part.
PARTS = 2_000

#: ``monotonically_increasing_id`` has the partition above this bit and the place in it below.
_PLACE_BITS = 33


def draw_hypergeometric(good: int, bad: int, draws: int, random: np.random.Generator) -> int:
    """How many of ``draws`` rows without replacement are among the ``good`` ones, for tables of any size.

    The probabilities around the most likely number follow from each other's ratios.  Beyond fifteen standard
    deviations, less than 1e-40 is left out.
    """
    least, most = max(0, draws - bad), min(good, draws)
    total, share = good + bad, good / max(good + bad, 1)
    reach = int(15 * (draws * share * (1 - share) * (total - draws) / max(total - 1, 1)) ** 0.5) + 30
    middle = int((draws + 1) * (good + 1) / (total + 2))
    least, most = max(least, middle - reach), min(most, middle + reach)
    if least >= most:
        return least
    k = np.arange(least, most, dtype=np.float64)
    ratios = (good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1))
    weights = np.concatenate([[0.0], np.cumsum(np.log(ratios))])
    chances = np.cumsum(np.exp(weights - weights.max()))
    return least + int(np.searchsorted(chances, random.random() * chances[-1], side="right"))


def _deal(free: np.ndarray, rows: int, random: np.random.Generator) -> np.ndarray:
    """How many of ``rows`` go to each part, if ``free`` places are left in each."""
    if (left := int(free.sum())) < 1_000_000_000:
        return random.multivariate_hypergeometric(free, rows, method="marginals")
    dealt = np.zeros_like(free)
    for part, places in enumerate(free.tolist()):
        left -= places
        dealt[part] = draw_hypergeometric(places, left, rows, random)
        rows -= int(dealt[part])
    return dealt


def rows_to_parts(partition: int, before: np.ndarray, parts: np.ndarray, seed: int) -> np.ndarray:
    """One row of the communication matrix: how many rows the partition sends to each part.

    ``before`` has the number of rows in front of each partition, and of all rows at its end.  The matrix is drawn by
    halves: first for both halves of the partitions, then within the half that holds this one.  Each half has its own
    seed, so all tasks draw the same matrix, and none needs more of it than its row.
    """
    first, last, free = 0, len(before) - 1, parts
    while last - first > 1:
        middle = (first + last) // 2
        left = _deal(free, int(before[middle] - before[first]), np.random.default_rng([seed, first, last]))
        if partition < middle:
            last, free = middle, left
        else:
            first, free = middle, free - left
    return free


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, shard: str = "shard", slot: str = "slot", parts: int = PARTS
) -> DataFrame:
    """``rows`` with the ``shard`` (from 0) and the ``slot`` in it (from 0, without gaps) of a uniform shuffle.

    The first shards have one row more if the rows can't be divided evenly.  Equal rows are dealt like any others, nulls
    don't matter, and an empty table stays empty.  Columns already named ``shard`` or ``slot`` are replaced.  All columns
    are exchanged once, so leave out those that aren't needed, or write the result partitioned by ``shard``.
    """
    columns = [name for name in rows.columns if name.lower() not in (shard.lower(), slot.lower())]
    packed = rows.select(F.struct(*columns).alias("row"), F.monotonically_increasing_id().alias("place"))
    placed = materialize(packed)  # fixes which rows a partition has, even if a task runs again
    partition = F.shiftright("place", _PLACE_BITS)
    sizes = {r.partition: r.n for r in placed.groupBy(partition.alias("partition")).agg(F.count("*").alias("n")).collect()}
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))])

    total = int(before[-1])
    together = max(1_000, -(-total // parts))
    parts_of_one = -(-total // (shards * together)) or 1
    places = [
        min(together, max(0, (total + shards - 1 - i) // shards - at * together)) for i in range(shards) for at in range(parts_of_one)
    ]
    places = np.array(places, dtype=np.int64)

    @F.pandas_udf("int")
    def part_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dealt = {}  # the part of each row of the present partition, in random order
        for place in batches:
            numbers, found = place.to_numpy() >> _PLACE_BITS, np.zeros(len(place), dtype=np.int32)
            for number in np.unique(numbers).tolist():
                if number not in dealt:
                    counts = rows_to_parts(number, before, places, seed)
                    parts = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
                    dealt = {number: np.random.default_rng([seed, number]).permutation(parts)}
                chosen = numbers == number
                found[chosen] = dealt[number][place.to_numpy()[chosen] & ((1 << _PLACE_BITS) - 1)]
            yield pd.Series(found)

    # The exchange, and the second random order.
    order = Window.partitionBy("part").orderBy(F.xxhash64("place", F.lit(seed)), "place")
    ordered = placed.withColumn("part", part_of("place")).withColumn("at", F.row_number().over(order) - 1)
    return ordered.select(
        *(F.col("row")[name].alias(name) for name in columns),
        F.floor(F.col("part") / parts_of_one).cast("int").alias(shard),
        ((F.col("part") % parts_of_one).cast("long") * together + F.col("at")).alias(slot),
    )


def write_shards(rows: DataFrame, folder: str, shards: int, seed: int = 0) -> DataFrame:
    """Write whole ``rows`` as Parquet into one subfolder per shard of a uniform shuffle, and return what was written.

    Rows carry their ``slot``, by which each file is sorted.
    """
    placed = shuffle_into_shards(rows, shards, seed)
    ordered = placed.sortWithinPartitions("shard", "slot")
    ordered.write.mode("errorifexists").partitionBy("shard").option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(placed.schema).parquet(folder)
