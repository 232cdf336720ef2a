"""Which loaded files are recorded, complete and held once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_loads(lines: dict[str, DataFrame], ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the lines of every file with the ledger; ``lines`` has each carrier's line table.

    One row per carrier and file that has lines or a ledger row.  ``kept_rows`` is what remains of a file once rows loaded
    twice and copies of other files are gone.  Of files with equal bytes, one that the ledger records is the original
    before others, then the smallest path.  Files without a known hash are no copies.
    """
    key = ["carrier", "source_path"]
    loaded = reduce(DataFrame.unionByName, [
        rows.groupBy("source_path").agg(
            F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("row_no").alias("distinct_rows"),
        ).select(F.lit(carrier).alias("carrier"), "*") for carrier, rows in lines.items()])
    recorded = ledger.filter(F.col("carrier").isin(*lines)).groupBy(*key).agg(
        F.max_by("rows_written", F.struct("ingested_at", "file_hash")).alias("recorded_rows"), F.lit(True).alias("recorded"))
    hashes = files.groupBy("source_path").agg(F.min(F.lower("content_sha256")).alias("hash"))
    held = loaded.join(recorded, key, "full_outer").join(hashes, "source_path", "left").select(
        *key, "recorded_rows", F.coalesce("recorded", F.lit(False)).alias("recorded"), "hash",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("loaded_rows", "distinct_rows")])
    originals = held.filter("loaded_rows > 0 and hash is not null").groupBy("carrier", "hash").agg(
        F.min(F.struct(~F.col("recorded"), "source_path")).alias("first"), F.count(F.lit(1)).alias("files"),
    ).filter("files > 1").select("carrier", "hash", F.col("first.source_path").alias("original"))
    n, expected = F.col("distinct_rows"), F.col("recorded_rows")
    verdict = (F.when(F.col("loaded_rows") == 0, "missing")
               .when(F.col("original") != F.col("source_path"), "copy")
               .when(~F.col("recorded"), "unrecorded")
               .when(n < expected, "incomplete").when(n > expected, "surplus")
               .when(F.col("loaded_rows") > n, "repeated").otherwise("ok"))
    return held.join(originals, ["carrier", "hash"], "left").select(
        *key, "recorded_rows", "loaded_rows", "distinct_rows", verdict.alias("verdict")).select(
        "*", F.when(F.col("verdict") == "copy", F.lit(0)).otherwise(n).cast("bigint").alias("kept_rows"))
