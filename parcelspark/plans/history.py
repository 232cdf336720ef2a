"""Reading the written monthly history back, and exporting single months for review."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import archive as A
from parcelspark.operators.review import LINE_AMOUNT
from parcelspark.plans.sinks import PARTITION_DATE, backfill_partitions, finished_rows, typed_lines
from parcelspark.session import keep, new_run_dir
from parcelspark.sources.tables import LINE_TABLES, read_table

log = logging.getLogger(__name__)

HISTORY_CARRIERS = ["seur", "ups", "correos", "wwex", "spring"]


def _stored_files(spark: SparkSession, path: str) -> DataFrame | None:
    """(period, file) of each stored history file, without opening it; None when nothing is stored."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return files.select(F.regexp_extract("path", r"/period=([^/]+)/", 1).alias("period"),
                        F.regexp_extract("path", r"([^/]+)$", 1).alias("file"))


def unreadable_periods(spark: SparkSession, path: str, files: DataFrame, schema: str) -> list[str]:
    """Periods holding a file that isn't readable Parquet (at most one name for each stored month)."""
    opened = spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path).select(
        "period", F.col("_metadata.file_name").alias("file")).distinct()
    broken = files.join(opened, ["period", "file"], "left_anti")
    return sorted(r.period for r in broken.select("period").distinct().collect())


def scan_history(spark: SparkSession, data_dir: str, carrier: str | None = None, store: str | None = None) -> DataFrame:
    """Stored lines of one carrier or of all, each with the period that holds it.

    A carrier without stored history is written first.  Periods that can't be read are left out and logged.
    """
    store = store or new_run_dir(spark, "history")
    parts = []
    for name in [carrier] if carrier else HISTORY_CARRIERS:
        path, date, amount = f"{store}/history/{name}", PARTITION_DATE[name], LINE_AMOUNT[name]
        files = _stored_files(spark, path)
        if files is None:
            backfill_partitions(spark, data_dir, [name], store)
            files = _stored_files(spark, path)
        schema = f"source_path string, row_no bigint, {date} timestamp_ntz, {amount} double, load string, period string"
        broken = unreadable_periods(spark, path, files, schema)
        if broken:
            log.warning("left out unreadable history of %s: %s", name, ", ".join(broken))
        lines = finished_rows(spark, store, spark.read.schema(schema).parquet(path).filter(~F.col("period").isin(broken)))
        parts.append(lines.select(F.lit(name).alias("carrier"), "period", "source_path", "row_no",
                                  F.col(date).alias("line_date"), F.col(amount).alias("amount")))
    return reduce(DataFrame.unionByName, parts)


def _rows_held(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.parquet(path).count()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_period(spark: SparkSession, data_dir: str, carrier: str | None = None, period: str | None = None,
                 target: str | None = None) -> DataFrame:
    """Export typed lines of a month (default: each carrier's newest) into ``target``; one outcome row per carrier.

    Status: no-files; exists (the target holds that month, which stays as it is); error (a file fails its checks:
    nothing is written); else written.
    """
    target = target or new_run_dir(spark, "export")
    catalog = read_table(spark, data_dir, "invoice_files")
    outcomes = []
    for name in [carrier] if carrier else list(LINE_TABLES):
        selected = keep(A.select_period_files(catalog, name, period))
        files, newest = selected.agg(F.count(F.lit(1)), F.max("period")).first()
        month = period or newest
        path = f"{target}/{name}/{month}"
        held = _rows_held(spark, path) if month else None
        if files == 0:
            status = "no-files"
        elif held is not None:
            status = "exists"
        else:
            ingested = typed_lines(spark, data_dir, name, selected)
            if ingested.failures.isEmpty():
                ingested.lines.write.mode("errorifexists").parquet(path)
                status, held = "written", _rows_held(spark, path)
            else:
                status = "error"
        outcomes.append((name, month, status, files, held or 0))
    return spark.createDataFrame(outcomes, "carrier string, period string, status string, files bigint, rows bigint")
