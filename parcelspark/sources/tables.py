"""Reading the stored tables.

Every table is one Parquet dataset named after the table inside a data folder.
Readers select only the columns a job needs, so Catalyst prunes the scan, and
they can attach the physical row position for tables whose order matters
(lookups where "the later row wins", index tables where "the first row wins").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LINE_TABLES = {
    "seur": "seur_lines",
    "ups": "ups_charges",
    "correos": "correos_shipments",
    "wwex": "wwex_shipments",
    "spring": "spring_lines",
    "royalmail": "royalmail_records",
}

# The eight carriers the fact model knows, in reporting order.
CARRIERS = ["seur", "seitrans", "dachser", "correos", "ups", "wwex", "spring", "royalmail"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS: dict[tuple[str, str], StructType] = {}


def session_key(spark: SparkSession) -> str:
    """Tells sessions apart, also when Python uses an ended session's id again."""
    return f"{spark.sparkContext.applicationId}/{id(spark)}"


def forget_schemas(spark: SparkSession, data_dir: str | None = None) -> None:
    """Read the schema of a folder's tables (of all folders when None) again at the next read."""
    folder = None if data_dir is None else data_dir.rstrip("/") + "/"
    for key in [k for k in _SCHEMAS if k[0] == session_key(spark) and (folder is None or k[1].startswith(folder))]:
        del _SCHEMAS[key]


def _scan(spark: SparkSession, path: str) -> DataFrame:
    """The files that the table has now.  Only its schema is remembered, so files that arrive during a session count."""
    key = (session_key(spark), path)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = _scan(spark, table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_ordered(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table with its physical order as ``table_order`` (file, then row).

    The order is a sortable struct of the file path and the row index inside
    that file, both taken from the Parquet scan's metadata, so it needs no
    extra pass over the data.
    """
    df = _scan(spark, table_path(data_dir, name))
    cols = columns or df.columns
    order: Column = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.select(*cols, order.alias("table_order"))


#: Stored tables up to this size (about a million positions) are sent to all executors.
BYTES_TO_SEND = 32 << 20


def size_in_bytes(df: DataFrame) -> int:
    """What Spark estimates: for a stored table, the size of its files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def send_if_small(stored: DataFrame) -> DataFrame:
    """A stored table, with a hint to send it to all executors if it is small: what joins it isn't shuffled then."""
    return F.broadcast(stored) if size_in_bytes(stored) <= BYTES_TO_SEND else stored


def of_files(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """The rows whose ``source_path`` is in ``paths``.

    ``paths`` is best a written table: then Spark knows its size, and sends it to the scan instead of shuffling rows.
    """
    wanted = send_if_small(paths.select(F.col("source_path").alias("_wanted")).distinct())
    return rows.join(wanted, F.col("source_path") == F.col("_wanted"), "left_semi")
