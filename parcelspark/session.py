"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "parcelspark") -> SparkSession:
    """A local session for command-line runs and tests (no web UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system: executors could not
    see each other's local folders.  Only a local session without the setting
    gets a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="parcelspark-")
    sc.setCheckpointDir(root)
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and continue from there.

    Used at stage boundaries whose result is read several times (typed lines
    feed both the checks and the output; routed rows feed three facts): the
    work runs once, the plan downstream stays short, and a lost executor
    re-reads files instead of recomputing the lineage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Keep a stage that several steps (and later reports of the session) read.

    ``parcelspark.stage.storage`` chooses how: ``table`` (the default) writes
    it once as Parquet in the shared checkpoint folder, so lineage is cut, a
    lost executor re-reads files, and every later plan starts from a short
    scan instead of the whole ingest plan (which also keeps analysis of the
    many downstream reports cheap); ``memory`` persists it in executor memory,
    spilling to disk.
    """
    spark = df.sparkSession
    mode = spark.conf.get("parcelspark.stage.storage", None) or "table"
    if mode == "table":
        return materialize(df)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def output_root(spark: SparkSession) -> str:
    """Where jobs publish tables: ``parcelspark.output.dir`` if set, else a
    ``parcelspark`` folder in the checkpoint root."""
    configured = spark.conf.get("parcelspark.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/parcelspark"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of a job."""
    return f"{output_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"
