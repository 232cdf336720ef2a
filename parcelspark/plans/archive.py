"""Archive, ledger and guard jobs over the file catalog and the ingest ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import dates as D
from parcelspark.functions.text import clean_text, trim_space
from parcelspark.functions.util import year_month
from parcelspark.operators import archive as A
from parcelspark.operators import ingest as I
from parcelspark.operators import ledger as L
from parcelspark.plans import sinks as S
from parcelspark.plans.feeds import classified_catalog, clean_identifier_sql, invoice_headers_frame
from parcelspark.session import keep, new_run_dir
from parcelspark.sources.tables import LINE_TABLES, of_files, read_table

GUARDED_BY_INVOICE = ["seur", "ups", "spring", "royalmail"]


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_files")


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ingest_ledger")


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archive and inbox file with zone, carrier folder, hash and copy count."""
    return A.catalog(_files(spark, data_dir))


def classify_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier of every catalogued file, by name or header."""
    return A.classify_files(_files(spark, data_dir))


def select_period_files(spark: SparkSession, data_dir: str, carrier: str | None = None,
                        period: str | None = None) -> DataFrame:
    """Files of a carrier-month, or of each carrier's newest month folder."""
    return A.select_period_files(_files(spark, data_dir), carrier, period)


def period_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month of each classified file read from its name."""
    c = classified_catalog(spark, data_dir).filter(F.col("carrier").isNotNull())
    return A.period_from_filename(c)


def period_from_content(spark: SparkSession, data_dir: str, paths: DataFrame | None = None) -> DataFrame:
    """Month of each parcel-carrier invoice file (or of those in ``paths``) when all its invoice dates agree."""
    lines = read_table(spark, data_dir, "seur_lines", ["source_path", "fecha_factura"])
    return A.period_of_dates(lines if paths is None else of_files(lines, paths), F.col("fecha_factura"))


def incoming_files(spark: SparkSession, data_dir: str, files: DataFrame | None = None) -> DataFrame:
    """Inbox files (of the catalog, or of its rows ``files``) with carrier and period; unfinished ones are left out."""
    files = _files(spark, data_dir) if files is None else files
    inbox = files.filter(F.col("source_path").startswith("inbox/") & ~A.is_unfinished_name(F.col("file_name")))
    inbox = keep(inbox.join(A.classify_files(inbox), "source_path"))
    by_name = A.period_from_filename(inbox.filter(F.col("carrier").isNotNull())).select(
        "source_path", F.col("period").alias("_name_period"))
    by_content = period_from_content(spark, data_dir, inbox.filter(F.col("carrier") == "seur")).select(
        "source_path", F.col("period").alias("_content_period"))
    j = inbox.join(by_name, "source_path", "left").join(by_content, "source_path", "left")
    period = F.when(F.col("carrier") == "seur", F.col("_content_period")).otherwise(F.col("_name_period"))
    return j.select("source_path", "file_name", "content_sha256", "carrier", period.alias("period"))


def plan_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target month folder, action and quarantine name of every inbox file."""
    return A.plan_placement(incoming_files(spark, data_dir), _files(spark, data_dir))


#: Feeds whose files tell their month by the invoice dates of their lines, and how these dates are written.
DATED_FEEDS = {
    "seur": ("seur_lines", ["fecha_factura"]),
    "seitrans": ("seitrans_lines", ["documento_data"]),
    "dachser": ("dachser_lines", ["fecha_fact", "fecha_factura"]),
}
DAY_FIRST = ["iso", "dmy_slash", "dmy_dot"]


def tidy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each misfiled file of the archive belongs: its month folder, and whether it can move there."""
    files = classified_catalog(spark, data_dir)
    misfiled = keep(A.misfiled(files))
    dated = []
    for carrier, (table, columns) in DATED_FEEDS.items():
        lines = of_files(read_table(spark, data_dir, table, ["source_path", *columns]), misfiled.filter(F.col("carrier") == carrier))
        text = dict(lines.dtypes)[columns[0]] == "string"
        dates = [D.parse_date(trim_space(c), DAY_FIRST) if text else F.col(c) for c in columns]
        dated.append(A.period_of_dates(lines, F.coalesce(*dates)).select("source_path", "period"))
    return A.plan_tidying(misfiled, reduce(DataFrame.unionByName, dated), A.catalog(files))


def dedupe_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of byte-identical files to keep."""
    return A.dedupe_files(A.catalog(_files(spark, data_dir)))


def audit_missing_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived invoice files whose bytes are not in their carrier's ledger."""
    files = _files(spark, data_dir)
    carrier = F.split("source_path", "/")[1]
    archived = files.filter(F.col("source_path").startswith("archive/") & carrier.isin(*LINE_TABLES)
                            & ~F.col("file_name").startswith("~$") & ~F.col("file_name").startswith(".")).select(
        "source_path", carrier.alias("carrier"), F.lower("content_sha256").alias("h"))
    recorded = _ledger(spark, data_dir).select("carrier", F.lower("file_hash").alias("h"))
    flagged = archived.join(recorded.distinct().select("carrier", "h", F.lit(True).alias("recorded")),
                            ["carrier", "h"], "left")
    missing = F.col("recorded").isNull()
    per_file = flagged.filter(missing).select(F.lit("file").alias("level"), "carrier", "source_path",
                                              F.lit(1).cast("bigint").alias("missing"))
    per_carrier = flagged.groupBy("carrier").agg(F.count_if(missing).alias("missing")).select(
        F.lit("carrier").alias("level"), "carrier", F.lit(None).cast("string").alias("source_path"), "missing")
    total = flagged.agg(F.count_if(missing).alias("missing")).select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("carrier"),
        F.lit(None).cast("string").alias("source_path"), "missing")
    return per_file.unionByName(per_carrier).unionByName(total)


def guard_invoice_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear, partial or duplicate verdict per carrier-month of incoming invoices."""
    headers = invoice_headers_frame(spark, data_dir, GUARDED_BY_INVOICE)
    loaded = _ledger(spark, data_dir).select("source_path").distinct()
    # Written once, as the lines behind the headers would be typed again for each use.
    ids = keep(headers.select("source_path", "carrier", year_month("invoice_date").alias("period"),
                              clean_text("invoice_number").alias("id")))
    incoming = ids.join(loaded, "source_path", "left_anti")
    history = ids.join(loaded, "source_path", "left_semi")
    return L.overlap_verdict(incoming, history.select("carrier", "id"))


def guard_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate verdict per carrier-month for feeds without invoice numbers."""
    loaded = _ledger(spark, data_dir).select("source_path").distinct()
    correos = I.type_correos(read_table(spark, data_dir, "correos_shipments")).select(
        "source_path", F.lit("correos").alias("carrier"), year_month("f_admision").alias("period"))
    wwex = I.type_wwex(read_table(spark, data_dir, "wwex_shipments")).select(
        "source_path", F.lit("wwex").alias("carrier"), year_month("ship_date").alias("period"))
    rows = correos.unionByName(wwex)
    return L.volume_verdict(rows.join(loaded, "source_path", "left_anti"), rows.join(loaded, "source_path", "left_semi"))


def ledger_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose carrier, invoice number and hash are not yet in the ledger."""
    return L.new_files(invoice_headers_frame(spark, data_dir), _ledger(spark, data_dir))


def ledger_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseen files that reissue a recorded invoice with other bytes."""
    unseen = L.new_files(invoice_headers_frame(spark, data_dir), _ledger(spark, data_dir))
    return L.reissues(unseen, _ledger(spark, data_dir))


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archived files not yet recorded into the ledger; write it to a new run folder."""
    ledger = _ledger(spark, data_dir)
    headers = invoice_headers_frame(spark, data_dir).filter(
        F.col("source_path").startswith("archive/") & F.col("invoice_number").isNotNull()
        & F.col("file_hash").isNotNull())
    entries = headers.join(ledger.select("source_path"), "source_path", "left_anti").select(
        "carrier", "invoice_number", "file_hash", "source_path",
        F.current_timestamp().cast("timestamp_ntz").alias("ingested_at"), F.col("rows").alias("rows_written"))
    merged = L.upsert(ledger.select(*[F.col(c).cast("timestamp_ntz") if c == "ingested_at" else F.col(c)
                                      for c in ledger.columns]), entries)
    path = new_run_dir(spark, "ledger")
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def first_occurrence_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line of each shipment within its file and across history."""
    return L.first_occurrence(I.distinct_positions(read_table(spark, data_dir, "seur_lines")))


def slice_history(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """History lines per invoice key: found or missing, and size rank."""
    return L.slice_history(I.distinct_positions(read_table(spark, data_dir, "seur_lines")), keys)


#: Feeds whose stored history is compared with their lines.
RECONCILED = ["seur", "correos"]


def reconcile_tables(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Freshly typed lines against the stored history of two feeds: missing positions and differing cells.

    Without a ``store``, a history of the files that the ledger records is written first, so the result shows what has
    not been loaded yet.
    """
    recorded = None
    if store is None:
        store = new_run_dir(spark, "history")
        recorded = keep(_ledger(spark, data_dir).select("source_path").distinct())
    found = []
    for carrier in RECONCILED:
        fresh = S.with_period(S.typed_lines(spark, data_dir, carrier, checked=False).lines, carrier)
        path = f"{store}/history/{carrier}"
        if recorded is not None:
            S.write_months(of_files(fresh, recorded).withColumn("load", F.lit(None).cast("string")), path, "overwrite")
        history = S.finished_rows(spark, store, spark.read.parquet(path))
        found.append(L.reconcile(fresh, history, ["source_path", "row_no"]).select(F.lit(carrier).alias("carrier"), "*"))
    return reduce(DataFrame.unionByName, found)


# Reference SQL (DuckDB, over the stored tables as views).
PERIOD_FROM_CONTENT_SQL = """
SELECT source_path,
       CASE WHEN count(DISTINCT strftime(fecha_factura, '%Y-%m')) = 1
            THEN max(strftime(fecha_factura, '%Y-%m')) END AS period,
       count(DISTINCT strftime(fecha_factura, '%Y-%m')) AS months
FROM seur_lines
GROUP BY source_path
"""

FILE_CATALOG_SQL = """
WITH kept AS (
  SELECT * FROM invoice_files
  WHERE NOT (starts_with(file_name, '~$') OR starts_with(file_name, '.')
             OR lower(file_name) LIKE '%.tmp' OR file_name = 'Thumbs.db')
)
SELECT source_path,
       split_part(source_path, '/', 1) AS zone,
       CASE WHEN starts_with(source_path, 'archive/') THEN split_part(source_path, '/', 2) END AS carrier_folder,
       file_name, size_bytes, modified_at, lower(content_sha256) AS content_sha256,
       count(*) OVER (PARTITION BY lower(content_sha256)) AS duplicate_group
FROM kept
"""

FIRST_OCCURRENCE_SQL = f"""
WITH lines AS (
  SELECT DISTINCT source_path, row_no, numero_expedicion, fecha_factura,
         {clean_identifier_sql('numero_expedicion')} AS k
  FROM seur_lines
)
SELECT source_path, row_no, numero_expedicion,
       CASE WHEN k IS NOT NULL AND row_no = min(row_no) OVER (PARTITION BY source_path, k)
            THEN 1 ELSE 0 END AS first_in_file,
       CASE WHEN k IS NOT NULL AND row_number() OVER (
                 PARTITION BY k ORDER BY fecha_factura NULLS LAST, source_path, row_no) = 1
            THEN 1 ELSE 0 END AS first_in_history
FROM lines
"""
