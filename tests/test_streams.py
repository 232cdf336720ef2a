"""Loads and streams over a store of small tables, to which files are added during the session."""

import shutil

import pytest
from pyspark.sql import functions as F

from parcelspark.plans import archive

INBOX = "inbox/20240311_100001_Invoice_77.csv"


@pytest.fixture()
def tables(small, tmp_path):
    """A copy of the tables in which the catalog and the postal statements are folders, so that files can be added."""
    folder = tmp_path / "tables"
    folder.mkdir()
    for name in ("seur_lines", "ups_charges", "correos_shipments", "wwex_shipments", "spring_lines", "ingest_ledger"):
        shutil.copy(f"{small}/{name}.parquet", folder)
    for name in ("invoice_files", "royalmail_records"):
        (folder / f"{name}.parquet").mkdir()
        shutil.copy(f"{small}/{name}.parquet", folder / f"{name}.parquet" / "first.parquet")
    return str(folder)


def add_statement(spark, tables, path, number):
    """A made-up postal statement of three dockets arrives under ``path``."""
    files = spark.read.parquet(f"{tables}/invoice_files.parquet")
    values = {"source_path": path, "file_name": path.rsplit("/", 1)[1], "content_sha256": number.rjust(64, "0"), "n_columns": 12}
    row = files.filter("file_name like '%_Invoice_%.csv' and source_path like 'archive/royalmail/%'").limit(1)
    row.withColumns({k: F.lit(v).cast(files.schema[k].dataType) for k, v in values.items()}).write.mode("append").parquet(
        f"{tables}/invoice_files.parquet")
    records = spark.read.parquet(f"{tables}/royalmail_records.parquet")
    lines = [{"row_no": 1, "document_type": "Invoice", "document_number": number, "invoice_date": "11/03/2024", "total_net": "9"}]
    lines += [{"row_no": 1 + i, "docket_number": f"D{i}", "posting_date": "10/03/2024", "quantity": "1", "net_value": "3"} for i in (1, 2, 3)]
    rows = [tuple({"source_path": path, **line}.get(c) for c in records.columns) for line in lines]
    spark.createDataFrame(rows, records.schema).coalesce(1).write.mode("append").parquet(f"{tables}/royalmail_records.parquet")


def test_written_history_differs_only_by_files_not_recorded(spark, small):
    found = archive.reconcile_tables(spark, small)
    recorded = {r.source_path for r in spark.read.parquet(f"{small}/ingest_ledger.parquet").collect()}
    rows = found.select("kind", "source_path").distinct().collect()
    assert {r.kind for r in rows} <= {"missing_right"} and not {r.source_path for r in rows} & recorded
