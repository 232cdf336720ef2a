"""Plans for the inbox and for the existing archive, ranks, and what an ingest writes about whole files."""

import random

from parcelspark.operators import archive as A
from parcelspark.operators import ingest
from parcelspark.operators.ingest import distinct_positions, type_correos
from parcelspark.operators.quality import drift_problems
from parcelspark.plans import archive, build, feeds
from parcelspark.sources.tables import of_files

FILES = "source_path string, file_name string, carrier string"


def test_misfiled_files_move_to_their_month(spark):
    paths = {
        "archive/ups/2024/03 - March/Invoice_1_032824.csv": "ups",  # the folder has another name
        "archive/ups/2024/Invoice_2_041524.csv": "ups",
        "archive/ups/2024/Invoice_2_041524.xlsx.pdf": None,  # another stem
        "archive/ups/2024/Invoice_3_041523.csv": "ups",
        "archive/ups/2024/old/Invoice_4_050124.csv": "ups",
        "archive/ups/2024/older/Invoice_4_050124.csv": "ups",
        "archive/ups/2024/Invoice_5_060124.csv": "ups",
        "archive/ups/2024/06 - JUNIO/Invoice_5_060124.csv": "ups",  # in its place
        "archive/ups/2024/06 - Junio/Invoice_5_060124.csv": "ups",
        "archive/seur/2024/a.xlsx": "seur",
        "archive/seur/2024/a.pdf": None,  # beside it, with its stem
        "archive/seur/2024/b.xlsx": "seur",
        "archive/seur/2024/13 - Otro/c.xlsx": None,
        "archive/ups/2024/~$lock.csv": None,
        "archive/ups/notes.txt": None,
    }
    files = spark.createDataFrame([(p, p.rsplit("/", 1)[1], c) for p, c in paths.items()], FILES)
    dated = spark.createDataFrame([("archive/seur/2024/a.xlsx", "2024-07"), ("archive/seur/2024/b.xlsx", None)], "source_path string, period string")
    plan = {r.source_path.removeprefix("archive/"): (r.period, r.action, r.target_path and r.target_path.removeprefix("archive/"))
            for r in A.plan_tidying(A.misfiled(files), dated, files).collect()}
    assert plan == {
        "ups/2024/03 - March/Invoice_1_032824.csv": ("2024-03", "move", "ups/2024/03 - Marzo/Invoice_1_032824.csv"),
        "ups/2024/Invoice_2_041524.csv": ("2024-04", "move", "ups/2024/04 - Abril/Invoice_2_041524.csv"),
        "ups/2024/Invoice_2_041524.xlsx.pdf": (None, "no-period", None),
        "ups/2024/Invoice_3_041523.csv": ("2023-04", "year-mismatch", None),
        "ups/2024/old/Invoice_4_050124.csv": ("2024-05", "move", "ups/2024/05 - Mayo/Invoice_4_050124.csv"),
        "ups/2024/older/Invoice_4_050124.csv": ("2024-05", "collision", "ups/2024/05 - Mayo/Invoice_4_050124.csv"),
        "ups/2024/Invoice_5_060124.csv": ("2024-06", "collision", "ups/2024/06 - Junio/Invoice_5_060124.csv"),
        "seur/2024/a.xlsx": ("2024-07", "move", "seur/2024/07 - Julio/a.xlsx"),
        "seur/2024/a.pdf": ("2024-07", "move", "seur/2024/07 - Julio/a.pdf"),
        "seur/2024/b.xlsx": (None, "no-period", None),
        "seur/2024/13 - Otro/c.xlsx": (None, "no-period", None),
    }


def test_no_two_files_move_to_one_place(spark, small, odd):
    for folder in (small, odd):
        rows = archive.tidy_archive(spark, folder).collect()
        held = {r.source_path for r in spark.read.parquet(f"{folder}/invoice_files.parquet").select("source_path").collect()}
        targets = [r.target_path for r in rows if r.action == "move"]
        assert rows and len(set(targets)) == len(targets) and not held & set(targets)
        assert len({r.source_path for r in rows}) == len(rows)


def test_system_files_of_the_inbox_are_planned(spark, small):
    plan = {r.source_path: r for r in archive.plan_placement(spark, small).collect()}
    names = spark.read.parquet(f"{small}/invoice_files.parquet").filter("source_path like 'inbox/%'").collect()
    unfinished = [r.source_path for r in names if r.file_name[:1] == "." or r.file_name[:2] == "~$" or r.file_name.lower()[-4:] == ".tmp"]
    assert set(plan) == {r.source_path for r in names} - set(unfinished)


def test_ingests_write_failures_and_headers(spark, small):
    for carrier in ("seur", "ups", "royalmail"):
        run = feeds.publish_checks(spark, small, carrier)
        failing = {r.source_path: r.problems for r in spark.read.parquet(f"{run}/failures").collect()}
        passing = {r.source_path for r in build.ingested(spark, small, carrier).lines.select("source_path").distinct().collect()}
        assert not set(failing) & passing and all(problems == sorted(set(problems)) != [] for problems in failing.values())
        if carrier != "royalmail":
            headers = spark.read.parquet(f"{run}/headers").collect()
            assert {r.source_path for r in headers} == passing and len(headers) == len(passing)


def test_header_drift_names_the_columns(spark):
    rows = [("a", ["x", "y"]), ("b", ["x", "y"]), ("c", ["y", "x"]), ("d", ["x"]), ("e", [" x", "y", "z"]), ("f", None)]
    files = spark.createDataFrame([(p, "seur", h) for p, h in rows], "source_path string, carrier string, header_cells array<string>")
    assert {r.source_path: r.problems for r in drift_problems(files).collect()} == {
        "c": ["schema_drift: order"], "d": ["schema_drift: y"], "e": ["schema_drift: z"]}


def test_repeated_positions_of_a_stored_table_count_once(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")], "source_path string, row_no bigint, v string")
    for _ in range(3):
        rows.write.mode("append").parquet(str(tmp_path / "lines"))
    stored = spark.read.parquet(str(tmp_path / "lines"))
    assert stored.count() == 9 and sorted(map(tuple, distinct_positions(stored).collect())) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")]


def test_rows_of_a_large_table_stay_where_they_are(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "SMALL_TABLE_BYTES", 0)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20).selectExpr("concat('f', id % 2) as source_path", "id % 18 as row_no", "'x' as v")
        rows.write.parquet(str(tmp_path / "lines"))
        kept = distinct_positions(spark.read.parquet(str(tmp_path / "lines")))
        assert kept.count() == 18
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_values_of_a_file_are_joined_without_a_shuffle(spark, small, monkeypatch):
    monkeypatch.setattr(ingest, "SMALL_TABLE_BYTES", 0)
    lines = type_correos(spark.read.parquet(f"{small}/correos_shipments.parquet"))
    assert lines.filter("invoice_number is not null").count() > 0
    assert "hashpartitioning" not in lines._jdf.queryExecution().executedPlan().toString()


def test_repeated_charges_are_looked_for_once(spark, small, monkeypatch):
    calls = []
    monkeypatch.setattr(ingest, "distinct_positions", lambda df: calls.append(df) or distinct_positions(df))
    assert ingest.type_ups(spark.read.parquet(f"{small}/ups_charges.parquet")).filter("invoice_date is not null").count() > 0
    assert len(calls) == 1


def test_clean_lines_of_a_whole_table_are_not_written(spark, small):
    lines = build.ingested(spark, small, "seur").lines
    assert any("seur_lines" in name for name in lines.inputFiles())


def test_lines_of_chosen_files_are_not_shuffled(spark, small):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        files = spark.read.parquet(f"{small}/ingest_ledger.parquet")
        plan = of_files(spark.read.parquet(f"{small}/seur_lines.parquet"), files)._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_overlap_guard_types_the_lines_once(spark, small):
    read = archive.guard_invoice_overlap(spark, small).inputFiles()
    assert read and not any("seur_lines" in name for name in read)
