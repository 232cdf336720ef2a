"""Whole jobs on the small tables: reference SQL comparisons and invariants."""

import duckdb
import pytest
from pyspark.sql import functions as F

from parcelspark.operators import marts as M
from parcelspark.plans import archive, audit, build, feeds

from comparisons import rows_of


def duck(data_dir, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted([tuple(None if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r)
                   for r in rows], key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.mark.parametrize("job,sql,tables", [
    (audit.service_counts, audit.SERVICE_COUNTS_SQL, ["seur_lines"]),
    (audit.distinct_customers, audit.DISTINCT_CUSTOMERS_SQL, ["seur_lines"]),
    (archive.period_from_content, archive.PERIOD_FROM_CONTENT_SQL, ["seur_lines"]),
    (archive.file_catalog, archive.FILE_CATALOG_SQL, ["invoice_files"]),
    (feeds.weight_bands, feeds.WEIGHT_BANDS_SQL, ["correos_shipments"]),
    (feeds.pad_codes, feeds.PAD_CODES_SQL, ["correos_shipments", "seur_lines"]),
    (feeds.clean_identifiers, feeds.CLEAN_IDENTIFIERS_SQL, ["seur_lines"]),
    (archive.first_occurrence_flag, archive.FIRST_OCCURRENCE_SQL, ["seur_lines"]),
])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_jobs_match_reference_sql(spark, request, which, job, sql, tables):
    data_dir = request.getfixturevalue(which)
    df = job(spark, data_dir)
    expected = norm(duck(data_dir, sql, tables))
    got = norm([tuple(r) for r in df.collect()])
    assert got == expected


def test_routing_conserves_rows_and_net_cost_matches_sql(spark, small):
    routed = build.conformed(spark, small)
    counts = {r.route: r["count"] for r in routed.groupBy("route").count().collect()}
    f = build.split(routed)
    assert f.shipments.count() == counts.get("kept", 0)
    assert f.refunds.count() == counts.get("refund", 0)
    assert f.rejections.count() == counts.get("rejected", 0)
    con = duckdb.connect()
    con.register("shipments", f.shipments.toPandas())
    con.register("refunds", f.refunds.toPandas())
    expected = norm(con.execute(M.NET_COST_BY_CARRIER_MONTH_SQL).fetchall())
    got = norm([tuple(r) for r in M.kpi_net_cost(f.shipments, f.refunds).collect()])
    assert got == expected


def test_results_survive_repartition(spark, small):
    f = build.facts(spark, small)
    a = rows_of(M.kpi_volume(f.shipments), "carrier", "year_month", "shipments", "bultos")
    b = rows_of(M.kpi_volume(f.shipments.repartition(7, "posting_date")), "carrier", "year_month", "shipments", "bultos")
    assert a == b


def test_no_python_udfs_in_core_plans(spark, small):
    f = build.facts(spark, small)
    plan = M.kpi_net_cost(f.shipments, f.refunds)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_quality_gate_passes_clean_files_only(spark, small):
    gate = feeds.quality_gate(spark, small)
    rows = gate.collect()
    assert all((r.passed and r.problems == []) or (not r.passed and r.problems) for r in rows)
    failures = {r.source_path for r in build.ingested(spark, small, "seur").failures.collect()}
    assert failures <= {r.source_path for r in rows if not r.passed}


def test_odd_tables_run_through_the_build(spark, odd):
    f = build.facts(spark, odd)
    assert f.shipments.filter(F.col("total_net") <= 0).count() == 0
    assert f.refunds.filter(F.col("total_net") >= 0).count() == 0
