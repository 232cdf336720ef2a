"""Checks of files, which files a load reads, and the destination lookup, on rows built here."""

from datetime import datetime

from pyspark.sql import functions as F

from parcelspark.operators import archive as A
from parcelspark.operators import conform, quality


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_file_rules_flag_only_what_breaks_them(spark):
    early, fine, late = datetime(2017, 12, 31, 23), datetime(2020, 1, 1), datetime(2036, 1, 1)
    lines = [("clean", "n", fine, 1.0)] * 19 + [("clean", "n", fine, None)]  # exactly 95 % filled
    lines += [("sparse", "n", fine, 1.0)] * 18 + [("sparse", "n", None, None)]
    lines += [("nulls", None, fine, 1.0), ("nulls", None, fine, 1.0), ("nulls", "n", fine, 1.0)]
    lines += [("early", "n", early, 1.0), ("early", "n", fine, 1.0), ("late", "n", late, 1.0), ("undated", "n", None, 1.0)]
    lines += [("edges", "n", datetime(2018, 1, 1), 1.0), ("edges", "n", datetime(2035, 12, 31, 23), 1.0)]
    rules = quality.FileRules(not_null=("number",), fill_floor={"weight": 0.95}, date_range=("day",))
    df = spark.createDataFrame(lines, "source_path string, number string, day timestamp_ntz, weight double")
    metrics = quality.file_metrics(df, rules)
    assert rows(quality.not_null_violations(metrics, rules)) == {("nulls", "number", 2)}
    assert rows(quality.fill_rate_violations(metrics, rules)) == {("sparse", "weight", 18 / 19, 0.95)}
    assert rows(quality.date_range_violations(metrics, rules)) == {("early", "day", early, fine), ("late", "day", late, late)}
    found = quality.rule_violations(df, rules)
    assert rows(found) == {
        ("nulls", "not_null", "number"), ("sparse", "fill_rate", "weight"), ("early", "date_range", "day"), ("late", "date_range", "day")}
    problems = quality.failures_from(found.union(found).union(spark.createDataFrame([("early", "a", "b")], found.schema)), "ups")
    assert {r.source_path: (r.carrier, r.problems) for r in problems.collect()}["early"] == ("ups", ["a: b", "date_range: day"])


def test_drifted_headers_name_missing_and_added_columns(spark):
    headers = {"a": ["x", "y "], "b": ["x", "y"], "c": ["y", "x"], "d": ["x", "z"], "e": None}
    files = spark.createDataFrame(
        [*((p, "ups", h) for p, h in headers.items()), ("f", None, ["q"]), ("g", "seur", ["q"])],
        "source_path string, carrier string, header_cells array<string>")
    assert {r.source_path: tuple(r)[1:] for r in quality.schema_drift(files).collect()} == {
        "c": ("ups", [], [], True), "d": ("ups", ["y"], ["z"], False)}
    tie = files.filter("source_path in ('c', 'd')").withColumnRenamed("header_cells", "header")  # of equally frequent headers the smallest is expected
    assert [r.expected for r in quality.expected_headers(tie).collect()] == [["x", "z"]]


def test_files_are_classified_by_name_before_header(spark):
    names = {
        "20240115_7_Invoice_9.csv": (None, "royalmail", "name"), "Invoice_12_032824.XLSX": (None, "ups", "name"),
        "0123456789AB1234567.xlsx": (None, "seur", "name"), "x_fac_unico_F2401.xls": (["Doc. Vtas", "Factura"], "correos", "name"),
        "Shipment Detail 3.csv": (None, "wwex", "name"), "Details of Invoice 4.csv": (None, "spring", "name"),
        "05 fatture.xlsx": (["SPEDIZIONE_NUMERO", "x", "DOCUMENTO_NUMERO"], "seitrans", "header"),
        "05 ventas.xlsx": (["Doc. Vtas", "Factura"], "dachser", "header"), "06 ventas.xlsx": (["Doc. Vtas"], None, "unclassified"),
        "Invoice_12.csv": (None, None, "unclassified"),
    }
    files = spark.createDataFrame([(n, n, h) for n, (h, _, _) in names.items()], "source_path string, file_name string, header_cells array<string>")
    assert {r.source_path: (r.carrier, r.reason) for r in A.classify_files(files).collect()} == {n: v[1:] for n, v in names.items()}


def test_a_load_reads_the_newest_month_or_the_asked_one(spark):
    paths = ["archive/ups/2024/03 - Marzo/Invoice_2_032824.csv", "archive/ups/2024/03 - Marzo/Invoice_1_032824.csv",
             "archive/ups/2023/12 - Diciembre/Invoice_1_120123.csv", "archive/ups/2024/04 - Abril/~$Invoice_1_040124.csv",
             "archive/ups/2024/05 - Mayo/notes.txt", "archive/ups/2024/Invoice_1_060124.csv", "inbox/Invoice_1_070124.csv",
             "archive/wwex/2022/01 - Enero/shipment_detail.csv", "archive/wwex/2024/01 - Enero/Invoice_1_010124.csv"]
    files = spark.createDataFrame([(p, p.rsplit("/", 1)[1]) for p in paths], "source_path string, file_name string")
    march = [(paths[1], "ups", "2024-03"), (paths[0], "ups", "2024-03")]
    assert [tuple(r) for r in A.select_period_files(files).collect()] == [*march, (paths[7], "wwex", "2022-01")]
    assert [tuple(r) for r in A.select_period_files(files, "ups").collect()] == march
    assert [tuple(r) for r in A.select_period_files(files, period="2023-12").collect()] == [(paths[2], "ups", "2023-12")]
    assert A.select_period_files(files, "ups", "2024-04").count() == 0


def test_destinations_come_from_overrides_then_the_last_row_of_a_code(spark):
    plazas = spark.createDataFrame(
        [("28", "Madrid", "Madrid", "Francia", 1), (" 28 ", "Madrid", "Madrid", "España", 2), ("p1", "Lisboa", None, "Italia", 3),
         ("99", None, None, "Atlantis", 4)], "code string, province string, community string, country string, table_order long")
    lookup = conform.fold_lookup(plazas)
    assert lookup.count() == 3
    lines = spark.createDataFrame([(" 28",), ("28",), ("p1",), ("X12",), ("99",), ("none",), (None,)], "destino string")
    assert {r.destino: (r.iso2, r.error) for r in conform.resolve_destinations(lines, lookup).collect()} == {
        "28": ("ES", None), "p1": ("PT", None), "X12": ("NO", None), "99": (None, "no iso code"), "none": (None, None), None: (None, None)}
    assert conform.resolve_destinations(lines.filter(F.lit(False)), lookup).count() == 0
