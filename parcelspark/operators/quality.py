"""Per-file data-quality checks.

A carrier's rules (not-null columns, fill-rate floors, plausible date columns)
are evaluated in ONE grouped aggregate per file; Spark computes it map-side
first, so a very large file costs no more than many small ones.  Violations
come back as tables rather than exceptions, so one bad file never stops the
others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.dates import PLAUSIBLE_FROM, PLAUSIBLE_TO
from parcelspark.functions.text import trim_space


@dataclass(frozen=True)
class FileRules:
    """Plausibility rules of one feed."""

    not_null: tuple[str, ...] = ()
    fill_floor: dict[str, float] = field(default_factory=dict)
    date_range: tuple[str, ...] = ()


# Rules per carrier (floor 0.95 unless stated; dates within 2018-01-01..2035-12-31).
RULES = {
    "seur": FileRules(
        not_null=("numero_factura", "numero_linea", "fecha_factura", "numero_expedicion"),
        fill_floor={c: 0.95 for c in ("bultos", "peso", "portes", "importe_facturado", "fecha_servicio")},
        date_range=("fecha_factura", "fecha_servicio"),
    ),
    "ups": FileRules(not_null=("invoice_number", "invoice_date"), date_range=("invoice_date",)),
    "correos": FileRules(
        not_null=("n_envio", "peso_kilos"),
        fill_floor={c: 0.95 for c in ("f_albaran", "f_admision", "bultos", "porte", "imp_total")},
        date_range=("f_admision",),
    ),
    "wwex": FileRules(not_null=("tracking_no",), date_range=("ship_date",)),
    "spring": FileRules(not_null=("invoice_number", "invoice_date", "connote"), date_range=("invoice_date",)),
    "royalmail": FileRules(
        not_null=("document_number", "docket_number", "net_value"),
        fill_floor={"posting_date": 0.95, "quantity": 0.95},
        date_range=("posting_date",),
    ),
}

VIOLATION_SCHEMA = "source_path string, check string, column_name string"


def file_metrics(lines: DataFrame, rules: FileRules) -> DataFrame:
    """One row per file: row count, null counts, non-null counts, min and max dates."""
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for c in rules.not_null:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"))
    for c in rules.fill_floor:
        aggs.append(F.count(F.col(c)).alias(f"filled__{c}"))
    for c in rules.date_range:
        aggs.append(F.min(c).alias(f"min__{c}"))
        aggs.append(F.max(c).alias(f"max__{c}"))
    return lines.groupBy("source_path").agg(*aggs)


def _long(metrics: DataFrame, entries: list[tuple[str, Column, Column]], value_type: str) -> DataFrame:
    """Stack (column_name, value, flag) triples of a wide metrics frame into rows."""
    if not entries:
        return None
    rows = F.explode(
        F.array(*[
            F.struct(F.lit(name).alias("column_name"), value.cast(value_type).alias("value"), flag.alias("flag"))
            for name, value, flag in entries
        ])
    ).alias("m")
    return metrics.select("source_path", "rows", rows).select("source_path", "rows", "m.*")


def not_null_violations(metrics: DataFrame, rules: FileRules) -> DataFrame | None:
    entries = [(c, F.col(f"nulls__{c}"), F.col(f"nulls__{c}") > 0) for c in rules.not_null]
    long = _long(metrics, entries, "bigint")
    if long is None:
        return None
    return long.filter("flag").select("source_path", "column_name", F.col("value").alias("nulls"))


def fill_rate_violations(metrics: DataFrame, rules: FileRules) -> DataFrame | None:
    entries = []
    for c, floor in rules.fill_floor.items():
        fill = F.try_divide(F.col(f"filled__{c}").cast("double"), F.col("rows"))
        entries.append((c, F.struct(fill.alias("fill"), F.lit(float(floor)).alias("floor")), fill < F.lit(floor)))
    if not entries:
        return None
    rows = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), v.alias("v"), fl.alias("flag")) for n, v, fl in entries
    ])).alias("m")
    return (
        metrics.filter(F.col("rows") > 0)
        .select("source_path", rows)
        .filter("m.flag")
        .select("source_path", "m.column_name", "m.v.fill", "m.v.floor")
    )


def date_range_violations(metrics: DataFrame, rules: FileRules) -> DataFrame | None:
    if not rules.date_range:
        return None
    lo, hi = F.lit(PLAUSIBLE_FROM).cast("date"), F.lit(PLAUSIBLE_TO).cast("date")
    rows = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"min__{c}").cast("timestamp_ntz").alias("min_date"),
            F.col(f"max__{c}").cast("timestamp_ntz").alias("max_date"),
        )
        for c in rules.date_range
    ])).alias("m")
    return (
        metrics.select("source_path", rows)
        .select("source_path", "m.*")
        .filter((F.to_date("min_date") < lo) | (F.to_date("max_date") > hi))
    )


def rule_violations(lines: DataFrame, rules: FileRules) -> DataFrame:
    """All rule violations of every file as (source_path, check, column_name), found in one pass over the lines."""
    lo, hi = F.lit(PLAUSIBLE_FROM).cast("date"), F.lit(PLAUSIBLE_TO).cast("date")
    found = [("not_null", c, F.col(f"nulls__{c}") > 0) for c in rules.not_null]
    found += [("fill_rate", c, F.try_divide(F.col(f"filled__{c}").cast("double"), F.col("rows")) < F.lit(floor))
              for c, floor in rules.fill_floor.items()]
    found += [("date_range", c, (F.to_date(f"min__{c}") < lo) | (F.to_date(f"max__{c}") > hi)) for c in rules.date_range]
    checks = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(c).alias("column_name"), flag.alias("flag")) for check, c, flag in found
    ])).alias("v")
    return file_metrics(lines, rules).select("source_path", checks).filter("v.flag").select("source_path", "v.check", "v.column_name")


def failures_from(violations: DataFrame, carrier: str) -> DataFrame:
    """One failure row per file: its carrier and sorted, distinct problem texts."""
    return (
        violations.groupBy("source_path")
        .agg(F.array_sort(F.collect_set(F.concat_ws(": ", "check", "column_name"))).alias("problems"))
        .select("source_path", F.lit(carrier).alias("carrier"), "problems")
    )


def expected_headers(files: DataFrame) -> DataFrame:
    """Per carrier, the header most of its files share (ties: the smallest list).

    ``files`` has carrier and a trimmed ``header`` array; the result has one row per carrier, so joining it back is a
    small equi-join on carrier.
    """
    counts = files.filter(F.col("header").isNotNull()).groupBy("carrier", "header").count()
    best = F.min_by("header", F.struct(-F.col("count"), F.col("header")))
    return counts.groupBy("carrier").agg(best.alias("expected"))


def drifted_names(expected: Column, header: Column) -> Column:
    """What tells a header from the expected one: names missing or added, or only ``order``; ``header`` if unreadable."""
    names = F.array_union(F.array_except(expected, header), F.array_except(header, expected))
    return F.when(header.isNull(), F.array(F.lit("header"))).when(
        expected.isNull() | (header == expected), F.array().cast("array<string>")).when(
        F.size(names) == 0, F.array(F.lit("order"))).otherwise(names)


def schema_drift(classified_files: DataFrame) -> DataFrame:
    """Per file with a carrier and a header: missing and added names, or a pure reordering.

    Names are compared with :func:`expected_headers` after trimming.  Clean files are absent from the result.
    """
    files = classified_files.filter(F.col("carrier").isNotNull() & F.col("header_cells").isNotNull()).select(
        "source_path", "carrier",
        F.transform("header_cells", trim_space).alias("header"),
    )
    joined = files.join(expected_headers(files), "carrier")
    missing = F.array_except("expected", "header")
    added = F.array_except("header", "expected")
    out = joined.select(
        "source_path", "carrier", missing.alias("missing"), added.alias("added"),
        ((F.size(missing) == 0) & (F.size(added) == 0) & (F.col("header") != F.col("expected"))).alias("reordered"),
    )
    return out.filter((F.size("missing") > 0) | (F.size("added") > 0) | F.col("reordered"))


def drift_problems(classified_files: DataFrame) -> DataFrame:
    """(source_path, carrier, problems) of the files that :func:`schema_drift` lists."""
    names = F.when(F.col("reordered"), F.array(F.lit("order"))).otherwise(F.array_union("missing", "added"))
    problems = F.transform(names, lambda name: F.concat(F.lit("schema_drift: "), name))
    return schema_drift(classified_files).select("source_path", "carrier", problems.alias("problems"))
