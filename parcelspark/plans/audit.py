"""Audit jobs: web orders re-priced against the tariff, and fuel-index checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions.text import trim_space
from parcelspark.operators import audit as AU
from parcelspark.operators.ingest import distinct_positions
from parcelspark.plans.build import destination_lookup
from parcelspark.session import keep, new_run_dir
from parcelspark.sources.tables import read_ordered, read_table


# The invoice-line columns the audit reads.
AUDIT_LINE_COLUMNS = ["referencia", *AU.LINE_FIELDS]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The invoice lines without repeated positions; only the columns that an audit step uses are read."""
    return distinct_positions(read_table(spark, data_dir, "seur_lines"))


def audited(spark: SparkSession, data_dir: str) -> DataFrame:
    # The audit reads lines only through the principal line of each reference,
    # a max_by whose order includes the position: copies cannot change it, so
    # no de-duplication is needed there.
    return AU.audit(
        read_ordered(spark, data_dir, "web_orders"),
        read_table(spark, data_dir, "seur_lines", AUDIT_LINE_COLUMNS),
        destination_lookup(spark, data_dir),
        read_table(spark, data_dir, "rate_cards"),
        read_ordered(spark, data_dir, "fuel_index", ["period_start", "period_end", "national", "international"]),
    )


def audit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web order re-priced from the tariff with its verdicts.

    Writes these rows as ``orders`` and the order export with expected totals as ``export`` into a new run folder.
    """
    run = new_run_dir(spark, "audit")
    judged = keep(audited(spark, data_dir))
    judged.select(*AU.AUDIT_COLUMNS).write.parquet(f"{run}/orders")
    AU.comparison(read_table(spark, data_dir, "web_orders"), judged).write.parquet(f"{run}/export")
    return spark.read.parquet(f"{run}/orders")


def audit_principal_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The principal invoice line of each order reference."""
    return AU.principal_lines(_lines(spark, data_dir)).select("referencia", "source_path", "row_no", "portes")


def audit_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against billed weight of every matched order."""
    a = audited(spark, data_dir).filter("has_line")
    return a.select("order_id", "declared_weight", "billed_weight", "weight_check")


def audit_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate national zones of every matched order."""
    a = audited(spark, data_dir).filter("has_line")
    return a.select("order_id", F.col("national_zones").alias("zones"))


def audit_band_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tariff rate of each matched order in each candidate zone."""
    return AU.band_rates(audited(spark, data_dir))


def _judged(spark: SparkSession, data_dir: str, national: bool) -> DataFrame:
    a = audited(spark, data_dir)
    flag = "_national" if national else "_intl"
    return a.filter(F.col("has_line") & F.col(flag) & (F.col("verdict") != "UNVERIFIED")).select(
        "order_id", "zone_or_country", "expected_portes", "diff", "verdict", "note")


def audit_national(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of national services against the candidate zones' rates."""
    return _judged(spark, data_dir, True)


def audit_international(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts of international services against the country's price list."""
    return _judged(spark, data_dir, False)


def audit_fuel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel surcharge of every matched order against the weekly index."""
    a = audited(spark, data_dir).filter("has_line")
    return a.select("order_id", "fuel_period", "billed_fuel", "expected_fuel", "fuel_verdict", "fuel_diff",
                    "cost_diff")


def audit_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order export with expected total, gap, verdict and reasons."""
    return AU.comparison(read_table(spark, data_dir, "web_orders"), audited(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict counts, totals and gaps of the whole audit."""
    return AU.summary(audited(spark, data_dir))


def overcharge_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audited overcharges per consolidated client and invoice month."""
    return AU.overcharge_by_client(audited(spark, data_dir))


def reconstruct_fuel_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly median fuel-to-carriage ratio per scope, from the invoices."""
    return AU.weekly_median(AU.fuel_ratios(_lines(spark, data_dir)))


def fuel_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose fuel ratio strays more than 0.005 from their week's median."""
    ratios = AU.fuel_ratios(_lines(spark, data_dir))
    medians = AU.weekly_median(ratios)
    joined = ratios.join(medians.select("week_start", "scope", "median_ratio"), ["week_start", "scope"])
    return joined.filter(F.abs(F.col("ratio") - F.col("median_ratio")) > 0.005).select(
        "source_path", "row_no", "week_start", "scope", "ratio", "median_ratio")


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (client code, alias, recipient) triples of the invoice lines."""
    return read_table(spark, data_dir, "seur_lines",
                      ["codigo_cliente_consolidado", "alias_razon_social", "destinatario"]).distinct()


def service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per full service name, largest first."""
    lines = read_table(spark, data_dir, "seur_lines", ["nombre_completo_servicio"])
    return lines.groupBy("nombre_completo_servicio").agg(F.count(F.lit(1)).alias("lines")).orderBy(
        F.col("lines").desc(), F.col("nombre_completo_servicio").asc_nulls_last())


def enrich_carrier_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with destination, origin and client lookups; clients reduced to one alias first."""
    lines = read_table(spark, data_dir, "seur_lines", ["source_path", "row_no", "destino", "origen",
                                                       "codigo_cliente_consolidado", "alias_razon_social"])
    lookup = destination_lookup(spark, data_dir)
    aliases = (
        lines.filter(F.col("alias_razon_social").isNotNull())
        .groupBy("codigo_cliente_consolidado", "alias_razon_social").count()
        .groupBy("codigo_cliente_consolidado")
        .agg(F.min_by("alias_razon_social", F.struct(-F.col("count"), F.col("alias_razon_social"))).alias("client_alias"))
        .filter(F.col("codigo_cliente_consolidado").isNotNull())
    )
    dest = lookup.select(F.col("code").alias("_d"), F.col("province").alias("dest_province"),
                         F.col("community").alias("dest_community"), F.col("country").alias("dest_country"))
    orig = lookup.select(F.col("code").alias("_o"), F.col("province").alias("origin_province"))
    # The destination lookup is a fixed-size reference table.
    out = (
        lines.join(F.broadcast(dest), F.upper(trim_space("destino")) == F.col("_d"), "left")
        .join(F.broadcast(orig), F.upper(trim_space("origen")) == F.col("_o"), "left")
        .join(aliases, "codigo_cliente_consolidado", "left")
    )
    return out.select("source_path", "row_no", "destino", "dest_province", "dest_community", "dest_country",
                      "origen", "origin_province", "codigo_cliente_consolidado", "client_alias")


# Reference SQL (DuckDB, over the stored tables as views) stating what the
# simpler lookups return; tests compare the Spark jobs with it.
SERVICE_COUNTS_SQL = """
SELECT nombre_completo_servicio, count(*) AS lines
FROM seur_lines
GROUP BY nombre_completo_servicio
ORDER BY lines DESC, nombre_completo_servicio ASC NULLS LAST
"""

DISTINCT_CUSTOMERS_SQL = """
SELECT DISTINCT codigo_cliente_consolidado, alias_razon_social, destinatario
FROM seur_lines
"""
