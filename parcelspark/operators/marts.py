"""Reporting over the shipment and refund facts: summaries, KPIs and reports.

Every measure is a grouped aggregate of the facts (partial aggregation runs
map-side, so a dominant carrier costs no extra shuffle).  Whole-table
totals, calendars and shares are computed on already aggregated
carrier-month frames, whose size depends on the number of carriers and
months, not on the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelspark.functions.services import SERVICE_CLASSES
from parcelspark.functions.util import year_month
from parcelspark.operators.conform import CURRENCIES

CM = ["carrier", "year_month"]


def whole_aggregate() -> Window:
    """A window over a whole, already aggregated frame (carriers × months at most)."""
    return Window.partitionBy()


def with_month(df: DataFrame) -> DataFrame:
    return df.select("*", year_month("posting_date").alias("year_month"))


def ratio(num, den) -> Column:
    """num / den as double; null when the divisor is 0 or null."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def shift_month(ym: Column, months: int) -> Column:
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), months), "yyyy-MM")


def direction(origin: Column, destination: Column) -> Column:
    return (
        F.when(origin.isNull() | destination.isNull(), F.lit("Unknown"))
        .when(origin == destination, F.lit("Domestic"))
        .otherwise(F.lit("International"))
    )


# ---------------------------------------------------------------- build summaries

def shipment_summary(shipments: DataFrame) -> DataFrame:
    """Per carrier, per currency and overall, in one cube pass over the facts."""
    agg = shipments.cube("carrier", "currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("bultos_count").alias("bultos"),
        F.sum("total_net").alias("total_native"),
        F.sum("total_net_eur").alias("total_eur"),
        F.min("posting_date").alias("first_date"),
        F.max("posting_date").alias("last_date"),
        F.count_distinct("currency").alias("currencies"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 1, "carrier").when(F.col("gid") == 2, "currency").when(F.col("gid") == 3, "total")
    return agg.filter(F.col("gid") > 0).select(
        level.alias("level"), "carrier", "currency", "rows", "bultos",
        F.when((F.col("gid") != 3) | (F.col("currencies") <= 1), F.col("total_native")).alias("total_native"),
        "total_eur", "first_date", "last_date",
    )


def refund_summary(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_net").alias("total_native"),
        F.sum("total_net_eur").alias("total_eur"),
    )


def reject_breakdown(rejections: DataFrame) -> DataFrame:
    return rejections.groupBy("carrier", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


def route_counts(routed: DataFrame) -> DataFrame:
    """(carrier, kept, refunds, rejected) from routed conformed rows."""
    return routed.groupBy("carrier").agg(
        F.count_if(F.col("route") == "kept").alias("kept"),
        F.count_if(F.col("route") == "refund").alias("refunds"),
        F.count_if(F.col("route") == "rejected").alias("rejected"),
    )


def validate_fact(shipments: DataFrame, required: list[str], carriers: list[str]) -> DataFrame:
    """One row per check with its violation count (0 included)."""
    checks: list[tuple[str, Column]] = [(f"null:{c}", F.col(c).isNull()) for c in required]
    checks += [
        ("unknown carrier", ~F.coalesce(F.col("carrier").isin(*carriers), F.lit(False))),
        ("unknown currency", ~F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False))),
        ("unknown service_class", ~F.coalesce(F.col("service_class").isin(*SERVICE_CLASSES), F.lit(False))),
        ("bultos_count < 1", F.coalesce(F.col("bultos_count") < 1, F.lit(False))),
        ("total_net <= 0", F.coalesce(F.col("total_net") <= 0, F.lit(False))),
    ]
    counts = shipments.agg(*[F.count_if(cond).alias(f"c{i}") for i, (_, cond) in enumerate(checks)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(f"c{i}").alias("violations")) for i, (name, _) in enumerate(checks)
    ]))
    return counts.select(stacked.alias("v")).select("v.check", "v.violations")


# ---------------------------------------------------------------- calendar

def year_bounds(shipments: DataFrame) -> DataFrame:
    """One row: first and last posting year of the shipments."""
    return shipments.agg(F.year(F.min("posting_date")).alias("first_year"),
                         F.year(F.max("posting_date")).alias("last_year"))


def calendar_days(first_year: Column, last_year: Column) -> Column:
    return F.explode(F.sequence(F.make_date(first_year, F.lit(1), F.lit(1)),
                                F.make_date(last_year, F.lit(12), F.lit(31))))


MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December"]
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def date_attributes(d: Column) -> list[Column]:
    dow = F.weekday(d)
    return [
        d.alias("date"),
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"), F.date_format(d, "yyyy-MM").alias("year_month"),
        F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(d)).alias("month_name"),
        F.element_at(F.array(*[F.lit(m[:3]) for m in MONTH_NAMES]), F.month(d)).alias("month_name_short"),
        dow.alias("day_of_week"),
        F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), dow + 1).alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        (dow >= 5).alias("is_weekend"),
        (dow < 5).alias("is_business_day"),
    ]


def dim_date(shipments: DataFrame) -> DataFrame:
    """Every day from 1 January of the first posting year to 31 December of the last."""
    days = year_bounds(shipments).filter(F.col("first_year").isNotNull()).select(
        calendar_days(F.col("first_year"), F.col("last_year")).alias("d")
    )
    return days.select(*date_attributes(F.col("d")))


def month_days(ym: Column) -> tuple[Column, Column]:
    """(calendar days, Monday–Friday days) of a 'YYYY-MM' month."""
    first = F.to_date(F.concat(ym, F.lit("-01")))
    days = F.sequence(first, F.last_day(first))
    return F.size(days).cast("bigint"), F.size(F.filter(days, lambda x: F.weekday(x) < 5)).cast("bigint")


# ---------------------------------------------------------------- KPIs per carrier-month

def monthly(shipments: DataFrame, *aggs: Column) -> DataFrame:
    return with_month(shipments).groupBy(*CM).agg(*aggs)


def kpi_currency_context(shipments: DataFrame) -> DataFrame:
    agg = with_month(shipments).rollup("year_month", "carrier").agg(
        F.count_distinct("currency").alias("n"), F.min("currency").alias("cur"), F.grouping_id().alias("gid")
    ).filter(F.col("gid") < 3)
    single = F.col("n") == 1
    return agg.select("carrier", "year_month",
                      F.when(single, F.col("cur")).otherwise(F.lit("MULTIPLE")).alias("currency"),
                      single.alias("is_single_currency"))


def kpi_volume(shipments: DataFrame) -> DataFrame:
    m = monthly(shipments, F.count(F.lit(1)).alias("shipments"), F.sum("bultos_count").alias("bultos"),
                F.sum("weight_kg").alias("weight_kg"))
    return m.select(*CM, "shipments", "bultos", "weight_kg",
                    ratio("bultos", "shipments").alias("bultos_per_shipment"),
                    ratio("weight_kg", "shipments").alias("avg_weight_per_shipment"))


def kpi_cost(shipments: DataFrame) -> DataFrame:
    return monthly(shipments, F.sum("total_net_eur").alias("gross_cost"), F.sum("base_cost_eur").alias("base_cost"),
                   F.sum("fuel_surcharge_eur").alias("fuel_surcharge"),
                   F.sum("other_surcharges_eur").alias("other_surcharges"))


def kpi_net_cost(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    gross = monthly(shipments, F.sum("total_net_eur").alias("gross"))
    ref = monthly(refunds, F.sum("total_net_eur").alias("refund"))
    both = gross.join(ref, CM, "full_outer")
    g = F.coalesce(F.col("gross"), F.lit(0.0))
    r = F.coalesce(F.col("refund"), F.lit(0.0))
    return both.select(*CM, g.alias("gross_cost"), r.alias("refund_total"), (g + r).alias("net_cost"),
                       ratio(-r, g).alias("refund_rate"))


def kpi_unit_cost(shipments: DataFrame) -> DataFrame:
    m = monthly(shipments, F.count(F.lit(1)).alias("n"), F.sum("total_net_eur").alias("gross"),
                F.sum("bultos_count").alias("bultos"), F.sum("weight_kg").alias("kg"),
                F.sum("fuel_surcharge_eur").alias("fuel"), F.sum("other_surcharges_eur").alias("other"))
    surcharges = F.coalesce(F.col("fuel"), F.lit(0.0)) + F.coalesce(F.col("other"), F.lit(0.0))
    return m.select(*CM, ratio("gross", "n").alias("cost_per_shipment"), ratio("gross", "bultos").alias("cost_per_bulto"),
                    ratio("gross", "kg").alias("cost_per_kg"), ratio("fuel", "gross").alias("fuel_pct"),
                    ratio(surcharges, "gross").alias("surcharge_pct"))


def kpi_direction(shipments: DataFrame) -> DataFrame:
    d = direction(F.col("origin_country"), F.col("destination_country"))
    cost = F.col("total_net_eur")
    m = monthly(
        shipments,
        F.count(F.lit(1)).alias("n"), F.sum(cost).alias("cost"),
        F.count_if(d == "International").alias("export_shipments"),
        F.count_if(d == "Domestic").alias("domestic_shipments"),
        F.sum(F.when(d == "International", cost)).alias("export_cost_raw"),
        F.sum(F.when(d == "Domestic", cost)).alias("domestic_cost_raw"),
    )
    export_cost = F.coalesce(F.col("export_cost_raw"), F.lit(0.0))
    return m.select(*CM, "export_shipments", "domestic_shipments", export_cost.alias("export_cost"),
                    F.coalesce(F.col("domestic_cost_raw"), F.lit(0.0)).alias("domestic_cost"),
                    ratio("export_shipments", "n").alias("export_pct_shipments"),
                    ratio(export_cost, "cost").alias("export_pct_cost"))


def kpi_daily_rates(shipments: DataFrame) -> DataFrame:
    d = direction(F.col("origin_country"), F.col("destination_country"))
    m = monthly(shipments, F.count(F.lit(1)).alias("n"), F.count_if(d == "International").alias("exports"))
    days, business = month_days(F.col("year_month"))
    m = m.select("*", days.alias("days"), business.alias("business_days"))
    return m.select(*CM, "days", "business_days",
                    ratio("n", "days").alias("shipments_per_day"),
                    ratio("n", "business_days").alias("shipments_per_business_day"),
                    ratio("exports", "days").alias("exports_per_day"),
                    ratio("exports", "business_days").alias("exports_per_business_day"))


def _distinct_with_null(c: str) -> Column:
    return F.count_distinct(c) + F.when(F.count_if(F.col(c).isNull()) > 0, 1).otherwise(0)


def kpi_active_counts(shipments: DataFrame) -> DataFrame:
    return with_month(shipments).groupBy("year_month").agg(
        _distinct_with_null("carrier").cast("bigint").alias("active_carriers"),
        _distinct_with_null("destination_country").cast("bigint").alias("active_destinations"),
        _distinct_with_null("service_class").cast("bigint").alias("active_service_classes"),
    )


def kpi_share_of_total(shipments: DataFrame) -> DataFrame:
    per = shipments.groupBy("carrier").agg(F.count(F.lit(1)).alias("shipments"),
                                           F.sum("total_net_eur").alias("gross_cost"))
    return per.select(
        "carrier", "shipments", "gross_cost",
        ratio(F.col("shipments"), F.sum("shipments").over(whole_aggregate())).alias("pct_shipments"),
        ratio(F.col("gross_cost"), F.sum("gross_cost").over(whole_aggregate())).alias("pct_cost"),
    )


def kpi_refunds(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    r = monthly(
        refunds, F.count(F.lit(1)).alias("refund_count"), F.sum("total_net_eur").alias("refund_total"),
        F.count_distinct("shipment_id").alias("refunded_shipments"),
        F.sum("weight_kg").alias("refund_weight_kg"), F.sum("bultos_count").alias("refund_bultos"),
    )
    s = monthly(shipments, F.count(F.lit(1)).alias("shipment_rows"))
    j = r.join(s, CM, "left")
    return j.select(
        *CM, "refund_count", "refund_total", ratio("refund_total", "refund_count").alias("avg_refund"),
        "refunded_shipments", ratio("refund_total", "refunded_shipments").alias("refund_per_refunded_shipment"),
        ratio("refund_count", "shipment_rows").alias("refunded_shipment_rate"),
        "refund_weight_kg", ratio("refund_weight_kg", "refund_count").alias("avg_weight_per_refund"),
        "refund_bultos", ratio("refund_bultos", "refund_count").alias("bultos_per_refund"),
    )


def _with_last_year(m: DataFrame, measures: list[str]) -> DataFrame:
    """Outer-join each carrier-month with the same month a year earlier (gaps stay gaps)."""
    ly = m.select("carrier", shift_month(F.col("year_month"), 12).alias("year_month"),
                  *[F.col(x).alias(f"{x}_ly") for x in measures])
    return m.join(ly, CM, "full_outer")


def kpi_refunds_last_year(refunds: DataFrame) -> DataFrame:
    m = monthly(refunds, F.sum("total_net_eur").alias("refund_total"), F.count(F.lit(1)).alias("refund_count"))
    j = _with_last_year(m, ["refund_total", "refund_count"])
    return j.select(*CM, *[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c) for c, t in [
        ("refund_total", "double"), ("refund_count", "bigint"),
        ("refund_total_ly", "double"), ("refund_count_ly", "bigint")]])


def kpi_year_over_year(shipments: DataFrame) -> DataFrame:
    m = monthly(shipments, F.sum("total_net_eur").alias("gross_cost"), F.count(F.lit(1)).alias("shipments"))
    j = _with_last_year(m, ["gross_cost", "shipments"])
    year = F.substring("year_month", 1, 4).cast("int")
    with_year = j.select("*", year.alias("_y"))
    bounds = with_year.select(
        "*",
        F.min(F.when(F.col("shipments").isNotNull(), F.col("_y"))).over(whole_aggregate()).alias("_first"),
        F.max(F.when(F.col("shipments").isNotNull(), F.col("_y"))).over(whole_aggregate()).alias("_last"),
    )
    kept = bounds.filter((F.col("_y") >= F.col("_first")) & (F.col("_y") <= F.col("_last")))
    g = F.coalesce(F.col("gross_cost"), F.lit(0.0))
    gl = F.coalesce(F.col("gross_cost_ly"), F.lit(0.0))
    s = F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint")
    sl = F.coalesce(F.col("shipments_ly"), F.lit(0)).cast("bigint")
    cp, cpl = ratio(g, s), ratio(gl, sl)
    return kept.select(
        *CM, g.alias("gross_cost"), gl.alias("gross_cost_ly"), (g - gl).alias("yoy_delta"),
        ratio(g - gl, gl).alias("yoy_pct"), s.alias("shipments"), sl.alias("shipments_ly"),
        ratio(s - sl, sl).alias("shipments_yoy_pct"), cp.alias("cpship"), cpl.alias("cpship_ly"),
        (cp - cpl).alias("cpship_delta"), ratio(cp - cpl, cpl).alias("cpship_pct"),
    )


def kpi_period_to_date(shipments: DataFrame) -> DataFrame:
    """Running month- and year-to-date totals per carrier on every calendar day."""
    daily = shipments.groupBy("carrier", F.to_date("posting_date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_net_eur").alias("cost")
    )
    per_carrier = daily.groupBy("carrier").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    # Calendar years span all carriers' shipments; one row per carrier, so the window is tiny.
    spans = per_carrier.select(
        "carrier",
        F.year(F.min("lo").over(whole_aggregate())).alias("y0"),
        F.year(F.max("hi").over(whole_aggregate())).alias("y1"),
    )
    dense = spans.select("carrier", calendar_days(F.col("y0"), F.col("y1")).alias("date"))
    filled = dense.join(daily, ["carrier", "date"], "left").select(
        "carrier", "date", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("cost", F.lit(0.0)).alias("cost"),
    )
    upto = Window.unboundedPreceding, Window.currentRow
    mtd = Window.partitionBy("carrier", F.year("date"), F.month("date")).orderBy("date").rowsBetween(*upto)
    ytd = Window.partitionBy("carrier", F.year("date")).orderBy("date").rowsBetween(*upto)
    return filled.select(
        "carrier", "date",
        F.sum("n").over(mtd).cast("bigint").alias("shipments_mtd"),
        F.sum("n").over(ytd).cast("bigint").alias("shipments_ytd"),
        F.sum("cost").over(mtd).alias("cost_mtd"),
        F.sum("cost").over(ytd).alias("cost_ytd"),
    )


def approx_active_counts(shipments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts: constant memory per group at any scale."""
    return monthly(
        shipments,
        F.approx_count_distinct("shipment_id", rsd).alias("approx_shipments"),
        F.approx_count_distinct("destination_country", rsd).alias("approx_destinations"),
    )


def approx_cost_quantiles(shipments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald–Khanna quantile sketches: rank error ≤ 1/accuracy of the group size."""
    q = F.percentile_approx("total_net_eur", [0.5, 0.9], accuracy)
    m = monthly(shipments, F.count(F.lit(1)).alias("n"), q.alias("q"))
    return m.select(*CM, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# ---------------------------------------------------------------- reports

def report_overview(shipments: DataFrame) -> DataFrame:
    agg = with_month(shipments).cube(*CM).agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("total_net_eur").alias("gross_cost"), F.grouping_id().alias("gid")
    )
    level = (F.when(F.col("gid") == 0, "carrier_month").when(F.col("gid") == 1, "carrier")
             .when(F.col("gid") == 2, "month").otherwise("total"))
    return agg.select(level.alias("level"), *CM, "shipments", "gross_cost")


def report_carrier_detail(shipments: DataFrame) -> DataFrame:
    agg = shipments.rollup("carrier", "service_raw").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("total_net_eur").alias("gross_cost"),
        F.sum("bultos_count").alias("bultos"), F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, "service").when(F.col("gid") == 1, "carrier").otherwise("total")
    return agg.select(level.alias("level"), "carrier", "service_raw", "shipments", "gross_cost",
                      ratio("gross_cost", "bultos").alias("cost_per_bulto"))


def report_service_mix(shipments: DataFrame) -> DataFrame:
    per = shipments.groupBy("carrier", "service_class").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_net_eur").alias("cost")
    )
    by_class = Window.partitionBy("service_class")
    shares = per.select("*", ratio(F.col("cost"), F.sum("cost").over(by_class)).alias("share"))
    counts = shares.groupBy("carrier").pivot("service_class", SERVICE_CLASSES).agg(
        F.first("n").alias("n"), F.first("share").alias("share")
    )
    cols = [F.coalesce(F.col(f"{c}_n"), F.lit(0)).cast("bigint").alias(c) for c in SERVICE_CLASSES]
    # A carrier without any of a class has no part of its cost; only a class without cost has no shares.
    everyone = Window.partitionBy()
    cols += [F.coalesce(f"{c}_share", F.when(F.max(f"{c}_share").over(everyone).isNotNull(), 0.0)).alias(f"{c}_cost_share")
             for c in SERVICE_CLASSES]
    return counts.select("carrier", *cols)


def report_top_destinations(shipments: DataFrame, top: int = 15) -> DataFrame:
    per = shipments.filter(F.col("destination_country").isNotNull()).groupBy("destination_country").agg(
        F.sum("total_net_eur").alias("gross_cost"), F.count(F.lit(1)).alias("shipments")
    )
    ranked = per.orderBy(F.col("gross_cost").desc_nulls_last(), F.col("destination_country")).limit(top)
    order = Window.orderBy(F.col("gross_cost").desc_nulls_last(), F.col("destination_country"))
    return ranked.select(F.row_number().over(order).cast("bigint").alias("rank"), "destination_country",
                         "gross_cost", "shipments", ratio("gross_cost", "shipments").alias("cost_per_shipment"))


def report_refund_drilldown(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Each refund beside its original shipment, reduced first to one row per key."""
    orig = shipments.groupBy("carrier", "shipment_id").agg(
        F.count(F.lit(1)).alias("orig_shipments"), F.min("posting_date").alias("orig_first_posting"),
        F.sum("total_net_eur").alias("orig_total_eur"),
    )
    return refunds.select("carrier", "shipment_id", "posting_date", "total_net_eur", "source_file").join(
        orig, ["carrier", "shipment_id"], "left"
    )


# Reference SQL (DuckDB) over views ``shipments`` and ``refunds`` of the facts.
NET_COST_BY_CARRIER_MONTH_SQL = """
WITH g AS (SELECT carrier, strftime(posting_date, '%Y-%m') AS year_month, sum(total_net_eur) AS gross
           FROM shipments GROUP BY ALL),
     r AS (SELECT carrier, strftime(posting_date, '%Y-%m') AS year_month, sum(total_net_eur) AS refund
           FROM refunds GROUP BY ALL)
SELECT coalesce(g.carrier, r.carrier) AS carrier, coalesce(g.year_month, r.year_month) AS year_month,
       coalesce(gross, 0) AS gross_cost, coalesce(refund, 0) AS refund_total,
       coalesce(gross, 0) + coalesce(refund, 0) AS net_cost,
       CASE WHEN coalesce(gross, 0) <> 0 THEN -coalesce(refund, 0) / gross END AS refund_rate
FROM g FULL OUTER JOIN r ON g.carrier = r.carrier AND g.year_month = r.year_month
"""
