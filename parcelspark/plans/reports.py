"""Report jobs: each reads the stored tables, builds the facts lazily and
returns one measure table.  Only the columns a measure uses are scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelspark.operators import marts as M
from parcelspark.plans.build import facts


def _shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).shipments


def kpi_currency_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency of each carrier-month (and each month overall), or MULTIPLE."""
    return M.kpi_currency_context(_shipments(spark, data_dir))


def kpi_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, parcels and weight per carrier-month."""
    return M.kpi_volume(_shipments(spark, data_dir))


def kpi_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross, base, fuel and other cost in EUR per carrier-month."""
    return M.kpi_cost(_shipments(spark, data_dir))


def kpi_net_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross cost, refunds, net cost and refund rate per carrier-month."""
    f = facts(spark, data_dir)
    return M.kpi_net_cost(f.shipments, f.refunds)


def kpi_unit_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per shipment, parcel and kg, and surcharge shares, per carrier-month."""
    return M.kpi_unit_cost(_shipments(spark, data_dir))


def kpi_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month- and year-to-date shipments and cost per carrier and calendar day."""
    return M.kpi_period_to_date(_shipments(spark, data_dir))


def kpi_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier-month against the same month a year before."""
    return M.kpi_year_over_year(_shipments(spark, data_dir))


def kpi_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domestic and export shipments and cost per carrier-month."""
    return M.kpi_direction(_shipments(spark, data_dir))


def kpi_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and exports per calendar and business day of each carrier-month."""
    return M.kpi_daily_rates(_shipments(spark, data_dir))


def kpi_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active carriers, destinations and service classes per month."""
    return M.kpi_active_counts(_shipments(spark, data_dir))


def kpi_share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each carrier's share of all shipments and of all cost."""
    return M.kpi_share_of_total(_shipments(spark, data_dir))


def kpi_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund measures per carrier-month."""
    f = facts(spark, data_dir)
    return M.kpi_refunds(f.shipments, f.refunds)


def kpi_refunds_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund total and count beside those of the same month a year earlier."""
    return M.kpi_refunds_last_year(facts(spark, data_dir).refunds)


def approx_active_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based distinct shipments and destinations per carrier-month."""
    return M.approx_active_counts(_shipments(spark, data_dir))


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median and 90th percentile of EUR cost per carrier-month."""
    return M.approx_cost_quantiles(_shipments(spark, data_dir))


def report_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and cost at carrier-month, carrier, month and total level."""
    return M.report_overview(_shipments(spark, data_dir))


def report_carrier_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and raw service, with carrier subtotals and a total."""
    return M.report_carrier_detail(_shipments(spark, data_dir))


def report_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carrier × service-class shipment counts and cost shares."""
    return M.report_service_mix(_shipments(spark, data_dir))


def report_top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen costliest destination countries."""
    return M.report_top_destinations(_shipments(spark, data_dir))


def report_refund_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each refund beside the shipment it refers to."""
    f = facts(spark, data_dir)
    return M.report_refund_drilldown(f.shipments, f.refunds)


def shipment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment totals per carrier, per currency and overall."""
    return M.shipment_summary(_shipments(spark, data_dir))


def refund_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refund totals per carrier."""
    return M.refund_summary(facts(spark, data_dir).refunds)


def reject_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per carrier and reason."""
    return M.reject_breakdown(facts(spark, data_dir).rejections)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension spanning the shipments' years."""
    return M.dim_date(_shipments(spark, data_dir))
