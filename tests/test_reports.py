"""Summaries, reports and the calendar, against values worked out by hand."""

from datetime import date

import pytest

from parcelspark.operators import marts


@pytest.fixture(scope="module")
def shipments(spark):
    return spark.sql("""SELECT * FROM VALUES
        ('ups', DATE'2024-12-30', 'GBP', 's1', 1L, 10.0D, 11.5D, 'FR', 'Express', 'parcel'),
        ('ups', DATE'2025-01-02', 'USD', 's2', 3L, 20.0D, 17.0D, 'DE', 'Express', 'parcel'),
        ('ups', DATE'2025-01-02', 'GBP', 's2', 0L, 2.0D, 2.3D, 'FR', 'LTL', 'freight'),
        ('seur', DATE'2025-01-04', 'EUR', 's3', 2L, 8.0D, 8.0D, NULL, 'Express', 'parcel'),
        ('seur', DATE'2025-01-31', 'EUR', 's4', NULL, 4.2D, 4.2D, 'ES', NULL, NULL)
        AS t(carrier, posting_date, currency, shipment_id, bultos_count, total_net, total_net_eur, destination_country,
             service_raw, service_class)""")


@pytest.fixture(scope="module")
def refunds(spark):
    return spark.sql("""SELECT * FROM VALUES
        ('ups', DATE'2025-02-01', 's2', -4.0D, -3.4D, 'f1'), ('ups', DATE'2025-02-01', 'none', -1.0D, -1.0D, 'f1'),
        ('seur', DATE'2025-02-03', NULL, -2.0D, -2.0D, 'f2')
        AS t(carrier, posting_date, shipment_id, total_net, total_net_eur, source_file)""")


def rounded(df):
    """All rows, with numbers that sums in another order don't change."""
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_shipment_summary_has_native_totals_within_one_currency(shipments):
    first, last = date(2024, 12, 30), date(2025, 1, 31)
    assert rounded(marts.shipment_summary(shipments)) == {
        ("carrier", "ups", None, 3, 4, 32.0, 30.8, first, date(2025, 1, 2)),
        ("carrier", "seur", None, 2, 2, 12.2, 12.2, date(2025, 1, 4), last),
        ("currency", None, "GBP", 2, 1, 12.0, 13.8, first, date(2025, 1, 2)),
        ("currency", None, "USD", 1, 3, 20.0, 17.0, date(2025, 1, 2), date(2025, 1, 2)),
        ("currency", None, "EUR", 2, 2, 12.2, 12.2, date(2025, 1, 4), last),
        ("total", None, None, 5, 6, None, 43.0, first, last),
    }
    euros = {r.level: r.total_native for r in marts.shipment_summary(shipments.filter("currency = 'EUR'")).collect()}
    assert euros["total"] == pytest.approx(12.2)


def test_refund_summary_and_reject_breakdown(spark, refunds):
    assert rounded(marts.refund_summary(refunds)) == {("ups", 2, -5.0, -4.4), ("seur", 1, -2.0, -2.0)}
    rejected = spark.createDataFrame([("ups", "a"), ("ups", "a"), ("ups", "b"), ("seur", "a")], "carrier string, reject_reason string")
    assert rounded(marts.reject_breakdown(rejected)) == {("ups", "a", 2), ("ups", "b", 1), ("seur", "a", 1)}


def test_fact_checks_count_violations(shipments):
    found = {r.check: r.violations for r in marts.validate_fact(shipments, ["shipment_id", "destination_country"], ["ups"]).collect()}
    assert found == {
        "null:shipment_id": 0, "null:destination_country": 1, "unknown carrier": 2, "unknown currency": 0,
        "unknown service_class": 1, "bultos_count < 1": 1, "total_net <= 0": 0}


def test_calendar_covers_whole_years(shipments):
    days = {r.date: r for r in marts.dim_date(shipments).collect()}
    assert min(days) == date(2024, 1, 1) and max(days) == date(2025, 12, 31) and len(days) == 366 + 365
    day = days[date(2024, 12, 29)]  # a Sunday
    assert tuple(day)[1:] == (2024, 4, 12, 29, "2024-12", "December", "Dec", 6, "Sunday", 52, True, False)
    assert marts.dim_date(shipments.limit(0)).count() == 0


def test_running_totals_begin_anew_each_month_and_year(shipments):
    found = {(r.carrier, r.date): tuple(r)[2:] for r in marts.kpi_period_to_date(shipments).collect()}
    assert len(found) == 2 * (366 + 365)
    assert found["ups", date(2024, 12, 29)] == (0, 0, 0.0, 0.0)
    assert found["ups", date(2024, 12, 31)] == (1, 1, 11.5, 11.5)
    assert found["ups", date(2025, 1, 1)] == (0, 0, 0.0, 0.0)
    assert found["ups", date(2025, 2, 1)] == (0, 2, 0.0, pytest.approx(19.3))
    assert found["seur", date(2025, 1, 31)] == (2, 2, pytest.approx(12.2), pytest.approx(12.2))


def test_overview_has_every_level(shipments):
    assert rounded(marts.report_overview(shipments)) == {
        ("carrier_month", "ups", "2024-12", 1, 11.5), ("carrier_month", "ups", "2025-01", 2, 19.3),
        ("carrier_month", "seur", "2025-01", 2, 12.2), ("carrier", "ups", None, 3, 30.8), ("carrier", "seur", None, 2, 12.2),
        ("month", None, "2024-12", 1, 11.5), ("month", None, "2025-01", 4, 31.5), ("total", None, None, 5, 43.0)}


def test_carrier_detail_tells_a_missing_service_from_a_subtotal(shipments):
    assert rounded(marts.report_carrier_detail(shipments)) == {
        ("service", "ups", "Express", 2, 28.5, 7.125), ("service", "ups", "LTL", 1, 2.3, None),
        ("service", "seur", "Express", 1, 8.0, 4.0), ("service", "seur", None, 1, 4.2, None),
        ("carrier", "ups", None, 3, 30.8, 7.7), ("carrier", "seur", None, 2, 12.2, 6.1), ("total", None, None, 5, 43.0, round(43 / 6, 9))}


def test_service_mix_shares_each_class_among_carriers(shipments):
    found = {r.carrier: r for r in marts.report_service_mix(shipments).collect()}
    assert (found["ups"].parcel, found["ups"].freight, found["seur"].parcel, found["seur"].freight) == (2, 1, 1, 0)
    assert found["ups"].parcel_cost_share == pytest.approx(28.5 / 36.5)
    assert (found["ups"].freight_cost_share, found["seur"].freight_cost_share, found["ups"].letter_cost_share) == (1.0, 0.0, None)


def test_top_destinations_rank_by_cost_then_name(shipments):
    more = shipments.union(shipments.selectExpr(
        "carrier", "posting_date", "currency", "shipment_id", "bultos_count", "total_net",
        "CASE WHEN destination_country = 'ES' THEN 4.2D ELSE 0.0D END", "if(destination_country = 'ES', 'AT', 'DE')", "service_raw", "service_class"))
    assert [(r.rank, r.destination_country, round(r.gross_cost, 9), r.shipments) for r in marts.report_top_destinations(more, top=4).collect()] == [
        (1, "DE", 17.0, 5), (2, "FR", 13.8, 2), (3, "AT", 4.2, 1), (4, "ES", 4.2, 1)]


def test_refunds_stand_beside_what_they_refund(shipments, refunds):
    found = {(r.carrier, r.shipment_id): (r.orig_shipments, r.orig_first_posting, r.orig_total_eur and round(r.orig_total_eur, 9))
             for r in marts.report_refund_drilldown(shipments, refunds).collect()}
    assert found == {("ups", "s2"): (2, date(2025, 1, 2), 19.3), ("ups", "none"): (None,) * 3, ("seur", None): (None,) * 3}


def test_sketches_are_exact_on_few_rows(spark, shipments):
    found = {(r.carrier, r.year_month): tuple(r)[2:] for r in marts.approx_active_counts(shipments).collect()}
    assert found == {("ups", "2024-12"): (1, 1), ("ups", "2025-01"): (1, 2), ("seur", "2025-01"): (2, 1)}
    costs = spark.range(1, 1001).selectExpr("'a' AS carrier", "DATE'2025-01-01' AS posting_date", "cast(id AS double) AS total_net_eur")
    assert [tuple(r)[2:] for r in marts.approx_cost_quantiles(costs).collect()] == [(1000, 500.0, 900.0)]
