"""Measures per carrier and month, against values worked out by hand."""

import pytest

from parcelspark.operators import marts

@pytest.fixture(scope="module")
def shipments(spark):
    return spark.sql("""SELECT * FROM VALUES
        ('A', DATE'2025-02-03', 'EUR', 's1', 1L, 2.0D, 10.0D, 8.0D, 1.0D, 1.0D, 'ES', 'ES', 'Standard'),
        ('A', DATE'2025-02-10', 'EUR', 's2', 3L, 6.0D, 30.0D, 24.0D, 3.0D, 3.0D, 'ES', 'FR', 'Express'),
        ('A', DATE'2024-02-10', 'EUR', 's3', 1L, 1.0D, 20.0D, 20.0D, 0.0D, NULL, 'ES', 'FR', 'Express'),
        ('B', DATE'2025-02-10', 'USD', 's4', 2L, 0.0D, 60.0D, 60.0D, NULL, NULL, 'US', NULL, NULL)
        AS t(carrier, posting_date, currency, shipment_id, bultos_count, weight_kg, total_net_eur, base_cost_eur,
             fuel_surcharge_eur, other_surcharges_eur, origin_country, destination_country, service_class)""")


@pytest.fixture(scope="module")
def refunds(spark):
    rows = "SELECT 'A' AS carrier, DATE'2025-02-20' AS posting_date, 's1' AS shipment_id, 1L AS bultos_count, 2.0D AS weight_kg"
    return spark.sql(f"{rows}, -4.0D AS total_net_eur UNION ALL {rows}, -6.0D")


def by_month(df):
    return {(r.carrier, r.year_month): tuple(r)[2:] for r in df.collect()}


def test_volume_and_cost(shipments):
    assert by_month(marts.kpi_volume(shipments)) == {
        ("A", "2025-02"): (2, 4, 8.0, 2.0, 4.0), ("A", "2024-02"): (1, 1, 1.0, 1.0, 1.0), ("B", "2025-02"): (1, 2, 0.0, 2.0, 0.0)}
    assert by_month(marts.kpi_cost(shipments)) == {
        ("A", "2025-02"): (40.0, 32.0, 4.0, 4.0), ("A", "2024-02"): (20.0, 20.0, 0.0, None), ("B", "2025-02"): (60.0, 60.0, None, None)}


def test_unit_cost_is_null_without_a_divisor(shipments):
    found = by_month(marts.kpi_unit_cost(shipments))
    assert found["A", "2025-02"] == (20.0, 10.0, 5.0, 0.1, 0.2)
    assert found["B", "2025-02"] == (60.0, 30.0, None, None, 0.0)


def test_direction_and_daily_rates(shipments):
    assert by_month(marts.kpi_direction(shipments))["A", "2025-02"] == (1, 1, 30.0, 10.0, 0.5, 0.75)
    assert by_month(marts.kpi_direction(shipments))["B", "2025-02"] == (0, 0, 0.0, 0.0, 0.0, 0.0)
    assert by_month(marts.kpi_daily_rates(shipments))["A", "2025-02"] == (28, 20, 2 / 28, 0.1, 1 / 28, 0.05)


def test_shares_currencies_and_active_counts(shipments):
    assert {r.carrier: tuple(r)[1:] for r in marts.kpi_share_of_total(shipments).collect()} == {
        "A": (3, 60.0, 0.75, 0.5), "B": (1, 60.0, 0.25, 0.5)}
    assert by_month(marts.kpi_currency_context(shipments)) == {
        ("A", "2025-02"): ("EUR", True), ("A", "2024-02"): ("EUR", True), ("B", "2025-02"): ("USD", True),
        (None, "2025-02"): ("MULTIPLE", False), (None, "2024-02"): ("EUR", True)}
    assert {tuple(r) for r in marts.kpi_active_counts(shipments).collect()} == {("2025-02", 2, 3, 3), ("2024-02", 1, 1, 1)}


def test_refunds_this_year_and_last(shipments, refunds):
    assert by_month(marts.kpi_refunds(shipments, refunds)) == {
        ("A", "2025-02"): (2, -10.0, -5.0, 1, -10.0, 1.0, 4.0, 2.0, 2, 1.0)}
    assert by_month(marts.kpi_refunds_last_year(refunds)) == {
        ("A", "2025-02"): (-10.0, 2, 0.0, 0), ("A", "2026-02"): (0.0, 0, -10.0, 2)}


def test_year_over_year(shipments):
    found = by_month(marts.kpi_year_over_year(shipments))
    assert found["A", "2025-02"] == (40.0, 20.0, 20.0, 1.0, 2, 1, 1.0, 20.0, 20.0, 0.0, 0.0)
    assert found["A", "2024-02"][:4] == (20.0, 0.0, 20.0, None)
    assert ("A", "2026-02") not in found
