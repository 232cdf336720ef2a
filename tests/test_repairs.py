"""Files loaded twice, reissued invoices, double charges and accruals, on invented lines and on the small tables."""

from datetime import datetime

from parcelspark.operators import billing
from parcelspark.operators.repairs import check_loads
from parcelspark.sources.tables import read_table


def test_verdicts_on_loaded_files(spark):
    loaded = {"ok": [1, 2], "twice": [1, 1, 2], "short": [1], "long": [1, 2, 3], "new": [1], "a-copy": [1, 2], "unhashed": [1]}
    lines = spark.createDataFrame([(p, n) for p, rows in loaded.items() for n in rows], "source_path string, row_no bigint")
    day = datetime(2024, 1, 1)
    ledger = spark.createDataFrame(
        [("x", p, "h", day, 2) for p in ("ok", "twice", "short", "long", "gone")]
        + [("x", "ok", "a", datetime(2023, 1, 1), 9), ("other", "ok", "a", day, 9)],
        "carrier string, source_path string, file_hash string, ingested_at timestamp, rows_written bigint")
    files = spark.createDataFrame([("ok", "AB"), ("a-copy", "ab"), ("new", None), ("unhashed", None), ("gone", "ab")],
                                  "source_path string, content_sha256 string")
    got = {r.source_path: tuple(r)[2:] for r in check_loads({"x": lines}, ledger, files).collect()}
    assert got == {
        "ok": (2, 2, 2, "ok", 2), "twice": (2, 3, 2, "repeated", 2), "short": (2, 1, 1, "incomplete", 1),
        "long": (2, 3, 3, "surplus", 3), "new": (None, 1, 1, "unrecorded", 1), "a-copy": (None, 2, 2, "copy", 0),
        "unhashed": (None, 1, 1, "unrecorded", 1), "gone": (2, 0, 0, "missing", 0)}


FACT = ("carrier string, shipment_id string, invoice_id string, base_cost double, total_net_eur double, "
        "posting_date date, invoice_date date")


def test_double_charges_net_of_credits(spark):
    charges = [("a", "two", "i1", 5.0, 6.0), ("a", "two", "i2", 5.0, 7.5), ("a", "two", "i3", 0.0, 99.0),
               ("a", "once", "i1", 5.0, 6.0), ("b", "two", "i1", 5.0, 6.0),
               ("a", "repaid", None, 1.0, 2.0), ("a", "repaid", "i1", 1.0, 2.0)]
    credits = [("a", "two", "i9", -1.0, -1.5), ("a", "repaid", "i9", -1.0, -9.0), ("a", "once", "i9", -1.0, -1.0)]
    shipments, refunds = (spark.createDataFrame([(*r, None, None) for r in rows], FACT) for rows in (charges, credits))
    got = {r.shipment_id: tuple(r)[2:] for r in billing.find_double_charges(shipments, refunds).collect()}
    assert got == {"two": (2, 2, 13.5, 7.5, -1.5, 4.5), "repaid": (2, 1, 4.0, 2.0, -9.0, 0.0)}


def _months_by_hand(facts, as_of):
    """The estimate for one carrier from (posting month, invoice month, amount), written out as sums over months."""
    facts = [(p, max(i - p, 0), a) for p, i, a in facts if p <= as_of and i <= as_of]
    months = {p for p, _, _ in facts}

    def billed(month, lag):
        return sum(a for p, k, a in facts if p == month and k <= lag)

    expected = {}
    for month in months:
        total = billed(month, 99)
        for k in range(as_of - month, 99):
            old = [m for m in months if m + k + 1 <= as_of]
            before = sum(billed(m, k) for m in old)
            total *= sum(billed(m, k + 1) for m in old) / before if before > 0 else 1
        expected[month] = (round(billed(month, 99), 4), round(total, 4))
    return expected


def test_accruals_match_sums_by_hand(spark):
    facts = [(0, 0, 100.0), (0, 1, 50.0), (0, 3, 10.0), (1, 1, 80.0), (1, 2, 30.0), (1, 2, -5.0), (2, 2, 60.0), (2, 4, 7.0),
             (3, 3, 40.0), (3, 2, 1.0), (4, 4, 20.0)]
    rows = [("a", "s", "i", 1.0, a, datetime(2024, p + 1, 3), datetime(2024, i + 1, 9)) for p, i, a in facts]
    table = spark.createDataFrame(rows, FACT)
    amounts = billing.amounts_by_month(table.filter("total_net_eur > 0"), table.filter("total_net_eur < 0"))
    for as_of, month in ((None, 4), ("2024-03", 2), ("2030-01", 4), ("2024-01", 0)):
        got = {int(r.posting_month[5:]) - 1: (r.billed_eur, r.expected_eur) for r in billing.accrue_unbilled(amounts, as_of).collect()}
        assert got == _months_by_hand(facts, month)
