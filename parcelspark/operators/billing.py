"""What carriers billed twice, and what they have yet to bill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _exact(amount: str) -> Column:
    """Amounts as decimals: their sums don't depend on the order of rows, and opposite amounts cancel out."""
    return F.col(amount).try_cast("decimal(28,10)")


def _rounded(amount: Column) -> Column:
    return F.round(amount.cast("double"), 4) + F.lit(0.0)


def find_double_charges(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Shipments whose carriage was charged more than once, and what can be claimed back.

    The largest charge counts as the right one.  Credits already received lower the claim, never below 0.  Surcharges and
    adjustments without carriage are no charges.
    """
    shipment = ["carrier", "shipment_id"]
    charges = shipments.filter("base_cost > 0").select(
        *shipment, "invoice_id", _exact("total_net_eur").alias("charged"), F.lit(None).cast("decimal(28,10)").alias("credited"))
    credits = refunds.select(*shipment, F.lit(None).cast("string").alias("invoice_id"),
                             F.lit(None).cast("decimal(28,10)").alias("charged"), _exact("total_net_eur").alias("credited"))
    sums = charges.select("*", F.lit(1).alias("n")).unionByName(credits.select("*", F.lit(0).alias("n"))).groupBy(*shipment).agg(
        F.sum("n").alias("charges"), F.count_distinct("invoice_id").alias("invoices"), F.sum("charged").alias("charged"),
        F.max("charged").alias("largest"), F.coalesce(F.sum("credited"), F.lit(0)).alias("credited"))
    claim = F.greatest(F.col("charged") - F.col("largest") + F.col("credited"), F.lit(0))
    return sums.filter("charges > 1").select(
        *shipment, "charges", "invoices", _rounded(F.col("charged")).alias("charged_eur"),
        _rounded(F.col("largest")).alias("largest_eur"), _rounded(F.col("credited")).alias("credited_eur"),
        _rounded(claim).alias("claim_eur"))


def _month_number(date: str | Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def amounts_by_month(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Net amounts by carrier, posting month and invoice month (numbers of months); facts without either date are left out."""
    dated = shipments.select("carrier", "posting_date", "invoice_date", "total_net_eur").unionByName(
        refunds.select("carrier", "posting_date", "invoice_date", "total_net_eur")).dropna(subset=["posting_date", "invoice_date"])
    return dated.groupBy("carrier", _month_number("posting_date").alias("posted"), _month_number("invoice_date").alias("invoiced")).agg(
        F.coalesce(F.sum(_exact("total_net_eur")), F.lit(0)).alias("amount"))


def accrue_unbilled(amounts: DataFrame, as_of: str | None = None) -> DataFrame:
    """Estimate what is still to be billed for each posting month (chain ladder).

    ``amounts`` comes from :func:`amounts_by_month`.  ``as_of`` (YYYY-MM) looks at the books as they stood then; by default,
    and for carriers without later invoices, it is the carrier's latest invoice month.  How billed amounts grew from one
    month of delay to the next, over all months old enough to tell, is applied to the months that are still young.
    """
    end = F.max("invoiced")
    if as_of is not None:
        end = F.least(end, _month_number(F.to_date(F.lit(f"{as_of}-01"))))
    known = amounts.join(amounts.groupBy("carrier").agg(end.alias("as_of")), "carrier").filter(
        "invoiced <= as_of and posted <= as_of").select(
        "carrier", "posted", "as_of", F.greatest(F.col("invoiced") - F.col("posted"), F.lit(0)).alias("lag"), "amount")
    # From the longest delay on, nothing grows any more.
    longest = known.groupBy("carrier").agg(F.max("lag").alias("longest"))
    first = F.greatest(F.col("lag") - 1, F.lit(0))
    last = F.least(F.col("as_of") - F.col("posted"), F.col("longest")) - 1
    delays = known.join(longest, "carrier").filter(last >= first).select(
        "carrier", "lag", "amount", F.explode(F.sequence(first, last)).alias("k"))
    before = F.sum(F.when(F.col("lag") <= F.col("k"), F.col("amount")))
    growth = F.when(before > 0, F.sum("amount").cast("double") / before.cast("double")).otherwise(1.0)
    # One short list per carrier: a number for each month of delay.
    curves = delays.groupBy("carrier", "k").agg(growth.alias("growth")).groupBy("carrier").agg(
        F.sort_array(F.collect_list(F.struct("k", "growth"))).alias("curve"))
    billed = known.groupBy("carrier", "posted", "as_of").agg(F.sum("amount").cast("double").alias("billed"))
    ahead = F.filter("curve", lambda step: step["k"] >= F.col("as_of") - F.col("posted"))
    factor = F.coalesce(F.aggregate(ahead, F.lit(1.0), lambda product, step: product * step["growth"]), F.lit(1.0))
    expected = F.col("billed") * F.col("factor")
    month = F.format_string("%04d-%02d", F.floor(F.col("posted") / 12), F.col("posted") % 12 + 1)
    return billed.join(curves, "carrier", "left").select("carrier", month.alias("posting_month"), "billed", factor.alias("factor")).select(
        "carrier", "posting_month", _rounded(F.col("billed")).alias("billed_eur"), _rounded(expected).alias("expected_eur"),
        _rounded(expected - F.col("billed")).alias("unbilled_eur"))
