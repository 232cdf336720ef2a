"""Invoice totals, reissued invoices, lanes, and the written history, on invented lines."""

import os
from parcelspark.plans import history


def test_unreadable_month_is_left_out_of_the_history(spark, small, tmp_path):
    store = str(tmp_path)
    whole = history.scan_history(spark, small, "spring", store).groupBy("period").count().collect()
    assert len(whole) > 1
    broken = whole[0].period
    folder = f"{store}/history/spring/period={broken}"
    with open(os.path.join(folder, "part-broken.parquet"), "w") as damaged:
        damaged.write("this is no Parquet file; the test made it up")
    left = {r.period: r["count"] for r in history.scan_history(spark, small, "spring", store).groupBy("period").count().collect()}
    assert left == {r.period: r["count"] for r in whole if r.period != broken}


def test_exported_month_is_never_overwritten(spark, small, tmp_path):
    first, second, none = [history.write_period(spark, small, "spring", month, str(tmp_path)).first()
                           for month in (None, None, "1999-01")]
    assert (first.status, second.status, none.status) == ("written", "exists", "no-files")
    assert first.rows == second.rows > 0 == none.rows
