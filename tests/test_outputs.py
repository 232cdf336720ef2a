"""Jobs that convert by month or write outputs beside their result."""
from parcelspark.plans import feeds


def test_every_country_value_has_one_row(spark, odd):
    rows = feeds.standardize_countries(spark, odd).collect()
    assert len({r.raw for r in rows}) == len(rows)
    assert {r.iso2 for r in rows if r.raw is None} == {None}
