"""parcelspark: freight and parcel invoice analytics on Apache Spark.

Carriers' invoice lines are typed and checked per file, conformed into one
multi-currency shipment fact (with refunds and rejections kept apart), and
reported on through cost, volume and year-over-year measures.  A tariff audit
re-prices web orders from rate cards to find overcharges.  Every step is a
DataFrame transformation, so Catalyst plans it and Spark runs it at scale.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
