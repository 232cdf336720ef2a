"""Service classification: carrier + raw service text → service class.

The rules compile to one SQL CASE expression, so a plan carries one compact
expression per use instead of a deep tree of column objects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.text import trim_sql

SERVICE_CLASSES = ["parcel", "pallet", "letter", "freight", "other"]

# Texts marking a line that is not a shipment at all (penalties, admin charges).
NOT_A_SHIPMENT = [
    "admin charge",
    "label incorrectly applied",
    "unreadable barcode",
    "oversize",
    "overweight",
    "rcn surcharge",
]


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Back-quoted SQL reference of a (possibly dotted) column name."""
    return ".".join(f"`{part}`" for part in name.split("."))


def classify_service_sql(carrier_sql: str, service_sql: str) -> str:
    low = f"lower({trim_sql(service_sql)})"

    def has(*words: str) -> str:
        return "(" + " OR ".join(f"coalesce(contains({low}, {sql_string(w)}), false)" for w in words) + ")"

    def exactly(*words: str) -> str:
        return f"coalesce({low} IN ({', '.join(sql_string(w) for w in words)}), false)"

    return (
        f"CASE WHEN {service_sql} IS NOT NULL AND {low} = '' THEN CAST(NULL AS STRING) "
        f"WHEN {has(*NOT_A_SHIPMENT)} THEN CAST(NULL AS STRING) "
        f"WHEN {carrier_sql} = 'correos' THEN 'parcel' "
        f"WHEN {carrier_sql} IN ('seitrans', 'dachser') THEN 'pallet' "
        f"WHEN {carrier_sql} = 'seur' THEN CASE WHEN {has('pallet', 'palet')} THEN 'pallet' ELSE 'parcel' END "
        f"WHEN {carrier_sql} = 'spring' THEN CASE WHEN {exactly('sign', 'trck')} OR {has('tracked', 'signed')} "
        f"THEN 'parcel' ELSE 'other' END "
        f"WHEN {carrier_sql} = 'ups' THEN CASE WHEN {has('freight', 'ltl')} THEN 'freight' ELSE 'parcel' END "
        f"WHEN {carrier_sql} = 'wwex' THEN CASE WHEN {has('freight', 'ltl', 'ftl')} THEN 'freight' ELSE 'parcel' END "
        f"WHEN {carrier_sql} = 'royalmail' THEN CASE WHEN {has('tracked', 'parcel', 'signed')} THEN 'parcel' "
        f"WHEN {has('letter')} THEN 'letter' ELSE 'other' END "
        f"ELSE 'other' END"
    )


def classify_service(carrier: str, service_column: str, carrier_is_value: bool = False) -> Column:
    """Case-insensitive substring rules per carrier.

    ``carrier`` names the carrier column, or is the carrier itself when
    ``carrier_is_value``; ``service_column`` names the raw service column.
    Blank text or a not-a-shipment marker → null (not classifiable).  A null
    service matches no rule and takes the carrier's default class.
    """
    carrier_sql = sql_string(carrier) if carrier_is_value else sql_name(carrier)
    return F.expr(classify_service_sql(carrier_sql, sql_name(service_column)))
