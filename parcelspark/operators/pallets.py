"""Ingest of the two pallet carriers: Italian monthly statements and Spanish sales documents.

Both feeds follow the stages of :mod:`parcelspark.operators.ingest`: repeated positions are dropped, text is
cleaned, columns are typed, and files that fail their rules are left out and listed as failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import dates as D
from parcelspark.functions.numbers import parse_european_decimal, whole_or_null
from parcelspark.functions.text import clean_all_text
from parcelspark.functions.weights import pallet_flag, weight_band
from parcelspark.operators.ingest import Ingested, distinct_positions, finish
from parcelspark.operators.quality import FileRules, rule_violations
from parcelspark.session import keep

SEITRANS_RULES = FileRules(
    not_null=("documento_numero", "spedizione_numero", "documento_data"),
    fill_floor={"imballi": 0.95, "peso_lordo": 0.95, "importo_totale_valuta": 0.95, "volume": 0.90},
    date_range=("documento_data",),
)
DACHSER_RULES = FileRules(
    not_null=("documento_de_ventas", "factura", "fecha_factura"),
    fill_floor={"peso_neto": 0.95, "bultos": 0.95, "total": 0.95},
    date_range=("fecha_factura",),
)


# ---------------------------------------------------------------- Italian statements

def type_seitrans(lines: DataFrame) -> DataFrame:
    """Typed charge lines; document dates are ISO or day-first."""
    clean = clean_all_text(distinct_positions(lines))
    return clean.withColumn("documento_data", D.parse_date("documento_data", ["iso", "dmy_slash"]))


def ingest_seitrans(lines: DataFrame) -> Ingested:
    typed = keep(type_seitrans(lines))
    return finish("seitrans", typed, rule_violations(typed, SEITRANS_RULES))


def seitrans_shipments(lines: DataFrame) -> DataFrame:
    """One row per file and shipment: attributes of its first line, total over all its charges."""
    first = F.min_by(F.struct("documento_numero", "documento_data", "destinatario_nazione_descrizione"), "row_no")
    return lines.groupBy("source_path", "spedizione_numero").agg(
        first.alias("a"), F.sum("importo_totale_valuta").alias("total_amount"), F.count(F.lit(1)).alias("lines"),
    ).select(
        "source_path", "spedizione_numero", "a.documento_numero", "a.documento_data",
        F.year("a.documento_data").alias("year"), F.trunc("a.documento_data", "month").alias("month"),
        F.col("a.destinatario_nazione_descrizione").alias("destination_country"), "total_amount", "lines",
    )


# ---------------------------------------------------------------- Spanish sales documents

# Columns whose header is abbreviated in one layout and spelled out in the other.
DACHSER_ABBREVIATED = {
    "doc_vtas": "documento_de_ventas", "fecha_fact": "fecha_factura", "fecha_doc": "fecha_documento",
    "sal_lleg": "salida_llegada", "pedido": "numero_de_pedido", "neto": "peso_neto", "pais_orig": "pais_origen",
    "pais_dest": "pais_destino", "reexp_des": "reexpedicion_desembolso", "manipulac": "manipulacion",
    "administ": "administracion", "distrib": "distribucion",
}
DACHSER_DATES = ["fecha_factura", "fecha_documento"]
DACHSER_CHARGES = ["reexpedicion_desembolso", "seguro", "reembolso", "suplidos", "servicios", "otros", "manipulacion",
                   "administracion", "distribucion", "almacenaje"]
DACHSER_NUMBERS = ["peso_neto", "volumen", "portes", "total", *DACHSER_CHARGES]


def type_dachser(lines: DataFrame) -> DataFrame:
    """Both layouts in one schema with year, month, weight tier and shipment type; blank footer rows are dropped."""
    clean = clean_all_text(distinct_positions(lines))
    short_names = {full: short for short, full in DACHSER_ABBREVIATED.items()}
    values = [c for c in clean.columns if c not in DACHSER_ABBREVIATED and c not in ("source_path", "row_no")]
    merged = clean.select("source_path", "row_no", *[
        F.coalesce(c, short_names[c]).alias(c) if c in short_names else F.col(c) for c in values
    ]).filter(F.coalesce(*values).isNotNull())
    typed = merged.withColumns(
        {c: D.parse_date(c, ["iso", "dmy_dot"]) for c in DACHSER_DATES}
        | {c: parse_european_decimal(c) for c in DACHSER_NUMBERS}
        | {"bultos": whole_or_null(parse_european_decimal("bultos"))}
    )
    kg = F.col("peso_neto")
    return typed.select(
        "*", F.year("fecha_factura").alias("year"), F.month("fecha_factura").alias("month"),
        weight_band(kg).alias("weight_tier"), F.when(kg > 0, pallet_flag(kg, "Pallet", "Bulto")).alias("shipment_type"),
    )


def ingest_dachser(lines: DataFrame) -> Ingested:
    typed = keep(type_dachser(lines))
    return finish("dachser", typed, rule_violations(typed, DACHSER_RULES))
