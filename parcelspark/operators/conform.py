"""Conformance: each carrier's typed lines → the canonical shipment columns.

Every ``normalize_*`` returns the 20 canonical pre-currency columns plus
``reject_reason``.  Roll-ups (UPS charges per shipment, Spring lines per
consignment) are single grouped aggregates with conditional sums and
``min_by`` for "attributes of the first row", so Spark combines map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.countries import to_iso2
from parcelspark.functions.numbers import whole_or_null
from parcelspark.functions.services import SERVICE_CLASSES, classify_service
from parcelspark.functions.text import fold_key, trim_space
from parcelspark.functions.util import row_sum
from parcelspark.functions.weights import LB_TO_KG
from parcelspark.operators.pallets import DACHSER_CHARGES

# The canonical conformed columns (before currency conversion), in order.
CONFORMED = [
    ("carrier", "string"), ("invoice_id", "string"), ("invoice_date", "timestamp_ntz"),
    ("shipment_id", "string"), ("posting_date", "timestamp_ntz"), ("customer_ref", "string"),
    ("service_raw", "string"), ("service_class", "string"), ("bultos_count", "bigint"),
    ("weight_kg", "double"), ("origin_country", "string"), ("destination_country", "string"),
    ("base_cost", "double"), ("fuel_surcharge", "double"), ("other_surcharges", "double"),
    ("total_net", "double"), ("currency", "string"), ("year", "int"), ("month", "int"),
    ("source_file", "string"),
]

# The published fact columns, in order.
FACT = CONFORMED[:17] + [
    ("fx_rate_to_eur", "double"), ("total_net_eur", "double"), ("base_cost_eur", "double"),
    ("fuel_surcharge_eur", "double"), ("other_surcharges_eur", "double"),
] + CONFORMED[17:]

# Frozen placeholder exchange rates to EUR.
FX_TO_EUR = {"EUR": 1.0, "GBP": 1.15, "USD": 0.85}
CURRENCIES = list(FX_TO_EUR)

# Line types of the parcel carrier that are not shipments.
SEUR_NON_SHIPMENT_LINES = ["VENTA", "MANUALES"]

# Plaza codes resolved without the lookup, taking precedence over it.
DESTINATION_OVERRIDES = {
    "P1": "PT", "P2": "PT", "P3": "PT", "P4": "PT", "P5": "PT",
    "X01": "FR", "X02": "DE", "X03": "IT", "X11": "CH", "X12": "NO",
}


def _typed(pairs) -> list[Column]:
    return [F.col(name).cast(t).alias(name) for name, t in pairs]


def _conformed(df: DataFrame, pre_reject: Column | None = None, ups: bool = False) -> DataFrame:
    """Add year, month and reject_reason, and select the canonical columns in order."""
    df = df.select("*", F.year("posting_date").alias("year"), F.month("posting_date").alias("month"))
    return df.select(*_typed(CONFORMED), reject_reason(df, pre_reject, ups).alias("reject_reason"))


def reject_reason(df: DataFrame, pre_reject: Column | None = None, ups: bool = False) -> Column:
    """First matching reason in the fixed order, or null."""
    expr = F.when(pre_reject.isNotNull(), pre_reject) if pre_reject is not None else None

    def add(cond: Column, text: str):
        nonlocal expr
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))

    add(F.col("posting_date").isNull(), "posting_date null")
    add(F.col("shipment_id").isNull(), "shipment_id null")
    add(F.coalesce(F.col("bultos_count") < 1, F.lit(True)), "bultos_count < 1")
    add(F.coalesce(F.col("total_net") <= 0, F.lit(True)), "total_net <= 0")
    add(F.col("service_class").isNull(), "service not classifiable")
    if ups:
        add(~F.coalesce(F.col("currency").isin(*CURRENCIES), F.lit(False)), "unknown currency")
    return expr


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+)$", 1)


# ---------------------------------------------------------------- destinations

def fold_lookup(plazas: DataFrame) -> DataFrame:
    """The destination lookup with every column folded; the later row of a code wins.

    ``plazas`` carries ``table_order`` (see sources.tables.read_ordered).
    """
    folded = plazas.select(
        *[fold_key(c).alias(c) for c in ("code", "province", "community", "country")], "table_order"
    )
    latest = F.max_by(F.struct("province", "community", "country"), "table_order")
    return folded.groupBy("code").agg(latest.alias("r")).select("code", "r.province", "r.community", "r.country")


def destination_override(code: Column) -> Column:
    expr = None
    for k, v in DESTINATION_OVERRIDES.items():
        expr = F.when(code == k, F.lit(v)) if expr is None else expr.when(code == k, F.lit(v))
    return expr


def destination_iso(lookup: DataFrame) -> DataFrame:
    """(code, country_name, iso2, error) per folded code; overrides win over the table."""
    override = destination_override(F.col("code"))
    iso = to_iso2("country")
    return lookup.select(
        "code",
        F.col("country").alias("country_name"),
        F.coalesce(override, iso).alias("iso2"),
        F.when(override.isNull() & iso.isNull(), F.lit("no iso code")).alias("error"),
    )


def resolve_destinations(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per distinct trimmed destino: its lookup country and ISO code."""
    keys = lines.select(trim_space("destino").alias("destino")).distinct()
    codes = destination_iso(lookup)
    # ``codes`` is a fixed-size reference table (one row per plaza code).
    joined = keys.join(F.broadcast(codes), F.upper(keys.destino) == codes.code, "left")
    override = destination_override(F.upper(F.col("destino")))
    return joined.select(
        "destino", "country_name",
        F.coalesce(override, F.col("iso2")).alias("iso2"),
        F.when(override.isNull(), F.col("error")).alias("error"),
    )


# ---------------------------------------------------------------- carriers

SEUR_OTHER_CHARGES = ["reexpedicion_especial", "gestion_reembolso", "seguro", "tasa_islas", "tasa_b2c",
                      "zonas_remotas", "suplidos", "descuentos", "otros"]


def normalize_seur(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    codes = destination_iso(lookup).select(F.col("code").alias("_code"), F.col("iso2").alias("_iso"))
    dest_key = F.upper(trim_space("destino"))
    # ``codes`` is a fixed-size reference table (one row per plaza code).
    df = lines.join(F.broadcast(codes), dest_key == F.col("_code"), "left")
    fuel = F.col("cargo_combustible")
    other = row_sum(*SEUR_OTHER_CHARGES)
    total = F.col("importe_facturado")
    tipo = F.col("tipo_linea")
    pre = F.when(tipo.isin(*SEUR_NON_SHIPMENT_LINES), F.concat(F.lit("Tipo Línea = "), tipo))
    df = df.select(
        F.lit("seur").alias("carrier"),
        F.col("numero_factura").alias("invoice_id"),
        F.col("fecha_factura").alias("invoice_date"),
        F.col("numero_expedicion").alias("shipment_id"),
        F.col("fecha_servicio").alias("posting_date"),
        F.col("referencia").alias("customer_ref"),
        F.col("nombre_completo_servicio").alias("service_raw"),
        classify_service("seur", "nombre_completo_servicio", carrier_is_value=True).alias("service_class"),
        F.col("bultos").alias("bultos_count"),
        F.col("peso").alias("weight_kg"),
        F.lit("ES").alias("origin_country"),
        F.coalesce(destination_override(dest_key), F.col("_iso")).alias("destination_country"),
        F.coalesce(F.col("portes"), F.coalesce(total, F.lit(0.0)) - F.coalesce(fuel, F.lit(0.0)) - other).alias("base_cost"),
        fuel.alias("fuel_surcharge"),
        other.alias("other_surcharges"),
        total.alias("total_net"),
        F.lit("EUR").alias("currency"),
        F.col("source_path").alias("source_file"),
        pre.alias("_pre"),
    )
    return _conformed(df, F.col("_pre"))


UPS_ATTRIBUTES = ["invoice_number", "invoice_date", "shipment_date", "transaction_date",
                  "shipment_reference_number_1", "bill_option_code", "package_quantity", "billed_weight",
                  "billed_weight_unit", "sender_country", "receiver_country", "transaction_currency_code"]


def normalize_ups(charges: DataFrame) -> DataFrame:
    """One row per (file, lead shipment); a charge without a lead number is its own group."""
    amount = F.coalesce(F.col("net_amount"), F.lit(0.0))
    is_fuel = F.coalesce(F.upper(F.col("charge_description")).contains("FUEL"), F.lit(False))
    is_shp = F.coalesce(F.col("charge_category_code") == "SHP", F.lit(False))
    first_attrs = F.min_by(F.struct(*UPS_ATTRIBUTES), F.struct((~is_shp).alias("not_shp"), F.col("row_no")))
    rolled = charges.groupBy(
        "source_path", "lead_shipment_number",
        F.when(F.col("lead_shipment_number").isNull(), F.col("row_no")).alias("_solo"),
    ).agg(
        F.sum(F.when(is_fuel, amount)).alias("fuel"),
        F.sum(F.when(is_shp & ~is_fuel, amount)).alias("base"),
        F.sum(F.when(~is_shp & ~is_fuel, amount)).alias("other"),
        F.sum(amount).alias("total"),
        first_attrs.alias("a"),
    )
    unit = F.col("a.billed_weight_unit")
    weight = F.col("a.billed_weight")
    df = rolled.select(
        F.lit("ups").alias("carrier"),
        F.col("a.invoice_number").alias("invoice_id"),
        F.col("a.invoice_date").alias("invoice_date"),
        F.col("lead_shipment_number").alias("shipment_id"),
        F.coalesce("a.shipment_date", "a.transaction_date").alias("posting_date"),
        F.col("a.shipment_reference_number_1").alias("customer_ref"),
        F.col("a.bill_option_code").alias("service_raw"),
        classify_service("ups", "a.bill_option_code", carrier_is_value=True).alias("service_class"),
        F.col("a.package_quantity").alias("bultos_count"),
        F.when(unit == "LB", weight * LB_TO_KG).otherwise(weight).alias("weight_kg"),
        to_iso2("a.sender_country").alias("origin_country"),
        to_iso2("a.receiver_country").alias("destination_country"),
        F.col("base").alias("base_cost"),
        F.col("fuel").alias("fuel_surcharge"),
        F.col("other").alias("other_surcharges"),
        F.col("total").alias("total_net"),
        F.coalesce(F.col("a.transaction_currency_code"), F.lit("GBP")).alias("currency"),
        F.col("source_path").alias("source_file"),
    )
    return _conformed(df, ups=True)


def normalize_correos(shipments: DataFrame) -> DataFrame:
    df = shipments.select(
        F.lit("correos").alias("carrier"),
        _file_name(F.col("source_path")).alias("invoice_id"),
        F.col("f_albaran").alias("invoice_date"),
        F.col("n_envio").alias("shipment_id"),
        F.col("f_admision").alias("posting_date"),
        F.col("referencia").alias("customer_ref"),
        F.col("producto").alias("service_raw"),
        classify_service("correos", "producto", carrier_is_value=True).alias("service_class"),
        F.col("bultos").alias("bultos_count"),
        F.col("peso_kilos").alias("weight_kg"),
        F.lit("ES").alias("origin_country"),
        F.col("country_iso").alias("destination_country"),
        F.col("porte").alias("base_cost"),
        F.col("suplemento_combustible").alias("fuel_surcharge"),
        row_sum("g_reembolso", "seguros", "entrega_sabado").alias("other_surcharges"),
        F.col("imp_total").alias("total_net"),
        F.lit("EUR").alias("currency"),
        F.col("source_path").alias("source_file"),
    )
    return _conformed(df)


def normalize_wwex(shipments: DataFrame) -> DataFrame:
    base = F.col("est_transportation_charges")
    other = row_sum("est_other_charges", "insurance")
    df = shipments.select(
        F.lit("wwex").alias("carrier"),
        F.col("account_no").alias("invoice_id"),
        F.col("ship_date").alias("invoice_date"),
        F.col("tracking_no").alias("shipment_id"),
        F.col("ship_date").alias("posting_date"),
        F.col("reference_number").alias("customer_ref"),
        F.col("service_type").alias("service_raw"),
        classify_service("wwex", "service_type", carrier_is_value=True).alias("service_class"),
        F.coalesce(F.col("package_count"), F.lit(1)).alias("bultos_count"),
        (F.coalesce(F.col("package_weight_sum"), F.col("total_weight")) * LB_TO_KG).alias("weight_kg"),
        to_iso2("origin_country").alias("origin_country"),
        to_iso2("destination_country").alias("destination_country"),
        base.alias("base_cost"),
        F.lit(None).cast("double").alias("fuel_surcharge"),
        other.alias("other_surcharges"),
        (F.coalesce(base, F.lit(0.0)) + other).alias("total_net"),
        F.lit("USD").alias("currency"),
        F.col("source_path").alias("source_file"),
    )
    return _conformed(df)


SPRING_ATTRIBUTES = ["invoice_number", "invoice_date", "shipment_date", "customer_ref", "product", "items",
                     "actual_kilos", "country", "amount"]


def normalize_spring(lines: DataFrame) -> DataFrame:
    """One row per (file, consignment) that has a base line (null option code)."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    code = F.col("option_code")
    is_base = code.isNull()
    rolled = lines.groupBy("source_path", "connote").agg(
        F.min_by(F.struct(*SPRING_ATTRIBUTES), F.when(is_base, F.col("row_no"))).alias("a"),
        F.count_if(is_base).alias("base_rows"),
        F.sum(F.when(code == "FUS", amount)).alias("fuel"),
        F.sum(F.when(code.isNotNull() & (code != "FUS"), amount)).alias("other"),
        F.sum(amount).alias("total"),
    ).filter(F.col("base_rows") > 0)
    df = rolled.select(
        F.lit("spring").alias("carrier"),
        F.col("a.invoice_number").alias("invoice_id"),
        F.col("a.invoice_date").alias("invoice_date"),
        F.col("connote").alias("shipment_id"),
        F.col("a.shipment_date").alias("posting_date"),
        F.col("a.customer_ref").alias("customer_ref"),
        F.col("a.product").alias("service_raw"),
        classify_service("spring", "a.product", carrier_is_value=True).alias("service_class"),
        F.col("a.items").alias("bultos_count"),
        F.col("a.actual_kilos").alias("weight_kg"),
        F.lit("FR").alias("origin_country"),
        to_iso2("a.country").alias("destination_country"),
        F.col("a.amount").alias("base_cost"),
        F.col("fuel").alias("fuel_surcharge"),
        F.col("other").alias("other_surcharges"),
        F.col("total").alias("total_net"),
        F.lit("EUR").alias("currency"),
        F.col("source_path").alias("source_file"),
    )
    return _conformed(df)


def spring_dropped(lines: DataFrame) -> DataFrame:
    """Consignments without a base line, which the roll-up drops: (source_path, connote)."""
    return (
        lines.groupBy("source_path", "connote")
        .agg(F.count_if(F.col("option_code").isNull()).alias("base_rows"))
        .filter(F.col("base_rows") == 0)
        .select("source_path", "connote")
    )


def normalize_royalmail(dockets: DataFrame) -> DataFrame:
    df = dockets.select(
        F.lit("royalmail").alias("carrier"),
        F.col("document_number").alias("invoice_id"),
        F.col("invoice_date"),
        F.col("docket_number").alias("shipment_id"),
        F.col("posting_date"),
        F.col("senders_ref").alias("customer_ref"),
        F.col("service").alias("service_raw"),
        classify_service("royalmail", "service", carrier_is_value=True).alias("service_class"),
        whole_or_null(F.col("quantity")).alias("bultos_count"),
        F.col("weight_kg"),
        F.lit("GB").alias("origin_country"),
        F.lit("GB").alias("destination_country"),
        F.col("net_value").alias("base_cost"),
        F.lit(None).cast("double").alias("fuel_surcharge"),
        F.lit(None).cast("double").alias("other_surcharges"),
        F.col("net_value").alias("total_net"),
        F.lit("GBP").alias("currency"),
        F.col("source_path").alias("source_file"),
    )
    return _conformed(df)


def normalize_seitrans(lines: DataFrame) -> DataFrame:
    """One row per charge line; lines of one shipment are not merged."""
    amount = F.col("importo_totale_valuta")
    return _conformed(lines.select(
        F.lit("seitrans").alias("carrier"),
        F.col("documento_numero").alias("invoice_id"),
        F.col("documento_data").alias("invoice_date"),
        F.col("spedizione_numero").alias("shipment_id"),
        F.col("documento_data").alias("posting_date"),
        F.col("riferimento_committente").alias("customer_ref"),
        F.col("voce_descrizione").alias("service_raw"),
        classify_service("seitrans", "voce_descrizione", carrier_is_value=True).alias("service_class"),
        F.col("imballi").alias("bultos_count"),
        F.col("peso_lordo").alias("weight_kg"),
        to_iso2("mittente_nazione_descrizione").alias("origin_country"),
        to_iso2("destinatario_nazione_descrizione").alias("destination_country"),
        amount.alias("base_cost"),
        F.lit(None).cast("double").alias("fuel_surcharge"),
        F.lit(None).cast("double").alias("other_surcharges"),
        amount.alias("total_net"),
        F.lit("EUR").alias("currency"),
        F.col("source_path").alias("source_file"),
    ))


def normalize_dachser(documents: DataFrame) -> DataFrame:
    """One row per sales document; inbound documents are rejected first."""
    way = F.col("salida_llegada")
    return _conformed(documents.select(
        F.lit("dachser").alias("carrier"),
        F.col("factura").alias("invoice_id"),
        F.col("fecha_factura").alias("invoice_date"),
        F.col("documento_de_ventas").alias("shipment_id"),
        F.col("fecha_documento").alias("posting_date"),
        F.col("numero_de_pedido").alias("customer_ref"),
        F.col("denominacion").alias("service_raw"),
        classify_service("dachser", "denominacion", carrier_is_value=True).alias("service_class"),
        F.col("bultos").alias("bultos_count"),
        F.col("peso_neto").alias("weight_kg"),
        to_iso2("pais_origen").alias("origin_country"),
        to_iso2("pais_destino").alias("destination_country"),
        F.col("portes").alias("base_cost"),
        F.lit(None).cast("double").alias("fuel_surcharge"),
        row_sum(*DACHSER_CHARGES).alias("other_surcharges"),
        F.col("total").alias("total_net"),
        F.lit("EUR").alias("currency"),
        F.col("source_path").alias("source_file"),
        F.when(way != "S", F.concat(F.lit("Sal./Lleg. = "), way)).alias("inbound"),
    ), F.col("inbound"))


# ---------------------------------------------------------------- routing and currency

def union_carriers(frames: list[DataFrame]) -> DataFrame:
    """Bag union of conformed frames (no de-duplication)."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def route(conformed: DataFrame) -> DataFrame:
    """Tag each conformed row 'kept', 'refund' or 'rejected'.

    A refund is a rejected row with a negative total, a shipment id and a
    posting date, whatever the reason.
    """
    rejected = F.col("reject_reason").isNotNull()
    refund = rejected & (F.col("total_net") < 0) & F.col("shipment_id").isNotNull() & F.col("posting_date").isNotNull()
    return conformed.select(
        "*",
        F.when(~rejected, F.lit("kept")).when(F.coalesce(refund, F.lit(False)), F.lit("refund"))
        .otherwise(F.lit("rejected")).alias("route"),
    )


def fx_rate(currency: Column) -> Column:
    expr = None
    for cur, rate in FX_TO_EUR.items():
        expr = F.when(currency == cur, F.lit(rate)) if expr is None else expr.when(currency == cur, F.lit(rate))
    return expr


def convert_currency(fact: DataFrame, rate: Column | None = None) -> DataFrame:
    """Add the rate and the four unrounded ``*_eur`` columns; select the fact columns in order."""
    rate = fx_rate(F.col("currency")) if rate is None else rate
    df = fact.select("*", rate.cast("double").alias("fx_rate_to_eur"))
    eur = [(F.col(c) * F.col("fx_rate_to_eur")).alias(f"{c}_eur")
           for c in ("total_net", "base_cost", "fuel_surcharge", "other_surcharges")]
    return df.select("*", *eur).select(*_typed(FACT))


def as_refunds(rows: DataFrame) -> DataFrame:
    """Refund rows keep their money's sign; parcels and weight become absolute."""
    absolute = {"bultos_count": F.abs("bultos_count"), "weight_kg": F.abs("weight_kg")}
    return rows.select(*[absolute[c].alias(c) if c in absolute else F.col(c) for c in rows.columns])


def rejections(rows: DataFrame) -> DataFrame:
    return rows.select(*[F.col(n) for n, _ in CONFORMED], "reject_reason")


def convert_currency_monthly(fact: DataFrame, rates: DataFrame) -> DataFrame:
    """Re-convert facts at the rate of their currency and posting month.

    ``rates`` has (currency, year_month, rate): one row per currency-month, a
    small table (currencies × months) that is broadcast for an equi-join.  A
    month without a rate keeps the frozen rate, so no row is lost or left
    unconverted.
    """
    month = F.date_format("posting_date", "yyyy-MM")
    converted = ["fx_rate_to_eur", "total_net_eur", "base_cost_eur", "fuel_surcharge_eur", "other_surcharges_eur"]
    keyed = fact.drop(*converted).select("*", month.alias("_ym"))
    r = rates.select(F.col("currency").alias("_cur"), F.col("year_month").alias("_ym2"),
                     F.col("rate").alias("_rate"))
    # Size bound: one row per currency and month.
    joined = keyed.join(F.broadcast(r), (keyed.currency == r._cur) & (keyed._ym == r._ym2), "left")
    return convert_currency(joined, F.coalesce(F.col("_rate"), fx_rate(F.col("currency"))))
