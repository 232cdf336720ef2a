"""Carrier ingest: decoded invoice rows → typed, checked line tables.

Every feed follows the same stages: drop repeated positions, clean text,
type the columns, derive the carrier's extra columns, evaluate the per-file
rules, and keep only the rows of passing files.  Each function returns an
:class:`Ingested` pair: the typed lines and one failure row per failing file
(carrier and sorted problems).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions import dates as D
from parcelspark.functions.numbers import parse_decimal
from parcelspark.functions.text import clean_all_text, clean_text, pad_digits, trim_space
from parcelspark.functions.util import year_month
from parcelspark.functions.weights import pallet_flag, sum_package_weights, weight_band
from parcelspark.operators import quality as Q
from parcelspark.operators.archive import carrier_by_name
from parcelspark.session import keep, materialize
from parcelspark.sources.tables import send_if_small, size_in_bytes


class Ingested(NamedTuple):
    lines: DataFrame
    failures: DataFrame


FAILURE_SCHEMA = "source_path string, carrier string, problems array<string>"


#: Up to this size, typing a table's rows costs more than dealing them out to all cores.
SMALL_TABLE_BYTES = 32 << 20

def distinct_positions(df: DataFrame) -> DataFrame:
    """Rows repeated at one (source_path, row_no) are full copies: keep one.

    Rows read from a stored table (directly, or restricted to some of its files) have a place in its files.  A first
    pass over positions and places finds the few positions that repeat, and the scan then leaves out their later
    copies: whole rows are not shuffled, and columns that nobody reads are not read here either.  Rows without a place
    are compared as a whole.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return df.distinct()
    # Two hashes of 64 bits each stand for the position, in either order.
    keyed = {"_a": F.xxhash64("source_path", "row_no"), "_b": F.xxhash64("row_no", "source_path"),
             "_place": F.xxhash64("_metadata.file_path", "_metadata.row_index")}
    places = df.select(*[value.alias(name) for name, value in keyed.items()])
    repeated = send_if_small(materialize(places.groupBy("_a", "_b").agg(
        F.count(F.lit(1)).alias("n"), F.min("_place").alias("_first")).filter("n > 1").drop("n")))
    marked = df.select(*df.columns, *[value.alias(name) for name, value in keyed.items()])
    first = F.col("_first").isNull() | (F.col("_first") == F.col("_place"))
    kept = marked.join(repeated, ["_a", "_b"], "left").filter(first).select(*df.columns)
    # A small table has few row groups, each read by one task, so its rows are dealt out.  A large one has enough of them.
    cores = df.sparkSession.sparkContext.defaultParallelism
    return kept.repartition(cores, "row_no") if size_in_bytes(df) < SMALL_TABLE_BYTES else kept


def _extra_problems(per_file: DataFrame, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Problems computed from a per-file frame: (check, column, condition) triples."""
    problems = F.explode(F.array(*[
        F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name"), cond.alias("flag"))
        for check, col, cond in checks
    ])).alias("p")
    return per_file.select("source_path", problems).filter("p.flag").select("source_path", "p.check", "p.column_name")


def finish(carrier: str, typed: DataFrame, violations: DataFrame) -> Ingested:
    """Split off the files with violations: lines of the others, and one failure row per failing file.

    The failures are kept, so that whoever reads the lines doesn't check all files again.
    """
    failures = keep(Q.failures_from(violations, carrier))
    passing = typed.join(send_if_small(failures.select("source_path")), "source_path", "left_anti")
    return Ingested(passing, failures)


# ---------------------------------------------------------------- header checks

def header_problems(files: DataFrame, paths: DataFrame, carrier: str, sheet: str | None) -> DataFrame:
    """Header and sheet problems of the files listed in ``paths`` (source_path).

    The expected header is the one that most of the carrier's files share (ties: the smallest list), whether or not
    they are among ``paths``.  Each name missing or added is a problem, and so is another order.
    """
    headed = files.select("source_path", "sheet_names", "file_name", F.transform("header_cells", trim_space).alias("header"))
    named = headed.filter(carrier_by_name(F.col("file_name")) == carrier).withColumn("carrier", F.lit(carrier))
    mine = headed.join(paths, "source_path", "left_semi").withColumn("carrier", F.lit(carrier))
    checked = mine.join(Q.expected_headers(named), "carrier", "left")
    names = F.explode(Q.drifted_names(F.col("expected"), F.col("header"))).alias("column_name")
    problems = checked.select("source_path", F.lit("schema_drift").alias("check"), names)
    if sheet is None:
        return problems
    absent = ~F.coalesce(F.array_contains("sheet_names", sheet), F.lit(False))
    return problems.unionByName(_extra_problems(checked, [("sheet", sheet, absent)]))


# ---------------------------------------------------------------- SEUR

def ingest_seur(lines: DataFrame, files: DataFrame, store: bool = True) -> Ingested:
    """SEUR invoice lines: already typed by the decoder; text is cleaned and files checked.

    Each line is cleaned by itself.  So without ``store`` the clean lines aren't written: whoever reads some of their many
    columns cleans only those.  That suits a whole table; a few files of one are better picked out of it once.
    """
    clean = clean_all_text(distinct_positions(lines))
    typed = clean.select("*", F.coalesce(year_month("fecha_factura"), F.lit("undated")).alias("period"))
    typed = keep(typed) if store else typed
    violations = Q.rule_violations(typed, Q.RULES["seur"]).unionByName(
        header_problems(files, lines.select("source_path").distinct(), "seur", "Sheet1")
    )
    return finish("seur", typed, violations)


# ---------------------------------------------------------------- UPS

_SLASH_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?:[ T].*)?$"
UPS_DATE_COLUMNS = ["invoice_date", "transaction_date", "shipment_date"]
UPS_SAMPLE = 500


def infer_date_order(charges: DataFrame) -> DataFrame:
    """Per file: are slash dates day-first?  (source_path, day_first).

    Columns are scanned in order, each over its first 500 non-null values.
    The first a/b/yyyy value with a > 12 says day-first, with b > 12
    month-first; no evidence means month-first.  Written as aggregates and
    one join (no per-file window), so one huge file does not land in one task.
    """
    return _date_order(distinct_positions(charges.select("source_path", "row_no", *UPS_DATE_COLUMNS)))


def _date_order(rows: DataFrame) -> DataFrame:
    stacked = rows.select(
        "source_path", "row_no",
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("col_pos"), clean_text(c).alias("v")) for i, c in enumerate(UPS_DATE_COLUMNS)
        ])).alias("d"),
    ).select("source_path", "row_no", "d.col_pos", "d.v").filter(F.col("v").isNotNull())
    a = F.regexp_extract("v", _SLASH_DATE, 1).try_cast("int")
    b = F.regexp_extract("v", _SLASH_DATE, 2).try_cast("int")
    vote = F.when(~F.col("v").rlike(_SLASH_DATE), None).when(a > 12, F.lit(True)).when(b > 12, F.lit(False))
    voted = stacked.select("*", vote.alias("vote"))
    # A row for each file and column: written, so that the values it is joined to aren't shuffled.
    first_vote = send_if_small(materialize(
        voted.filter(F.col("vote").isNotNull())
        .groupBy("source_path", "col_pos")
        .agg(F.min("row_no").alias("vote_row"), F.min_by("vote", "row_no").alias("vote"))
    ))
    # The deciding value must be among the column's first 500 non-null values.
    within = (
        stacked.join(first_vote, ["source_path", "col_pos"])
        .groupBy("source_path", "col_pos", "vote")
        .agg(F.count_if(F.col("row_no") < F.col("vote_row")).alias("before"))
        .filter(F.col("before") < UPS_SAMPLE)
        .groupBy("source_path")
        .agg(F.min_by("vote", "col_pos").alias("day_first"))
    )
    return (
        rows.select("source_path").distinct()
        .join(within, "source_path", "left")
        .select("source_path", F.coalesce("day_first", F.lit(False)).alias("day_first"))
    )


def _ups_date(c: str) -> Column:
    v = f"`{c}`"
    return F.expr(
        f"coalesce({D.parse_format_sql(v, 'iso')}, CASE WHEN day_first THEN {D.parse_format_sql(v, 'dmy_slash')} "
        f"ELSE {D.parse_format_sql(v, 'mdy_slash')} END)"
    )


def type_ups(charges: DataFrame) -> DataFrame:
    """Typed UPS charge rows (no file checks)."""
    rows = distinct_positions(charges)
    clean = clean_all_text(rows)
    order = send_if_small(materialize(_date_order(rows)))
    with_order = clean.join(order, "source_path", "left")
    code = F.col("charge_description_code")
    return with_order.select(
        "source_path", "row_no", "invoice_number",
        _ups_date("invoice_date").alias("invoice_date"),
        "invoice_currency_code",
        parse_decimal("invoice_amount").alias("invoice_amount"),
        _ups_date("transaction_date").alias("transaction_date"),
        _ups_date("shipment_date").alias("shipment_date"),
        "lead_shipment_number", "shipment_reference_number_1", "bill_option_code",
        parse_decimal("package_quantity").alias("package_quantity"),
        "tracking_number",
        parse_decimal("entered_weight").alias("entered_weight"),
        parse_decimal("billed_weight").alias("billed_weight"),
        "billed_weight_unit",
        F.when(F.col("zone").rlike("^[0-9]+$") & (F.coalesce(F.col("zone").try_cast("bigint"), F.lit(0)) != 0),
               F.col("zone").try_cast("bigint")).alias("zone"),
        "charge_category_code",
        F.when(code.rlike("^[0-9]+$"), F.regexp_replace(code, "^0+(?=[0-9])", "")).otherwise(code)
        .alias("charge_description_code"),
        "charge_description", "transaction_currency_code",
        parse_decimal("net_amount").alias("net_amount"),
        "sender_country", "receiver_country",
    )


UPS_MAX_COLUMNS = 250


def ingest_ups(charges: DataFrame, files: DataFrame) -> Ingested:
    typed = keep(type_ups(charges))
    per_file = typed.groupBy("source_path").agg(F.count_distinct("invoice_number").alias("numbers")).join(
        files.select("source_path", "n_columns"), "source_path", "left"
    )
    violations = Q.rule_violations(typed, Q.RULES["ups"]).unionByName(_extra_problems(per_file, [
        ("layout_width", "n_columns", F.coalesce(F.col("n_columns") > UPS_MAX_COLUMNS, F.lit(False))),
        ("ambiguous", "invoice_number", F.col("numbers") > 1),
    ]))
    return finish("ups", typed, violations)


# ---------------------------------------------------------------- Correos

# Country call codes of the postal carrier: code → (English name, ISO code).
CORREOS_COUNTRIES = {
    "34": ("SPAIN", "ES"),
    "BA": ("FRANCE", "FR"),
    "BE": ("GERMANY", "DE"),
    "CY": ("GERMANY", "DE"),
    "BM": ("ITALY", "IT"),
    "BZ": ("PORTUGAL", "PT"),
}


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == k, F.lit(v)) if expr is None else expr.when(key == k, F.lit(v))
    return expr


def correos_admission_date(c: str) -> Column:
    v = f"`{c}`"
    padded = f"CASE WHEN {v} RLIKE '^[0-9]{{1,7}}$' THEN lpad({v}, 8, '0') ELSE {v} END"
    return F.expr(f"coalesce({D.parse_format_sql(v, 'iso')}, {D.parse_format_sql(v, 'dmy_slash')}, "
                  f"{D.parse_format_sql(padded, 'dmy_compact')})")


def type_correos(shipments: DataFrame) -> DataFrame:
    clean = clean_all_text(distinct_positions(shipments))
    band = clean.groupBy("source_path").agg(
        F.min_by("band_numero_factura", F.when(F.col("band_numero_factura").isNotNull(), F.col("row_no")))
        .alias("band_number"),
        F.min_by("band_fecha_factura", F.when(F.col("band_fecha_factura").isNotNull(), F.col("row_no")))
        .alias("band_date"),
    )
    admission = correos_admission_date("f_admision")
    weight = F.col("peso_kilos")
    return clean.join(send_if_small(materialize(band)), "source_path", "left").select(
        "source_path", "row_no",
        F.col("band_number").alias("invoice_number"),
        D.parse_format("band_date", "dmy_slash").alias("invoice_date"),
        "n_envio", F.col("f_albaran").cast("timestamp_ntz").alias("f_albaran"),
        admission.alias("f_admision"),
        "referencia", "bultos", "peso_kilos",
        pad_digits("c_llamada", 4).alias("c_llamada"),
        "porte", "g_reembolso", "seguros", "entrega_sabado", "suplemento_combustible", "imp_total", "producto",
        pad_digits("c_p_destinatario", 5).alias("c_p_destinatario"),
        "plaza_destino", "c_pais",
        F.year(admission).alias("year"), F.month(admission).alias("month"),
        weight_band(weight).alias("weight_band"), pallet_flag(weight, "PALLET", "BULTO").alias("pallet_flag"),
        F.lit(1).cast("bigint").alias("shipments"),
        _lookup({k: v[0] for k, v in CORREOS_COUNTRIES.items()}, F.col("c_pais")).alias("country_name"),
        _lookup({k: v[1] for k, v in CORREOS_COUNTRIES.items()}, F.col("c_pais")).alias("country_iso"),
    )


def ingest_correos(shipments: DataFrame) -> Ingested:
    typed = keep(type_correos(shipments))
    per_file = typed.groupBy("source_path").agg(
        F.count("invoice_number").alias("has_number"), F.count("invoice_date").alias("has_date")
    )
    violations = Q.rule_violations(typed, Q.RULES["correos"]).unionByName(_extra_problems(per_file, [
        ("band", "band_numero_factura", F.col("has_number") == 0),
        ("band", "band_fecha_factura", F.col("has_date") == 0),
    ]))
    return finish("correos", typed, violations)


# ---------------------------------------------------------------- WWEX

def reconcile_schema_versions(shipments: DataFrame) -> DataFrame:
    """Bring the newer statement layout back to the older one.

    Per file: any ``reference1`` marks the newer layout, whose reference moves
    to ``reference_number``.  If a file has 'Custom-' package counts and a
    filled blank-headed column, that column holds the real count; otherwise
    'Custom-N' becomes N.
    """
    rows = distinct_positions(shipments)
    rows = rows.select(*[clean_text(c).alias(c) if c not in ("source_path", "row_no") else F.col(c)
                         for c in rows.columns])
    per_file = rows.groupBy("source_path").agg(
        F.bool_or(F.col("reference1").isNotNull()).alias("newer"),
        F.bool_or(F.coalesce(F.col("package_count").startswith("Custom-"), F.lit(False))).alias("custom"),
        F.bool_or(F.col("column1").isNotNull()).alias("has_column1"),
    )
    joined = rows.join(send_if_small(materialize(per_file)), "source_path", "left")
    count = F.col("package_count")
    return joined.select(
        *[c for c in rows.columns if c not in ("reference_number", "package_count", "reference1", "column1")],
        F.when(F.col("newer"), F.lit("v2")).otherwise(F.lit("v1")).alias("layout"),
        F.when(F.col("newer"), F.col("reference1")).otherwise(F.col("reference_number")).alias("reference_number"),
        F.when(F.col("custom") & F.col("has_column1"), F.col("column1"))
        .otherwise(F.regexp_replace(count, "^Custom-", "")).alias("package_count"),
    )


WWEX_DATE_FORMATS = ["iso", "mdy_slash"]


def type_wwex(shipments: DataFrame) -> DataFrame:
    rec = reconcile_schema_versions(shipments)

    def d(c: str) -> Column:
        return D.parse_date(c, WWEX_DATE_FORMATS)

    ship_date = F.coalesce(d("shipment_date"), d("actual_pickup_date"), d("creation_date"), d("actual_delivery_date"))
    count = F.when(F.col("package_count").rlike(r"^[0-9]+(\.0*)?$"),
                   F.regexp_replace("package_count", r"\.0*$", "").try_cast("bigint"))
    total = parse_decimal("total_weight")
    per_package = F.try_divide(total, count.cast("double"))
    orig, dest = F.upper(F.col("origin_country")), F.upper(F.col("destination_country"))
    typed = rec.select(
        "source_path", "row_no", "tracking_no", "account_no", ship_date.alias("ship_date"),
        "origin_country", "destination_country",
        F.when(orig.eqNullSafe(dest), F.lit("DOM")).otherwise(F.lit("INT")).alias("direction"),
        "service_type", "reference_number", count.alias("package_count"),
        total.alias("total_weight"),
        sum_package_weights("package_weight").alias("package_weight_sum"),
        F.when(~F.isnan(per_package) & (F.abs(per_package) != F.lit(float("inf"))), per_package)
        .alias("weight_per_package"),
        parse_decimal("est_transportation_charges").alias("est_transportation_charges"),
        parse_decimal("est_other_charges").alias("est_other_charges"),
        parse_decimal("insurance").alias("insurance"),
    )
    latest = typed.groupBy("source_path").agg(F.max("ship_date").alias("_latest"))
    return typed.join(send_if_small(materialize(latest)), "source_path", "left").select(
        "source_path", "row_no",
        F.concat(F.lit("wwex-"), year_month("_latest")).alias("invoice_number"),
        *[c for c in typed.columns if c not in ("source_path", "row_no")],
    )


def ingest_wwex(shipments: DataFrame) -> Ingested:
    typed = keep(type_wwex(shipments))
    return finish("wwex", typed, Q.rule_violations(typed, Q.RULES["wwex"]))


# ---------------------------------------------------------------- Spring

def type_spring(lines: DataFrame) -> DataFrame:
    clean = clean_all_text(distinct_positions(lines))

    def strict(c: str) -> Column:
        return D.parse_format(c, "dmy_short_year")

    return clean.select(
        "source_path", "row_no", "invoice_number", strict("invoice_date").alias("invoice_date"),
        "account_number", "connote", "product", "product_description",
        strict("shipment_date").alias("shipment_date"),
        "customer_ref", "country", "format", "option_code", "option_description", "items", "actual_kilos", "amount",
        F.year(strict("shipment_date")).alias("year"), F.month(strict("shipment_date")).alias("month"),
    )


def ingest_spring(lines: DataFrame) -> Ingested:
    typed = keep(type_spring(lines))
    per_file = typed.groupBy("source_path").agg(F.count_distinct("invoice_number").alias("numbers"))
    violations = Q.rule_violations(typed, Q.RULES["spring"]).unionByName(
        _extra_problems(per_file, [("ambiguous", "invoice_number", F.col("numbers") > 1)])
    )
    return finish("spring", typed, violations)


# ---------------------------------------------------------------- Royal Mail

ROYALMAIL_DATE_FORMATS = ["dmy_slash", "dmy_dot"]
ROYALMAIL_INVOICE_FIELDS = ["document_type", "document_number", "account_number", "total_net", "invoice_date"]


def type_royalmail(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed dockets carrying their file's invoice fields, invoice-record count per file)."""
    clean = clean_all_text(distinct_positions(records))
    invoices = materialize(
        clean.filter(F.col("document_number").isNotNull())
        .groupBy("source_path")
        .agg(
            F.count(F.lit(1)).alias("invoice_records"),
            F.min_by(F.struct(*ROYALMAIL_INVOICE_FIELDS), "row_no").alias("inv"),
        )
    )
    all_files = clean.select("source_path").distinct()
    counts = all_files.join(invoices.select("source_path", "invoice_records"), "source_path", "left").select(
        "source_path", F.coalesce("invoice_records", F.lit(0)).alias("invoice_records")
    )

    def date(c: str) -> Column:
        return D.parse_date(c, ROYALMAIL_DATE_FORMATS)

    dockets = clean.filter(F.col("docket_number").isNotNull()).drop(*ROYALMAIL_INVOICE_FIELDS)
    typed = dockets.join(send_if_small(invoices.select("source_path", "inv")), "source_path", "left").select(
        "source_path", "row_no",
        F.col("inv.document_type").alias("document_type"),
        F.col("inv.document_number").alias("document_number"),
        F.col("inv.account_number").alias("account_number"),
        parse_decimal(F.col("inv.total_net")).alias("total_net"),
        D.parse_date("inv.invoice_date", ROYALMAIL_DATE_FORMATS).alias("invoice_date"),
        "docket_number", date("posting_date").alias("posting_date"),
        "senders_ref", "format", "service",
        parse_decimal("quantity").alias("quantity"),
        parse_decimal("weight_kg").alias("weight_kg"),
        parse_decimal("unit_cost").alias("unit_cost"),
        parse_decimal("net_value").alias("net_value"),
        "vat_code",
        F.year(date("posting_date")).alias("year"), F.month(date("posting_date")).alias("month"),
    )
    return typed, counts


def ingest_royalmail(records: DataFrame) -> Ingested:
    typed, counts = type_royalmail(records)
    typed = keep(typed)
    violations = Q.rule_violations(typed, Q.RULES["royalmail"]).unionByName(
        _extra_problems(counts, [("invoice_records", "document_number", F.col("invoice_records") != 1)])
    )
    return finish("royalmail", typed, violations)


# ---------------------------------------------------------------- any carrier

def ingest(carrier: str, lines: DataFrame, files: DataFrame, whole_table: bool = False) -> Ingested:
    """The ingest of the carrier's feed; ``files`` is the catalog, which two of them check."""
    if carrier == "seur":
        return ingest_seur(lines, files, store=not whole_table)
    if carrier == "ups":
        return ingest_ups(lines, files)
    return {"correos": ingest_correos, "wwex": ingest_wwex, "spring": ingest_spring, "royalmail": ingest_royalmail}[carrier](lines)


def typed(carrier: str, lines: DataFrame) -> DataFrame:
    """Typed rows of a carrier's feed without any checks."""
    return {
        "seur": lambda: clean_all_text(distinct_positions(lines)),
        "ups": lambda: type_ups(lines),
        "correos": lambda: type_correos(lines),
        "wwex": lambda: type_wwex(lines),
        "spring": lambda: type_spring(lines),
        "royalmail": lambda: type_royalmail(lines)[0],
    }[carrier]()
