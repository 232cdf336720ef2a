"""Feed jobs: typed lines per carrier, their file checks, and the column-level
cleaning, parsing and conformance steps, each over the whole stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.functions import dates as D
from parcelspark.functions.countries import to_iso2
from parcelspark.functions.services import classify_service
from parcelspark.functions.text import WHITE_SPACE, clean_all_text, clean_text, pad_digits, trim_space
from parcelspark.functions.weights import pallet_flag, sum_package_weights, weight_band
from parcelspark.operators import archive as A
from parcelspark.operators import conform as C
from parcelspark.operators import ingest as I
from parcelspark.operators import quality as Q
from parcelspark.plans import build as B
from parcelspark.session import new_run_dir
from parcelspark.sources.tables import LINE_TABLES, of_files, read_ordered, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------- typed lines per carrier

def publish_checks(spark: SparkSession, data_dir: str, carrier: str) -> str:
    """Write what an ingest says about whole files; returns the folder.

    ``failures`` has a row for each failing file with all its problems.  For the two carriers whose lines give a file's
    invoice number, ``headers`` has a row for each passing file.
    """
    run = new_run_dir(spark, f"checks-{carrier}")
    found = B.ingested(spark, data_dir, carrier)
    found.failures.write.mode("errorifexists").parquet(f"{run}/failures")
    if carrier in ("seur", "ups"):
        _with_hashes(spark, data_dir, _HEADERS[carrier](found.lines)).write.mode("errorifexists").parquet(f"{run}/headers")
    return run


def _checked_lines(spark: SparkSession, data_dir: str, carrier: str) -> DataFrame:
    publish_checks(spark, data_dir, carrier)
    return B.ingested(spark, data_dir, carrier).lines


def ingest_seur(spark: SparkSession, data_dir: str) -> DataFrame:
    """SEUR lines of files passing header and plausibility checks."""
    return _checked_lines(spark, data_dir, "seur")


def ingest_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed UPS charges of passing files, dates read in each file's own order."""
    return _checked_lines(spark, data_dir, "ups")


def ingest_correos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed postal shipments with invoice band, country, weight band."""
    return _checked_lines(spark, data_dir, "correos")


def ingest_wwex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight shipments of both layouts in the stored form."""
    return _checked_lines(spark, data_dir, "wwex")


def ingest_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed consignment lines with strict dd/mm/yy dates."""
    return _checked_lines(spark, data_dir, "spring")


def ingest_royalmail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docket rows with their statement's invoice fields."""
    return _checked_lines(spark, data_dir, "royalmail")


# ---------------------------------------------------------------- invoice headers

SEUR_INVOICE_NAME = r"^[0-9]{10}[A-Z]{1,3}[0-9]{7}$"


def invoice_headers_frame(spark: SparkSession, data_dir: str, carriers: list[str] | None = None,
                          paths: DataFrame | None = None) -> DataFrame:
    """One header per file of the six line tables (checked or not), or only of ``carriers`` and of the files in ``paths``."""

    def header(carrier: str) -> DataFrame:
        lines = read_table(spark, data_dir, LINE_TABLES[carrier])
        lines = lines if paths is None else of_files(lines, paths)
        if carrier == "royalmail":  # the typed rows are dockets, without the invoice records that are counted
            return _royalmail_headers(clean_all_text(I.distinct_positions(lines)))
        return _HEADERS[carrier](I.typed(carrier, lines))

    return _with_hashes(spark, data_dir, _union([header(c) for c in carriers or LINE_TABLES]))


def _with_hashes(spark: SparkSession, data_dir: str, headers: DataFrame) -> DataFrame:
    catalog = read_table(spark, data_dir, "invoice_files", ["source_path", "content_sha256"])
    return headers.join(catalog, "source_path", "left").select(
        "source_path", "carrier", "invoice_number", "invoice_date", "rows",
        F.lower("content_sha256").alias("file_hash"), "error",
    )


def _first_value(c: str):
    return F.min_by(c, F.when(F.col(c).isNotNull(), F.col("row_no")))


def _seur_headers(seur: DataFrame) -> DataFrame:
    stem = F.upper(F.regexp_extract(F.col("source_path"), r"([^/]+?)(\.[^./]*)?$", 1))
    return seur.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), _first_value("fecha_factura").alias("invoice_date"),
    ).select("source_path", F.lit("seur").alias("carrier"),
             F.when(stem.rlike(SEUR_INVOICE_NAME), stem).alias("invoice_number"),
             "invoice_date", "rows", F.lit(None).cast("string").alias("error"))


def _single_number_headers(typed: DataFrame, carrier: str) -> DataFrame:
    """Feeds whose lines all repeat the invoice number: it must be the only one in the file."""
    distinct = F.count_distinct("invoice_number")
    return typed.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), _first_value("invoice_date").alias("invoice_date"),
        F.when(distinct == 1, F.max("invoice_number")).alias("invoice_number"),
        F.when(distinct != 1, F.lit("ambiguous invoice number")).alias("error"),
    ).select("source_path", F.lit(carrier).alias("carrier"), "invoice_number", "invoice_date", "rows", "error")


def _correos_headers(correos: DataFrame) -> DataFrame:
    return correos.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), _first_value("invoice_date").alias("invoice_date"),
        _first_value("invoice_number").alias("invoice_number"),
    ).select("source_path", F.lit("correos").alias("carrier"), "invoice_number", "invoice_date", "rows",
             F.lit(None).cast("string").alias("error"))


def _wwex_headers(wwex: DataFrame) -> DataFrame:
    return wwex.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ship_date").alias("invoice_date"),
    ).select("source_path", F.lit("wwex").alias("carrier"),
             F.concat(F.lit("wwex-"), F.date_format("invoice_date", "yyyy-MM")).alias("invoice_number"),
             "invoice_date", "rows", F.lit(None).cast("string").alias("error"))


def _royalmail_headers(rm: DataFrame) -> DataFrame:
    is_invoice = F.col("document_number").isNotNull()
    return rm.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_invoice).alias("records"),
        F.min_by(F.struct("document_number", "invoice_date"), F.when(is_invoice, F.col("row_no"))).alias("inv"),
    ).select(
        "source_path", F.lit("royalmail").alias("carrier"),
        F.when(F.col("records") == 1, F.col("inv.document_number")).alias("invoice_number"),
        D.parse_date("inv.invoice_date", I.ROYALMAIL_DATE_FORMATS).alias("invoice_date"),
        "rows",
        F.when(F.col("records") != 1, F.lit("ambiguous invoice number")).alias("error"),
    )


_HEADERS = {
    "seur": _seur_headers,
    "ups": lambda typed: _single_number_headers(typed, "ups"),
    "correos": _correos_headers,
    "wwex": _wwex_headers,
    "spring": lambda typed: _single_number_headers(typed, "spring"),
}


def invoice_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, date, row count and content hash of every invoice file."""
    return invoice_headers_frame(spark, data_dir)


# ---------------------------------------------------------------- column cleaning

def clean_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers of every SEUR line, trimmed, blanks nulled, float '.0' dropped."""
    cols = ["numero_factura", "numero_expedicion", "referencia", "codigo_cliente_consolidado", "destino"]
    lines = read_table(spark, data_dir, "seur_lines", ["source_path", "row_no", *cols])
    return lines.select("source_path", "row_no", *[clean_text(c).alias(c) for c in cols])


def pad_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postcodes, call codes and plazas zero-padded to their widths."""
    correos = read_table(spark, data_dir, "correos_shipments").select(
        F.lit("correos").alias("table_name"), "source_path", "row_no",
        pad_digits("c_p_destinatario", 5).alias("postcode"),
        pad_digits("c_llamada", 4).alias("call_code"),
        pad_digits("plaza_destino", 3).alias("plaza"),
    )
    seur = read_table(spark, data_dir, "seur_lines").select(
        F.lit("seur").alias("table_name"), "source_path", "row_no",
        pad_digits("c_postal_destinatario", 5).alias("postcode"),
        F.lit(None).cast("string").alias("call_code"), F.lit(None).cast("string").alias("plaza"),
    )
    return correos.unionByName(seur)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text dates of three feeds parsed value by value."""
    specs = [("correos_shipments", "correos", "f_admision", D.MIXED_FORMATS),
             ("royalmail_records", "royalmail", "posting_date", D.MIXED_FORMATS),
             ("wwex_shipments", "wwex", "shipment_date", D.US_MIXED_FORMATS)]
    return _union([
        read_table(spark, data_dir, table, ["source_path", "row_no", col]).select(
            F.lit(name).alias("table_name"), "source_path", "row_no", F.col(col).alias("raw"),
            D.parse_date(trim_space(col), formats).alias("parsed"),
        )
        for table, name, col, formats in specs
    ])


def infer_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each UPS file writes slash dates day-first."""
    return I.infer_date_order(read_table(spark, data_dir, "ups_charges"))


def weight_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postal weight band and pallet flag of every shipment."""
    rows = read_table(spark, data_dir, "correos_shipments", ["source_path", "row_no", "peso_kilos"])
    return rows.select("source_path", "row_no", "peso_kilos", weight_band("peso_kilos").alias("weight_band"),
                       pallet_flag("peso_kilos").alias("pallet_flag"))


def sum_package_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the per-package weights packed in each freight shipment."""
    rows = read_table(spark, data_dir, "wwex_shipments", ["source_path", "row_no", "package_weight"])
    return rows.select("source_path", "row_no", "package_weight",
                       sum_package_weights("package_weight").alias("package_weight_sum"))


def reconcile_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both freight layouts brought to the older one."""
    rec = I.reconcile_schema_versions(read_table(spark, data_dir, "wwex_shipments"))
    return rec.select("source_path", "row_no", "layout", "reference_number", "package_count")


def standardize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO code of every distinct country value the feeds and the lookup carry."""
    sources = [("ups_charges", "receiver_country"), ("ups_charges", "sender_country"), ("spring_lines", "country"),
               ("wwex_shipments", "destination_country"), ("plaza_codes", "country")]
    raw = _union([read_table(spark, data_dir, t, [c]).select(F.col(c).alias("raw")) for t, c in sources])
    return raw.distinct().select("raw", to_iso2("raw").alias("iso2"))


def classify_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service class of every distinct (carrier, raw service) pair the build conforms."""
    pairs = B.conformed(spark, data_dir).select("carrier", "service_raw").distinct()
    return pairs.select("carrier", "service_raw", classify_service("carrier", "service_raw")
                        .alias("service_class"))


def scan_lookup_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folded destination lookup, later rows of a code winning."""
    return B.destination_lookup(spark, data_dir)


def resolve_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO country of every distinct plaza code on the parcel lines."""
    return C.resolve_destinations(read_table(spark, data_dir, "seur_lines", ["destino"]),
                                  B.destination_lookup(spark, data_dir))


# ---------------------------------------------------------------- conformance

def normalize_seur(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "seur")


def normalize_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "ups")


def normalize_correos(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "correos")


def normalize_wwex(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "wwex")


def normalize_spring(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "spring")


def normalize_royalmail(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.normalized(spark, data_dir, "royalmail")


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed rows per carrier and first rejection reason (null: kept)."""
    return B.conformed(spark, data_dir).groupBy("carrier", "reject_reason").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- checks

def _typed_for_checks(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Typed rows of each feed as the checks see them (no file filtering)."""
    return {carrier: I.typed(carrier, read_table(spark, data_dir, table)) for carrier, table in LINE_TABLES.items()}


def _per_rule(spark: SparkSession, data_dir: str, pick) -> DataFrame:
    frames = []
    for carrier, typed in _typed_for_checks(spark, data_dir).items():
        rules = Q.RULES[carrier]
        part = pick(Q.file_metrics(typed, rules), rules)
        if part is not None:
            frames.append(part)
    return _union(frames)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per file in the columns each carrier requires."""
    return _per_rule(spark, data_dir, Q.not_null_violations)


def check_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns filled below their floor, per file."""
    return _per_rule(spark, data_dir, Q.fill_rate_violations)


def check_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date columns reaching outside the plausible range, per file."""
    return _per_rule(spark, data_dir, Q.date_range_violations)


def classified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "invoice_files")
    return files.join(A.classify_files(files), "source_path")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose header differs from their carrier's usual one."""
    return Q.schema_drift(classified_catalog(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass or fail per file of the six feeds, with every problem found."""
    failures = _union([B.ingested(spark, data_dir, c).failures for c in LINE_TABLES])
    drift = Q.drift_problems(classified_catalog(spark, data_dir)).select("source_path", "problems")
    files = _union([
        read_table(spark, data_dir, table, ["source_path"]).distinct().select("source_path", F.lit(c).alias("carrier"))
        for c, table in LINE_TABLES.items()
    ])
    problems = failures.select("source_path", "problems").unionByName(drift).groupBy("source_path").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("problems")))).alias("problems")
    )
    joined = files.join(problems, "source_path", "left")
    all_problems = F.coalesce(F.col("problems"), F.array().cast("array<string>"))
    return joined.select("source_path", "carrier", (F.size(all_problems) == 0).alias("passed"),
                         all_problems.alias("problems"))


# Reference SQL (DuckDB, over the stored tables as views).
WEIGHT_BANDS_SQL = """
SELECT source_path, row_no, peso_kilos,
       CASE WHEN peso_kilos IS NULL THEN NULL
            WHEN peso_kilos <= 1 THEN '001 KG' WHEN peso_kilos <= 3 THEN '003 KG'
            WHEN peso_kilos <= 5 THEN '005 KG' WHEN peso_kilos <= 10 THEN '010 KG'
            WHEN peso_kilos <= 15 THEN '015 KG' WHEN peso_kilos <= 20 THEN '020 KG'
            WHEN peso_kilos <= 25 THEN '025 KG' WHEN peso_kilos <= 30 THEN '030 KG'
            WHEN peso_kilos <= 40 THEN '040 KG' WHEN peso_kilos <= 50 THEN '050 KG'
            WHEN peso_kilos <= 75 THEN '075 KG' WHEN peso_kilos <= 100 THEN '100 KG'
            WHEN peso_kilos <= 125 THEN '125 KG' WHEN peso_kilos <= 150 THEN '150 KG'
            WHEN peso_kilos <= 175 THEN '175 KG' WHEN peso_kilos <= 200 THEN '200 KG'
            ELSE 'MÁS 200 KG' END AS weight_band,
       CASE WHEN peso_kilos IS NULL THEN NULL WHEN peso_kilos > 50 THEN 'PALLET' ELSE 'BULTO' END AS pallet_flag
FROM correos_shipments
"""


def _pad_sql(column: str, width: int) -> str:
    t = f"trim({column}, '{WHITE_SPACE}')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]+') AND length({t}) < {width} "
            f"THEN lpad({t}, {width}, '0') ELSE {column} END")


def clean_identifier_sql(column: str) -> str:
    """The identifier cleaning rule as a DuckDB expression over ``column``."""
    t = f"trim({column}, '{WHITE_SPACE}')"
    return (f"CASE WHEN {t} IN ('', '<NA>') THEN NULL "
            f"WHEN regexp_full_match({t}, '[0-9]+[.]0') THEN substr({t}, 1, length({t}) - 2) "
            f"ELSE {t} END")


# clean_identifiers stated as plain SQL over seur_lines
CLEAN_IDENTIFIERS_SQL = f"""
SELECT source_path, row_no,
       {", ".join(f"{clean_identifier_sql(c)} AS {c}" for c in
                  ["numero_factura", "numero_expedicion", "referencia", "codigo_cliente_consolidado", "destino"])}
FROM seur_lines
"""


PAD_CODES_SQL = f"""
SELECT 'correos' AS table_name, source_path, row_no,
       {_pad_sql('c_p_destinatario', 5)} AS postcode,
       {_pad_sql('c_llamada', 4)} AS call_code,
       {_pad_sql('plaza_destino', 3)} AS plaza
FROM correos_shipments
UNION ALL
SELECT 'seur', source_path, row_no, {_pad_sql('c_postal_destinatario', 5)}, NULL, NULL
FROM seur_lines
"""
