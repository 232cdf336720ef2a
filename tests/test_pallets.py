"""The pallet carriers' feeds on invented lines."""

from pyspark.sql import functions as F

from parcelspark.operators import conform as C
from parcelspark.operators import pallets as P
from parcelspark.sources.tables import read_table


def like(spark, data_dir, table, rows):
    """Rows in the schema of a stored table, null where a row names no value."""
    schema = read_table(spark, data_dir, table).schema
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def document(path, row_no, **values):
    return {"source_path": path, "row_no": row_no, "factura": "77.0", "bultos": "2", "portes": "10"} | values


def test_both_document_layouts_give_one_schema(spark, small):
    short = document("a", 1, doc_vtas=" 1 ", fecha_fact="05.03.2020", fecha_doc="04.03.2020", sal_lleg="S ", neto=" 60,5",
                     total="1.204,50", manipulac="2,5", pais_orig="es", pais_dest="Francia", denominacion="Abono")
    full = document("b", 1, documento_de_ventas="2", fecha_factura="2020-03-05 00:00:00", fecha_documento="2020-03-04",
                    salida_llegada="L", peso_neto="3.2", total="12.5", seguro="1")
    lines = like(spark, small, "dachser_lines", [short, short, {"source_path": "a", "row_no": 2}, full])
    ingested = P.ingest_dachser(lines)
    assert ingested.failures.count() == 0
    typed = {r.source_path: r for r in ingested.lines.collect()}
    assert len(typed) == ingested.lines.count() == 2
    assert (typed["a"].total, typed["a"].weight_tier, typed["a"].shipment_type) == (1204.5, "075 KG", "Pallet")
    assert (typed["b"].total, typed["b"].weight_tier, typed["b"].shipment_type) == (12.5, "005 KG", "Bulto")
    assert (typed["a"].year, typed["a"].month, typed["a"].factura) == (2020, 3, "77")
    out = {r.source_file: r for r in C.normalize_dachser(ingested.lines).collect()}
    assert (out["a"].reject_reason, out["b"].reject_reason) == (None, "Sal./Lleg. = L")
    assert (out["a"].other_surcharges, out["b"].other_surcharges) == (2.5, 1.0)
    assert (out["a"].origin_country, out["a"].destination_country) == ("ES", "FR")


def test_statement_lines_roll_up_and_files_without_shipment_numbers_fail(spark, small):
    line = {"source_path": "a", "documento_numero": 5, "spedizione_numero": "\t01 ", "documento_data": "03/02/2021 09:00",
            "imballi": 1, "peso_lordo": 4.0, "volume": 0.1, "importo_totale_valuta": 7.0, "voce_descrizione": "TRASPORTO",
            "destinatario_nazione_descrizione": "GERMANIA"}
    lines = like(spark, small, "seitrans_lines", [
        line | {"row_no": 1}, line | {"row_no": 9, "importo_totale_valuta": -2.0, "documento_data": "2021-02-03"},
        line | {"row_no": 1, "source_path": "b", "spedizione_numero": None}])
    ingested = P.ingest_seitrans(lines)
    assert [(r.source_path, r.problems) for r in ingested.failures.collect()] == [("b", ["not_null: spedizione_numero"])]
    [shipment] = P.seitrans_shipments(ingested.lines).collect()
    assert (shipment.spedizione_numero, shipment.total_amount, shipment.lines) == ("01", 5.0, 2)
    reasons = C.normalize_seitrans(ingested.lines).orderBy(F.col("total_net")).collect()
    assert [(r.total_net, r.destination_country, r.reject_reason) for r in reasons] == [
        (-2.0, "DE", "total_net <= 0"), (7.0, "DE", None)]
