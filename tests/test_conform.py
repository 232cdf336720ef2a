"""Conformance: roll-ups, rejection order, routing and currency on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from parcelspark.operators import conform as C
from parcelspark.operators import ingest as I

UPS_COLS = ("source_path string, row_no bigint, invoice_number string, invoice_date timestamp_ntz, "
            "shipment_date timestamp_ntz, transaction_date timestamp_ntz, lead_shipment_number string, "
            "shipment_reference_number_1 string, bill_option_code string, package_quantity double, "
            "billed_weight double, billed_weight_unit string, charge_category_code string, "
            "charge_description string, net_amount double, transaction_currency_code string, "
            "sender_country string, receiver_country string")


def ups_row(row_no, lead, cat, desc, amount, unit="LB", cur="GBP", qty=1.0):
    d = dt.datetime(2024, 3, 1)
    return ("f1", row_no, "INV1", d, d, d, lead, "ref", "P/P", qty, 10.0, unit, cat, desc, amount, cur, "GB", "fr")


def test_ups_rollup_splits_and_preserves_sum(spark):
    rows = [ups_row(1, "L1", "ADJ", "Residential", 2.0), ups_row(2, "L1", "SHP", "Standard", 10.0),
            ups_row(3, "L1", "SHP", "Fuel Surcharge", 1.5), ups_row(4, "L1", "ADJ", None, None),
            ups_row(5, None, "SHP", "Standard", 4.0), ups_row(6, None, "SHP", "Standard", 6.0),
            ups_row(7, "L2", "ADJ", "FUEL", -3.0, unit=None, cur="XYZ", qty=0.0)]
    out = C.normalize_ups(spark.createDataFrame(rows, UPS_COLS))
    got = {(r.shipment_id, r.total_net): r for r in out.collect()}
    l1 = got[("L1", 13.5)]
    assert (l1.base_cost, l1.fuel_surcharge, l1.other_surcharges) == (10.0, 1.5, 2.0)
    assert abs(l1.weight_kg - 4.53592) < 1e-9 and l1.destination_country == "FR"
    assert l1.reject_reason is None
    # Charges without a lead number stay one row each.
    assert sorted(t for s, t in got if s is None) == [4.0, 6.0]
    l2 = got[("L2", -3.0)]
    assert l2.weight_kg == 10.0 and l2.base_cost is None and l2.reject_reason == "bultos_count < 1"
    total_in = sum(r[14] or 0.0 for r in rows)
    assert abs(sum(r.total_net for r in out.collect()) - total_in) < 1e-9


def test_spring_drops_consignment_without_base_line(spark):
    cols = ("source_path string, row_no bigint, invoice_number string, invoice_date timestamp_ntz, "
            "shipment_date timestamp_ntz, customer_ref string, product string, items bigint, actual_kilos double, "
            "country string, connote string, option_code string, amount double")
    d = dt.datetime(2021, 8, 2)
    rows = [("f", 1, "SI1", d, d, "r", "TRCK", 1, 1.0, "Switzerland", "C1", None, 5.0),
            ("f", 2, "SI1", d, d, "r", "TRCK", 1, 1.0, "Switzerland", "C1", "FUS", 0.5),
            ("f", 3, "SI1", d, d, "r", "TRCK", 1, 1.0, "Switzerland", "C1", "T FUS", 0.25),
            ("f", 4, "SI1", d, d, "r", "TRCK", 1, 1.0, "FR", "C2", "FUS", 0.5)]
    df = spark.createDataFrame(rows, cols)
    out = C.normalize_spring(df).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.base_cost, r.fuel_surcharge, r.other_surcharges, r.total_net) == (5.0, 0.5, 0.25, 5.75)
    assert r.destination_country == "CH" and r.origin_country == "FR"
    assert C.spring_dropped(df).count() == 1


def test_reject_reason_order_and_routing(spark):
    schema = ", ".join(f"{n} {t}" for n, t in C.CONFORMED)
    d = dt.datetime(2024, 1, 2)
    base = dict(carrier="ups", invoice_id="i", invoice_date=d, shipment_id="s", posting_date=d, customer_ref=None,
                service_raw="x", service_class="parcel", bultos_count=1, weight_kg=1.0, origin_country="GB",
                destination_country="GB", base_cost=1.0, fuel_surcharge=None, other_surcharges=None, total_net=5.0,
                currency="GBP", year=2024, month=1, source_file="f")
    cases = [dict(), dict(posting_date=None, shipment_id=None), dict(shipment_id=None), dict(bultos_count=None),
             dict(total_net=-2.0, bultos_count=-1), dict(total_net=0.0), dict(service_class=None),
             dict(currency="XYZ")]
    rows = [tuple({**base, **c}[n] for n, _ in C.CONFORMED) for c in cases]
    df = spark.createDataFrame(rows, schema)
    conformed = df.select(*[F.col(n) for n, _ in C.CONFORMED],
                          C.reject_reason(df, None, ups=True).alias("reject_reason"))
    reasons = [r.reject_reason for r in conformed.collect()]
    assert reasons == [None, "posting_date null", "shipment_id null", "bultos_count < 1", "bultos_count < 1",
                       "total_net <= 0", "service not classifiable", "unknown currency"]
    routed = C.route(conformed)
    routes = [r.route for r in routed.collect()]
    assert routes == ["kept", "rejected", "rejected", "rejected", "refund", "rejected", "rejected", "rejected"]
    refund = C.as_refunds(routed.filter("route = 'refund'")).collect()[0]
    assert refund.bultos_count == 1 and refund.total_net == -2.0
    kept = C.convert_currency(routed.filter("route = 'kept'")).collect()[0]
    assert kept.fx_rate_to_eur == 1.15 and abs(kept.total_net_eur - 5.75) < 1e-12


def test_repeated_positions_count_once(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x")],
                               "source_path string, row_no bigint, v string")
    assert I.distinct_positions(df).count() == 3


def typed(spark, schema, **values):
    """One row with the given values, null elsewhere."""
    names = [part.split()[0] for part in schema.split(", ")]
    return spark.createDataFrame([tuple(values.get(n) for n in names)], schema)


def costs(row):
    return tuple(None if v is None else round(v, 6) for v in (row.base_cost, row.fuel_surcharge, row.other_surcharges, row.total_net))


SEUR = ("source_path string, tipo_linea string, numero_factura string, fecha_factura timestamp_ntz, numero_expedicion string, "
        "fecha_servicio timestamp_ntz, referencia string, nombre_completo_servicio string, destino string, bultos long, peso double, "
        "portes double, importe_facturado double, cargo_combustible double, " + ", ".join(f"{c} double" for c in C.SEUR_OTHER_CHARGES))


def test_seur_carriage_is_the_rest_of_the_total_where_it_is_missing(spark):
    lookup = spark.createDataFrame([("28", "MADRID", "MADRID", "FRANCIA")], "code string, province string, community string, country string")
    day = dt.datetime(2024, 3, 5)
    line = dict(source_path="f", numero_factura="i", numero_expedicion="e", fecha_servicio=day, destino=" 28", bultos=2,
                nombre_completo_servicio="Gran Palet", importe_facturado=20.0, cargo_combustible=2.0, seguro=1.5, descuentos=-0.5)
    lines = typed(spark, SEUR, **line).union(typed(spark, SEUR, **line | {"portes": 9.0, "destino": "p2", "tipo_linea": "VENTA"}))
    first, second = C.normalize_seur(lines, lookup).orderBy("base_cost", ascending=False).collect()
    assert costs(first) == (17.0, 2.0, 1.0, 20.0) and costs(second) == (9.0, 2.0, 1.0, 20.0)
    assert (first.destination_country, first.service_class, first.year, first.month, first.reject_reason) == ("FR", "pallet", 2024, 3, None)
    assert (second.destination_country, second.reject_reason) == ("PT", "Tipo Línea = VENTA")


def test_postal_parcels_take_the_invoice_from_the_file_name(spark):
    schema = ("source_path string, f_albaran timestamp_ntz, n_envio string, f_admision timestamp_ntz, referencia string, producto string, "
              "bultos long, peso_kilos double, country_iso string, porte double, suplemento_combustible double, g_reembolso double, "
              "seguros double, entrega_sabado double, imp_total double")
    row = C.normalize_correos(typed(spark, schema, source_path="archive/correos/a b.xls", n_envio="n", f_admision=dt.datetime(2024, 1, 2), bultos=1,
                                    country_iso="PT", porte=5.0, g_reembolso=1.0, entrega_sabado=2.0, imp_total=8.0)).first()
    assert (row.invoice_id, row.source_file, row.service_class) == ("a b.xls", "archive/correos/a b.xls", "parcel")
    assert costs(row) == (5.0, None, 3.0, 8.0) and (row.origin_country, row.destination_country, row.currency) == ("ES", "PT", "EUR")


def test_pounds_become_kilograms_and_totals_are_added_up(spark):
    schema = ("source_path string, account_no string, ship_date timestamp_ntz, tracking_no string, reference_number string, service_type string, "
              "package_count long, package_weight_sum double, total_weight double, origin_country string, destination_country string, "
              "est_transportation_charges double, est_other_charges double, insurance double")
    line = dict(source_path="f", tracking_no="t", ship_date=dt.datetime(2024, 1, 2), service_type="LTL", total_weight=10.0,
                origin_country="United States", destination_country="Spain", est_transportation_charges=30.0, insurance=2.0)
    row = C.normalize_wwex(typed(spark, schema, **line)).first()
    assert costs(row) == (30.0, None, 2.0, 32.0) and (row.bultos_count, row.service_class, row.currency) == (1, "freight", "USD")
    assert abs(row.weight_kg - 4.5359237) < 1e-3 and (row.origin_country, row.destination_country) == ("US", "ES")
    packages = C.normalize_wwex(typed(spark, schema, **line | {"package_weight_sum": 20.0, "est_transportation_charges": None})).first()
    assert abs(packages.weight_kg - 9.0718474) < 1e-3 and costs(packages) == (None, None, 2.0, 2.0)


def test_dockets_need_a_whole_number_of_items(spark):
    schema = ("source_path string, document_number string, invoice_date timestamp_ntz, docket_number string, posting_date timestamp_ntz, "
              "senders_ref string, service string, quantity double, weight_kg double, net_value double")
    line = dict(source_path="f", document_number="i", docket_number="d", posting_date=dt.datetime(2024, 1, 2), service="Large Letter", net_value=3.0)
    found = [C.normalize_royalmail(typed(spark, schema, **line | {"quantity": q})).first() for q in (12.0, 1.5)]
    assert [(r.bultos_count, r.reject_reason) for r in found] == [(12, None), (None, "bultos_count < 1")]
    assert costs(found[0]) == (3.0, None, None, 3.0) and (found[0].service_class, found[0].currency) == ("letter", "GBP")
    same = C.normalize_royalmail(typed(spark, schema, **line))
    assert C.union_carriers([same, same, same.select(*reversed(same.columns))]).distinct().count() == 1  # columns go by name
