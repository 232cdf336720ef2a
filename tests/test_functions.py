"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from parcelspark.functions import dates as D
from parcelspark.functions.countries import to_iso2
from parcelspark.functions.services import classify_service
from parcelspark.functions.text import clean_all_text, clean_text, fold_key, pad_digits
from parcelspark.functions.weights import pallet_flag, sum_package_weights, weight_band


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_clean_text_trims_all_space_and_float_suffix(spark):
    values = [" 685.0\t", " abc ", "<NA>", "  ", None, "12.00", "a.0", "0685.0"]
    got = [r[0] for r in one_col(spark, values).select(clean_text("v")).collect()]
    assert got == ["685", "abc", None, None, None, "12.00", "a.0", "0685"]


def test_clean_text_is_idempotent(spark):
    df = one_col(spark, [" 685.0 ", "x", None, "1.0.0"])
    once = clean_all_text(df, ())
    twice = clean_all_text(once, ())
    assert once.collect() == twice.collect()


def test_pad_digits_never_truncates(spark):
    got = [r[0] for r in one_col(spark, ["3592", "123456", "AB1", None, " 812 "]).select(pad_digits("v", 5)).collect()]
    assert got == ["03592", "123456", "AB1", None, "00812"]


def test_fold_key_strips_composed_and_decomposed_accents(spark):
    values = ["España", "España", " bélgica ", None]
    got = [r[0] for r in one_col(spark, values).select(fold_key("v")).collect()]
    assert got == ["ESPANA", "ESPANA", "BELGICA", ""]


def test_parse_formats(spark):
    df = one_col(spark, ["2020-01-08 11:54", "08/01/2020", "17.10.2019", "05 Jan 2020", "1072021", "31/02/2020",
                         "garbage", None])
    got = [r[0] for r in df.select(D.parse_date("v", D.MIXED_FORMATS)).collect()]
    assert got == [dt.datetime(2020, 1, 8, 11, 54), dt.datetime(2020, 1, 8), dt.datetime(2019, 10, 17),
                   dt.datetime(2020, 1, 5), dt.datetime(2021, 7, 1), None, None, None]


def test_two_digit_years_are_strict(spark):
    df = one_col(spark, ["23/08/21", "23/08/2021", "1/8/21"])
    got = [r[0] for r in df.select(D.parse_format("v", "dmy_short_year")).collect()]
    assert got == [dt.datetime(2021, 8, 23), None, None]


def test_weight_bands_examples(spark):
    df = one_col(spark, [0.5, 1.0, 1.01, 60.0, 250.0, None, 50.0], "double")
    got = [(r[0], r[1]) for r in df.select(weight_band("v"), pallet_flag("v")).collect()]
    assert got == [("001 KG", "BULTO"), ("001 KG", "BULTO"), ("003 KG", "BULTO"), ("075 KG", "PALLET"),
                   ("MÁS 200 KG", "PALLET"), (None, None), ("050 KG", "BULTO")]


def test_sum_package_weights_examples(spark):
    df = one_col(spark, ["0-26|0-5", "0-26|x", "0-26|", "", None, "1-2.5|3-1-4"])
    got = [r[0] for r in df.select(sum_package_weights("v")).collect()]
    assert got == [31.0, None, 26.0, None, None, 6.5]


def test_to_iso2(spark):
    df = one_col(spark, [" fr ", "España", "ESPANA", "Suisse", "Svizzera", "Países Bajos", "Atlantis", "", None, "Ñu"])
    got = [r[0] for r in df.select(to_iso2("v")).collect()]
    assert got == ["FR", "ES", "ES", None, "CH", "NL", None, None, None, "ÑU"]


def test_classify_service_rules(spark):
    pairs = [("seur", "SEUR Palet 24"), ("seur", None), ("seur", "  "), ("spring", "TRCK"), ("spring", "Economy Mail"),
             ("spring", "Tracked Parcel"), ("ups", "Freight LTL"), ("wwex", "FTL Standard"),
             ("royalmail", "Large Letter"), ("royalmail", "Tracked 24"), ("royalmail", "Admin Charge"),
             ("royalmail", "1st Class"), ("dachser", "x"), ("nobody", "x"), ("correos", None)]
    df = spark.createDataFrame(pairs, "c string, s string")
    got = [r[0] for r in df.select(classify_service("c", "s")).collect()]
    assert got == ["pallet", "parcel", None, "parcel", "other", "parcel", "freight", "freight", "letter", "parcel",
                   None, "other", "pallet", "other", "parcel"]
