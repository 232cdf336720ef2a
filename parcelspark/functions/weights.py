"""Weight expressions: postal kg bands, pallet flags, packed package weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelspark.functions.util import col_of

# Upper bounds (kg) of the postal weight bands; heavier is 'MÁS 200 KG'.
WEIGHT_BAND_BOUNDS = [1, 3, 5, 10, 15, 20, 25, 30, 40, 50, 75, 100, 125, 150, 175, 200]
OVER_TOP_BAND = "MÁS 200 KG"
PALLET_ABOVE_KG = 50

LB_TO_KG = 0.453592


def weight_band(kg) -> Column:
    """Smallest bound ≥ weight as 'NNN KG'; above the top 'MÁS 200 KG'; null → null."""
    kg = col_of(kg)
    expr = F.when(kg.isNull(), F.lit(None).cast("string"))
    for bound in WEIGHT_BAND_BOUNDS:
        expr = expr.when(kg <= bound, F.lit(f"{bound:03d} KG"))
    return expr.otherwise(F.lit(OVER_TOP_BAND))


def pallet_flag(kg, pallet: str = "PALLET", parcel: str = "BULTO") -> Column:
    kg = col_of(kg)
    return F.when(kg.isNull(), F.lit(None).cast("string")).when(kg > PALLET_ABOVE_KG, F.lit(pallet)).otherwise(F.lit(parcel))


def sum_package_weights(packed) -> Column:
    """Sum the weights packed as '0-26|0-5' (the text after each segment's last '-').

    Blank segments are skipped; a segment whose weight is not a number, or a
    field with no segment at all, gives null.
    """
    segments = F.filter(F.split(col_of(packed), r"\|"), lambda s: F.trim(s) != "")
    weights = F.transform(segments, lambda s: F.substring_index(F.trim(s), "-", -1))
    numeric = F.transform(
        weights, lambda w: F.when(w.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), w.cast("double"))
    )
    total = F.aggregate(numeric, F.lit(0.0), lambda acc, w: acc + w)
    return F.when(F.size(segments) > 0, total)
