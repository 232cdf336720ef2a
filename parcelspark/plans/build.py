"""The unified build: all carriers' lines → shipments, refunds and rejections.

``facts`` is the lazy plan that every report starts from, so each report
reads only the columns it needs.  ``unified_build`` publishes the three
outputs and a manifest, and returns the published shipments.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.operators import conform as C
from parcelspark.operators import ingest as I
from parcelspark.session import keep
from parcelspark.sources.tables import LINE_TABLES, forget_schemas, read_ordered, read_table, session_key

FEEDS_WITH_LINES = ["seur", "ups", "correos", "wwex", "spring", "royalmail"]


class Facts(NamedTuple):
    shipments: DataFrame
    refunds: DataFrame
    rejections: DataFrame


def destination_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fold_lookup(read_ordered(spark, data_dir, "plaza_codes", ["code", "province", "community", "country"]))


# Stage results kept per (session, data folder): typed lines per carrier and the
# routed conformed rows.  They are persisted DataFrames, so every report of a
# session reuses one computation; ``forget`` releases them when inputs change.
_STAGES: dict[tuple[str, str, str], object] = {}


def _stage(spark: SparkSession, data_dir: str, name: str, make):
    key = (session_key(spark), data_dir.rstrip("/"), name)
    if key not in _STAGES:
        _STAGES[key] = make()
    return _STAGES[key]


def forget(spark: SparkSession, data_dir: str | None = None) -> None:
    """Release the kept stages of a data folder (all folders when None)."""
    forget_schemas(spark, data_dir)
    for key in [k for k in _STAGES if k[0] == session_key(spark) and (data_dir is None or k[1] == data_dir.rstrip("/"))]:
        value = _STAGES.pop(key)
        frames = value if isinstance(value, tuple) else (value,)
        for df in frames:
            if isinstance(df, DataFrame):
                df.unpersist()


def ingested(spark: SparkSession, data_dir: str, carrier: str) -> I.Ingested:
    """Typed, checked lines of a carrier (computed once per session and data folder)."""
    return _stage(spark, data_dir, f"ingest:{carrier}", lambda: _ingest(spark, data_dir, carrier))


def ingest_all(spark: SparkSession, data_dir: str, carriers: list[str]) -> list[I.Ingested]:
    """Ingest several carriers at once: their jobs are independent, so they are
    submitted from parallel threads and the scheduler fills idle task slots
    with one feed's tasks while another feed's stage is small or finishing."""
    with ThreadPoolExecutor(max_workers=max(1, len(carriers))) as pool:
        return list(pool.map(lambda c: ingested(spark, data_dir, c), carriers))


def _ingest(spark: SparkSession, data_dir: str, carrier: str) -> I.Ingested:
    return I.ingest(carrier, read_table(spark, data_dir, LINE_TABLES[carrier]), read_table(spark, data_dir, "invoice_files"),
                    whole_table=True)


def normalized(spark: SparkSession, data_dir: str, carrier: str) -> DataFrame:
    lines = ingested(spark, data_dir, carrier).lines
    if carrier == "seur":
        return C.normalize_seur(lines, destination_lookup(spark, data_dir))
    return {
        "ups": C.normalize_ups,
        "correos": C.normalize_correos,
        "wwex": C.normalize_wwex,
        "spring": C.normalize_spring,
        "royalmail": C.normalize_royalmail,
    }[carrier](lines)


def conformed(spark: SparkSession, data_dir: str, carriers: list[str] | None = None) -> DataFrame:
    """Union of the selected carriers' conformed rows, each tagged with its route."""
    chosen = carriers or FEEDS_WITH_LINES

    def make() -> DataFrame:
        ingest_all(spark, data_dir, chosen)
        return keep(C.route(C.union_carriers([normalized(spark, data_dir, c) for c in chosen])))

    return _stage(spark, data_dir, "conformed:" + ",".join(chosen), make)


def split(routed: DataFrame) -> Facts:
    kept = C.convert_currency(routed.filter(F.col("route") == "kept"))
    refunds = C.convert_currency(C.as_refunds(routed.filter(F.col("route") == "refund")))
    rejected = C.rejections(routed.filter(F.col("route") == "rejected"))
    return Facts(kept, refunds, rejected)


def facts(spark: SparkSession, data_dir: str, carriers: list[str] | None = None) -> Facts:
    return split(conformed(spark, data_dir, carriers))


def shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).shipments


def refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts(spark, data_dir).refunds


def publish_order() -> list:
    """Published facts are sorted by posting date, carrier and shipment id, nulls last."""
    return [F.col(c).asc_nulls_last() for c in ("posting_date", "carrier", "shipment_id")]
