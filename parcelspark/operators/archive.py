"""Archive routing: which carrier a file belongs to, which month, and where it goes.

These produce plan tables.  Nothing here moves, renames or deletes a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelspark.functions.util import year_month
from parcelspark.operators.ranks import number_rows

# File-name rules, tried in this order (case-insensitive); first match wins.
NAME_RULES = [
    ("royalmail", r"^\d{8}_\d+_Invoice_\d+\.csv$"),
    ("ups", r"^Invoice_\d+_\d+\.(csv|xlsx)$"),
    ("seur", r"^\d{10}[A-Z]{1,3}\d{7}\.xlsx$"),
    ("correos", r"FAC_UNICO"),
    ("wwex", r"shipment[_ ]?detail"),
    ("spring", r"details of invoice"),
]

# Header rules for statements whose names follow no pattern: all names must be present.
HEADER_RULES = [
    ("seitrans", ["DOCUMENTO_NUMERO", "SPEDIZIONE_NUMERO"]),
    ("dachser", ["Doc. Vtas", "Factura"]),
]

# Spanish month names used for archive month folders, January first.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def is_unfinished_name(name: Column) -> Column:
    """Lock files, hidden files and partial downloads, which aren't routed."""
    return name.startswith("~$") | name.startswith(".") | F.lower(name).endswith(".tmp")


def is_ignored_name(name: Column) -> Column:
    """Those and the folder views of the file system never count as invoices."""
    return is_unfinished_name(name) | (name == "Thumbs.db")


def carrier_by_name(name: Column) -> Column:
    expr = None
    for carrier, pattern in NAME_RULES:
        cond = name.rlike("(?i)" + pattern)
        expr = F.when(cond, F.lit(carrier)) if expr is None else expr.when(cond, F.lit(carrier))
    return expr


def carrier_by_header(header: Column) -> Column:
    expr = None
    for carrier, names in HEADER_RULES:
        cond = F.lit(True)
        for n in names:
            cond = cond & F.coalesce(F.array_contains(header, n), F.lit(False))
        expr = F.when(cond, F.lit(carrier)) if expr is None else expr.when(cond, F.lit(carrier))
    return expr


def classify_files(files: DataFrame) -> DataFrame:
    """Carrier per file from its name, else from its header; reason names the rule."""
    by_name = carrier_by_name(F.col("file_name"))
    by_header = carrier_by_header(F.col("header_cells"))
    return files.select(
        "source_path",
        F.coalesce(by_name, by_header).alias("carrier"),
        F.when(by_name.isNotNull(), F.lit("name"))
        .when(by_header.isNotNull(), F.lit("header"))
        .otherwise(F.lit("unclassified")).alias("reason"),
    )


def folder_parts(path: Column) -> dict[str, Column]:
    """Pieces of 'archive/<carrier>/<YYYY>/<MM> - <Mes>/<file>' paths."""
    pattern = r"^archive/([^/]+)/([0-9]{4})/([0-9]{2}) - [^/]+/([^/]+)$"
    return {
        "matches": path.rlike(pattern),
        "carrier": F.regexp_extract(path, pattern, 1),
        "year": F.regexp_extract(path, pattern, 2),
        "month": F.regexp_extract(path, pattern, 3),
    }


def month_folder(period: Column) -> Column:
    """'YYYY-MM' → 'YYYY/MM - <Spanish month>'."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    month_no = F.substring(period, 6, 2).cast("int")
    return F.concat(F.substring(period, 1, 4), F.lit("/"), F.substring(period, 6, 2), F.lit(" - "),
                    F.element_at(names, month_no))


def file_stem(name: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1)


def catalog(files: DataFrame) -> DataFrame:
    """Archive and inbox files without lock, hidden and system files; with
    zone, carrier folder and the size of each file's identical-bytes group.

    The group size is a grouped count joined back (not a window), so a hash
    shared by very many copies does not end up in one task.
    """
    kept = files.filter(~is_ignored_name(F.col("file_name"))).select(
        "source_path",
        F.split("source_path", "/")[0].alias("zone"),
        F.when(F.col("source_path").startswith("archive/"), F.split("source_path", "/")[1]).alias("carrier_folder"),
        "file_name", "size_bytes", F.col("modified_at").cast("timestamp_ntz").alias("modified_at"),
        F.lower("content_sha256").alias("content_sha256"),
    )
    groups = kept.groupBy("content_sha256").agg(F.count(F.lit(1)).alias("duplicate_group"))
    return kept.join(groups, "content_sha256").select(
        "source_path", "zone", "carrier_folder", "file_name", "size_bytes", "modified_at", "content_sha256",
        "duplicate_group")


def _month_ok(m: Column) -> Column:
    return (m >= 1) & (m <= 12)


def _rule(stem: Column, pattern: str, year_group: int | None, month_group: int, century: bool = False,
          folder_year: Column | None = None) -> Column:
    """'YYYY-MM' from one filename rule, or null when it does not match or the month is invalid."""
    matched = stem.rlike(pattern)
    month = F.regexp_extract(stem, pattern, month_group).try_cast("int")
    if year_group is None:
        year = folder_year
    else:
        year = F.regexp_extract(stem, pattern, year_group).try_cast("int")
        if century:
            year = year + F.lit(2000)
    return F.when(matched & _month_ok(month) & year.isNotNull(),
                  F.format_string("%04d-%02d", year, month))


def period_from_filename(files: DataFrame) -> DataFrame:
    """Month of each classified file from its name, by per-carrier rules.

    ``files`` has source_path, file_name and carrier.  Rules per carrier are
    tried in order; the first valid one wins and is named in ``rule``.
    """
    stem = file_stem(F.col("file_name"))
    folder_year = F.regexp_extract("source_path", r"/((?:19|20)[0-9]{2})/", 1)
    folder_year = folder_year.try_cast("int")
    rules = {
        "correos": [("F<YYMM>", _rule(stem, r"F([0-9]{2})([0-9]{2})(?![0-9])", 1, 2, century=True)),
                    ("YYYY_MM", _rule(stem, r"((?:19|20)[0-9]{2})_([0-9]{2})(?![0-9])", 1, 2))],
        "ups": [("_MMDDYY", _rule(stem, r"_([0-9]{2})[0-9]{2}([0-9]{2})$", 2, 1, century=True))],
        "spring": [("_YYMMDDHHMM", _rule(stem, r"_([0-9]{2})([0-9]{2})[0-9]{6}$", 1, 2, century=True))],
        "wwex": [("YYYY_MM", _rule(stem, r"^((?:19|20)[0-9]{2})_([0-9]{2})(?![0-9])", 1, 2)),
                 ("ISO date", _rule(stem, r"((?:19|20)[0-9]{2})-([0-9]{2})-[0-9]{2}", 1, 2))],
        "royalmail": [("YYYYMMDD", _rule(stem, r"^((?:19|20)[0-9]{2})([0-9]{2})[0-9]{2}", 1, 2))],
        "seitrans": [("YYYY_MM", _rule(stem, r"((?:19|20)[0-9]{2})_([0-9]{2})(?![0-9])", 1, 2)),
                     ("MM prefix", _rule(stem, r"^([0-9]{2})(?![0-9])", None, 1, folder_year=folder_year))],
        "dachser": [("YYYY_MM", _rule(stem, r"((?:19|20)[0-9]{2})_([0-9]{2})(?![0-9])", 1, 2)),
                    ("MM prefix", _rule(stem, r"^([0-9]{2})(?![0-9])", None, 1, folder_year=folder_year))],
    }
    period, rule = None, None
    for carrier, carrier_rules in rules.items():
        for name, value in carrier_rules:
            cond = (F.col("carrier") == carrier) & value.isNotNull()
            period = F.when(cond, value) if period is None else period.when(cond, value)
            rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return files.select("source_path", "carrier", period.alias("period"),
                        F.coalesce(rule, F.lit("none")).alias("rule"))


def select_period_files(files: DataFrame, carrier: str | None = None, period: str | None = None) -> DataFrame:
    """Files a monthly load reads: those of ``period``, else of each carrier's newest month folder."""
    parts = folder_parts(F.col("source_path"))
    cands = files.filter(parts["matches"] & ~is_ignored_name(F.col("file_name"))).select(
        "source_path", "file_name", parts["carrier"].alias("carrier"),
        F.concat(parts["year"], F.lit("-"), parts["month"]).alias("period"),
        carrier_by_name(F.col("file_name")).alias("by_name"),
    ).filter(F.col("by_name") == F.col("carrier"))
    if carrier is not None:
        cands = cands.filter(F.col("carrier") == carrier)
    if period is not None:
        chosen = cands.filter(F.col("period") == period)
    else:
        newest = cands.groupBy("carrier").agg(F.max("period").alias("period"))
        chosen = cands.join(newest, ["carrier", "period"], "left_semi")
    return chosen.orderBy("file_name").select("source_path", "carrier", "period")


def with_suffix(name: Column, n: Column) -> Column:
    """'a.xlsx' → 'a (n).xlsx' for n ≥ 2; the name itself for n = 1."""
    base = F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 1)
    ext = F.regexp_extract(name, r"^(.*?)(\.[^.]*)?$", 2)
    return F.when(n >= 2, F.concat(base, F.lit(" ("), n.cast("string"), F.lit(")"), ext)).otherwise(name)


def plan_placement(incoming: DataFrame, catalog_files: DataFrame, used_names: DataFrame | None = None) -> DataFrame:
    """Target folder, action and quarantine name of each incoming file.

    ``incoming`` has source_path, file_name, content_sha256, carrier and period.
    ``used_names`` (file_name, used) counts quarantine names already taken per
    file name by earlier runs, so numbering continues after them.
    """
    target = F.when(F.col("carrier").isNotNull() & F.col("period").isNotNull(), F.concat(
        F.lit("archive/"), F.col("carrier"), F.lit("/"), month_folder(F.col("period")), F.lit("/"),
        F.col("file_name")))
    planned = incoming.select("*", target.alias("target_path"))
    held = catalog_files.select(F.col("source_path").alias("target_path"),
                                F.lower("content_sha256").alias("held_hash"))
    joined = planned.join(held, "target_path", "left")
    action = (
        F.when(F.col("target_path").isNull(), F.lit("unplaced"))
        .when(F.col("held_hash").isNull(), F.lit("placed"))
        .when(F.col("held_hash") == F.lower("content_sha256"), F.lit("already-held"))
        .otherwise(F.lit("conflict"))
    )
    acted = joined.select("source_path", "file_name", "target_path", action.alias("action"))
    quarantined = acted.filter(F.col("action").isin("conflict", "unplaced"))
    quarantined = number_rows(quarantined, [F.asc("source_path")], "nth", within="file_name")
    nth = F.col("nth")
    if used_names is not None:
        quarantined = quarantined.join(used_names.select("file_name", "used"), "file_name", "left")
        nth = nth + F.coalesce(F.col("used"), F.lit(0))
    names = quarantined.select("source_path", F.concat(F.lit("quarantine/"), with_suffix(F.col("file_name"), nth))
                               .alias("quarantine_path"))
    return acted.join(names, "source_path", "left").select("source_path", "target_path", "action", "quarantine_path")


def dedupe_files(catalog_files: DataFrame) -> DataFrame:
    """Keep/drop plan for byte-identical files: deepest path, then shortest name, then smallest path."""
    depth = F.size(F.split("source_path", "/"))
    ranked = catalog_files.select("source_path", "content_sha256", "file_name", depth.alias("depth"))
    best = ranked.groupBy("content_sha256").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by("source_path", F.struct(-F.col("depth"), F.length("file_name"), F.col("source_path")))
        .alias("kept_path"),
    ).filter(F.col("copies") >= 2)
    return ranked.join(best, "content_sha256").select(
        "source_path", "content_sha256",
        F.when(F.col("source_path") == F.col("kept_path"), F.lit("keep")).otherwise(F.lit("drop")).alias("action"),
        "kept_path")


# ---------------------------------------------------------------- tidying

def period_of_dates(lines: DataFrame, date: Column) -> DataFrame:
    """(source_path, period, months): the month that all dates of a file's lines share, else null; nulls don't count."""
    per = lines.select("source_path", year_month(date).alias("month")).groupBy("source_path").agg(
        F.count_distinct("month").alias("months"), F.max("month").alias("last"))
    return per.select("source_path", F.when(F.col("months") == 1, F.col("last")).alias("period"),
                      F.col("months").cast("bigint").alias("months"))


def misfiled(files: DataFrame) -> DataFrame:
    """The archive's files below a year's folder that don't lie in one of its month folders, with the parts of their path.

    Adds ``root`` (the carrier's folder), ``year`` and ``within`` (the folders below the year).  Month folders are named
    like '03 - Marzo', in either case.
    """
    pattern = r"^archive/([^/]+)/([0-9]{4})/(?:(.*)/)?[^/]+$"
    path = F.col("source_path")
    parts = files.filter(path.rlike(pattern) & ~is_ignored_name(F.col("file_name"))).select("*", *[
        F.regexp_extract(path, pattern, i).alias(name) for i, name in enumerate(("root", "year", "within"), 1)])
    folders = [f"{number:02d} - {name}".lower() for number, name in enumerate(SPANISH_MONTHS, 1)]
    return parts.filter(~F.lower("within").isin(folders))


def plan_tidying(files: DataFrame, dated: DataFrame, catalog_files: DataFrame) -> DataFrame:
    """Period, action and target of each file that :func:`misfiled` gives.

    The period is the one that the file's month folder has under another name, else that of its name, else that of its
    lines (``dated``: source_path, period), else the only one found for files beside it with the same stem: a workbook
    goes where the text file of the same invoice goes.  A file moves only within its year, and never onto another one.
    """
    number = F.regexp_extract("within", r"^([0-9]{2}) - [^/]+$", 1).try_cast("int")
    by_folder = F.when(_month_ok(number), F.format_string("%s-%02d", "year", number))
    by_name = period_from_filename(files.filter(F.col("carrier").isNotNull())).select("source_path", F.col("period").alias("_named"))
    known = files.join(by_name, "source_path", "left").join(
        dated.select("source_path", F.col("period").alias("_dated")), "source_path", "left").select(
        "source_path", "root", "year", "within", "file_name", file_stem(F.col("file_name")).alias("stem"),
        F.coalesce(by_folder, "_named", "_dated").alias("own"))
    beside = ["root", "year", "within", "stem"]
    shared = known.groupBy(*beside).agg(F.when(F.min("own") == F.max("own"), F.max("own")).alias("shared"))
    placed = known.join(shared, beside).withColumn("period", F.coalesce("own", "shared"))

    action = F.when(F.col("period").isNull(), "no-period").when(F.substring("period", 1, 4) != F.col("year"), "year-mismatch")
    target = F.concat(F.lit("archive/"), "root", F.lit("/"), month_folder(F.col("period")), F.lit("/"), "file_name")
    aimed = placed.withColumn("stays", action).withColumn("target_path", F.when(F.col("stays").isNull(), target))
    first = aimed.filter("target_path is not null").groupBy("target_path").agg(F.min("source_path").alias("first"))
    taken = catalog_files.select(F.col("source_path").alias("target_path"), F.lit(True).alias("taken"))
    judged = aimed.join(first, "target_path", "left").join(taken, "target_path", "left")
    collides = F.col("taken").isNotNull() | (F.col("first") != F.col("source_path"))
    return judged.select(
        "source_path", "period", F.coalesce("stays", F.when(collides, "collision").otherwise("move")).alias("action"), "target_path")
