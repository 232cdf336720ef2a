"""Raw file sources: the archive catalog and delimited invoice files.

Both read the files with Spark's ``binaryFile`` source, so listing, hashing
and decoding run in executor tasks (one file per task row), never on the
driver.  A file is not splittable, so parallelism comes from many files.
Records are split in Python, as a quoted field may hold separators and line
breaks.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = ("source_path string, file_name string, size_bytes bigint, modified_at timestamp_ntz, "
                  "content_sha256 string, sheet_names array<string>, header_cells array<string>, n_columns bigint")

#: Records that a task holds at once, besides the text of one file.
RECORDS_A_BATCH = 10_000


def _relative(path: Column, root: str) -> Column:
    """Path relative to ``root`` (binaryFile paths are absolute URIs)."""
    prefix = root.rstrip("/") + "/"
    stripped = F.regexp_replace(path, r"^file:", "")
    return F.when(stripped.startswith(prefix), F.substring(stripped, len(prefix) + 1, 1 << 20)).otherwise(stripped)


def decode_text(content: Column) -> Column:
    """UTF-8 (a leading byte-order mark dropped) when the bytes are valid UTF-8, else Latin-1."""
    utf8 = F.regexp_replace(F.decode(content, "UTF-8"), "^\\x{FEFF}", "")
    return F.when(F.is_valid_utf8(content), utf8).otherwise(F.decode(content, "ISO-8859-1"))


def catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` (recursively) with size, time and SHA-256.

    For delimited files the first line is split into ``header_cells``; workbook
    sheets are not decoded here (``sheet_names`` stays null).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    text = decode_text(F.col("content"))
    first_line = F.regexp_replace(F.substring_index(text, "\n", 1), "[\\r\\x{FEFF}]", "")
    sep = delimiter_of(first_line)
    is_text = F.lower(F.col("path")).rlike(r"\.(csv|txt)$")
    header = F.when(is_text, F.split(first_line, sep))
    return files.select(
        _relative(F.col("path"), root).alias("source_path"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.sha2(F.col("content"), 256).alias("content_sha256"),
        F.lit(None).cast("array<string>").alias("sheet_names"),
        header.alias("header_cells"),
        F.size(header).cast("bigint").alias("n_columns"),
    )


def delimiter_of(first_line: Column) -> Column:
    """';' when the first line has more semicolons than commas, else ',' (regex-quoted for split)."""
    semis = F.length(first_line) - F.length(F.regexp_replace(first_line, ";", ""))
    commas = F.length(first_line) - F.length(F.regexp_replace(first_line, ",", ""))
    return F.when(semis > commas, F.lit(";")).otherwise(F.lit(","))


def _decoded(content: bytes, encoding: str | None) -> str:
    """Text of a file; without a named encoding it is UTF-8 where valid (a byte-order mark dropped), else Latin-1."""
    if encoding:
        return content.decode(encoding, "replace")
    try:
        return content.decode("utf-8-sig")
    except UnicodeDecodeError:
        return content.decode("latin-1")


#: The first record: characters outside quotes up to a line break, and quoted parts, which may hold line breaks.
_FIRST_RECORD = re.compile(r'(?:[^"\r\n]|"[^"]*")*')


def sniff_separator(text: str) -> str:
    """';' when the first record has more semicolons than commas outside quotes, else ','."""
    unquoted = re.sub('"[^"]*"', "", _FIRST_RECORD.match(text.lstrip("\r\n")).group())
    return ";" if unquoted.count(";") > unquoted.count(",") else ","


def _records(batches: Iterator[pd.DataFrame], separator: str | None, encoding: str | None, skip: int) -> Iterator[pd.DataFrame]:
    """Records of whole files, a bounded number at a time."""
    csv.field_size_limit(sys.maxsize)
    columns = ["path", "row_no", "separator", "cells"]
    for files in batches:
        for path, content in zip(files["path"], files["content"]):
            text = _decoded(content, encoding)
            found = separator or sniff_separator(text)
            records = (cells for cells in csv.reader(io.StringIO(text, newline=""), delimiter=found) if cells)
            numbered = enumerate(islice(records, skip, None), 1)
            while rows := [(path, n, found, [cell or None for cell in cells]) for n, cells in islice(numbered, RECORDS_A_BATCH)]:
                yield pd.DataFrame(rows, columns=columns)


_RECORD = pa.schema({"path": pa.string(), "row_no": pa.int64(), "separator": pa.string(), "cells": pa.list_(pa.string())})


def read_delimited(spark: SparkSession, root: str, pattern: str = "*.csv", separator: str | None = None,
                   encoding: str | None = None, has_header: bool = True) -> DataFrame:
    """Records of delimited files as (source_path, row_no, separator, cells array<string>).

    ``separator`` None finds each file's own (';' or ',').  ``encoding`` None reads UTF-8, or Latin-1 where the bytes
    aren't that.  Quoted fields keep separators, line breaks and white space, doubled quotes in them stand for one, and
    empty fields are null.  Blank lines are no records.  ``row_no`` counts the records after the header from 1.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root)).select("path", "content")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Arrow turns lists of cells into a column at once; a pandas function would have Spark convert them cell by cell.
        for rows in _records((batch.to_pandas() for batch in batches), separator, encoding, int(has_header)):
            yield pa.RecordBatch.from_pandas(rows, schema=_RECORD, preserve_index=False)

    records = files.mapInArrow(read, "path string, row_no bigint, separator string, cells array<string>")
    return records.select(_relative(F.col("path"), root).alias("source_path"), "row_no", "separator", "cells")


def cells_to_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    """Name the cells by position; short rows are padded with nulls, extra cells dropped."""
    return rows.select("source_path", "row_no",
                       *[F.try_element_at("cells", F.lit(i + 1)).alias(n) for i, n in enumerate(names)])
