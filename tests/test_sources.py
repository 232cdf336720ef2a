"""Raw file sources: files written here are catalogued and decoded back exactly."""

import hashlib
import os
import tempfile

import pandas as pd

from parcelspark.sources.files import _records, catalog_files, cells_to_columns, read_delimited


def write(root, rel, data: bytes):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return data


def test_catalog_and_delimited_round_trip(spark):
    root = tempfile.mkdtemp(prefix="sources-")
    # Made-up invoice files for the test: one comma file with a byte-order mark,
    # one semicolon file in Latin-1, and a copy of the first under another folder.
    comma = write(root, "archive/ups/2024/02 - Febrero/a.csv",
                  "﻿Invoice,Amount,Country\n1,2.5,ES\n1,3.0,FR\n".encode("utf-8"))
    semi = write(root, "inbox/b.csv", "Factura;Importe;País\n7;1,5;España\n".encode("latin-1"))
    write(root, "archive/ups/copy/a.csv", comma)
    cat = {r.source_path: r for r in catalog_files(spark, root).collect()}
    assert set(cat) == {"archive/ups/2024/02 - Febrero/a.csv", "inbox/b.csv", "archive/ups/copy/a.csv"}
    assert cat["inbox/b.csv"].content_sha256 == hashlib.sha256(semi).hexdigest()
    assert cat["archive/ups/copy/a.csv"].content_sha256 == cat["archive/ups/2024/02 - Febrero/a.csv"].content_sha256
    assert cat["archive/ups/2024/02 - Febrero/a.csv"].header_cells == ["Invoice", "Amount", "Country"]
    assert cat["inbox/b.csv"].size_bytes == len(semi)

    rows = read_delimited(spark, root)
    named = {(r.source_path, r.row_no): r for r in cells_to_columns(rows, ["n", "amount", "country", "extra"]).collect()}
    assert named[("archive/ups/2024/02 - Febrero/a.csv", 2)].amount == "3.0"
    assert named[("archive/ups/2024/02 - Febrero/a.csv", 1)].extra is None
    assert named[("inbox/b.csv", 1)].amount == "1,5"
    assert named[("inbox/b.csv", 1)].country == "España"
    assert len(named) == 5


def test_quoted_fields_keep_separators_quotes_and_line_breaks(spark):
    root = tempfile.mkdtemp(prefix="sources-")
    # Made-up records: the first one of b.csv has more commas than semicolons, but not outside its quotes.
    long = "x" * 200_000
    write(root, "a.csv", f'1," a ""b"" ;\r\nc",,"{long}"\r\n\r\n2,5" pipe, y ,"\n"\n'.encode())
    write(root, "b.csv", '"1,5,0,0,0";"two\nlines";ñ;\n3;;;"4"'.encode())
    write(root, "empty.csv", b"")
    found = {(r.source_path, r.row_no): (r.separator, r.cells) for r in read_delimited(spark, root, has_header=False).collect()}
    assert found == {
        ("a.csv", 1): (",", ["1", ' a "b" ;\r\nc', None, long]),
        ("a.csv", 2): (",", ["2", '5" pipe', " y ", "\n"]),
        ("b.csv", 1): (";", ["1,5,0,0,0", "two\nlines", "ñ", None]),
        ("b.csv", 2): (";", ["3", None, None, "4"]),
    }


def test_named_separator_and_encoding(spark):
    root = tempfile.mkdtemp(prefix="sources-")
    write(root, "p.txt", "£5|“quoted”|€\n".encode("cp1252"))
    rows = read_delimited(spark, root, "*.txt", separator="|", encoding="cp1252", has_header=False).collect()
    assert [r.cells for r in rows] == [["£5", "“quoted”", "€"]]


def test_records_come_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr("parcelspark.sources.files.RECORDS_A_BATCH", 3)
    frames = list(_records(iter([pd.DataFrame({"path": ["p"], "content": [b"h\n" + b"a\n" * 8]})]), None, None, 1))
    assert [len(frame) for frame in frames] == [3, 3, 2] and frames[2]["row_no"].tolist() == [7, 8]
