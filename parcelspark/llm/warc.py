"""Web archives with a two-level index.

Pages are written as gzipped WARC records in the order of their URL keys (host reversed).  The index lists them in
compressed blocks, and a small directory holds the first key and the place of each block.  A lookup searches the
directory, reads one block, searches it, and reads the record's bytes only.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs, parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelspark.llm.texts import broadcast_if_small, per_text
from parcelspark.session import materialize

#: Captures in a block of the index.
BLOCK = 500
#: Blocks that a task reads when all records are read.
BLOCKS_A_TASK = 8

DIRECTORY = "first_key string, file string, at long, size long, captures int"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def url_key(url: bytes) -> str:
    """Reversed host, then path and query: pages of a host, and hosts of a domain, are neighbours."""
    text = url.decode("utf-8", "replace")
    try:
        parts = urlsplit(text)
        host = parts.hostname or ""
    except ValueError:
        return text
    return f"{','.join(reversed(host.split('.')))}){parts.path}{'?' + parts.query if parts.query else ''}"


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP head, which tells the payload's length."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": " ".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def _parse(member: bytes) -> tuple:
    """A row of ``RECORDS``."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len("<urn:page:") : -1]) if fields.get(name, "").startswith("<urn:page:") else None
    kind = fields["WARC-Type"]
    length = int(http.rpartition(b"Content-Length: ")[2])
    digest = digest_of(payload) if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return (number("WARC-Record-ID"), fields.get("WARC-Target-URI", ""), kind, number("WARC-Refers-To"), digest,
            length, payload if kind == "response" else None)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":" in folder.split("/")[0] else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write ``pages`` as archives with their index and directory into ``folder``, which all executors share.

    Of pages with equal payloads the one with the greatest key is a response, the others refer to it.  Null html
    is an empty payload, a null url an empty one.  Keys are whole numbers; rows that repeat the greatest key of
    their payload are all responses, and so are rows without a key, which nothing can refer to.  Each task writes files of
    its own name; the directory names only those of tasks that ended well, so a repeated task does no harm.
    """
    digest = per_text(digest_of, "string")(F.col(html)).alias("digest")
    digests = pages.select(F.col(key).alias("page_id"), digest).filter("page_id is not null").distinct()
    kept = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least"))
    revisits = digests.join(kept.filter("refers_to != least"), "digest").filter("page_id != refers_to")
    captures = pages.select(
        F.col(key).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"),
        per_text(url_key, "string")(F.col(url)).alias("url_key"), F.col(html).cast("binary").alias("payload"), digest,
    ).join(broadcast_if_small(materialize(revisits.select("page_id", "digest", "refers_to"))), ["page_id", "digest"], "left")
    captures = captures.select("page_id", "url", "url_key", "payload", "digest", "refers_to")
    captures = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        name, at, index_at, entries = uuid.uuid4().hex, 0, 0, []
        with store.open_output_stream(f"{path}/{name}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{path}/{name}.cdx.gz", compression=None) as index:

            def close_block() -> pd.DataFrame:
                nonlocal index_at, entries
                block = gzip.compress("\n".join(map(json.dumps, entries)).encode(), 6, mtime=0)
                index.write(block)
                row = (entries[0][0], name, index_at, len(block), len(entries))
                index_at, entries = index_at + len(block), []
                return pd.DataFrame([row], columns=["first_key", "file", "at", "size", "captures"])

            for batch in batches:
                batch = batch.astype({"page_id": "Int64", "refers_to": "Int64"}).astype(object)
                for page_id, address, place, payload, digest, refers_to in batch.itertuples(index=False):
                    page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                    record = _record(page_id, address, payload or b"", digest, refers_to)
                    archive.write(record)
                    entries.append((place, page_id, at, len(record)))
                    at += len(record)
                    if len(entries) == BLOCK:
                        yield close_block()
            if entries:
                yield close_block()

    _store(folder)[0].create_dir(_store(folder)[1], recursive=True)
    directory = captures.mapInPandas(write, DIRECTORY)
    directory.write.parquet(f"{folder}/directory")


def _entries(store: fs.FileSystem, path: str, block) -> list[list]:
    """(URL key, page, place, size) of a block's captures."""
    with store.open_input_file(f"{path}/{block.file}.cdx.gz") as index:
        data = gzip.decompress(index.read_at(block.size, block.at))
    return [json.loads(line) for line in data.split(b"\n")]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, as ``RECORDS``: each task reads the byte range of whole blocks."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        for batch in batches:
            for block in batch.itertuples(index=False):
                entries = _entries(store, path, block)
                start = entries[0][2]
                with store.open_input_file(f"{path}/{block.file}.warc.gz") as archive:
                    data = archive.read_at(entries[-1][2] + entries[-1][3] - start, start)
                rows = [_parse(data[at - start : at - start + size]) for _, _, at, size in entries]
                yield _records(rows)

    blocks = spark.read.schema(DIRECTORY).parquet(f"{folder}/directory")
    return blocks.repartition(blocks.count() // BLOCKS_A_TASK + 1, "file", "at").mapInPandas(read, RECORDS)


def _records(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[x.split()[0] for x in RECORDS.split(",")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})


def look_up(urls: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """The records of the given URLs' captures, as ``RECORDS``; URLs that aren't archived, and null ones, give none.

    Each task holds the directory, one row for ``BLOCK`` captures, and reads only blocks that can hold its keys.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _store(folder)
        directory = parquet.read_table(f"{path}/directory", filesystem=store).to_pandas()
        blocks = list(directory.sort_values(["first_key", "file", "at"]).itertuples(index=False))
        first_keys = [block.first_key for block in blocks]
        for batch in batches:
            rows = []
            for wanted in sorted({url_key(u.encode("utf-8")) for u in batch[url] if u is not None}):
                number = bisect_right(first_keys, wanted) - 1
                while number > 0 and first_keys[number] == wanted:  # its captures may begin in the block before
                    number -= 1
                while 0 <= number < len(first_keys) and first_keys[number] <= wanted:
                    for place, _, at, size in _entries(store, path, blocks[number]):
                        if place == wanted:
                            with store.open_input_file(f"{path}/{blocks[number].file}.warc.gz") as archive:
                                rows.append(_parse(archive.read_at(size, at)))
                    number += 1
                    if number < len(first_keys) and first_keys[number] > wanted:
                        break
            yield _records(rows)

    return urls.select(url).distinct().mapInPandas(find, RECORDS)
