"""WARC archives of web pages: written, normalised to one gzip member a record, read through an index.

Some crawlers compress a whole archive as a single gzip stream, which can only
be read from the start.  The normaliser inflates such a stream once, writes
every record as a gzip member of its own, and keeps a sidecar index with a
line "offset length record-id" per record, so any record can be read alone.

Pages with equal payloads are stored once: the largest page id holds the
payload as a ``response`` record, the others are ``revisit`` records that
refer to it and carry only its HTTP header and digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.operators.joins import join_small
from snapreg.workspace import work_dir

RECORD_ID = "<urn:page:{}>"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRAWL_DATE = "1970-01-01T00:00:00Z"  # pages carry no crawl time
CHUNK = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return RECORD_ID.format("none" if page_id is None else page_id)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit leaves out the payload but states its length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {record_id(page_id)}", f"WARC-Date: {CRAWL_DATE}",
             "Content-Type: application/http;msgtype=response", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    lines.append(f"Content-Length: {len(block)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes, bytes] | None:
    """(headers in lower case, block, the record's bytes) of the next record, or none at the end."""
    raw = [stream.readline()]
    while raw[-1] in (b"\r\n", b"\n"):
        raw = [stream.readline()]
    if not raw[-1]:
        return None
    while raw[-1] not in (b"\r\n", b"\n", b""):
        raw.append(stream.readline())
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.decode("utf-8", "replace").partition(":") for x in raw[1:-1])}
    block = stream.read(int(headers["content-length"]))
    return headers, block, b"".join(raw) + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write every page to archives that are one gzip stream each; returns their names.

    A null page text counts as empty, a null address is left out, repeated
    rows are written as often as they occur, other columns are ignored.  Pages
    that share an id keep their own payloads.  A page without an id revisits one
    that has an id and the same payload; if there is none, it holds its own.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("sha", F.when(F.octet_length("html") >= least_revisit_bytes, F.sha1("html")))
    copies = pages.groupBy("sha").agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("n"))
    copies = copies.where("n > 1 and sha is not null").select("sha", "largest")
    roles = join_small(pages, copies, "sha", "left").withColumn(
        "refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("largest")), F.col("largest")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, squeeze = uuid.uuid4().hex, None, zlib.compressobj(1, wbits=31)
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{root}/{name}.stream.gz", compression=None)
                out.write(squeeze.compress(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"])))
        if out:
            out.write(squeeze.flush())
            out.close()
            yield pa.RecordBatch.from_pylist([{"name": name}])

    return roles.select("page_id", "url", "html", "refers_to").mapInArrow(write, "name string").checkpoint()


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive with a gzip member per record and a sidecar index; returns the new names."""
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        for batch in batches:
            for old in batch.column(0).to_pylist():
                name, offset = uuid.uuid4().hex, 0
                with store.open_input_stream(f"{root}/{old}.stream.gz", compression=None) as source, \
                        store.open_output_stream(f"{root}/{name}.warc.gz", compression=None) as members, \
                        store.open_output_stream(f"{root}/{name}.index") as index:
                    stream = io.BufferedReader(gzip.GzipFile(fileobj=source), CHUNK)
                    while found := read_record(stream):
                        member = gzip.compress(found[2], 6, mtime=0)
                        members.write(member)
                        index.write(f"{offset} {len(member)} {found[0]['warc-record-id']}\n".encode())
                        offset += len(member)
                yield pa.RecordBatch.from_pylist([{"name": name}])

    return _one_each(archives).mapInArrow(rewrite, "name string").checkpoint()


def _one_each(names: DataFrame) -> DataFrame:
    """The archives' names (one row per written file), each in a task of its own."""
    return names.repartition(max(1, names.count()))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record by its index entry: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    page = re.compile(RECORD_ID.format(r"(?:(-?\d+)|none)"))
    http_length = re.compile(rb"(?i)\r\ncontent-length: *(\d+)")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_fs.FileSystem.from_uri(folder)
        kinds = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                           ("record_type", pa.string()), ("refers_to", pa.int64())])
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows = []
            with store.open_input_stream(f"{root}/{name}.index") as f:
                index = f.read().decode().splitlines()
            with store.open_input_file(f"{root}/{name}.warc.gz") as members:
                for line in index:
                    offset, length, name_of_record = line.split(" ", 2)
                    members.seek(int(offset))
                    headers, block, _ = read_record(io.BytesIO(gzip.decompress(members.read(int(length)))))
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["warc-type"] == "revisit"
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if not revisit and payload_digest(payload) != digest:
                        raise ValueError(f"{name}: the payload of {name_of_record} is damaged")
                    number = page.fullmatch(name_of_record)[1]
                    rows.append({"page_id": int(number) if number else None, "payload_digest": digest,
                                 "payload_bytes": int(http_length.search(head)[1]) if revisit else len(payload),
                                 "record_type": headers["warc-type"],
                                 "refers_to": int(page.fullmatch(headers["warc-refers-to"])[1]) if revisit else None})
            yield pa.RecordBatch.from_pylist(rows, kinds)

    return _one_each(archives).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, normalise the archives and report every record as read back."""
    folder = work_dir(spark, "warc", fresh=True)
    archives = write_archives(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read_archives(normalise_archives(archives, folder), folder)
