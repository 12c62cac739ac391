"""Boundary archives: list zip members and decode the polygon layer inside.

Each fetched archive is one row (name, fetch time, zip bytes).  Archives are
decoded in parallel with mapInPandas, one archive per call, using only the
standard library: ``zipfile`` for the container, and the public shapefile
layout (main file records of shape type 5, dBASE attribute table) for the
layer.  Unreadable archives yield no rows and are reported separately.
"""

from __future__ import annotations

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEMBER_SCHEMA = "archive_name string, member_name string, size_bytes bigint"
LAYER_SCHEMA = ("archive_name string, STATEFP string, COUNTYFP string, GEOID string, NAME string, "
                "rings array<array<struct<x:double,y:double>>>")
# What the standard library raises on damaged, cut, encrypted or unknown archive content.
DAMAGE = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, EOFError, ValueError, RuntimeError, NotImplementedError,
          struct.error, KeyError, IndexError)
ATTRIBUTES = ("STATEFP", "COUNTYFP", "GEOID", "NAME")


def open_archive(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or none unless every member unpacks in full and matches its checksum."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        return zf if zf.testzip() is None else None
    except DAMAGE:
        return None


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            zf = open_archive(bytes(content)) if content is not None else None
            if zf is None:
                continue
            rows.extend((name, info.filename, info.file_size) for info in zf.infolist())
        yield pd.DataFrame(rows, columns=["archive_name", "member_name", "size_bytes"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every readable archive."""
    return archives.select("archive_name", "content").mapInPandas(_members, MEMBER_SCHEMA)


def _unreadable(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        bad = [c is None or open_archive(bytes(c)) is None for c in pdf["content"]]
        yield pdf.loc[bad, ["archive_name", "fetched_at"]]


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Name and fetch time of archives that are truncated, damaged or no archives at all."""
    return archives.select("archive_name", "fetched_at", "content").mapInPandas(
        _unreadable, "archive_name string, fetched_at timestamp")


def read_polygons(shp: bytes) -> list[list[list[tuple[float, float]]] | None]:
    """Rings of every record of a shapefile main file (polygons; null shapes give None)."""
    (code,) = struct.unpack(">i", shp[0:4])
    if code != 9994:
        raise ValueError("not a shapefile main file")
    (words,) = struct.unpack(">i", shp[24:28])
    end = min(len(shp), words * 2)
    pos = 100
    out: list = []
    while pos + 8 <= end:
        _, length = struct.unpack(">ii", shp[pos:pos + 8])
        body = shp[pos + 8: pos + 8 + length * 2]
        pos += 8 + length * 2
        (shape_type,) = struct.unpack("<i", body[0:4])
        if shape_type == 0:
            out.append(None)
            continue
        if shape_type not in (5, 15, 25):
            raise ValueError(f"shape type {shape_type} is not a polygon")
        n_parts, n_points = struct.unpack("<ii", body[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", body[44:44 + 4 * n_parts]))
        base = 44 + 4 * n_parts
        coords = struct.unpack(f"<{2 * n_points}d", body[base:base + 16 * n_points])
        bounds = parts + [n_points]
        rings = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            rings.append([(coords[2 * k], coords[2 * k + 1]) for k in range(a, b)])
        out.append(rings)
    return out


def read_dbf(dbf: bytes, encoding: str = "utf-8") -> list[dict[str, str | None] | None]:
    """Records of a dBASE table as text, trailing pad spaces removed; none for a deleted record."""
    n_records, header_len, record_len = struct.unpack("<IHH", dbf[4:12])
    fields = []
    pos = 32
    while pos < header_len - 1 and dbf[pos] != 0x0D:
        raw = dbf[pos:pos + 32]
        name = raw[:11].split(b"\x00", 1)[0].decode("ascii")
        fields.append((name, raw[16]))
        pos += 32
    out = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = dbf[start:start + record_len]
        if not rec or rec[:1] == b"*":
            out.append(None)  # deleted, but its polygon keeps its place
            continue
        vals: dict[str, str | None] = {}
        off = 1
        for name, width in fields:
            text = rec[off:off + width].decode(encoding, errors="replace").rstrip(" \x00")
            vals[name] = text
            off += width
        out.append(vals)
    return out


def decode_layer(zf: zipfile.ZipFile) -> list[tuple]:
    """(attributes..., rings) per polygon record of the archive's first layer."""
    names = sorted(n for n in zf.namelist() if n.lower().endswith(".shp"))
    if not names:
        return []
    shp_name = names[0]
    stem = shp_name[:-4]
    dbf_name = next((n for n in zf.namelist() if n[:-4] == stem and n.lower().endswith(".dbf")), None)
    if dbf_name is None:
        return []
    shapes = read_polygons(zf.read(shp_name))
    attrs = read_dbf(zf.read(dbf_name))
    rows = []
    for rings, a in zip(shapes, attrs):
        if rings is None or a is None:
            continue
        rows.append(tuple(a.get(k) for k in ATTRIBUTES)
                    + ([[{"x": x, "y": y} for x, y in ring] for ring in rings],))
    return rows


def _layers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for name, fetched, content in zip(pdf["archive_name"], pdf["fetched"], pdf["content"]):
            zf = open_archive(bytes(content)) if content is not None else None
            if zf is None:
                continue
            try:
                rows = [(name, fetched, i, *r) for i, r in enumerate(decode_layer(zf))]
            except DAMAGE:
                continue
            yield pd.DataFrame(rows, columns=["archive_name", "fetched", "record", *ATTRIBUTES, "rings"])


def dated_layers(archives: DataFrame) -> DataFrame:
    """Attribute and ring rows of every readable archive's layer, with fetched_at and the record's number in its layer.

    Archives are hash-partitioned by name first, so many archives decode in
    parallel tasks rather than in the tasks that happened to read them.
    """
    rows = (archives.select("archive_name", F.unix_micros("fetched_at").alias("fetched"), "content")
            .repartition(F.col("archive_name"))
            .mapInPandas(_layers, f"fetched bigint, record int, {LAYER_SCHEMA}"))
    return rows.withColumn("fetched_at", F.timestamp_micros("fetched")).drop("fetched")


def decode_archives(archives: DataFrame) -> DataFrame:
    """Attribute and ring rows of the polygon layer in every readable archive."""
    return dated_layers(archives).select("archive_name", *ATTRIBUTES, "rings")
