"""History-feed parsing and boundary archives, checked against the standard library."""

from __future__ import annotations

import csv
import io
import random
import re
import zipfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from snapreg.functions.text import NULL_TOKENS, normalize_header
from snapreg.plans import boundaries, crosswalk


def python_records(root: str):
    """file -> (header, [(first line, fields, malformed)]) parsed with the csv module."""
    rows = duckdb.sql(f"SELECT file_name, line_no, line FROM '{root}/crosswalk_lines.parquet' "
                      "ORDER BY file_name, line_no").fetchall()
    files = defaultdict(list)
    for f, n, line in rows:
        files[f].append((n, line))
    out = {}
    for f, lines in files.items():
        text = "\n".join(line for _, line in lines)
        numbers = [n for n, _ in lines]
        reader = csv.reader(io.StringIO(text), strict=False)
        recs = []
        pos = 0
        for fields in reader:
            first = numbers[pos]
            pos = reader.line_num
            recs.append((first, fields))
        header = recs[0][1]
        body = []
        for first, fields in recs[1:]:
            body.append((first, fields, len(fields) != len(header)))
        # A record that ends inside an open quote is malformed.
        if text.count('"') % 2 == 1 and body:
            first, fields, _ = body[-1]
            body[-1] = (first, fields, True)
        out[f] = (header, body)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_load_crosswalk_matches_csv_module(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    parsed = python_records(root)
    newest = max(f.rsplit("/", 1)[0] for f in parsed)
    want = Counter()
    for f, (header, body) in parsed.items():
        if not f.startswith(newest + "/"):
            continue
        names = [normalize_header(h) for h in header]
        for _, fields, bad in body:
            if not bad:
                rec = dict(zip(names, fields))
                want[tuple(None if rec.get(n) in NULL_TOKENS else rec.get(n)
                           for n in ["facility_id", "year", "fac_type", "county_name", "beds_licensed",
                                     "status", "notes"])] += 1
    got = Counter(tuple(r) for r in crosswalk.raw_history(spark, root).drop("loaded_at").collect())
    assert got == want


def test_schema_drift_matches_csv_module(spark, sf001):
    parsed = python_records(sf001)
    got = {r.file_name: (list(r.columns), r.records, r.malformed)
           for r in crosswalk.schema_drift_report(spark, sf001).collect()}
    for f, (header, body) in parsed.items():
        assert got[f] == ([normalize_header(h) for h in header], len(body), sum(b for *_, b in body))


def test_normalize_headers(spark, sf001):
    parsed = python_records(sf001)
    got = {(r.file_name, r.position): (r.raw_name, r.normalized_name, r.collides)
           for r in crosswalk.normalize_headers(spark, sf001).collect()}
    want = {}
    for f, (header, _) in parsed.items():
        norm = [normalize_header(h) for h in header]
        for i, h in enumerate(header):
            want[(f, i + 1)] = (h, norm[i], norm.count(norm[i]) > 1)
    assert got == want


def test_status_changes_and_beds(spark, sf001):
    rows = crosswalk.history_rows(spark, sf001).collect()
    kept = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        if r.facility_id is None or r.year is None:
            continue
        kept.setdefault((r.facility_id, r.year), r)
    with_status = {}
    for r in sorted(rows, key=lambda r: (r.file_name, r.line_no)):
        if None not in (r.facility_id, r.year, r.status):
            with_status.setdefault((r.facility_id, r.year), r)
    by_fac = defaultdict(list)
    for (fid, year), r in with_status.items():
        by_fac[fid].append((int(year), r.status.strip(" ").upper()))
    want = set()
    for fid, items in by_fac.items():
        items.sort()
        for (py, ps), (y, s) in zip(items, items[1:]):
            if s != ps:
                want.add((fid, y, py, ps, s))
    got = {tuple(r) for r in crosswalk.crosswalk_status_changes(spark, sf001).collect()}
    assert got == want

    beds = defaultdict(lambda: [0, 0, 0])
    for (fid, year), r in kept.items():
        if r.county_name is None:
            continue
        key = (r.county_name.lower().strip(" "), int(year))
        beds[key][0] += 1
        b = r.beds_licensed
        if b is not None and b.strip().lstrip("+-").isdigit():
            beds[key][1] += int(b)
            beds[key][2] += 1
    got_beds = {(r.county, r.year): [r.facilities, r.beds or 0, r.with_beds]
                for r in crosswalk.beds_by_county_year(spark, sf001).collect()}
    assert got_beds == {k: v for k, v in beds.items()}


def test_archives_match_zipfile(spark, sf001):
    rows = duckdb.sql(f"SELECT archive_name, content FROM '{sf001}/boundary_archives.parquet'").fetchall()
    want, bad = set(), set()
    for name, content in rows:
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            assert zf.testzip() is None
        except (zipfile.BadZipFile, OSError, EOFError):
            bad.add(name)
            continue
        want |= {(name, i.filename, i.file_size) for i in zf.infolist()}
    assert {tuple(r) for r in boundaries.unpack_archives(spark, sf001).collect()} == want
    assert {r.archive_name for r in boundaries.unreadable_archives(spark, sf001).collect()} >= bad


def test_decoded_layer_equals_boundary_table(spark, sf001):
    decoded = boundaries.decode_boundary_archives(spark, sf001)
    table = spark.read.parquet(f"{sf001}/county_boundaries.parquet").select(
        "STATEFP", "COUNTYFP", "GEOID", "NAME", "rings")
    names = [r[0] for r in decoded.select("archive_name").distinct().collect()]
    assert names
    for name in names:
        layer = decoded.where(F.col("archive_name") == name).drop("archive_name")
        assert layer.exceptAll(table).count() == 0 and table.exceptAll(layer).count() == 0


def test_header_collision_raises(spark):
    from snapreg.sources import history_feed as feed
    # Made-up feed lines whose header names collide once normalised.
    lines = ["A B,a-b,c", "1,2,3"]
    df = spark.createDataFrame([("d_20260101/part-00000.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no bigint, line string")
    with pytest.raises(ValueError):
        feed.header_layout(feed.file_headers(df))


def test_truncated_record_is_quarantined(spark, data_root):
    root = f"{data_root}/sf0.1"
    bad = crosswalk.crosswalk_quarantine(spark, root).collect()
    lines = duckdb.sql(f"SELECT file_name, max(line_no) FROM '{root}/crosswalk_lines.parquet' "
                       "GROUP BY 1").fetchall()
    newest = max(f.rsplit("/", 1)[0] for f, _ in lines)
    last = {f: n for f, n in lines if f.startswith(newest + "/")}
    opened = [r for r in bad if r.reason == "open_quote"]
    assert opened and all(r.last_line_no == last[r.file_name] for r in opened)


def lines_frame(spark, *files):
    """Invented feed files as the table of their lines."""
    rows = [(f"d_20260101/part-{i:05d}.csv", n + 1, line) for i, f in enumerate(files) for n, line in enumerate(f.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_any_quoting_parses_like_the_csv_module(spark):
    # Made-up lines: long fields, quotes in plain text, breaks, doubled quotes, text behind a closing quote.
    body = ["a,b", f'1,"{"x" * 1_000_000}"', f'2,"{chr(34) * 2_000}"', '3,5" pipe', "4,good", '5,"two\nlines, one "" quote"',
            '6,"a\nb","c\nd"', '"7"x"y,z', ' "8,9"', "", "10,last"]
    text = "\n".join(body)
    csv.field_size_limit(2_000_000)
    want = [r for r in csv.reader(io.StringIO(text)) if r]
    from snapreg.sources import history_feed as feed
    got = feed.parsed_records(lines_frame(spark, text)).orderBy("line_no").collect()
    assert [r.fields for r in got] == want
    assert [r.malformed for r in got] == [len(f) != 2 for f in want]


def test_quote_states_compose_across_blocks(spark):
    from snapreg.sources import history_feed as feed
    r = random.Random(12)
    # Made-up files of random quotes, commas and letters; the last file never leaves its first quote.
    files = ["\n".join("".join(r.choices('",ab', [2, 2, 3, 3], k=r.randint(0, 5))) for _ in range(200)) for _ in range(12)]
    lines = lines_frame(spark, *files, 'a,"b\n' + "c\n" * 40)
    whole = sorted(map(tuple, feed.open_spans(lines).collect()), key=str)
    assert len(whole) > 100
    for block_lines in (1, 2, 7):
        assert sorted(map(tuple, feed.open_spans(lines, block_lines).collect()), key=str) == whole
    for i, text in enumerate(files):
        spans = [(a, b) for f, a, b in whole if f.endswith(f"{i:05d}.csv")]
        assert sorted(spans, key=str) == open_quotes(text)


def open_quotes(text):
    """(first, last) line of every quoted value that holds a line break, character by character; last is None if it stays open."""
    spans, start, line, quoted, field_start = [], None, 1, False, True
    i = 0
    while i < len(text):
        c = text[i]
        if quoted and c == '"' and text[i + 1:i + 2] == '"':
            i += 1
        elif quoted and c == '"':
            quoted = False
        elif not quoted and field_start and c == '"':
            quoted, start = True, start if start and start[1] == line else (line, line)
        field_start = not quoted and c in ",\n"
        if c == "\n":
            line += 1
            if quoted:
                start = (start[0], line)
            elif start:
                spans += [start[:1] + (line - 1,)] if start[0] < line - 1 else []
                start = None
        i += 1
    if quoted:
        spans.append((start[0], None))
    elif start and start[0] < line:
        spans.append((start[0], line))
    return sorted(spans, key=str)


def test_no_window_orders_a_whole_file(spark):
    from snapreg.sources import history_feed as feed
    plan = feed.open_spans(lines_frame(spark, "a,b"))._jdf.queryExecution().optimizedPlan().toString()
    orders = re.findall(r"^[ :+-]*Window .*\], \[(\w+)#\d+L?(, block#\d+L?)?\], \[(\w+)", plan, re.M)
    assert orders and all(block or order == "block" for _, block, order in orders)


def test_an_unclosed_quote_keeps_the_records_before_it(spark):
    from snapreg.sources import history_feed as feed
    text = 'a,b\n1,2\n3,"never closed\n' + "\n".join(f"{i},x" for i in range(500))
    got = feed.parsed_records(lines_frame(spark, text, "a,b\n1,2"))
    bad = [tuple(r) for r in feed.malformed_records(got).select("line_no", "last_line_no", "reason").collect()]
    assert bad == [(3, 503, "open_quote")]
    assert got.where("not malformed").count() == 4


def test_damaged_archives_give_no_rows(spark):
    from snapreg.sources import archives as arc
    # Archives made for this test: whole, with a flipped byte, cut short, and an error page.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("a.txt", "some text " * 200)
    whole = buffer.getvalue()
    flipped = bytearray(whole)
    flipped[45] ^= 0xFF
    rows = [("whole", whole), ("flipped", bytes(flipped)), ("cut", whole[:60]), ("page", b"<html>404</html>"), ("empty", b"")]
    df = spark.createDataFrame([(n, None, bytearray(c)) for n, c in rows], "archive_name string, fetched_at timestamp, content binary")
    assert [r.archive_name for r in arc.archive_members(df).collect()] == ["whole"]
    assert {r.archive_name for r in arc.unreadable_archives(df).collect()} == {"flipped", "cut", "page", "empty"}
    assert arc.decode_archives(df).count() == 0


def test_deleted_attribute_records_keep_their_place():
    from snapreg.sources.archives import read_dbf
    import struct
    field = b"NAME".ljust(11, b"\0") + b"C" + b"\0" * 4 + bytes([3]) + b"\0" * 15
    table = b"\x03" + b"\0" * 3 + struct.pack("<IHH", 3, 65, 4) + b"\0" * 20 + field + b"\r" + b" one" + b"*two" + b" six"
    assert read_dbf(table) == [{"NAME": "one"}, None, {"NAME": "six"}]
