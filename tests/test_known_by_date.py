"""Jobs that put together what several landings or feeds know, against plain Python over the same rows."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

import duckdb
import pytest

from oracle import assert_same, duck
from snapreg.functions.text import NULL_TOKENS, normalize_header
from snapreg.plans import boundaries, crosswalk, geo, month_panel, published, repair, tiles
from snapreg.sources.archives import DAMAGE, decode_layer, open_archive
from snapreg.sources.sinks import current_version, read_table_version

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])


def stated_years(root: str, table: str):
    """(file name, place in the file, values by column) of every good record that states an id and a year."""
    csv.field_size_limit(1 << 30)
    files = defaultdict(list)
    for name, line in duckdb.sql(f"SELECT file_name, line FROM '{root}/{table}.parquet' ORDER BY file_name, line_no").fetchall():
        files[name].append(line)
    for name, lines in files.items():
        # An open quote swallows the line added at the end.
        header, *records = [r for r in csv.reader(io.StringIO("\n".join([*lines, "END"]))) if r]
        for place, fields in enumerate(records[:-1]):
            value = {normalize_header(h): None if f in NULL_TOKENS else f for h, f in zip(header, fields)}
            if len(fields) == len(header) and (value["facility_id"] or "").strip() and re.fullmatch(r"\s*[+-]?\d+\s*", value["year"] or ""):
                yield name, place, value | {"facility_id": value["facility_id"].strip(), "year": int(value["year"])}


@SCALES
def test_complete_history_takes_the_latest_landing(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    want = {}
    for again, table in enumerate(("crosswalk_lines", "mirror_lines")):
        for name, place, v in stated_years(root, table):
            landing = name.rsplit("/", 2)[-2]
            row = (landing, bool(again), *[v.get(c) for c in ("fac_type", "county_name", "beds_licensed", "status", "notes")])
            key, order = (v["facility_id"], v["year"]), (again, name, place)
            if key not in want or landing > want[key][1][0] or (landing == want[key][1][0] and order < want[key][0]):
                want[key] = order, row
    rows = crosswalk.complete_history(spark, root).collect()
    assert len({r.from_mirror for r in rows}) == 2 and len({r.landing for r in rows}) > 1
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == {k: row for k, (_, row) in want.items()} and len(rows) == len(want)


@SCALES
def test_month_panel_knows_nothing_later(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    con = duck(root)
    listed, served, recorded = defaultdict(dict), defaultdict(lambda: defaultdict(set)), defaultdict(dict)
    for day, key, *values in con.execute("""
            SELECT snapshot_date, FACID, FAC_TYPE_CODE, trim(lower(COUNTY_NAME), ' '), upper(LICENSED_CERTIFIED) FROM facility_listing
            SEMI JOIN (SELECT source_file, min(landed_at) AS landed_at FROM facility_listing GROUP BY 1) USING (source_file, landed_at)
            ORDER BY line_no""").fetchall():
        if (key or "").strip():
            listed[day].setdefault(key.strip(), tuple(values))
    for day, key, service in con.execute("SELECT snapshot_date, FACID, TYPE_OF_SERVICE FROM service_listing").fetchall():
        served[day][(key or "").strip()] |= {service} - {None}
    for name, place, v in sorted(stated_years(root, "crosswalk_lines"), key=lambda r: r[:2]):
        landing, last = recorded[name.rsplit("/", 1)[0]], (v["year"], v.get("status"), v.get("beds_licensed"))
        if v["facility_id"] not in landing or last[0] > landing[v["facility_id"]][0]:
            landing[v["facility_id"]] = last
    want, days = {}, sorted(listed)
    for i, day in enumerate(days):
        dump = max((d for d in served if d <= day), default=None)
        landing = max((d for d in recorded if d[-8:] <= f"{day:%Y%m%d}"), default=None)
        for key, values in listed[day].items():
            want[day, key] = (*values, None if dump is None else sorted(served[dump].get(key, ())),
                              *recorded.get(landing, {}).get(key, (None,) * 3), key in listed[days[i + 1]] if i + 1 < len(days) else None)
    rows = month_panel.facility_month_panel(spark, root).drop("capacity").collect()
    assert len(rows) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in rows} == want


@SCALES
def test_map_tiles(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {tuple(r)[:3]: tuple(r)[3:] for r in tiles.facility_map_tiles(spark, root).collect()}
    want = {r[:3]: r[3:] for r in duck(root).execute(tiles.FACILITY_MAP_TILES_SQL).fetchall()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    for z, x, y in got:
        if z < tiles.DEEPEST_ZOOM:
            parts = [got.get((z + 1, 2 * x + i, 2 * y + j), (0, 0)) for i in (0, 1) for j in (0, 1)]
            assert got[z, x, y][:2] == tuple(sum(p[i] for p in parts) for i in (0, 1))


def test_map_tiles_at_the_edges(spark):
    places = [(85.0, -180.0, True), (-85.0, 179.999999, None), (0.0, 0.0, False), (85.1, 0.0, True), (0.0, 180.0, True), (None, 1.0, True)]
    rows = tiles.map_tiles(spark.createDataFrame(places, "lat double, lon double, licensed boolean"), 1).collect()
    assert {tuple(r)[:5] for r in rows} == {(0, 0, 0, 3, 1), (1, 0, 0, 1, 1), (1, 1, 1, 2, 0)}
    assert tiles.map_tiles(spark.createDataFrame([], "lat double, lon double, licensed boolean")).isEmpty()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_outlines_come_from_the_newest_good_archive(spark, data_root, scratch_dir, scale):
    root = f"{data_root}/{scale}"
    want = {}
    for name, fetched, content in duck(root).execute("""
            SELECT archive_name, epoch_us(fetched_at), content FROM (FROM boundary_archives UNION ALL BY NAME FROM county_archives)
            ORDER BY fetched_at DESC, archive_name""").fetchall():
        try:
            for state, county, geoid, label, rings in decode_layer(open_archive(content)) if open_archive(content) else ():
                want.setdefault(geoid, (state, county, label, [[(p["x"], p["y"]) for p in ring] for ring in rings], name))
        except DAMAGE:
            continue
    stored = published.current_county_outlines(spark, root, scratch_dir)
    assert {r.GEOID: (r.STATEFP, r.COUNTYFP, r.NAME, [[tuple(p) for p in ring] for ring in r.rings], r.archive_name)
            for r in stored.collect()} == want
    assert len({w[-1] for w in want.values()}) > 1
    maps = geo.county_choropleth(spark, root, outlines=spark.table(published.OUTLINES))
    assert maps.count() == sum(w[0] == geo.STATE_FP for w in want.values())
    assert boundaries.newest_outlines(boundaries.fetched_archives(spark, root).limit(0)).isEmpty()


@SCALES
def test_repaired_lines_feed_the_summary(spark, data_root, scratch_dir, scale):
    root = f"{data_root}/{scale}"
    rows = published.repair_listing(spark, root, scratch_dir)
    assert_same(rows.select("line_no", *repair.REPAIRABLE, "restored"), root, repair.REPAIRED_VALUES_SQL)
    assert rows.where("size(restored) > 0").count() > 0
    clean = read_table_version(spark, f"{scratch_dir}/clean_rows")
    assert clean.count() == rows.where("FACID is not null").select("FACID").distinct().count()
    assert current_version(spark, f"{scratch_dir}/county_summary") and current_version(spark, f"{scratch_dir}/facilities_clean")
