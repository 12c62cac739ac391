"""Jobs that compare the feeds, against plain Python over the loaded rows."""

from __future__ import annotations

import re

import pytest

from snapreg.plans import crosswalk, feed_comparison, warehouse
from snapreg.sources.snapshots import newest_dump
from snapreg.sources.tables import read_table


def _number(text, kind=int, pattern=r"[+-]?[0-9]+"):
    return kind(text.strip()) if text is not None and re.fullmatch(pattern, text.strip()) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bed_count_gaps(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    got = {r.facility_id: tuple(r)[1:] for r in feed_comparison.bed_count_gaps(spark, root).collect()}
    capacity, beds = {}, {}
    for r in spark.table(warehouse.RAW_FACILITIES).collect():
        if r.facid and r.facid.strip():
            n = _number(r.capacity, float, r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
            capacity.setdefault(r.facid.strip(), []).extend([] if n is None else [n])
    for r in spark.table(crosswalk.RAW_HISTORY).collect():
        if r.facility_id and r.facility_id.strip() and (year := _number(r.year)) is not None:
            beds.setdefault(r.facility_id.strip(), []).append((year, _number(r.beds_licensed)))
    want = {}
    for key in capacity.keys() & beds.keys():
        year = max(y for y, _ in beds[key])
        most = max((b for y, b in beds[key] if y == year and b is not None), default=None)
        listed = max(capacity[key], default=None)
        want[key] = (year, listed, most, None if None in (listed, most) else listed - most)
    assert want and got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facility_master(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    rows = feed_comparison.facility_master(spark, root).collect()
    got = {r.facility_id: tuple(r)[1:] for r in rows}
    assert len(got) == len(rows)
    listed, served, recorded = {}, {}, {}
    for r in sorted(newest_dump(read_table(spark, root, "facility_listing")).collect(), key=lambda r: r.line_no):
        if r.FACID and r.FACID.strip():
            listed.setdefault(r.FACID.strip(), (r.FACNAME, r.COUNTY_NAME, r.LICENSED_CERTIFIED))
    for r in newest_dump(read_table(spark, root, "service_listing")).collect():
        if r.FACID and r.FACID.strip():
            served.setdefault(r.FACID.strip(), set()).update({r.TYPE_OF_SERVICE} - {None})
    for r in sorted(crosswalk.history_rows(spark, root).collect(), key=lambda r: (r.file_name, r.line_no)):
        if r.facility_id and r.facility_id.strip():
            year, last = _number(r.year), recorded.setdefault(r.facility_id.strip(), (None, None))
            if year is not None and (last[0] is None or year > last[0]):
                recorded[r.facility_id.strip()] = (year, r.status and r.status.upper().strip(" "))
    assert got == {key: (key in listed, key in served, key in recorded, *listed.get(key, (None,) * 3),
                         sorted(served.get(key, ())), *recorded.get(key, (None, None)))
                   for key in listed.keys() | served.keys() | recorded.keys()}
