"""Document fingerprints from prefix polynomial hashes.

The prefix hash at place i of a text is the sum of code point k times base^k
over all k < i, modulo some number.  The difference of two prefix hashes,
divided by a power of the base, is the hash of the span between them, so any
two spans compare in constant time.  There are two: one modulo 2^64, which needs
no remainders, and one modulo a prime, which no known text defeats.

A fingerprint is a sample of that prefix array.  A place is in it if the hash of
the WINDOW code points that start there is small enough, so equal passages have
their anchors at the same places in any two texts; a few evenly spaced places
serve texts that repeat themselves.  Anchors with equal windows are extended to
the longest common span by binary search over the anchors that follow.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRIME = (1 << 31) - 1
BASES = (0x5851F42D4C957F2D, 1_783_251_917)
MODULI = (1 << 64, PRIME)
WINDOW = 8
ANCHORS = 16  # at most, beside up to 9 evenly spaced places
SEGMENT = 1 << 16
ANCHOR = np.dtype([("place", "<u4"), ("window", "<u4"), ("wrapped", "<u4"), ("prime", "<u4")])


def _powers(base: int, modulus: int) -> np.ndarray:
    out = [1]
    for _ in range(SEGMENT + WINDOW):
        out.append(out[-1] * base % modulus)
    return np.array(out, np.uint64)


POWERS = [_powers(b, m) for b, m in zip(BASES, MODULI, strict=True)]
INVERSES = _powers(pow(BASES[0], -1, MODULI[0]), MODULI[0])


def prefix_hashes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all prefixes of at most SEGMENT + WINDOW code points, the empty one first.

    The second are sums of less than 2^50, still to be taken modulo PRIME.
    """
    wrapped, prime = np.zeros((2, len(codes) + 1), np.uint64)
    codes = codes + np.uint64(1)
    np.cumsum(codes * POWERS[0][:len(codes)], out=wrapped[1:])
    terms = codes * POWERS[1][:len(codes)]
    np.cumsum((terms & np.uint64(PRIME)) + (terms >> np.uint64(31)), out=prime[1:])
    return wrapped, prime


def fingerprint(text: str) -> str:
    """The text's anchors as base64; equal texts have equal fingerprints.  Long texts are hashed in segments."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    step = 1 << (len(codes) // 8).bit_length()
    limit = (1 << 64) // max(1, len(codes) // ANCHORS)
    limit = 1 << (limit.bit_length() - 1)
    before, scale, parts = [0, 0], [1, 1], []
    for begin in range(0, len(codes), SEGMENT):
        part = codes[begin:begin + SEGMENT + WINDOW - 1]
        size = min(SEGMENT, len(part))
        wrapped, prime = prefix_hashes(part)
        windows = np.full(size, MODULI[0] - 1, np.uint64)  # the last places have no whole window
        whole = max(0, len(part) - WINDOW + 1)
        windows[:whole] = (wrapped[WINDOW:] - wrapped[:-WINDOW])[:whole] * INVERSES[:whole]
        chosen = windows < limit
        chosen[-begin % step::step] = True
        at = np.flatnonzero(chosen)
        rows = np.zeros(len(at), ANCHOR)
        rows["place"], rows["window"] = at + begin, windows[at] >> np.uint64(32)
        rows["wrapped"] = (wrapped[at] * np.uint64(scale[0]) + np.uint64(before[0])) & np.uint64(0xFFFFFFFF)
        rows["prime"] = (prime[at] % PRIME * scale[1] + before[1]) % PRIME
        parts.append(rows)
        for i, sums in enumerate((wrapped, prime)):
            before[i] = (before[i] + int(sums[size]) * scale[i]) % MODULI[i]
            scale[i] = scale[i] * pow(BASES[i], size, MODULI[i]) % MODULI[i]
    found = np.concatenate([*parts, np.array([(len(codes), 0, before[0] & 0xFFFFFFFF, before[1])], ANCHOR)])
    even = found["place"] % step == 0
    even[-1] = True
    limit >>= 32
    while np.count_nonzero(~even) > ANCHORS:
        limit >>= 1
        keep = even | (found["window"] < limit)
        found, even = found[keep], even[keep]
    return base64.b64encode(found.tobytes()).decode()


class Anchors:
    """A fingerprint's sampled prefix array."""

    def __init__(self, mark: str):
        rows = np.frombuffer(base64.b64decode(mark), ANCHOR)
        self.places, self.windows = rows["place"].tolist(), rows["window"].tolist()
        self.hashes = list(zip(rows["wrapped"].tolist(), rows["prime"].tolist(), strict=True))
        self.at = {p: i for i, p in enumerate(self.places)}

    def same_span(self, i: int, j: int, other: Anchors, k: int, m: int) -> bool:
        """Whether the span from anchor i to anchor j equals the other text's from its anchor k to m, as long."""
        shift = self.places[i] - other.places[k]
        for side, (base, modulus) in enumerate(zip(BASES, (1 << 32, PRIME), strict=True)):
            mine = self.hashes[j][side] - self.hashes[i][side]
            theirs = other.hashes[m][side] - other.hashes[k][side]
            # The side that starts earlier is shifted to the other's place, which needs no division.
            if shift > 0:
                theirs *= pow(base, shift, modulus)
            elif shift:
                mine *= pow(base, -shift, modulus)
            if (mine - theirs) % modulus:
                return False
        return True

    def common_extension(self, i: int, other: Anchors, k: int) -> int:
        """The last anchor j for which the span from i to j also starts at the other text's anchor k."""
        move = other.places[k] - self.places[i]
        ends = [(j, other.at[p + move]) for j, p in enumerate(self.places[i + 1:], i + 1) if p + move in other.at]
        equal = bisect_left(ends, True, key=lambda e: not self.same_span(i, e[0], other, k, e[1]))
        return ends[equal - 1][0] if equal else i


def likeness(a: str, b: str) -> float:
    """The share of two texts that lies in common spans, from their fingerprints: 0 to 1, and 1 for equal texts."""
    if a == b:
        return 1.0
    x, y = Anchors(a), Anchors(b)
    total = x.places[-1] + y.places[-1]
    if (x.places[-1] / len(x.places), a) < (y.places[-1] / len(y.places), b):
        x, y = y, x  # the denser sample also holds the other's anchors
    seeds: dict[int, list[int]] = {}
    for k in range(len(y.places) - 2, -1, -1):
        seeds.setdefault(y.windows[k], []).append(k)
    seeds.setdefault(x.windows[0], []).append(0)  # the two beginnings are always compared
    common = i = covered = 0
    while i < len(x.places) - 1:
        places = seeds.get(x.windows[i], [])
        while places and y.places[places[-1]] < covered:
            places.pop()
        end = x.common_extension(i, y, places[-1]) if places else i
        if end > i:
            length = x.places[end] - x.places[i]
            common, covered = common + length, y.places[places[-1]] + length
        i = max(end, i + 1)
    return 2 * common / total


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column: ``{text column: new column}``.

    A null text counts as empty; repeated rows get equal fingerprints, an empty
    table stays empty.  A text that a batch repeats is hashed once.  The other
    columns stay; a new column takes the place of one with its name.  Texts
    that are no longer wanted can be dropped afterwards.
    """
    kept = [c for c in rows.columns if c not in columns and c not in columns.values()]
    inner = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row") if kept else F.lit(0).alias("row"),
                        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(f"t{i}") for i, c in enumerate(columns)])
    schema = inner.select("row").schema
    for new in columns.values():
        schema = schema.add(new, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, str] = {}
        for batch in batches:
            found = []
            for i in range(len(columns)):
                marks = []
                for text in batch.column(i + 1):
                    text = text.as_py()
                    if text not in known:
                        known[text] = fingerprint(text)
                    marks.append(known[text])
                found.append(pa.array(marks, pa.string()))
            known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), *found], names=["row", *columns.values()])

    out = inner.mapInArrow(run, schema)
    return out.select(*[F.col(f"row.`{c}`") for c in kept], *[F.col(f"`{c}`") for c in columns.values()])


def fingerprint_likeness(a: str | Column, b: str | Column) -> Column:
    """``likeness`` of two fingerprint columns."""
    @F.pandas_udf("double")
    def compare(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series([likeness(m, n) for m, n in zip(x, y, strict=True)], dtype="float64")

    return compare(a, b)
