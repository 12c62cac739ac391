"""Planar polygon measures as Spark higher-order functions (no UDFs).

A polygon is ``array<array<struct<x: double, y: double>>>``: a list of
rings.  Every edge (x1, y1) -> (x2, y2), including the closing edge back to
the first point, contributes c = x1*y2 - x2*y1 to the shoelace sums; for a
closed ring the closing edge is degenerate and adds nothing.  Holes wind
against their outer ring, so they subtract on their own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _edge_terms(rings: str) -> str:
    """SQL: struct(a, sx, sy) of shoelace sums over all rings of ``rings``."""
    p1 = "r[i]"
    p2 = "r[(i + 1) % size(r)]"
    c = f"({p1}.x * {p2}.y - {p2}.x * {p1}.y)"
    step = (f"named_struct('a', acc2.a + {c}, "
            f"'sx', acc2.sx + ({p1}.x + {p2}.x) * {c}, "
            f"'sy', acc2.sy + ({p1}.y + {p2}.y) * {c})")
    return (f"aggregate({rings}, named_struct('a', 0D, 'sx', 0D, 'sy', 0D), "
            f"(acc, r) -> IF(size(r) = 0, acc, "
            f"aggregate(sequence(0, size(r) - 1), acc, (acc2, i) -> {step})))")


def shoelace_sums(rings: str) -> Column:
    """struct(a, sx, sy): signed doubled area and the centroid moment sums."""
    return F.expr(_edge_terms(rings))


def area(sums: Column) -> Column:
    return F.abs(sums["a"]) / F.lit(2.0)


def centroid_x(sums: Column) -> Column:
    return F.when(sums["a"] != 0, sums["sx"] / (F.lit(3.0) * sums["a"]))


def centroid_y(sums: Column) -> Column:
    return F.when(sums["a"] != 0, sums["sy"] / (F.lit(3.0) * sums["a"]))


def contains_point_sql(rings: str, px: str, py: str) -> str:
    """SQL text of the even-odd test, for use inside other lambdas."""
    p1 = "r[i]"
    p2 = "r[(i + 1) % size(r)]"
    crosses = (f"(({p1}.y > {py}) != ({p2}.y > {py})) AND "
               f"({px} < ({p2}.x - {p1}.x) * ({py} - {p1}.y) / ({p2}.y - {p1}.y) + {p1}.x)")
    return (f"aggregate({rings}, false, (acc, r) -> IF(size(r) = 0, acc, "
            f"aggregate(sequence(0, size(r) - 1), acc, (a2, i) -> IF({crosses}, NOT a2, a2))))")


def contains_point(rings: str, px: str, py: str) -> Column:
    """Even-odd rule over all rings: True when the point is inside.

    A ray cast toward +x toggles the state at every edge it crosses; points
    exactly on an edge may fall either way.
    """
    return F.expr(contains_point_sql(rings, px, py))


def bounding_box(rings: str) -> Column:
    """struct(min_x, max_x, min_y, max_y) over every point of every ring."""
    pts = f"flatten({rings})"
    return F.expr(
        f"named_struct('min_x', array_min(transform({pts}, p -> p.x)), "
        f"'max_x', array_max(transform({pts}, p -> p.x)), "
        f"'min_y', array_min(transform({pts}, p -> p.y)), "
        f"'max_y', array_max(transform({pts}, p -> p.y)))")
