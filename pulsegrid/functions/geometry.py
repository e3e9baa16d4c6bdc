"""Point-in-box and point-in-polygon tests as higher-order array expressions.

Rings are ``array<struct<lon:double,lat:double>>``; the first ring of a region
is its outer boundary and later rings are holes.  Containment uses even-odd ray
casting with an explicit on-edge test, evaluated inside the JVM per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_box(lat: Column, lon: Column) -> Column:
    """Inside the region's bounding box, edges included; a null bound is the world's."""
    return (
        (lat >= F.coalesce(F.col("min_latitude"), F.lit(-90.0)))
        & (lat <= F.coalesce(F.col("max_latitude"), F.lit(90.0)))
        & (lon >= F.coalesce(F.col("min_longitude"), F.lit(-180.0)))
        & (lon <= F.coalesce(F.col("max_longitude"), F.lit(180.0)))
    )


def _crossings(ring: str, x: str, y: str) -> str:
    a = f"{ring}[i]"
    b = f"{ring}[(i + size({ring}) - 1) % size({ring})]"
    cross = (
        f"(({a}.lat > {y}) != ({b}.lat > {y})) AND "
        f"({x} < coalesce(try_divide(({b}.lon - {a}.lon) * ({y} - {a}.lat), ({b}.lat - {a}.lat)), 0D) + {a}.lon)"
    )
    return f"aggregate(sequence(0, size({ring}) - 1), false, (acc, i) -> acc != coalesce({cross}, false))"


def _on_edge(ring: str, x: str, y: str) -> str:
    a = f"{ring}[i]"
    b = f"{ring}[(i + size({ring}) - 1) % size({ring})]"
    cond = (
        f"(({b}.lon - {a}.lon) * ({y} - {a}.lat) - ({b}.lat - {a}.lat) * ({x} - {a}.lon)) = 0D "
        f"AND {x} BETWEEN least({a}.lon, {b}.lon) AND greatest({a}.lon, {b}.lon) "
        f"AND {y} BETWEEN least({a}.lat, {b}.lat) AND greatest({a}.lat, {b}.lat)"
    )
    return f"exists(sequence(0, size({ring}) - 1), i -> coalesce({cond}, false))"


def _ring_inside(ring: str, x: str, y: str) -> str:
    return f"(size({ring}) > 0 AND {_crossings(ring, x, y)})"


def _ring_touch(ring: str, x: str, y: str) -> str:
    return f"(size({ring}) > 0 AND {_on_edge(ring, x, y)})"


def polygon_strictly_contains(rings: str, x: str, y: str) -> Column:
    """:func:`strictly_contains` as a column."""
    return F.expr(strictly_contains(rings, x, y))


def strictly_contains(rings: str, x: str, y: str) -> str:
    """SQL text that is true when the point is strictly inside the outer ring and outside every hole.

    A point on any edge is not contained; null or empty rings contain nothing.
    """
    outer = f"{rings}[0]"
    hole_hit = (
        f"exists(slice({rings}, 2, greatest(size({rings}) - 1, 0)), "
        f"h -> {_ring_inside('h', x, y)} OR {_ring_touch('h', x, y)})"
    )
    return (
        f"coalesce({rings} IS NOT NULL AND size({rings}) > 0 AND {outer} IS NOT NULL "
        f"AND {_ring_inside(outer, x, y)} AND NOT {_ring_touch(outer, x, y)} "
        f"AND NOT {hole_hit}, false)"
    )
