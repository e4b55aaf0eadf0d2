"""Geospatial functions using a spherical Earth model.

Spatial joins use Earth-centred Cartesian coordinates in metres, so the 3D grid needs no special
handling for the antimeridian or the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def point_ewkt() -> Column:
    """Format the `lat` and `lon` columns as an SRID 4326 point in extended well-known text (EWKT)."""
    return F.expr("concat('SRID=4326;POINT(', lon, ' ', lat, ')')")


def make_point() -> Column:
    """Build a point struct of the `lat` and `lon` columns and their Cartesian `x`, `y` and `z`."""
    return F.expr(f"""struct(
            lat,
            lon,
            {EARTH_RADIUS_M}d * cos(radians(lat)) * cos(radians(lon)) as x,
            {EARTH_RADIUS_M}d * cos(radians(lat)) * sin(radians(lon)) as y,
            {EARTH_RADIUS_M}d * sin(radians(lat)) as z)""")


def distance_m(point_a: str, point_b: str) -> Column:
    """Compute the great-circle distance in metres between two point columns with the haversine formula."""
    return F.expr(f"""2 * {EARTH_RADIUS_M}d * asin(least(1, sqrt(
            pow(sin(radians({point_a}.lat - {point_b}.lat) / 2), 2)
            + cos(radians({point_a}.lat)) * cos(radians({point_b}.lat))
            * pow(sin(radians({point_a}.lon - {point_b}.lon) / 2), 2))))""")


def chord_length_m(distance_m: float) -> float:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def grid_cell(point_col: str, cell_size_m: float) -> Column:
    """Return the x, y and z indexes of the grid cell containing a point."""
    return F.array(
        *(F.expr(f"floor({point_col}.{axis} / {cell_size_m})") for axis in AXES)
    )


def neighbour_cells(point_col: str, radius_m: float) -> Column:
    """Return the eight grid cells of size `2 * radius_m` that cover the search radius around a point."""
    x, y, z = (f"floor({point_col}.{axis} / {2 * radius_m} - 0.5)" for axis in AXES)
    return F.expr(
        f"transform(sequence(0, 7), i -> array({x} + i div 4, {y} + i div 2 % 2, {z} + i % 2))"
    )
