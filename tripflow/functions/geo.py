"""Areas of GeoJSON shapes on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.76

_POINTS = "array<array<double>>"


def _ring_area(ring: Column) -> Column:
    """Area inside a ring of (longitude, latitude) points, in units of the squared radius.

    Each side adds the strip between it and the equator. Longitude steps are taken the short
    way round, so a ring may cross the date line.
    """
    following = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))

    def strip(a: Column, b: Column) -> Column:
        step = F.pmod(b[0] - a[0] + 180, F.lit(360.0)) - 180
        return F.radians(step) * (F.sin(F.radians(a[1])) + F.sin(F.radians(b[1]))) / 2

    return F.abs(F.aggregate(F.zip_with(ring, following, strip), F.lit(0.0), lambda total, x: total + x))


def square_miles(geometry: Column | str) -> Column:
    """Area of a GeoJSON Polygon or MultiPolygon text; NULL for NULL and for other shapes.

    A polygon's first ring is its outline, the others are holes. Polygons of a MultiPolygon
    are added up even where they overlap.
    """
    kind = F.get_json_object(geometry, "$.type")
    one = F.from_json(geometry, f"coordinates array<{_POINTS}>")["coordinates"]
    many = F.from_json(geometry, f"coordinates array<array<{_POINTS}>>")["coordinates"]
    polygons = F.when(kind == "Polygon", F.array(one)).when(kind == "MultiPolygon", many)

    def polygon_area(rings: Column) -> Column:
        areas = F.transform(rings, _ring_area)
        whole = F.aggregate(areas, F.lit(0.0), lambda total, x: total + x)
        return 2 * F.coalesce(F.get(areas, F.lit(0)), F.lit(0.0)) - whole

    total = F.aggregate(F.transform(polygons, polygon_area), F.lit(0.0), lambda total, x: total + x)
    return total * EARTH_RADIUS_MILES**2
