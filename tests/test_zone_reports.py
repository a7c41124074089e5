import json
import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.functions.geo import EARTH_RADIUS_MILES, square_miles
from tripflow.plans import zone_reports


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_reports_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(zone_reports.revenue_cube(spark, tables), tables, zone_reports.REVENUE_CUBE_SQL)
    area = zone_reports.trips_per_square_mile(spark, tables)
    assert_matches_sql(area, tables, zone_reports.TRIPS_PER_SQUARE_MILE_SQL, float_digits=3)


def test_subtotals_add_up(spark, odd):
    rows = zone_reports.revenue_cube(spark, odd).collect()
    levels = {}
    for r in rows:
        flags = (r.all_months, r.all_boroughs, r.all_payments)
        levels[flags] = levels.get(flags, 0) + r.fare_revenue
    assert len(levels) == 8 and len(set(levels.values())) == 1


def _box(west, south, east, north):
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def test_areas_of_known_shapes(spark):
    band = math.radians(1) * (math.sin(math.radians(41)) - math.sin(math.radians(40))) * EARTH_RADIUS_MILES**2
    outline, hole = _box(-74, 40, -73, 41), _box(-73.75, 40.25, -73.5, 40.5)
    shapes = {
        "box": ("Polygon", [outline], band),
        "reversed": ("Polygon", [outline[::-1]], band),
        "started elsewhere": ("Polygon", [[*outline[2:], *outline[1:3]]], band),
        "across the date line": ("Polygon", [[[(x + 253.5 + 180) % 360 - 180, y] for x, y in outline]], band),
        "two, overlapping": ("MultiPolygon", [[outline], [outline]], 2 * band),
        "point": ("Point", [1.0, 2.0], None),
    }
    rows = [(name, json.dumps({"type": kind, "coordinates": points})) for name, (kind, points, _) in shapes.items()]
    rows += [("holed", json.dumps({"type": "Polygon", "coordinates": [outline, hole]})), ("none", None)]
    table = spark.createDataFrame(rows, "name string, geometry string")
    got = {r.name: r.area for r in table.select("name", square_miles("geometry").alias("area")).collect()}
    for name, (_, _, area) in shapes.items():
        assert got[name] == (None if area is None else pytest.approx(area, rel=1e-3)), name
    assert got["none"] is None and got["holed"] == pytest.approx(band * (1 - 1 / 16), rel=2e-3)
