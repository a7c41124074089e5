import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.plans import fleet

TRIP = "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double"


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP)


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_jobs_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(fleet.trips_under_way(spark, tables), tables, fleet.TRIPS_UNDER_WAY_SQL, float_digits=6)
    assert_matches_sql(fleet.shareable_trips(spark, tables), tables, fleet.SHAREABLE_TRIPS_SQL)


def test_trips_count_in_every_hour_they_touch(spark):
    at = lambda *time: datetime(2016, 1, 1, *time)
    rows = [
        (1, 1, datetime(2015, 12, 31, 23, 30), at(0, 30), 1.0),
        (1, 1, at(0, 30), at(2, 0), 1.0),
        (1, 1, at(0, 59, 59, 500000), at(1, 15), 1.0),
        (1, 1, at(5, 0), at(6, 0), 1.0),
        (1, 1, at(6, 0), at(6, 30), 1.0),
    ]
    got = fleet.road_use(_trips(spark, rows), 2016).orderBy("hour").limit(8).collect()
    assert [r.peak_trips for r in got] == [2, 2, 0, 0, 0, 1, 1, 0]
    assert [r.occupied_hours for r in got] == pytest.approx([1 + 0.5 / 3600, 1.25, 0, 0, 0, 1, 0.5, 0])
    assert fleet.road_use(_trips(spark, []), 2016).agg(F.count("hour"), F.max("peak_trips")).first()[:] == (8784, 0)


def test_partners_match_comparing_every_pair(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        start = datetime(2016, 5, 1, 23, 40) + timedelta(seconds=rng.choice([60, 300, 0.5]) * rng.randrange(12))
        rows.append((rng.randint(1, 3), rng.randint(1, 4), start, start + timedelta(minutes=9), rng.choice([1.0, 2.5, 3.5, 5.0, 6.0])))
    rows = rng.sample(rows, 90) + rows[:5] * 2
    trips = set(rows)
    for minutes in (0, 5):
        want = {}
        for t in trips:
            near = [u for u in trips if u is not t and u[:2] == t[:2] and abs(u[2] - t[2]) <= timedelta(minutes=minutes)]
            total, shared = want.get(t[0], (0, 0))
            want[t[0]] = (total + 1, shared + any(t[4] + u[4] <= 6 for u in near))
        got = fleet.share_partners(_trips(spark, rows), minutes)
        assert {r.zone_id: (r.trips, r.shareable_trips) for r in got.collect()} == want
