from datetime import datetime, timedelta

import pytest

from tests.oracle import assert_matches_sql
from tripflow.sources.tables import RAW_TRIP_SCHEMA
from tripflow.streaming import queries
from tripflow.streaming.idle_zones import run_idle_zone_alerts


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_alerts_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(queries.stream_idle_zone_alerts(spark, tables), tables, queries.STREAM_IDLE_ZONE_ALERTS_SQL)


def _month(spark, landing, month, pickups):
    """Land made-up trips: a list of (zone, pickup) in one month's file."""
    usual = {"passenger_count": 1.0, "trip_distance": 2.0, "fare_amount": 9.0, "total_amount": 12.0, "DOLocationID": 1}
    rows = [
        usual | {"PULocationID": zone, "tpep_pickup_datetime": at, "tpep_dropoff_datetime": at + timedelta(minutes=9), "batch_month": month}
        for zone, at in pickups
    ]
    filled = [tuple(r.get(f.name) for f in RAW_TRIP_SCHEMA) for r in rows]
    spark.createDataFrame(filled, RAW_TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_a_restart_neither_loses_nor_repeats_an_alert(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")
    day = lambda month, d, h=0: datetime(2016, month, d, h)
    found = lambda: sorted((r.zone_id, r.idle_since) for r in run_idle_zone_alerts(spark, landing, root, 1).collect())
    # Zone 1 falls silent for good, zone 2 over the turn of the month, zone 3 comes back just in time.
    january = [(1, day(1, 5)), (2, day(1, 31, 12)), (3, day(1, 31, 20)), (9, day(1, 31, 23)), (9, day(1, 31, 1))]
    _month(spark, landing, "2016-01", january)
    assert found() == [(1, day(1, 5))]
    assert found() == [(1, day(1, 5))]
    february = [(2, day(2, 1, 12)), (3, day(2, 1, 19)), (9, day(2, 1, 22)), (1, day(1, 20))]
    _month(spark, landing, "2016-02", february)
    assert found() == [(1, day(1, 5)), (2, day(1, 31, 12))]
