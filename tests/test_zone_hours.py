import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.plans import zone_hours
from tripflow.plans.inputs import valid_trips

CASES = [
    (zone_hours.merge_late_trips, zone_hours.MERGE_LATE_TRIPS_SQL),
    (zone_hours.zone_hour_gaps, zone_hours.ZONE_HOUR_GAPS_SQL),
    (zone_hours.zone_hour_balance, zone_hours.ZONE_HOUR_BALANCE_SQL),
]


@pytest.mark.parametrize("scale", ["tiny", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_zone_hour_job_matches_sql(spark, scale, job, sql, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_every_trip_leaves_and_arrives_once(spark, odd):
    sums = zone_hours.zone_hour_balance(spark, odd).agg(F.sum("pickups"), F.sum("dropoffs"), F.sum("net_cabs")).first()
    trips = valid_trips(spark, odd).count()
    assert tuple(sums) == (trips, trips, 0)
