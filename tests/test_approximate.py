import pytest

from tests.oracle import duckdb_rows
from tripflow.plans import approximate, reports
from tripflow.plans.inputs import valid_trips
from tripflow.plans.reference_sql import with_valid


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_distinct_pairs_within_five_percent(spark, scale, request):
    tables = request.getfixturevalue(scale)
    _, exact = duckdb_rows(tables, with_valid(
        "SELECT batch_month, count(DISTINCT (PULocationID, DOLocationID)), count(*) FROM valid GROUP BY 1"))
    got = {r.batch_month: r for r in approximate.approx_distinct_od_pairs(spark, tables).collect()}
    assert set(got) == {m for m, _, _ in exact}
    for month, pairs, trips in exact:
        assert abs(got[month].distinct_pairs - pairs) <= 0.05 * pairs
        assert got[month].trips == trips


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_top_zones_meet_error_bounds(spark, scale, request):
    tables = request.getfixturevalue(scale)
    trips = valid_trips(spark, tables)
    n = trips.count()
    exact = {r[0]: r[1] for r in trips.groupBy("PULocationID").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    rows = approximate.approx_top_zones(spark, tables).collect()
    assert len(rows) == min(10, len(exact))
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    returned = {r.zone_id for r in rows}
    for r in rows:
        assert abs(r.trips_estimate - exact[r.zone_id]) <= 0.001 * n
        assert exact[r.zone_id] >= tenth - 0.002 * n
    for zone, count in exact.items():
        if count > tenth + 0.002 * n:
            assert zone in returned


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_fare_quantiles_rank_error(spark, scale, request):
    tables = request.getfixturevalue(scale)
    fares = valid_trips(spark, tables).select("PULocationID", "fare_amount").toPandas()
    result = approximate.approx_zone_fare_quantiles(spark, tables).toPandas()
    assert len(result) == fares.PULocationID.nunique()
    for row in result.itertuples():
        values = fares.fare_amount[fares.PULocationID == row.zone_id]
        n = len(values)
        assert row.trips == n
        for p, v in ((0.5, row.fare_p50), (0.9, row.fare_p90)):
            assert v in set(values)
            assert (values <= v).sum() >= (p - 0.01) * n
            assert (values >= v).sum() >= (1 - p - 0.01) * n


def test_approx_outliers_follow_rule(spark, tiny):
    approx = approximate.approx_zone_hour_outliers(spark, tiny)
    for r in approx.collect():
        iqr = r.q3 - r.q1
        if r.direction == "low":
            assert r.trip_count < r.q1 - 1.5 * iqr
        else:
            assert r.trip_count > r.q3 + 1.5 * iqr
    exact = reports.zone_hour_outliers(spark, tiny)
    assert approx.columns == exact.columns


def test_od_travel_times_rank_error(spark, odd):
    trips = valid_trips(spark, odd).selectExpr(
        "PULocationID AS pu", "DOLocationID AS do", "hour(tpep_pickup_datetime) AS h",
        "trip_duration_minutes AS d").toPandas()
    result = approximate.od_travel_times(spark, odd).toPandas()
    assert len(result) == len(trips.groupby(["pu", "do", "h"]))
    groups = {key: g.d for key, g in trips.groupby(["pu", "do", "h"])}
    for row in result.itertuples():
        values = groups[(row.pu_zone_id, row.do_zone_id, row.hour_of_day)]
        n = len(values)
        assert row.trips == n
        for p, v in ((0.5, row.duration_p50), (0.9, row.duration_p90)):
            assert v in set(values)
            assert (values <= v).sum() >= (p - 0.01) * n and (values >= v).sum() >= (1 - p - 0.01) * n
