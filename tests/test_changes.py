import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql, duckdb_rows
from tripflow.operators.segments import best_runs
from tripflow.plans import approximate, deliveries, shifts
from tripflow.plans.inputs import valid_trips
from tripflow.plans.reference_sql import with_valid
from tripflow.sources.tables import read_raw_trips


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_redelivery_changes_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(deliveries.redelivery_changes(spark, tables), tables, deliveries.REDELIVERY_CHANGES_SQL)


def test_same_delivery_has_no_changes_and_repeats_count(spark, odd):
    trips = read_raw_trips(spark, odd)
    assert deliveries.row_changes(trips, trips.orderBy(F.rand(1))).count() == 0
    one = spark.createDataFrame(trips.limit(1).collect(), trips.schema)
    (change,) = deliveries.row_changes(one.union(one), one).collect()
    assert (change.rows_lost, change.rows_gained) == (1, 0)


def test_swapped_nulls_are_a_change(spark):
    columns = "batch_month string, PULocationID long, tpep_pickup_datetime timestamp_ntz, a double, b double"
    before, now = (spark.createDataFrame([("2016-01", 1, None, *x)], columns) for x in ((None, 1.0), (1.0, None)))
    assert [r[:] for r in deliveries.row_changes(before, now).collect()] == [("2016-01", 1, None, 1, 1)]


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_pair_turnover_is_within_its_error(spark, scale, request):
    tables = request.getfixturevalue(scale)
    _, rows = duckdb_rows(tables, with_valid("SELECT DISTINCT batch_month, PULocationID, DOLocationID FROM valid"))
    pairs = {month: {r[1:] for r in group} for month, group in itertools.groupby(sorted(rows), key=lambda r: r[0])}
    got = approximate.zone_pair_turnover(spark, tables).orderBy("batch_month").collect()
    assert [r.batch_month for r in got] == sorted(pairs)
    before = None
    for r in got:
        now = pairs[r.batch_month]
        error = 0.05 * len(now | (before or set()))
        assert abs(r.pairs - len(now)) <= error
        if before is None:
            assert (r.new_pairs, r.lost_pairs) == (None, None)
        else:
            assert abs(r.new_pairs - len(now - before)) <= error and abs(r.lost_pairs - len(before - now)) <= error
        before = now


def _splits(size, shortest):
    yield [0]
    for first in range(shortest, size - shortest + 1):
        yield from ([0, *(first + s for s in rest)] for rest in _splits(size - first, shortest))


def test_runs_match_trying_every_split():
    rng = random.Random(6)
    for _ in range(60):
        values = [rng.choice([0, 0, 3, 10]) + rng.randint(0, 2) for _ in range(rng.randint(1, 15))]
        cost = rng.choice([0, 1, 5.5, 40])

        def total(starts):
            parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
            return sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + cost for p in parts)

        splits = list(_splits(len(values), 3))
        least = min(map(total, splits))
        want = min((s for s in splits if total(s) <= least * (1 + 1e-9) + 1e-9), key=lambda s: (len(s), s))
        assert best_runs(values, 3, cost) == want


def test_planted_shifts_are_found(spark):
    series = [(1, [100 + i % 3 for i in range(20)] + [300 + i % 3 for i in range(31)]), (2, [5] * 51), (3, [0] * 25 + [900] + [0] * 25)]
    got = shifts.level_shifts(spark.createDataFrame(series, "zone_id long, trips array<long>")).collect()
    assert [(r.zone_id, r.week) for r in got] == [(1, date(2016, 5, 23))]
    assert got[0].before == pytest.approx(101, abs=0.1) and got[0].after == pytest.approx(301, abs=0.1)


def test_weekly_series_count_each_trip_of_the_full_weeks(spark, tiny):
    rows = shifts.demand_change_points(spark, tiny).collect()
    zones = {r[0] for r in valid_trips(spark, tiny).select("PULocationID").distinct().collect()}
    assert rows and {r.zone_id for r in rows} <= zones
    assert all(r.week.weekday() == 0 and r.before != r.after for r in rows)
