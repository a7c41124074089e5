import random
from collections import Counter
from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests.oracle import assert_matches_sql, normalise
from tripflow.plans import trip_changes as batch
from tripflow.sources.tables import TRIP_CHANGE_SCHEMA, read_table
from tripflow.streaming import queries
from tripflow.streaming import trip_changes as streams


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_jobs_match_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(batch.apply_trip_changes(spark, tables), tables, batch.APPLY_TRIP_CHANGES_SQL)
    assert_matches_sql(queries.stream_fare_corrections(spark, tables), tables, queries.STREAM_FARE_CORRECTIONS_SQL)
    assert_matches_sql(
        queries.stream_corrected_zone_hours(spark, tables), tables, queries.STREAM_CORRECTED_ZONE_HOURS_SQL
    )


def _messages(spark, *rows):
    """Made-up messages: (record, change, op, zone, fare), all about trips of one hour."""
    start = datetime(2016, 5, 1, 8, 10)
    usual = {"passenger_count": 1.0, "trip_distance": 2.0, "total_amount": 12.0, "DOLocationID": 1}
    usual |= {"tpep_pickup_datetime": start, "tpep_dropoff_datetime": start + timedelta(minutes=9)}
    filled = [
        usual | {"record_id": r, "change_id": c, "op": op, "changed_at": start, "PULocationID": zone, "fare_amount": fare}
        for r, c, op, zone, fare in rows
    ]
    return spark.createDataFrame([tuple(r.get(f.name) for f in TRIP_CHANGE_SCHEMA) for r in filled], TRIP_CHANGE_SCHEMA)


FIRST = [(1, 1, "new", 7, 5.0), (2, 1, "new", 7, 6.0), (3, 2, "fix", 8, 7.0), (4, 1, "new", 8, 9.0), (4, 1, "new", 9, 9.0)]
LATER = [(1, 2, "fix", 9, 5.5), (2, 3, "void", None, None), (2, 2, "fix", 7, 6.5), (3, 1, "new", 7, 1.0), (5, 1, "new", 9, float("nan"))]


def test_outdated_messages_change_nothing_in_later_runs(spark, tmp_path):
    folders = [str(tmp_path / name) for name in "abcd"]
    batch.apply_changes(_messages(spark, *FIRST), folders[0])
    assert {r.record_id for r in batch.read_contradictory(spark, folders[0]).collect()} == {4}
    batch.apply_changes(_messages(spark, *LATER), folders[1], folders[0])
    again = batch.apply_changes(_messages(spark, *FIRST, *LATER[2:]), folders[2], folders[1])
    at_once = batch.apply_changes(_messages(spark, *LATER, *FIRST), folders[3])
    assert normalise(again.collect()) == normalise(at_once.collect())
    assert {(r.record_id, r.change_id, r.PULocationID) for r in again.collect()} == {(1, 2, 9), (3, 2, 8), (5, 1, 9)}
    assert batch.read_contradictory(spark, folders[2]).count() == 2


def test_zone_hours_follow_corrections_over_restarts(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "run")

    def after(*rows):
        _messages(spark, *rows).coalesce(1).write.mode("append").parquet(landing)
        found = streams.run_corrected_zone_hours(spark, landing, root, partitions=2)
        return {r.zone_id: (r.trip_count, r.avg_fare_amount) for r in found.collect()}

    assert after(*FIRST) == {7: (2, 5.5), 8: (1, 7.0)}
    assert after(*LATER) == {8: (1, 7.0), 9: (1, 5.5)}
    assert after(*FIRST, (4, 2, "fix", 8, 9.0)) == {8: (2, 8.0), 9: (1, 5.5)}


def test_zone_hours_do_not_depend_on_order(spark, tiny, tmp_path):
    rows = read_table(spark, tiny, "trip_changes").collect()
    random.Random(3).shuffle(rows)
    landing = str(tmp_path / "landing")
    spark.createDataFrame(rows, TRIP_CHANGE_SCHEMA).repartition(3).write.parquet(landing)
    found = streams.run_corrected_zone_hours(spark, landing, str(tmp_path / "run"), partitions=2)
    assert_matches_sql(found, tiny, queries.STREAM_CORRECTED_ZONE_HOURS_SQL)


class _State:
    """Stands in for the state of one group of records."""

    exists = False

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_follows_many_records():
    rng, state, seen, sums = random.Random(5), _State(), [], Counter()
    for _ in range(8):
        # Made-up messages: record, change, hash, zone, hour, trips and three sums; the hash tells the zone.
        ids = [(rng.randrange(40), rng.randrange(6), rng.randrange(3)) for _ in range(30)]
        rows = [(r, c, z, *((z, 9, 1, 5, 6, r) if z else (0,) * 6)) for r, c, z in ids]
        frames = [pd.DataFrame(part, columns=streams._HELD) for part in (rows[:10], rows[10:])]
        for changes in streams._follow((0,), iter(frames), state):
            for zone, _, trips, *_, total in changes.itertuples(index=False):
                sums.update({(zone, "trips"): trips, (zone, "total"): total})
        seen += ids
        want = Counter()
        for record in {r for r, _, _ in seen}:
            newest = max(c for r, c, _ in seen if r == record)
            zones = {z for r, c, z in seen if (r, c) == (record, newest)}
            if len(zones) == 1 and zones != {0}:
                want.update({(*zones, "trips"): 1, (*zones, "total"): record})
        assert {k: v for k, v in sums.items() if v} == {k: v for k, v in want.items() if v}
