import random
from collections import defaultdict, deque
from datetime import datetime, timedelta

import pytest

from tripflow.plans import travel_times, waits
from tripflow.plans.inputs import valid_trips

TRIP = "PULocationID long, DOLocationID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"


def _queue_by_hand(trips, minutes):
    """Follow every cab: (cabs, hired, mean wait) per zone and hour of day."""
    events = [(t[3], 0, t[1]) for t in trips] + [(t[2], 1, t[0]) for t in trips]
    queues, found = defaultdict(deque), defaultdict(lambda: [0, 0, 0.0])
    for at, is_pickup, zone in sorted(events):
        queue = queues[zone]
        if not is_pickup:
            queue.append(at)
            found[zone, at.hour][0] += 1
            continue
        while queue and at - queue[0] > timedelta(minutes=minutes):
            queue.popleft()
        if queue:
            freed = queue.popleft()
            found[zone, freed.hour][1] += 1
            found[zone, freed.hour][2] += (at - freed).total_seconds() / 60
    return {k: (cabs, hired, wait / hired if hired else None) for k, (cabs, hired, wait) in found.items()}


def _check(df, trips, minutes):
    got = {(r.zone_id, r.hour_of_day): r[2:] for r in df.collect()}
    want = _queue_by_hand(trips, minutes)
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in want.items()}
    assert {k: v[2] for k, v in got.items()} == {k: pytest.approx(v[2], abs=1e-9) for k, v in want.items()}


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_waits_equal_following_every_cab(spark, scale, request):
    tables = request.getfixturevalue(scale)
    trips = [tuple(r) for r in valid_trips(spark, tables).select(*[c.split()[0] for c in TRIP.split(", ")]).collect()]
    _check(waits.cab_wait_times(spark, tables), trips, 60)


@pytest.mark.parametrize("minutes", [0, 7, 60])
def test_queues_go_on_over_the_ends_of_blocks(spark, minutes):
    rng, trips = random.Random(minutes), []
    for _ in range(600):
        start = datetime(2016, 3, 1, 22) + timedelta(seconds=rng.choice([30, 60, 0.5]) * rng.randrange(400))
        trips.append((rng.choice([1, 1, 2]), rng.choice([1, 1, 2]), start, start + timedelta(minutes=rng.choice([1, 5, 33]))))
    # Blocks of ten minutes, so that cabs wait over several of them.
    _check(waits.queue_waits(spark.createDataFrame(trips, TRIP), minutes, block=600_000_000), trips, minutes)


def _times_by_hand(trips, min_trips):
    durations = defaultdict(list)
    for start, end, minutes in trips:
        if start != end:
            durations[start, end].append(minutes)
    middle = lambda v: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2
    direct = {pair: middle(v) for pair, v in durations.items() if len(v) >= min_trips}
    best, zones = dict(direct), {z for pair in direct for z in pair}
    for via in zones:
        for a in zones:
            for b in zones:
                if a != b and (a, via) in best and (via, b) in best:
                    best[a, b] = min(best.get((a, b), 1e9), best[a, via] + best[via, b])
    return {p: (pytest.approx(direct.get(p, t)), p in direct, len(durations.get(p, []))) for p, t in best.items()}


@pytest.mark.parametrize("scale, min_trips", [("tiny", 5), ("tiny", 2), ("odd", 1)])
def test_travel_times_equal_trying_every_chain(spark, scale, min_trips, request):
    tables = request.getfixturevalue(scale)
    trips = valid_trips(spark, tables).select("PULocationID", "DOLocationID", "trip_duration_minutes").collect()
    got = {tuple(r[:2]): tuple(r[2:]) for r in travel_times.zone_travel_times(spark, tables, min_trips).collect()}
    want = _times_by_hand(trips, min_trips)
    assert got == want
