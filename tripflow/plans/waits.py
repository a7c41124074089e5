"""How long free cabs wait for their next fare.

Trips name no cab, so the free cabs of a zone form a queue: a drop-off adds one, a pickup
hires the one that has waited longest, and a cab leaves unhired after a while. Number a
zone's drop-offs in order; the queue is then known by the number of its head. If a pickup
finds ``expired`` cabs gone and ``freed`` cabs added so far, the head moves to
``min(max(head, expired) + 1, freed)``. Such steps combine into one of the same form, so
blocks of weeks are worked through side by side: first each block's combined step, then
the head at every block's start, then the hires.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timekeys import wall_micros
from tripflow.operators.clean import DROPOFF, PICKUP
from tripflow.plans.inputs import valid_trips

_HOUR = 3_600_000_000
# A block has one row per instant at most, so its size is bounded however busy the zone is.
BLOCK = 28 * 24 * _HOUR


def _heads(head: int, expired: np.ndarray, freed: np.ndarray, pickups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end number of the cabs hired at each instant with pickups, from ``head`` on."""
    first, end = [], []
    for gone, added, wanted in zip(expired.tolist(), freed.tolist(), pickups.tolist(), strict=True):
        head = max(head, gone)
        first.append(head)
        head = min(head + wanted, added)
        end.append(head)
    return np.array(first, dtype=np.int64), np.array(end, dtype=np.int64)


class _Queue:
    """One zone's instants within a block, and the drop-offs before it whose cabs may still wait."""

    def __init__(self, rows: pa.Table, reach: int, length: int):
        self.zone_id, self.block = (rows.column(c)[0].as_py() for c in ("zone_id", "block"))
        start = self.block * length
        at = rows.column("at").to_numpy()
        order = np.argsort(at)
        at, drops, pickups = at[order], rows.column("dropoffs").to_numpy()[order], rows.column("pickups").to_numpy()[order]
        self.times, self.counts = at[drops > 0], drops[drops > 0]
        self.numbers = np.concatenate([[0], np.cumsum(self.counts)])
        hires = (pickups > 0) & (at >= start)
        self.at, self.pickups = at[hires], pickups[hires]
        self.expired, self.freed = self.before(self.at - reach), self.before(self.at + 1)
        self.carried_in = int(self.before(start))
        # Cabs that the next block does not know any more.
        self.forgotten = int(self.before(start + length - reach))

    def before(self, time: np.ndarray | int) -> np.ndarray:
        """How many cabs were freed before ``time``."""
        return self.numbers[np.searchsorted(self.times, time)]

    def head_after(self, head: int) -> int:
        _, end = _heads(head, self.expired, self.freed, self.pickups)
        return int(end[-1]) if len(end) else head

    def hires(self, head: int) -> pa.Table:
        """Hired cabs and their total wait per hour in which they became free."""
        first, end = _heads(head, self.expired, self.freed, self.pickups)
        # Cut the hires where another drop-off instant begins.
        cuts = np.unique(np.concatenate([self.numbers, first, end]))
        low, count = cuts[:-1], np.diff(cuts)
        hire = np.searchsorted(end, low, side="right")
        taken = hire < len(end)
        low, count, hire = low[taken], count[taken], hire[taken]
        taken = first[hire] <= low
        low, count, hire = low[taken], count[taken], hire[taken]
        freed_at = self.times[np.searchsorted(self.numbers, low, side="right") - 1]
        hour, hired, waited = freed_at // _HOUR % 24, np.zeros(24, dtype=np.int64), np.zeros(24, dtype=np.int64)
        np.add.at(hired, hour, count)
        np.add.at(waited, hour, (self.at[hire] - freed_at) * count)
        hour = np.flatnonzero(hired)
        return pa.table(
            {"zone_id": np.full(len(hour), self.zone_id), "hour": hour, "hired": hired[hour], "waited": waited[hour]}
        )


def queue_waits(trips: DataFrame, minutes: int, block: int = BLOCK) -> DataFrame:
    """Cabs freed and hired per zone and hour of day of the drop-off, with the mean wait of the hired ones.

    A cab waits for at most ``minutes``, both ends included; at one instant drop-offs come first.
    ``block`` is the length of the blocks in microseconds; it does not change the result.
    """
    reach = int(minutes) * 60_000_000
    event = [
        F.struct(F.col(zone).alias("zone_id"), wall_micros(time).alias("at"), F.lit(d).alias("dropoffs"), F.lit(p).alias("pickups"))
        for zone, time, d, p in (("DOLocationID", DROPOFF, 1, 0), ("PULocationID", PICKUP, 0, 1))
    ]
    events = trips.select(F.inline(F.array(*event)))
    instants = events.groupBy("zone_id", "at").agg(F.sum("dropoffs").alias("dropoffs"), F.sum("pickups").alias("pickups"))
    # A block also gets the drop-offs from which a cab may still wait when it begins.
    last = F.when(F.col("dropoffs") > 0, F.col("at") + reach).otherwise(F.col("at"))
    blocks = F.sequence(F.floor(F.col("at") / block), F.floor(last / block))
    dealt = instants.withColumn("block", F.explode(blocks))

    def combine(rows: pa.Table) -> pa.Table:
        queue = _Queue(rows, reach, block)
        low, high = queue.head_after(0), queue.head_after(queue.carried_in)
        row = {"zone_id": queue.zone_id, "block": queue.block, "pickups": int(queue.pickups.sum())}
        return pa.Table.from_pylist([row | {"low": low, "high": high, "forgotten": queue.forgotten}])

    # A fixed number of partitions, as Spark would join small ones and leave all the work to one task.
    tasks = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = dealt.repartition(tasks, "zone_id", "block")
    steps = dealt.groupBy("zone_id", "block").applyInArrow(
        combine, "zone_id long, block long, pickups long, low long, high long, forgotten long"
    )
    # One row per zone and block: a few dozen for each zone and year.
    ordered = steps.groupBy("zone_id").agg(F.array_sort(F.collect_list(F.struct("block", "pickups", "low", "high", "forgotten"))).alias("steps"))
    heads = F.expr(
        """aggregate(steps, named_struct('head', 0L, 'starts', cast(array() AS array<struct<block: bigint, head: bigint>>)),
             (held, s) -> named_struct(
               'head', greatest(least(greatest(held.head + s.pickups, s.low), s.high) - s.forgotten, 0L),
               'starts', concat(held.starts, array(named_struct('block', s.block, 'head', held.head)))),
             held -> held.starts)"""
    )
    starts = ordered.select("zone_id", F.inline(heads))

    def hire(rows: pa.Table) -> pa.Table:
        return _Queue(rows, reach, block).hires(rows.column("head")[0].as_py())

    hired = dealt.join(starts, ["zone_id", "block"]).groupBy("zone_id", "block").applyInArrow(
        hire, "zone_id long, hour long, hired long, waited long"
    )
    hour = F.floor(F.col("at") / _HOUR) % 24
    freed = instants.where("dropoffs > 0").select("zone_id", F.pmod(hour, F.lit(24)).alias("hour"), F.col("dropoffs").alias("cabs"))
    parts = freed.withColumns({"hired": F.lit(0), "waited": F.lit(0)}).unionByName(hired.withColumn("cabs", F.lit(0)))
    totals = parts.groupBy("zone_id", "hour").agg(*[F.sum(c).alias(c) for c in ("cabs", "hired", "waited")])
    return totals.select(
        "zone_id",
        F.col("hour").cast("int").alias("hour_of_day"),
        "cabs",
        "hired",
        F.when(F.col("hired") > 0, F.col("waited") / F.col("hired") / 60e6).alias("avg_wait_minutes"),
    )


def cab_wait_times(spark: SparkSession, tables_dir: str, minutes: int = 60) -> DataFrame:
    """Waits of free cabs per zone and hour of day, over the valid trips of all months."""
    return queue_waits(valid_trips(spark, tables_dir), minutes)
