"""Streams over the feed of trip changes: fares before and after corrections, and zone-hours kept right.

Zone-hours are kept by taking back what a trip had added before it was changed. The stream
remembers a few numbers per trip record, many records to a state row, so that a micro-batch
costs a call per group of records instead of one per record. What it writes are signed sums per
zone-hour and micro-batch, in a folder that a repeated micro-batch replaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tripflow.functions import to_cents
from tripflow.functions.timekeys import wall_micros
from tripflow.operators.clean import DURATION, PICKUP, first_failed_rule, trip_duration_minutes
from tripflow.operators.rollup import AVERAGED, finish_means
from tripflow.plans.trip_changes import VOID
from tripflow.sources.tables import TRIP_CHANGE_SCHEMA
from tripflow.streaming.jobs import state_partitions
from tripflow.streaming.trips import use_disk_backed_state, write_batch_folder

_HOUR = 3_600_000_000


def read_change_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Messages about trip records from Parquet files arriving in ``landing``."""
    reader = spark.readStream.schema(TRIP_CHANGE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def message_hash() -> Column:
    """A hash of the whole message, equal for exact repeats; where NULLs stand counts."""
    names = TRIP_CHANGE_SCHEMA.fieldNames()
    return F.xxhash64(*[F.col(c).isNull() for c in names], *names)


# ---------------------------------------------------------------- fares before and after

CORRECTIONS = (
    "record_id long, new_change_id long, fix_change_id long, fare_before double, fare_after double, moved boolean"
)


def _reports(stream: DataFrame, op: str, lateness: str) -> DataFrame:
    """Distinct messages of one kind; a repeat has the same time, so it is forgotten with the watermark."""
    at = F.timestamp_micros(wall_micros("changed_at"))
    rows = stream.where(F.col("op") == op).select(
        "record_id", "change_id", "fare_amount", "PULocationID", at.alias("at"), message_hash().alias("hash")
    )
    return rows.withWatermark("at", lateness).dropDuplicates(["record_id", "change_id", "at", "hash"])


def fare_corrections(first: DataFrame, later: DataFrame, days: int = 30, lateness: str = "3 days") -> DataFrame:
    """Each correction in ``later`` with the first report of its record in ``first``, at most ``days`` older.

    Both are streams of messages that arrive at most ``lateness`` out of order; a report is
    dropped from the state once the watermark shows that no correction can reach it.
    """
    n, f = _reports(first, "new", lateness).alias("n"), _reports(later, "fix", lateness).alias("f")
    # Whole hours, so that a change of the session's clock within the span has no effect.
    latest = F.col("n.at") + F.expr(f"INTERVAL {24 * int(days)} HOURS")
    near = (F.col("f.at") >= F.col("n.at")) & (F.col("f.at") <= latest)
    return n.join(f, (F.col("n.record_id") == F.col("f.record_id")) & near).select(
        "n.record_id",
        F.col("n.change_id").alias("new_change_id"),
        F.col("f.change_id").alias("fix_change_id"),
        F.col("n.fare_amount").alias("fare_before"),
        F.col("f.fare_amount").alias("fare_after"),
        (~F.col("n.PULocationID").eqNullSafe(F.col("f.PULocationID"))).alias("moved"),
    )


def run_fare_corrections(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1, partitions: int | None = None, days: int = 30
) -> DataFrame:
    """Pairs among all messages that have landed, oldest files first; a later call goes on from there."""
    use_disk_backed_state(spark)
    with state_partitions(spark, partitions):
        pairs = fare_corrections(*[read_change_stream(spark, landing, files_per_trigger) for _ in range(2)], days)
        writer = pairs.writeStream.format("parquet").option("path", f"{root}/pairs")
        query = writer.option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(CORRECTIONS).parquet(f"{root}/pairs")


# ---------------------------------------------------------------- zone-hours

_SUMS = [f"_{name}_cents" for name in AVERAGED]
_PLACE = ["zone_id", "hour"]
# What a record adds to its zone-hour; ``trip_count`` is 0 for one that adds nothing.
_PART = [*_PLACE, "trip_count", *_SUMS]
_HELD = ["record_id", "change_id", "hash", *_PART]
_CHANGE = ", ".join(f"{c} long" for c in _PART)
# Groups that records are dealt into. A checkpoint holds for one number of groups only.
RECORD_GROUPS = 4096


def _parts(messages: DataFrame) -> DataFrame:
    """Each message reduced to what its record adds to a zone-hour from then on."""
    timed = messages.withColumn(DURATION, trip_duration_minutes())
    counted = first_failed_rule().isNull() & (F.col("op") != VOID)
    values = {"zone_id": F.col("PULocationID"), "hour": F.floor(wall_micros(PICKUP) / _HOUR), "trip_count": F.lit(1)}
    values |= {total: to_cents(source) for total, source in zip(_SUMS, AVERAGED.values(), strict=True)}
    parts = [F.when(counted, v).otherwise(0).cast("long").alias(c) for c, v in values.items()]
    return timed.select("record_id", "change_id", message_hash().alias("hash"), *parts)


def _newest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop outdated and repeated messages within each batch, so a record with very many sends few."""
    for frame in frames:
        newest = frame.groupby("record_id")["change_id"].transform("max")
        yield frame[frame["change_id"] == newest].drop_duplicates()


def _latest(rows: np.ndarray) -> np.ndarray:
    """One of ``rows`` per record, by record: its newest message, the first in order among equal ones.

    Contradictory newest messages add nothing until a newer one comes.
    """
    rows = rows[np.lexsort((~rows[:, 1], rows[:, 0]))]
    starts = np.flatnonzero(np.append(True, rows[1:, 0] != rows[:-1, 0]))
    first = np.repeat(starts, np.diff(starts, append=len(rows)))
    contradicts = (rows[:, 1] == rows[first, 1]) & (rows[:, 2] != rows[first, 2])
    latest = rows[starts]
    latest[np.isin(starts, first[contradicts]), 3:] = 0
    return latest


def _follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take back what the group's changed records had added, and add what their latest messages say."""
    held = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(_HELD))
    # What is held comes first, so that a repeated message leaves it as it is.
    now = _latest(np.concatenate([held, *[frame[_HELD].to_numpy(np.int64) for frame in frames]]))
    place = np.searchsorted(now[:, 0], held[:, 0])
    same = (now[place] == held).all(axis=1)
    if len(now) == len(held) and same.all():
        return
    state.update((now.tobytes(),))
    lost, gained = held[~same, 3:], np.delete(now, place[same], axis=0)[:, 3:]
    signs = np.array([1] * len(_PLACE) + [-1] * (len(_PART) - len(_PLACE)))
    changes = pd.DataFrame(np.concatenate([lost * signs, gained]), columns=_PART)
    yield changes[changes["trip_count"] != 0]


def read_corrected_zone_hours(spark: SparkSession, path: str) -> DataFrame:
    """Current zone-hours from the signed sums under ``path``; one that lost its last trip has no row."""
    changes = spark.read.schema(f"{_CHANGE}, epoch long").parquet(path)
    totals = changes.groupBy(*_PLACE).agg(*[F.sum(c).alias(c) for c in ["trip_count", *_SUMS]])
    start = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, cast(hour AS int))")
    return totals.where("trip_count > 0").select(
        "zone_id", start.alias("pickup_datetime"), "trip_count", *finish_means()
    )


def run_corrected_zone_hours(
    spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1, partitions: int | None = None
) -> DataFrame:
    """Zone-hour metrics of the current trips after all messages that have landed, in whatever order.

    No message is too late, so the state keeps a few numbers per record for good. A later call goes on from there.
    """
    use_disk_backed_state(spark)

    def add(changes: DataFrame, batch_id: int) -> None:
        sums = changes.groupBy(*_PLACE).agg(*[F.sum(c).alias(c) for c in ["trip_count", *_SUMS]])
        write_batch_folder(sums, batch_id, f"{root}/changes")

    parts = _parts(read_change_stream(spark, landing, files_per_trigger))
    with state_partitions(spark, partitions):
        changes = (
            parts.mapInPandas(_newest, parts.schema)
            .withColumn("group", F.pmod(F.xxhash64("record_id"), F.lit(RECORD_GROUPS)))
            .groupBy("group")
            .applyInPandasWithState(_follow, _CHANGE, "records binary", "update", GroupStateTimeout.NoTimeout)
        )
        writer = changes.writeStream.outputMode("update").foreachBatch(add)
        query = writer.option("checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()
    query.awaitTermination()
    return read_corrected_zone_hours(spark, f"{root}/changes")
