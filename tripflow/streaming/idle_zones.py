"""Alerts for zones without pickups, raised while trips stream in.

Trips arrive month after month, in any order within a month, and each micro-batch holds
whole months. What the stream keeps of the past is one row per zone: its last pickup,
and whether an alert has gone out for it. Every micro-batch writes that state and its
alerts into folders of its own, so a batch that runs again after a stop replaces its
results and repeats no alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tripflow.functions import hour_bucket, month_key
from tripflow.operators.clean import PICKUP, clean_trips
from tripflow.streaming.trips import EPOCH, read_batch_folders, read_trip_stream, write_batch_folder

_SPANS = "zone_id long, first timestamp_ntz, last timestamp_ntz, alerted boolean"
ALERTS = (
    StructType().add("zone_id", "long").add("idle_since", TimestampNTZType()).add("alert_at", TimestampNTZType())
)


def busy_hours(trips: DataFrame) -> DataFrame:
    """First and last valid pickup per zone and hour; trips delivered with another month's file don't count."""
    counted = clean_trips(trips).where(month_key(PICKUP) == F.col("batch_month"))
    hours = counted.groupBy(F.col("PULocationID").alias("zone_id"), hour_bucket(PICKUP).alias("hour"))
    return hours.agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last")).select(
        "zone_id", "first", "last", F.lit(False).alias("alerted")
    )


def find_idle(spans: DataFrame, hours: int) -> DataFrame:
    """``spans`` with ``alert_at``, ``idle`` (no pickup before then) and ``newest`` (the zone's last span).

    A zone's newest pickup starts an idle spell once any zone has a pickup at or after ``alert_at``.
    """
    # As text, because a datetime would pass through the session's time zone.
    latest = spans.agg(F.max("last").cast("string")).first()[0]
    following = F.lead("first").over(Window.partitionBy("zone_id").orderBy("first", "last"))
    rows = spans.withColumn("next", following).withColumn("alert_at", F.col("last") + F.expr(f"INTERVAL {int(hours)} HOUR"))
    idle = F.coalesce("next", F.lit(latest).cast("timestamp_ntz")) >= F.col("alert_at")
    return rows.withColumn("idle", F.coalesce(idle, F.lit(False))).withColumn("newest", F.col("next").isNull())


def run_idle_zone_alerts(spark: SparkSession, landing: str, root: str, files_per_trigger: int, hours: int = 24) -> DataFrame:
    """Process all trips that have landed since the last run; returns every alert raised so far.

    State, alerts and progress are kept under ``root``, so a later call goes on from there.
    """

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        spans = busy_hours(batch)
        if batch_id > 0:
            spans = spans.unionByName(session.read.schema(_SPANS).parquet(f"{root}/zones/{EPOCH}={batch_id - 1}"))
        # At most one row per zone and hour, read three times below.
        write_batch_folder(spans, batch_id, f"{root}/hours")
        found = find_idle(session.read.schema(_SPANS).parquet(f"{root}/hours/{EPOCH}={batch_id}"), hours)
        alerts = found.where("idle and not alerted").select("zone_id", F.col("last").alias("idle_since"), "alert_at")
        write_batch_folder(alerts, batch_id, f"{root}/alerts")
        kept = found.where("newest").select("zone_id", F.col("last").alias("first"), "last", (F.col("alerted") | F.col("idle")).alias("alerted"))
        write_batch_folder(kept, batch_id, f"{root}/zones")

    stream = read_trip_stream(spark, landing, files_per_trigger)
    query = stream.writeStream.foreachBatch(follow).option("checkpointLocation", f"{root}/progress")
    query.trigger(availableNow=True).start().awaitTermination()
    return read_batch_folders(spark, f"{root}/alerts", ALERTS)
