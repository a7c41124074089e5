"""Streaming jobs run over a landing folder until every file that has arrived is processed.

Each job takes the landing folder (where raw trip files arrive) and a work
folder for its sinks and checkpoint, runs with ``availableNow`` (all
available files, in micro-batches of ``files_per_trigger`` files, then stop)
and returns the sink's current contents. Starting the same job again with
the same work folder picks up only files that arrived since. Stateful jobs
keep their state in RocksDB (on executor disk, checkpointed with the
offsets), since deduplication state grows with the number of distinct records.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tripflow.streaming.trips import (
    read_batch_folders,
    read_change_log,
    read_file_sink,
    read_trip_stream,
    start_clean_stream,
    start_daily_totals_stream,
    start_dedupe_stream,
    start_far_ahead_stream,
    start_watermarked_stream,
    start_zone_hour_stream,
    use_disk_backed_state,
)
from tripflow.sources.tables import RAW_TRIP_SCHEMA

log = logging.getLogger("tripflow")

CLEANED_SCHEMA = T.StructType(
    [f for f in RAW_TRIP_SCHEMA.fields if f.name.lower() not in {
        "store_and_fwd_flag", "extra", "mta_tax", "improvement_surcharge",
        "congestion_surcharge", "airport_fee", "batch_month"}]
    + [T.StructField("batch_month", T.StringType()), T.StructField("trip_duration_minutes", T.DoubleType())]
)
QUARANTINE_SCHEMA = T.StructType([*RAW_TRIP_SCHEMA.fields, T.StructField("reason", T.StringType())])
ZONE_HOUR_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("pickup_datetime", T.TimestampNTZType()),
    T.StructField("trip_count", T.LongType()),
    T.StructField("avg_fare_amount", T.DoubleType()),
    T.StructField("avg_trip_distance", T.DoubleType()),
    T.StructField("avg_trip_duration", T.DoubleType()),
])
DAILY_TOTALS_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("trips", T.LongType()),
    T.StructField("fare_revenue", T.DecimalType(38, 2)),
])


@contextmanager
def state_partitions(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Start streams inside this block with ``partitions`` shuffle (and state) partitions.

    A stream fixes its state partition count when it first starts and keeps
    it in its checkpoint; each stream runs on its own copy of the session,
    so the setting is restored as soon as the block ends.
    """
    if partitions is None:
        yield
        return
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_clean_stream(spark: SparkSession, landing: str, root: str,
                     files_per_trigger: int = 1, partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean all arrived files; returns (cleaned rows, quarantined rows with reasons)."""
    with state_partitions(spark, partitions):
        query = start_clean_stream(read_trip_stream(spark, landing, files_per_trigger),
                                   f"{root}/cleaned", f"{root}/quarantine", f"{root}/checkpoint")
    query.awaitTermination()
    cleaned = read_batch_folders(spark, f"{root}/cleaned", CLEANED_SCHEMA)
    quarantined = read_batch_folders(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)
    return cleaned, quarantined


def run_zone_hour_stream(spark: SparkSession, landing: str, root: str,
                         files_per_trigger: int = 1, partitions: int | None = None) -> DataFrame:
    """Zone-hour metrics over all arrived files, maintained incrementally."""
    use_disk_backed_state(spark)
    with state_partitions(spark, partitions):
        query = start_zone_hour_stream(read_trip_stream(spark, landing, files_per_trigger),
                                       f"{root}/zone_hours", f"{root}/checkpoint")
    query.awaitTermination()
    return read_change_log(spark, f"{root}/zone_hours", ["zone_id", "pickup_datetime"], ZONE_HOUR_SCHEMA)


def run_zone_hour_stream_with_stops(spark: SparkSession, landing: str, root: str,
                                    stop_after_batches: int = 2, stops: int = 1,
                                    files_per_trigger: int = 1, timeout_s: float = 600.0, partitions: int | None = None) -> DataFrame:
    """The zone-hour stream stopped ``stops`` times mid-run and restarted from its checkpoint.

    Each interrupted run is stopped as soon as it has completed
    ``stop_after_batches`` micro-batches (possibly while the next one is being
    written); the last run finishes the available files. The sink ends the
    same as after one uninterrupted run.
    """
    use_disk_backed_state(spark)
    sink, checkpoint = f"{root}/zone_hours", f"{root}/checkpoint"
    for attempt in range(stops):
        with state_partitions(spark, partitions):
            query = start_zone_hour_stream(read_trip_stream(spark, landing, files_per_trigger), sink,
                                           checkpoint, available_now=False)
        deadline = time.monotonic() + timeout_s
        while query.isActive and time.monotonic() < deadline:
            done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(done) >= stop_after_batches:
                break
            time.sleep(0.2)
        query.stop()
        log.info("zone-hour stream: stop %d after %d batches", attempt + 1, len(query.recentProgress))
    with state_partitions(spark, partitions):
        query = start_zone_hour_stream(read_trip_stream(spark, landing, files_per_trigger), sink, checkpoint)
    query.awaitTermination()
    return read_change_log(spark, sink, ["zone_id", "pickup_datetime"], ZONE_HOUR_SCHEMA)


def run_daily_totals_stream(spark: SparkSession, landing: str, root: str,
                            files_per_trigger: int = 1, partitions: int | None = None) -> DataFrame:
    """Running per-day trips and fare revenue over all arrived files."""
    use_disk_backed_state(spark)
    with state_partitions(spark, partitions):
        query = start_daily_totals_stream(read_trip_stream(spark, landing, files_per_trigger),
                                          f"{root}/daily", f"{root}/checkpoint")
    query.awaitTermination()
    return read_change_log(spark, f"{root}/daily", ["day"], DAILY_TOTALS_SCHEMA)


def run_dedupe_stream(spark: SparkSession, landing: str, root: str, files_per_trigger: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Each distinct raw record among all arrived files, passed on once."""
    use_disk_backed_state(spark)
    with state_partitions(spark, partitions):
        query = start_dedupe_stream(read_trip_stream(spark, landing, files_per_trigger),
                                    f"{root}/distinct", f"{root}/checkpoint")
    query.awaitTermination()
    return read_file_sink(spark, f"{root}/distinct").select(*RAW_TRIP_SCHEMA.fieldNames())


def run_watermarked_stream(spark: SparkSession, landing: str, root: str, lateness: str = "2 hours",
                           files_per_trigger: int = 1, partitions: int | None = None) -> DataFrame:
    """Zone-hours finalised so far under the lateness allowance (later trips dropped).

    Trips dated far ahead of their delivery are kept under ``root/far_ahead``.
    """
    use_disk_backed_state(spark)
    with state_partitions(spark, partitions):
        query = start_watermarked_stream(read_trip_stream(spark, landing, files_per_trigger),
                                         f"{root}/final", f"{root}/checkpoint", lateness)
        aside = start_far_ahead_stream(read_trip_stream(spark, landing, files_per_trigger),
                                       f"{root}/far_ahead", f"{root}/far_ahead_checkpoint")
    query.awaitTermination()
    aside.awaitTermination()
    return read_file_sink(spark, f"{root}/final")
