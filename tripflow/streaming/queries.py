"""Streams over a trip table at rest: its rows arrive in a landing folder, file by file.

Use them to replay a table through the streaming jobs, for a first load or to compare them
with the batch jobs. The rows are not changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tripflow.plans.reference_sql import valid_trips_sql, with_ctes, with_valid
from tripflow.plans.trip_changes import APPLY_TRIP_CHANGES_SQL
from tripflow.sources.tables import read_table
from tripflow.sources.workspace import run_folder
from tripflow.streaming import idle_zones, jobs, trip_changes

LANDED_FILES = 6
# Most rows of a landed file, and most files of a micro-batch: a larger table gives more files and more
# micro-batches, so that what one task reads stays the same.
LANDED_ROWS = 1_000_000
FILES_PER_TRIGGER = 12


def partitions(spark: SparkSession) -> int:
    """State partitions for the staged streams: one per core of the session."""
    return spark.sparkContext.defaultParallelism


def stage_landing(
    spark: SparkSession, tables_dir: str, root: str, batches: int = 3, table: str = "raw_trips"
) -> tuple[str, int]:
    """Write ``table``, unchanged, as Parquet files; returns the folder and files per micro-batch.

    The files make ``batches`` micro-batches, or more where those would exceed ``FILES_PER_TRIGGER`` files.
    """
    rows = read_table(spark, tables_dir, table)
    files = max(LANDED_FILES, -(-rows.count() // LANDED_ROWS))
    landing = f"{root}/landing"
    rows.repartition(files).write.parquet(landing)
    return landing, min(-(-files // batches), FILES_PER_TRIGGER)


def stage_changes_in_order(spark: SparkSession, tables_dir: str, root: str) -> tuple[str, int]:
    """Write trip_changes quarter after quarter of ``changed_at``; returns the folder and files per quarter."""
    changes = read_table(spark, tables_dir, "trip_changes")
    quarter = F.date_trunc("quarter", "changed_at")
    quarters = sorted(r[0] for r in changes.select(quarter.cast("string")).distinct().collect())
    files = -(-changes.rdd.getNumPartitions() // max(1, len(quarters)))
    landing = f"{root}/landing"
    # An empty feed still needs its folder.
    changes.limit(0).write.parquet(landing)
    for start in quarters:
        changes.where(quarter.cast("string") == start).repartition(files).write.mode("append").parquet(landing)
    return landing, files


def stage_in_delivery_order(spark: SparkSession, tables_dir: str, root: str) -> tuple[str, int]:
    """Write raw_trips month after month, as the files were delivered; returns the folder and files per month.

    The file count follows the table's size. A trigger that takes one month's files at once
    sees no trip behind a watermark that its own month has set.
    """
    trips = read_table(spark, tables_dir, "raw_trips")
    months = sorted(r[0] for r in trips.select("batch_month").distinct().collect())
    files = -(-trips.rdd.getNumPartitions() // max(1, len(months)))
    landing = f"{root}/landing"
    for month in months:
        trips.filter(trips.batch_month == month).repartition(files).write.mode("append").parquet(landing)
    return landing, files


def stream_clean_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_clean_trips")
    landing, files = stage_landing(spark, tables_dir, root)
    cleaned, _ = jobs.run_clean_stream(spark, landing, root, files, partitions(spark))
    return cleaned


def stream_zone_hour_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_zone_hour_rollup")
    landing, files = stage_landing(spark, tables_dir, root)
    return jobs.run_zone_hour_stream(spark, landing, root, files, partitions(spark))


def stream_restart_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_restart_after_stop")
    landing, files = stage_landing(spark, tables_dir, root, batches=6)
    return jobs.run_zone_hour_stream_with_stops(spark, landing, root, stop_after_batches=1, stops=2,
                                                files_per_trigger=files, partitions=partitions(spark))


def stream_dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_dedupe_trips")
    landing, files = stage_landing(spark, tables_dir, root)
    return jobs.run_dedupe_stream(spark, landing, root, files, partitions(spark))


def stream_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_daily_totals")
    landing, files = stage_landing(spark, tables_dir, root)
    return jobs.run_daily_totals_stream(spark, landing, root, files, partitions(spark))


def stream_watermark_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_watermark_late_trips")
    landing, files = stage_in_delivery_order(spark, tables_dir, root)
    return jobs.run_watermarked_stream(spark, landing, root, "2 hours", files, partitions(spark))


def stream_idle_zone_alerts(spark: SparkSession, tables_dir: str, hours: int = 24) -> DataFrame:
    """One alert per idle spell of a zone, raised month by month as the trips arrive."""
    root = run_folder(spark, "stream_idle_zone_alerts")
    landing, files = stage_in_delivery_order(spark, tables_dir, root)
    return idle_zones.run_idle_zone_alerts(spark, landing, root, files, hours)


def stream_fare_corrections(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each correction of a trip record beside its first report, if at most ``days`` lie between them."""
    root = run_folder(spark, "stream_fare_corrections")
    landing, files = stage_changes_in_order(spark, tables_dir, root)
    return trip_changes.run_fare_corrections(spark, landing, root, files, partitions(spark), days)


def stream_corrected_zone_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hour metrics of the change feed's current trips, kept right through corrections and withdrawals."""
    root = run_folder(spark, "stream_corrected_zone_hours")
    landing, files = stage_landing(spark, tables_dir, root, table="trip_changes")
    return trip_changes.run_corrected_zone_hours(spark, landing, root, files, partitions(spark))

_ZONE_HOURS_SQL = """
SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_datetime,
       count(*) AS trip_count,
       CAST((2 * sum(CAST(round(fare_amount * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_fare_amount,
       CAST((2 * sum(CAST(round(trip_distance * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_trip_distance,
       CAST((2 * sum(CAST(round(trip_duration_minutes * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_trip_duration
FROM valid GROUP BY 1, 2
"""

STREAM_ZONE_HOUR_ROLLUP_SQL = with_valid(_ZONE_HOURS_SQL)

STREAM_RESTART_AFTER_STOP_SQL = STREAM_ZONE_HOUR_ROLLUP_SQL

STREAM_DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM raw_trips"

STREAM_DAILY_TOTALS_SQL = with_valid("""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, count(*) AS trips,
       CAST(CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS fare_revenue
FROM valid GROUP BY 1
""")

STREAM_IDLE_ZONE_ALERTS_SQL = with_valid(
    """
SELECT zone_id, t AS idle_since, t + INTERVAL 24 HOUR AS alert_at
FROM (SELECT *, lead(t) OVER (PARTITION BY zone_id ORDER BY t) AS next FROM pickups) p
WHERE next >= t + INTERVAL 24 HOUR OR (next IS NULL AND t + INTERVAL 24 HOUR <= (SELECT max(t) FROM pickups))
""",
    pickups="""SELECT DISTINCT PULocationID AS zone_id, tpep_pickup_datetime AS t FROM valid
WHERE strftime(tpep_pickup_datetime, '%Y-%m') = batch_month""",
)

STREAM_FARE_CORRECTIONS_SQL = """
SELECT n.record_id, n.change_id AS new_change_id, f.change_id AS fix_change_id, n.fare_amount AS fare_before,
       f.fare_amount AS fare_after, n.PULocationID IS DISTINCT FROM f.PULocationID AS moved
FROM (SELECT DISTINCT * FROM trip_changes WHERE op = 'new') n
JOIN (SELECT DISTINCT * FROM trip_changes WHERE op = 'fix') f
  ON f.record_id = n.record_id AND f.changed_at BETWEEN n.changed_at AND n.changed_at + INTERVAL 30 DAY
"""

STREAM_CORRECTED_ZONE_HOURS_SQL = with_ctes(
    _ZONE_HOURS_SQL,
    trips=f"SELECT *, NULL AS RatecodeID, NULL AS batch_month FROM ({APPLY_TRIP_CHANGES_SQL}) t",
    valid=valid_trips_sql("trips"),
)
