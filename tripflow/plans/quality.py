"""Data-quality jobs: rejected trips, rule violations, strays, repeats and drift.

They answer "what did cleaning throw away, and why", "which rows break the
month-reload assumptions", and "what does the warehouse hold more than once".
All of them are single aggregations (partial aggregation in every scan task)
followed, where needed, by a join of already aggregated, small sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import hour_bucket, in_month, month_key, month_start, validate_month
from tripflow.operators.clean import (
    PICKUP,
    RULES,
    clean_trips,
    label_trips,
    rule_failures,
)
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.operators.warehouse_rows import WAREHOUSE_COLUMNS, to_warehouse_rows
from tripflow.plans.backfill import surviving_backfill_rows
from tripflow.plans.inputs import valid_trips, warehouse_rows, zone_lookup
from tripflow.plans.reference_sql import (
    MONTH_ZONE_HOURS_SQL,
    ZONE_HOUR_METRICS_SQL,
    VALID_REDELIVERED_TRIPS_SQL,
    WAREHOUSE_ROWS_SQL,
    with_valid,
)
from tripflow.sources.lake import CLEANED, Lake, overwrite_partitions, replace_partitions
from tripflow.sources.tables import RAW_TRIP_COLUMNS, read_raw_trips, read_table
from tripflow.sources.workspace import run_folder

DEFAULT_MONTH = "2016-03"


def quarantine_invalid_trips(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every raw trip cleaning rejects, with the first rule it breaks.

    Written next to the cleaned layer (``trips-cleaned/quarantine``,
    partitioned by batch month) and returned read back.
    """
    lake = Lake(lake_root or run_folder(spark, "quarantine_invalid_trips"))
    path = f"{lake.layer(CLEANED)}/quarantine"
    raw = read_raw_trips(spark, tables_dir)
    rejected = label_trips(raw).filter(F.col("reason").isNotNull())
    replace_partitions(rejected, path, "batch_month",
                       lambda: overwrite_partitions(rejected, path, "batch_month"))
    back = spark.read.parquet(path)
    return back.select(*RAW_TRIP_COLUMNS, "reason")


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch month and rule: raw trips breaking the rule, and all raw trips of the month.

    A trip counts under every rule it breaks. One pass computes all seven
    counts; ``unpivot`` then turns the month row into one row per rule.
    """
    failures = rule_failures()
    per_month = read_raw_trips(spark, tables_dir).groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(failures[rule]).alias(rule) for rule in RULES],
    )
    long = per_month.unpivot(["batch_month", "total_rows"], list(RULES), "rule", "failed_rows")
    return long.select("batch_month", "rule", F.col("failed_rows").cast("bigint"), "total_rows")


def stray_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per (batch month, other pickup month): late and stray rows."""
    per_month = valid_trips(spark, tables_dir).groupBy("batch_month", month_start(PICKUP).alias("month")).agg(
        F.count(F.lit(1)).alias("trips"))
    counted = per_month.select("batch_month", month_key("month").alias("pickup_month"), "trips").filter(
        F.col("pickup_month") != F.col("batch_month"))
    return counted.withColumn("is_late", F.col("pickup_month") < F.col("batch_month"))


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch month: raw rows, cleaned rows and zone-hour rows, as each stage logs them.

    One scan: raw rows are grouped by (batch month, validity, zone, hour),
    a table no larger than twice the number of zone-hours, from which all
    three counts follow.
    """
    labelled = label_trips(read_raw_trips(spark, tables_dir)).select(
        "batch_month", F.col("reason").isNull().alias("valid"),
        "PULocationID", hour_bucket(PICKUP).alias("hour"))
    groups = labelled.groupBy("batch_month", "valid", "PULocationID", "hour").agg(
        F.count(F.lit(1)).alias("n"))
    return groups.groupBy("batch_month").agg(
        F.sum("n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("valid"), F.col("n"))), F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.count_if(F.col("valid")).alias("zone_hour_rows"),
    )


# Rows that one task groups at a time when whole trip records are the key.
GROUPED_ROWS = 500_000


def spread_rows(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` dealt evenly over tasks of about ``most`` rows or fewer, whatever their values.

    Rows that one task may hold stay where they are.
    """
    count = rows.count()
    if count <= most:
        return rows
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // most))
    return rows.withColumn("_row", F.monotonically_increasing_id()).repartition(tasks, "_row").drop("_row")


def dedupe_raw_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct raw trip record with its number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; the
    partial aggregate in each task collapses local repeats before the shuffle,
    so even a record repeated millions of times ships one row per task. Nearly
    all records are distinct and stay in a task's memory until its input ends,
    so more than ``GROUPED_ROWS`` rows are first spread evenly over tasks of about that many.
    """
    raw = read_raw_trips(spark, tables_dir)
    return spread_rows(raw, GROUPED_ROWS).groupBy(*RAW_TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def unmatched_zone_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone ids used by valid trips (as pickup or drop-off) that the zone lookup lacks."""
    trips = valid_trips(spark, tables_dir)
    by_role = trips.select(
        F.explode(F.array(
            F.struct(F.col("PULocationID").alias("zone_id"), F.lit("pickup").alias("role")),
            F.struct(F.col("DOLocationID").alias("zone_id"), F.lit("dropoff").alias("role")),
        )).alias("use")
    ).select("use.zone_id", "use.role")
    counted = by_role.groupBy("zone_id", "role").agg(F.count(F.lit(1)).alias("trips"))
    known = broadcast_if_small(
        zone_lookup(spark, tables_dir).select(F.col("zone_id").cast("bigint").alias("zone_id")))
    return counted.join(known, "zone_id", "left_anti").select("zone_id", "role", "trips")


def schema_drift_report(spark: SparkSession, tables_dir: str,
                        regular: str = "raw_trips", redelivered: str = "redelivered_trips") -> DataFrame:
    """Column-by-column comparison of the regular and re-delivered trip files' stored schemas.

    Only file footers are read. Names are compared ignoring case.
    """
    def fields(name: str) -> dict[str, tuple[str, str]]:
        schema = read_table(spark, tables_dir, name).schema
        return {f.name.lower(): (f.name, f.dataType.simpleString()) for f in schema.fields}

    left, right = fields(regular), fields(redelivered)
    rows = []
    for key in list(left) + [k for k in right if k not in left]:
        a, b = left.get(key), right.get(key)
        if b is None:
            status = "only_raw"
        elif a is None:
            status = "only_redelivered"
        elif a[1] != b[1]:
            status = "type_changed"
        elif a[0] != b[0]:
            status = "case_changed"
        else:
            status = "same"
        rows.append((key, a[1] if a else None, b[1] if b else None, status))
    return spark.createDataFrame(
        rows, "column_name string, raw_type string, redelivered_type string, status string")


def redelivery_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per re-delivered month and pickup zone, before and after the re-delivery."""
    after_raw = read_raw_trips(spark, tables_dir, "redelivered_trips")
    # One key per re-delivered month: a short list, used as a filter the scan can prune with.
    months = [r.batch_month for r in after_raw.select("batch_month").distinct().collect()]
    before_raw = read_raw_trips(spark, tables_dir).filter(F.col("batch_month").isin(months))

    def per_zone(raw: DataFrame, name: str) -> DataFrame:
        return clean_trips(raw).groupBy("batch_month", F.col("PULocationID").alias("zone_id")) \
            .agg(F.count(F.lit(1)).alias(name))

    joined = per_zone(before_raw, "trips_before").join(
        per_zone(after_raw, "trips_after"), ["batch_month", "zone_id"], "full")
    zero = F.lit(0).cast("bigint")
    before = F.coalesce(F.col("trips_before"), zero)
    after = F.coalesce(F.col("trips_after"), zero)
    return joined.select("batch_month", "zone_id", before.alias("trips_before"),
                         after.alias("trips_after"), (after - before).alias("delta"))


# ---------------------------------------------------------------- warehouse checks

def warehouse_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone-hours the warehouse holds more than once, with how many rows and distinct rows.

    Two grouped aggregates (full row, then key) instead of a distinct count,
    so no group's rows are held in memory.
    """
    rows = warehouse_rows(spark, tables_dir)
    per_row = rows.groupBy(*WAREHOUSE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy("zone_id", "pickup_datetime").agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.col("trip_count") * F.col("_n")).cast("bigint").alias("trip_count_sum"),
    )
    return per_key.filter(F.col("row_count") > 1)


def warehouse_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse rows and trips per calendar month of their hour, strays included."""
    return warehouse_rows(spark, tables_dir).groupBy(
        month_start("pickup_datetime").alias("month_start")
    ).agg(F.count(F.lit(1)).alias("row_count"),
          F.sum("trip_count").cast("bigint").alias("trip_count"))


def reconcile_warehouse_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Zone-hours of ``month`` where the warehouse differs from a fresh roll-up of batch ``month``.

    Status: 'only_new', 'only_warehouse', 'duplicate' (held more than once)
    or 'changed' (a metric differs); identical zone-hours are left out.
    """
    month = validate_month(month)
    metrics = ["trip_count", "avg_fare_amount", "avg_trip_distance", "avg_trip_duration"]
    stored = warehouse_rows(spark, tables_dir).filter(in_month("pickup_datetime", month))
    stored_keys = stored.groupBy("zone_id", "pickup_datetime").agg(
        F.count(F.lit(1)).alias("warehouse_rows"),
        *[F.min(m).alias(f"w_{m}") for m in metrics],
    )
    raw = read_raw_trips(spark, tables_dir).filter(F.col("batch_month") == month)
    fresh = to_warehouse_rows(zone_hour_metrics(clean_trips(raw))) \
        .filter(in_month("pickup_datetime", month)) \
        .select("zone_id", "pickup_datetime", *[F.col(m).alias(f"n_{m}") for m in metrics])
    joined = stored_keys.join(fresh, ["zone_id", "pickup_datetime"], "full")
    count = F.coalesce(F.col("warehouse_rows"), F.lit(0).cast("bigint"))
    differs = F.lit(False)
    for m in metrics:
        differs = differs | ~F.col(f"w_{m}").eqNullSafe(F.col(f"n_{m}"))
    status = (F.when(count == 0, "only_new")
              .when(F.col("n_trip_count").isNull(), "only_warehouse")
              .when(count > 1, "duplicate")
              .when(differs, "changed")
              .otherwise("same"))
    return joined.select(
        "zone_id", "pickup_datetime", status.alias("status"), count.alias("warehouse_rows"),
        F.col("n_trip_count").alias("new_trip_count"),
    ).filter(F.col("status") != "same")


def vendor_rule_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter vendor and cleaning rule: raw trips breaking it and the vendor's raw trips.

    Shows whether bad records come from one vendor's meters; a trip counts
    under every rule it breaks. One pass, then one row per rule.
    """
    failures = rule_failures()
    per_vendor = read_raw_trips(spark, tables_dir).groupBy("VendorID").agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(failures[rule]).alias(rule) for rule in RULES],
    )
    long = per_vendor.unpivot(["VendorID", "total_rows"], list(RULES), "rule", "failed_rows")
    return long.select(F.col("VendorID").alias("vendor_id"), "rule",
                       F.col("failed_rows").cast("bigint"), "total_rows")


def warehouse_reload_check(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Per calendar month: what the warehouse holds against what a fresh backfill would load.

    The fresh side is the backfill of the raw trips (month-by-month load
    semantics), computed without writing anything. ``status`` is 'match'
    when rows and trips agree, 'differs' otherwise, 'not_loaded' when only
    the fresh side has rows and 'stray' when only the warehouse has them.
    Months that differ are the ones to reload.
    """
    fresh_rows = surviving_backfill_rows(
        zone_hour_metrics(clean_trips(read_raw_trips(spark, tables_dir)), "batch_month"), year)

    def per_month(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.groupBy(month_start("pickup_datetime").alias("month_start")).agg(
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.sum("trip_count").cast("bigint").alias(f"{prefix}_trips"))

    joined = per_month(warehouse_rows(spark, tables_dir), "warehouse").join(
        per_month(fresh_rows, "fresh"), "month_start", "full")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero) for c in ("warehouse_rows", "warehouse_trips", "fresh_rows", "fresh_trips")}
    status = (F.when(F.col("warehouse_rows").isNull(), "not_loaded")
              .when(F.col("fresh_rows").isNull(), "stray")
              .when((F.col("warehouse_rows") == F.col("fresh_rows"))
                    & (F.col("warehouse_trips") == F.col("fresh_trips")), "match")
              .otherwise("differs"))
    return joined.select("month_start", *[v.alias(k) for k, v in cols.items()], status.alias("status"))


# Implied average speeds (miles per hour) outside which a valid trip is implausible.
MIN_PLAUSIBLE_MPH = 0.5
MAX_PLAUSIBLE_MPH = 65.0


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per meter vendor: valid trips by how many months after their pickup they were delivered.

    ``months_late`` counts calendar months from the pickup's to the delivery month, negative
    for pickups dated later. ``share_within`` is the share of the vendor's trips at most that
    late, which sizes the lateness allowance of a stream. Only grouped rows are ranked.
    """
    trips = valid_trips(spark, tables_dir)
    delivered = F.substring("batch_month", 1, 4).cast("int") * 12 + F.substring("batch_month", 6, 2).cast("int")
    picked_up = F.year(PICKUP) * 12 + F.month(PICKUP)
    counts = trips.groupBy(
        F.col("VendorID").alias("vendor_id"), (delivered - picked_up).cast("int").alias("months_late")
    ).agg(F.count(F.lit(1)).alias("trips"))
    vendor = Window.partitionBy("vendor_id")
    return counts.withColumn(
        "share_within", F.sum("trips").over(vendor.orderBy("months_late")) / F.sum("trips").over(vendor))


def implausible_speed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch month: valid trips whose distance and duration imply an implausible speed.

    Cleaning checks distance and duration separately; a 90-mile trip in 3
    minutes passes both. Speed is ``trip_distance / (trip_duration_minutes /
    60)``; 'too_fast' above 65 mph, 'too_slow' below 0.5 mph. ``share`` is the
    month's share of valid trips, half up to 6 decimals.
    """
    speed = F.col("trip_distance") / (F.col("trip_duration_minutes") / F.lit(60.0))
    verdict = (F.when(speed > F.lit(MAX_PLAUSIBLE_MPH), "too_fast")
               .when(speed < F.lit(MIN_PLAUSIBLE_MPH), "too_slow"))
    per_month = valid_trips(spark, tables_dir).groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("valid_trips"),
        F.count_if(verdict == "too_fast").alias("too_fast"),
        F.count_if(verdict == "too_slow").alias("too_slow"),
    )
    long = per_month.unpivot(["batch_month", "valid_trips"], ["too_fast", "too_slow"], "verdict", "trips")
    share = F.round(F.col("trips").cast("decimal(20,0)") / F.col("valid_trips").cast("decimal(20,0)"), 6)
    return long.select("batch_month", "verdict", F.col("trips").cast("bigint"), "valid_trips",
                       share.cast("decimal(8,6)").alias("share"))


# ---------------------------------------------------------------- reference SQL

_FAILS = {
    "missing_field": "(tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL "
                     "OR PULocationID IS NULL OR DOLocationID IS NULL)",
    "passenger_count": "NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false)",
    "trip_distance": "NOT coalesce(trip_distance > 0 AND trip_distance < 100, false)",
    "fare_amount": "NOT coalesce(fare_amount > 0 AND fare_amount < 500, false)",
    "total_amount": "NOT coalesce(total_amount > 0 AND total_amount < 500, false)",
    "time_order": "NOT coalesce(tpep_dropoff_datetime > tpep_pickup_datetime, false)",
    "duration": "(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND NOT "
                "(round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2) "
                "BETWEEN 1 AND 180))",
}

QUARANTINE_INVALID_TRIPS_SQL = (
    "SELECT * FROM (SELECT *, CASE "
    + " ".join(f"WHEN {cond} THEN '{rule}'" for rule, cond in _FAILS.items())
    + " END AS reason FROM raw_trips) t WHERE reason IS NOT NULL"
)

RULE_VIOLATION_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT batch_month, '{rule}' AS rule, count_if({cond}) AS failed_rows, count(*) AS total_rows "
    f"FROM raw_trips GROUP BY batch_month"
    for rule, cond in _FAILS.items()
)

STRAY_TRIP_COUNTS_SQL = with_valid("""
SELECT batch_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS trips,
       strftime(tpep_pickup_datetime, '%Y-%m') < batch_month AS is_late
FROM valid WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> batch_month
GROUP BY 1, 2
""")

STAGE_ROW_COUNTS_SQL = with_valid("""
SELECT r.batch_month, r.raw_rows, coalesce(c.cleaned_rows, 0) AS cleaned_rows,
       coalesce(z.zone_hour_rows, 0) AS zone_hour_rows
FROM (SELECT batch_month, count(*) AS raw_rows FROM raw_trips GROUP BY 1) r
LEFT JOIN (SELECT batch_month, count(*) AS cleaned_rows FROM valid GROUP BY 1) c USING (batch_month)
LEFT JOIN (SELECT batch_month, count(*) AS zone_hour_rows
           FROM (SELECT DISTINCT batch_month, PULocationID, date_trunc('hour', tpep_pickup_datetime) FROM valid) d
           GROUP BY 1) z USING (batch_month)
""")

DEDUPE_RAW_TRIPS_SQL = (
    "SELECT *, count(*) AS copies FROM raw_trips GROUP BY ALL"
)

UNMATCHED_ZONE_IDS_SQL = with_valid("""
SELECT zone_id, role, count(*) AS trips FROM (
  SELECT PULocationID AS zone_id, 'pickup' AS role FROM valid
  UNION ALL SELECT DOLocationID AS zone_id, 'dropoff' AS role FROM valid) u
WHERE zone_id NOT IN (SELECT zone_id FROM zone_shapes)
GROUP BY 1, 2
""")

REDELIVERY_IMPACT_SQL = with_valid(
    """
SELECT coalesce(b.batch_month, a.batch_month) AS batch_month, coalesce(b.zone_id, a.zone_id) AS zone_id,
       coalesce(b.n, 0) AS trips_before, coalesce(a.n, 0) AS trips_after,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS delta
FROM (SELECT batch_month, PULocationID AS zone_id, count(*) AS n FROM valid
      WHERE batch_month IN (SELECT batch_month FROM redelivered_trips) GROUP BY 1, 2) b
FULL JOIN (SELECT batch_month, PULocationID AS zone_id, count(*) AS n FROM valid_after GROUP BY 1, 2) a
  ON a.batch_month = b.batch_month AND a.zone_id = b.zone_id
""",
    valid_after=VALID_REDELIVERED_TRIPS_SQL,
)

WAREHOUSE_DUPLICATE_KEYS_SQL = """
SELECT zone_id, pickup_datetime, count(*) AS row_count,
       count(DISTINCT (trip_count, avg_fare_amount, avg_trip_distance, avg_trip_duration)) AS distinct_rows,
       CAST(sum(trip_count) AS BIGINT) AS trip_count_sum
FROM aggregated_zones GROUP BY 1, 2 HAVING count(*) > 1
"""

WAREHOUSE_MONTH_COUNTS_SQL = """
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, count(*) AS row_count,
       CAST(sum(trip_count) AS BIGINT) AS trip_count
FROM aggregated_zones GROUP BY 1
"""

_MARCH = ("pickup_datetime >= TIMESTAMP '2016-03-01 00:00:00' "
          "AND pickup_datetime < TIMESTAMP '2016-04-01 00:00:00'")

RECONCILE_WAREHOUSE_MONTH_SQL = with_valid(
    """
SELECT coalesce(w.zone_id, n.zone_id) AS zone_id, coalesce(w.pickup_datetime, n.pickup_datetime) AS pickup_datetime,
       CASE WHEN coalesce(w.cnt, 0) = 0 THEN 'only_new'
            WHEN n.trip_count IS NULL THEN 'only_warehouse'
            WHEN w.cnt > 1 THEN 'duplicate'
            WHEN w.tc <> n.trip_count OR w.fa <> n.avg_fare_amount OR w.td <> n.avg_trip_distance
                 OR w.du <> n.avg_trip_duration THEN 'changed'
            ELSE 'same' END AS status,
       coalesce(w.cnt, 0) AS warehouse_rows, n.trip_count AS new_trip_count
FROM (SELECT zone_id, pickup_datetime, count(*) AS cnt, min(trip_count) AS tc, min(avg_fare_amount) AS fa,
             min(avg_trip_distance) AS td, min(avg_trip_duration) AS du
      FROM aggregated_zones WHERE """ + _MARCH + """ GROUP BY 1, 2) w
FULL JOIN (SELECT * FROM batch WHERE """ + _MARCH + """) n
  ON w.zone_id = n.zone_id AND w.pickup_datetime = n.pickup_datetime
WHERE status <> 'same'
""",
    zone_hours=MONTH_ZONE_HOURS_SQL, batch=WAREHOUSE_ROWS_SQL,
)

VENDOR_RULE_FAILURES_SQL = " UNION ALL ".join(
    f"SELECT VendorID AS vendor_id, '{rule}' AS rule, count_if({cond}) AS failed_rows, count(*) AS total_rows "
    f"FROM raw_trips GROUP BY VendorID"
    for rule, cond in _FAILS.items()
)

WAREHOUSE_RELOAD_CHECK_SQL = with_valid(
    """
SELECT coalesce(w.month_start, f.month_start) AS month_start,
       coalesce(w.n, 0) AS warehouse_rows, coalesce(w.trips, 0) AS warehouse_trips,
       coalesce(f.n, 0) AS fresh_rows, coalesce(f.trips, 0) AS fresh_trips,
       CASE WHEN w.n IS NULL THEN 'not_loaded' WHEN f.n IS NULL THEN 'stray'
            WHEN w.n = f.n AND w.trips = f.trips THEN 'match' ELSE 'differs' END AS status
FROM (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, count(*) AS n,
             CAST(sum(trip_count) AS BIGINT) AS trips FROM aggregated_zones GROUP BY 1) w
FULL JOIN (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, count(*) AS n,
                  CAST(sum(trip_count) AS BIGINT) AS trips FROM fresh GROUP BY 1) f
  ON w.month_start = f.month_start
""",
    zone_hours=ZONE_HOUR_METRICS_SQL,
    fresh="""
SELECT * FROM zone_hours
WHERE batch_month LIKE '2016-%'
  AND NOT (strftime(pickup_datetime, '%Y-%m') LIKE '2016-%' AND strftime(pickup_datetime, '%Y-%m') > batch_month)
""",
)

LATE_ARRIVAL_PROFILE_SQL = with_valid("""
SELECT vendor_id, months_late, trips,
       sum(trips) OVER (PARTITION BY vendor_id ORDER BY months_late) / sum(trips) OVER (PARTITION BY vendor_id)
         AS share_within
FROM (
  SELECT VendorID AS vendor_id,
         CAST(date_diff('month', date_trunc('month', tpep_pickup_datetime), CAST(batch_month || '-01' AS TIMESTAMP))
              AS INTEGER) AS months_late,
         count(*) AS trips
  FROM valid GROUP BY 1, 2) t
""")

IMPLAUSIBLE_SPEED_TRIPS_SQL = with_valid("""
SELECT batch_month, verdict, trips, valid_trips,
       CAST(round(CAST(trips AS DECIMAL(20,0)) / CAST(valid_trips AS DECIMAL(20,0)), 6) AS DECIMAL(8,6)) AS share
FROM (
  SELECT batch_month, count(*) AS valid_trips,
         count_if(trip_distance / (trip_duration_minutes / 60.0) > 65.0) AS too_fast,
         count_if(trip_distance / (trip_duration_minutes / 60.0) < 0.5) AS too_slow
  FROM valid GROUP BY 1) m
UNPIVOT (trips FOR verdict IN (too_fast, too_slow))
""")
