"""Dashboard and report jobs over the warehouse table and the valid trips.

Warehouse reports read ``aggregated_zones`` as stored (repeats and stray
months count). Trip reports read the valid trips of every batch month. Each
report aggregates before it joins or ranks: joins and windows only ever see
one row per zone, hour, day or zone pair, never raw trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import (
    cents_to_decimal,
    date_of,
    hour_bucket,
    hour_of_day,
    month_start,
    rounded_mean,
    rounded_mean_decimal,
    to_cents,
    to_cents_decimal,
    weighted_cents,
)
from tripflow.operators.clean import DURATION, PICKUP
from tripflow.operators.joins import broadcast_if_small
from tripflow.operators.outliers import exact_quartiles, iqr_outliers
from tripflow.plans.inputs import valid_trips, warehouse_rows, zone_lookup
from tripflow.plans.reference_sql import with_ctes, with_valid

DEFAULT_K = 10
REPORT_YEAR = 2016


def _year_range(ts: str, year: int):
    start = F.to_timestamp_ntz(F.lit(f"{year:04d}-01-01 00:00:00"))
    end = F.to_timestamp_ntz(F.lit(f"{year + 1:04d}-01-01 00:00:00"))
    return (F.col(ts) >= start) & (F.col(ts) < end)


def rank_desc(df: DataFrame, value: str) -> DataFrame:
    """Add ``rank``: 1 for the largest ``value``, ties share a rank, the next skips.

    Only used on small, already aggregated inputs (24 hours, k zones).
    """
    return df.withColumn("rank", F.rank().over(Window.orderBy(F.desc(value))).cast("int"))


def top_k(df: DataFrame, value: str, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value`` (ties to the lower ``key``), ranked 1..k.

    ``limit`` after ``orderBy`` runs as a per-task top-k followed by one
    merge of at most ``k`` rows per task.
    """
    best = df.orderBy(F.desc(value), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc(value), F.asc(key))
    return best.withColumn("rank", F.row_number().over(order).cast("int"))


# ---------------------------------------------------------------- warehouse dashboards

def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total trips per hour of day over the warehouse table, ranked busiest first."""
    by_hour = warehouse_rows(spark, tables_dir).groupBy(
        hour_of_day("pickup_datetime").alias("hour_of_day")
    ).agg(F.sum("trip_count").cast("bigint").alias("trips"))
    return rank_desc(by_hour, "trips")


def top_revenue_zones(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` zones with the largest estimated fare revenue (trips x mean fare), exact in decimal."""
    revenue = warehouse_rows(spark, tables_dir).groupBy("zone_id").agg(
        F.sum(F.col("trip_count").cast("decimal(10,0)") * F.col("avg_fare_amount"))
        .cast("decimal(38,2)").alias("revenue")
    )
    return top_k(revenue, "revenue", "zone_id", k)


def zone_hour_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse zone-hours whose trip count lies outside the zone's IQR fences."""
    rows = warehouse_rows(spark, tables_dir)
    return iqr_outliers(rows, "zone_id", "trip_count", exact_quartiles("trip_count"),
                        keep=("zone_id", "pickup_datetime", "trip_count"))


def heatmap_frames(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Trips per zone per day of ``year`` for every known zone, zero for idle zone-days.

    The grid is generated per zone by exploding the year's days, so its size
    is exactly zones x days; the daily totals are aggregated before the join.
    """
    days = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)),
                      F.make_date(F.lit(year), F.lit(12), F.lit(31)))
    grid = zone_lookup(spark, tables_dir).select(
        F.explode(days).alias("day"), F.col("zone_id").cast("int").alias("zone_id"))
    daily = (warehouse_rows(spark, tables_dir)
             .filter(_year_range("pickup_datetime", year))
             .groupBy(date_of("pickup_datetime").alias("day"), "zone_id")
             .agg(F.sum("trip_count").cast("bigint").alias("trips")))
    return grid.join(daily, ["day", "zone_id"], "left").select(
        "day", "zone_id", F.coalesce(F.col("trips"), F.lit(0).cast("bigint")).alias("trips"))


def zone_map_binding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse totals per zone with the zone's name, borough and GeoJSON shape."""
    totals = warehouse_rows(spark, tables_dir).groupBy("zone_id").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum(weighted_cents("trip_count", "avg_fare_amount")).alias("_fare_cents"),
    )
    # Shapes run to tens of kilobytes per zone, so a row count does not bound their size;
    # adaptive execution broadcasts them only if their measured size is under its byte limit.
    shapes = zone_lookup(spark, tables_dir).select(
        F.col("zone_id").cast("int").alias("zone_id"), "zone_name", "borough", "geometry")
    return totals.join(shapes, "zone_id", "left").select(
        "zone_id", "trips",
        rounded_mean_decimal(F.col("_fare_cents"), F.col("trips")).alias("avg_fare_amount"),
        "zone_name", "borough", "geometry",
    )


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and zone-hour rows per weekday (1 Monday .. 7 Sunday) and hour of day."""
    return warehouse_rows(spark, tables_dir).groupBy(
        (F.weekday("pickup_datetime") + 1).cast("int").alias("weekday"),
        hour_of_day("pickup_datetime").alias("hour_of_day"),
    ).agg(F.sum("trip_count").cast("bigint").alias("trips"),
          F.count(F.lit(1)).alias("zone_hours"))


def monthly_zone_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and trip-weighted mean fare, distance and duration per calendar month and zone."""
    grouped = warehouse_rows(spark, tables_dir).groupBy(
        month_start("pickup_datetime").alias("month_start"), "zone_id"
    ).agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum(weighted_cents("trip_count", "avg_fare_amount")).alias("_fare"),
        F.sum(weighted_cents("trip_count", "avg_trip_distance")).alias("_distance"),
        F.sum(weighted_cents("trip_count", "avg_trip_duration")).alias("_duration"),
    )
    return grouped.select(
        "month_start", "zone_id", "trips",
        rounded_mean_decimal(F.col("_fare"), F.col("trips")).alias("avg_fare_amount"),
        rounded_mean_decimal(F.col("_distance"), F.col("trips")).alias("avg_trip_distance"),
        rounded_mean_decimal(F.col("_duration"), F.col("trips")).alias("avg_trip_duration"),
    )


def busiest_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's hour of day with the most trips (ties to the lower hour) and its total."""
    by_hour = warehouse_rows(spark, tables_dir).groupBy(
        "zone_id", hour_of_day("pickup_datetime").alias("hour_of_day")
    ).agg(F.sum("trip_count").cast("bigint").alias("trips"))
    best = by_hour.groupBy("zone_id").agg(
        F.max(F.struct(F.col("trips"), (-F.col("hour_of_day")).alias("neg_hour"))).alias("_best"),
        F.sum("trips").cast("bigint").alias("zone_trips"),
    )
    return best.select(
        "zone_id",
        (-F.col("_best.neg_hour")).cast("int").alias("hour_of_day"),
        F.col("_best.trips").alias("trips"),
        "zone_trips",
    )


# ---------------------------------------------------------------- reports from valid trips

def peak_hours_from_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per wall-clock pickup hour of day, ranked busiest first."""
    by_hour = valid_trips(spark, tables_dir).groupBy(
        hour_of_day(PICKUP).alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    return rank_desc(by_hour, "trips")


def top_revenue_zones_from_trips(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` pickup zones with the largest fare revenue over all valid trips, in exact cents."""
    revenue = valid_trips(spark, tables_dir).groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.sum(to_cents_decimal("fare_amount")).cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("trips"),
    )
    return top_k(revenue, "revenue", "zone_id", k).select("zone_id", "revenue", "trips", "rank")


def borough_hourly_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per pickup borough and hour of day; unknown zones count as 'Unmatched'."""
    per_zone_hour = valid_trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("zone_id"), hour_of_day(PICKUP).alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("trips"))
    boroughs = broadcast_if_small(
        zone_lookup(spark, tables_dir).select(F.col("zone_id").cast("bigint").alias("zone_id"), "borough"))
    joined = per_zone_hour.join(boroughs, "zone_id", "left")
    return joined.groupBy(
        F.coalesce(F.col("borough"), F.lit("Unmatched")).alias("borough"), "hour_of_day"
    ).agg(F.sum("trips").cast("bigint").alias("trips"))


def od_trip_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, mean fare and mean duration per batch month and pickup/drop-off zone pair."""
    grouped = valid_trips(spark, tables_dir).groupBy(
        "batch_month",
        F.col("PULocationID").alias("pu_zone_id"),
        F.col("DOLocationID").alias("do_zone_id"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(to_cents("fare_amount")).alias("_fare"),
        F.sum(to_cents(DURATION)).alias("_duration"),
    )
    return grouped.select(
        "batch_month", "pu_zone_id", "do_zone_id", "trips",
        rounded_mean(F.col("_fare"), F.col("trips")).alias("avg_fare_amount"),
        rounded_mean(F.col("_duration"), F.col("trips")).alias("avg_trip_duration"),
    )


def zone_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, fare revenue and total revenue per wall-clock pickup day and zone."""
    return valid_trips(spark, tables_dir).groupBy(
        date_of(PICKUP).alias("day"), F.col("PULocationID").alias("zone_id")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        cents_to_decimal(F.sum(to_cents("fare_amount"))).alias("fare_revenue"),
        cents_to_decimal(F.sum(to_cents("total_amount"))).alias("total_revenue"),
    )


def monthly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean fare, distance and duration per batch month of valid trips."""
    grouped = valid_trips(spark, tables_dir).groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(to_cents("total_amount")).alias("_total"),
        F.sum(to_cents("fare_amount")).alias("_fare"),
        F.sum(to_cents("trip_distance")).alias("_distance"),
        F.sum(to_cents(DURATION)).alias("_duration"),
    )
    return grouped.select(
        "batch_month", "trips",
        (F.col("_total") / F.lit(100.0)).alias("revenue"),
        rounded_mean(F.col("_fare"), F.col("trips")).alias("avg_fare_amount"),
        rounded_mean(F.col("_distance"), F.col("trips")).alias("avg_trip_distance"),
        rounded_mean(F.col("_duration"), F.col("trips")).alias("avg_trip_duration"),
    )


def zone_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips per pickup zone and wall-clock hour over all batches together."""
    return valid_trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("zone_id"), hour_bucket(PICKUP).alias("pickup_datetime")
    ).agg(F.count(F.lit(1)).alias("trip_count"))


def zone_hour_outliers_from_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier zone-hours by the IQR rule, rolled up straight from the valid trips."""
    rows = zone_hour_counts(spark, tables_dir)
    return iqr_outliers(rows, "zone_id", "trip_count", exact_quartiles("trip_count"),
                        keep=("zone_id", "pickup_datetime", "trip_count"))


def hourly_heatmap_from_trips(spark: SparkSession, tables_dir: str, year: int = REPORT_YEAR) -> DataFrame:
    """Valid pickups per known zone per hour of ``year``, zero for idle zone-hours."""
    hours = F.sequence(
        F.to_timestamp_ntz(F.lit(f"{year:04d}-01-01 00:00:00")),
        F.to_timestamp_ntz(F.lit(f"{year:04d}-12-31 23:00:00")),
        F.expr("INTERVAL 1 HOUR"),
    )
    grid = zone_lookup(spark, tables_dir).select(
        F.explode(hours).alias("hour"), F.col("zone_id").cast("int").alias("zone_id"))
    counts = (valid_trips(spark, tables_dir)
              .filter(_year_range(PICKUP, year))
              .groupBy(hour_bucket(PICKUP).alias("hour"), F.col("PULocationID").alias("_zone"))
              .agg(F.count(F.lit(1)).alias("trips"))
              .filter(F.col("_zone").between(-(2 ** 31), 2 ** 31 - 1))
              .select("hour", F.col("_zone").cast("int").alias("zone_id"), "trips"))
    return grid.join(counts, ["hour", "zone_id"], "left").select(
        "hour", "zone_id", F.coalesce(F.col("trips"), F.lit(0).cast("bigint")).alias("trips"))


def payment_mix_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips, fares and tips per batch month and payment type, with the tip rate.

    ``tip_rate`` is total tips over total fares (exact cents, half up to 4
    decimals); cash tips are not recorded by meters, so only card trips show
    real tipping.
    """
    grouped = valid_trips(spark, tables_dir).groupBy("batch_month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(to_cents("fare_amount")).alias("_fare"),
        F.sum(to_cents("tip_amount")).alias("_tip"),
    )
    rate = (F.col("_tip").cast("decimal(38,0)") / F.col("_fare").cast("decimal(38,0)"))
    return grouped.select(
        "batch_month", "payment_type", "trips",
        cents_to_decimal(F.col("_fare")).alias("fare_revenue"),
        cents_to_decimal(F.col("_tip")).alias("tip_revenue"),
        F.round(rate, 4).cast("decimal(10,4)").alias("tip_rate"),
    )


# ---------------------------------------------------------------- reference SQL

PEAK_HOURS_SQL = """
SELECT hour_of_day, trips, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
FROM (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
             CAST(sum(trip_count) AS BIGINT) AS trips
      FROM aggregated_zones GROUP BY 1) h
"""

TOP_REVENUE_ZONES_SQL = """
SELECT zone_id, revenue, CAST(row_number() OVER (ORDER BY revenue DESC, zone_id) AS INTEGER) AS rank
FROM (SELECT zone_id, CAST(sum(trip_count * avg_fare_amount) AS DECIMAL(38,2)) AS revenue
      FROM aggregated_zones GROUP BY zone_id ORDER BY revenue DESC, zone_id LIMIT 10) t
"""

_IQR_STATS_SQL = """
SELECT zone_id, quantile_cont(trip_count, 0.25) AS q1, quantile_cont(trip_count, 0.75) AS q3
FROM rows GROUP BY zone_id
"""

_IQR_BODY_SQL = """
SELECT r.zone_id, r.pickup_datetime, r.trip_count, s.q1, s.q3,
       CASE WHEN r.trip_count < s.q1 - 1.5 * (s.q3 - s.q1) THEN 'low' ELSE 'high' END AS direction
FROM rows r JOIN s ON r.zone_id = s.zone_id
WHERE r.trip_count < s.q1 - 1.5 * (s.q3 - s.q1) OR r.trip_count > s.q3 + 1.5 * (s.q3 - s.q1)
"""

ZONE_HOUR_OUTLIERS_SQL = with_ctes(
    _IQR_BODY_SQL,
    rows="SELECT zone_id, pickup_datetime, trip_count FROM aggregated_zones",
    s=_IQR_STATS_SQL,
)

HEATMAP_FRAMES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day
              FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 DAY) t(d)),
grid AS (SELECT day, zone_id FROM days CROSS JOIN (SELECT zone_id FROM zone_shapes) z),
daily AS (SELECT CAST(pickup_datetime AS DATE) AS day, zone_id, sum(trip_count) AS trips
          FROM aggregated_zones GROUP BY 1, 2)
SELECT g.day, g.zone_id, CAST(coalesce(d.trips, 0) AS BIGINT) AS trips
FROM grid g LEFT JOIN daily d ON d.day = g.day AND d.zone_id = g.zone_id
"""

ZONE_MAP_BINDING_SQL = """
WITH z AS (SELECT zone_id, CAST(sum(trip_count) AS BIGINT) AS trips,
                  CAST(sum(trip_count * avg_fare_amount) * 100 AS BIGINT) AS fare_cents
           FROM aggregated_zones GROUP BY zone_id)
SELECT z.zone_id, z.trips,
       CAST(CAST((2 * fare_cents + trips) // (2 * trips) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2))
         AS avg_fare_amount,
       s.zone_name, s.borough, s.geometry
FROM z LEFT JOIN zone_shapes s ON s.zone_id = z.zone_id
"""

WEEKDAY_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
       CAST(sum(trip_count) AS BIGINT) AS trips, count(*) AS zone_hours
FROM aggregated_zones GROUP BY 1, 2
"""

_WEIGHTED_MEAN = (
    "CAST(CAST((2 * CAST(sum(trip_count * {c}) * 100 AS BIGINT) + sum(trip_count)) "
    "// (2 * sum(trip_count)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2))"
)

MONTHLY_ZONE_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS month_start, zone_id,
       CAST(sum(trip_count) AS BIGINT) AS trips,
       {_WEIGHTED_MEAN.format(c='avg_fare_amount')} AS avg_fare_amount,
       {_WEIGHTED_MEAN.format(c='avg_trip_distance')} AS avg_trip_distance,
       {_WEIGHTED_MEAN.format(c='avg_trip_duration')} AS avg_trip_duration
FROM aggregated_zones GROUP BY 1, 2
"""

BUSIEST_HOUR_PER_ZONE_SQL = """
WITH h AS (SELECT zone_id, CAST(hour(pickup_datetime) AS INTEGER) AS hour_of_day,
                  CAST(sum(trip_count) AS BIGINT) AS trips
           FROM aggregated_zones GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY zone_id ORDER BY trips DESC, hour_of_day) AS rn,
             CAST(sum(trips) OVER (PARTITION BY zone_id) AS BIGINT) AS zone_trips
      FROM h)
SELECT zone_id, hour_of_day, trips, zone_trips FROM r WHERE rn = 1
"""

PEAK_HOURS_FROM_TRIPS_SQL = with_valid("""
SELECT hour_of_day, trips, CAST(rank() OVER (ORDER BY trips DESC) AS INTEGER) AS rank
FROM (SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
      FROM valid GROUP BY 1) h
""")

TOP_REVENUE_ZONES_FROM_TRIPS_SQL = with_valid("""
SELECT zone_id, revenue, trips, CAST(row_number() OVER (ORDER BY revenue DESC, zone_id) AS INTEGER) AS rank
FROM (SELECT PULocationID AS zone_id,
             CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100 AS DECIMAL(38,2)) AS revenue,
             count(*) AS trips
      FROM valid GROUP BY 1 ORDER BY revenue DESC, zone_id LIMIT 10) t
""")

BOROUGH_HOURLY_TRIPS_SQL = with_valid("""
SELECT coalesce(s.borough, 'Unmatched') AS borough,
       CAST(hour(v.tpep_pickup_datetime) AS INTEGER) AS hour_of_day, count(*) AS trips
FROM valid v LEFT JOIN zone_shapes s ON s.zone_id = v.PULocationID
GROUP BY 1, 2
""")

_MEAN_CENTS = ("CAST((2 * sum(CAST(round({c} * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100")

OD_TRIP_MATRIX_SQL = with_valid(f"""
SELECT batch_month, PULocationID AS pu_zone_id, DOLocationID AS do_zone_id, count(*) AS trips,
       {_MEAN_CENTS.format(c='fare_amount')} AS avg_fare_amount,
       {_MEAN_CENTS.format(c='trip_duration_minutes')} AS avg_trip_duration
FROM valid GROUP BY 1, 2, 3
""")

ZONE_DAILY_REVENUE_SQL = with_valid("""
SELECT CAST(tpep_pickup_datetime AS DATE) AS day, PULocationID AS zone_id, count(*) AS trips,
       CAST(CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS fare_revenue,
       CAST(CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS total_revenue
FROM valid GROUP BY 1, 2
""")

MONTHLY_KPIS_SQL = with_valid(f"""
SELECT batch_month, count(*) AS trips,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) AS DOUBLE) / 100 AS revenue,
       {_MEAN_CENTS.format(c='fare_amount')} AS avg_fare_amount,
       {_MEAN_CENTS.format(c='trip_distance')} AS avg_trip_distance,
       {_MEAN_CENTS.format(c='trip_duration_minutes')} AS avg_trip_duration
FROM valid GROUP BY 1
""")

ZONE_HOUR_OUTLIERS_FROM_TRIPS_SQL = with_valid(
    _IQR_BODY_SQL,
    rows="""
SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS pickup_datetime,
       count(*) AS trip_count
FROM valid GROUP BY 1, 2
""",
    s=_IQR_STATS_SQL,
)

HOURLY_HEATMAP_FROM_TRIPS_SQL = with_valid(
    """
SELECT g.hour, g.zone_id, CAST(coalesce(c.trips, 0) AS BIGINT) AS trips
FROM grid g LEFT JOIN counts c ON c.hour = g.hour AND c.zone_id = g.zone_id
""",
    hours="SELECT d AS hour FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 HOUR) t(d)",
    grid="SELECT hour, zone_id FROM hours CROSS JOIN (SELECT zone_id FROM zone_shapes) z",
    counts="""
SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, PULocationID AS zone_id, count(*) AS trips
FROM valid GROUP BY 1, 2
""",
)

PAYMENT_MIX_MONTHLY_SQL = with_valid("""
SELECT batch_month, payment_type, count(*) AS trips,
       CAST(CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS fare_revenue,
       CAST(CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
         AS tip_revenue,
       CAST(round(CAST(sum(CAST(round(tip_amount * 100) AS BIGINT)) AS DECIMAL(38,10))
                  / sum(CAST(round(fare_amount * 100) AS BIGINT)), 4) AS DECIMAL(10,4)) AS tip_rate
FROM valid GROUP BY 1, 2
""")
