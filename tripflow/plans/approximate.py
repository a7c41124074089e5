"""Approximate reports for tables too large for exact distinct counts or quantiles.

Every estimate comes from a fixed-size, mergeable summary built in the scan
tasks (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for
quantiles, Misra-Gries counters for frequent items), so memory per group
stays bounded however many trips a zone or month holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.outliers import approx_quartiles, iqr_outliers
from tripflow.plans.inputs import valid_trips, warehouse_rows
from tripflow.sources.workspace import run_folder

# Relative standard deviation of the distinct-count sketch; 1% keeps a 5% bound at five sigma.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Misra-Gries counters per task: estimates within N / 2001 (0.05% of N).
TOP_ZONE_COUNTERS = 2000

# Theta sketches keep up to 2**16 pairs: exact up to there, then within 0.4% (one standard error).
PAIR_SKETCH_LOG2 = 16


def approx_distinct_od_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct (pickup zone, drop-off zone) pairs and exact trips per batch month."""
    return valid_trips(spark, tables_dir).groupBy("batch_month").agg(
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), DISTINCT_RSD)
        .cast("double").alias("distinct_pairs"),
        F.count(F.lit(1)).alias("trips"),
    )


def approx_top_zones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones by valid trips, from Spark's frequent-item sketch."""
    top = valid_trips(spark, tables_dir).agg(
        F.expr(f"approx_top_k(PULocationID, {k}, {TOP_ZONE_COUNTERS})").alias("top"))
    order = Window.orderBy(F.desc("count"), F.asc("item"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("zone_id"),
        F.col("count").alias("trips_estimate"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def approx_zone_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone: exact valid trips, approximate median and 90th-percentile fare."""
    grouped = valid_trips(spark, tables_dir).groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("fare_amount", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select("zone_id", "trips", F.col("_q")[0].alias("fare_p50"),
                          F.col("_q")[1].alias("fare_p90"))


def approx_zone_hour_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse zone-hours outside their zone's IQR fences, with approximate quartiles.

    Same rule as the exact dashboard; the quartiles are values of the zone
    within a rank error of ``n / QUANTILE_ACCURACY``.
    """
    rows = warehouse_rows(spark, tables_dir)
    return iqr_outliers(rows, "zone_id", "trip_count", approx_quartiles("trip_count", QUANTILE_ACCURACY),
                        keep=("zone_id", "pickup_datetime", "trip_count"))


def od_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, drop-off zone and pickup hour of day: trips and typical durations.

    ``duration_p50`` and ``duration_p90`` are trip durations (minutes) from a
    bounded quantile summary per group, each one of the group's values within
    a rank error of ``n / QUANTILE_ACCURACY``: the travel-time table behind
    arrival estimates.
    """
    grouped = valid_trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("pu_zone_id"), F.col("DOLocationID").alias("do_zone_id"),
        F.hour("tpep_pickup_datetime").alias("hour_of_day"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("trip_duration_minutes", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return grouped.select("pu_zone_id", "do_zone_id", "hour_of_day", "trips",
                          F.col("_q")[0].alias("duration_p50"), F.col("_q")[1].alias("duration_p90"))


def store_pair_sketches(trips: DataFrame) -> DataFrame:
    """One stored summary of the (pickup zone, drop-off zone) pairs per ``batch_month``, read back."""
    pair = F.xxhash64("PULocationID", "DOLocationID").alias("pair")
    sketch = F.expr(f"theta_sketch_agg(pair, {PAIR_SKETCH_LOG2})").alias("pairs")
    path = run_folder(trips.sparkSession, "zone-pairs")
    trips.select("batch_month", pair).groupBy("batch_month").agg(sketch).write.parquet(path)
    return trips.sparkSession.read.parquet(path)


def pair_turnover(sketches: DataFrame) -> DataFrame:
    """Pairs of each month, and those new and lost since the latest earlier month, from stored summaries alone."""
    def estimate(sketch: str):
        return F.expr(f"theta_sketch_estimate({sketch})").cast("double")

    # One row per month, so a single ordered pass holds few rows.
    months = sketches.withColumn("before", F.lag("pairs").over(Window.orderBy("batch_month")))
    return months.select(
        "batch_month",
        estimate("pairs").alias("pairs"),
        F.when(F.col("before").isNotNull(), estimate("theta_difference(pairs, before)")).alias("new_pairs"),
        F.when(F.col("before").isNotNull(), estimate("theta_difference(before, pairs)")).alias("lost_pairs"),
    )


def zone_pair_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup-to-drop-off zone pairs that appear and vanish from month to month, estimated."""
    return pair_turnover(store_pair_sketches(valid_trips(spark, tables_dir)))
