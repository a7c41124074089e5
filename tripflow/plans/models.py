"""Model jobs: fare prediction, hourly demand forecasts, fare anomalies and demand clusters.

Training and scoring run on Spark: MLlib pipelines for the regression and
the clustering, grouped aggregates for the seasonal forecast and the robust
anomaly statistics. Only fitted coefficients and a few scalars reach the
driver.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import hour_bucket
from tripflow.operators.clean import DURATION, PICKUP
from tripflow.operators.joins import broadcast_if_small
from tripflow.plans.inputs import valid_trips, warehouse_rows
from tripflow.sources.workspace import cut_lineage

# Rate code of ordinary metered trips.
STANDARD_RATE = 1
TRAIN_LAST_MONTH = "2016-10"
EVAL_MONTHS = ("2016-11", "2016-12")
FORECAST_START = "2016-12-01 00:00:00"
FORECAST_END = "2016-12-31 23:00:00"
FORECAST_ZONES = 20
HISTORY_START = "2016-01-01 00:00:00"


def _features(trips: DataFrame) -> DataFrame:
    """The predictors: distance, duration, rate code, both zones, pickup hour and weekday.

    A trip without a rate code counts as metered at the standard rate.
    """
    return trips.select(
        "batch_month", "fare_amount", "trip_distance", F.col(DURATION).alias("duration"),
        F.col("PULocationID").cast("string").alias("pu"), F.col("DOLocationID").cast("string").alias("do"),
        F.hour(PICKUP).cast("string").alias("hour"), F.weekday(PICKUP).cast("string").alias("weekday"),
        F.coalesce(F.col("RatecodeID").cast("int"), F.lit(STANDARD_RATE)).cast("string").alias("rate"),
    )


def fare_pipeline(use_rate: bool = True) -> Pipeline:
    """Least-squares fare model: slopes for distance and duration per rate code, and one-hot zones, hour and weekday.

    Flat fares and metered ones differ in what a mile or a minute adds, so each rate code has
    slopes of its own. Values that training never saw add nothing to a prediction. Without
    ``use_rate`` the model ignores the rate code and has one slope each for distance and duration.
    """
    cats = ["pu", "do", "hour", "weekday", *["rate"] * use_rate]
    index = StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                           handleInvalid="keep")
    metered = VectorAssembler(inputCols=["trip_distance", "duration"], outputCol="metered")
    by_rate = [Interaction(inputCols=["rate_v", "metered"], outputCol="by_rate")] * use_rate
    slopes = ["metered", *["by_rate"] * use_rate]
    assemble = VectorAssembler(inputCols=[*slopes, *[f"{c}_v" for c in cats]], outputCol="features")
    regress = LinearRegression(featuresCol="features", labelCol="fare_amount", regParam=1e-4,
                               elasticNetParam=0.0, solver="normal")
    return Pipeline(stages=[index, onehot, metered, *by_rate, assemble, regress])


def fare_model_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the fare model on batches up to October; RMSE per evaluation month, with the mean-fare baseline."""
    trips = _features(valid_trips(spark, tables_dir))
    train = trips.filter(F.col("batch_month") <= TRAIN_LAST_MONTH).persist(StorageLevel.MEMORY_AND_DISK)
    held_out = trips.filter(F.col("batch_month").isin(*EVAL_MONTHS))
    model = fare_pipeline().fit(train)
    mean_fare = train.agg(F.avg("fare_amount")).first()[0]
    train.unpersist()
    scored = model.transform(held_out)
    return scored.groupBy("batch_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg((F.col("prediction") - F.col("fare_amount")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean_fare) - F.col("fare_amount")) ** 2)).alias("baseline_rmse"),
    )


def _hour_grid(zones: DataFrame, start: str, end: str) -> DataFrame:
    hours = F.sequence(F.to_timestamp_ntz(F.lit(start)), F.to_timestamp_ntz(F.lit(end)),
                       F.expr("INTERVAL 1 HOUR"))
    return zones.select("zone_id", F.explode(hours).alias("hour"))


def demand_forecast_zone_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly December pickups in the 20 busiest zones, forecast from earlier trips only.

    The forecast for a zone, weekday and hour is the median count of that
    weekday-hour over all of the year before December,
    idle hours counting as zero: a seasonal profile that ignores one-off spikes.
    """
    trips = valid_trips(spark, tables_dir).select(
        F.col("PULocationID").alias("zone_id"), hour_bucket(PICKUP).alias("hour"))
    cutoff = F.to_timestamp_ntz(F.lit(FORECAST_START))
    history = trips.filter(F.col("hour") < cutoff)
    busiest = (history.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.desc("n"), F.asc("zone_id")).limit(FORECAST_ZONES).select("zone_id"))
    zones = F.broadcast(cut_lineage(busiest))
    counts = trips.join(zones, "zone_id", "left_semi").groupBy("zone_id", "hour").agg(
        F.count(F.lit(1)).alias("n"))
    start = datetime.strptime(FORECAST_START, "%Y-%m-%d %H:%M:%S")
    last = (start - timedelta(hours=1)).strftime("%Y-%m-%d %H:%M:%S")
    past_grid = _hour_grid(zones, HISTORY_START, last)
    profile = (past_grid.join(counts, ["zone_id", "hour"], "left")
               .groupBy("zone_id", F.weekday("hour").alias("wd"), F.hour("hour").alias("hr"))
               .agg(F.percentile(F.coalesce(F.col("n"), F.lit(0)), 0.5).alias("forecast")))
    december = _hour_grid(zones, FORECAST_START, FORECAST_END).withColumn(
        "wd", F.weekday("hour")).withColumn("hr", F.hour("hour"))
    return (december.join(counts, ["zone_id", "hour"], "left")
            .join(profile, ["zone_id", "wd", "hr"], "left")
            .select("zone_id", "hour",
                    F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("actual"),
                    F.coalesce(F.col("forecast"), F.lit(0.0)).cast("double").alias("forecast")))


def trip_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid trip's fare residual against the fare model, scaled robustly within its pickup zone.

    The model leaves the rate code out: a wrongly set rate is itself a metering error, which the
    score must show.
    ``anomaly_score`` is ``|residual - zone median| / zone scale``, where the
    scale is the zone's interquartile range of residuals over 1.349 (the
    standard deviation for normal residuals). All three quantiles come from
    one bounded-size summary per zone; scores above about 5 point at metering
    errors or flat fares.
    """
    trips = valid_trips(spark, tables_dir)
    features = _features(trips).persist(StorageLevel.MEMORY_AND_DISK)
    model = fare_pipeline(use_rate=False).fit(features)
    features.unpersist()
    keyed = trips.select(
        "VendorID", PICKUP, "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", DURATION, "fare_amount", "batch_month",
        F.col("PULocationID").cast("string").alias("pu"), F.col("DOLocationID").cast("string").alias("do"),
        F.hour(PICKUP).cast("string").alias("hour"), F.weekday(PICKUP).cast("string").alias("weekday"),
        F.col(DURATION).alias("duration"),
    )
    scored = model.transform(keyed).withColumn("residual", F.col("fare_amount") - F.col("prediction"))
    stats = cut_lineage(scored.groupBy("PULocationID").agg(
        F.percentile_approx("residual", [0.25, 0.5, 0.75], 10_000).alias("q")))
    spread = stats.select(
        "PULocationID", F.col("q")[1].alias("med"),
        F.greatest((F.col("q")[2] - F.col("q")[0]) / F.lit(1.349), F.lit(0.01)).alias("scale"))
    return scored.join(broadcast_if_small(spread), "PULocationID").select(
        "VendorID", PICKUP, "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", DURATION, "fare_amount", "batch_month",
        F.round(F.col("prediction"), 2).alias("expected_fare"),
        (F.abs(F.col("residual") - F.col("med")) / F.col("scale")).alias("anomaly_score"),
    )


def zone_demand_clusters(spark: SparkSession, tables_dir: str, k: int = 6, seed: int = 7) -> DataFrame:
    """Zones clustered by the shape of their weekly demand (share of trips per weekday-hour).

    Each zone's 168 weekday-hour totals from the warehouse are scaled to sum
    to one, so clusters group zones by rhythm rather than volume; k-means
    runs on those profiles.
    """
    slot = F.weekday("pickup_datetime") * 24 + F.hour("pickup_datetime")
    per_slot = warehouse_rows(spark, tables_dir).groupBy("zone_id", slot.alias("slot")).agg(
        F.sum("trip_count").alias("trips"))
    totals = per_slot.groupBy("zone_id").agg(
        F.sum("trips").cast("bigint").alias("zone_trips"),
        F.max(F.struct("trips", (-F.col("slot")).alias("neg_slot"))).alias("_peak"),
        F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("_slots"),
    )
    shares = F.transform(F.sequence(F.lit(0), F.lit(167)),
                         lambda s: F.coalesce(F.col("_slots")[s], F.lit(0)).cast("double") / F.col("zone_trips"))
    profiles = totals.withColumn("features", array_to_vector(shares))
    zones = profiles.count()
    model = KMeans(k=max(1, min(k, zones)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    peak_slot = -F.col("_peak.neg_slot")
    return model.transform(profiles).select(
        "zone_id", F.col("cluster").cast("int").alias("cluster"), "zone_trips",
        (F.floor(peak_slot / 24) + 1).cast("int").alias("peak_weekday"),
        (peak_slot % 24).cast("int").alias("peak_hour"),
    )
