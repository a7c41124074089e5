"""Jobs on single zone-hours: late trips merged into the warehouse, missing hours, cab balance.

Trips are reduced to one row per zone and hour first; everything after that
works on those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import hour_bucket
from tripflow.functions.timekeys import date_of
from tripflow.operators.clean import DROPOFF, PICKUP
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.operators.warehouse_rows import to_warehouse_rows
from tripflow.plans.inputs import valid_trips, warehouse_rows
from tripflow.plans.reference_sql import VALID_TRIPS_SQL, WAREHOUSE_ROWS_SQL, ZONE_HOUR_METRICS_SQL, with_ctes, with_valid
from tripflow.sources import warehouse
from tripflow.sources.workspace import run_folder


def merge_late_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse after trips delivered with another month's file joined the hours they belong to.

    Every zone-hour that has such a trip is computed anew from all its valid trips, whichever
    file brought them, and replaces what the warehouse held for it. Other rows stay as they
    are. Running the job again changes nothing. Returns the written warehouse.
    """
    trips = valid_trips(spark, tables_dir)
    delivered = F.substring("batch_month", 1, 4).cast("int") * 12 + F.substring("batch_month", 6, 2).cast("int")
    displaced = trips.where(F.year(PICKUP) * 12 + F.month(PICKUP) != delivered)
    affected = displaced.select(F.col("PULocationID").alias("zone"), hour_bucket(PICKUP).alias("hour")).distinct()
    same = F.col("zone_id").eqNullSafe(F.col("zone")) & (F.col("pickup_datetime") == F.col("hour"))
    fresh = to_warehouse_rows(zone_hour_metrics(trips).join(affected, same, "left_semi"))
    merged = warehouse_rows(spark, tables_dir).join(affected, same, "left_anti").unionByName(fresh)
    path = f"{run_folder(spark, 'merge_late_trips')}/warehouse"
    warehouse.new_table(spark, path, merged)
    return warehouse.read_table(spark, path)


def zone_hour_gaps(spark: SparkSession, tables_dir: str, year: int = 2016, share: float = 0.5) -> DataFrame:
    """Hours of ``year`` without a trip from a zone that is usually active then.

    A zone is usually active in an hour of the week if it has a trip then on more than
    ``share`` of the year's dates. ``active_dates`` counts those dates, ``city_trips`` the
    trips of all zones in the missing hour: 0 means the whole hour is missing from the data.
    """
    active = valid_trips(spark, tables_dir).groupBy(
        F.col("PULocationID").alias("zone_id"), hour_bucket(PICKUP).alias("pickup_datetime")
    ).agg(F.count(F.lit(1)).alias("trips")).where(F.year("pickup_datetime") == year)
    slot = [F.dayofweek("pickup_datetime").alias("weekday"), F.hour("pickup_datetime").alias("hour")]
    first, last = (F.to_timestamp_ntz(F.lit(f"{year:04d}-{at}:00:00")) for at in ("01-01 00", "12-31 23"))
    hours = spark.range(1).select(F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("pickup_datetime"))
    hours = hours.select("pickup_datetime", *slot)
    dates = hours.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("dates"))
    usual = active.groupBy("zone_id", *slot).agg(F.count(F.lit(1)).alias("active_dates"))
    usual = usual.join(dates, ["weekday", "hour"]).where(F.col("active_dates") > share * F.col("dates"))
    expected = usual.join(hours, ["weekday", "hour"]).select("zone_id", "pickup_datetime", "active_dates")
    seen = active.select(F.col("zone_id").alias("zone"), F.col("pickup_datetime").alias("seen_at"))
    same = F.col("zone_id").eqNullSafe(F.col("zone")) & (F.col("pickup_datetime") == F.col("seen_at"))
    city = active.groupBy("pickup_datetime").agg(F.sum("trips").alias("city_trips"))
    return expected.join(seen, same, "left_anti").join(city, "pickup_datetime", "left").select(
        "zone_id", "pickup_datetime", "active_dates", F.coalesce("city_trips", F.lit(0).cast("bigint")).alias("city_trips")
    )


def zone_hour_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cabs leaving and arriving per zone and hour, and the surplus built up since midnight.

    A trip leaves its pickup zone in the hour of its pickup and arrives in its drop-off zone
    in the hour of its drop-off. ``net_cabs`` is arrivals minus departures; ``day_surplus``
    adds it up over the zone's date so far.
    """
    def end(zone: str, time: str, pickups: int):
        return F.struct(F.col(zone).alias("zone_id"), hour_bucket(time).alias("hour"), F.lit(pickups).alias("pickup"))

    ends = valid_trips(spark, tables_dir).select(
        F.inline(F.array(end("PULocationID", PICKUP, 1), end("DOLocationID", DROPOFF, 0)))
    )
    counts = ends.groupBy("zone_id", "hour").agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    ).withColumn("net_cabs", F.col("dropoffs") - F.col("pickups"))
    so_far = Window.partitionBy("zone_id", date_of("hour")).orderBy("hour")
    return counts.withColumn("day_surplus", F.sum("net_cabs").over(so_far))


MERGE_LATE_TRIPS_SQL = with_ctes(
    f"""
SELECT w.* FROM (SELECT zone_id, pickup_datetime, trip_count, avg_fare_amount, avg_trip_distance, avg_trip_duration
                 FROM aggregated_zones) w
WHERE NOT EXISTS (SELECT 1 FROM affected a WHERE a.zone = w.zone_id AND a.hour = w.pickup_datetime)
UNION ALL {WAREHOUSE_ROWS_SQL}
WHERE EXISTS (SELECT 1 FROM affected a
              WHERE a.zone IS NOT DISTINCT FROM zone_hours.zone_id AND a.hour = zone_hours.pickup_datetime)
""",
    delivered=VALID_TRIPS_SQL,
    affected="""SELECT DISTINCT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime) AS hour
FROM delivered WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> batch_month""",
    valid="SELECT * REPLACE ('all' AS batch_month) FROM delivered",
    zone_hours=ZONE_HOUR_METRICS_SQL,
)

ZONE_HOUR_GAPS_SQL = with_valid(
    """
SELECT u.zone_id, h.t AS pickup_datetime, u.active_dates,
       CAST(coalesce((SELECT sum(trips) FROM active c WHERE c.t = h.t), 0) AS BIGINT) AS city_trips
FROM (SELECT zone_id, dayofweek(t) AS d, hour(t) AS h, count(*) AS active_dates FROM active GROUP BY 1, 2, 3) u
JOIN hours h ON dayofweek(h.t) = u.d AND hour(h.t) = u.h
WHERE u.active_dates > 0.5 * (SELECT count(*) FROM hours x WHERE dayofweek(x.t) = u.d AND hour(x.t) = u.h)
  AND NOT EXISTS (SELECT 1 FROM active a WHERE a.zone_id IS NOT DISTINCT FROM u.zone_id AND a.t = h.t)
""",
    active="""SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS t, count(*) AS trips
FROM valid WHERE year(tpep_pickup_datetime) = 2016 GROUP BY 1, 2""",
    hours="SELECT unnest(range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 HOUR)) AS t",
)

ZONE_HOUR_BALANCE_SQL = with_valid("""
SELECT *, CAST(sum(net_cabs) OVER (PARTITION BY zone_id, CAST(hour AS DATE) ORDER BY hour) AS BIGINT) AS day_surplus
FROM (
  SELECT zone_id, hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(1 - p) AS BIGINT) AS dropoffs,
         CAST(sum(1 - 2 * p) AS BIGINT) AS net_cabs
  FROM (SELECT PULocationID AS zone_id, date_trunc('hour', tpep_pickup_datetime) AS hour, 1 AS p FROM valid
        UNION ALL SELECT DOLocationID, date_trunc('hour', tpep_dropoff_datetime), 0 FROM valid) e
  GROUP BY 1, 2) t
""")
