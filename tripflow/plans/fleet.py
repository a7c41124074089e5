"""How the fleet is used: cabs on the road at once, and trips that could have shared one.

Both jobs look at trips that are close in time. Trips are first counted per instant,
which bounds what a busy hour or zone can hold, and time is then cut into hours or
days, so that no task sorts the whole year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.timekeys import wall_micros
from tripflow.operators.clean import DROPOFF, PICKUP
from tripflow.plans.inputs import valid_trips
from tripflow.plans.reference_sql import with_valid

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
# Passengers that fit into one cab, the most that cleaning accepts.
MOST_PASSENGERS = 6


def road_use(trips: DataFrame, year: int) -> DataFrame:
    """``peak_trips`` and ``occupied_hours`` for each hour of ``year``, from pickups and drop-offs.

    A trip counts from its pickup up to but without its drop-off, in every hour it touches.
    ``trips`` may hold repeated rows; each is a trip.
    """
    start, end = wall_micros(PICKUP), wall_micros(DROPOFF)
    spans = trips.select(start.alias("start"), end.alias("end"))
    first, last = F.expr(f"start div {_HOUR}"), F.expr(f"(end - 1) div {_HOUR}")
    parts = spans.select("start", "end", F.explode(F.sequence(first, last)).alias("hour"))
    opens = F.greatest(F.col("start") - F.col("hour") * _HOUR, F.lit(0))
    closes = F.least(F.col("end") - F.col("hour") * _HOUR, F.lit(_HOUR))
    change = [F.struct(at.alias("at"), F.lit(step).alias("change")) for at, step in ((opens, 1), (closes, -1))]
    ends = parts.select("hour", F.inline(F.array(*change)))
    # What begins and ends at one instant of an hour becomes one row before anything is sorted.
    instants = ends.groupBy("hour", "at").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    levels = instants.withColumn("under_way", under_way).groupBy("hour").agg(
        F.max("under_way").alias("peak_trips"), F.sum(-F.col("change") * F.col("at")).alias("occupied")
    )
    bounds = [F.to_timestamp_ntz(F.lit(f"{year:04d}-{at}:00:00")) for at in ("01-01 00", "12-31 23")]
    starts = F.explode(F.sequence(*bounds, F.expr("INTERVAL 1 HOUR"))).alias("start_of_hour")
    hours = trips.sparkSession.range(1).select(starts)
    grid = hours.withColumn("hour", F.floor(wall_micros("start_of_hour") / _HOUR))
    return grid.join(levels, "hour", "left").select(
        F.col("start_of_hour").alias("hour"),
        F.coalesce("peak_trips", F.lit(0).cast("long")).alias("peak_trips"),
        F.coalesce(F.col("occupied") / float(_HOUR), F.lit(0.0)).alias("occupied_hours"),
    )


def trips_under_way(spark: SparkSession, tables_dir: str, year: int = 2016) -> DataFrame:
    """Most trips on the road at one instant, and hours driven with passengers, for every hour of ``year``."""
    return road_use(valid_trips(spark, tables_dir), year)


def share_partners(trips: DataFrame, minutes: int) -> DataFrame:
    """Trips per pickup zone, and how many could have shared a cab with another.

    Two trips could if both zones are the same, their pickups lie at most ``minutes`` apart
    and their passengers fit into one cab. Rows equal in every column are one trip.
    """
    reach = minutes * 60_000_000
    pair = ["PULocationID", "DOLocationID"]
    at = wall_micros(PICKUP).alias("at")
    parties = trips.distinct().groupBy(*pair, at, F.col("passenger_count").alias("party")).agg(F.count(F.lit(1)).alias("trips"))
    party = F.struct("party", "trips")
    instants = parties.groupBy(*pair, "at").agg(F.collect_list(party).alias("parties"), F.min("party").alias("least"))
    # Each day is searched by itself, together with copies of what lies just outside.
    days = F.sequence(F.floor((F.col("at") - reach) / _DAY), F.floor((F.col("at") + reach) / _DAY))
    copies = instants.withColumn("day", F.explode(days))
    near = Window.partitionBy(*pair, "day").orderBy("at")
    before, after = (F.min("least").over(near.rangeBetween(*span)) for span in ((-reach, -1), (1, reach)))
    searched = copies.withColumn("nearby", F.least(before, after)).where(F.col("day") == F.floor(F.col("at") / _DAY))
    own = searched.select("PULocationID", "parties", "nearby", F.explode("parties").alias("own"))
    # At the same instant the partner may be of another party size, or a second trip of the same.
    others: Column = F.filter("parties", lambda x: (x.party != F.col("own.party")) | (x.trips > 1))
    smallest = F.least("nearby", F.array_min(F.transform(others, lambda x: x.party)))
    fits = F.coalesce(F.col("own.party") + smallest <= MOST_PASSENGERS, F.lit(False))
    return own.groupBy(F.col("PULocationID").alias("zone_id")).agg(
        F.sum("own.trips").alias("trips"), F.sum(F.when(fits, F.col("own.trips")).otherwise(0)).alias("shareable_trips")
    )


def shareable_trips(spark: SparkSession, tables_dir: str, minutes: int = 5) -> DataFrame:
    """Valid trips per pickup zone that could have shared a cab with another trip started within ``minutes``."""
    return share_partners(valid_trips(spark, tables_dir), minutes)


TRIPS_UNDER_WAY_SQL = with_valid(
    """
SELECT h AS hour,
       CAST(greatest(coalesce((SELECT max(n) FROM level WHERE t > h AND t < h + INTERVAL 1 HOUR), 0),
                     coalesce((SELECT arg_max(n, t) FROM level WHERE t <= h), 0)) AS BIGINT) AS peak_trips,
       coalesce((SELECT sum(epoch_us(least(tpep_dropoff_datetime, h + INTERVAL 1 HOUR))
                            - epoch_us(greatest(tpep_pickup_datetime, h)))
                 FROM valid WHERE tpep_pickup_datetime < h + INTERVAL 1 HOUR AND tpep_dropoff_datetime > h), 0)
         / 3600000000.0 AS occupied_hours
FROM hours
""",
    hours="SELECT unnest(range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 HOUR)) AS h",
    level="""SELECT t, sum(sum(d)) OVER (ORDER BY t) AS n
FROM (SELECT tpep_pickup_datetime AS t, 1 AS d FROM valid UNION ALL SELECT tpep_dropoff_datetime, -1 FROM valid) e
GROUP BY t""",
)

SHAREABLE_TRIPS_SQL = with_valid(
    """
SELECT PULocationID AS zone_id, count(*) AS trips,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM trips b
         WHERE b.PULocationID = a.PULocationID AND b.DOLocationID = a.DOLocationID AND b.id <> a.id
           AND b.tpep_pickup_datetime BETWEEN a.tpep_pickup_datetime - INTERVAL 5 MINUTE
                                          AND a.tpep_pickup_datetime + INTERVAL 5 MINUTE
           AND a.passenger_count + b.passenger_count <= 6)) AS shareable_trips
FROM trips a GROUP BY 1
""",
    trips="SELECT *, row_number() OVER () AS id FROM (SELECT DISTINCT * FROM valid) d",
)
