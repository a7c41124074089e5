"""Travel minutes between all connected zones, also where no trip went directly.

Trips are first reduced to one row per pair of zones. Chains then double in length with
every round, so a few rounds connect all zones; the tables of a round grow with the number
of zone pairs, not with the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.clean import DURATION
from tripflow.plans.inputs import valid_trips
from tripflow.sources.workspace import cut_lineage

# Durations have two decimals, so a median is a whole number of these parts of a minute.
_PARTS = 200


def shortest_chains(direct: DataFrame) -> DataFrame:
    """The smallest total ``parts`` over all chains of ``direct`` rows between two different zones."""
    best = cut_lineage(direct.select("from_zone_id", "to_zone_id", "parts"))
    # A fixed number of partitions: the table is small, but a round meets many more chains.
    tasks = int(direct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        onward = best.select(F.col("from_zone_id").alias("via"), F.col("to_zone_id").alias("end"), F.col("parts").alias("more"))
        chains = best.repartition(tasks, "from_zone_id", "to_zone_id").join(onward, F.col("to_zone_id") == F.col("via")).where("from_zone_id != end")
        longer = chains.select("from_zone_id", F.col("end").alias("to_zone_id"), (F.col("parts") + F.col("more")).alias("parts"), F.lit(None).cast("long").alias("known"))
        offers = best.withColumn("known", F.col("parts")).unionByName(longer)
        pairs = offers.groupBy("from_zone_id", "to_zone_id").agg(F.min("parts").alias("parts"), F.min("known").alias("known"))
        pairs = cut_lineage(pairs)
        best = pairs.drop("known")
        if pairs.where("known is null or parts < known").isEmpty():
            return best


def travel_times(trips: DataFrame, min_trips: int) -> DataFrame:
    """``minutes`` from each zone to every other that chains of direct pairs connect.

    A pair is direct if at least ``min_trips`` trips went that way; its time is their median,
    even if a chain would be shorter.
    """
    pairs = trips.where("PULocationID != DOLocationID").groupBy(
        F.col("PULocationID").alias("from_zone_id"), F.col("DOLocationID").alias("to_zone_id")
    )
    median = F.round(F.median(DURATION) * _PARTS).cast("long")
    counted = cut_lineage(pairs.agg(F.count(F.lit(1)).alias("trips"), median.alias("own")))
    direct = counted.where(F.col("trips") >= min_trips).withColumnRenamed("own", "parts")
    rows = shortest_chains(direct).join(counted, ["from_zone_id", "to_zone_id"], "left")
    trips_made = F.coalesce("trips", F.lit(0))
    is_direct = trips_made >= min_trips
    return rows.select(
        "from_zone_id",
        "to_zone_id",
        (F.when(is_direct, F.col("own")).otherwise(F.col("parts")) / float(_PARTS)).alias("minutes"),
        is_direct.alias("direct"),
        trips_made.cast("long").alias("trips"),
    )


def zone_travel_times(spark: SparkSession, tables_dir: str, min_trips: int = 5) -> DataFrame:
    """Travel minutes between all connected zones, from the valid trips of all months."""
    return travel_times(valid_trips(spark, tables_dir), min_trips)
