"""Zone-hour roll-up: trips and mean fare, distance and duration per pickup zone and hour.

One row per (zone, wall-clock hour) that has trips; idle hours give no row.
The grouping runs as a partial aggregate in every scan task followed by a
final aggregate after one hash exchange, so a hot zone never concentrates raw
rows in one task: each task ships at most one partial row per zone-hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions import hour_bucket, rounded_mean, to_cents
from tripflow.operators.clean import DURATION, PICKUP

ZONE_HOUR_COLUMNS = (
    "zone_id",
    "pickup_datetime",
    "trip_count",
    "avg_fare_amount",
    "avg_trip_distance",
    "avg_trip_duration",
)

# Metric name -> cleaned column averaged into it.
AVERAGED = {
    "avg_fare_amount": "fare_amount",
    "avg_trip_distance": "trip_distance",
    "avg_trip_duration": DURATION,
}


def cents_sums() -> list[Column]:
    """Partial-aggregate expressions: row count and exact cents sums of each averaged column."""
    sums = [F.sum(to_cents(src)).alias(f"_{name}_cents") for name, src in AVERAGED.items()]
    return [F.count(F.lit(1)).alias("trip_count"), *sums]


def finish_means() -> list[Column]:
    """Turn the cents sums of ``cents_sums`` into the three rounded means."""
    return [
        rounded_mean(F.col(f"_{name}_cents"), F.col("trip_count")).alias(name)
        for name in AVERAGED
    ]


def zone_hour_metrics(cleaned: DataFrame, *keys: str) -> DataFrame:
    """Roll cleaned trips up by ``keys`` (e.g. ``batch_month``), pickup zone and hour.

    Columns: ``*keys``, then ``zone_id``, ``pickup_datetime``, ``trip_count``
    and the three means, each the exact mean of cent-rounded values rounded
    half up to 2 decimals.
    """
    grouped = cleaned.groupBy(
        *[F.col(k) for k in keys],
        F.col("PULocationID").alias("zone_id"),
        hour_bucket(PICKUP).alias("pickup_datetime"),
    ).agg(*cents_sums())
    return grouped.select(
        *keys, "zone_id", "pickup_datetime", "trip_count", *finish_means()
    )
