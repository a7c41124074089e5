"""Conversion of zone-hour metrics into the warehouse table's row shape.

The warehouse keeps six columns in a fixed order with narrower types than the
lake: ``int`` ids and counts, ``decimal(10,2)`` averages and a whole-minute
duration. Spark runs with ANSI casts, so a value that does not fit raises an
error instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WAREHOUSE_SCHEMA = T.StructType(
    [
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("trip_count", T.IntegerType()),
        T.StructField("avg_fare_amount", T.DecimalType(10, 2)),
        T.StructField("avg_trip_distance", T.DecimalType(10, 2)),
        T.StructField("avg_trip_duration", T.IntegerType()),
    ]
)

WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE_SCHEMA.fields)


def to_warehouse_rows(zone_hours: DataFrame) -> DataFrame:
    """Select the six warehouse columns in order and narrow their types.

    The duration average is rounded to whole minutes with halves going to the
    even neighbour (12.5 -> 12, 13.5 -> 14) before the integer cast.
    """
    return zone_hours.select(
        F.col("zone_id").cast("int").alias("zone_id"),
        F.col("pickup_datetime").cast("timestamp_ntz").alias("pickup_datetime"),
        F.col("trip_count").cast("int").alias("trip_count"),
        F.col("avg_fare_amount").cast("decimal(10,2)").alias("avg_fare_amount"),
        F.col("avg_trip_distance").cast("decimal(10,2)").alias("avg_trip_distance"),
        F.bround(F.col("avg_trip_duration"), 0).cast("int").alias("avg_trip_duration"),
    )
