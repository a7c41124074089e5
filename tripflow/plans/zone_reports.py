"""Reports that join trips with the zone lookup: revenue with all subtotals, and trips by area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import cents_to_decimal, to_cents
from tripflow.functions.geo import square_miles
from tripflow.plans.inputs import valid_trips, zone_lookup
from tripflow.plans.reference_sql import with_valid


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue by batch month, pickup borough and payment type, with every subtotal.

    A column that a row sums over is NULL and has its ``all_`` flag set, which tells it from
    trips without a payment type. Unknown zones count as borough 'Unmatched'. Trips are summed
    once per month, zone and payment type; the subtotals are made from those few rows.
    """
    sums = valid_trips(spark, tables_dir).groupBy("batch_month", "PULocationID", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_cents("fare_amount")).alias("fare"), F.sum(to_cents("total_amount")).alias("total")
    )
    boroughs = zone_lookup(spark, tables_dir).select(F.col("zone_id").cast("bigint").alias("PULocationID"), "borough")
    rows = sums.join(boroughs, "PULocationID", "left").withColumn("borough", F.coalesce("borough", F.lit("Unmatched")))
    keys = {"batch_month": "all_months", "borough": "all_boroughs", "payment_type": "all_payments"}
    return rows.cube(*keys).agg(
        *[F.grouping(key).cast("boolean").alias(flag) for key, flag in keys.items()],
        F.sum("trips").alias("trips"),
        cents_to_decimal(F.sum("fare")).alias("fare_revenue"),
        cents_to_decimal(F.sum("total")).alias("total_revenue"),
    )


def trips_per_square_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid pickups, area and pickups per square mile for every zone of the lookup."""
    trips = valid_trips(spark, tables_dir).groupBy(F.col("PULocationID").alias("zone")).agg(F.count(F.lit(1)).alias("trips"))
    zones = zone_lookup(spark, tables_dir).select("zone_id", square_miles("geometry").alias("square_miles"))
    joined = zones.join(trips, F.col("zone_id") == F.col("zone"), "left")
    count = F.coalesce("trips", F.lit(0).cast("bigint"))
    return joined.select(
        "zone_id", count.alias("trips"), "square_miles",
        F.when(F.col("square_miles") > 0, count / F.col("square_miles")).alias("trips_per_square_mile"),
    )


REVENUE_CUBE_SQL = with_valid(
    """
SELECT batch_month, borough, payment_type, grouping(batch_month) = 1 AS all_months,
       grouping(borough) = 1 AS all_boroughs, grouping(payment_type) = 1 AS all_payments, count(*) AS trips,
       CAST(sum(CAST(round(fare_amount * 100) AS BIGINT)) / 100 AS DECIMAL(38,2)) AS fare_revenue,
       CAST(sum(CAST(round(total_amount * 100) AS BIGINT)) / 100 AS DECIMAL(38,2)) AS total_revenue
FROM trips GROUP BY CUBE (batch_month, borough, payment_type)
""",
    trips="""SELECT v.*, coalesce(s.borough, 'Unmatched') AS borough
FROM valid v LEFT JOIN zone_shapes s ON s.zone_id = v.PULocationID""",
)

TRIPS_PER_SQUARE_MILE_SQL = with_valid(
    """
SELECT z.zone_id, coalesce(t.trips, 0) AS trips, a.square_miles,
       CASE WHEN a.square_miles > 0 THEN coalesce(t.trips, 0) / a.square_miles END AS trips_per_square_mile
FROM zone_shapes z LEFT JOIN areas a ON a.zone_id = z.zone_id
LEFT JOIN (SELECT PULocationID, count(*) AS trips FROM valid GROUP BY 1) t ON t.PULocationID = z.zone_id
""",
    polygons="""SELECT zone_id, unnest(CASE geometry->>'type'
         WHEN 'Polygon' THEN [CAST(geometry->'coordinates' AS DOUBLE[][][])]
         WHEN 'MultiPolygon' THEN CAST(geometry->'coordinates' AS DOUBLE[][][][]) END) AS rings FROM zone_shapes""",
    rings="SELECT zone_id, unnest(rings) AS r, unnest(range(len(rings))) AS place FROM polygons",
    areas="""SELECT zone_id, 3958.76 * 3958.76 * sum(CASE place WHEN 0 THEN 1 ELSE -1 END * abs(list_sum(list_transform(
         range(1, len(r)), lambda i: radians(r[i + 1][1] - r[i][1]) * (sin(radians(r[i][2])) + sin(radians(r[i + 1][2]))) / 2
       )))) AS square_miles FROM rings GROUP BY 1""",
)
