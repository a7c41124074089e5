"""What really changed when a month's file is sent again.

Each part of a file (one zone on one day) has a fingerprint: row count and sums of
row hashes, which don't depend on the order of the rows but do on repeats. Only
parts whose fingerprints differ are compared row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timekeys import date_of
from tripflow.operators.clean import PICKUP
from tripflow.sources.tables import read_raw_trips

PART = ("batch_month", "zone_id", "pickup_date")


def _parts(trips: DataFrame, side: int) -> DataFrame:
    """All columns of ``trips``, the part each row belongs to, and which side it is on (-1 before, 1 now)."""
    return trips.select(
        "*", F.col("PULocationID").alias("zone_id"), date_of(PICKUP).alias("pickup_date"), F.lit(side).alias("side")
    )


def changed_parts(before: DataFrame, now: DataFrame) -> DataFrame:
    """Keys of the parts in which ``before`` and ``now`` differ; both have the same columns."""
    # Hashing skips NULLs, so where they stand is hashed as well.
    columns = [*[F.col(c).isNull() for c in before.columns], *before.columns]
    rows = _parts(before, -1).unionByName(_parts(now, 1)).select(*PART, "side", F.xxhash64(*columns).alias("hash"))
    low, high = F.col("hash").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("hash", 32)
    sums = rows.groupBy(*PART).agg(
        F.sum("side").alias("rows"), F.sum(F.col("side") * low).alias("low"), F.sum(F.col("side") * high).alias("high")
    )
    return sums.where("rows != 0 or low != 0 or high != 0").select(*PART)


def row_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Rows lost and gained in each changed part of a delivery.

    Rows are equal if every column is: NULL equals NULL, NaN equals NaN and 0.0 equals -0.0.
    A row held twice before and once now is lost once. A corrected row is lost in the part of
    its old values and gained in that of its new ones. Rows without a zone or pickup form
    parts of their own.
    """
    parts = changed_parts(before, now).select(*[F.col(c).alias(f"changed_{c}") for c in PART])
    same = [F.col(c).eqNullSafe(F.col(f"changed_{c}")) for c in PART]
    rows = _parts(before, -1).unionByName(_parts(now, 1)).join(parts, same, "left_semi")
    kinds = rows.groupBy(*[c for c in rows.columns if c != "side"]).agg(F.sum("side").alias("change"))
    return kinds.where(F.col("change") != 0).groupBy(*PART).agg(
        F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("rows_lost"),
        F.sum(F.greatest("change", F.lit(0))).alias("rows_gained"),
    )


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones and days whose rows in ``resent_trips`` differ from the months' original rows."""
    now = read_raw_trips(spark, tables_dir, "resent_trips")
    # A short list of months, so that the scan of the original trips leaves out all others.
    months = [r.batch_month for r in now.select("batch_month").distinct().collect()]
    before = read_raw_trips(spark, tables_dir).where(F.col("batch_month").isin(months))
    return row_changes(before, now)


REDELIVERY_CHANGES_SQL = """
SELECT batch_month, PULocationID AS zone_id, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       CAST(sum(greatest(-change, 0)) AS BIGINT) AS rows_lost, CAST(sum(greatest(change, 0)) AS BIGINT) AS rows_gained
FROM (SELECT * EXCLUDE (side), sum(side) AS change
      FROM (SELECT *, -1 AS side FROM raw_trips WHERE batch_month IN (SELECT batch_month FROM resent_trips)
            UNION ALL BY NAME SELECT *, 1 AS side FROM resent_trips) u
      GROUP BY ALL HAVING sum(side) <> 0) t
GROUP BY 1, 2, 3
"""
