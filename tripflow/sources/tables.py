"""Reading the input tables and reconciling trip-file schemas.

Input tables are Parquet datasets named ``<tables_dir>/<name>.parquet``.
Monthly trip files drift over time (``passenger_count`` stored as ``bigint``
or ``double``, ``airport_fee`` spelled ``Airport_fee``, an extra
``ehail_fee``), and neither ``mergeSchema`` nor one explicit schema reads such
files together. Each file is therefore read with its own footer schema and
conformed by name, ignoring case, to the canonical schema before a
``unionByName``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Canonical raw trip schema: names, order and types of the regular monthly files.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("batch_month", T.StringType()),
    ]
)

RAW_TRIP_COLUMNS = tuple(f.name for f in RAW_TRIP_SCHEMA.fields)

# Messages about single trip records: which record, what happened to it, and the whole record afterwards.
TRIP_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        *[
            RAW_TRIP_SCHEMA[name]
            for name in (
                "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count", "trip_distance",
                "PULocationID", "DOLocationID", "payment_type", "fare_amount", "tip_amount", "tolls_amount",
                "total_amount",
            )
        ],
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table, with the schema stored in its files."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA, keep_extra: bool = True) -> DataFrame:
    """Match ``df``'s columns to ``schema`` by name ignoring case, casting to its types.

    Columns of ``schema`` that ``df`` lacks become NULL. Columns ``df`` has
    beyond ``schema`` follow, unchanged, when ``keep_extra`` is set; the
    ``batch_month`` column, if canonical, stays last.
    """
    by_lower = {c.lower(): c for c in df.columns}
    selected = []
    for field in schema.fields:
        source = by_lower.pop(field.name.lower(), None)
        if source is None:
            selected.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            selected.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    if keep_extra and by_lower:
        extras = [F.col(f"`{c}`") for c in df.columns if c.lower() in by_lower]
        if schema.fields[-1].name == "batch_month":
            selected = selected[:-1] + extras + selected[-1:]
        else:
            selected = selected + extras
    return df.select(*selected)


def read_raw_trips(spark: SparkSession, tables_dir: str, name: str = "raw_trips") -> DataFrame:
    """The raw trip table conformed to the canonical schema (extras kept)."""
    return conform(read_table(spark, tables_dir, name))
