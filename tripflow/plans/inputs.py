"""Input DataFrames shared by the report jobs.

These are lazy plans: a report built on ``valid_trips`` reads only the raw
columns it needs, and the validity rules reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.clean import clean_trips
from tripflow.operators.warehouse_rows import WAREHOUSE_COLUMNS
from tripflow.sources.tables import read_raw_trips, read_table


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips of every batch month (the cleaned layer, as a lazy plan)."""
    return clean_trips(read_raw_trips(spark, tables_dir))


def warehouse_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The warehouse table ``aggregated_zones``, all rows as stored."""
    return read_table(spark, tables_dir, "aggregated_zones").select(*WAREHOUSE_COLUMNS)


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup ``zone_shapes``: id, borough, name, service zone and GeoJSON shape."""
    return read_table(spark, tables_dir, "zone_shapes")
