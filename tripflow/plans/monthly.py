"""Month-at-a-time jobs: clean, roll up, convert and load one batch month.

Each job takes the session and the folder of input tables, plus the month
(default 2016-03). Outputs go to a lake root (by default a new folder below
the shared ``spark.checkpoint.dir``), and the job returns what it wrote, read
back. Row counts of every stage are logged from the writing pass itself.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import validate_month
from tripflow.operators.clean import clean_trips
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.operators.warehouse_rows import WAREHOUSE_COLUMNS, to_warehouse_rows as warehouse_typed
from tripflow.plans.reference_sql import MONTH_ZONE_HOURS_SQL, WAREHOUSE_ROWS_SQL, with_valid
from tripflow.sources import warehouse
from tripflow.sources.lake import (
    AGGREGATED,
    CLEANED,
    Lake,
    overwrite,
    observed_rows,
    overwrite_single_sorted_file,
    read_month_files,
    write_with_count,
)
from tripflow.sources.tables import read_raw_trips, read_table
from tripflow.sources.workspace import run_folder

log = logging.getLogger("tripflow")

DEFAULT_MONTH = "2016-03"


def raw_month(spark: SparkSession, tables_dir: str, month: str) -> DataFrame:
    """Raw trips delivered in batch ``month`` (the filter reaches the Parquet scan)."""
    return read_raw_trips(spark, tables_dir).filter(F.col("batch_month") == validate_month(month))


def clean_month_to_lake(raw: DataFrame, lake: Lake, month: str) -> dict[str, int]:
    """Clean one month's raw rows into ``trips-cleaned/<month>.parquet``.

    Raw and cleaned counts are observed during the single writing pass.
    """
    raw_seen = Observation(f"raw {month}")
    counted = raw.observe(raw_seen, F.count(F.lit(1)).alias("rows"))
    path = lake.month_path(CLEANED, month)
    cleaned = write_with_count(clean_trips(counted), lambda df: overwrite(df, path), f"cleaned {month}")
    raw_rows = observed_rows(raw_seen)
    log.info("month %s: %d raw rows, %d cleaned rows", month, raw_rows, cleaned)
    return {"raw": raw_rows, "cleaned": cleaned}


def roll_up_month_to_lake(spark: SparkSession, lake: Lake, month: str) -> dict[str, int]:
    """Roll ``trips-cleaned/<month>`` up into one sorted file at ``trips-aggregated/<month>``."""
    cleaned_seen = Observation(f"cleaned read {month}")
    cleaned = read_month_files(spark, lake.month_path(CLEANED, month))
    counted = cleaned.observe(cleaned_seen, F.count(F.lit(1)).alias("rows"))
    path = lake.month_path(AGGREGATED, month)
    rows = write_with_count(
        zone_hour_metrics(counted),
        lambda df: overwrite_single_sorted_file(df, path, "pickup_datetime", "zone_id"),
        f"zone hours {month}",
    )
    cleaned_rows = observed_rows(cleaned_seen)
    log.info("month %s: %d cleaned rows read, %d zone-hour rows", month, cleaned_rows, rows)
    return {"cleaned": cleaned_rows, "zone_hours": rows}


def clean_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                lake_root: str | None = None) -> DataFrame:
    """Clean batch ``month`` of raw trips and write the cleaned month; returns it read back."""
    month = validate_month(month)
    lake = Lake(lake_root or run_folder(spark, "clean_month"))
    clean_month_to_lake(raw_month(spark, tables_dir, month), lake, month)
    return read_month_files(spark, lake.month_path(CLEANED, month))


def roll_up_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                  lake_root: str | None = None) -> DataFrame:
    """Clean and roll up batch ``month`` into zone-hour metrics, one sorted file; returns it read back."""
    month = validate_month(month)
    lake = Lake(lake_root or run_folder(spark, "roll_up_month"))
    clean_month_to_lake(raw_month(spark, tables_dir, month), lake, month)
    roll_up_month_to_lake(spark, lake, month)
    return read_month_files(spark, lake.month_path(AGGREGATED, month))


def to_warehouse_rows(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                      lake_root: str | None = None) -> DataFrame:
    """Batch ``month``'s zone-hour metrics in the warehouse's six columns and types."""
    return warehouse_typed(roll_up_month(spark, tables_dir, month, lake_root))


def staged_batch(spark: SparkSession, tables_dir: str, month: str, root: str) -> DataFrame:
    """Run clean and roll-up for ``month`` and stage its warehouse rows under ``root``.

    Staging materialises (and so validates, including the narrowing casts)
    the batch before the warehouse is touched.
    """
    lake = Lake(f"{root}/lake")
    rows = to_warehouse_rows(spark, tables_dir, month, lake.root)
    staging = f"{root}/staging/{month}"
    overwrite(rows, staging)
    return spark.read.parquet(staging).select(*WAREHOUSE_COLUMNS)


def existing_warehouse(spark: SparkSession, tables_dir: str, root: str) -> str:
    """A warehouse at ``root/warehouse`` holding the rows of the ``aggregated_zones`` table."""
    path = f"{root}/warehouse"
    current = read_table(spark, tables_dir, "aggregated_zones").select(*WAREHOUSE_COLUMNS)
    warehouse.new_table(spark, path, current)
    return path


def replace_warehouse_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Replace calendar ``month`` of the warehouse with batch ``month``: delete the month, insert the whole batch.

    Every row of the month is deleted, then every batch row is inserted,
    including rows dated in other months (they are appended to those months,
    so a rerun duplicates them). Returns the whole warehouse after the load.
    """
    month = validate_month(month)
    root = run_folder(spark, "replace_warehouse_month")
    batch = staged_batch(spark, tables_dir, month, root)
    path = existing_warehouse(spark, tables_dir, root)
    warehouse.replace_month(spark, path, batch, month)
    return warehouse.read_table(spark, path)


def load_month_with_quarantine(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Replace calendar ``month`` with the batch's in-month rows; set the others aside.

    Rows dated outside the month go to ``quarantine/<month>`` next to the
    warehouse instead of being loaded, so running the load twice gives the
    same table. The month's row count is checked after the load.
    """
    month = validate_month(month)
    root = run_folder(spark, "load_month_with_quarantine")
    batch = staged_batch(spark, tables_dir, month, root)
    path = existing_warehouse(spark, tables_dir, root)
    warehouse.replace_month(spark, path, batch, month, quarantine_path=f"{root}/quarantine/{month}")
    return warehouse.read_table(spark, path)


def delete_warehouse_month(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The warehouse without calendar ``month``: one partition folder emptied."""
    month = validate_month(month)
    root = run_folder(spark, "delete_warehouse_month")
    path = existing_warehouse(spark, tables_dir, root)
    warehouse.delete_month(spark, path, month)
    return warehouse.read_table(spark, path)


def append_to_warehouse(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The warehouse with batch ``month``'s rows appended: no deletion, no deduplication."""
    month = validate_month(month)
    root = run_folder(spark, "append_to_warehouse")
    batch = staged_batch(spark, tables_dir, month, root)
    path = existing_warehouse(spark, tables_dir, root)
    warehouse.append_rows(batch, path)
    return warehouse.read_table(spark, path)


# Reference SQL of the jobs above for the default month 2016-03.
CLEAN_MONTH_SQL = with_valid("SELECT * FROM valid WHERE batch_month = '2016-03'")

ROLL_UP_MONTH_SQL = with_valid(MONTH_ZONE_HOURS_SQL)

TO_WAREHOUSE_ROWS_SQL = with_valid(WAREHOUSE_ROWS_SQL, zone_hours=MONTH_ZONE_HOURS_SQL)

_MARCH = ("pickup_datetime >= TIMESTAMP '2016-03-01 00:00:00' "
          "AND pickup_datetime < TIMESTAMP '2016-04-01 00:00:00'")

REPLACE_WAREHOUSE_MONTH_SQL = with_valid(
    f"SELECT * FROM aggregated_zones WHERE NOT ({_MARCH})\n"
    "UNION ALL SELECT * FROM batch",
    zone_hours=MONTH_ZONE_HOURS_SQL, batch=WAREHOUSE_ROWS_SQL,
)

LOAD_MONTH_WITH_QUARANTINE_SQL = with_valid(
    f"SELECT * FROM aggregated_zones WHERE NOT ({_MARCH})\n"
    f"UNION ALL SELECT * FROM batch WHERE {_MARCH}",
    zone_hours=MONTH_ZONE_HOURS_SQL, batch=WAREHOUSE_ROWS_SQL,
)

DELETE_WAREHOUSE_MONTH_SQL = f"SELECT * FROM aggregated_zones WHERE NOT ({_MARCH})"

APPEND_TO_WAREHOUSE_SQL = with_valid(
    "SELECT * FROM aggregated_zones UNION ALL SELECT * FROM batch",
    zone_hours=MONTH_ZONE_HOURS_SQL, batch=WAREHOUSE_ROWS_SQL,
)
