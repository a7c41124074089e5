"""The pipeline over a live lake: monthly raw files in, cleaned and zone-hour layers and a warehouse out.

These are the jobs a scheduler runs month by month (or once for a year):

* ``clean_lake_month``: ``trips-raw/M.parquet`` -> ``trips-cleaned/M.parquet``
* ``roll_up_lake_month``: ``trips-cleaned/M.parquet`` -> ``trips-aggregated/M.parquet`` (one sorted file)
* ``load_lake_month``: ``trips-aggregated/M.parquet`` -> warehouse month M
* ``ingest_lake_months``: source files -> ``trips-raw/M.parquet`` for absent or undersized months
* ``backfill_lake``: every month of a year in one plan

Monthly raw files are read one by one with their own footer schema and
conformed by name, so files whose column types or name spellings drifted
still combine in one backfill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tripflow.functions import validate_month
from tripflow.operators.warehouse_rows import WAREHOUSE_COLUMNS, to_warehouse_rows
from tripflow.plans.backfill import DEFAULT_YEAR, clean_all_to_lake, roll_up_all_to_lake, surviving_backfill_rows
from tripflow.plans.monthly import clean_month_to_lake, roll_up_month_to_lake
from tripflow.plans.operations import SIZE_LIMIT, audit_months, lake_listing, land_month, month_file_sizes
from tripflow.sources import warehouse
from tripflow.sources.lake import AGGREGATED, RAW, Lake, overwrite, overwrite_partitions, read_month_files, replace_partitions
from tripflow.sources.tables import conform


def read_raw_month(spark: SparkSession, lake: Lake, month: str) -> DataFrame:
    """One landed raw month with its own schema, conformed to the canonical schema."""
    return conform(spark.read.parquet(lake.month_path(RAW, validate_month(month))))


def landed_months(spark: SparkSession, lake: Lake) -> set[str]:
    """Months with a landed raw file, from one listing of the raw layer (paths and sizes only)."""
    try:
        listing = lake_listing(spark, lake.layer(RAW))
    except AnalysisException:
        return set()
    return {r.batch_month for r in month_file_sizes(listing).select("batch_month").collect()}


def read_raw_months(spark: SparkSession, lake: Lake, months: list[str]) -> DataFrame:
    """The landed raw files of ``months``, conformed and combined; an absent month is an error.

    One scan per monthly file; the union only concatenates their partitions.
    """
    absent = sorted(set(months) - landed_months(spark, lake))
    if absent:
        raise FileNotFoundError(f"no raw files for {', '.join(absent)} in {lake.layer(RAW)}")
    frames = [read_raw_month(spark, lake, month) for month in months]
    combined = frames[0]
    for frame in frames[1:]:
        combined = combined.unionByName(frame, allowMissingColumns=True)
    return combined


def clean_lake_month(spark: SparkSession, lake_root: str, month: str) -> dict[str, int]:
    """Clean ``trips-raw/<month>.parquet`` into ``trips-cleaned/<month>.parquet``; returns row counts."""
    lake = Lake(lake_root)
    return clean_month_to_lake(read_raw_month(spark, lake, month), lake, month)


def roll_up_lake_month(spark: SparkSession, lake_root: str, month: str) -> dict[str, int]:
    """Roll the cleaned month up into one sorted zone-hour file; returns row counts."""
    return roll_up_month_to_lake(spark, Lake(lake_root), validate_month(month))


def load_lake_month(spark: SparkSession, lake_root: str, warehouse_path: str, month: str,
                    quarantine: bool = True) -> dict[str, int]:
    """Replace warehouse month ``month`` with the zone-hour file of batch ``month``.

    The batch is staged (casts validated) before the month is touched. With
    ``quarantine`` (the default) rows dated outside the month are set aside
    under ``<warehouse>_quarantine/<month>`` and the loaded count is checked;
    without it they are appended to their own months (plain
    delete-then-insert-all), which duplicates them on a rerun.
    """
    month = validate_month(month)
    lake = Lake(lake_root)
    staging = f"{lake.layer(AGGREGATED)}/_staging/{month}"
    overwrite(to_warehouse_rows(read_month_files(spark, lake.month_path(AGGREGATED, month))), staging)
    batch = spark.read.parquet(staging).select(*WAREHOUSE_COLUMNS)
    quarantine_path = f"{warehouse_path.rstrip('/')}_quarantine/{month}" if quarantine else None
    return warehouse.replace_month(spark, warehouse_path, batch, month, quarantine_path)


def backfill_lake(spark: SparkSession, lake_root: str, warehouse_path: str,
                  year: int = DEFAULT_YEAR) -> DataFrame:
    """Clean, roll up and load every month of ``year`` into the warehouse in one plan.

    Month semantics follow month-by-month loading: a batch's rows dated in a
    later month of the year are left out. Exactly the year's twelve warehouse
    months are replaced; rows dated in other years are set aside under
    ``<warehouse>_quarantine/<year>``. A month without a raw file is an error.
    """
    lake = Lake(lake_root)
    months = [f"{year:04d}-{m:02d}" for m in range(1, 13)]
    cleaned = clean_all_to_lake(read_raw_months(spark, lake, months), lake, months)
    cleaned = cleaned.filter(F.col("batch_month").isin(months))
    zone_hours = roll_up_all_to_lake(cleaned, lake, months)
    rows = surviving_backfill_rows(zone_hours, year).withColumn(
        warehouse.PARTITION, F.format_string("%04d-%02d", F.year("pickup_datetime"), F.month("pickup_datetime")))
    inside = rows.filter(F.col(warehouse.PARTITION).isin(months))
    replace_partitions(inside, warehouse_path, warehouse.PARTITION,
                       lambda: overwrite_partitions(inside, warehouse_path, warehouse.PARTITION), months)
    outside = rows.filter(~F.col(warehouse.PARTITION).isin(months)).select(*WAREHOUSE_COLUMNS)
    overwrite(outside, f"{warehouse_path.rstrip('/')}_quarantine/{year:04d}")
    return warehouse.read_table(spark, warehouse_path)


def ingest_lake_months(spark: SparkSession, lake_root: str, source_pattern: str, year: int = DEFAULT_YEAR,
                       size_limit: int = SIZE_LIMIT, min_landed_bytes: int = SIZE_LIMIT) -> DataFrame:
    """Land the months of ``year`` whose raw file is absent or undersized in the lake.

    ``source_pattern`` names each month's source file with a ``{month}``
    placeholder (any path Spark reads, e.g. an upstream bucket). The lake's
    raw layer is listed (paths and sizes only), every month needing ingest is
    copied unchanged into ``trips-raw/<month>.parquet``, and the job fails if
    a source month is missing or a landed file is below ``min_landed_bytes``.
    Returns ``batch_month, needs_ingest, rows_landed``.
    """
    lake = Lake(lake_root)
    try:
        sizes = month_file_sizes(lake_listing(spark, lake.layer(RAW)))
    except AnalysisException:
        sizes = spark.createDataFrame([], "batch_month string, size_bytes bigint")
    verdicts = audit_months(spark, sizes, year, size_limit)
    months = sorted(r.batch_month for r in verdicts.filter("needs_ingest").select("batch_month").collect())
    landed = []
    for month in months:
        try:
            source = spark.read.parquet(source_pattern.format(month=month))
        except AnalysisException as exc:
            raise RuntimeError(f"source month {month} is missing: {source_pattern.format(month=month)}") from exc
        landed.append((month, land_month(spark, source, lake, month, min_landed_bytes)))
    counts = spark.createDataFrame(landed, "batch_month string, rows_landed bigint")
    return verdicts.join(counts, "batch_month", "left").select(
        "batch_month", "needs_ingest", F.coalesce(F.col("rows_landed"), F.lit(0).cast("bigint")).alias("rows_landed"))
