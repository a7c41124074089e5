"""Pipeline operations: file audits, ingestion, restarts and the per-month entry point.

The lake listing (``lake_objects``: bucket, key, size) stands for what an
object-store listing returns; ``lake_listing`` builds the same shape from a
real lake folder with Spark's ``binaryFile`` source, reading no file bodies.
Monthly raw files are judged by size: a month must be fetched again when its
file is absent or no larger than the size limit, and a file passes the check
after landing when it is at least the limit (so exactly the limit does both).
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions import validate_month, year_months
from tripflow.plans.monthly import (
    clean_month_to_lake,
    existing_warehouse,
    roll_up_month_to_lake,
)
from tripflow.operators.warehouse_rows import WAREHOUSE_COLUMNS, to_warehouse_rows
from tripflow.sources import warehouse
from tripflow.sources.lake import AGGREGATED, RAW, Lake, overwrite, read_month_files, write_with_count
from tripflow.sources.tables import read_raw_trips, read_table
from tripflow.sources.workspace import run_folder

log = logging.getLogger("tripflow")

SIZE_LIMIT = 1_000_000
STAGES = ("ingest", "clean", "rollup", "load")
DEFAULT_YEAR = 2016
DEFAULT_MONTH = "2016-03"

_MONTH_FILE = r"^(\d{4}-\d{2})\.parquet$"
_MONTH_DIR_CHILD = r"^(\d{4}-\d{2})\.parquet/(.*)$"


def lake_listing(spark: SparkSession, lake_root: str) -> DataFrame:
    """``bucket, object_key, size_bytes, last_modified`` for every data file below ``lake_root``.

    Only paths and lengths are read. Spark hides names starting with ``_``
    or ``.``, so markers do not appear in this listing.
    """
    root = lake_root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_extract("path", r"/(trips-[a-z]+)/", 1).alias("bucket"),
        F.regexp_extract("path", r"/trips-[a-z]+/(.*)$", 1).alias("object_key"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
    ).filter(F.col("bucket") != "")


def landed_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the data files of one landed month (only that folder is listed)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
             .load(path).select("length"))
    return int(files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0])


def month_file_sizes(listing: DataFrame) -> DataFrame:
    """``batch_month, size_bytes`` of each raw monthly object named exactly ``YYYY-MM.parquet``.

    A month written by Spark is a folder of part files; its size is the sum
    of its data files.
    """
    raw = listing.filter(F.col("bucket") == RAW)
    exact = raw.filter(F.col("object_key").rlike(_MONTH_FILE)).select(
        F.regexp_extract("object_key", _MONTH_FILE, 1).alias("batch_month"), "size_bytes")
    parts = raw.filter(F.col("object_key").rlike(_MONTH_DIR_CHILD)).select(
        F.regexp_extract("object_key", _MONTH_DIR_CHILD, 1).alias("batch_month"), "size_bytes")
    return exact.unionByName(parts).groupBy("batch_month").agg(
        F.sum("size_bytes").cast("bigint").alias("size_bytes"))


def audit_months(spark: SparkSession, sizes: DataFrame, year: int = DEFAULT_YEAR,
                 size_limit: int = SIZE_LIMIT) -> DataFrame:
    """One verdict row per month of ``year``, also for months with no file."""
    size = F.col("size_bytes")
    return year_months(spark, year).join(sizes, "batch_month", "left").select(
        "batch_month", "size_bytes",
        (size.isNull() | (size <= F.lit(size_limit))).alias("needs_ingest"),
        (size >= F.lit(size_limit)).alias("passes_check"),
    )


def audit_landed_files(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                       size_limit: int = SIZE_LIMIT) -> DataFrame:
    """Whether each month's raw file has landed, its size, and the re-fetch and size-check verdicts."""
    listing = read_table(spark, tables_dir, "lake_objects")
    sizes = listing.filter(F.col("bucket") == RAW).filter(F.col("object_key").rlike(_MONTH_FILE)) \
        .select(F.regexp_extract("object_key", _MONTH_FILE, 1).alias("batch_month"), "size_bytes")
    return audit_months(spark, sizes, year, size_limit)


def read_month_part_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month directory of the cleaned and aggregated buckets: the data files a reader takes.

    A data file is a direct child ending in ``.parquet`` whose name does not
    start with ``_`` or ``.``; deeper objects (``_temporary/`` leftovers) are
    flagged, and the ``_SUCCESS`` marker is reported.
    """
    listing = read_table(spark, tables_dir, "lake_objects").filter(
        F.col("bucket").isin("trips-cleaned", "trips-aggregated")
        & F.col("object_key").rlike(_MONTH_DIR_CHILD))
    child = F.regexp_extract("object_key", _MONTH_DIR_CHILD, 2)
    direct = ~child.contains("/")
    data = direct & child.endswith(".parquet") & ~child.startswith("_") & ~child.startswith(".")
    return listing.groupBy(
        "bucket", F.regexp_extract("object_key", _MONTH_DIR_CHILD, 1).alias("batch_month")
    ).agg(
        F.count_if(data).alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.bool_or(direct & (child == "_SUCCESS")).alias("has_success"),
        F.bool_or(~direct).alias("has_leftovers"),
    )


def resume_backfill(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """For each month of ``year``, the first stage a restart must run and how many stages remain.

    A stage is done when its latest started attempt (ties to the larger
    run id) succeeded; a restart reruns every later stage too.
    """
    runs = read_table(spark, tables_dir, "stage_runs").filter(F.col("started_at").isNotNull())
    decided = runs.groupBy("batch_month", "stage").agg(
        F.max_by("state", F.struct("started_at", "run_id")).alias("state"))
    stage_list = F.array(*[F.lit(s) for s in STAGES])
    grid = year_months(spark, year).select("batch_month", F.posexplode(stage_list).alias("pos", "stage"))
    done = grid.join(decided, ["batch_month", "stage"], "left").withColumn(
        "done", F.coalesce(F.col("state") == "success", F.lit(False)))
    first = done.groupBy("batch_month").agg(F.min(F.when(~F.col("done"), F.col("pos"))).alias("first"))
    return first.select(
        "batch_month",
        F.when(F.col("first").isNotNull(), F.element_at(stage_list, F.col("first") + 1)).alias("next_stage"),
        F.coalesce(F.lit(len(STAGES)) - F.col("first"), F.lit(0)).cast("int").alias("stages_left"),
    )


def land_month(spark: SparkSession, source: DataFrame, lake: Lake, month: str,
               min_landed_bytes: int = SIZE_LIMIT) -> int:
    """Copy one month's source rows unchanged into ``trips-raw/<month>.parquet``; returns the rows landed.

    Fails when the source has no rows for the month or the landed file is
    smaller than ``min_landed_bytes``.
    """
    path = lake.month_path(RAW, month)
    rows = write_with_count(source, lambda df: overwrite(df, path), f"landed {month}")
    if rows == 0:
        raise RuntimeError(f"source month {month} is missing: no rows to land")
    size_bytes = landed_bytes(spark, path)
    if size_bytes < min_landed_bytes:
        raise RuntimeError(
            f"landed file for {month} has {size_bytes} bytes, below the {min_landed_bytes}-byte limit")
    return rows


def ingest_missing_months(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR,
                          size_limit: int = SIZE_LIMIT, min_landed_bytes: int = SIZE_LIMIT,
                          lake_root: str | None = None) -> DataFrame:
    """Land only the months whose raw file is absent or undersized; report rows landed per month.

    ``raw_trips`` stands for the remote source: a month's file holds the rows
    with that ``batch_month``. Each landed month is its own raw file, written
    by one Spark job reading only that month. ``min_landed_bytes`` is the size
    a landed file must reach (1,000,000 in production, where monthly files are
    hundreds of megabytes).
    """
    verdicts = audit_landed_files(spark, tables_dir, year, size_limit)
    months = [r.batch_month for r in verdicts.filter("needs_ingest").select("batch_month").collect()]
    lake = Lake(lake_root or run_folder(spark, "ingest_missing_months"))
    source = read_table(spark, tables_dir, "raw_trips")
    landed = []
    for month in sorted(months):
        rows = land_month(spark, source.filter(F.col("batch_month") == month), lake, month,
                          min_landed_bytes)
        landed.append((month, rows))
    counts = spark.createDataFrame(landed, "batch_month string, rows_landed bigint")
    return verdicts.join(counts, "batch_month", "left").select(
        "batch_month", "needs_ingest",
        F.coalesce(F.col("rows_landed"), F.lit(0).cast("bigint")).alias("rows_landed"))


def run_month_entry(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH,
                    min_landed_bytes: int = SIZE_LIMIT) -> DataFrame:
    """The per-month entry point: ingest if needed, clean, roll up and load one month.

    The month argument is validated before anything is read. Returns the
    row count each stage logged: raw, cleaned, zone_hours and the loaded
    warehouse month.
    """
    month = validate_month(month)
    root = run_folder(spark, f"run_month_{month}")
    lake = Lake(f"{root}/lake")
    verdict = audit_landed_files(spark, tables_dir, int(month[:4])).filter(F.col("batch_month") == month).first()
    source = read_raw_trips(spark, tables_dir).filter(F.col("batch_month") == month)
    if verdict.needs_ingest:
        land_month(spark, source, lake, month, min_landed_bytes)
        raw = read_raw_trips(spark, f"{lake.layer(RAW)}", month)
    else:
        raw = source
    cleaned = clean_month_to_lake(raw, lake, month)
    rolled = roll_up_month_to_lake(spark, lake, month)
    staging = f"{root}/staging/{month}"
    overwrite(to_warehouse_rows(read_month_files(spark, lake.month_path(AGGREGATED, month))), staging)
    batch = spark.read.parquet(staging).select(*WAREHOUSE_COLUMNS)
    path = existing_warehouse(spark, tables_dir, root)
    loaded = warehouse.replace_month(spark, path, batch, month)
    rows = [("raw", cleaned["raw"]), ("cleaned", cleaned["cleaned"]),
            ("zone_hours", rolled["zone_hours"]), ("warehouse_month", loaded["after"])]
    return spark.createDataFrame(rows, "stage string, row_count bigint")


def main(argv: list[str] | None = None) -> int:
    """Command line: ``python -m tripflow.plans.operations TABLES_DIR YYYY-MM``; exit code 1 on any error."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 2:
        print("usage: python -m tripflow.plans.operations TABLES_DIR YYYY-MM", file=sys.stderr)
        return 1
    tables_dir, month = args
    try:
        validate_month(month)
        spark = SparkSession.builder.appName(f"tripflow-month-{month}").getOrCreate()
        try:
            run_month_entry(spark, tables_dir, month).show()
        finally:
            spark.stop()
    except Exception as exc:
        print(f"ERROR: {exc}", file=sys.stderr)
        return 1
    return 0


# ---------------------------------------------------------------- reference SQL

AUDIT_LANDED_FILES_SQL = r"""
WITH months AS (SELECT strftime(m, '%Y-%m') AS batch_month
                FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 MONTH) t(m)),
files AS (SELECT regexp_extract(object_key, '^(\d{4}-\d{2})\.parquet$', 1) AS batch_month, size_bytes
          FROM lake_objects WHERE bucket = 'trips-raw' AND regexp_matches(object_key, '^\d{4}-\d{2}\.parquet$'))
SELECT m.batch_month, f.size_bytes,
       f.size_bytes IS NULL OR f.size_bytes <= 1000000 AS needs_ingest,
       f.size_bytes >= 1000000 AS passes_check
FROM months m LEFT JOIN files f ON f.batch_month = m.batch_month
"""

READ_MONTH_PART_FILES_SQL = r"""
WITH o AS (SELECT bucket, regexp_extract(object_key, '^(\d{4}-\d{2})\.parquet/(.*)$', 1) AS batch_month,
                  regexp_extract(object_key, '^(\d{4}-\d{2})\.parquet/(.*)$', 2) AS child, size_bytes
           FROM lake_objects
           WHERE bucket IN ('trips-cleaned', 'trips-aggregated')
             AND regexp_matches(object_key, '^(\d{4}-\d{2})\.parquet/(.*)$')),
c AS (SELECT *, NOT contains(child, '/') AS direct,
             NOT contains(child, '/') AND ends_with(child, '.parquet')
               AND NOT starts_with(child, '_') AND NOT starts_with(child, '.') AS data
      FROM o)
SELECT bucket, batch_month, count_if(data) AS data_files,
       CAST(coalesce(sum(CASE WHEN data THEN size_bytes END), 0) AS BIGINT) AS data_bytes,
       bool_or(direct AND child = '_SUCCESS') AS has_success, bool_or(NOT direct) AS has_leftovers
FROM c GROUP BY 1, 2
"""

RESUME_BACKFILL_SQL = """
WITH months AS (SELECT strftime(m, '%Y-%m') AS batch_month
                FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2017-01-01', INTERVAL 1 MONTH) t(m)),
stages AS (SELECT * FROM (VALUES ('ingest', 0), ('clean', 1), ('rollup', 2), ('load', 3)) s(stage, pos)),
decided AS (SELECT batch_month, stage, arg_max(state, (started_at, run_id)) AS state
            FROM stage_runs WHERE started_at IS NOT NULL GROUP BY 1, 2),
g AS (SELECT m.batch_month, s.stage, s.pos, coalesce(d.state = 'success', false) AS done
      FROM months m CROSS JOIN stages s
      LEFT JOIN decided d ON d.batch_month = m.batch_month AND d.stage = s.stage),
f AS (SELECT batch_month, min(CASE WHEN NOT done THEN pos END) AS first FROM g GROUP BY 1)
SELECT batch_month,
       CASE first WHEN 0 THEN 'ingest' WHEN 1 THEN 'clean' WHEN 2 THEN 'rollup' WHEN 3 THEN 'load' END
         AS next_stage,
       CAST(coalesce(4 - first, 0) AS INTEGER) AS stages_left
FROM f
"""

INGEST_MISSING_MONTHS_SQL = f"""
WITH audit AS ({AUDIT_LANDED_FILES_SQL}),
src AS (SELECT batch_month, count(*) AS n FROM raw_trips GROUP BY 1)
SELECT a.batch_month, a.needs_ingest,
       CASE WHEN a.needs_ingest THEN coalesce(s.n, 0) ELSE 0 END AS rows_landed
FROM audit a LEFT JOIN src s ON s.batch_month = a.batch_month
"""


if __name__ == "__main__":
    raise SystemExit(main())
