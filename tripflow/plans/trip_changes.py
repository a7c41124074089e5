"""The current trip table, built from messages about new, corrected and withdrawn trip records.

Messages may repeat and arrive in any order; of each record the message with the highest
``change_id`` counts. One grouped pass finds it: the largest and the smallest row with that
id are equal unless the record is contradictory. Tasks reduce their own messages first, so a
record with very many of them reaches the shuffle about once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tripflow.sources.tables import TRIP_CHANGE_SCHEMA, read_table
from tripflow.sources.workspace import run_folder

VOID = "void"
_KEYS = ("record_id", "change_id")
_VALUES = tuple(c for c in TRIP_CHANGE_SCHEMA.fieldNames() if c not in _KEYS)
_LATEST_SCHEMA = StructType([*TRIP_CHANGE_SCHEMA.fields]).add("status", StringType())


def latest_messages(messages: DataFrame) -> DataFrame:
    """The latest message of every record with its ``status``: ``current``, ``void`` or ``contradictory``.

    A record is contradictory if different rows share its highest ``change_id``; one of them is returned.
    NULL equals NULL and NaN equals NaN.
    """
    values = F.struct(*_VALUES).alias("values")
    ends = messages.groupBy("record_id").agg(
        F.max(F.struct("change_id", values)).alias("high"),
        F.min(F.struct(F.bitwise_not("change_id").alias("newest_first"), values)).alias("low"),
    )
    status = (
        F.when(~F.col("high.values").eqNullSafe(F.col("low.values")), "contradictory")
        .when(F.col("high.values.op") == VOID, "void")
        .otherwise("current")
    )
    rows = ends.select("record_id", "high.change_id", "high.values.*", status.alias("status"))
    return rows.select(*_LATEST_SCHEMA.fieldNames())


def _read_latest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_LATEST_SCHEMA).parquet(f"{folder}/latest")


def read_contradictory(spark: SparkSession, folder: str) -> DataFrame:
    """All different messages that share the highest ``change_id`` of a contradictory record."""
    return spark.read.schema(TRIP_CHANGE_SCHEMA).parquet(f"{folder}/contradictory")


def read_current_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The current trip table that ``apply_changes`` wrote to ``folder``; only its own files are read."""
    current = _read_latest(spark, folder).where(F.col("status") == "current")
    return current.select(*_KEYS, *[c for c in _VALUES if c != "op"])


def apply_changes(messages: DataFrame, folder: str, previous: str | None = None) -> DataFrame:
    """Apply ``messages`` to the table in ``previous``, write the result to the new ``folder`` and return the trips.

    Beside the current trips, ``folder`` keeps the last message of voided records and all
    those of contradictory ones, so that an outdated message changes nothing in a later run.
    """
    spark = messages.sparkSession
    known = messages.select(*TRIP_CHANGE_SCHEMA.fieldNames())
    if previous is not None:
        settled = _read_latest(spark, previous).where(F.col("status") != "contradictory").drop("status")
        known = known.unionByName(settled).unionByName(read_contradictory(spark, previous))
    latest_messages(known).write.partitionBy("status").parquet(f"{folder}/latest")
    disputed = _read_latest(spark, folder).where(F.col("status") == "contradictory").select(*_KEYS)
    known.join(disputed, list(_KEYS), "left_semi").distinct().write.parquet(f"{folder}/contradictory")
    return read_current_trips(spark, folder)


def apply_trip_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every trip of the change feed once, in its latest form, without voided and contradictory ones."""
    return apply_changes(read_table(spark, tables_dir, "trip_changes"), run_folder(spark, "apply_trip_changes"))


APPLY_TRIP_CHANGES_SQL = """
SELECT record_id, change_id, * EXCLUDE (record_id, change_id, op, versions)
FROM (SELECT *, count(*) OVER (PARTITION BY record_id) AS versions
      FROM (SELECT DISTINCT * FROM trip_changes) m
      WHERE change_id = (SELECT max(change_id) FROM trip_changes t WHERE t.record_id = m.record_id)) latest
WHERE versions = 1 AND op <> 'void'
"""
