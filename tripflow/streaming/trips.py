"""Streaming versions of the trip pipeline.

Raw trip files arriving in a landing folder are read as a stream with a
fixed schema (no inference on a stream). Progress (offsets, and the state of
aggregations and deduplication) lives in a checkpoint folder, so a stopped
query resumes where it left off.

Sinks are written so that a replayed micro-batch adds nothing:

* appends go through ``foreachBatch`` into a folder keyed by the batch id,
  overwritten on replay, or through Spark's file sink, whose commit log is
  exactly-once;
* aggregates are upserted into a *change-log table*: each micro-batch writes
  the new values of the groups it changed under ``epoch=<batch id>`` and a
  reader takes the latest epoch per key. ``compact_change_log`` folds the log
  into one snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, FloatType, LongType, StructField, StructType

from tripflow.functions import date_of, hour_bucket, to_cents
from tripflow.operators.clean import PICKUP, clean_trips, label_trips
from tripflow.operators.rollup import cents_sums, finish_means
from tripflow.sources.tables import RAW_TRIP_SCHEMA

EPOCH = "epoch"
# RocksDB keeps large aggregation and deduplication state on local disk instead of the JVM heap.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, for state larger than executor memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)


def read_trip_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw trips from Parquet files arriving in ``landing``, with the canonical schema."""
    return (spark.readStream.schema(RAW_TRIP_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


# ---------------------------------------------------------------- idempotent sinks

def write_batch_folder(df: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch under ``path/epoch=<batch_id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{EPOCH}={batch_id}")


def _with_epoch(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(EPOCH, LongType())])


def read_batch_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batch folders of an append sink, as one table with ``schema``'s columns."""
    full = spark.read.schema(_with_epoch(schema)).parquet(path)
    return full.select(*schema.fieldNames())


def read_change_log(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """Current table of a change log: for each key, its row from the latest epoch."""
    logged = spark.read.schema(_with_epoch(schema)).parquet(path)
    values = [c for c in logged.columns if c not in keys and c != EPOCH]
    latest = logged.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(EPOCH)).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def compact_change_log(spark: SparkSession, path: str, keys: Sequence[str], schema, snapshot: str) -> None:
    """Fold a change log into one snapshot table at ``snapshot``."""
    read_change_log(spark, path, keys, schema).write.mode("overwrite").parquet(snapshot)


# ---------------------------------------------------------------- clean

def start_clean_stream(stream: DataFrame, cleaned: str, quarantine: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Split arriving raw trips into cleaned rows and rejected rows with reasons.

    Each micro-batch is labelled once and written to both sinks under its
    batch id, so a replay rewrites rather than duplicates.
    """
    def split(batch: DataFrame, batch_id: int) -> None:
        labelled = label_trips(batch).persist()
        write_batch_folder(clean_trips(labelled.filter(F.col("reason").isNull()).drop("reason")),
                           batch_id, cleaned)
        write_batch_folder(labelled.filter(F.col("reason").isNotNull()), batch_id, quarantine)
        labelled.unpersist()

    writer = stream.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------- aggregations

def _upsert(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_folder(batch, batch_id, path)
    return write


def zone_hour_state(stream: DataFrame) -> DataFrame:
    """Running zone-hour metrics of the valid trips in ``stream`` (update mode)."""
    grouped = clean_trips(stream).groupBy(
        F.col("PULocationID").alias("zone_id"), hour_bucket(PICKUP).alias("pickup_datetime")
    ).agg(*cents_sums())
    return grouped.select("zone_id", "pickup_datetime", "trip_count", *finish_means())


def start_zone_hour_stream(stream: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep zone-hour metrics current: every micro-batch upserts the zone-hours it changed."""
    writer = (zone_hour_state(stream).writeStream.outputMode("update")
              .foreachBatch(_upsert(sink)).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start()


def daily_totals_state(stream: DataFrame) -> DataFrame:
    """Running valid trips and exact fare revenue per wall-clock pickup day (update mode)."""
    grouped = clean_trips(stream).groupBy(date_of(PICKUP).alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(to_cents("fare_amount")).alias("_fare_cents"))
    return grouped.select(
        "day", "trips",
        (F.col("_fare_cents").cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)").alias("fare_revenue"))


def start_daily_totals_stream(stream: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    writer = (daily_totals_state(stream).writeStream.outputMode("update")
              .foreachBatch(_upsert(sink)).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def event_time(ts: Column | str) -> Column:
    """A zoned event-time column for watermarks, equal to the wall-clock value read as UTC.

    Watermarks need ``timestamp``; converting through epoch seconds (no time
    zone involved) keeps every wall-clock hour intact.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.unix_timestamp(ts))


def is_far_ahead(max_ahead_days: int = 31) -> Column:
    """Whether a pickup is dated more than ``max_ahead_days`` after its delivery month ends."""
    month_end = F.add_months(F.to_date(F.concat(F.col("batch_month"), F.lit("-01"))), 1)
    return F.to_date(F.col(PICKUP)) > F.date_add(month_end, max_ahead_days)


def start_far_ahead_stream(stream: DataFrame, sink: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append the valid trips that ``finalised_zone_hours`` sets aside to a Parquet file sink."""
    writer = (clean_trips(stream).filter(is_far_ahead()).writeStream.outputMode("append")
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def finalised_zone_hours(stream: DataFrame, lateness: str = "2 hours",
                         max_ahead_days: int = 31) -> DataFrame:
    """Zone-hour metrics emitted once per hour, after the watermark passes it (append mode).

    Trips arriving more than ``lateness`` behind the latest pickup seen are
    dropped. Pickups more than ``max_ahead_days`` after their delivery month
    ends are left to ``start_far_ahead_stream``: one mis-set meter clock would
    otherwise push the watermark years ahead and drop every later trip.
    """
    plausible = clean_trips(stream).filter(~is_far_ahead(max_ahead_days))
    timed = plausible.withColumn("_event", event_time(PICKUP)).withWatermark("_event", lateness)
    grouped = timed.groupBy(
        F.window("_event", "1 hour").alias("_w"),
        F.col("PULocationID").alias("zone_id"),
        hour_bucket(PICKUP).alias("pickup_datetime"),
    ).agg(*cents_sums())
    return grouped.select("zone_id", "pickup_datetime", "trip_count", *finish_means())


def start_watermarked_stream(stream: DataFrame, sink: str, checkpoint: str, lateness: str = "2 hours",
                             available_now: bool = True) -> StreamingQuery:
    """Append each zone-hour once it is final to a Parquet file sink (exactly-once commit log)."""
    writer = (finalised_zone_hours(stream, lateness).writeStream.outputMode("append")
              .format("parquet").option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


# ---------------------------------------------------------------- deduplication

def _normalised(c: str, dtype) -> Column:
    """Equality key of a column: -0.0 folded into 0.0 and every NaN into one NaN."""
    col = F.col(f"`{c}`")
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(F.isnan(col), F.lit(float("nan"))).otherwise(col + F.lit(0.0))
    return col


# Distinct rows each task remembers while collapsing copies before the shuffle.
LOCAL_MEMORY_ROWS = 20_000


def _first_copies(batches, memory_rows: int = LOCAL_MEMORY_ROWS):
    """Pass on each row unless an identical row already passed in this task recently.

    Each Arrow batch is grouped together with the last ``memory_rows``
    distinct rows the task passed on; only rows whose first occurrence lies
    in the new batch go on, in arrival order. Arrow groups NaN with NaN and
    keeps NULL apart from every value, so rows dropped here are also equal
    for the deduplication that follows. Memory stays bounded by
    ``memory_rows`` plus one batch.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    recent = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        offset = 0 if recent is None else recent.num_rows
        combined = table if recent is None else pa.concat_tables([recent, table])
        indexed = combined.append_column("__row", pa.array(range(combined.num_rows), pa.int64()))
        firsts = indexed.group_by(table.column_names, use_threads=False).aggregate([("__row", "min")])
        new = pc.filter(firsts["__row_min"], pc.greater_equal(firsts["__row_min"], offset))
        passed = combined.take(pc.take(new, pc.sort_indices(new)))
        yield from passed.to_batches()
        kept = passed if recent is None else pa.concat_tables([recent, passed])
        recent = kept.slice(max(0, kept.num_rows - memory_rows)).combine_chunks()


def distinct_trips(stream: DataFrame) -> DataFrame:
    """Each distinct raw record once, as first seen (NULL equals NULL, NaN equals NaN).

    Copies are first collapsed inside each task against the rows it passed
    on recently, so a record repeated across a large share of the input
    reaches the shuffle about once per task; the stateful deduplication then
    keeps one copy overall.
    """
    local = stream.mapInArrow(_first_copies, stream.schema)
    keys = [f"_k{i}" for i in range(len(local.columns))]
    keyed = local.select(
        *[F.col(f"`{c}`") for c in local.columns],
        *[_normalised(c, f.dataType).alias(k) for c, f, k in zip(local.columns, local.schema.fields, keys)],
    )
    return keyed.dropDuplicates(keys).select(*[F.col(f"`{c}`") for c in local.columns])


def start_dedupe_stream(stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Pass each distinct record on once into a Parquet file sink; seen records stay in state."""
    writer = (distinct_trips(stream).writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def read_file_sink(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed by a Parquet file sink (its commit log decides which files count)."""
    return spark.read.parquet(sink)


def _trigger(writer, available_now: bool, interval: str | None = None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "0 seconds")
