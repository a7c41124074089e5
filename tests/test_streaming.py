import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tripflow.operators.clean import clean_trips, rejected_trips
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.sources.tables import RAW_TRIP_COLUMNS, RAW_TRIP_SCHEMA, read_raw_trips
from tripflow.streaming import jobs, queries


def fresh(tmp_path, name):
    return os.path.join(str(tmp_path), f"{name}-{uuid.uuid4().hex[:8]}")


def land(spark, rows_df, folder, files):
    rows_df.repartition(files).write.parquet(folder)
    return folder


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_larger_tables_land_in_more_files_not_larger_ones(spark, odd, tmp_path, monkeypatch):
    raw = read_raw_trips(spark, odd)
    assert queries.stage_landing(spark, odd, fresh(tmp_path, "few"))[1] == 2
    monkeypatch.setattr(queries, "LANDED_ROWS", 500)
    landing, per_batch = queries.stage_landing(spark, odd, fresh(tmp_path, "many"))
    landed = spark.read.parquet(landing)
    sizes = [r["count"] for r in landed.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) <= 520 and per_batch == queries.FILES_PER_TRIGGER
    assert same_rows(landed, raw)


@pytest.fixture(scope="module")
def odd_landing(spark, odd, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landing") / "raw")
    land(spark, read_raw_trips(spark, odd), folder, 5)
    return folder


def test_clean_stream_equals_batch_cleaning(spark, odd, odd_landing, tmp_path):
    cleaned, quarantined = jobs.run_clean_stream(spark, odd_landing, fresh(tmp_path, "clean"), files_per_trigger=2)
    raw = read_raw_trips(spark, odd)
    assert same_rows(cleaned, clean_trips(raw))
    assert same_rows(quarantined, rejected_trips(raw).select(*RAW_TRIP_COLUMNS, "reason"))


def test_zone_hour_stream_equals_batch_rollup(spark, odd, odd_landing, tmp_path):
    streamed = jobs.run_zone_hour_stream(spark, odd_landing, fresh(tmp_path, "zh"), files_per_trigger=1)
    batch = zone_hour_metrics(clean_trips(read_raw_trips(spark, odd)))
    assert streamed.columns == batch.columns
    assert same_rows(streamed, batch)


def test_restarted_stream_equals_uninterrupted(spark, odd, odd_landing, tmp_path):
    restarted = jobs.run_zone_hour_stream_with_stops(
        spark, odd_landing, fresh(tmp_path, "restart"), stop_after_batches=1, stops=2)
    batch = zone_hour_metrics(clean_trips(read_raw_trips(spark, odd)))
    assert same_rows(restarted, batch)
    assert restarted.groupBy("zone_id", "pickup_datetime").count().filter("count > 1").count() == 0


def test_dedupe_stream_equals_batch_distinct(spark, odd, odd_landing, tmp_path):
    streamed = jobs.run_dedupe_stream(spark, odd_landing, fresh(tmp_path, "dd"), files_per_trigger=2)
    batch = read_raw_trips(spark, odd).groupBy(*RAW_TRIP_COLUMNS).count().drop("count")
    assert streamed.count() == batch.count()
    assert same_rows(streamed, batch)


def test_daily_totals_stream_equals_batch(spark, odd, odd_landing, tmp_path):
    streamed = jobs.run_daily_totals_stream(spark, odd_landing, fresh(tmp_path, "daily"), files_per_trigger=3)
    valid = clean_trips(read_raw_trips(spark, odd))
    batch = valid.groupBy(F.to_date("tpep_pickup_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.round("fare_amount", 2).cast("decimal(18,2)")).cast("decimal(38,2)").alias("fare_revenue"))
    assert same_rows(streamed, batch)


def trip(pickup, zone=1, minutes=10, fare=10.0, month="2016-01"):
    """A made-up valid trip starting at ``pickup``."""
    return {
        "VendorID": 1, "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + dt.timedelta(minutes=minutes),
        "passenger_count": 1.0, "trip_distance": 2.0, "RatecodeID": 1.0, "store_and_fwd_flag": "N",
        "PULocationID": zone, "DOLocationID": 2, "payment_type": 1, "fare_amount": fare,
        "extra": 0.5, "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0,
        "improvement_surcharge": 0.3, "total_amount": fare + 1.3, "congestion_surcharge": None,
        "airport_fee": None, "batch_month": month,
    }


def test_watermark_finalises_hours_once_and_drops_late_trips(spark, tmp_path):
    day = dt.datetime(2016, 1, 15)
    landing = fresh(tmp_path, "wm-landing")
    # Made-up arrivals, one file per micro-batch, with a 2-hour lateness allowance.
    files = [
        [trip(day.replace(hour=10, minute=5)), trip(day.replace(hour=10, minute=20))],
        [trip(day.replace(hour=10, minute=30), fare=20.0), trip(day.replace(hour=14))],
        [trip(day.replace(hour=16))],
        # Hour 10 was finalised when the watermark passed 12:00; this trip comes too late.
        [trip(day.replace(hour=10, minute=45), fare=50.0), trip(day.replace(hour=17))],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{i}")
    final = jobs.run_watermarked_stream(spark, f"{landing}/*", fresh(tmp_path, "wm"), lateness="2 hours")
    rows = {r.pickup_datetime.hour: r for r in final.collect()}
    assert final.count() == len(rows)
    assert rows[10].trip_count == 3 and rows[10].avg_fare_amount == 13.33
    assert 14 in rows and rows[14].trip_count == 1
    assert 16 not in rows and 17 not in rows


def test_change_log_compacts_to_its_current_table(spark, odd_landing, tmp_path):
    from tripflow.streaming.trips import compact_change_log, read_change_log
    root = fresh(tmp_path, "compact")
    current = jobs.run_zone_hour_stream(spark, odd_landing, root, files_per_trigger=2)
    keys = ["zone_id", "pickup_datetime"]
    compact_change_log(spark, f"{root}/zone_hours", keys, jobs.ZONE_HOUR_SCHEMA, f"{root}/snapshot")
    assert same_rows(spark.read.parquet(f"{root}/snapshot"), current)
    assert same_rows(read_change_log(spark, f"{root}/zone_hours", keys, jobs.ZONE_HOUR_SCHEMA), current)


def test_dedupe_stream_collapses_a_hot_record(spark, tmp_path):
    # Made-up input: one record copied 3,000 times among 6,000 distinct others, over three files.
    hot = [trip(dt.datetime(2016, 1, 15, 10))] * 3000
    others = [trip(dt.datetime(2016, 1, 15, 10) + dt.timedelta(minutes=i), fare=5.0 + i % 50) for i in range(6000)]
    landing = fresh(tmp_path, "hot-landing")
    land(spark, spark.createDataFrame(hot + others, RAW_TRIP_SCHEMA), landing, 3)
    streamed = jobs.run_dedupe_stream(spark, landing, fresh(tmp_path, "hot"), files_per_trigger=1)
    batch = spark.createDataFrame(hot + others, RAW_TRIP_SCHEMA).dropDuplicates()
    assert streamed.count() == batch.count()
    assert same_rows(streamed, batch)


def test_local_copy_filter_keeps_first_copies_in_order():
    import pyarrow as pa
    from tripflow.streaming.trips import _first_copies
    # Made-up batches: NaN equals NaN, NULL differs from NaN, repeats across batches.
    nan = float("nan")
    batches = [
        pa.record_batch({"k": [1, 1, 2, None], "x": [nan, nan, 1.0, nan]}),
        pa.record_batch({"k": [1, 3, None, None], "x": [nan, 2.0, nan, None]}),
        pa.record_batch({"k": [3, 4], "x": [2.0, 0.0]}),
    ]
    out = pa.Table.from_batches(list(_first_copies(iter(batches), memory_rows=2)))
    rows = list(zip(out["k"].to_pylist(), out["x"].to_pylist()))
    assert [(k, None if x is None else ("nan" if x != x else x)) for k, x in rows] == [
        (1, "nan"), (2, 1.0), (None, "nan"),      # first batch: the second (1, NaN) is a copy
        (1, "nan"), (3, 2.0), (None, None),        # (1, NaN) was evicted from the 2-row memory
        (4, 0.0),                                  # (3, 2.0) is still remembered
    ]
