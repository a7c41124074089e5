"""Edge cases of cleaning, the roll-up golden rows, month reloads and plan shapes, on rows built here."""

import datetime as dt
from decimal import Decimal

import pytest

from tripflow.operators.clean import clean_trips, drop_unused_columns
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.operators.warehouse_rows import to_warehouse_rows
from tripflow.sources.tables import RAW_TRIP_SCHEMA

T0 = dt.datetime(2016, 1, 15, 10, 0, 0)


def base(**changes):
    """A made-up valid trip; keyword arguments replace single fields."""
    row = {
        "VendorID": 1, "tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=10),
        "passenger_count": 1.0, "trip_distance": 2.0, "RatecodeID": 1.0, "store_and_fwd_flag": "N",
        "PULocationID": 1, "DOLocationID": 2, "payment_type": 1, "fare_amount": 10.0, "extra": 0.5,
        "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
        "total_amount": 12.0, "congestion_surcharge": None, "airport_fee": None, "batch_month": "2016-01",
    }
    row.update(changes)
    return row


def kept(spark, **changes):
    return clean_trips(spark.createDataFrame([base(**changes)], RAW_TRIP_SCHEMA)).count() == 1


def at(h, m, s=0, us=0):
    return dt.datetime(2016, 1, 15, h, m, s, us)


NAN = float("nan")

KEPT = [
    {"tpep_dropoff_datetime": at(10, 1)}, {"tpep_dropoff_datetime": at(10, 1, 1)},
    {"tpep_dropoff_datetime": at(13, 0)},
    {"PULocationID": 0}, {"PULocationID": -1}, {"PULocationID": 9999}, {"DOLocationID": 9999},
    {"passenger_count": 0.5}, {"passenger_count": 6.0},
    {"trip_distance": 0.01}, {"trip_distance": 99.99},
    {"fare_amount": 0.01}, {"fare_amount": 499.99},
    {"total_amount": 0.01}, {"total_amount": 499.99},
]

DROPPED = [
    {"tpep_pickup_datetime": None}, {"tpep_pickup_datetime": at(10, 10)}, {"tpep_pickup_datetime": at(10, 11)},
    {"tpep_dropoff_datetime": None}, {"tpep_dropoff_datetime": at(9, 59)},
    {"tpep_dropoff_datetime": at(10, 0)}, {"tpep_dropoff_datetime": at(10, 0, 59)},
    {"tpep_dropoff_datetime": at(13, 0, 1)},
    {"PULocationID": None}, {"DOLocationID": None},
    {"passenger_count": None}, {"passenger_count": 0.0}, {"passenger_count": 7.0}, {"passenger_count": NAN},
    {"trip_distance": None}, {"trip_distance": 0.0}, {"trip_distance": 100.0}, {"trip_distance": NAN},
    {"fare_amount": None}, {"fare_amount": -2.5}, {"fare_amount": 0.0}, {"fare_amount": 500.0},
    {"fare_amount": NAN},
    {"total_amount": None}, {"total_amount": 0.0}, {"total_amount": 500.0}, {"total_amount": NAN},
]


@pytest.mark.parametrize("changes", KEPT, ids=[str(c) for c in KEPT])
def test_boundary_rows_kept(spark, changes):
    assert kept(spark, **changes)


@pytest.mark.parametrize("changes", DROPPED, ids=[str(c) for c in DROPPED])
def test_boundary_rows_dropped(spark, changes):
    assert not kept(spark, **changes)


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_duration_rounding_and_fractions(spark, tz):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = [base(tpep_dropoff_datetime=T0 + dt.timedelta(seconds=s)) for s in (59, 60, 61, 10_800, 10_801)]
        rows.append(base(tpep_pickup_datetime=at(10, 0, 0, 900_000), tpep_dropoff_datetime=at(10, 1, 0, 100_000)))
        got = sorted(r.trip_duration_minutes for r in clean_trips(spark.createDataFrame(rows, RAW_TRIP_SCHEMA)).collect())
        assert got == [1.0, 1.0, 1.02, 180.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_repeats_survive_and_cleaning_is_idempotent(spark):
    df = spark.createDataFrame([base(), base()], RAW_TRIP_SCHEMA)
    once = clean_trips(df)
    assert once.count() == 2
    assert once.exceptAll(clean_trips(once)).count() == 0 and clean_trips(once).count() == 2


def test_dropped_columns_ignore_case_and_absence(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0)], "VendorID long, Airport_fee double, tip_amount double")
    assert drop_unused_columns(df).columns == ["VendorID", "tip_amount"]


def cleaned_row(zone, pickup, fare, distance, duration):
    """A made-up cleaned trip with only the columns the roll-up reads."""
    return (zone, pickup, fare, distance, duration)


GOLDEN_INPUT = [
    cleaned_row(1, dt.datetime(2016, 1, 15, 10, 0, 0), 10.07, 1.00, 12.00),
    cleaned_row(1, dt.datetime(2016, 1, 15, 10, 59, 59), 10.08, 1.01, 13.00),
    cleaned_row(1, dt.datetime(2016, 1, 15, 11, 0, 0), 20.00, 5.00, 13.50),
    cleaned_row(2, dt.datetime(2016, 1, 15, 10, 30, 0), 7.50, 0.80, 12.70),
    cleaned_row(2, dt.datetime(2016, 3, 13, 2, 30, 0), 9.00, 2.00, 5.00),
]

GOLDEN_OUTPUT = [
    (1, dt.datetime(2016, 1, 15, 10), 2, 10.08, 1.01, 12.50, 12),
    (2, dt.datetime(2016, 1, 15, 10), 1, 7.50, 0.80, 12.70, 13),
    (1, dt.datetime(2016, 1, 15, 11), 1, 20.00, 5.00, 13.50, 14),
    (2, dt.datetime(2016, 3, 13, 2), 1, 9.00, 2.00, 5.00, 5),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_rollup_golden(spark, tz, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        cleaned = spark.createDataFrame(
            GOLDEN_INPUT, "PULocationID long, tpep_pickup_datetime timestamp_ntz, fare_amount double, "
                          "trip_distance double, trip_duration_minutes double")
        rolled = zone_hour_metrics(cleaned)
        path = str(tmp_path / f"golden-{tz.replace('/', '-')}")
        rolled.repartition(1).sortWithinPartitions("pickup_datetime", "zone_id").write.parquet(path)
        back = spark.read.parquet(path)
        got = [tuple(r) for r in back.collect()]
        assert got == [row[:6] for row in GOLDEN_OUTPUT]
        durations = [r.avg_trip_duration for r in to_warehouse_rows(back).collect()]
        assert durations == [row[6] for row in GOLDEN_OUTPUT]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def warehouse_row(day, zone=1):
    """A made-up warehouse row for the hour ``day``."""
    return (zone, day, 1, Decimal("10.00"), Decimal("1.00"), 10)


JAN = [dt.datetime(2016, 1, 5, 10), dt.datetime(2016, 1, 6, 10), dt.datetime(2016, 1, 7, 10)]
FEB = dt.datetime(2016, 2, 3, 10)


def test_cleaning_has_no_shuffle_and_no_python(spark, tiny):
    from tripflow.plans.monthly import raw_month
    plan = clean_trips(raw_month(spark, tiny, "2016-03"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_reports_run_no_python_udfs(spark, tiny):
    from tripflow.plans import quality, reports
    for job in (reports.peak_hours_from_trips, reports.od_trip_matrix, reports.zone_hour_outliers,
                quality.rule_violation_counts, quality.dedupe_raw_trips):
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_recommended_settings_scale_with_input():
    from tripflow.settings import recommended_settings
    small = recommended_settings(10 * 1024**2, 8)
    huge = recommended_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2) + 1
    assert huge["spark.sql.adaptive.enabled"] == "true"


def test_durations_and_keys_are_wall_clock_across_daylight_saving(spark):
    from tripflow.functions import date_of, hour_bucket, month_key
    from tripflow.operators.clean import trip_duration_minutes
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2016, 3, 13, 1, 59), dt.datetime(2016, 3, 13, 3, 1)),
             (dt.datetime(2016, 11, 6, 1, 30), dt.datetime(2016, 11, 6, 1, 50))],
            "p timestamp_ntz, d timestamp_ntz")
        rows = df.select(trip_duration_minutes("p", "d").alias("m"), hour_bucket("d").alias("h"),
                         date_of("p").alias("day"), month_key("p").alias("month")).collect()
        assert [r.m for r in rows] == [62.0, 20.0]
        assert rows[0].h == dt.datetime(2016, 3, 13, 3) and rows[1].h == dt.datetime(2016, 11, 6, 1)
        assert [r.month for r in rows] == ["2016-03", "2016-11"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
