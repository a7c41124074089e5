import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.plans import quality
from tripflow.plans.inputs import valid_trips
from tripflow.sources.tables import read_raw_trips

CASES = [
    (quality.quarantine_invalid_trips, quality.QUARANTINE_INVALID_TRIPS_SQL),
    (quality.rule_violation_counts, quality.RULE_VIOLATION_COUNTS_SQL),
    (quality.stray_trip_counts, quality.STRAY_TRIP_COUNTS_SQL),
    (quality.stage_row_counts, quality.STAGE_ROW_COUNTS_SQL),
    (quality.dedupe_raw_trips, quality.DEDUPE_RAW_TRIPS_SQL),
    (quality.unmatched_zone_ids, quality.UNMATCHED_ZONE_IDS_SQL),
    (quality.redelivery_impact, quality.REDELIVERY_IMPACT_SQL),
    (quality.warehouse_duplicate_keys, quality.WAREHOUSE_DUPLICATE_KEYS_SQL),
    (quality.warehouse_month_counts, quality.WAREHOUSE_MONTH_COUNTS_SQL),
    (quality.reconcile_warehouse_month, quality.RECONCILE_WAREHOUSE_MONTH_SQL),
    (quality.vendor_rule_failures, quality.VENDOR_RULE_FAILURES_SQL),
    (quality.warehouse_reload_check, quality.WAREHOUSE_RELOAD_CHECK_SQL),
    (quality.implausible_speed_trips, quality.IMPLAUSIBLE_SPEED_TRIPS_SQL),
    (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["tiny", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_quality_job_matches_sql(spark, scale, job, sql, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_quarantine_and_cleaned_rows_add_up_to_raw(spark, odd):
    rejected = quality.quarantine_invalid_trips(spark, odd).count()
    kept = valid_trips(spark, odd).count()
    assert rejected + kept == read_raw_trips(spark, odd).count()


def test_dedupe_copies_sum_to_raw_rows(spark, odd):
    copies = quality.dedupe_raw_trips(spark, odd).agg(F.sum("copies")).first()[0]
    assert copies == read_raw_trips(spark, odd).count()


def test_no_task_groups_many_more_records_than_allowed(spark, odd, monkeypatch):
    raw = read_raw_trips(spark, odd)
    repeated = raw.limit(1).crossJoin(spark.range(9000)).drop("id")
    for rows in (raw, repeated):
        sizes = [r["count"] for r in quality.spread_rows(rows, 1000).groupBy(F.spark_partition_id()).count().collect()]
        assert sum(sizes) == rows.count() and max(sizes) < 1300
    monkeypatch.setattr(quality, "GROUPED_ROWS", 1000)
    assert_matches_sql(quality.dedupe_raw_trips(spark, odd), odd, quality.DEDUPE_RAW_TRIPS_SQL)


def test_schema_drift_report(spark, tiny):
    rows = {r.column_name: r for r in quality.schema_drift_report(spark, tiny).collect()}
    assert rows["passenger_count"].status == "type_changed"
    assert (rows["passenger_count"].raw_type, rows["passenger_count"].redelivered_type) == ("double", "bigint")
    assert rows["ratecodeid"].status == "type_changed"
    assert rows["airport_fee"].status == "case_changed"
    assert rows["ehail_fee"].status == "only_redelivered"
    assert rows["ehail_fee"].raw_type is None
    assert rows["fare_amount"].status == "same"
    assert rows["tpep_pickup_datetime"].raw_type == "timestamp_ntz"
