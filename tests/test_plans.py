"""Physical-plan properties the jobs rely on at scale."""

import re

from tripflow.operators.clean import clean_trips
from tripflow.plans import quality, reports
from tripflow.plans.inputs import valid_trips
from tripflow.sources.tables import read_raw_trips


def plan_of(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    return {field.split(":")[0] for schema in schemas for field in schema.split(",") if field}


def test_reports_read_only_the_columns_they_use(spark, tiny):
    columns = scanned_columns(plan_of(reports.peak_hours_from_trips(spark, tiny)))
    assert "tip_amount" not in columns and "store_and_fwd_flag" not in columns
    assert "tpep_pickup_datetime" in columns and "fare_amount" in columns


def test_validity_rules_reach_the_scan(spark, tiny):
    plan = plan_of(valid_trips(spark, tiny))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", plan).group(1)
    for predicate in ("IsNotNull(PULocationID)", "GreaterThan(trip_distance,0.0)", "LessThan(fare_amount,500.0)"):
        assert predicate in pushed


def test_every_trip_aggregation_is_partial_before_its_exchange(spark, tiny):
    for job in (reports.od_trip_matrix, reports.monthly_kpis, quality.dedupe_raw_trips):
        plan = plan_of(job(spark, tiny))
        first_exchange = plan.rfind("Exchange hashpartitioning")
        assert first_exchange > 0
        assert "partial_" in plan[first_exchange:] or "HashAggregate(keys=" in plan[first_exchange:]


def test_zone_lookup_is_broadcast_after_aggregation(spark, tiny):
    plan = plan_of(reports.borough_hourly_trips(spark, tiny))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]


def test_cleaning_all_months_needs_no_shuffle(spark, tiny):
    assert "Exchange" not in plan_of(clean_trips(read_raw_trips(spark, tiny)))
