import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.plans import reports

CASES = [
    (reports.peak_hours, reports.PEAK_HOURS_SQL),
    (reports.top_revenue_zones, reports.TOP_REVENUE_ZONES_SQL),
    (reports.zone_hour_outliers, reports.ZONE_HOUR_OUTLIERS_SQL),
    (reports.heatmap_frames, reports.HEATMAP_FRAMES_SQL),
    (reports.zone_map_binding, reports.ZONE_MAP_BINDING_SQL),
    (reports.weekday_hour_profile, reports.WEEKDAY_HOUR_PROFILE_SQL),
    (reports.monthly_zone_summary, reports.MONTHLY_ZONE_SUMMARY_SQL),
    (reports.busiest_hour_per_zone, reports.BUSIEST_HOUR_PER_ZONE_SQL),
    (reports.peak_hours_from_trips, reports.PEAK_HOURS_FROM_TRIPS_SQL),
    (reports.top_revenue_zones_from_trips, reports.TOP_REVENUE_ZONES_FROM_TRIPS_SQL),
    (reports.borough_hourly_trips, reports.BOROUGH_HOURLY_TRIPS_SQL),
    (reports.od_trip_matrix, reports.OD_TRIP_MATRIX_SQL),
    (reports.zone_daily_revenue, reports.ZONE_DAILY_REVENUE_SQL),
    (reports.monthly_kpis, reports.MONTHLY_KPIS_SQL),
    (reports.zone_hour_outliers_from_trips, reports.ZONE_HOUR_OUTLIERS_FROM_TRIPS_SQL),
    (reports.hourly_heatmap_from_trips, reports.HOURLY_HEATMAP_FROM_TRIPS_SQL),
    (reports.payment_mix_monthly, reports.PAYMENT_MIX_MONTHLY_SQL),
]


@pytest.mark.parametrize("scale", ["tiny", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, job, sql, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, tables), tables, sql)


def test_heatmap_grid_is_complete(spark, tiny):
    frames = reports.heatmap_frames(spark, tiny)
    assert frames.count() == 366 * 265
    assert frames.select("day", "zone_id").distinct().count() == 366 * 265


def test_peak_hours_from_trips_sum_to_valid_trips(spark, tiny):
    from tripflow.plans.inputs import valid_trips
    total = reports.peak_hours_from_trips(spark, tiny).agg(F.sum("trips")).first()[0]
    assert total == valid_trips(spark, tiny).count()
