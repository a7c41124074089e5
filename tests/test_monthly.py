import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches_sql
from tripflow.plans import monthly


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_clean_month_matches_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(monthly.clean_month(spark, tables), tables, monthly.CLEAN_MONTH_SQL)


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_roll_up_month_matches_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(monthly.roll_up_month(spark, tables), tables, monthly.ROLL_UP_MONTH_SQL)


def test_roll_up_month_writes_one_sorted_file(spark, tiny, tmp_path):
    monthly.roll_up_month(spark, tiny, lake_root=str(tmp_path))
    folder = tmp_path / "trips-aggregated" / "2016-03.parquet"
    files = sorted(p.name for p in folder.iterdir() if p.name.endswith(".parquet"))
    assert len(files) == 1
    rows = spark.read.parquet(str(folder / files[0])).collect()
    keys = [(r.pickup_datetime, r.zone_id) for r in rows]
    assert keys == sorted(keys)


def test_roll_up_trip_count_sums_to_cleaned_rows(spark, tiny):
    cleaned = monthly.clean_month(spark, tiny).count()
    rolled = monthly.roll_up_month(spark, tiny).agg(F.sum("trip_count")).first()[0]
    assert rolled == cleaned


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_to_warehouse_rows_matches_sql(spark, scale, request):
    tables = request.getfixturevalue(scale)
    assert_matches_sql(monthly.to_warehouse_rows(spark, tables), tables, monthly.TO_WAREHOUSE_ROWS_SQL)


@pytest.mark.parametrize(
    "job, sql",
    [
        (monthly.replace_warehouse_month, monthly.REPLACE_WAREHOUSE_MONTH_SQL),
        (monthly.load_month_with_quarantine, monthly.LOAD_MONTH_WITH_QUARANTINE_SQL),
        (monthly.delete_warehouse_month, monthly.DELETE_WAREHOUSE_MONTH_SQL),
        (monthly.append_to_warehouse, monthly.APPEND_TO_WAREHOUSE_SQL),
    ],
)
def test_warehouse_loads_match_sql(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), odd, sql)


def test_month_argument_is_validated(spark, tiny):
    for bad in ["2016-3", "2016-13", " 2016-03", "2016-03 ", "", None]:
        with pytest.raises(ValueError):
            monthly.clean_month(spark, tiny, bad)


def test_a_month_without_raw_rows_empties_that_month(spark, tiny):
    cleaned = monthly.clean_month(spark, tiny, "2017-01")
    assert cleaned.count() == 0 and cleaned.columns[-1] == "trip_duration_minutes"
    rolled = monthly.roll_up_month(spark, tiny, "2017-01")
    assert rolled.count() == 0 and rolled.columns[0] == "zone_id"
    loaded = monthly.load_month_with_quarantine(spark, tiny, "2017-01")
    current = spark.read.parquet(f"{tiny}/aggregated_zones.parquet")
    assert loaded.count() == current.filter(~F.col("pickup_datetime").between(
        "2017-01-01 00:00:00", "2017-01-31 23:59:59.999999")).count()
