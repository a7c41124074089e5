from tripflow.operators.clean import clean_trips
from tripflow.operators.rollup import zone_hour_metrics
from tripflow.sources.tables import read_raw_trips


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_does_not_depend_on_partitioning(spark, odd):
    raw = read_raw_trips(spark, odd)
    one = zone_hour_metrics(clean_trips(raw.coalesce(1)), "batch_month")
    many = zone_hour_metrics(clean_trips(raw.repartition(13)), "batch_month")
    assert same_rows(one, many)
