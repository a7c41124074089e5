import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripflow.plans import models
from tripflow.plans.inputs import valid_trips, warehouse_rows
from tripflow.sources.tables import read_raw_trips


@pytest.fixture(scope="module")
def small(request):
    return request.getfixturevalue("odd")


def test_fare_model_beats_mean_fare(spark, small):
    rows = {r.batch_month: r for r in models.fare_model_eval(spark, small).collect()}
    assert set(rows) == {"2016-11", "2016-12"}
    valid = valid_trips(spark, small)
    for month, r in rows.items():
        assert r.rows == valid.filter(F.col("batch_month") == month).count()
        assert r.rmse < 0.5 * r.baseline_rmse


def test_demand_forecast_beats_same_hour_last_week(spark, small):
    result = models.demand_forecast_zone_hours(spark, small).toPandas()
    assert result.groupby("zone_id").size().eq(744).all()
    assert result.zone_id.nunique() == 20
    assert (result.forecast >= 0).all()
    # Brute-force check of the actual counts and of the seasonal-naive comparison.
    trips = valid_trips(spark, small).select("PULocationID", "tpep_pickup_datetime").toPandas()
    trips["hour"] = trips.tpep_pickup_datetime.dt.floor("h")
    counts = trips.groupby(["PULocationID", "hour"]).size()
    expected = [counts.get((z, h), 0) for z, h in zip(result.zone_id, result.hour)]
    assert list(result.actual) == expected
    naive = [counts.get((z, h - pd.Timedelta(days=7)), 0) for z, h in zip(result.zone_id, result.hour)]
    mae = (result.forecast - result.actual).abs().mean()
    naive_mae = (pd.Series(naive) - result.actual).abs().mean()
    assert mae <= naive_mae


def test_anomaly_scores_cover_every_valid_trip(spark, small):
    scores = models.trip_anomaly_scores(spark, small)
    assert scores.count() == valid_trips(spark, small).count()
    assert scores.filter(F.col("anomaly_score") < 0).count() == 0
    # Flat fares ($52 whatever the distance) should dominate the most anomalous trips.
    top = scores.orderBy(F.desc("anomaly_score")).limit(50).toPandas()
    assert (top.fare_amount == 52.0).mean() > 0.5


def test_a_rate_code_does_not_excuse_an_unusual_fare(spark, small, tmp_path):
    raw = read_raw_trips(spark, small)
    # Made up: the same trips, all with the standard rate code.
    raw.withColumn("RatecodeID", F.lit(1.0)).write.parquet(str(tmp_path / "raw_trips.parquet"))
    usual, recoded = (models.trip_anomaly_scores(spark, tables).agg(
        F.count("anomaly_score"), F.avg("expected_fare")).first() for tables in (small, str(tmp_path)))
    assert usual[0] == recoded[0] > 0
    assert usual[1] == pytest.approx(recoded[1], abs=1e-6)


def test_demand_clusters_one_row_per_zone(spark, small):
    clusters = models.zone_demand_clusters(spark, small).toPandas()
    zones = warehouse_rows(spark, small).select("zone_id").distinct().count()
    assert len(clusters) == zones == clusters.zone_id.nunique()
    assert clusters.cluster.between(0, 5).all()
    assert clusters.peak_weekday.between(1, 7).all() and clusters.peak_hour.between(0, 23).all()


def test_trips_without_a_known_zone_or_rate_still_get_a_fare(spark, small):
    trips = valid_trips(spark, small)
    model = models.fare_pipeline().fit(models._features(trips))
    strange = trips.limit(5).withColumn("RatecodeID", F.lit(None).cast("double")).withColumn("PULocationID", F.lit(-7).cast("long"))
    fares = [r.prediction for r in model.transform(models._features(strange)).collect()]
    assert len(fares) == 5 and all(0 < f < 500 for f in fares)
