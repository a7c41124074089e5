"""Weeks in which a zone's demand moved to a lasting new level."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timekeys import date_of
from tripflow.operators.clean import PICKUP
from tripflow.operators.segments import best_runs
from tripflow.plans.inputs import valid_trips

FIRST_WEEK = date(2016, 1, 4)
WEEKS = 51
# Fewest weeks of a level, and how many times the series' noise a further level must save.
SHORTEST = 4
NOISE_PER_RUN = 12


def level_shifts(series: DataFrame, first_week: date = FIRST_WEEK) -> DataFrame:
    """``week``, ``before`` and ``after`` for every shift in a zone's ``trips``, an array of weekly counts.

    The noise of a series is the sum of squared steps from week to week, divided by 100. A
    zone without shifts has no row.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for zone, trips in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                noise = sum((b - a) ** 2 for a, b in zip(trips, trips[1:])) / 100
                starts = best_runs(trips, SHORTEST, NOISE_PER_RUN * noise)
                ends = [*starts[1:], len(trips)]
                means = [sum(trips[a:b]) / (b - a) for a, b in zip(starts, ends, strict=True)]
                for start, before, after in zip(starts[1:], means, means[1:]):
                    rows.append((zone, first_week + timedelta(weeks=start), before, after))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.int64(), pa.date32(), pa.float64(), pa.float64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["zone_id", "week", "before", "after"])

    return series.select("zone_id", "trips").mapInArrow(split, "zone_id long, week date, before double, after double")


def demand_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lasting shifts of weekly valid pickups per zone, over the full weeks (Monday to Sunday) of 2016."""
    week = F.floor(F.datediff(date_of(PICKUP), F.lit(FIRST_WEEK)) / 7).cast("int")
    trips = valid_trips(spark, tables_dir).select(F.col("PULocationID").alias("zone_id"), week.alias("week"))
    weekly = trips.where(F.col("week").between(0, WEEKS - 1)).groupBy("zone_id", "week").agg(F.count(F.lit(1)).alias("n"))
    counted = weekly.groupBy("zone_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "n"))).alias("counts"))
    zero = F.lit(0).cast("long")
    series = F.transform(F.sequence(F.lit(0), F.lit(WEEKS - 1)), lambda i: F.coalesce(F.try_element_at("counts", i), zero))
    return level_shifts(counted.select("zone_id", series.alias("trips")))
