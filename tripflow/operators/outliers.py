"""Interquartile-range outliers per group.

A row is an outlier when its metric lies below ``q1 - 1.5 iqr`` ('low') or
above ``q3 + 1.5 iqr`` ('high'), with ``q1``/``q3`` the group's 25th and 75th
percentiles. The quartiles come from one grouped aggregate (partial
aggregation in every task), joined back to the rows on the group key, so no
group's rows are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IQR_FACTOR = 1.5


def exact_quartiles(metric: str) -> Column:
    """25th and 75th percentiles, interpolating linearly at positions (n-1)p.

    Spark keeps one counter per distinct metric value, so memory follows the
    number of distinct values (small for counts), not the number of rows.
    """
    return F.percentile(F.col(metric), [0.25, 0.75])


def approx_quartiles(metric: str, accuracy: int = 10_000) -> Column:
    """25th and 75th percentiles from a bounded-size quantile summary.

    Relative rank error is ``1 / accuracy``; each value returned is one of the
    group's values.
    """
    return F.percentile_approx(F.col(metric).cast("double"), [0.25, 0.75], accuracy)


def iqr_outliers(rows: DataFrame, group: str, metric: str, quartiles: Column,
                 keep: tuple[str, ...]) -> DataFrame:
    """Rows of ``rows`` outside their ``group``'s IQR fences, with q1, q3 and direction."""
    stats = rows.groupBy(group).agg(quartiles.alias("_q")).select(
        group,
        F.col("_q")[0].cast("double").alias("q1"),
        F.col("_q")[1].cast("double").alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    value = F.col(metric)
    direction = (
        F.when(value < F.col("q1") - F.lit(IQR_FACTOR) * iqr, F.lit("low"))
        .when(value > F.col("q3") + F.lit(IQR_FACTOR) * iqr, F.lit("high"))
    )
    flagged = rows.join(stats, group).withColumn("direction", direction)
    return flagged.filter(F.col("direction").isNotNull()).select(*keep, "q1", "q3", "direction")
