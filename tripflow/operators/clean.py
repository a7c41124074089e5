"""Trip cleaning: the validity rules, the duration column and reject reasons.

A raw trip is valid when

* pickup, drop-off, ``PULocationID`` and ``DOLocationID`` are present;
* ``0 < passenger_count <= 6``, ``0 < trip_distance < 100``,
  ``0 < fare_amount < 500`` and ``0 < total_amount < 500``;
* the drop-off is strictly after the pickup;
* the duration, rounded to 2 decimals, lies in [1, 180] minutes.

NULL in any tested column fails its rule. NaN fails too: Spark orders NaN
above every number, so it never satisfies an upper bound. All rules are plain
column comparisons, so the NULL and range checks reach the Parquet reader as
pushed filters, and cleaning is a single narrow stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DURATION = "trip_duration_minutes"

# Columns the cleaned layer does not keep (matched ignoring case).
DROPPED_COLUMNS = (
    "store_and_fwd_flag",
    "extra",
    "mta_tax",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Duration bounds in minutes, both ends kept.
MIN_DURATION_MINUTES = 1
MAX_DURATION_MINUTES = 180

# Rule names in the order a rejected trip is attributed to its first failure.
RULES = (
    "missing_field",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "time_order",
    "duration",
)


def trip_duration_minutes(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Minutes between whole epoch seconds of both ends, rounded half up to 2 decimals.

    ``unix_timestamp`` drops each end's fraction of a second separately and,
    on ``timestamp_ntz``, applies no time-zone shift.
    """
    pickup = F.col(pickup) if isinstance(pickup, str) else pickup
    dropoff = F.col(dropoff) if isinstance(dropoff, str) else dropoff
    return F.round((F.unix_timestamp(dropoff) - F.unix_timestamp(pickup)) / 60, 2)


def rule_checks() -> dict[str, Column]:
    """Each rule as a Column that is true when the row passes it (NULL means fail)."""
    def between_open(name: str, low: float, high: float, high_inclusive: bool = False) -> Column:
        c = F.col(name)
        upper = c <= high if high_inclusive else c < high
        return (c > low) & upper

    duration = trip_duration_minutes()
    return {
        "missing_field": (
            F.col(PICKUP).isNotNull()
            & F.col(DROPOFF).isNotNull()
            & F.col("PULocationID").isNotNull()
            & F.col("DOLocationID").isNotNull()
        ),
        "passenger_count": between_open("passenger_count", 0, 6, high_inclusive=True),
        "trip_distance": between_open("trip_distance", 0, 100),
        "fare_amount": between_open("fare_amount", 0, 500),
        "total_amount": between_open("total_amount", 0, 500),
        "time_order": F.col(DROPOFF) > F.col(PICKUP),
        "duration": duration.between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES),
    }


def rule_failures() -> dict[str, Column]:
    """Each rule as a non-NULL Column that is true when the row breaks it.

    ``duration`` is only judged when both timestamps are present, so a
    missing timestamp counts under ``missing_field`` alone.
    """
    checks = rule_checks()
    failures = {name: ~F.coalesce(check, F.lit(False)) for name, check in checks.items()}
    both_times = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    failures["duration"] = both_times & failures["duration"]
    return failures


def first_failed_rule() -> Column:
    """Name of the first rule (in ``RULES`` order) a row breaks, NULL for a valid row."""
    failures = rule_failures()
    reason = F.lit(None).cast("string")
    for name in reversed(RULES):
        reason = F.when(failures[name], F.lit(name)).otherwise(reason)
    return reason


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop ``DROPPED_COLUMNS`` whatever their case; absent ones are ignored."""
    dropped = {name.lower() for name in DROPPED_COLUMNS}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in dropped])


def clean_trips(raw: DataFrame) -> DataFrame:
    """Valid trips of ``raw``: unused columns dropped, ``trip_duration_minutes`` appended.

    Repeated rows all stay and values are unchanged; cleaning the result
    again returns it unchanged.
    """
    checks = rule_checks()
    row_rules = (
        checks["missing_field"]
        & checks["passenger_count"]
        & checks["trip_distance"]
        & checks["fare_amount"]
        & checks["total_amount"]
        & checks["time_order"]
    )
    kept = drop_unused_columns(raw).filter(row_rules)
    if DURATION in kept.columns:
        kept = kept.drop(DURATION)
    with_duration = kept.withColumn(DURATION, trip_duration_minutes())
    return with_duration.filter(
        F.col(DURATION).between(MIN_DURATION_MINUTES, MAX_DURATION_MINUTES)
    )


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that cleaning rejects, all columns unchanged plus ``reason``."""
    return raw.withColumn("reason", first_failed_rule()).filter(F.col("reason").isNotNull())


def label_trips(raw: DataFrame) -> DataFrame:
    """``raw`` plus ``reason`` (NULL when valid): one pass that feeds both the cleaned and the quarantine outputs."""
    return raw.withColumn("reason", first_failed_rule())
