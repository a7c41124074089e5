"""Shared fragments of the reference SQL that tests run on DuckDB.

Each job module keeps the full SQL of what it computes as a constant next to
its code; these fragments are the parts several of them share. They read the
input tables as views named after the tables. Parameters take their default
values (month 2016-03, k = 10).
"""

# Valid trips of every batch month of table {source}, with their duration, in the cleaned layer's columns.
_VALID_TRIPS_TEMPLATE = """
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       RatecodeID, PULocationID, DOLocationID, payment_type, fare_amount, tip_amount,
       tolls_amount, total_amount, batch_month, trip_duration_minutes
FROM (
  SELECT *,
         round(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 60.0, 2)
           AS trip_duration_minutes
  FROM {source}
  WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND passenger_count > 0 AND passenger_count <= 6
    AND trip_distance > 0 AND trip_distance < 100
    AND fare_amount > 0 AND fare_amount < 500
    AND total_amount > 0 AND total_amount < 500
    AND tpep_dropoff_datetime > tpep_pickup_datetime
) t
WHERE trip_duration_minutes BETWEEN 1 AND 180
"""



def valid_trips_sql(source: str) -> str:
    """Valid trips of the table or CTE named ``source``."""
    return _VALID_TRIPS_TEMPLATE.format(source=source)


# Valid trips of the regular and of the re-delivered trip files.
VALID_TRIPS_SQL = valid_trips_sql("raw_trips")
VALID_REDELIVERED_TRIPS_SQL = valid_trips_sql("redelivered_trips")

# Zone-hour metrics of the valid trips in CTE ``valid``, per batch month.
ZONE_HOUR_METRICS_SQL = """
SELECT batch_month, PULocationID AS zone_id,
       date_trunc('hour', tpep_pickup_datetime) AS pickup_datetime,
       count(*) AS trip_count,
       CAST((2 * sum(CAST(round(fare_amount * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_fare_amount,
       CAST((2 * sum(CAST(round(trip_distance * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_trip_distance,
       CAST((2 * sum(CAST(round(trip_duration_minutes * 100) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS avg_trip_duration
FROM valid
GROUP BY batch_month, PULocationID, date_trunc('hour', tpep_pickup_datetime)
"""

# Warehouse-typed rows of CTE ``zone_hours``.
WAREHOUSE_ROWS_SQL = """
SELECT CAST(zone_id AS INTEGER) AS zone_id, pickup_datetime,
       CAST(trip_count AS INTEGER) AS trip_count,
       CAST(avg_fare_amount AS DECIMAL(10,2)) AS avg_fare_amount,
       CAST(avg_trip_distance AS DECIMAL(10,2)) AS avg_trip_distance,
       CAST(round_even(avg_trip_duration, 0) AS INTEGER) AS avg_trip_duration
FROM zone_hours
"""


def with_ctes(body: str, **ctes: str) -> str:
    """``body`` preceded by ``WITH name AS (sql), ...`` for each keyword, in order."""
    if not ctes:
        return body
    parts = ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
    return f"WITH {parts}\n{body}"


def with_valid(body: str, **more: str) -> str:
    """``body`` preceded by the CTE ``valid`` of valid trips and any further CTEs."""
    return with_ctes(body, valid=VALID_TRIPS_SQL, **more)


# Zone-hour metrics of batch month 2016-03 (CTE ``zone_hours``), given CTE ``valid``.
MONTH_ZONE_HOURS_SQL = (
    f"SELECT * EXCLUDE (batch_month) FROM ({ZONE_HOUR_METRICS_SQL}) z WHERE batch_month = '2016-03'"
)
