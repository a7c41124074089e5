"""Trip-flow graph jobs: which zones matter in the flow, and which zones are linked at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.graph import connected_components, flow_edges, flow_rank
from tripflow.plans.inputs import valid_trips
from tripflow.plans.reference_sql import VALID_TRIPS_SQL
from tripflow.sources.workspace import cut_lineage


def _trip_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per zone pair, computed once for all the rounds that read them."""
    return cut_lineage(flow_edges(valid_trips(spark, tables_dir)))


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zone's stationary visit probability in a random walk over valid trip flows.

    Edges weigh pickup-to-drop-off trips; the walk restarts uniformly with
    probability 0.15, and always from zones no trip leaves.
    """
    ranks = flow_rank(_trip_flows(spark, tables_dir))
    return ranks.select(F.col("node").alias("zone_id"), "rank")


def zone_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones grouped into clusters linked by valid trips in either direction.

    ``component_id`` is the smallest zone id of the cluster; a trip within one
    zone links nothing.
    """
    labels = connected_components(_trip_flows(spark, tables_dir))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("zone_id"), F.col("component").alias("component_id"), "component_size")


# Reference SQL: connected clusters by repeated minimum-label propagation (recursive CTE).
ZONE_COMPONENTS_SQL = "WITH RECURSIVE valid AS (" + VALID_TRIPS_SQL + """),
valid_edges AS (
  SELECT DISTINCT PULocationID AS a, DOLocationID AS b FROM valid WHERE PULocationID <> DOLocationID
  UNION SELECT DISTINCT DOLocationID AS a, PULocationID AS b FROM valid WHERE PULocationID <> DOLocationID),
nodes AS (SELECT PULocationID AS zone_id FROM valid UNION SELECT DOLocationID FROM valid),
reach(zone_id, other) AS (
  SELECT zone_id, zone_id FROM nodes
  UNION SELECT r.zone_id, e.b FROM reach r JOIN valid_edges e ON e.a = r.other),
comp AS (SELECT zone_id, min(other) AS component_id FROM reach GROUP BY zone_id)
SELECT zone_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""
