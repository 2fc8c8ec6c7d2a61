"""The airport route network of the traffic report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components, weighted_pagerank
from starmart.plans import inputs


def airport_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport with the smallest airport id of its connected group and the group's size."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(
        F.col("usg_apt_id").isNotNull() & F.col("fg_apt_id").isNotNull())
    edges = t.select(F.col("usg_apt_id").alias("src"), F.col("fg_apt_id").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").cast("int").alias("airport_id"), F.col("component").cast("int").alias("component"),
        "component_size")


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger-weighted PageRank of airports on the undirected route network."""
    t = inputs.source(spark, data_dir, "flight_traffic").where(
        F.col("usg_apt_id").isNotNull() & F.col("fg_apt_id").isNotNull() & (F.col("Total") > 0))
    a, b = F.col("usg_apt_id"), F.col("fg_apt_id")
    edges = t.groupBy(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).agg(
        F.sum("Total").cast("double").alias("weight"))
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node").cast("int").alias("airport_id"), "rank")


# Every node reaches every other node of its component; the smallest reachable id labels it.
AIRPORT_NETWORK_COMPONENTS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT usg_apt_id AS a, fg_apt_id AS b FROM flight_traffic WHERE usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL
  UNION SELECT DISTINCT fg_apt_id, usg_apt_id FROM flight_traffic WHERE usg_apt_id IS NOT NULL AND fg_apt_id IS NOT NULL),
reach(node, label) AS (
  SELECT a, a FROM e
  UNION
  SELECT e.b, reach.label FROM reach JOIN e ON e.a = reach.node),
lab AS (SELECT node, min(label) AS component FROM reach GROUP BY node)
SELECT node AS airport_id, component, count(*) OVER (PARTITION BY component) AS component_size FROM lab
"""
