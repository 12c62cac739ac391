"""Facility entity clusters: ids that are the same real facility.

Two ids of the newest snapshot are linked when they share a non-null NPI,
or share both ADDRESS and ZIP.  Clusters are the connected components of
these links, however long the chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapreg.operators.components import connected_components, star_edges
from snapreg.plans.history import dedup_rows
from snapreg.sources.snapshots import earliest_copies, newest_snapshot_date
from snapreg.sources.tables import FACILITY_LISTING, read_table
from snapreg.workspace import checkpoint_root

# Attribute groups that link two ids when all of their values are equal.
LINK_KEYS = (("NPI",), ("ADDRESS", "ZIP"))


def entity_clusters(rows: DataFrame, node: str = "FACID", link_keys=LINK_KEYS) -> DataFrame:
    """facility_id, cluster_id, cluster_size for every id in a cluster of two or more."""
    edges = None
    for keys in link_keys:
        e = star_edges(rows, node, list(keys))
        edges = e if edges is None else edges.unionByName(e)
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("facility_id"), F.col("component").alias("cluster_id"), "cluster_size")


def facility_entity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Clusters of facility ids in the newest snapshot linked by NPI or address."""
    checkpoint_root(spark)
    listing = read_table(spark, root, FACILITY_LISTING)
    newest = newest_snapshot_date(listing)
    rows = dedup_rows(earliest_copies(listing.where(F.col("snapshot_date") == F.lit(newest)),
                                      by="snapshot_date")).select("FACID", "NPI", "ADDRESS", "ZIP")
    return entity_clusters(rows)
