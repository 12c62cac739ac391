"""Connected components of a large graph, as iterated DataFrame joins.

Links come from shared attribute values.  Each group of rows sharing a
value is turned into a star (every member linked to the group's smallest
id) instead of all pairs, so a value shared by a third of all rows adds one
edge per row, not a quadratic number.

Components are then found with the alternating large-star / small-star
rounds of Kiveris et al. (2014), which converge in O(log^2 n) rounds
whatever the diameter of the graph.  Each round is a few aggregates and
equi-joins; the edge set is checkpointed after every round so the plan
(lineage) stays short.  On convergence every edge is (member, component
minimum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapreg.workspace import checkpoint_root


def star_edges(rows: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """Edges (src, dst) from every member of a key group to the group's minimum id.

    Rows with a null in any key column make no links.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    members = rows.where(cond & F.col(node).isNotNull()).select(node, *keys)
    mins = members.groupBy(*keys).agg(F.min(node).alias("_min"))
    return (members.join(mins, keys).where(F.col(node) != F.col("_min"))
            .select(F.col(node).alias("src"), F.col("_min").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    sym = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = sym.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    out = sym.where(F.col("dst") > F.col("src")).join(m, "src").select(
        F.col("dst").alias("src"), F.col("m").alias("dst"))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # Orient every edge from the larger id to the smaller one.
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    down = edges.select(hi.alias("src"), lo.alias("dst")).where(F.col("src") != F.col("dst")).distinct()
    m = down.groupBy("src").agg(F.min("dst").alias("m"))
    joined = down.join(m, "src")
    out = joined.select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
        m.select("src", F.col("m").alias("dst")))
    return out.where(F.col("src") != F.col("dst")).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.bit_xor(F.xxhash64("src", "dst")).alias("h")).first()
    return row["n"], row["h"]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component = smallest node id.

    Rounds checkpoint to the session's checkpoint folder, a reliable store
    that survives the loss of executors.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct().checkpoint()
    last = _signature(current)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        sig = _signature(nxt)
        current = nxt
        if sig == last:
            break
        last = sig
    # Converged: every edge is (member, minimum of its component).
    centers = current.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    members = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.unionByName(centers).distinct()
