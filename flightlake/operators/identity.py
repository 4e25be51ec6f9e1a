"""Aircraft identity groups: aircraft linked by shared callsigns.

Two aircraft (icao24) are linked when they flew under the same callsign;
a group is a connected component of that relation, named by its smallest
icao24. The graph is the bipartite set of distinct (icao24, callsign) edges.

Components are found by label propagation on DataFrames. Every aircraft
starts with its own id as label. Each iteration, a callsign takes the smallest
label of its aircraft and an aircraft the smallest label of its callsigns;
then each aircraft jumps to its label's label (the label is an aircraft of
the same component, so this only shortens paths). Iterations repeat until no
label changes. Each iteration is two grouped minimums and two equi-joins on
one-row-per-key tables: a callsign shared by many aircraft is
pre-aggregated before the shuffle, and no pairs of aircraft are ever
formed. The labels are checkpointed each iteration, so the plan does not grow
with the number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.session import ensure_checkpoint_dir


def callsign_edges(table: DataFrame) -> DataFrame:
    """Distinct (icao24, callsign) with the callsign's trailing spaces
    removed; null and empty callsigns are left out."""
    cs = F.rtrim(F.col("callsign"))
    return (
        table.select("icao24", cs.alias("callsign"))
        .filter(F.col("callsign").isNotNull() & (F.col("callsign") != "") & F.col("icao24").isNotNull())
        .distinct()
    )


def connected_labels(edges: DataFrame, node: str = "icao24", link: str = "callsign") -> DataFrame:
    """(node, label): label is the smallest node of the node's component in
    the bipartite graph `edges(node, link)`."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select(node, link).checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        link_label = edges.join(labels, node).groupBy(link).agg(F.min("label").alias("label"))
        hooked = edges.join(link_label, link).groupBy(node).agg(F.min("label").alias("label"))
        up = hooked.select(F.col(node).alias("label"), F.col("label").alias("_up"))
        jumped = hooked.join(up, "label", "left").select(
            node, F.least(F.col("label"), F.coalesce(F.col("_up"), F.col("label"))).alias("label")
        )
        new = jumped.checkpoint()
        changed = (
            new.join(labels.withColumnRenamed("label", "_old"), node)
            .filter(F.col("label") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def identity_groups(table: DataFrame) -> DataFrame:
    """One row per aircraft with a callsign: its group id (smallest icao24
    of its component, code point order) and the group's size."""
    labels = connected_labels(callsign_edges(table))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("icao24", F.col("label").alias("group_id"), "group_size")
