"""Graph algorithms on a bipartite link table, as iterated DataFrame joins.

Two nodes are linked when they share a hub (two performers credited on one
movie, two companies on one movie).  The algorithms walk node -> hub -> node
through the (hub, node) link table itself, so the node-to-node pairs inside
a hub are never materialised: the work per round is linear in the number of
links, however large a hub is.  Each round's state is checkpointed into the
session's checkpoint folder, which cuts the lineage and lets a lost executor
be replaced without replaying earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import work_root


def _settle(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def connected_components(links: DataFrame, node: str, hub: str) -> DataFrame:
    """(node, component): the smallest node reachable through shared hubs.

    Min-label propagation with hooking: each hub takes the smallest label of
    its nodes and offers it to them; a node that accepts a smaller label also
    passes it to the node its old label names, so whole groups merge at once;
    then every node jumps to its label's label.  Labels only decrease, so an
    unchanged label sum means every component has settled; there is no limit
    on the rounds, and long chains need few of them.
    """
    work_root(links.sparkSession)
    links = _settle(links.select(hub, node).where(F.col(hub).isNotNull() & F.col(node).isNotNull())
                    .distinct())
    labels = _settle(links.select(node).distinct().withColumn("label", F.col(node)))
    total = _label_sum(labels)
    while True:
        hub_label = links.join(labels, node).groupBy(hub).agg(F.min("label").alias("hub_label"))
        offered = links.join(hub_label, hub).groupBy(node).agg(F.min("hub_label").alias("offer"))
        met = labels.join(offered, node)
        passed_on = (met.where(F.col("offer") < F.col("label"))
                     .select(F.col("label").alias(node), F.col("offer").alias("label")))
        stepped = (met.select(node, F.col("offer").alias("label")).unionByName(passed_on)
                   .groupBy(node).agg(F.min("label").alias("label")))
        parent = stepped.select(F.col(node).alias("__parent"), F.col("label").alias("__parent_label"))
        labels = _settle(stepped.join(parent, stepped["label"] == parent["__parent"], "left")
                         .select(node, F.least("label", "__parent_label").alias("label")))
        new_total = _label_sum(labels)
        if new_total == total:
            return labels.select(node, F.col("label").alias("component"))
        total = new_total


def _label_sum(labels: DataFrame):
    return labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]


def hop_distances(links: DataFrame, node: str, hub: str, start) -> DataFrame:
    """(node, distance): fewest hub-sharing steps from ``start`` to each reachable node.

    Breadth-first until a level finds no new node.  A hub or node met again
    was met one level before or on the same level, so each level is compared
    with its two predecessors only and is written once.  Unreachable nodes
    are left out.
    """
    work_root(links.sparkSession)
    links = _settle(links.select(hub, node).where(F.col(hub).isNotNull() & F.col(node).isNotNull())
                    .distinct())
    spark = links.sparkSession
    node_type = links.schema[node].dataType.simpleString()
    first = (spark.createDataFrame([(start,)], f"{node} {node_type}")
             .join(links.select(node).distinct(), node, "left_semi"))
    levels = [_settle(first)]
    used_hubs = links.select(hub).limit(0)
    while not levels[-1].isEmpty():
        hubs = _settle(links.join(levels[-1], node, "left_semi").select(hub).distinct()
                       .join(used_hubs, hub, "left_anti"))
        found = links.join(hubs, hub, "left_semi").select(node).distinct()
        for level in levels[-2:]:
            found = found.join(level, node, "left_anti")
        levels.append(_settle(found))
        used_hubs = hubs
    # Levels are merged pairwise, so the plan stays shallow on a long chain.
    parts = [level.withColumn("distance", F.lit(step)) for step, level in enumerate(levels)]
    while len(parts) > 1:
        parts = [a.unionByName(b) for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) & ~1:]
    return parts[0]


def approx_neighbour_counts(links: DataFrame, node: str, hub: str, lg_k: int = 12) -> DataFrame:
    """(node, hubs, neighbours): estimated distinct nodes sharing a hub with each node.

    Each hub's nodes are summarised in one HyperLogLog sketch; each node
    unions the sketches of its hubs and the estimate, less the node itself,
    is its number of distinct neighbours.  No node-to-node pair is formed,
    and both steps are aggregates that merge sketches map-side, so a hub
    with very many nodes, or a node in very many hubs, never reaches one
    task whole.  Sketch size is fixed by ``lg_k`` (relative error about
    1.04 / sqrt(2**lg_k)); ``hubs`` is exact.
    """
    links = (links.select(hub, node).where(F.col(hub).isNotNull() & F.col(node).isNotNull())
             .distinct())
    sketches = links.groupBy(hub).agg(F.hll_sketch_agg(node, lg_k).alias("__sketch"))
    per_node = (links.join(sketches, hub).groupBy(node)
                .agg(F.count(F.lit(1)).alias("hubs"), F.hll_union_agg("__sketch").alias("__sketch")))
    estimate = F.greatest(F.hll_sketch_estimate("__sketch") - 1, F.lit(0))
    return per_node.select(node, "hubs", estimate.alias("neighbours"))
