"""Iterative graph algorithms on DataFrames: connected components, shortest paths and PageRank.

All keep the graph as an edge DataFrame and a per-node state DataFrame and
iterate with joins and aggregations; the driver only sees one number per
round (how much changed). Each round's state is checkpointed to the
cluster's reliable checkpoint folder, which cuts the lineage so a lost
executor costs one round, not the whole computation. Hub nodes (a cab
shared by a pool of drivers) are handled by partial aggregation and AQE
skew-join splitting rather than by collecting a node's edges in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node id of its component.

    `edges` has columns src and dst of one type. Rounds alternate min-label
    propagation over edges with pointer jumping (a node adopts its label's
    label), which shortens label chains geometrically. Labels only ever get
    smaller, so the loop ends; it does so when a round changes none.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.min("dst"), F.first("src")).alias("label")).checkpoint()
    while True:
        heard = (both.join(labels.withColumnRenamed("node", "src"), "src")
                 .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("heard")))
        spread = (labels.join(heard, "node", "left")
                  .select("node", F.least("label", "heard").alias("label")))
        jumped = (spread.join(spread.select(F.col("node").alias("label"),
                                            F.col("label").alias("label2")), "label", "left")
                  .select("node", F.coalesce(F.least("label", "label2"), F.col("label"))
                          .alias("label")))
        jumped = jumped.checkpoint()
        settled = (jumped.join(labels.withColumnRenamed("label", "old"), "node")
                   .where(F.col("label") != F.col("old")).isEmpty())
        labels = jumped
        if settled:
            return labels


def shortest_paths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The length of the shortest path from each start to every node that it reaches: start, node, length.

    `edges` has src, dst and a positive length, `starts` has node. In each round
    only nodes whose path became shorter pass it on. Lengths only ever fall,
    so the loop ends; it does so when none changes.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select("src", "dst", F.col("length").alias("step")).checkpoint()
    known = starts.select(F.col("node").alias("start"), "node", F.lit(0.0).alias("length"),
                          F.lit(True).alias("fresh")).distinct().checkpoint()
    while True:
        further = (known.where("fresh").join(edges, F.col("node") == F.col("src"))
                   .groupBy("start", F.col("dst").alias("node")).agg(F.min(F.col("length") + F.col("step")).alias("heard")))
        shorter = F.col("length").isNull() | (F.col("heard") < F.col("length"))
        known = (known.drop("fresh").join(further, ["start", "node"], "full")
                 .select("start", "node", F.least("length", "heard").alias("length"),
                         F.coalesce(shorter, F.lit(False)).alias("fresh")).checkpoint())
        if known.where("fresh").isEmpty():
            return known.select("start", "node", "length")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             rounds_per_check: int = 10,
             edges_per_partition: int = 2_000_000) -> DataFrame:
    """Weighted PageRank with uniform teleport; dangling nodes spread their rank uniformly.

    `edges` has long src, dst and a positive weight. Ranks sum to 1.

    With uniform teleport and uniform redistribution of dangling rank, the
    ranks are the solution x of x = (1-d)/N + d P x, where P leaves dangling
    mass out, scaled to sum 1. So each round is one join of links with the
    current vector and one aggregation, with no global sum inside the loop;
    several rounds form one linear plan between checkpoints, and the single
    normalising sum runs at the end. Iteration stops when the L1 change over
    a batch of rounds is below `tol`; every round shrinks it by the damping.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy(F.col("src").alias("node")).agg(F.sum("weight").alias("w_out"))
    links = (edges.join(out_weight.withColumnRenamed("node", "src"), "src")
             .select("src", "dst", (F.col("weight") / F.col("w_out")).alias("share"))
             .checkpoint())
    # The graph is an aggregate, usually far smaller than the data behind it: size
    # the constant tables by edge count, not by the session's shuffle setting.
    parts = max(1, -(-links.count() // edges_per_partition))
    # Constant tables are cached hash-partitioned on their join key, so a round
    # shuffles only the flow; a lost cache block is recomputed from the checkpoint.
    links = links.repartition(parts, "src").persist()
    targets = (edges.select(F.col("src").alias("node"))
               .unionByName(edges.select(F.col("dst").alias("node"))).distinct()
               .checkpoint().repartition(parts, "node").persist())
    n = targets.count()
    base = (1.0 - damping) / n
    ranks = targets.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    while True:
        before = ranks
        for _ in range(rounds_per_check):
            flow = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow")))
            ranks = targets.join(flow, "node", "left").select(
                "node", (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0)))
                .alias("rank"))
        ranks = ranks.checkpoint()
        change = (ranks.join(before.withColumnRenamed("rank", "prev"), "node")
                  .agg(F.sum(F.abs(F.col("rank") - F.col("prev")))).first()[0])
        if change is not None and change < tol:
            break
    total = ranks.agg(F.sum("rank")).first()[0]
    links.unpersist()
    targets.unpersist()
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
