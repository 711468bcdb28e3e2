"""Iterative graph algorithms as DataFrame loops with reliable checkpoints.

Each iteration is a few joins and aggregations; the loop state is written to
a table in the shared checkpoint folder every round and read back, which cuts
the lineage so plans stay the same size and a lost executor recomputes one
round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeflow.operators.context import broadcast_or_merge
from stakeflow.operators.storage import RoundTables
from stakeflow.session import new_table_path


# A group with more sources than this is kept as a group, not as edges from each source to each target.
FEW_SOURCES = 16


def membership_components(members: DataFrame, node: str, group: str) -> DataFrame:
    """Connected components of nodes that share a group, labelled by their smallest node.

    ``members`` lists (node, group) memberships, e.g. (address, spending
    transaction). Nodes are linked through groups rather than pairwise, so a
    group of *k* members costs *k* rows, never *k²*. In each round every node
    finds the smallest label among its groups and passes it on to the node its
    old label names, so whole trees of labels merge at once; then each label
    jumps to its own label. Rounds grow with the logarithm of the longest
    chain. The loop ends when a round changes no label. Memberships can be many
    times the nodes and are never broadcast.
    """
    spark = members.sparkSession
    rounds = RoundTables(spark, new_table_path(spark, "components"))
    m = rounds.cut(members.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct(), pinned=True)
    # A group links its members to the smallest of them, so groups with equal links fold into one before the rounds.
    m = rounds.cut(m.join(m.groupBy("g").agg(F.min("n").alias("hub")).hint("merge"), "g").select("n", F.col("hub").alias("g")).distinct(), pinned=True)
    labels = rounds.cut(m.select("n").distinct().withColumn("label", F.col("n")))
    nodes = labels.count()  # no table but the memberships has more rows: each group bears the name of one of its nodes
    while True:
        group_min = m.join(broadcast_or_merge(labels, nodes), "n").groupBy("g").agg(F.min("label").alias("gl"))
        best = m.join(broadcast_or_merge(group_min, nodes), "g").groupBy("n").agg(F.min("gl").alias("label"))
        # A node's smallest label reaches the node itself and the root it pointed at.
        merged = (labels.select("n", F.col("label").alias("root")).join(broadcast_or_merge(best, nodes), "n")
                  .select(F.explode(F.array(F.struct("n", "label"), F.struct(F.col("root").alias("n"), "label"))).alias("x"))
                  .groupBy("x.n").agg(F.min("x.label").alias("label")))
        hop = merged.select(F.col("n").alias("h"), F.col("label").alias("hl"))
        jumped = rounds.cut(merged.join(broadcast_or_merge(hop, nodes), F.col("label") == F.col("h"))
                            .join(broadcast_or_merge(labels.withColumnRenamed("label", "old"), nodes), "n")
                            .select("n", "old", F.col("hl").alias("label")))
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("n", "label")
        if changed == 0:
            rounds.close()
            return labels.select(F.col("n").alias(node), F.col("label"))


def weighted_pagerank_by_group(sources: DataFrame, targets: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank over edges implied by groups: every source of a group points at
    every target of the same group, weighted by the target's value.

    ``sources`` holds (group, node) and ``targets`` (group, node, weight), with
    whole or decimal weights. The edge u -> v carries the sum over groups of
    v's weight in groups where u is a source; self-edges are dropped. Groups of
    up to ``FEW_SOURCES`` sources are written out as edges, added up over all of
    them. The edges of larger groups are never materialised: such a group passes
    on the sum of rank/out-weight of its sources, and each target takes its
    weight times that sum. A target that is also a source of the group takes the sum of the other sources, added up
    without its own share: subtracting a share far larger than the others
    would leave only rounding errors. Teleport is uniform over all nodes and the
    mass of nodes without out-weight is spread uniformly. Iterates until the L1
    change of the rank vector is below ``tolerance``; each round shrinks it by
    ``damping`` at least.
    """
    spark = sources.sparkSession
    rounds = RoundTables(spark, new_table_path(spark, "pagerank"))
    src = sources.select("group", "node").distinct()
    tgt = targets.groupBy("group", "node").agg(F.sum("weight").cast("decimal(38,0)").alias("w"))
    gsize = src.groupBy("group").agg(F.count(F.lit(1)).alias("n_src"))
    tsize = tgt.groupBy("group").agg(F.count(F.lit(1)).alias("n_tgt"), F.sum("w").alias("w_all"))
    # Out-weight of a source: all target weight of its groups except what goes to itself, exact in decimals.
    to_itself = F.coalesce("w_self", F.lit(0).cast("decimal(38,0)"))
    out_w = (src.join(tgt.select("group", "node", F.col("w").alias("w_self")), ["group", "node"], "left").join(tsize, "group").groupBy("node")
             .agg(F.sum(F.col("w_all") - to_itself).cast("double").alias("out_w"),
                  F.max(F.col("n_tgt") - F.when(F.col("w_self").isNotNull(), 1).otherwise(0)).alias("reach"))
             .where("reach >= 1").select("node", "out_w"))
    few, many = F.col("n_src") <= FEW_SOURCES, F.col("n_src") > FEW_SOURCES
    edges = rounds.cut(src.join(gsize.where(few), "group").select("group", F.col("node").alias("source")).join(tgt, "group")
                       .where("coalesce(source != node, true)").groupBy("source", "node").agg(F.sum("w").cast("double").alias("w")), pinned=True)
    # Where a target is the only source of its group, nothing reaches it.
    reached = (tgt.join(src.select("group", "node", F.lit(True).alias("is_src")), ["group", "node"], "left").join(gsize.where(many), "group")
               .where("is_src is null or n_src > 1").select("group", "node", F.col("w").cast("double").alias("w"), "is_src"))
    reached = rounds.cut(reached, pinned=True)
    nodes = edges.select("node").union(reached.select("node")).union(out_w.select("node")).distinct().join(out_w, "node", "left")
    nodes = rounds.cut(nodes.select("node", F.coalesce("out_w", F.lit(0.0)).alias("out_w")), pinned=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    live = nodes.where("out_w > 0").select(F.col("node").alias("source"), "out_w")
    edges = rounds.cut(edges.join(live, "source").select("source", "node", (F.col("w") / F.col("out_w")).alias("part")), pinned=True)
    src_live = rounds.cut(src.join(gsize.where(many).select("group"), "group").join(live.select(F.col("source").alias("node")), "node"), pinned=True)
    grouped = not reached.isEmpty()
    ranks = rounds.cut(nodes.select("*", F.lit(1.0 / n).alias("rank")))
    in_group = Window.partitionBy("group").orderBy("node")
    before = F.sum("share").over(in_group.rowsBetween(Window.unboundedPreceding, -1))
    after = F.sum("share").over(in_group.rowsBetween(1, Window.unboundedFollowing))
    change = tolerance
    while change >= tolerance:
        received = edges.join(ranks.select(F.col("node").alias("source"), "rank"), "source").select("node", (F.col("rank") * F.col("part")).alias("c"))
        if grouped:
            share = ranks.where("out_w > 0").select("node", (F.col("rank") / F.col("out_w")).alias("share"))
            shares = src_live.join(share, "node")
            whole = shares.groupBy("group").agg(F.sum("share").alias("s"))
            others = shares.select("group", "node", (F.coalesce(before, F.lit(0.0)) + F.coalesce(after, F.lit(0.0))).alias("s"))
            # A source without out-weight has no share itself, so the whole sum is that of the others.
            of_groups = (reached.where("is_src is null").join(whole, "group").select("node", "w", "s")
                        .union(reached.where("is_src").join(others, ["group", "node"], "left").join(whole.withColumnRenamed("s", "all"), "group")
                               .select("node", "w", F.coalesce("s", "all"))))
            received = received.union(of_groups.select("node", F.col("w") * F.col("s")))
        # Summed up before it meets the node's own row, so a node in very many groups stays spread over tasks.
        contrib = received.groupBy("node").agg(F.sum("c").alias("c"))
        dangling = ranks.agg(F.sum(F.when(F.col("out_w") <= 0, F.col("rank")).otherwise(0.0))).scalar()
        new = rounds.cut(ranks.join(contrib, "node", "left").select(
            "node", "out_w", F.col("rank").alias("old"),
            (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + dangling / F.lit(n))).alias("rank")))
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        ranks = new.select("node", "out_w", "rank")
    rounds.close()
    return ranks.select("node", "rank")
