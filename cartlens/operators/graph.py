"""The rule network: edges and nodes of the top rules, connected components
and weighted PageRank, as iterative DataFrame jobs with checkpointed lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlens.session import materialize


def rule_graph_edges(formatted_rules: DataFrame) -> DataFrame:
    """One directed edge per formatted rule: antecedent label to consequent label."""
    max_lift = F.max("lift").over(Window.partitionBy())
    return formatted_rules.select(
        F.col("antecedents").alias("src"), F.col("consequents").alias("dst"),
        F.col("lift").alias("weight"), "confidence",
        (F.col("lift") / max_lift).alias("color"),
        (F.lit(1.0) + F.lit(4.0) * F.col("confidence")).alias("width"))


def rule_graph_nodes(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.col("src").alias("node")).unionAll(edges.select(F.col("dst").alias("node")))
    return (ends.groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
            .withColumn("size", F.col("degree") * 300 + 500))


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that the next
    round plans from a file scan instead of every earlier round's plan."""
    return materialize(df, "graph-round")


def linked_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links`` (src, dst): the smallest
    node that links lead to.  Nodes with links to themselves only are left out.

    In each round every node moves to that neighbour, or itself, that comes first
    in an order drawn anew from hashes; nodes that meet become one, and links
    inside it go.  About a third of the nodes or more goes each time, whatever the
    shape of the graph, so a long chain takes no more rounds than a star.
    """
    left = _cut_lineage(links.where(F.col("src") != F.col("dst")).select("src", "dst"))
    moves = []
    while not left.isEmpty():
        turn = F.lit(len(moves))
        order = lambda c: F.struct(F.xxhash64(c, turn).alias("draw"), F.col(c).alias("node"))
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        first = both.groupBy("src").agg(F.min(order("dst")).alias("first"))
        moved = _cut_lineage(first.select(F.col("src").alias("node"), F.least("first", order("src"))["node"].alias("to")))
        moves.append(moved)
        at = lambda name: moved.select(F.col("node").alias(name), F.col("to").alias(f"{name}_to"))
        left = _cut_lineage(left.join(at("src"), "src").join(at("dst"), "dst").where("src_to != dst_to")
                            .select(F.col("src_to").alias("src"), F.col("dst_to").alias("dst")).distinct())
    if not moves:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    ends = moves[-1]
    for moved in reversed(moves[:-1]):
        later = ends.select(F.col("node").alias("to"), F.col("to").alias("end"))
        ends = moved.join(later, "to", "left").select("node", F.coalesce("end", "to").alias("to"))
    ends = _cut_lineage(ends)
    smallest = ends.groupBy("to").agg(F.min("node").alias("component"))
    return ends.join(smallest, "to").select("node", "component")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(item, component, component_size)`` for every row of ``nodes`` (item):
    the smallest item reachable from it over ``edges``, itself included."""
    linked = linked_components(edges).select(F.col("node").alias("item"), "component")
    labels = nodes.join(linked, "item", "left").select("item", F.coalesce("component", "item").alias("component"))
    # Sizes come from a map-side combined count joined back, so one large
    # component is never gathered into a single window task.
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("item", "component", "component_size")


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, doublings: int = 8) -> DataFrame:
    """PageRank of a weighted directed graph ``(src, dst, weight)``.

    Dangling mass and teleport are spread evenly, so the score vector is
    proportional to y = (I - dW)^-1 1, where W[v, u] = w(u, v) / out(u).  y is
    summed as a Neumann series by doubling: y <- y + P y and P <- P P with P
    starting at dW, so ``doublings`` rounds cover 2^doublings terms (the
    remainder is below damping^(2^doublings), 1e-18 for the defaults).  Each
    round is a sparse matrix product as a join and an aggregate.
    """
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    p = _cut_lineage(edges.join(out_weight, "src").select(
        F.col("dst").alias("i"), F.col("src").alias("j"),
        (F.lit(damping) * F.col("weight") / F.col("_out")).alias("v")))
    nodes = edges.select(F.col("src").alias("i")).union(edges.select(F.col("dst").alias("i"))).distinct()
    y = _cut_lineage(nodes.select("i", F.lit(1.0).alias("y")))
    for step in range(doublings):
        py = (p.join(y.select(F.col("i").alias("j"), F.col("y").alias("_yj")), "j")
              .groupBy("i").agg(F.sum(F.col("v") * F.col("_yj")).alias("_py")))
        y = _cut_lineage(y.join(py, "i", "left")
                         .select("i", (F.col("y") + F.coalesce("_py", F.lit(0.0))).alias("y")))
        if step < doublings - 1:
            p = _cut_lineage(
                p.alias("l").join(p.select(F.col("i").alias("j"), F.col("j").alias("k"), F.col("v").alias("_v2")), "j")
                .groupBy("i", "k").agg(F.sum(F.col("v") * F.col("_v2")).alias("v"))
                .select("i", F.col("k").alias("j"), "v"))
    total = y.agg(F.sum("y")).first()[0]
    return y.select(F.col("i").alias("item"), (F.col("y") / F.lit(total)).alias("score"))
