"""Communities of a weighted graph: groups whose items are linked more than chance would link them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.session import materialize


def _round(links: DataFrame, members: DataFrame, doubled: float, turn: int) -> tuple[float, float, DataFrame]:
    """The modularity of ``members``, the share of items with a better community, and the
    members after every other item, picked by a hash, has moved to its best one.

    ``links`` holds each edge from both ends and ``doubled`` is the sum of all weights so.
    ``members`` is ``(item, community, degree, loop)``; ``loop`` is the weight within an item that stands
    for several.  Neighbours that move together can undo each other's gain, so not all may.
    """
    weights = (links.join(members.select(F.col("item").alias("dst"), "community"), "dst")
               .groupBy(F.col("src").alias("item"), "community").agg(F.sum("weight").alias("w")))
    sizes = members.groupBy("community").agg(F.sum("degree").alias("total"))
    # An item's own community is a choice even if it has no link into it.
    choices = (weights.unionByName(members.select("item", "community", F.lit(0.0).alias("w"))).groupBy("item", "community").agg(F.sum("w").alias("w"))
               .join(sizes, "community").join(members.withColumnRenamed("community", "home"), "item"))
    at_home = F.col("community") == F.col("home")
    gain = F.col("w") - F.col("degree") * (F.col("total") - F.when(at_home, F.col("degree")).otherwise(0.0)) / doubled
    better = F.col("top.gain") > F.col("stay.gain") + 1e-9
    free = F.pmod(F.xxhash64("item", F.lit(turn)), F.lit(2)) == 0
    moves = (choices.groupBy("item", "degree", "loop", "home")
             .agg(F.max(F.struct(gain.alias("gain"), "community")).alias("top"), F.max(F.when(at_home, F.struct(gain.alias("gain"), "w", "total"))).alias("stay"))
             .select("item", F.when(better & free, F.col("top.community")).otherwise(F.col("home")).alias("community"), "degree", "loop",
                     better.alias("better"), (F.col("stay.w") + F.col("loop")).alias("inside"), (F.col("degree") * F.col("stay.total")).alias("spread")))
    moved = materialize(moves, "community-round")
    inside, spread, share = moved.agg(F.sum("inside"), F.sum("spread"), F.avg(F.col("better").cast("double"))).first()
    return inside / doubled - spread / doubled ** 2, share, moved.select("item", "community", "degree", "loop")


def _settle(links: DataFrame, members: DataFrame, doubled: float, settled: float = 0.99, patience: int = 4) -> tuple[float, DataFrame]:
    """The best grouping found by moving single items, and its modularity.  It ends when the share
    ``settled`` of the items has no better place, or after ``patience`` rounds without gain."""
    best, current, turn, since = float("-inf"), members, 0, 0
    while since < patience:
        value, share, moved = _round(links, current, doubled, turn)
        best, members, since = (value, current, 0) if value > best else (best, members, since + 1)
        if since == 0 and share <= 1 - settled:
            break
        current, turn = moved, turn + 1
    return best, members


def _merged(links: DataFrame, doubled: float, nodes: DataFrame) -> DataFrame:
    """A grouping built from single items: communities that settled become the items of the next turn."""
    members = nodes.withColumn("community", F.col("item").cast("string"))
    level, value = members, float("-inf")
    while True:
        reached, groups = _settle(links, level, doubled)
        if reached <= value + 1e-9:
            return members
        value = reached
        names = groups.select(F.col("item").cast("string").alias("community"), F.col("community").alias("_next"))
        members = materialize(members.join(names, "community").drop("community").withColumnRenamed("_next", "community"), "community-members")
        end = lambda side: groups.select(F.col("item").alias(side), F.col("community").alias(f"_{side}"))
        links = materialize(links.join(end("src"), "src").join(end("dst"), "dst").groupBy(F.col("_src").alias("src"), F.col("_dst").alias("dst"))
                            .agg(F.sum("weight").alias("weight")), "community-edges")
        within = links.where("src = dst").select(F.col("src").alias("item"), "weight")
        links = links.where("src != dst")
        level = materialize(groups.groupBy(F.col("community").alias("item")).agg(F.sum("degree").alias("degree"), F.sum("loop").alias("_loop")).join(within, "item", "left")
                            .select("item", F.col("item").alias("community"), "degree", (F.col("_loop") + F.coalesce("weight", F.lit(0.0))).alias("loop")), "community-level")


def communities(nodes: DataFrame, edges: DataFrame, starts: list[DataFrame]) -> DataFrame:
    """``(item, community, community_size, modularity)`` for every row of ``nodes`` (item).

    ``edges`` is ``(src, dst, weight)``, each pair once.  Items are grouped from single ones
    upwards (the Louvain method).  ``starts`` are other groupings ``(item, community)``, with
    texts as communities; the result has at least their modularity.  A community is
    named after its smallest item.
    """
    weight = F.col("weight").cast("double").alias("weight")
    both = materialize(edges.select("src", "dst", weight).unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), weight)), "community-edges")
    degrees = both.groupBy(F.col("src").alias("item")).agg(F.sum("weight").alias("degree"))
    nodes = materialize(nodes.join(degrees, "item", "left").select("item", F.coalesce("degree", F.lit(0.0)).alias("degree"), F.lit(0.0).alias("loop")), "community-nodes")
    doubled = nodes.agg(F.sum("degree")).first()[0]
    if doubled:
        choices = [_merged(both, doubled, nodes), *(materialize(nodes.join(start, "item"), "community-start") for start in starts)]
        first = max(choices, key=lambda members: _round(both, members, doubled, 0)[0])
        best, members = _settle(both, first, doubled)
    else:
        best, members = 0.0, nodes.withColumn("community", F.col("item").cast("string"))
    groups = members.groupBy("community").agg(F.min("item").alias("name"), F.count(F.lit(1)).alias("community_size"))
    return members.join(groups, "community").select("item", F.col("name").alias("community"), "community_size", F.lit(float(best)).alias("modularity"))
