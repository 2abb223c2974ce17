"""Communities of accounts that mostly retweet each other, by modularity.

As in the Louvain method, accounts move to the neighbouring community that raises modularity most, and
once moves no longer pay, communities become the nodes of a smaller graph and the same begins again. All
moves of a round happen at once. Two accounts that each move towards the other could then both lose, so
only a part of the accounts may move in a round, another one each time, and a round that doesn't raise
modularity is dropped and tried with fewer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.operators.components import connected_components, stored
from echoscope.operators.network import account_arcs

LEAST_RISE = 0.01  # of modularity, as a share of it, for more rounds or another contraction
MOST_PARTS = 8


def weighted_pairs(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """``(a, b, weight)`` once for each pair ``a < b``, the links of both directions added."""
    ends = [F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")]
    return account_arcs(posts, post_retweets).groupBy(*ends).agg(F.sum("weight").alias("weight"))


def _arcs(edges: DataFrame) -> DataFrame:
    """Both directions of every edge; one from a node to itself counts twice for it."""
    return edges.select("a", "b", "weight").union(edges.select("b", "a", "weight")).toDF("a", "b", "weight")


def modularity(edges: DataFrame, groups: DataFrame) -> float:
    """Modularity of ``groups`` (node, community) over ``edges`` (a, b, weight); 0 without edges."""
    arcs = _arcs(edges).join(groups.toDF("a", "group_a"), "a").join(groups.toDF("b", "group_b"), "b")
    inside = F.sum(F.when(F.col("group_a") == F.col("group_b"), F.col("weight")).otherwise(0))
    per_group = arcs.groupBy("group_a").agg(inside.alias("inside"), F.sum("weight").alias("total"))
    # The squares are of shares of all weight, which one more aggregate gives.
    sums = per_group.agg(
        F.sum("inside").alias("inside"), F.sum("total").alias("total"), F.sum(F.pow(F.col("total").cast("double"), 2)).alias("squares")
    ).first()
    return sums.inside / sums.total - sums.squares / sums.total**2 if sums.total else 0.0


def _moved(arcs: DataFrame, strengths: DataFrame, groups: DataFrame, total: int, turn: int, parts: int) -> DataFrame:
    """The groups after the accounts of one part have moved where they gain most."""
    weights = strengths.join(groups, "node").groupBy("community").agg(F.sum("strength").alias("all"))
    near = (
        arcs.where("a != b")
        .join(groups.toDF("b", "community"), "b")
        .groupBy(F.col("a").alias("node"), "community")
        .agg(F.sum("weight").alias("weight"))
    )
    here = groups.withColumnRenamed("community", "home").join(strengths, "node")
    may_move = F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(parts)) == 0
    options = near.join(here.where(may_move), "node").join(weights, "community")
    at_home = F.col("community") == F.col("home")
    others = F.col("all") - F.when(at_home, F.col("strength")).otherwise(0)
    options = options.withColumn("gain", F.col("weight") - F.col("strength") * others / F.lit(float(total)))
    best = options.groupBy("node").agg(
        F.max(F.struct("gain", (-F.col("community")).alias("minus"))).alias("best"), F.max(F.when(at_home, F.col("gain"))).alias("stay")
    )
    # Without a neighbour at home, staying is worth minus what else is there.
    alone = here.join(weights.withColumnRenamed("community", "home"), "home").select(
        "node", "home", (-F.col("strength") * (F.col("all") - F.col("strength")) / F.lit(float(total))).alias("apart")
    )
    stay = F.coalesce("stay", "apart")
    return alone.join(best, "node", "left").select(
        "node", F.when(F.col("best.gain") > stay + 1e-9, -F.col("best.minus")).otherwise(F.col("home")).alias("community")
    )


def _settled(edges: DataFrame, turn: int) -> tuple[DataFrame, float, int]:
    """Groups of the graph's nodes once moves no longer pay, their modularity, and the next turn."""
    arcs = stored(_arcs(edges), "circle-arcs")
    strengths = stored(arcs.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("strength")), "circle-strengths")
    total = strengths.agg(F.sum("strength")).first()[0] or 0
    groups = strengths.select("node", F.col("node").alias("community"))
    reached, parts = modularity(edges, groups), 2
    idle = 0
    while parts <= MOST_PARTS:
        turn += 1
        moved = stored(_moved(arcs, strengths, groups, total, turn, parts), "circle-groups")
        value = modularity(edges, moved)
        rise = value - reached
        if rise > 0:
            groups, reached = moved, value
        else:
            parts *= 2
        idle = idle + 1 if rise < LEAST_RISE * abs(reached) else 0
        if idle == parts:
            break
    return groups, reached, turn


def modularity_communities(edges: DataFrame) -> DataFrame:
    """``(account_id, community_id, community_size)``; communities are named by their smallest account.

    ``edges`` has one row ``(a, b, weight)`` for each pair. Communities that moves left without an inner
    path between all accounts are split, which never lowers modularity.
    """
    edges = stored(edges, "circle-edges")
    level, turn, reached = edges, 0, -1.0
    members = stored(edges.select("a").union(edges.select("b")).distinct().select(F.col("a").alias("account_id"), F.col("a").alias("node")), "circle-members")
    while True:
        groups, value, turn = _settled(level, turn)
        if value <= reached:
            break
        last, reached = value < reached + LEAST_RISE * abs(reached), value
        members = stored(members.join(groups, "node").select("account_id", F.col("community").alias("node")), "circle-members")
        ends = level.join(groups.toDF("a", "x"), "a").join(groups.toDF("b", "y"), "b")
        level = ends.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.sum("weight").alias("weight"))
        level = stored(level, "circle-edges")
        if last:
            break
    inside = edges.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").where("x = y").select("a", "b")
    found = connected_components(inside.union(members.select("account_id", "account_id"))).toDF("account_id", "community_id")
    sizes = found.groupBy("community_id").agg(F.count(F.lit(1)).alias("community_size"))
    return found.join(sizes, "community_id").select("account_id", "community_id", "community_size")
