"""How deep accounts sit in the retweet graph, and how closely their neighbours know each other.

Both look at the account graph without directions or weights. Core numbers are found in two steps. Trees
and chains outside the 2-core could be peeled only one end at a time, a round for each link of the longest
chain; they are contracted instead, which takes rounds in proportion to the logarithm of the graph.
Inside the 2-core, every account starts from its number of neighbours and takes the largest k for
which k neighbours have at least k, until nothing changes; what is left is the core number.

The joins of the rounds are merge joins: a broadcast would send every round's nodes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.operators.components import stored
from echoscope.operators.network import link_authors


def neighbour_pairs(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Each pair of accounts ``a < b`` joined by a retweet in either direction, once."""
    links = link_authors(posts, post_retweets, distinct=False)
    return links.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a")).toDF("a", "b")


def _without_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edges.join(nodes.toDF("a").hint("merge"), "a", "left_anti").join(nodes.toDF("b").hint("merge"), "b", "left_anti")


def two_core(pairs: DataFrame) -> DataFrame:
    """The nodes that stay when nodes with fewer than two neighbours are removed again and again.

    Each round removes all nodes with one neighbour, and takes nodes with two out of their chains: the
    neighbours are joined instead, and the node is in the core exactly if both of them are. Of adjacent
    nodes at most one is taken out. A second link between two nodes stands for a cycle through nodes
    taken out before, so links keep whether there are one or more.
    """
    edges = stored(pairs.select("a", "b", F.lit(1).cast("long").alias("n")), "core-links")
    taken_out: list[DataFrame] = []
    while True:
        ends = edges.union(edges.select("b", "a", "n")).toDF("node", "other", "n")
        nodes = ends.groupBy("node").agg(F.sum("n").alias("degree"), F.min("other").alias("x"), F.max("other").alias("y"))
        turn = F.lit(len(taken_out))
        first = F.xxhash64(turn, "node") < F.least(F.xxhash64(turn, "x"), F.xxhash64(turn, "y"))
        chain = (F.col("degree") == 2) & (F.col("x") != F.col("y")) & first
        gone = stored(nodes.where((F.col("degree") == 1) | chain), "core-removed")
        if gone.where("degree = 1").isEmpty():
            break
        taken = gone.where("degree = 2").select("node", "x", "y")
        taken_out.append(taken)
        joined = edges.union(taken.select("x", "y", F.lit(1).cast("long")))
        left = _without_nodes(joined, gone.select("node")).groupBy("a", "b").agg(F.least(F.sum("n"), F.lit(2)).alias("n"))
        edges = stored(left, "core-links")
    core = stored(edges.select("a").union(edges.select("b")).distinct().toDF("node"), "two-core")
    for taken in reversed(taken_out):
        inside = taken.join(core.toDF("x").hint("merge"), "x", "left_semi").join(core.toDF("y").hint("merge"), "y", "left_semi")
        core = stored(core.union(inside.select("node")), "two-core")
    return core


def core_numbers(pairs: DataFrame) -> DataFrame:
    """``(account_id, n_neighbours, core_number)`` of every account in distinct pairs ``a < b``."""
    pairs = stored(pairs, "neighbour-pairs")
    core = two_core(pairs)
    inner = pairs.join(core.toDF("a").hint("merge"), "a", "left_semi").join(core.toDF("b").hint("merge"), "b", "left_semi")
    arcs = stored(both_ways(inner), "core-arcs")
    values = stored(arcs.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("value")), "core-values")
    total = None
    while total != (total := values.agg(F.sum("value")).first()[0]):
        # A neighbour above the account's own value counts as equal, so few distinct values are left.
        met = arcs.join(values.toDF("b", "other").hint("merge"), "b").join(values.toDF("a", "own").hint("merge"), "a")
        counts = met.groupBy("a", F.least("own", "other").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        at_least = F.sum("n").over(Window.partitionBy("a").orderBy(F.desc("value")))
        best = counts.withColumn("k", F.least("value", at_least)).groupBy(F.col("a").alias("node")).agg(F.max("k").alias("value"))
        values = stored(best, "core-values")
    degrees = both_ways(pairs).groupBy(F.col("a").alias("account_id")).agg(F.count(F.lit(1)).alias("n_neighbours"))
    return degrees.join(values.withColumnRenamed("node", "account_id"), "account_id", "left").select(
        "account_id", "n_neighbours", F.coalesce("value", F.lit(1)).alias("core_number")
    )


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """How many neighbours of each account are neighbours of each other.

    Every pair points from the account with fewer neighbours to the other. An account then points to at most
    about the square root of twice the number of pairs, however many neighbours it has, and only pairs of
    those are tried; the accounts around a star's centre give none. Each triangle is found once, from the account
    that points to both others. Accounts with one neighbour are in none and are left out of the search.
    """
    pairs = stored(pairs, "neighbour-pairs")
    degrees = stored(both_ways(pairs).groupBy("a").agg(F.count(F.lit(1)).alias("n")).toDF("account_id", "n_neighbours"), "degrees")
    linked = degrees.where("n_neighbours > 1")
    ranked = pairs.join(linked.toDF("a", "n_a"), "a").join(linked.toDF("b", "n_b"), "b")
    one, other = F.struct(F.col("n_a").alias("n"), F.col("a").alias("id")), F.struct(F.col("n_b").alias("n"), F.col("b").alias("id"))
    arcs = stored(ranked.select(F.least(one, other)["id"].alias("low"), F.greatest(one, other)["id"].alias("high")), "ranked-pairs")
    wedges = arcs.toDF("low", "a").join(arcs.toDF("low", "b"), "low").where("a < b")
    closing = arcs.select(F.least("low", "high").alias("a"), F.greatest("low", "high").alias("b"))
    corners = wedges.join(closing, ["a", "b"]).select(F.explode(F.array("low", "a", "b")).alias("account_id"))
    triangles = corners.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_triangles"))
    n = F.col("n_neighbours").cast("double")
    count = F.coalesce("n_triangles", F.lit(0))
    return degrees.join(triangles, "account_id", "left").select(
        "account_id", "n_neighbours", count.alias("n_triangles"), F.try_divide(count, n * (n - 1) / 2).alias("clustering")
    )
