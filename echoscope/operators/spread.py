"""How posts travel: audiences several steps away, and whether cascades are broadcasts or chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.operators.components import stored
from echoscope.operators.network import distinct_links, link_authors

SKETCH_LG_K = 12  # about 1.6% standard error


def step_audience(posts: DataFrame, post_retweets: DataFrame, steps: int = 3) -> DataFrame:
    """Estimated accounts that each account influences within 1, 2, ... ``steps`` steps of retweeting.

    Every account starts with a sketch of itself. A step merges into it the sketches of those who retweet
    it, so an account reached over several paths counts once, and an account costs one sketch of
    bounded size however many it reaches. The account itself is taken off at the end.
    """
    arcs = stored(link_authors(posts, post_retweets, distinct=False).select("src", "dst").distinct(), "account-arcs")
    accounts = arcs.select("src").union(arcs.select("dst")).distinct().toDF("account_id")
    reached = accounts.groupBy("account_id").agg(F.hll_sketch_agg("account_id", SKETCH_LG_K).alias("sketch"))
    reached = stored(reached, "reached-accounts")
    retweeted = arcs.select(F.col("dst").alias("account_id")).distinct()
    found = None
    for step in range(1, steps + 1):
        passed = arcs.join(reached.toDF("src", "sketch"), "src").select(F.col("dst").alias("account_id"), "sketch")
        reached = passed.union(reached).groupBy("account_id").agg(F.hll_union_agg("sketch").alias("sketch"))
        reached = stored(reached, "reached-accounts")
        estimate = F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0)).cast("double")
        rows = reached.join(retweeted, "account_id", "left_semi").select(
            "account_id", F.lit(step).alias("steps"), estimate.alias("est_accounts")
        )
        found = rows if found is None else found.union(rows)
    return found


def following_posts(parents: DataFrame) -> DataFrame:
    """``(node, size)``: each retweet with the number of retweets below it, itself included.

    ``parents`` has one row ``(node, parent)`` for each retweet of a tree. In round ``i`` every retweet knows
    those less than ``2**i`` steps below and hands that number to its ancestor ``2**i`` steps above, so a
    chain of any length takes the logarithm of its length in rounds. Retweets whose ancestor that far up is
    the root or beyond are finished as givers.
    """
    one = F.lit(1).cast("long")
    sizes = stored(parents.select("node", one.alias("size")), "cascade-sizes")
    jumps = stored(parents.join(parents.select(F.col("node").alias("parent")), "parent", "left_semi").select("node", "parent"), "cascade-jumps")
    while not jumps.isEmpty():
        given = jumps.join(sizes, "node").groupBy(F.col("parent").alias("node")).agg(F.sum("size").alias("more"))
        sizes = stored(
            sizes.join(given, "node", "left").select("node", (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")),
            "cascade-sizes",
        )
        jumps = stored(jumps.join(jumps.toDF("parent", "next"), "parent").select("node", F.col("next").alias("parent")), "cascade-jumps")
    return sizes


def cascade_virality(roots: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Posts of each cascade and the mean distance between two of them.

    ``roots`` maps retweets to the root of their chain (see ``network.retweet_cascade_roots``); those without
    a root are left out. A link with ``s`` posts below it lies between ``s * (n - s)`` of the pairs, so
    distances add up from the links and no pair is ever made.
    """
    roots = stored(roots.where("root_id is not null").select(F.col("retweet_id").alias("node"), "root_id"), "cascade-members")
    parents = distinct_links(post_retweets).toDF("node", "parent").join(roots, "node", "left_semi")
    sizes = following_posts(stored(parents, "cascade-links"))
    posts = roots.groupBy("root_id").agg((F.count(F.lit(1)) + 1).alias("n_posts"))
    n, below = F.col("n_posts").cast("double"), F.col("size").cast("double")
    return (
        roots.join(sizes, "node")
        .join(posts, "root_id")
        .groupBy("root_id", "n_posts")
        .agg(F.sum(below * (n - below)).alias("total"))
        .select("root_id", "n_posts", (2 * F.col("total") / (n * (n - 1))).alias("structural_virality"))
    )
