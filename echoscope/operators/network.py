"""Analyses of the whole retweet graph: degrees, cascades, PageRank and communities.

The account graph has an arc r -> a for every distinct retweet link whose retweet (by r) and
original (by a) are both known posts with an author, r != a; the arc's weight is the number
of such links. No time, topic or eligibility filter applies.

The iterative algorithms (cascade roots, PageRank, components) run as a sequence of
DataFrame joins and aggregations. Each round's state is checkpointed to the session's
checkpoint folder, which cuts the lineage (a lost executor recomputes one round, not all of
them) and keeps the query plan from growing with the number of rounds. The loop itself only
reads one number per round from the cluster to decide whether to stop.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.functions.times import utc_date, valid_time
from echoscope.operators.components import connected_components, stored
from echoscope.session import checkpoint_dir

HLL_LG_K = 16


def distinct_links(post_retweets: DataFrame) -> DataFrame:
    return post_retweets.select("retweet_id", "original_id").distinct()


def link_authors(posts: DataFrame, post_retweets: DataFrame, distinct: bool = True) -> DataFrame:
    """Retweet links with the retweeter ``src`` and the original's author ``dst``."""
    links = distinct_links(post_retweets) if distinct else post_retweets
    authors = posts.select("post_id", "account_id").where(F.col("account_id").isNotNull())
    return (
        links.join(authors.withColumnsRenamed({"post_id": "retweet_id", "account_id": "src"}), "retweet_id")
        .join(authors.withColumnsRenamed({"post_id": "original_id", "account_id": "dst"}), "original_id")
        .where(F.col("src") != F.col("dst"))
    )


def account_arcs(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Weighted arcs ``(src, dst, weight)`` of the account retweet graph."""
    return (
        link_authors(posts, post_retweets)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def account_degree_centrality(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """In- and out-degree of every account on an arc, and both as a share of ``n - 1``."""
    arcs = account_arcs(posts, post_retweets)
    in_deg = arcs.groupBy(F.col("dst").alias("account_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    out_deg = arcs.groupBy(F.col("src").alias("account_id")).agg(F.count(F.lit(1)).alias("out_degree"))
    nodes = in_deg.join(out_deg, "account_id", "full_outer").select(
        "account_id",
        F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
    )
    others = nodes.select((F.count(F.lit(1)) - 1).cast("double")).scalar()
    return nodes.select(
        "account_id",
        "in_degree",
        "out_degree",
        (F.col("in_degree") / others).alias("in_centrality"),
        (F.col("out_degree") / others).alias("out_centrality"),
    )


def approx_distinct_retweeters(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Estimated distinct retweeters per account, from HyperLogLog sketches.

    Repeated links need no de-duplication for a distinct-count sketch, so the link table is
    not shuffled for ``distinct``; sketches merge map-side, and a hot account costs one
    fixed-size sketch rather than a list of its retweeters.
    """
    arcs = link_authors(posts, post_retweets, distinct=False)
    return arcs.groupBy(F.col("dst").alias("account_id")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("src", HLL_LG_K)).cast("double").alias("est_retweeters")
    )


# Cascades --------------------------------------------------------------------------------


def retweet_cascade_roots(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Root post and depth of every retweet's chain, by pointer doubling.

    Every retweet points at its original. In each round a retweet whose pointer is still a
    retweet jumps to that retweet's pointer and adds its depth, so chains of any length
    resolve in about log2(length) rounds. A chain that revisits a post can never reach a root
    and gets a null root and depth. As long as any other chain is open, the retweet just beyond the
    resolved depth ends in the next round; so once a round ends none, all that is left runs in circles.
    """
    links = distinct_links(post_retweets).select(
        F.col("retweet_id").alias("node"), F.col("original_id").alias("ptr")
    )
    children = links.select(F.col("node").alias("ptr"), F.lit(False).alias("_ptr_is_root"))
    first = stored(
        links.join(children, "ptr", "left").select(
            "node",
            "ptr",
            F.lit(1).cast("long").alias("depth"),
            F.coalesce(F.col("_ptr_is_root"), F.lit(True)).alias("done"),
        ),
        "chain-steps",
    )
    finished, pending = first.where("done"), first.where("not done")
    while not pending.isEmpty():
        lookup = finished.union(pending).toDF("ptr", "next", "more", "ended")
        stepped = stored(
            pending.join(lookup, "ptr").select(
                "node", F.col("next").alias("ptr"), (F.col("depth") + F.col("more")).alias("depth"), F.col("ended").alias("done")
            ),
            "chain-steps",
        )
        ended, pending = stepped.where("done"), stepped.where("not done")
        if ended.isEmpty():
            break
        finished = finished.union(ended)
    state = finished.union(pending).withColumn("looped", ~F.col("done"))
    known = posts.select(F.col("post_id").alias("ptr"), F.lit(True).alias("_exists"))
    return state.join(known, "ptr", "left").select(
        F.col("node").alias("retweet_id"),
        F.when(~F.col("looped"), F.col("ptr")).alias("root_id"),
        F.when(~F.col("looped"), F.col("depth")).cast("int").alias("depth"),
        (~F.col("looped") & F.coalesce(F.col("_exists"), F.lit(False))).alias("root_exists"),
    )


def cascade_sizes(roots: DataFrame, posts: DataFrame) -> DataFrame:
    """Size, depth and distinct participants of every cascade, by root post."""
    authors = posts.select("post_id", "account_id")
    members = roots.where(F.col("root_id").isNotNull()).join(
        authors.withColumnRenamed("post_id", "retweet_id"), "retweet_id", "left"
    )
    sizes = members.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("n_retweets"),
        F.max("depth").alias("max_depth"),
        F.count_distinct("account_id").alias("n_accounts"),
    )
    root_authors = authors.select(
        F.col("post_id").alias("root_id"), F.col("account_id").alias("root_account_id")
    )
    return sizes.join(root_authors, "root_id", "left").select(
        "root_id", "n_retweets", "max_depth", "n_accounts", "root_account_id"
    )


# PageRank --------------------------------------------------------------------------------


def retweet_pagerank(
    posts: DataFrame,
    post_retweets: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    check_every: int = 4,
) -> DataFrame:
    """PageRank over the weighted account graph, iterated to a fixed point.

    Each node passes its rank to its successors in proportion to arc weight; a node without
    successors spreads its rank evenly over all nodes. Every ``check_every`` rounds the largest
    relative change of a rank is read; rounds go on until it is below ``tolerance``, which they
    reach for any damping below 1, since each shrinks the error by that factor. The error left is
    then about ``tolerance * damping / (1 - damping)``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    spark = posts.sparkSession
    checkpoint_dir(spark)
    arcs = account_arcs(posts, post_retweets).toDF("id", "dst", "weight")
    # Every round moves the arcs; in order, with whole weights, they compress well.
    arcs = arcs.repartition("id").sortWithinPartitions("id", "dst").checkpoint()
    ends = arcs.select("id", "weight").union(arcs.select("dst", F.lit(0).cast("long")))
    nodes = ends.groupBy("id").agg(F.sum("weight").alias("out")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").alias("account_id"), F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", "out", F.lit(1.0 / n).alias("rank"))
    for round_number in itertools.count(1):
        # Both joins read the same columns and rows by the same key, so Spark moves the ranks once.
        ranks = ranks.where(F.col("id").isNotNull())
        flow = (
            arcs.join(ranks, "id")
            .groupBy("dst")
            .agg(F.sum(F.col("weight") * (F.col("rank") / F.col("out"))).alias("inflow"))
            .withColumnRenamed("dst", "id")
        )
        dangling = ranks.where(F.col("out") == 0).select(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        updated = (
            ranks.join(flow, "id", "left")
            .select(
                "id",
                "out",
                F.col("rank").alias("previous"),
                (
                    F.lit((1.0 - damping) / n)
                    + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + dangling / F.lit(float(n)))
                ).alias("rank"),
            )
            .checkpoint()
        )
        ranks = updated.drop("previous")
        if round_number % check_every:
            continue
        change = updated.select(
            F.max(F.abs(F.col("rank") - F.col("previous")) / F.col("rank"))
        ).first()[0]
        if change is not None and change < tolerance:
            break
    return ranks.select(F.col("id").alias("account_id"), "rank")


# Components ------------------------------------------------------------------------------


def retweet_communities(posts: DataFrame, post_retweets: DataFrame) -> DataFrame:
    """Connected components of the undirected account graph, labelled by their smallest id."""
    labels = stored(
        connected_components(account_arcs(posts, post_retweets).select("src", "dst")), "communities"
    )
    sizes = stored(
        labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "community-sizes"
    )
    return labels.join(sizes, "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("component_id"), "component_size"
    )


# Topic co-occurrence ---------------------------------------------------------------------


def keyword_cooccurrence(post_definitions: DataFrame, definitions: DataFrame) -> DataFrame:
    """Posts shared by every pair of topics that co-occur, with the Jaccard index.

    Posts are first grouped by their set of topics and counted per distinct set; pairs are
    then emitted once per distinct set, weighted by its post count. The number of distinct
    topic sets is far smaller than the number of posts, so pairs are never produced per post.
    """
    known = definitions.select("definition_id")
    links = (
        post_definitions.select("post_id", "definition_id")
        .join(known, "definition_id", "left_semi")
        .distinct()
    )
    singles = links.groupBy("definition_id").agg(F.count(F.lit(1)).alias("n"))
    topic_sets = (
        links.groupBy("post_id")
        .agg(F.array_sort(F.collect_list("definition_id")).alias("topics"))
        .where(F.size("topics") >= 2)
        .groupBy("topics")
        .agg(F.count(F.lit(1)).alias("n_posts"))
    )
    # One topic first, then those after it: no row ever holds all pairs of a set.
    both = (
        topic_sets.select("topics", "n_posts", F.posexplode("topics").alias("place", "definition_a"))
        .select("n_posts", "definition_a", F.expr("slice(topics, place + 2, size(topics))").alias("after"))
        .select("n_posts", "definition_a", F.explode("after").alias("definition_b"))
        .groupBy("definition_a", "definition_b")
        .agg(F.sum("n_posts").alias("n_both"))
    )
    n_a = singles.withColumnsRenamed({"definition_id": "definition_a", "n": "n_a"})
    n_b = singles.withColumnsRenamed({"definition_id": "definition_b", "n": "n_b"})
    return (
        both.join(n_a, "definition_a")
        .join(n_b, "definition_b")
        .select(
            "definition_a",
            "definition_b",
            "n_both",
            "n_a",
            "n_b",
            (F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))).alias("jaccard"),
        )
    )


def daily_top_retweeted(posts: DataFrame, post_retweets: DataFrame, k: int = 10) -> DataFrame:
    """Each UTC day's ``k`` originals with the most retweet links made that day.

    Links are counted per (day, original) first; the ranking filter ``row_number() <= k`` is
    planned as a group limit, so each task keeps only its top ``k`` per day before the
    shuffle and a busy day never gathers all its originals in one task.
    """
    made = posts.select(
        F.col("post_id").alias("retweet_id"), valid_time("created_at").alias("ts")
    ).where(F.col("ts").isNotNull())
    counts = (
        distinct_links(post_retweets)
        .join(made, "retweet_id")
        .groupBy(utc_date("ts").alias("day"), "original_id")
        .agg(F.count(F.lit(1)).alias("n_retweets"))
    )
    order = Window.partitionBy("day").orderBy(F.col("n_retweets").desc(), F.col("original_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("day", "rank", "original_id", "n_retweets")
    )
