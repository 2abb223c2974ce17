"""Reach: how far a keyword's originals travelled through retweets.

An original qualifies for reach when it is selected as in topic selection, except that its
matching definition may have any type (``strict_topic=True`` requires type ``Keyword`` and
counts each link once). Every retweet link into a qualifying original adds the retweeter's
followers, whoever the retweeter is and whenever the retweet was made; a post's reach is its
author's followers plus that audience, and an account's reach is the mean over its retweeted
originals.

Joins run from the small side out: the qualifying originals first cut the link table, and
only the surviving links look up their retweet post and retweeter profile. A viral original
concentrates links on one key; adaptive execution splits such a skewed join partition, and
the per-original sums combine map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.functions.positions import with_positions
from echoscope.operators.components import stored
from echoscope.operators.selection import eligible_accounts, topic_post_rows
from echoscope.runs import RUN_COLS, RunPlan, TopicWindow, as_plan
from echoscope.sources.graph import Graph


def _qualifying_originals(graph: Graph, plan: RunPlan, strict_topic: bool) -> DataFrame:
    rows = topic_post_rows(
        graph, plan, check_author=False, keyword_type_only=strict_topic, is_retweet=False
    ).select(*RUN_COLS, F.col("post_id").alias("original_id"), "definition_id", "account_id")
    authors = eligible_accounts(graph.accounts, plan.platform).select(
        "account_id", F.col("follower_count").alias("author_followers")
    )
    return rows.join(authors, "account_id")


def _written(rows: DataFrame, graph: Graph, label: str) -> DataFrame:
    """Rows found from a prepared selection, written before they are joined with the next whole table.

    Spark can't tell how few rows a join leaves, and would shuffle all posts, links and accounts to meet them. It knows
    the size of a written table, and broadcasts that instead if it is below the session's limit.
    """
    return rows if graph.selected is None else stored(rows, label)


def retweet_edges_runs(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, strict_topic: bool = False
) -> DataFrame:
    """Retweet links into qualifying originals, with follower counts of both ends."""
    plan = as_plan(runs)
    originals = _qualifying_originals(graph, plan, strict_topic)
    if strict_topic:
        originals = originals.drop("definition_id").distinct()
    originals = _written(originals, graph, "selected-originals")
    # Repeated link rows are dropped after the links have met both ends. Right after the join on
    # the original, the de-duplication would keep a viral original's partition from being split.
    links = graph.post_retweets.select("retweet_id", "original_id")
    retweets = graph.posts.select(
        F.col("post_id").alias("retweet_id"), F.col("account_id").alias("retweeter_id")
    ).where(F.col("retweeter_id").isNotNull())
    retweeters = graph.accounts.select(
        F.col("account_id").alias("retweeter_id"),
        F.col("follower_count").alias("retweeter_followers"),
    )
    links = _written(links.join(originals, "original_id"), graph, "selected-links")
    edges = _written(links.join(retweets, "retweet_id").distinct(), graph, "selected-retweets").join(retweeters, "retweeter_id")
    topic_cols = [] if strict_topic else ["definition_id"]
    return edges.select(
        *RUN_COLS,
        "original_id",
        "retweet_id",
        *topic_cols,
        "account_id",
        "author_followers",
        "retweeter_id",
        "retweeter_followers",
    )


def retweet_edges(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return retweet_edges_runs(graph, window).drop(*RUN_COLS)


def retweet_edges_strict_topic(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return retweet_edges_runs(graph, window, strict_topic=True).drop(*RUN_COLS)


def post_reach_runs(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, strict_topic: bool = False
) -> DataFrame:
    """Audience of each retweeted original: author followers plus every retweeter's."""
    edges = retweet_edges_runs(graph, runs, strict_topic)
    reach = edges.groupBy(*RUN_COLS, "original_id").agg(
        F.max("account_id").alias("account_id"),
        F.sum("retweeter_followers").alias("audience"),
        F.max("author_followers").alias("author_followers"),
    )
    return reach.withColumn("post_reach", F.col("author_followers") + F.col("audience"))


def post_reach(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return post_reach_runs(graph, window).select(
        "original_id", "account_id", "audience", "author_followers", "post_reach"
    )


def account_reach_runs(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, strict_topic: bool = False
) -> DataFrame:
    """Mean audience per retweeted original, per author (grouped by id).

    A post whose reach is null stays in the denominator, so this is not ``avg``.
    """
    return (
        post_reach_runs(graph, runs, strict_topic)
        .groupBy(*RUN_COLS, "account_id")
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("post_reach").alias("_reach_sum"),
        )
        .select(
            *RUN_COLS,
            "account_id",
            "n_posts",
            (F.col("_reach_sum").cast("double") / F.col("n_posts")).alias("reach"),
        )
    )


def account_reach(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return account_reach_runs(graph, window).drop(*RUN_COLS)


def account_reach_by_name(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Reach grouped by the author's exact user name, so namesakes merge."""
    names = graph.accounts.select("account_id", "user_name")
    return (
        post_reach_runs(graph, window)
        .join(names, "account_id")
        .groupBy(*RUN_COLS, "user_name")
        .agg(
            F.min("account_id").alias("account_id"),
            F.count_distinct("account_id").alias("n_accounts"),
            F.count(F.lit(1)).alias("n_posts"),
            F.sum("post_reach").alias("_reach_sum"),
        )
        .select(
            "user_name",
            "account_id",
            "n_accounts",
            "n_posts",
            (F.col("_reach_sum").cast("double") / F.col("n_posts")).alias("reach"),
        )
    )


def top_reach_posts(graph: Graph, window: TopicWindow | None = None, k: int = 100) -> DataFrame:
    """The ``k`` originals with the largest reach, ties by id.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only a bounded number of rows meets in one task.
    """
    top = (
        post_reach(graph, window)
        .where(F.col("post_reach").isNotNull())
        .orderBy(F.col("post_reach").desc(), F.col("original_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("post_reach").desc(), F.col("original_id").asc())
    return top.select(
        F.row_number().over(order).alias("rank"), "original_id", "account_id", "post_reach"
    )


def retweet_edge_listing(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Retweet links with both accounts' names, numbered by author name, then newest original.

    Names compare by code point; authors without a name come last.
    """
    names = graph.accounts.select("account_id", "user_name")
    edges = retweet_edges(graph, window).join(names, "account_id", "left")
    edges = edges.join(names.toDF("retweeter_id", "retweeter_name"), "retweeter_id", "left")
    order = [F.asc_nulls_last("user_name"), F.desc("original_id"), F.asc("retweet_id"), F.asc("definition_id")]
    return with_positions(edges, order).select(
        F.col("position").cast("long"), "account_id", "user_name", "original_id", "retweet_id",
        "definition_id", "retweeter_name", "retweeter_followers", "author_followers",
    )


def post_reach_listing(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Audience of each retweeted original, numbered by author name, then newest post.

    Names compare by code point; authors without a name come first.
    """
    names = graph.accounts.select("account_id", "user_name")
    posts = post_reach(graph, window).join(names, "account_id", "left")
    return with_positions(posts, [F.asc_nulls_first("user_name"), F.desc("original_id")]).select(
        F.col("position").cast("long"), "account_id", "user_name", "original_id", "audience",
        "author_followers", "post_reach",
    )


def cascade_reach(graph: Graph, roots: DataFrame, window: TopicWindow | None = None) -> DataFrame:
    """Audience of each qualifying original, split by how the retweets reached it.

    ``roots`` maps every retweet to the root of its chain and its depth (see
    ``network.retweet_cascade_roots``). Direct retweets (depth 1) are the ones reach counts;
    retweets of retweets (depth 2 and more) show how far second-hand sharing carried the post.
    Each distinct retweet counts once per original, with its author's followers.
    """
    plan = as_plan(window)
    originals = (
        _qualifying_originals(graph, plan, strict_topic=False)
        .select("original_id", "account_id", "author_followers")
        .distinct()
    )
    retweeters = graph.posts.select(F.col("post_id").alias("retweet_id"), F.col("account_id").alias("retweeter_id"))
    followers = graph.accounts.select(
        F.col("account_id").alias("retweeter_id"), F.col("follower_count").alias("followers")
    )
    members = (
        roots.where(F.col("root_id").isNotNull())
        .join(originals.withColumnRenamed("original_id", "root_id"), "root_id")
        .join(retweeters, "retweet_id")
        .join(followers, "retweeter_id")
    )
    direct = F.col("depth") == 1
    return members.groupBy(F.col("root_id").alias("original_id"), "account_id", "author_followers").agg(
        F.count_if(direct).alias("n_direct"),
        F.sum(F.when(direct, F.col("followers"))).alias("direct_audience"),
        F.count_if(~direct).alias("n_indirect"),
        F.sum(F.when(~direct, F.col("followers"))).alias("indirect_audience"),
        F.max("depth").alias("max_depth"),
    )
