"""Per-account engagement of a run's selected posts.

For each account the detector totals, over its selected posts:

* ``retweets_received``: the retweet counters of its originals;
* ``retweets_made``: the number of its retweets whose counter is known;
* ``likes_received``: the like counters of both kinds of post. When an account has both
  kinds and the two sides have equal reply sums and equal like sums (null equal to null),
  the detector counts the likes once; ``collapse_equal_sides=False`` always adds them.

Aggregation runs before the join with accounts: eligibility depends on the author only, so
filtering authors after grouping gives the same rows, and a prolific author's posts are
combined map-side instead of being shuffled to one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.operators.selection import PROFILE_COUNTERS, eligible_accounts, topic_post_rows
from echoscope.runs import RUN_COLS, RunPlan, TopicWindow, as_plan
from echoscope.sources.graph import Graph

PROFILE_TEXT = ["user_name", "country", "location", "image_url", "verified"]


def engagement_by_kind_runs(graph: Graph, runs: RunPlan | TopicWindow | None = None) -> DataFrame:
    """Totals per run, account and post kind (original or retweet)."""
    plan = as_plan(runs)
    rows = topic_post_rows(graph, plan, check_author=False)
    grouped = rows.groupBy(*RUN_COLS, "account_id", "is_retweet").agg(
        F.sum("reply_count").alias("reply_sum"),
        F.sum("retweet_count").alias("_retweet_sum"),
        F.count("retweet_count").alias("_retweet_known"),
        F.sum("favorite_count").alias("favorite_sum"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    authors = eligible_accounts(graph.accounts, plan.platform).select("account_id")
    return grouped.join(authors, "account_id", "left_semi").select(
        *RUN_COLS,
        "account_id",
        "is_retweet",
        "reply_sum",
        F.when(F.col("is_retweet"), F.col("_retweet_known"))
        .otherwise(F.col("_retweet_sum"))
        .alias("retweet_value"),
        "favorite_sum",
        "n_rows",
    )


def engagement_by_kind(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return engagement_by_kind_runs(graph, window).drop(*RUN_COLS)


def account_sides(rows: DataFrame, keys: list[str] = RUN_COLS) -> DataFrame:
    """Both post kinds of each account side by side, in one aggregation of the selected posts."""
    original = ~F.col("is_retweet")
    retweet = F.col("is_retweet")
    return rows.groupBy(*keys, "account_id").agg(
        F.count_if(original).alias("n_originals"),
        F.count_if(retweet).alias("n_retweets"),
        F.sum(F.when(original, F.col("reply_count"))).alias("replies_o"),
        F.sum(F.when(original, F.col("favorite_count"))).alias("likes_o"),
        F.sum(F.when(original, F.col("retweet_count"))).alias("retweets_o"),
        F.sum(F.when(retweet, F.col("reply_count"))).alias("replies_r"),
        F.sum(F.when(retweet, F.col("favorite_count"))).alias("likes_r"),
        F.count(F.when(retweet, F.col("retweet_count"))).alias("retweets_r"),
    )


def side_totals(sides: DataFrame, collapse_equal_sides: bool = True, keys: list[str] = RUN_COLS) -> DataFrame:
    both = (F.col("n_originals") > 0) & (F.col("n_retweets") > 0)
    equal = F.col("replies_o").eqNullSafe(F.col("replies_r")) & F.col("likes_o").eqNullSafe(
        F.col("likes_r")
    )
    likes_o = F.coalesce(F.col("likes_o"), F.lit(0))
    likes_r = F.coalesce(F.col("likes_r"), F.lit(0))
    added = likes_o + likes_r
    likes = F.when(both & equal, likes_o).otherwise(added) if collapse_equal_sides else added
    return sides.select(
        *keys,
        "account_id",
        F.coalesce(F.col("retweets_o"), F.lit(0)).alias("retweets_received"),
        F.col("retweets_r").alias("retweets_made"),
        likes.alias("likes_received"),
    )


def retweet_totals_runs(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, collapse_equal_sides: bool = True
) -> DataFrame:
    """Retweets received and made and likes received per run and eligible account."""
    plan = as_plan(runs)
    totals = side_totals(account_sides(topic_post_rows(graph, plan, check_author=False)), collapse_equal_sides)
    authors = eligible_accounts(graph.accounts, plan.platform).select("account_id")
    return totals.join(authors, "account_id", "left_semi")


def retweet_pivot(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Per posting account: retweets its originals received and retweets it made."""
    return retweet_totals_runs(graph, window).select(
        "account_id", "retweets_received", "retweets_made"
    )


def account_engagement_runs(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, collapse_equal_sides: bool = True
) -> DataFrame:
    """One engagement row per run and posting account, with its profile.

    Profile counters have nulls replaced by 0. ``created_ts`` (the parsed account creation
    time) is kept for the activity rate.
    """
    plan = as_plan(runs)
    totals = side_totals(account_sides(topic_post_rows(graph, plan, check_author=False)), collapse_equal_sides)
    profiles = eligible_accounts(graph.accounts, plan.platform).select(
        "account_id",
        "created_ts",
        *PROFILE_TEXT,
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in PROFILE_COUNTERS],
    )
    return totals.join(profiles, "account_id").select(
        *RUN_COLS,
        "account_id",
        *PROFILE_TEXT,
        *PROFILE_COUNTERS,
        "retweets_received",
        "retweets_made",
        "likes_received",
        "created_ts",
    )


def account_engagement(
    graph: Graph, window: TopicWindow | None = None, collapse_equal_sides: bool = True
) -> DataFrame:
    return account_engagement_runs(graph, window, collapse_equal_sides).drop(*RUN_COLS, "created_ts")


def account_engagement_sides_added(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Engagement where the likes of both post kinds are always added."""
    return retweet_totals_runs(graph, window, collapse_equal_sides=False).select(
        "account_id", "retweets_received", "retweets_made", "likes_received"
    )
