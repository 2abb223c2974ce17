"""Whether the detector's classes say anything about what happens next.

Every account of each run's population is put into the class that the run gave it, and the retweets
that its posts drew in the time after the run are counted. All runs are one job.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.functions.times import SECONDS_PER_DAY, valid_time
from echoscope.operators.network import distinct_links
from echoscope.operators.scoring import classified_from_features, population, with_activity
from echoscope.runs import RUN_COLS, RunPlan
from echoscope.sources.graph import Graph

PASSIVE = "passive"


def account_groups(graph: Graph, plan: RunPlan) -> DataFrame:
    """``(keyword, as_of, account_id, account_group)`` of every population account of every run."""
    features = population(graph, plan)
    classes = classified_from_features(features).select(*RUN_COLS, "account_id", "active_type")
    activity = with_activity(features).select(*RUN_COLS, "account_id", "status")
    group = F.when(F.col("status") == PASSIVE, F.lit(PASSIVE)).otherwise(F.col("active_type"))
    return activity.join(classes, [*RUN_COLS, "account_id"], "left").select(
        *RUN_COLS, "account_id", group.alias("account_group")
    )


def retweets_after(graph: Graph, plan: RunPlan, days: int = 1) -> DataFrame:
    """Retweets that each author's posts drew in the ``days`` after each run, whoever made them."""
    after = RunPlan(plan.keywords, tuple(t + timedelta(days=days) for t in plan.as_of), days, plan.platform)
    made = graph.posts.where(after.prefilter("created_at")).select(
        F.col("post_id").alias("retweet_id"), valid_time("created_at").alias("ts")
    )
    authors = graph.posts.where("account_id is not null").select(F.col("post_id").alias("original_id"), "account_id")
    run = F.timestamp_seconds(F.unix_seconds("as_of") - days * SECONDS_PER_DAY)
    return (
        distinct_links(graph.post_retweets)
        .join(after.assign_runs(made, "ts"), "retweet_id")
        .join(authors, "original_id")
        .groupBy(run.alias("as_of"), "account_id")
        .agg(F.count(F.lit(1)).alias("n_after"))
    )


def classification_backtest(graph: Graph, plan: RunPlan, days: int = 1) -> DataFrame:
    """Per run and class: accounts, those retweeted in the ``days`` after it, and mean retweets.

    Accounts without retweets count as 0. Classes without accounts have no row.
    """
    groups = account_groups(graph, plan).join(retweets_after(graph, plan, days), ["as_of", "account_id"], "left")
    drawn = F.coalesce("n_after", F.lit(0))
    return groups.groupBy(*RUN_COLS, "account_group").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        F.count_if(drawn > 0).alias("n_retweeted"),
        F.avg(drawn).alias("mean_retweets"),
    )
