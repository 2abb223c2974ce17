"""Population, activity, scores, scaling and classes of a run.

The population of a run is its posting accounts that also have reach (``keep_unreached``
keeps the others with reach 0). An account is *active* when its activity rate

    (retweets received + followers + following) / account age in days   (0 at age 0)

exceeds the population mean. Active accounts get an interactivity and an effectivity score,
both scaled by their range over the run's active accounts, and a class: influencer when the
scaled effectivity is at least the scaled interactivity, interactive otherwise.

Run-level statistics (the mean, the score bounds) are computed with one grouped aggregate
per run and joined back by run key. That table has one row per run, a number fixed by the
request, so it is broadcast; no row passes through the driver and no window spans a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.functions import scores
from echoscope.functions.times import utc_day_number
from echoscope.operators.components import stored
from echoscope.operators.engagement import account_engagement_runs
from echoscope.operators.reach import account_reach_runs
from echoscope.operators.selection import prepare_selection
from echoscope.runs import RUN_COLS, RunPlan, TopicWindow, as_plan
from echoscope.sources.graph import Graph

FEATURE_COLS = [
    "account_id",
    "user_name",
    "country",
    "location",
    "image_url",
    "verified",
    "statuses_count",
    "follower_count",
    "following_count",
    "likes_given",
    "listed_count",
    "retweets_received",
    "retweets_made",
    "likes_received",
    "reach",
    "n_posts",
    "follow_gap",
]

DETAIL_COLS = [
    "account_id",
    "user_name",
    "country",
    "location",
    "image_url",
    "follower_count",
    "following_count",
    "likes_given",
    "listed_count",
    "retweets_received",
    "retweets_made",
    "likes_received",
    "reach",
    "age_days",
    "activity",
    "mean_activity",
    "interactivity",
    "effectivity",
    "scaled_interactivity",
    "scaled_effectivity",
    "active_type",
    "date_filter",
]


def with_run_stats(df: DataFrame, stats: DataFrame, keys: list[str] = RUN_COLS) -> DataFrame:
    """Attach per-run statistics, one row for each run, to every row of the run."""
    return df.join(stats, keys, "left")


def account_features_runs(
    graph: Graph,
    runs: RunPlan | TopicWindow | None = None,
    keep_unreached: bool = False,
    collapse_equal_sides: bool = True,
    strict_topic: bool = False,
) -> DataFrame:
    """The scoring population with engagement, reach and follow gap (plus ``created_ts``)."""
    plan = as_plan(runs)
    engagement = account_engagement_runs(graph, plan, collapse_equal_sides)
    reach = account_reach_runs(graph, plan, strict_topic)
    if keep_unreached:
        joined = engagement.join(reach, [*RUN_COLS, "account_id"], "left").withColumns(
            {
                "reach": F.when(F.col("n_posts").isNull(), F.lit(0.0)).otherwise(F.col("reach")),
                "n_posts": F.coalesce(F.col("n_posts"), F.lit(0).cast("long")),
            }
        )
    else:
        joined = engagement.join(reach, [*RUN_COLS, "account_id"])
    return joined.withColumn(
        "follow_gap", F.abs(F.col("follower_count") - F.col("following_count"))
    )


def account_features(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return account_features_runs(graph, window).select(*FEATURE_COLS)


def population(
    graph: Graph,
    runs: RunPlan | TopicWindow | None = None,
    keep_unreached: bool = False,
    collapse_equal_sides: bool = True,
    strict_topic: bool = False,
) -> DataFrame:
    """The scoring population, written to the checkpoint folder.

    Activity, the run mean, the active set and the score bounds all read the population;
    inlined, each of those reads would repeat every scan and join behind it, pruned
    differently so that no shuffle could be shared. Writing it computes it once, survives a lost
    executor, cuts the lineage and tells Spark its size.
    """
    prepared = prepare_selection(graph, runs)
    features = account_features_runs(prepared, runs, keep_unreached, collapse_equal_sides, strict_topic)
    return stored(features, "population")


def with_activity(features: DataFrame, keys: list[str] = RUN_COLS) -> DataFrame:
    """Add ``age_days``, ``activity``, the run's ``mean_activity`` and ``status``; ``keys`` tell runs apart."""
    age = (utc_day_number("as_of") - utc_day_number("created_ts")).cast("int")
    total = (
        F.col("retweets_received") + F.col("follower_count") + F.col("following_count")
    ).cast("double")
    rated = features.withColumn("age_days", age).withColumn(
        "activity", F.coalesce(F.try_divide(total, F.col("age_days")), F.lit(0.0))
    )
    means = rated.groupBy(*keys).agg(F.avg("activity").alias("mean_activity"))
    return with_run_stats(rated, means, keys).withColumn(
        "status",
        F.when(F.col("activity") > F.col("mean_activity"), F.lit("active")).otherwise(
            F.lit("passive")
        ),
    )


def account_activity(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return with_activity(population(graph, window)).select(
        "account_id", "age_days", "activity", "mean_activity", "status"
    )


def account_activity_keep_unreached(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Activity when accounts without retweeted originals stay in with reach 0."""
    return with_activity(population(graph, window, keep_unreached=True)).select(
        "account_id", "reach", "n_posts", "age_days", "activity", "mean_activity", "status"
    )


def population_stats_runs(activity: DataFrame) -> DataFrame:
    """Size, mean activity, mean retweets received and active count, per run."""
    return activity.groupBy(*RUN_COLS).agg(*_population_aggregates())


def _population_aggregates():
    return [
        F.count(F.lit(1)).alias("population"),
        F.avg("activity").alias("mean_activity"),
        F.avg("retweets_received").alias("mean_retweets_received"),
        F.count_if(F.col("status") == "active").alias("active"),
    ]


def population_stats(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """One row for the run, also when the population is empty."""
    activity = with_activity(population(graph, window))
    return activity.agg(*_population_aggregates())


def with_scores(activity: DataFrame) -> DataFrame:
    """Keep active accounts and add both closed-form scores."""
    return activity.where(F.col("status") == "active").withColumns(
        {
            "interactivity": scores.interactivity(
                F.col("retweets_made"),
                F.col("listed_count"),
                F.col("likes_given"),
                F.col("following_count"),
            ),
            "effectivity": scores.effectivity(
                F.col("retweets_received"),
                F.col("reach"),
                F.col("likes_received"),
                F.col("follower_count"),
            ),
        }
    )


def active_scores(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return with_scores(with_activity(population(graph, window))).select(
        "account_id", "interactivity", "effectivity"
    )


def with_scaled(scored: DataFrame, subtract_min: bool = False, keys: list[str] = RUN_COLS) -> DataFrame:
    """Add the run's score bounds and both scaled scores."""
    bounds = scored.groupBy(*keys).agg(
        F.min("interactivity").alias("min_interactivity"),
        F.max("interactivity").alias("max_interactivity"),
        F.min("effectivity").alias("min_effectivity"),
        F.max("effectivity").alias("max_effectivity"),
    )
    return with_run_stats(scored, bounds, keys).withColumns(
        {
            "scaled_interactivity": scores.scaled(
                F.col("interactivity"),
                F.col("min_interactivity"),
                F.col("max_interactivity"),
                subtract_min,
            ),
            "scaled_effectivity": scores.scaled(
                F.col("effectivity"),
                F.col("min_effectivity"),
                F.col("max_effectivity"),
                subtract_min,
            ),
        }
    )


def scaled_scores(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return with_scaled(with_scores(with_activity(population(graph, window)))).select(
        "account_id",
        "interactivity",
        "effectivity",
        "min_interactivity",
        "max_interactivity",
        "min_effectivity",
        "max_effectivity",
        "scaled_interactivity",
        "scaled_effectivity",
    )


def scaled_scores_min_subtracted(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Min-max scaling to 0..100 and the classes that result."""
    scaled = with_scaled(
        with_scores(with_activity(population(graph, window))), subtract_min=True
    )
    return scaled.select(
        "account_id",
        "scaled_interactivity",
        "scaled_effectivity",
        scores.active_type(F.col("scaled_effectivity"), F.col("scaled_interactivity")).alias(
            "active_type"
        ),
    )


def classify(scaled: DataFrame, fill_scaled: bool = False) -> DataFrame:
    """Add ``active_type`` and ``date_filter``; ``fill_scaled`` takes missing scaled scores as 0."""
    if fill_scaled:
        scaled = scaled.withColumns(
            {
                "scaled_interactivity": F.coalesce(F.col("scaled_interactivity"), F.lit(0.0)),
                "scaled_effectivity": F.coalesce(F.col("scaled_effectivity"), F.lit(0.0)),
            }
        )
    return scaled.withColumns(
        {
            "active_type": scores.active_type(
                F.col("scaled_effectivity"), F.col("scaled_interactivity")
            ),
            "date_filter": F.lit(1),
        }
    )


def classified_accounts_runs(
    graph: Graph,
    runs: RunPlan | TopicWindow | None = None,
    keep_unreached: bool = False,
    collapse_equal_sides: bool = True,
    strict_topic: bool = False,
    subtract_min: bool = False,
    fill_scaled: bool = False,
) -> DataFrame:
    """The detail table of every run: one row per run and active account."""
    features = population(graph, runs, keep_unreached, collapse_equal_sides, strict_topic)
    return classified_from_features(features, subtract_min, fill_scaled)


def classified_from_features(
    features: DataFrame, subtract_min: bool = False, fill_scaled: bool = False
) -> DataFrame:
    """Activity, scores, scaling and class for an already computed population."""
    scaled = with_scaled(with_scores(with_activity(features)), subtract_min)
    return classify(scaled, fill_scaled).select(*RUN_COLS, *DETAIL_COLS)


def classified_accounts(graph: Graph, window: TopicWindow | None = None, **options) -> DataFrame:
    return classified_accounts_runs(graph, window, **options).select(*DETAIL_COLS)


def classified_fill_scaled(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Classes when missing scaled scores are taken as 0, so every account is classified."""
    return classified_accounts_runs(graph, window, fill_scaled=True).select(
        "account_id", "scaled_interactivity", "scaled_effectivity", "active_type"
    )
