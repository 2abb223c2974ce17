"""Which accounts will be classified as influencers for a keyword in the week after a cut-off.

Everything is counted by weeks before the cut-off. What an account did in one week, together with its profile,
is learned against its classes in the next week, and the last week before the cut-off
is what the forecast starts from. Posts stored at or after the cut-off are left out at the start.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoscope.functions.times import SECONDS_PER_DAY, as_utc, utc_day_number
from echoscope.operators.components import stored
from echoscope.operators.selection import eligible_accounts
from echoscope.plans.detector import daily_backfill_scores
from echoscope.sources.graph import Graph

WEEK = 7 * SECONDS_PER_DAY
COUNTS = [
    "n_posts",
    "n_originals",
    "n_topic_posts",
    "n_topic_originals",
    "topic_retweets",
    "topic_likes",
    "days_active",
    "days_influencer",
    "follower_count",
    "following_count",
    "listed_count",
    "likes_given",
    "daily_audience",
]
FEATURES = [f"log_{name}" for name in COUNTS]


def _weeks_before(time: Column, cutoff: datetime) -> Column:
    """0 for the seven days that end at the cut-off, 1 for those before, and so on."""
    return F.floor((F.unix_micros(F.lit(cutoff)) - F.unix_micros(time) - 1) / F.lit(WEEK * 1e6)).cast("int")


def _weekly_posts(graph: Graph, keyword: str, cutoff: datetime) -> DataFrame:
    """Posts stored in each week by each account, in all and on the keyword."""
    topics = graph.definitions.where(F.col("value") == keyword).select("definition_id")
    on_topic = graph.post_definitions.join(topics, "definition_id", "left_semi").select("post_id").distinct()
    posts = graph.posts.join(on_topic.withColumn("on_topic", F.lit(True)), "post_id", "left")
    topic, original = F.coalesce("on_topic", F.lit(False)), ~F.coalesce("is_retweet", F.lit(False))
    return (
        posts.where("account_id is not null")
        .groupBy("account_id", _weeks_before(F.col("ingested_at"), cutoff).alias("week"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(original).alias("n_originals"),
            F.count_if(topic).alias("n_topic_posts"),
            F.count_if(topic & original).alias("n_topic_originals"),
            F.sum(F.when(topic & original, F.col("retweet_count"))).alias("topic_retweets"),
            F.sum(F.when(topic & original, F.col("favorite_count"))).alias("topic_likes"),
        )
    )


def influencer_frame(graph: Graph, keyword: str, cutoff: datetime, weeks: int = 2) -> DataFrame:
    """One row per eligible account and week: features, and ``label`` for all but week 0.

    ``label`` tells whether the account was an influencer on any day of the following week.
    """
    cutoff = as_utc(cutoff)
    known = graph.with_tables(posts=graph.posts.where(F.col("ingested_at") < F.lit(cutoff)))
    first = cutoff - timedelta(days=7 * (weeks + 1) - 1)
    runs = daily_backfill_scores(known, keyword, first, cutoff)
    # A run covers the day before its as_of, so it belongs to the week in which that day lies.
    week = _weeks_before(F.col("as_of") - F.expr("interval 1 day"), cutoff)
    classes = stored(
        runs.groupBy("account_id", week.alias("week")).agg(
            F.count(F.lit(1)).alias("days_active"), F.count_if(F.col("active_type") == "1").alias("days_influencer")
        ),
        "weekly-classes",
    )
    outcomes = classes.where("days_influencer > 0").select("account_id", (F.col("week") + 1).alias("week"), F.lit(1.0).alias("label"))
    accounts = eligible_accounts(graph.accounts).withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(weeks))))
    age = utc_day_number(F.lit(cutoff)) - 7 * F.col("week") - utc_day_number("created_ts")
    audience = (F.coalesce("follower_count", F.lit(0)) + F.coalesce("following_count", F.lit(0))) / F.greatest(age, F.lit(1))
    rows = (
        accounts.withColumn("daily_audience", audience)
        .join(_weekly_posts(known, keyword, cutoff), ["account_id", "week"], "left")
        .join(classes, ["account_id", "week"], "left")
        .join(outcomes, ["account_id", "week"], "left")
    )
    logs = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(f"log_{c}") for c in COUNTS]
    label = F.when(F.col("week") > 0, F.coalesce("label", F.lit(0.0)))
    return stored(rows.select("account_id", "week", label.alias("label"), *logs), "influencer-frame")


def fit_influencer_model(frame: DataFrame) -> PipelineModel:
    """A regularized logistic regression on the weeks whose outcome is known."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
        LogisticRegression(featuresCol="scaled", regParam=0.01, maxIter=100),
    ]
    return Pipeline(stages=stages).fit(frame.where("week > 0"))


def influencer_scores(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """How likely each account is to be an influencer in the week after the cut-off."""
    return model.transform(frame.where("week = 0")).select("account_id", vector_to_array("probability")[1].alias("score"))
