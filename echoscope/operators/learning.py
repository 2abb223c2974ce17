"""Models learned from the graph with Spark ML: blacklist likelihood and retweet forecasts.

Features are built with column expressions (log-scaled counters, ratios, flags), assembled
into vectors and fitted with Spark ML estimators, all inside Spark: training data never
passes through the driver, and fitted pipelines are saved so later jobs can score new rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoscope.functions.times import utc_day_number, valid_time

HOLDOUT_MODULUS = 5
# Picture URLs carry the picture's snowflake id: milliseconds since the platform epoch in the
# bits above the low 22 (worker and sequence), the epoch being 2010-11-04T01:42:54.657Z.
IMAGE_ID_PATTERN = r"profile_images/([0-9]+)/"
SNOWFLAKE_EPOCH_MS = 1288834974657
SNOWFLAKE_SHIFT = 22
# Marker in the profile picture URL of accounts that never uploaded one.
DEFAULT_IMAGE_MARKER = "default"


def _log_count(column: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("double"))


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1.0)).otherwise(F.lit(0.0))


def _snowflake_day(id_text: Column) -> Column:
    """Days since 1970-01-01 encoded in a snowflake id given as text; null when absent."""
    snowflake = F.when(id_text != "", id_text).try_cast("long")
    millis = F.shiftright(snowflake, SNOWFLAKE_SHIFT) + F.lit(SNOWFLAKE_EPOCH_MS)
    return F.floor(millis / F.lit(86_400_000.0)).cast("double")


PROFILE_FEATURES = [
    "f_followers",
    "f_following",
    "f_statuses",
    "f_likes",
    "f_listed",
    "f_follow_ratio",
    "f_status_ratio",
    "f_listed_ratio",
    "f_image_day",
    "f_image_gap",
    "f_image_known",
    "f_followers_sq",
    "f_following_sq",
    "f_verified",
    "f_default_image",
    "f_no_image",
    "f_no_country",
    "f_no_location",
    "f_location_length",
    "f_name_length",
    "f_name_digits",
    "f_name_space",
    "f_platform_exact",
    "f_created_day",
    "f_created_valid",
    "f_missing_counters",
]


def profile_features(accounts: DataFrame) -> DataFrame:
    """Numeric profile features of every account (no use of ``is_blacklisted``)."""
    created = valid_time("created_at")
    counters = ["follower_count", "following_count", "statuses_count", "likes_given", "listed_count"]
    image_day = _snowflake_day(F.regexp_extract(F.col("image_url"), IMAGE_ID_PATTERN, 1))
    return accounts.select(
        "*",
        _log_count("follower_count").alias("f_followers"),
        _log_count("following_count").alias("f_following"),
        _log_count("statuses_count").alias("f_statuses"),
        _log_count("likes_given").alias("f_likes"),
        _log_count("listed_count").alias("f_listed"),
        (_log_count("following_count") - _log_count("follower_count")).alias("f_follow_ratio"),
        (_log_count("statuses_count") - _log_count("follower_count")).alias("f_status_ratio"),
        (_log_count("listed_count") - _log_count("follower_count")).alias("f_listed_ratio"),
        F.coalesce(image_day, F.lit(-1.0)).alias("f_image_day"),
        F.coalesce(image_day - utc_day_number(created), F.lit(0.0)).alias("f_image_gap"),
        _flag(image_day.isNotNull()).alias("f_image_known"),
        F.pow(_log_count("follower_count"), 2).alias("f_followers_sq"),
        F.pow(_log_count("following_count"), 2).alias("f_following_sq"),
        _flag(F.col("verified")).alias("f_verified"),
        _flag(F.col("image_url").contains(DEFAULT_IMAGE_MARKER)).alias("f_default_image"),
        _flag(F.col("image_url").isNull()).alias("f_no_image"),
        _flag(F.col("country").isNull() | (F.col("country") == "")).alias("f_no_country"),
        _flag(F.col("location").isNull()).alias("f_no_location"),
        F.coalesce(F.length("location"), F.lit(0)).cast("double").alias("f_location_length"),
        F.coalesce(F.length("user_name"), F.lit(0)).cast("double").alias("f_name_length"),
        _flag(F.col("user_name").rlike("[0-9]")).alias("f_name_digits"),
        _flag(F.col("user_name").startswith(" ")).alias("f_name_space"),
        _flag(F.col("account_type") == "Twitter").alias("f_platform_exact"),
        F.coalesce(utc_day_number(created).cast("double"), F.lit(-1.0)).alias("f_created_day"),
        _flag(created.isNotNull()).alias("f_created_valid"),
        sum(_flag(F.col(c).isNull()) for c in counters).alias("f_missing_counters"),
    )


def is_holdout(column: str = "account_id") -> Column:
    return F.pmod(F.col(column), F.lit(HOLDOUT_MODULUS)) == 0


def fit_blacklist_model(accounts: DataFrame, seed: int = 7, kind: str = "linear") -> PipelineModel:
    """A classifier on profile features, trained on labelled accounts outside the held-out fifth.

    The default is a regularized logistic regression on standardized features: positives
    are rare (a few percent), and the linear model generalizes better on few of them than
    boosted trees (``kind="trees"``).
    """
    training = (
        profile_features(accounts)
        .where(F.col("is_blacklisted").isNotNull() & ~is_holdout())
        .withColumn("label", _flag(F.col("is_blacklisted")))
    )
    if kind == "trees":
        learner = GBTClassifier(maxIter=60, maxDepth=4, stepSize=0.1, subsamplingRate=0.8, seed=seed)
    else:
        learner = LogisticRegression(featuresCol="scaled", regParam=0.01, elasticNetParam=0.0, maxIter=200)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="features"),
            StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True),
            learner,
        ]
    )
    return pipeline.fit(training)


def blacklist_scores(model: PipelineModel, accounts: DataFrame) -> DataFrame:
    """Likelihood of being blacklisted for every held-out account, labelled or not."""
    held_out = profile_features(accounts).where(is_holdout())
    scored = model.transform(held_out)
    return scored.select(
        "account_id", vector_to_array("probability")[1].alias("score")
    )


# Retweet forecasts -----------------------------------------------------------------------

EARLY_HOURS = 6
FORECAST_FEATURES = [
    "f_early_retweets",
    "f_early_age",
    "f_stored_retweets",
    "f_stored_likes",
    "f_stored_replies",
    "f_is_retweet",
    "f_author_followers",
    "f_author_listed",
    "f_author_statuses",
    "f_author_verified",
]


def forecast_frame(posts: DataFrame, accounts: DataFrame, observations: DataFrame, early_hours: int = EARLY_HOURS) -> DataFrame:
    """Per observed post: its first observation within ``early_hours`` of posting, the
    latest observation as the outcome, and author features."""
    created = posts.select(
        "post_id", "account_id", "is_retweet", "reply_count", "retweet_count", "favorite_count",
        valid_time("created_at").alias("posted_at"),
    ).where(F.col("posted_at").isNotNull())
    counted = observations.where(F.col("retweet_count").isNotNull()).select(
        "post_id", "observed_at", "retweet_count"
    )
    with_age = counted.join(created.select("post_id", "posted_at"), "post_id").withColumn(
        "age_hours", (F.unix_micros("observed_at") - F.unix_micros("posted_at")) / F.lit(3_600_000_000.0)
    )
    summary = with_age.groupBy("post_id").agg(
        F.min_by(
            F.struct(F.col("retweet_count").alias("n"), F.col("age_hours").alias("age")),
            F.when(F.col("age_hours") <= early_hours, F.col("observed_at")),
        ).alias("early"),
        F.max_by("retweet_count", "observed_at").alias("final_retweets"),
        F.max("age_hours").alias("final_age"),
    ).where(F.col("early").isNotNull())
    authors = accounts.select(
        "account_id",
        _log_count("follower_count").alias("f_author_followers"),
        _log_count("listed_count").alias("f_author_listed"),
        _log_count("statuses_count").alias("f_author_statuses"),
        _flag(F.col("verified")).alias("f_author_verified"),
    )
    return (
        summary.join(created, "post_id")
        .join(authors, "account_id", "left")
        .select(
            "post_id",
            "account_id",
            F.col("early.n").alias("early_retweets"),
            F.col("early.age").alias("early_age_hours"),
            "final_retweets",
            "final_age",
            F.log1p(F.greatest(F.col("early.n"), F.lit(0)).cast("double")).alias("f_early_retweets"),
            F.col("early.age").alias("f_early_age"),
            _log_count("retweet_count").alias("f_stored_retweets"),
            _log_count("favorite_count").alias("f_stored_likes"),
            _log_count("reply_count").alias("f_stored_replies"),
            _flag(F.col("is_retweet")).alias("f_is_retweet"),
            *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FORECAST_FEATURES[6:]],
        )
    )


def fit_forecast_model(frame: DataFrame, min_final_age: float = 24.0, seed: int = 7) -> PipelineModel:
    """Gradient-boosted regression of log1p(final retweets), on posts observed for at least
    ``min_final_age`` hours and outside the held-out fifth."""
    training = frame.where(
        (F.col("final_age") >= min_final_age) & ~is_holdout("post_id")
    ).withColumn("label", F.log1p(F.greatest(F.col("final_retweets"), F.lit(0)).cast("double")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"),
            GBTRegressor(maxIter=40, maxDepth=5, stepSize=0.1, seed=seed),
        ]
    )
    return pipeline.fit(training)


def retweet_forecasts(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """The forecast eventual retweet count of every post with an early observation."""
    scored = model.transform(frame)
    return scored.select(
        "post_id",
        "account_id",
        "early_retweets",
        "early_age_hours",
        F.greatest(F.expm1(F.col("prediction")), F.col("early_retweets").cast("double")).alias(
            "forecast_retweets"
        ),
        "final_retweets",
        "final_age",
        is_holdout("post_id").alias("is_holdout"),
    )
