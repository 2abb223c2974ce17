"""Approximate answers that stay cheap on the whole graph.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): each task folds its rows into a
fixed-size sketch, sketches merge during the shuffle, and no group's members are ever listed.
With ``lgConfigK`` 16 the relative standard error is about 0.4%. Quantiles use Spark's
``percentile_approx`` (a mergeable quantile summary) with an accuracy of 10,000, a rank
error of at most 0.01% of the population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.operators.scoring import population, with_activity
from echoscope.runs import RunPlan, TopicWindow
from echoscope.sources.graph import Graph

HLL_LG_K = 16
QUANTILES = (0.5, 0.9, 0.99)


def approx_keyword_audience(posts: DataFrame, post_definitions: DataFrame) -> DataFrame:
    """Estimated distinct authors per topic over the whole period."""
    authors = posts.select("post_id", "account_id").where(F.col("account_id").isNotNull())
    return (
        post_definitions.select("post_id", "definition_id")
        .join(authors, "post_id")
        .groupBy("definition_id")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("account_id", HLL_LG_K))
            .cast("double")
            .alias("est_authors")
        )
    )


def approx_top_keywords(post_definitions: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Topics holding a share of at least ``min_share`` of all distinct post-topic links.

    Links are counted exactly: a share that is off by a sketch's error of a percent or two would be
    far off for a topic that holds much of all links.
    """
    per_topic = (
        post_definitions.select("post_id", "definition_id").distinct()
        .groupBy("definition_id").agg(F.count(F.lit(1)).cast("double").alias("_links"))
    )
    total = per_topic.select(F.sum("_links")).scalar()
    return (
        per_topic.select("definition_id", (F.col("_links") / total).alias("est_share"))
        .where(F.col("est_share") >= min_share)
    )


def approx_activity_quantiles(
    graph: Graph, runs: RunPlan | TopicWindow | None = None, quantiles=QUANTILES
) -> DataFrame:
    """Approximate quantiles of activity over the scoring population."""
    activity = with_activity(population(graph, runs))
    probabilities = [float(q) for q in quantiles]
    values = activity.agg(
        F.percentile_approx("activity", probabilities, 10_000).alias("values")
    )
    return values.where(F.col("values").isNotNull()).select(
        F.posexplode(F.col("values")).alias("i", "activity")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probabilities]), F.col("i") + 1).alias("p"),
        "activity",
    )
