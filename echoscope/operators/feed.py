"""The published summary, the two class rankings and the ranked feed.

The summary renames the detail table to the published nine-column schema. As published, the
scaled effectivity goes out as ``rangeInteractive`` and the scaled interactivity as
``rangeEffective``; ``swap_scores=False`` publishes each under its own name. The feed lists
influencers (class ``'1'``) by ``rangeEffective`` descending, then interactive users (class
``'2'``) by ``rangeInteractive`` descending, ties by account id; unclassified accounts are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoscope.functions.positions import with_positions
from echoscope.functions.scores import INFLUENCER, INTERACTIVE
from echoscope.operators.scoring import classified_accounts_runs
from echoscope.runs import RUN_COLS, TopicWindow
from echoscope.sources.graph import Graph

SUMMARY_COLS = [
    "title",
    "Image",
    "accountId",
    "activeType",
    "dateFilter",
    "countryCode",
    "Location",
    "rangeInteractive",
    "rangeEffective",
]

FEED_COLS = [
    "title",
    "Image",
    "accountId",
    "activeType",
    "dateFilter",
    "countryCode",
    "Location",
    "rangeEffective",
    "rangeInteractive",
]


def published_scores(swap_scores: bool = True) -> list[Column]:
    """The scaled scores under the names they are published by."""
    effective = "scaled_interactivity" if swap_scores else "scaled_effectivity"
    interactive = "scaled_effectivity" if swap_scores else "scaled_interactivity"
    return [F.col(interactive).alias("rangeInteractive"), F.col(effective).alias("rangeEffective")]


def summarize(classified: DataFrame, swap_scores: bool = True) -> DataFrame:
    """The nine-column summary of a detail table (one run)."""
    return classified.select(
        F.col("user_name").alias("title"),
        F.col("image_url").alias("Image"),
        F.col("account_id").alias("accountId"),
        F.col("active_type").alias("activeType"),
        F.lit(1).alias("dateFilter"),
        F.col("country").alias("countryCode"),
        F.col("location").alias("Location"),
        *published_scores(swap_scores),
    )


def score_summary(graph: Graph, window: TopicWindow | None = None, swap_scores: bool = True) -> DataFrame:
    return summarize(classified_accounts_runs(graph, window).drop(*RUN_COLS), swap_scores)


def rank_class(summary: DataFrame, active_type: str) -> DataFrame:
    """One class of the summary numbered by its own published score."""
    score = "rangeEffective" if active_type == INFLUENCER else "rangeInteractive"
    rows = summary.where(F.col("activeType") == active_type)
    ranked = with_positions(rows, [F.col(score).desc(), F.col("accountId").asc()])
    return ranked.select(F.col("position").cast("int"), *FEED_COLS)


def influencer_ranking(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return rank_class(score_summary(graph, window), INFLUENCER)


def interactive_ranking(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return rank_class(score_summary(graph, window), INTERACTIVE)


def feed_rows(summary: DataFrame) -> DataFrame:
    """The summary's classified accounts."""
    return summary.where(F.col("activeType").isin(INFLUENCER, INTERACTIVE))


def feed_order() -> list:
    """The order of a feed: influencers then interactive users, each by its class score."""
    class_score = F.when(
        F.col("activeType") == INFLUENCER, F.col("rangeEffective")
    ).otherwise(F.col("rangeInteractive"))
    return [F.col("activeType").asc(), class_score.desc(), F.col("accountId").asc()]


def rank_feed(summary: DataFrame) -> DataFrame:
    """Influencers then interactive users, each by its class score; ``position`` last."""
    return with_positions(feed_rows(summary), feed_order()).select(*FEED_COLS, F.col("position").cast("int"))


def ranked_feed(graph: Graph, window: TopicWindow | None = None, swap_scores: bool = True) -> DataFrame:
    return rank_feed(score_summary(graph, window, swap_scores))


def ranked_feed_unswapped(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    return ranked_feed(graph, window, swap_scores=False)


def feed_batches(feed: DataFrame, batch_size: int = 500) -> DataFrame:
    """Cut the feed into numbered batches, each encoded as one JSON array of records.

    A batch holds at most ``batch_size`` records, so collecting one batch's records into an
    array is bounded. Records keep null fields as explicit nulls, in position order.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    record = F.struct(*[F.col(c) for c in FEED_COLS])
    batched = feed.withColumn(
        "batch_id", (F.floor((F.col("position") - 1) / batch_size) + 1).cast("long")
    )
    grouped = batched.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.array_sort(F.collect_list(F.struct(F.col("position"), record.alias("record")))).alias(
            "_records"
        ),
    )
    body = F.to_json(
        F.transform(F.col("_records"), lambda item: item["record"]),
        {"ignoreNullFields": "false"},
    )
    return grouped.select(
        "batch_id", "n_records", "first_position", "last_position", body.alias("body")
    )


def feed_json_batches(graph: Graph, window: TopicWindow | None = None, batch_size: int = 500) -> DataFrame:
    return feed_batches(ranked_feed(graph, window), batch_size)


def country_class_summary(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Influencers and interactive users per normalized country code."""
    classified = classified_accounts_runs(graph, window)
    code = F.upper(F.trim(F.col("country")))
    return (
        classified.withColumn("country_code", F.when(code != "", code))
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("n_active"),
            F.count_if(F.col("active_type") == INFLUENCER).alias("n_influencers"),
            F.count_if(F.col("active_type") == INTERACTIVE).alias("n_interactive"),
            F.count_if(F.col("active_type") == "").alias("n_unclassified"),
            F.avg("scaled_effectivity").alias("mean_scaled_effectivity"),
            F.avg("scaled_interactivity").alias("mean_scaled_interactivity"),
        )
    )
