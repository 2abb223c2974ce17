"""The detector job and its multi-run forms.

``run_detection`` is the whole job for one keyword and interval: raw graph tables in, the
classified detail table, the published summary and the score hand-off out. The population
(account features) is checkpointed once, because the activity mean, the active set and the
score bounds all read it; the checkpoint also cuts the lineage back to the raw scans.

``daily_backfill`` and ``multi_keyword_scores`` run many detector runs as one distributed job
(the operators group by the run key), not as a loop of jobs.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoscope.functions.times import SECONDS_PER_DAY, as_utc, utc_date
from echoscope.operators.components import stored
from echoscope.operators.feed import summarize
from echoscope.operators.scoring import DETAIL_COLS, classified_from_features, population
from echoscope.runs import RUN_COLS, RunPlan, TopicWindow, daily_plan
from echoscope.session import read_parquet_if_exists
from echoscope.sources import reports
from echoscope.sources.graph import Graph, read_graph


@dataclass(frozen=True)
class DetectionOutputs:
    """Folders written by one detection run."""

    detail: str
    summary: str
    handoff: str

    @classmethod
    def under(cls, folder: str) -> "DetectionOutputs":
        folder = folder.rstrip("/")
        return cls(f"{folder}/detail", f"{folder}/summary", f"{folder}/handoff")


def classified_runs(graph: Graph, plan: RunPlan | TopicWindow, **options) -> DataFrame:
    """Detail rows of every run of a plan, with the population checkpointed once."""
    scoring_options = {k: options.pop(k) for k in ("subtract_min", "fill_scaled") if k in options}
    return classified_from_features(population(graph, plan, **options), **scoring_options)


def run_detection(
    spark: SparkSession,
    graph: Graph | str,
    out_folder: str,
    window: TopicWindow | None = None,
    **options,
) -> DataFrame:
    """Run the detector for one keyword and interval and write its three outputs.

    Outputs replace those of an earlier run in the same folder. With nothing selected every
    output still exists, empty, with its full schema. Returns the detail rows as written.
    """
    window = window or TopicWindow()
    if isinstance(graph, str):
        graph = read_graph(spark, graph)
    outputs = DetectionOutputs.under(out_folder)
    detail = classified_runs(graph, window, **options).select(*DETAIL_COLS)
    reports.write_detail_report(detail, outputs.detail)
    written = reports.read_detail_report(spark, outputs.detail)
    summary = summarize(written)
    reports.write_summary_csv(summary, outputs.summary)
    reports.write_handoff(summary, outputs.handoff)
    return written


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.TimestampType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("active_type", T.StringType()),
        T.StructField("activity", T.DoubleType()),
        T.StructField("scaled_interactivity", T.DoubleType()),
        T.StructField("scaled_effectivity", T.DoubleType()),
        T.StructField("run_day", T.DateType()),
    ]
)

BACKFILL_COLS = [
    "as_of",
    "account_id",
    "active_type",
    "activity",
    "scaled_interactivity",
    "scaled_effectivity",
]


def daily_scores(graph: Graph, plan: RunPlan) -> DataFrame:
    """Classes and scaled scores of every daily run of a plan, in one job."""
    return classified_runs(graph, plan).select(*BACKFILL_COLS)


def daily_backfill(
    spark: SparkSession,
    graph: Graph,
    out_path: str,
    keyword: str,
    first: datetime,
    last: datetime,
    recompute: bool = False,
) -> DataFrame:
    """Score every UTC midnight from ``first`` through ``last`` into a day-partitioned table.

    Days already finished are skipped unless ``recompute``; the missing days are computed
    together and written with dynamic partition overwrite, so rerunning a day replaces only
    that day's partition and nothing else in the folder is removed. A day without scores gets an
    empty partition. Finished days are listed in a table beside the scores (``<out_path>-days``),
    written after them, so a stopped job computes again what it had not listed.
    """
    plan = daily_plan(keyword, first, last)
    wanted = list(plan.as_of)
    out_path = out_path.rstrip("/")
    finished = read_parquet_if_exists(spark, f"{out_path}-days", "run_day date")
    if finished is not None and not recompute:
        done = {row.run_day for row in finished.distinct().collect()}
        wanted = [t for t in wanted if t.date() not in done]
    if wanted:
        todo = RunPlan(keywords=(keyword,), as_of=tuple(wanted), days=plan.days)
        scores = daily_scores(graph, todo).withColumn("run_day", utc_date("as_of")).checkpoint()
        (
            scores.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_day")
            .parquet(out_path)
        )
        scored = {row.run_day for row in scores.select("run_day").distinct().collect()}
        days = [t.date() for t in wanted]
        for day in days:
            if day not in scored:
                scores.where("false").drop("run_day").write.mode("overwrite").parquet(f"{out_path}/run_day={day}")
        spark.createDataFrame([(d,) for d in days], "run_day date").coalesce(1).write.mode("append").parquet(
            f"{out_path}-days"
        )
    first_day, last_day = as_utc(first).date(), as_utc(last).date()
    return (
        spark.read.schema(BACKFILL_SCHEMA)
        .parquet(out_path)
        .where(F.col("run_day").between(F.lit(first_day), F.lit(last_day)))
        .select(*BACKFILL_COLS)
    )


def daily_backfill_scores(graph: Graph, keyword: str, first: datetime, last: datetime) -> DataFrame:
    """The backfill's rows computed directly, without an output table."""
    return daily_scores(graph, daily_plan(keyword, first, last))


def class_changes(daily: DataFrame, first: datetime, last: datetime) -> DataFrame:
    """Accounts entering, leaving or switching class between consecutive daily runs.

    Each run is compared with the run one day earlier by a full outer join on
    ``(as_of, account_id)`` after shifting the earlier run forward by a day.
    """
    current = daily.select("as_of", "account_id", F.col("active_type").alias("current_type"))
    previous = daily.select(
        F.timestamp_seconds(F.unix_seconds("as_of") + SECONDS_PER_DAY).alias("as_of"),
        "account_id",
        F.col("active_type").alias("previous_type"),
    )
    first, last = as_utc(first), as_utc(last)
    changes = current.join(previous, ["as_of", "account_id"], "full_outer").where(
        F.col("as_of").between(F.lit(first), F.lit(last))
        & ~F.col("previous_type").eqNullSafe(F.col("current_type"))
    )
    return changes.select(
        "as_of",
        "account_id",
        "previous_type",
        "current_type",
        F.when(F.col("previous_type").isNull(), F.lit("entered"))
        .when(F.col("current_type").isNull(), F.lit("left"))
        .otherwise(F.lit("switched"))
        .alias("change"),
    )


def class_changes_daily(
    graph: Graph, keyword: str, first: datetime, last: datetime
) -> DataFrame:
    """Day-over-day class changes for runs ``first`` through ``last``.

    The run the day before ``first`` is computed too, as the first comparison's baseline.
    """
    daily = daily_backfill_scores(graph, keyword, as_utc(first) - timedelta(days=1), last)
    return class_changes(daily, first, last)


def multi_keyword_scores(graph: Graph, as_of: datetime, days: int = 1) -> DataFrame:
    """Every tracked keyword scored on its own, as one job grouped by keyword."""
    plan = RunPlan(keywords=None, as_of=(as_utc(as_of),), days=days)
    return classified_runs(graph, plan).select(
        "keyword", "account_id", "active_type", "scaled_interactivity", "scaled_effectivity"
    )


def language_scores(graph: Graph, post_languages: DataFrame, window: TopicWindow | None = None) -> DataFrame:
    """One keyword's detector run within each language, as one job.

    Each language has its own population, mean and score bounds, and a retweet counts only in the language
    of its original. ``post_languages`` holds one row for each post; posts without a language are left out.
    The matching definitions are split by language and the language takes the keyword's place, so
    languages are scored together just as keywords are.
    """
    window = window or TopicWindow()
    languages = post_languages.where("lang is not null").select("post_id", "lang").distinct()
    topics = graph.definitions.where(F.col("value") == window.keyword)
    links = stored(
        graph.post_definitions.join(topics, "definition_id")
        .join(languages, "post_id")
        .select("post_id", F.struct("definition_id", "lang").alias("definition_id"), "lang", "definition_type"),
        "topic-languages",
    )
    retweets = (
        graph.post_retweets.join(languages.toDF("retweet_id", "lang"), "retweet_id")
        .join(languages.toDF("original_id", "lang"), ["original_id", "lang"])
        .select("retweet_id", "original_id")
    )
    by_language = graph.with_tables(
        definitions=links.select("definition_id", F.col("lang").alias("value"), "definition_type").distinct(),
        post_definitions=links.select("post_id", "definition_id"),
        post_retweets=retweets,
    )
    plan = RunPlan(keywords=None, as_of=(as_utc(window.as_of),), days=window.days, platform=window.platform)
    return classified_runs(by_language, plan).select(
        F.col("keyword").alias("lang"), "account_id", "active_type", "activity", "scaled_interactivity", "scaled_effectivity"
    )


__all__ = [
    "DetectionOutputs",
    "RUN_COLS",
    "class_changes",
    "class_changes_daily",
    "classified_runs",
    "daily_backfill",
    "daily_backfill_scores",
    "language_scores",
    "multi_keyword_scores",
    "run_detection",
]


def refreshed_graph(graph: Graph, cutoff: datetime) -> Graph:
    """The graph with the latest profile captures and counter observations before ``cutoff``."""
    from echoscope.operators import merges

    accounts = merges.upsert_account_profiles(graph.accounts, graph.account_updates, cutoff).select(
        *merges.ACCOUNT_COLS
    )
    posts = merges.upsert_post_counters(graph.posts, graph.post_counters, cutoff).select(
        *merges.POST_COLS
    )
    return graph.with_tables(accounts=accounts, posts=posts)


def scoring_on_refreshed_data(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """The detector run on the graph refreshed with captures taken before ``as_of``."""
    window = window or TopicWindow()
    refreshed = refreshed_graph(graph, as_utc(window.as_of))
    return classified_runs(refreshed, window).select(
        "account_id", "active_type", "activity", "scaled_interactivity", "scaled_effectivity"
    )


def cross_topic_influencers(keyword_scores: DataFrame, min_keywords: int = 2) -> DataFrame:
    """Accounts classified as influencers for at least ``min_keywords`` keywords of one run.

    Input: every-keyword scoring rows. The keyword list per account is bounded by the number
    of tracked keywords, a dictionary, so collecting it per account is safe.
    """
    influencers = keyword_scores.where(F.col("active_type") == "1")
    return (
        influencers.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("n_keywords"),
            F.array_sort(F.collect_list("keyword")).alias("keywords"),
            F.avg("scaled_effectivity").alias("mean_scaled_effectivity"),
        )
        .where(F.col("n_keywords") >= min_keywords)
    )


def class_stability(daily: DataFrame) -> DataFrame:
    """Per account over daily runs: days active, days in each class, longest influencer streak.

    Streaks are gaps-and-islands: consecutive influencer days share the value ``day number -
    row number``. Windows are partitioned by account, and an account has at most one row per
    run day, so no partition grows with the data beyond the number of days.
    """
    day = F.floor(F.unix_seconds("as_of") / F.lit(SECONDS_PER_DAY))
    influencer_days = daily.where(F.col("active_type") == "1").select("account_id", day.alias("_day"))
    by_account = Window.partitionBy("account_id").orderBy("_day")
    islands = influencer_days.withColumn("_island", F.col("_day") - F.row_number().over(by_account))
    streaks = (
        islands.groupBy("account_id", "_island")
        .agg(F.count(F.lit(1)).alias("_length"))
        .groupBy("account_id")
        .agg(F.max("_length").alias("longest_influencer_streak"))
    )
    counts = daily.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("days_active"),
        F.count_if(F.col("active_type") == "1").alias("days_influencer"),
        F.count_if(F.col("active_type") == "2").alias("days_interactive"),
        F.count_if(F.col("active_type") == "").alias("days_unclassified"),
        F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"),
    )
    return counts.join(streaks, "account_id", "left").select(
        "account_id",
        "days_active",
        "days_influencer",
        "days_interactive",
        "days_unclassified",
        F.coalesce("longest_influencer_streak", F.lit(0)).cast("long").alias("longest_influencer_streak"),
        "first_as_of",
        "last_as_of",
    )
