"""Alerts about the ranked feed: who entered, left, switched class or moved with each hour's posts.

An alert belongs to the hour in which posts were ingested, however the stream is cut into
micro-batches. Each micro-batch stores its posts, scores the feed as it stood after every hour from
the earliest one it brought something for, and logs the differences between consecutive hours. All
hours are scored together, so the number of jobs doesn't depend on how many there are. A later
micro-batch that brings more posts for an hour takes the place of what was logged from that hour
on, so alerts are never lost or repeated, also when a stopped job starts again.

Only posts that can matter to the feed are scored: the keyword's posts and the retweets of its
originals. Hours without any leave the feed as it was.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoscope.functions.positions import with_positions
from echoscope.functions.times import utc_hour_start
from echoscope.operators.components import stored
from echoscope.operators.engagement import account_sides, side_totals
from echoscope.operators.feed import feed_order, feed_rows, published_scores
from echoscope.operators.scoring import classify, with_activity, with_scaled, with_scores
from echoscope.operators.selection import PROFILE_COUNTERS, candidate_rows, eligible_accounts, topic_post_rows
from echoscope.runs import TopicWindow
from echoscope.session import read_parquet_if_exists
from echoscope.sources.graph import POSTS_SCHEMA, Graph
from echoscope.streaming.changelog import batch_writer
from echoscope.streaming.jobs import StreamSource, finish
from echoscope.streaming.received import read_received, store_received

ALERT_COLS = ["batch_start", "account_id", "previous_type", "current_type", "previous_position", "current_position"]
_ALERTS = (
    "batch_start timestamp, account_id long, previous_type string, current_type string, "
    "previous_position int, current_position int, batch_id long"
)
_REVISIONS = "first_hour timestamp, batch_id long"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def relevant_graph(graph: Graph, window: TopicWindow) -> Graph:
    """The graph cut to what the window's feed can depend on, stored; posts have their ``hour``."""
    selected = topic_post_rows(graph, window, check_author=False, keyword_type_only=False).select("post_id").distinct()
    selected = stored(selected, "keyword-posts")
    links = graph.post_retweets.join(selected.withColumnRenamed("post_id", "original_id"), "original_id", "left_semi")
    links = stored(links.select("retweet_id", "original_id").distinct(), "keyword-retweets")
    ids = selected.union(links.select("retweet_id")).distinct()
    posts = graph.posts.join(ids, "post_id", "left_semi").withColumn("hour", utc_hour_start("ingested_at"))
    posts = stored(posts, "relevant-posts")
    tags = stored(graph.post_definitions.join(selected, "post_id", "left_semi"), "keyword-tags")
    accounts = stored(graph.accounts.join(posts.select("account_id").distinct(), "account_id", "left_semi"), "posting-accounts")
    return graph.with_tables(posts=posts, post_retweets=links, post_definitions=tags, accounts=accounts)


def _running(rows: DataFrame, key: str, totals: dict) -> DataFrame:
    """Rows (key, step, ...) with each of the ``totals`` taken over all steps so far."""
    so_far = Window.partitionBy(key).orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumns({name: total(name).over(so_far) for name, total in totals.items()})


def _until(key: str):
    """The step at which the next row of the same key takes over."""
    return F.lead("step").over(Window.partitionBy(key).orderBy("step"))


def _every_step(states: DataFrame, last: int) -> DataFrame:
    """A row for every step at which an account's state holds, from rows for the steps that changed it."""
    ends = states.withColumn("_last", F.coalesce(_until("account_id") - 1, F.lit(last)))
    return ends.withColumn("step", F.explode(F.sequence("step", "_last"))).drop("_last")


def _engagement_by_step(rows: DataFrame, last: int) -> DataFrame:
    """Totals of each posting account after each step."""
    sides = account_sides(rows.where("keyword_type"), ["step"])
    totals = {name: F.sum for name in sides.columns if name not in ("step", "account_id")}
    return _every_step(side_totals(_running(sides, "account_id", totals), keys=["step"]), last)


def _reach_by_step(graph: Graph, rows: DataFrame, platform: str, last: int) -> DataFrame:
    """``(step, account_id, reach)``: the mean audience of each author's retweeted originals after each step.

    A retweet counts from the step at which it and its original are both known.
    """
    authors = eligible_accounts(graph.accounts, platform).select("account_id", F.col("follower_count").alias("author_followers"))
    originals = rows.where("not is_retweet").select(F.col("post_id").alias("original_id"), "definition_id", "account_id", "step")
    retweets = graph.posts.where("account_id is not null").select(
        F.col("post_id").alias("retweet_id"), F.col("account_id").alias("retweeter_id"), F.col("step").alias("retweet_step")
    )
    retweeters = graph.accounts.select(F.col("account_id").alias("retweeter_id"), F.col("follower_count").alias("audience"))
    ends = ["original_id", "definition_id", "account_id", "author_followers", "retweet_id", "retweeter_id"]
    edges = (
        graph.post_retweets.join(originals.join(authors, "account_id"), "original_id")
        .join(retweets, "retweet_id")
        .groupBy(*ends)
        .agg(F.min(F.greatest("step", "retweet_step")).alias("step"))
        .join(retweeters, "retweeter_id")
    )
    largest = {name: F.max for name in ("account_id", "author_followers")}
    posts = edges.groupBy("original_id", "step").agg(F.sum("audience").alias("audience"), *(F.max(c).alias(c) for c in largest))
    posts = _running(posts, "original_id", {"audience": F.sum, **largest}).withColumn("until", _until("original_id"))
    # What a post adds to its author holds until the post's next step takes it back and adds anew.
    reach = F.col("author_followers") + F.col("audience")
    adds = [F.lit(1).alias("n_posts"), reach.isNotNull().cast("int").alias("n_known"), F.coalesce(reach, F.lit(0)).alias("total")]
    added = posts.select("account_id", "step", *adds)
    taken = posts.where("until is not null").select("account_id", F.col("until").alias("step"), *adds)
    taken = taken.select("account_id", "step", *((-F.col(c)).alias(c) for c in ("n_posts", "n_known", "total")))
    changes = added.union(taken).groupBy("account_id", "step").agg(*(F.sum(c).alias(c) for c in ("n_posts", "n_known", "total")))
    states = _every_step(_running(changes, "account_id", {c: F.sum for c in ("n_posts", "n_known", "total")}), last)
    mean = F.when(F.col("n_known") > 0, F.col("total").cast("double") / F.col("n_posts"))
    return states.where("n_posts > 0").select("step", "account_id", mean.alias("reach"))


def feeds_by_hour(graph: Graph, window: TopicWindow, hours: list[datetime]) -> DataFrame:
    """``(hour, account_id, type, position)``: the feed after each of the hours.

    The hours are steps 1, 2, ...; what came before them is known at the first.
    """
    spark, plan, last = graph.posts.sparkSession, window.plan(), len(hours)
    clock = F.broadcast(spark.createDataFrame(list(zip(hours, range(1, last + 1), strict=True)), "hour timestamp, step int"))
    posts = graph.posts.withColumn("hour", F.greatest("hour", F.lit(hours[0]))).join(clock, "hour").drop("hour")
    graph = graph.with_tables(posts=stored(posts, "stepped-posts"))
    rows = candidate_rows(graph, plan, keep=("step",))
    rows = stored(rows.groupBy(*(c for c in rows.columns if c != "step")).agg(F.min("step").alias("step")), "stepped-rows")
    profiles = eligible_accounts(graph.accounts, plan.platform).select(
        "account_id", "created_ts", *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in PROFILE_COUNTERS)
    )
    features = (
        _engagement_by_step(rows, last)
        # Rows for every step take little room in a shuffle and much in a table sent to all tasks.
        .join(_reach_by_step(graph, rows, plan.platform, last).hint("merge"), ["step", "account_id"])
        .join(profiles, "account_id")
        .withColumn("as_of", F.lit(plan.end))
    )
    active = with_scores(with_activity(stored(features, "stepped-features"), ["step"]))
    classified = classify(with_scaled(active, keys=["step"]))
    summary = classified.select("step", F.col("account_id").alias("accountId"), F.col("active_type").alias("activeType"), *published_scores())
    ranked = with_positions(feed_rows(summary), [F.asc("step"), *feed_order()])
    first = ranked.groupBy("step").agg(F.min("position").alias("first"))
    return ranked.join(first, "step").join(clock, "step").select(
        "hour", F.col("accountId").alias("account_id"), F.col("activeType").alias("type"),
        (F.col("position") - F.col("first") + 1).cast("int").alias("position"),
    )


def feed_changes(before: DataFrame, feeds: DataFrame, hours: list[datetime]) -> DataFrame:
    """Rows of :data:`ALERT_COLS` for each hour whose feed differs from the one before.

    ``before`` is the feed before the first of the hours: ``(account_id, type, position)``.
    """
    spark = feeds.sparkSession
    steps = spark.createDataFrame(list(zip(hours, hours[1:], strict=False)), "hour timestamp, next timestamp")
    earlier = feeds.join(F.broadcast(steps), "hour").select(F.col("next").alias("hour"), "account_id", "type", "position")
    earlier = earlier.union(before.select(F.lit(hours[0]).alias("hour"), "account_id", "type", "position"))
    earlier = earlier.toDF("batch_start", "account_id", "previous_type", "previous_position")
    later = feeds.toDF("batch_start", "account_id", "current_type", "current_position")
    same = F.col("previous_type").eqNullSafe(F.col("current_type")) & F.col("previous_position").eqNullSafe(F.col("current_position"))
    return earlier.join(later, ["batch_start", "account_id"], "full_outer").where(~same).select(*ALERT_COLS)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alerts that hold: those of the latest micro-batch that covered their hour."""
    revisions = read_parquet_if_exists(spark, f"{folder}/revisions", _REVISIONS)
    if revisions is None:
        return spark.createDataFrame([], _ALERTS).select(*ALERT_COLS)
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)  # one row for each micro-batch
    until = revisions.select("batch_id", F.min("first_hour").over(later).alias("until"))
    alerts = spark.read.schema(_ALERTS).parquet(f"{folder}/alerts")
    return alerts.join(until, "batch_id").where("until is null or batch_start < until").select(*ALERT_COLS)


def apply_alerts(alerts: DataFrame) -> DataFrame:
    """The feed that the alerts lead to, from an empty one: ``(account_id, type, position)``."""
    last = alerts.groupBy("account_id").agg(
        F.max_by(F.struct(F.col("current_type").alias("type"), F.col("current_position").alias("position")), "batch_start").alias("last")
    )
    return last.select("account_id", "last.*").where("type is not null")


def feed_change_alerts(
    spark: SparkSession,
    source: StreamSource,
    static: Graph,
    folder: str,
    checkpoint: str,
    window: TopicWindow | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep the alerts under ``folder`` current while posts stream in; read them with :func:`read_alerts`."""
    window = window or TopicWindow()
    log_alerts, log_revision = batch_writer(f"{folder}/alerts"), batch_writer(f"{folder}/revisions")

    def publish(batch: DataFrame, batch_id: int) -> None:
        store_received(batch, batch_id, f"{folder}/received")
        received = read_received(spark, f"{folder}/received").where(F.col("batch_id") <= batch_id)
        graph = relevant_graph(static.with_tables(posts=received), window)
        new = F.min(F.when(F.col("batch_id") == batch_id, F.col("hour")))
        first = graph.posts.select(new.alias("first")).first()["first"]
        if first is None:
            return
        times = graph.posts.where(F.col("hour") >= F.lit(first)).select(F.unix_seconds("hour").alias("at")).distinct()
        hours = [_EPOCH + timedelta(seconds=row["at"]) for row in times.orderBy("at").collect()]
        known = read_alerts(spark, folder).where(F.col("batch_start") < F.lit(hours[0]))
        before = stored(apply_alerts(known), "feed-before")
        changes = feed_changes(before, feeds_by_hour(graph, window, hours), hours)
        log_alerts(changes, batch_id)
        # Alerts count once their revision is there, so a half-written batch is never read.
        log_revision(spark.createDataFrame([(hours[0],)], "first_hour timestamp"), batch_id)

    writer = source.read(spark, POSTS_SCHEMA).writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
    return finish(writer, trigger_once)
