"""The streaming jobs.

* ``ingest_posts``: arriving post files into the typed posts table, partitioned by post day,
  through the exactly-once file sink. Late rows are kept.
* ``maintain_latest_counters``: per post, the latest known value of every counter. Repeats
  are dropped by ``(post_id, observed_at)``; ``max_by`` over the observation time makes an
  old observation that arrives late unable to replace a newer one.
* ``hourly_topic_counts``: posts per topic and UTC hour, counting posts ingested at most 48
  hours after their stated time. The rule is applied as a filter on the data, not through a
  watermark, so the counts do not depend on how rows happen to be split into micro-batches.
  Each window is also emitted once to a closed table when the ingestion frontier shows it
  can no longer change. The aggregation state holds one row per topic and hour.
* ``maintain_profiles``: per account, the latest captured value of every profile field.
* ``live_ranked_feed``: after each batch of arriving posts, the whole population is scored
  again on everything received so far and the published feed is replaced.

``trigger_once=True`` processes what is available and stops (``availableNow``); otherwise the
query keeps running and the caller owns it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from echoscope.functions.times import utc_hour_start, valid_time
from echoscope.operators import merges
from echoscope.operators.feed import ranked_feed
from echoscope.operators.selection import load_posts
from echoscope.runs import TopicWindow
from echoscope.sources import reports
from echoscope.sources.graph import (
    ACCOUNT_UPDATES_SCHEMA,
    POST_COUNTERS_SCHEMA,
    POSTS_SCHEMA,
    Graph,
)
from echoscope.streaming.changelog import batch_writer, latest_rows
from echoscope.streaming.received import read_received, store_received


@dataclass(frozen=True)
class StreamSource:
    """A folder of arriving Parquet files, optionally narrowed by a file-name glob."""

    folder: str
    file_glob: str | None = None
    max_files_per_batch: int | None = None

    @classmethod
    def for_table(cls, spark: SparkSession, folder: str, table: str) -> StreamSource:
        """The files of a table that is stored either as one file or as a folder of part files."""
        path = f"{folder.rstrip('/')}/{table}.parquet"
        row = spark.read.parquet(path).select("_metadata.file_path").first()
        if row and row.file_path.endswith(f"/{table}.parquet"):
            return cls(folder, f"{table}.parquet")
        return cls(path)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_batch))
        return reader.parquet(self.folder)


def finish(writer, trigger_once: bool) -> StreamingQuery:
    """Start a stream; with ``trigger_once``, process what is there and return when it has ended."""
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


# Typed ingestion -------------------------------------------------------------------------


def ingest_posts(
    spark: SparkSession, source: StreamSource, table_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    typed = load_posts(source.read(spark, POSTS_SCHEMA))
    writer = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("created_day")
        .outputMode("append")
        .option("path", table_path)
    )
    return finish(writer, trigger_once)


def read_ingested_posts(spark: SparkSession, table_path: str) -> DataFrame:
    typed = load_posts(spark.createDataFrame([], POSTS_SCHEMA))
    return spark.read.schema(typed.schema).parquet(table_path).select(*typed.columns)


# Latest counters -------------------------------------------------------------------------

LATEST_COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("last_observed_at", T.TimestampType()),
        T.StructField("n_observations", T.LongType()),
    ]
)


def maintain_latest_counters(
    spark: SparkSession, source: StreamSource, table_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    observations = source.read(spark, POST_COUNTERS_SCHEMA).dropDuplicates(["post_id", "observed_at"])
    latest = observations.groupBy("post_id").agg(
        *[
            F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("observed_at"))).alias(c)
            for c in merges.COUNTERS
        ],
        F.max("observed_at").alias("last_observed_at"),
        F.count(F.lit(1)).alias("n_observations"),
    )
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_path))
    )
    return finish(writer, trigger_once)


def read_latest_counters(spark: SparkSession, table_path: str) -> DataFrame:
    return latest_rows(spark, table_path, LATEST_COUNTERS_SCHEMA, ["post_id"])


# Hourly topic counts ---------------------------------------------------------------------

HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("definition_id", T.LongType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("n_posts", T.LongType()),
        T.StructField("n_retweets", T.LongType()),
    ]
)
_HOURLY_STATE = T.StructType(
    [*HOURLY_COUNTS_SCHEMA.fields, T.StructField("last_ingested", T.TimestampType())]
)
_FRONTIER = T.StructType(
    [T.StructField("frontier", T.TimestampType()), T.StructField("batch_id", T.LongType())]
)


def _hourly_writer(spark: SparkSession, folder: str, max_lateness_hours: int):
    """Per micro-batch: store the changed windows, the ingestion frontier, and the windows
    the new frontier closed.

    Rows arrive in ingestion order and count only when ingested at most ``max_lateness_hours``
    after their time, so a window starting at ``s`` can change no more once a row ingested
    at ``s + 1 hour + max_lateness_hours`` or later has been seen. Each batch appends the
    windows closed between the previous frontier and its own, so every window is emitted to
    the closed table exactly once; a replayed batch rewrites its own partitions.
    """
    store_counts = batch_writer(f"{folder}/counts")
    store_frontier = batch_writer(f"{folder}/frontier")
    store_closed = batch_writer(f"{folder}/closed")
    horizon = (max_lateness_hours + 1) * 3600

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store_counts(batch, batch_id)
        store_frontier(batch.agg(F.max("last_ingested").alias("frontier")), batch_id)
        bounds = (
            spark.read.schema(_FRONTIER)
            .parquet(f"{folder}/frontier")
            .where(F.col("batch_id") <= batch_id)
            .agg(
                F.max("frontier").alias("now"),
                F.max(F.when(F.col("batch_id") < batch_id, F.col("frontier"))).alias("before"),
            )
            .first()
        )
        batch.unpersist()
        if bounds is None or bounds.now is None:
            return
        latest = latest_rows(spark, f"{folder}/counts", _HOURLY_STATE, ["definition_id", "window_start"])
        closes = F.timestamp_seconds(F.unix_seconds("window_start") + horizon)
        newly = latest.where(closes <= F.lit(bounds.now))
        if bounds.before is not None:
            newly = newly.where(closes > F.lit(bounds.before))
        store_closed(newly.select(*HOURLY_COUNTS_SCHEMA.fieldNames()), batch_id)

    return write


def hourly_topic_counts(
    spark: SparkSession,
    source: StreamSource,
    post_definitions: DataFrame,
    folder: str,
    checkpoint: str,
    max_lateness_hours: int = 48,
    trigger_once: bool = True,
) -> StreamingQuery:
    posts = source.read(spark, POSTS_SCHEMA).select(
        "post_id", "is_retweet", "ingested_at", valid_time("created_at").alias("ts")
    )
    on_time = posts.where(
        F.col("ts").isNotNull()
        & (F.unix_micros("ingested_at") - F.unix_micros("ts") <= max_lateness_hours * 3_600_000_000)
    )
    links = post_definitions.select("post_id", "definition_id").distinct()
    counts = (
        on_time.join(links, "post_id")
        .groupBy("definition_id", utc_hour_start("ts").alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("n_posts"),
            F.count_if(F.col("is_retweet")).alias("n_retweets"),
            F.max("ingested_at").alias("last_ingested"),
        )
    )
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_hourly_writer(spark, folder, max_lateness_hours))
    )
    return finish(writer, trigger_once)


def read_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest counts of every window seen so far, closed or still open."""
    latest = latest_rows(spark, f"{folder}/counts", _HOURLY_STATE, ["definition_id", "window_start"])
    return latest.select(*HOURLY_COUNTS_SCHEMA.fieldNames())


def read_closed_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The windows emitted as final: each once, with the counts it closed with."""
    full = T.StructType([*HOURLY_COUNTS_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(f"{folder}/closed").select(*HOURLY_COUNTS_SCHEMA.fieldNames())


# Profile upserts -------------------------------------------------------------------------

_PROFILE_STATE = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        *[f for f in ACCOUNT_UPDATES_SCHEMA.fields if f.name in merges.PROFILE_FIELDS],
        T.StructField("_latest", T.TimestampType()),
    ]
)


def maintain_profiles(
    spark: SparkSession, source: StreamSource, table_path: str, checkpoint: str, trigger_once: bool = True
) -> StreamingQuery:
    captures = source.read(spark, ACCOUNT_UPDATES_SCHEMA)
    latest = merges.latest_values(captures, "account_id", "captured_at", merges.PROFILE_FIELDS)
    writer = (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_path))
    )
    return finish(writer, trigger_once)


def read_profiles(spark: SparkSession, table_path: str, accounts: DataFrame) -> DataFrame:
    """The accounts table with the streamed captures merged in."""
    latest = latest_rows(spark, table_path, _PROFILE_STATE, ["account_id"])
    base = accounts.withColumn("_in_base", F.lit(True))
    merged = base.join(
        latest.withColumnsRenamed({f: f"_new_{f}" for f in merges.PROFILE_FIELDS}), "account_id", "full_outer"
    )
    return merged.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in merges.PROFILE_FIELDS else F.col(c)
            for c in merges.ACCOUNT_COLS
        ],
        F.col("_in_base").isNull().alias("is_new"),
        F.col("_latest").alias("profile_as_of"),
    )


# Live feed -------------------------------------------------------------------------------


def live_ranked_feed(
    spark: SparkSession,
    source: StreamSource,
    static: Graph,
    received_path: str,
    feed_path: str,
    checkpoint: str,
    window: TopicWindow | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Keep ``feed_path`` equal to the ranked feed over every post received so far.

    Each batch's posts are typed and stored partitioned by post day and batch id (a replayed
    batch overwrites its own partitions); the feed is then recomputed from all received posts
    and the static tables, with the run's days pruned from the store, and written over the
    published one.
    """
    window = window or TopicWindow()

    def rescore(batch: DataFrame, batch_id: int) -> None:
        store_received(batch, batch_id, received_path)
        received = read_received(spark, received_path).drop("batch_id")
        feed = ranked_feed(static.with_tables(posts=received), window)
        reports.write_feed_json(feed, feed_path)

    writer = (
        source.read(spark, POSTS_SCHEMA)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(rescore)
    )
    return finish(writer, trigger_once)


def read_live_feed(spark: SparkSession, feed_path: str) -> DataFrame:
    return reports.read_feed_json(spark, feed_path)


__all__ = [
    "StreamSource",
    "hourly_topic_counts",
    "ingest_posts",
    "live_ranked_feed",
    "maintain_latest_counters",
    "maintain_profiles",
    "read_closed_hourly_counts",
    "read_hourly_counts",
    "read_ingested_posts",
    "read_latest_counters",
    "read_live_feed",
    "read_profiles",
]
