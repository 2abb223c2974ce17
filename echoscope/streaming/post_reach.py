"""The audience of keyword originals, kept current while posts stream in.

A post can matter in two ways: as an original that the keyword selects, and as a retweet that adds its
author's followers to an original. Both become rows for the original, in whatever order they arrive,
and the running totals per original are the stream's state. Only originals tagged with the keyword
enter it. Nothing is scored again: a micro-batch touches the originals it brings something for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echoscope.operators.network import distinct_links
from echoscope.operators.selection import eligible_accounts, topic_links, windowed_posts
from echoscope.runs import TopicWindow
from echoscope.sources.graph import POSTS_SCHEMA, Graph
from echoscope.streaming.changelog import batch_writer, latest_rows
from echoscope.streaming.jobs import StreamSource, finish

_LONG_COLS = ["original_id", "account_id", "author_followers", "n_topics", "followers", "n_retweets"]


def reach_totals(posts: DataFrame, static: Graph, window: TopicWindow) -> DataFrame:
    """Per tagged original, what its own row and its retweets have brought so far."""
    plan = window.plan()
    tagged = topic_links(static, plan, keyword_type_only=False).select("post_id", "definition_id").distinct()
    topics = tagged.groupBy("post_id").agg(F.count(F.lit(1)).alias("n_topics"))
    authors = eligible_accounts(static.accounts, plan.platform).select(
        "account_id", F.col("follower_count").alias("author_followers")
    )
    none = F.lit(None).cast("long")
    originals = (
        windowed_posts(posts, plan, is_retweet=False)
        .join(topics, "post_id")
        .join(authors, "account_id")
        .select(
            F.col("post_id").alias("original_id"), "account_id", "author_followers", "n_topics",
            none.alias("followers"), F.lit(0).cast("long").alias("n_retweets"),
        )
    )
    links = distinct_links(static.post_retweets).join(topics.select(F.col("post_id").alias("original_id")), "original_id", "left_semi")
    retweets = (
        posts.select(F.col("post_id").alias("retweet_id"), "account_id")
        .join(links, "retweet_id")
        .join(static.accounts.select("account_id", "follower_count"), "account_id")
        .select(
            "original_id", none.alias("account_id"), none.alias("author_followers"), none.alias("n_topics"),
            F.col("follower_count").alias("followers"), F.lit(1).cast("long").alias("n_retweets"),
        )
    )
    return originals.union(retweets).groupBy("original_id").agg(
        *(F.max(c).alias(c) for c in _LONG_COLS[1:4]), *(F.sum(c).alias(c) for c in _LONG_COLS[4:])
    )


def maintain_post_reach(
    spark: SparkSession,
    source: StreamSource,
    static: Graph,
    table_path: str,
    checkpoint: str,
    window: TopicWindow | None = None,
    trigger_once: bool = True,
) -> StreamingQuery:
    """Write the totals of every original that a micro-batch changes."""
    totals = reach_totals(source.read(spark, POSTS_SCHEMA), static, window or TopicWindow())
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_writer(table_path))
    )
    return finish(writer, trigger_once)


def read_post_reach(spark: SparkSession, table_path: str) -> DataFrame:
    """Audience of each retweeted original received so far.

    An original that carries the keyword under several topics counts its retweets once for each.
    """
    schema = spark.createDataFrame([], ", ".join(f"{c} long" for c in _LONG_COLS)).schema
    totals = latest_rows(spark, table_path, schema, ["original_id"])
    audience = F.col("followers") * F.col("n_topics")
    return totals.where("n_topics is not null and n_retweets > 0").select(
        "original_id",
        "account_id",
        audience.alias("audience"),
        "author_followers",
        (F.col("author_followers") + audience).alias("post_reach"),
    )
