"""The social graph as DataFrames: declared schemas and typed readers.

A crawler exports the graph as one table per node or edge type:

* ``accounts``: one row per profile node;
* ``posts``: one row per post, original or retweet, with its author in ``account_id``;
* ``definitions``: tracked topics (hashtags, handles, campaign phrases);
* ``post_definitions``: post to topic links;
* ``post_retweets``: retweet to original links;
* ``account_updates`` and ``post_counters``: raw capture streams that refresh profile
  fields and post counters.

Times in ``created_at`` columns arrive as raw text and are parsed by
:mod:`echoscope.functions.times`; ``ingested_at``, ``captured_at`` and ``observed_at`` are
real timestamps.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCOUNTS_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("likes_given", T.LongType()),
        T.StructField("listed_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("image_url", T.StringType()),
        T.StructField("is_blacklisted", T.BooleanType()),
        T.StructField("account_type", T.StringType()),
    ]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DEFINITIONS_SCHEMA = T.StructType(
    [
        T.StructField("definition_id", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("definition_type", T.StringType()),
    ]
)

POST_DEFINITIONS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("definition_id", T.LongType()),
    ]
)

POST_RETWEETS_SCHEMA = T.StructType(
    [
        T.StructField("retweet_id", T.LongType()),
        T.StructField("original_id", T.LongType()),
    ]
)

ACCOUNT_FOLLOWS_SCHEMA = T.StructType(
    [
        T.StructField("follower_id", T.LongType()),
        T.StructField("followed_id", T.LongType()),
    ]
)

ACCOUNT_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("follower_count", T.LongType()),
        T.StructField("following_count", T.LongType()),
        T.StructField("statuses_count", T.LongType()),
        T.StructField("likes_given", T.LongType()),
        T.StructField("listed_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("is_blacklisted", T.BooleanType()),
    ]
)

POST_COUNTERS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("reply_count", T.LongType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
    ]
)

POST_LANGUAGES_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("lang", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "accounts": ACCOUNTS_SCHEMA,
    "posts": POSTS_SCHEMA,
    "definitions": DEFINITIONS_SCHEMA,
    "post_definitions": POST_DEFINITIONS_SCHEMA,
    "post_retweets": POST_RETWEETS_SCHEMA,
    "account_follows": ACCOUNT_FOLLOWS_SCHEMA,
    "account_updates": ACCOUNT_UPDATES_SCHEMA,
    "post_counters": POST_COUNTERS_SCHEMA,
    "post_languages": POST_LANGUAGES_SCHEMA,
}

GRAPH_TABLES = ("accounts", "posts", "definitions", "post_definitions", "post_retweets")


def table_path(base: str, name: str) -> str:
    """Where a graph table lives under a base folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one graph table with its declared schema (no inference, no schema merging)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


@dataclass(frozen=True)
class Graph:
    """The five graph tables the detector reads, plus the optional capture streams."""

    accounts: DataFrame
    posts: DataFrame
    definitions: DataFrame
    post_definitions: DataFrame
    post_retweets: DataFrame
    account_updates: DataFrame | None = None
    post_counters: DataFrame | None = None
    # A run plan's selected topic posts, prepared once and shared by every stage of the plan.
    selected: DataFrame | None = field(default=None, compare=False)
    selected_plan: object | None = field(default=None, compare=False)

    def with_tables(self, **tables: DataFrame) -> "Graph":
        """A copy with some tables replaced, for example by refreshed ones.

        A prepared selection is dropped, since it was cut from the tables being replaced.
        """
        return replace(self, selected=None, selected_plan=None, **tables)


def read_graph(spark: SparkSession, base: str, with_captures: bool = False) -> Graph:
    """Read the graph tables stored under ``base``."""
    tables = {name: read_table(spark, base, name) for name in GRAPH_TABLES}
    if with_captures:
        tables["account_updates"] = read_table(spark, base, "account_updates")
        tables["post_counters"] = read_table(spark, base, "post_counters")
    return Graph(**tables)
