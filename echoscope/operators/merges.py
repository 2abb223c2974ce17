"""Merging raw capture streams into the graph tables, and what the captures show over time.

Profile captures (``account_updates``) and counter observations (``post_counters``) arrive in
no order and may repeat. For every field the merged value is the one of the latest capture
in which the field is present (``max_by`` over the capture time, nulls skipped), so applying
the same captures twice, or in another order, gives the same table. Rows at one instant are
identical copies, which makes the latest value well defined.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echoscope.functions.times import as_utc
from echoscope.session import replace_table

COUNTERS = ["reply_count", "retweet_count", "favorite_count"]
PROFILE_FIELDS = [
    "user_name",
    "location",
    "follower_count",
    "following_count",
    "statuses_count",
    "likes_given",
    "listed_count",
    "verified",
    "is_blacklisted",
]
ACCOUNT_COLS = [
    "account_id",
    "user_name",
    "country",
    "location",
    "statuses_count",
    "follower_count",
    "following_count",
    "likes_given",
    "listed_count",
    "verified",
    "created_at",
    "image_url",
    "is_blacklisted",
    "account_type",
]
POST_COLS = [
    "post_id",
    "account_id",
    "created_at",
    "is_retweet",
    "reply_count",
    "retweet_count",
    "favorite_count",
    "ingested_at",
]


def _before(df: DataFrame, column: str, cutoff: datetime | None) -> DataFrame:
    return df if cutoff is None else df.where(F.col(column) < F.lit(as_utc(cutoff)))


def latest_values(df: DataFrame, key: str, time_col: str, fields: list[str]) -> DataFrame:
    """Per key: each field's value at its latest non-null capture, and the latest time."""
    return df.groupBy(key).agg(
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col(time_col))).alias(f)
            for f in fields
        ],
        F.max(time_col).alias("_latest"),
    )


def latest_counters(observations: DataFrame, cutoff: datetime | None = None) -> DataFrame:
    """Per post: latest known counters, time of the last observation, distinct observations."""
    counted = _before(observations, "observed_at", cutoff)
    latest = latest_values(counted, "post_id", "observed_at", COUNTERS)
    distinct_times = counted.groupBy("post_id").agg(
        F.count_distinct("observed_at").alias("n_observations")
    )
    return latest.join(distinct_times, "post_id").withColumnRenamed("_latest", "last_observed_at")


def upsert_post_counters(
    posts: DataFrame, observations: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Posts with each counter replaced by its latest observation before ``cutoff``."""
    latest = latest_values(_before(observations, "observed_at", cutoff), "post_id", "observed_at", COUNTERS)
    merged = posts.join(latest.withColumnsRenamed({c: f"_new_{c}" for c in COUNTERS}), "post_id", "left")
    return merged.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in COUNTERS else F.col(c)
            for c in POST_COLS
        ],
        F.col("_latest").alias("counters_as_of"),
    )


def orphan_observations(posts: DataFrame, observations: DataFrame) -> DataFrame:
    """Observations of posts that are not in the posts table, set aside by the merge."""
    return observations.join(posts.select("post_id"), "post_id", "left_anti")


def merge_post_counters(
    posts: DataFrame, observations: DataFrame, out_path: str, orphans_path: str,
    cutoff: datetime | None = None,
) -> None:
    """Write the merged posts table and the observations of absent posts."""
    replace_table(upsert_post_counters(posts, observations, cutoff).write, out_path)
    replace_table(orphan_observations(posts, _before(observations, "observed_at", cutoff)).write, orphans_path)


def upsert_account_profiles(
    accounts: DataFrame, updates: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Accounts with each captured field at its latest capture; new accounts inserted."""
    latest = latest_values(_before(updates, "captured_at", cutoff), "account_id", "captured_at", PROFILE_FIELDS)
    base = accounts.withColumn("_in_base", F.lit(True))
    merged = base.join(
        latest.withColumnsRenamed({f: f"_new_{f}" for f in PROFILE_FIELDS}), "account_id", "full_outer"
    )
    return merged.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in PROFILE_FIELDS else F.col(c)
            for c in ACCOUNT_COLS
        ],
        F.col("_in_base").isNull().alias("is_new"),
        F.col("_latest").alias("profile_as_of"),
    )


def merge_account_profiles(
    accounts: DataFrame, updates: DataFrame, out_path: str, cutoff: datetime | None = None
) -> None:
    replace_table(upsert_account_profiles(accounts, updates, cutoff).write, out_path)


def profile_history_versions(
    accounts: DataFrame,
    updates: DataFrame,
    cutoff: datetime | None = None,
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Dated profile versions: the base row, then one version per distinct capture time.

    A version's fields are those of the latest capture at or before it in which the field is
    present, else the base value. Captures are de-duplicated by ``(account_id, captured_at)``
    first, since rows at one instant are copies.

    The forward fill is a segmented scan, so that an account with a huge share of all captures
    is not filled by one task: captures are cut into time chunks of ``chunk_seconds``;
    (1) each chunk is summarized (its last present value of every field, its row count, its
    first capture time); (2) a window over the chunk summaries of an account, which are few,
    carries values, version offsets and the next chunk's start into each chunk; (3) the rows
    are filled by a window partitioned by account and chunk.
    """
    # the base row sorts before every capture, in time order and in chunk order
    before_all = F.lit(-(2**62))
    order_key = F.coalesce(F.unix_micros("captured_at"), before_all)
    captures = (
        _before(updates, "captured_at", cutoff)
        .select("account_id", "captured_at", *PROFILE_FIELDS)
        .dropDuplicates(["account_id", "captured_at"])
    )
    base = accounts.select(
        "account_id", F.lit(None).cast("timestamp").alias("captured_at"), *PROFILE_FIELDS
    )
    rows = base.unionByName(captures).withColumns(
        {
            "_order": order_key,
            "_chunk": F.coalesce(
                F.floor(F.unix_seconds("captured_at") / F.lit(chunk_seconds)).cast("long"), before_all
            ),
        }
    )
    summaries = rows.groupBy("account_id", "_chunk").agg(
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_order"))).alias(f"_last_{f}")
            for f in PROFILE_FIELDS
        ],
        F.count(F.lit(1)).alias("_rows"),
        F.min("captured_at").alias("_chunk_start"),
    )
    by_chunk = Window.partitionBy("account_id").orderBy("_chunk")
    earlier = by_chunk.rowsBetween(Window.unboundedPreceding, -1)
    carried = summaries.select(
        "account_id",
        "_chunk",
        "_rows",
        *[F.last(F.col(f"_last_{f}"), ignorenulls=True).over(earlier).alias(f"_in_{f}") for f in PROFILE_FIELDS],
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.lead("_chunk_start").over(by_chunk).alias("_next_start"),
        F.lead("_chunk").over(by_chunk).isNull().alias("_last_chunk"),
    )
    in_chunk = Window.partitionBy("account_id", "_chunk").orderBy("_order")
    running = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = rows.join(carried, ["account_id", "_chunk"]).select(
        "account_id",
        (F.col("_offset") + F.row_number().over(in_chunk)).cast("int").alias("version"),
        F.col("captured_at").alias("valid_from"),
        F.coalesce(F.lead("captured_at").over(in_chunk), F.col("_next_start")).alias("valid_to"),
        (F.col("_last_chunk") & (F.row_number().over(in_chunk) == F.col("_rows"))).alias("is_current"),
        *[
            F.coalesce(F.last(F.col(f), ignorenulls=True).over(running), F.col(f"_in_{f}")).alias(f)
            for f in PROFILE_FIELDS
        ],
    )
    return filled


def merge_profile_history(
    history: DataFrame, accounts: DataFrame, updates: DataFrame, cutoff: datetime | None = None
) -> DataFrame:
    """Rebuild the versions of accounts touched by ``updates``; keep the others as they are.

    ``updates`` must hold every capture of the touched accounts (old and new), so that a late
    capture lands in its right place; untouched accounts are carried over unchanged.
    """
    touched = _before(updates, "captured_at", cutoff).select("account_id").distinct()
    rebuilt = profile_history_versions(
        accounts.join(touched, "account_id", "left_semi"),
        updates.join(touched, "account_id", "left_semi"),
        cutoff,
    )
    return history.join(touched, "account_id", "left_anti").unionByName(rebuilt)


def follower_growth(updates: DataFrame) -> DataFrame:
    """Follower change between each account's first and last capture with a follower count."""
    counted = updates.where(F.col("follower_count").isNotNull())
    return counted.groupBy("account_id").agg(
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
        F.min_by("follower_count", "captured_at").alias("first_followers"),
        F.max_by("follower_count", "captured_at").alias("last_followers"),
        F.count_distinct("captured_at").alias("n_captures"),
    ).select(
        "account_id",
        "first_at",
        "last_at",
        "first_followers",
        "last_followers",
        (F.col("last_followers") - F.col("first_followers")).alias("growth"),
        "n_captures",
    )


def counter_velocity(observations: DataFrame) -> DataFrame:
    """Retweets gained per hour between each post's first and last observation."""
    counted = observations.where(F.col("retweet_count").isNotNull())
    spans = counted.groupBy("post_id").agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.min_by("retweet_count", "observed_at").alias("first_retweets"),
        F.max_by("retweet_count", "observed_at").alias("last_retweets"),
    )
    hours = (F.unix_micros("last_at") - F.unix_micros("first_at")) / F.lit(3_600_000_000.0)
    return spans.where(F.col("last_at") > F.col("first_at")).select(
        "post_id",
        "first_at",
        "last_at",
        "first_retweets",
        "last_retweets",
        ((F.col("last_retweets") - F.col("first_retweets")) / hours).alias("per_hour"),
    )
