"""Typed loading, eligibility and topic selection.

Eligible authors are not blacklisted (a null flag fails), are on the scored platform (exact
text) and have a valid creation time. A post is selected for a run when its author is
eligible, its time is valid and inside the run's interval, its retweet flag is known, and one
of its own topic links names a ``Keyword`` definition whose text equals the run keyword.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoscope.functions.times import (
    parse_time_text,
    time_status,
    utc_date,
    valid_time,
    whole_second_text,
    STATUS_OK,
)
from echoscope.operators.components import stored
from echoscope.runs import RUN_COLS, RunPlan, TopicWindow, as_plan
from echoscope.sources.graph import Graph

PROFILE_COUNTERS = [
    "statuses_count",
    "follower_count",
    "following_count",
    "likes_given",
    "listed_count",
]


def with_parsed_time(df: DataFrame, text_col: str = "created_at") -> DataFrame:
    """Add ``created_ts`` and ``created_status`` for a raw time column."""
    status = time_status(text_col)
    return df.withColumns(
        {
            "created_ts": F.when(status == STATUS_OK, parse_time_text(text_col)),
            "created_status": status,
        }
    )


def load_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with the creation time parsed and its validity recorded."""
    return with_parsed_time(accounts)


def load_posts(posts: DataFrame) -> DataFrame:
    """Posts with the parsed time, its whole-second text and its UTC day."""
    typed = with_parsed_time(posts)
    return typed.withColumns(
        {
            "created_text": F.when(F.col("created_ts").isNotNull(), whole_second_text("created_at")),
            "created_day": utc_date("created_ts"),
        }
    )


def eligible_accounts(accounts: DataFrame, platform: str = "Twitter") -> DataFrame:
    """Accounts allowed into scoring, with the parsed creation time as ``created_ts``."""
    return accounts.where(
        (F.col("is_blacklisted") == F.lit(False))
        & (F.col("account_type") == F.lit(platform))
    ).select(
        "account_id",
        valid_time("created_at").alias("created_ts"),
        "user_name",
        "country",
        "location",
        "image_url",
        "verified",
        *PROFILE_COUNTERS,
    ).where(F.col("created_ts").isNotNull())


def topic_links(graph: Graph, plan: RunPlan, keyword_type_only: bool = True) -> DataFrame:
    """``(post_id, definition_id, keyword)`` links to the plan's keywords, repeats included.

    The matching definitions are a handful of dictionary rows, so the join against them is
    planned as a broadcast by adaptive execution; links to unknown definitions never match.
    Callers drop repeated links after joining the run's posts, which shrinks the rows to
    de-duplicate from the keyword's whole history to the run's interval.
    """
    topics = plan.match_topics(graph.definitions, keyword_type_only)
    return graph.post_definitions.select("post_id", "definition_id").join(topics, "definition_id")


def windowed_posts(posts: DataFrame, plan: RunPlan, is_retweet: bool | None = None) -> DataFrame:
    """Posts with a valid time inside a run interval and a known retweet flag.

    The raw-text prefilter reaches the Parquet scan, and on the typed posts table the day
    filter prunes partitions; the exact parsed-time filter follows.
    """
    selected = posts.where(plan.prefilter("created_at") & F.col("is_retweet").isNotNull())
    if "created_day" in posts.columns:
        # the typed posts table is partitioned by post day: whole days outside the runs are
        # pruned before any file is opened
        first_day, last_day = plan.start.date(), plan.end.date()
        selected = selected.where(F.col("created_day").between(F.lit(first_day), F.lit(last_day)))
    if is_retweet is not None:
        selected = selected.where(F.col("is_retweet") == F.lit(is_retweet))
    # The interval test in assign_runs also drops null times; a separate not-null filter would
    # only parse the text once more after predicate pushdown.
    return plan.assign_runs(selected.withColumn("created_ts", valid_time("created_at")), "created_ts")


def candidate_rows(
    graph: Graph, plan: RunPlan, keyword_type_only: bool = False, is_retweet: bool | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Distinct posts of the runs with their matching definitions; ``keep`` names more columns of the posts."""
    posts = windowed_posts(graph.posts, plan, is_retweet).select(
        "post_id",
        "account_id",
        "created_ts",
        "is_retweet",
        "reply_count",
        "retweet_count",
        "favorite_count",
        "as_of",
        *keep,
    )
    links = topic_links(graph, plan, keyword_type_only)
    return posts.join(links, "post_id").distinct()


def prepare_selection(graph: Graph, runs: RunPlan | TopicWindow | None = None) -> Graph:
    """The graph with the plan's topic posts selected once and written to the checkpoint folder.

    Engagement needs the posts matching a ``Keyword`` definition and reach needs the originals
    matching a definition of any type; both are cut from one selection that matches any type
    and flags ``keyword_type``, so the posts and links are scanned and parsed once for both.
    The size of a written table is known: joined with all accounts or links, a small selection is
    broadcast and the large table stays where it is.
    """
    plan = as_plan(runs)
    selected = stored(candidate_rows(graph, plan), "selected-posts")
    return replace(graph, selected=selected, selected_plan=plan)


def topic_post_rows(
    graph: Graph,
    runs: RunPlan | TopicWindow | None = None,
    check_author: bool = True,
    keyword_type_only: bool = True,
    is_retweet: bool | None = None,
) -> DataFrame:
    """Selected posts, one row per run, post and distinct matching definition.

    With ``check_author=False`` the author's eligibility is left for the caller, which lets
    per-account aggregates run before the join with accounts (see engagement). A selection
    prepared for the same plan (``prepare_selection``) is reused instead of scanning again.
    """
    plan = as_plan(runs)
    if graph.selected is not None and graph.selected_plan == plan:
        rows = graph.selected
        if keyword_type_only:
            rows = rows.where(F.col("keyword_type"))
        if is_retweet is not None:
            rows = rows.where(F.col("is_retweet") == F.lit(is_retweet))
    else:
        rows = candidate_rows(graph, plan, keyword_type_only, is_retweet)
    rows = rows.drop("keyword_type")
    if check_author:
        authors = eligible_accounts(graph.accounts, plan.platform).select("account_id")
        rows = rows.join(authors, "account_id", "left_semi")
    return rows


def topic_posts(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """A keyword's selected posts, originals and retweets, one row per post and topic."""
    rows = topic_post_rows(graph, window)
    return rows.select(
        "post_id",
        "definition_id",
        "account_id",
        "created_ts",
        "is_retweet",
        "reply_count",
        "retweet_count",
        "favorite_count",
        F.lit(1).alias("date_filter"),
    )


def _with_author_profile(rows: DataFrame, graph: Graph, platform: str, columns: list[str]) -> DataFrame:
    authors = eligible_accounts(graph.accounts, platform).select("account_id", *columns)
    return rows.join(authors, "account_id")


def topic_originals(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """The keyword's selected originals with their authors' profiles."""
    window = window or TopicWindow()
    rows = topic_post_rows(graph, window, check_author=False, is_retweet=False)
    profile = [
        "user_name",
        "country",
        "location",
        "statuses_count",
        "follower_count",
        "following_count",
        "likes_given",
        "listed_count",
        "verified",
        "image_url",
        F.col("created_ts").alias("account_created_ts"),
    ]
    authors = eligible_accounts(graph.accounts, window.platform).select("account_id", *profile)
    return rows.join(authors, "account_id").select(
        "post_id",
        "definition_id",
        "account_id",
        "created_ts",
        "reply_count",
        "retweet_count",
        "favorite_count",
        "user_name",
        "country",
        "location",
        "statuses_count",
        "follower_count",
        "following_count",
        "likes_given",
        "listed_count",
        "verified",
        "image_url",
        "account_created_ts",
    )


def topic_retweets(graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """The keyword's selected retweets with their retweeting authors' profiles."""
    window = window or TopicWindow()
    rows = topic_post_rows(graph, window, check_author=False, is_retweet=True)
    profile = [
        "user_name",
        "country",
        "location",
        "follower_count",
        "following_count",
        "likes_given",
        "listed_count",
        "verified",
        "image_url",
    ]
    return _with_author_profile(rows, graph, window.platform, profile).select(
        "post_id",
        "definition_id",
        "account_id",
        "created_ts",
        "reply_count",
        "retweet_count",
        "favorite_count",
        *profile,
    )


__all__ = [
    "RUN_COLS",
    "candidate_rows",
    "eligible_accounts",
    "load_accounts",
    "load_posts",
    "topic_links",
    "topic_originals",
    "topic_post_rows",
    "topic_posts",
    "topic_retweets",
    "windowed_posts",
]
