"""Graph-wide analyses, data-quality checks and capture merges against their reference SQL."""

from __future__ import annotations

import os

import pytest

from echoscope.operators import analysis_sql as sql
from echoscope.operators import amplification, merges, network, selection
from echoscope.sources.graph import read_graph
from sqlcheck import assert_same_rows


def _graph(spark, folder):
    return read_graph(spark, folder, with_captures=True)


QUERIES = {
    "load_accounts": (lambda g: selection.load_accounts(g.accounts), sql.LOAD_ACCOUNTS_SQL),
    "load_posts": (lambda g: selection.load_posts(g.posts), sql.LOAD_POSTS_SQL),
    "account_degree_centrality": (
        lambda g: network.account_degree_centrality(g.posts, g.post_retweets),
        sql.ACCOUNT_DEGREE_CENTRALITY_SQL,
    ),
    "retweet_cascade_roots": (
        lambda g: network.retweet_cascade_roots(g.posts, g.post_retweets),
        sql.RETWEET_CASCADE_ROOTS_SQL,
    ),
    "cascade_sizes": (
        lambda g: network.cascade_sizes(network.retweet_cascade_roots(g.posts, g.post_retweets), g.posts),
        sql.CASCADE_SIZES_SQL,
    ),
    "keyword_cooccurrence": (
        lambda g: network.keyword_cooccurrence(g.post_definitions, g.definitions),
        sql.KEYWORD_COOCCURRENCE_SQL,
    ),
    "coordinated_retweeters": (
        lambda g: amplification.coordinated_retweeters(g.posts, g.post_retweets),
        sql.COORDINATED_RETWEETERS_SQL,
    ),
    "keyword_bursts": (
        lambda g: amplification.keyword_bursts(g.posts, g.post_definitions, g.definitions),
        sql.KEYWORD_BURSTS_SQL,
    ),
    "daily_top_retweeted": (
        lambda g: network.daily_top_retweeted(g.posts, g.post_retweets),
        sql.DAILY_TOP_RETWEETED_SQL,
    ),
    "upsert_post_counters": (
        lambda g: merges.upsert_post_counters(g.posts, g.post_counters),
        sql.UPSERT_POST_COUNTERS_SQL,
    ),
    "upsert_account_profiles": (
        lambda g: merges.upsert_account_profiles(g.accounts, g.account_updates),
        sql.UPSERT_ACCOUNT_PROFILES_SQL,
    ),
    "follower_growth": (lambda g: merges.follower_growth(g.account_updates), sql.FOLLOWER_GROWTH_SQL),
    "counter_velocity": (lambda g: merges.counter_velocity(g.post_counters), sql.COUNTER_VELOCITY_SQL),
    "latest_counters": (lambda g: merges.latest_counters(g.post_counters), sql.LATEST_COUNTERS_SQL),
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_root, name, tables):
    build, query = QUERIES[name]
    folder = os.path.join(data_root, tables)
    assert_same_rows(build(_graph(spark, folder)), query, folder)


def test_merges_are_idempotent(spark, data_root):
    g = _graph(spark, os.path.join(data_root, "odd"))
    once = merges.upsert_post_counters(g.posts, g.post_counters).drop("counters_as_of")
    twice = merges.upsert_post_counters(once, g.post_counters).drop("counters_as_of")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    base = merges.upsert_account_profiles(g.accounts, g.account_updates).select(*merges.ACCOUNT_COLS)
    again = merges.upsert_account_profiles(base, g.account_updates).select(*merges.ACCOUNT_COLS)
    assert base.exceptAll(again).count() == 0 and again.exceptAll(base).count() == 0
