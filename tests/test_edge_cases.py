"""Edge cases of the detector on small hand-built graphs (all rows are made up for the tests)."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from echoscope.functions.positions import with_positions
from echoscope.operators import engagement, feed, reach, scoring, selection
from echoscope.sources import reports
from golden import WINDOW, account_rows, build_graph, post_rows

POSTED = "2024-01-30T06:00:00Z"


def _post(post, account, retweet_of=None, replies=0, retweets=1, likes=0, created=POSTED):
    return {
        "post_id": post,
        "account_id": account,
        "created_at": created,
        "is_retweet": retweet_of is not None,
        "reply_count": replies,
        "retweet_count": retweets,
        "favorite_count": likes,
        "ingested_at": None,
    }


def test_no_matching_posts_gives_an_empty_feed_with_its_schema(spark):
    graph = build_graph(spark)
    from echoscope.runs import TopicWindow

    nothing = TopicWindow(keyword="#absent", as_of=WINDOW.as_of)
    ranked = feed.ranked_feed(graph, nothing)
    assert ranked.count() == 0
    assert ranked.columns == [*feed.FEED_COLS, "position"]
    assert scoring.population_stats(graph, nothing).collect()[0].asDict() == {
        "population": 0, "mean_activity": None, "mean_retweets_received": None, "active": 0
    }


def test_no_retweet_links_means_no_population(spark):
    graph = build_graph(spark, post_retweets=[(999_999, 999_998)])
    assert scoring.account_features(graph, WINDOW).count() == 0
    assert feed.ranked_feed(graph, WINDOW).count() == 0


def test_only_originals_still_report_retweets_made(spark):
    posts = [p for p in post_rows() if not p["is_retweet"]]
    graph = build_graph(spark, posts=posts)
    pivot = engagement.retweet_pivot(graph, WINDOW)
    assert pivot.columns == ["account_id", "retweets_received", "retweets_made"]
    assert {r.retweets_made for r in pivot.collect()} == {0}


def test_one_active_account_is_unclassified_and_left_out_of_the_feed(spark):
    # Accounts 1 and 4 only: account 1 is above the mean, account 4 below it.
    keep = {1, 4}
    accounts = account_rows({a: {"is_blacklisted": True} for a in range(1, 11) if a not in keep})
    graph = build_graph(spark, accounts=accounts)
    classified = scoring.classified_accounts(graph, WINDOW).collect()
    assert [(r.account_id, r.active_type) for r in classified] == [(1, "")]
    assert classified[0].scaled_interactivity is None and classified[0].scaled_effectivity is None
    assert feed.score_summary(graph, WINDOW).count() == 1
    assert feed.ranked_feed(graph, WINDOW).count() == 0
    assert [r.active_type for r in scoring.classified_fill_scaled(graph, WINDOW).collect()] == ["1"]


def test_a_population_of_one_has_nobody_above_the_mean(spark):
    accounts = account_rows({a: {"is_blacklisted": True} for a in range(2, 11)})
    graph = build_graph(spark, accounts=accounts)
    assert [r.status for r in scoring.account_activity(graph, WINDOW).collect()] == ["passive"]
    assert feed.ranked_feed(graph, WINDOW).count() == 0


def test_equal_scaled_scores_make_an_influencer(spark):
    from echoscope.functions.scores import active_type

    df = spark.createDataFrame([(5.0, 5.0), (1.0, 2.0), (None, 1.0)], "e double, i double")
    assert [r.t for r in df.select(active_type(F.col("e"), F.col("i")).alias("t")).collect()] == ["1", "2", ""]


def test_equal_ranking_scores_are_ordered_by_account(spark):
    rows = [("a", None, 30, "1", 1, None, None, 2.0, 1.0), ("b", None, 10, "1", 1, None, None, 2.0, 1.0),
            ("c", None, 20, "2", 1, None, None, 0.5, 9.0), ("d", None, 5, "2", 1, None, None, 0.5, 9.0)]
    summary = spark.createDataFrame(rows, reports.SUMMARY_SCHEMA)
    ranked = feed.rank_feed(summary).orderBy("position").collect()
    assert [r.accountId for r in ranked] == [10, 30, 5, 20]


def test_null_flags_and_bad_dates_are_not_selected(spark):
    accounts = account_rows({2: {"is_blacklisted": None}, 3: {"created_at": "2024-02-30T00:00:00Z"}})
    posts = post_rows()
    for p in posts:
        if p["post_id"] == 401:
            p["is_retweet"] = None
        if p["post_id"] == 501:
            p["created_at"] = "2024-01-30 06:00:00"
    graph = build_graph(spark, accounts=accounts, posts=posts)
    selected = {r.post_id for r in selection.topic_posts(graph, WINDOW).collect()}
    assert not selected & {201, 202, 203, 301, 302, 401, 501}
    assert {101, 102, 104, 402, 601} <= selected


def test_retweet_with_unknown_counter_is_not_counted_as_made(spark):
    posts = post_rows()
    for p in posts:
        if p["post_id"] == 202:
            p["retweet_count"] = None
    graph = build_graph(spark, posts=posts)
    made = {r.account_id: r.retweets_made for r in engagement.retweet_pivot(graph, WINDOW).collect()}
    assert made[2] == 1


def test_reach_counts_every_link_and_skips_second_hand_retweets(spark):
    accounts = account_rows({8: {"follower_count": None}})
    posts = post_rows() + [
        _post(2001, 4, retweet_of=101),  # a second retweet of 101 by account 4
        _post(2002, 4, retweet_of=101),  # and a third, by the same account
        _post(2003, 5, retweet_of=202),  # a retweet of a retweet: no reach for 101
        _post(2004, 8, retweet_of=601),  # the only retweeter of 601 has no follower count
    ]
    graph = build_graph(spark, accounts=accounts, posts=posts)
    # the new links, with the first one repeated: a repeated link row counts once
    extra = spark.createDataFrame(
        [(2001, 101), (2002, 101), (2003, 202), (2004, 601), (2001, 101)], "retweet_id long, original_id long"
    )
    graph = graph.with_tables(post_retweets=graph.post_retweets.unionByName(extra))
    reached = {r.original_id: r for r in reach.post_reach(graph, WINDOW).collect()}
    assert reached[101].post_reach == 2400 + 10 + 10
    assert reached[601].post_reach is None
    per_account = {r.account_id: r for r in reach.account_reach(graph, WINDOW).collect()}
    assert per_account[6].n_posts == 1 and per_account[6].reach is None


def test_namesakes_stay_separate(spark):
    accounts = account_rows({1: {"user_name": "same"}, 2: {"user_name": "same"}})
    graph = build_graph(spark, accounts=accounts)
    by_id = {r.account_id for r in reach.account_reach(graph, WINDOW).collect()}
    assert {1, 2} <= by_id
    merged = {r.user_name: r.n_accounts for r in reach.account_reach_by_name(graph, WINDOW).collect()}
    assert merged["same"] == 2


def test_accounts_created_after_as_of_get_negative_activity(spark):
    accounts = account_rows({3: {"created_at": "2024-02-09T00:00:00Z"}})
    graph = build_graph(spark, accounts=accounts)
    row = {r.account_id: r for r in scoring.account_activity(graph, WINDOW).collect()}[3]
    assert row.age_days == -10 and row.activity < 0


def test_counters_near_four_billion_do_not_overflow(spark):
    big = 4_294_967_295
    accounts = account_rows({a: {"follower_count": big, "following_count": big, "likes_given": big} for a in range(1, 6)})
    graph = build_graph(spark, accounts=accounts)
    rows = scoring.classified_accounts(graph, WINDOW).collect()
    reached = {r.original_id: r.post_reach for r in reach.post_reach(graph, WINDOW).collect()}
    assert reached[101] == big * 3
    assert all(r.interactivity is None or r.interactivity > 0 for r in rows)


def test_null_country_is_written_as_an_explicit_null(spark, scratch):
    graph = build_graph(spark)
    reports.write_feed_json(feed.ranked_feed(graph, WINDOW), scratch)
    records = [json.loads(line) for f in os.listdir(scratch) if f.endswith(".json") for line in open(os.path.join(scratch, f))]
    by_account = {r["accountId"]: r for r in records}
    assert "countryCode" in by_account[2] and by_account[2]["countryCode"] is None


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_results_do_not_depend_on_partitioning(spark, partitions):
    graph = build_graph(spark)
    shuffled = graph.with_tables(
        posts=graph.posts.repartition(partitions),
        accounts=graph.accounts.repartition(partitions),
        post_definitions=graph.post_definitions.repartition(partitions),
        post_retweets=graph.post_retweets.repartition(partitions),
    )
    assert [r.accountId for r in feed.ranked_feed(shuffled, WINDOW).orderBy("position").collect()] == [3, 1, 2]


def test_positions_cover_many_partitions(spark):
    df = spark.range(0, 2000).withColumn("k", (F.col("id") * 7919) % 2000).repartition(13)
    ranked = with_positions(df, [F.col("k").desc()])
    rows = ranked.collect()
    assert sorted(r.position for r in rows) == list(range(1, 2001))
    assert all(r.position == 2000 - r.k for r in rows)


def test_cascade_reach_splits_direct_and_second_hand_retweets(spark):
    from echoscope.operators import network

    posts = post_rows() + [_post(2003, 5, retweet_of=202), _post(2004, 6, retweet_of=2003)]
    graph = build_graph(spark, posts=posts)
    extra = spark.createDataFrame([(2003, 202), (2004, 2003)], "retweet_id long, original_id long")
    graph = graph.with_tables(post_retweets=graph.post_retweets.unionByName(extra))
    roots = network.retweet_cascade_roots(graph.posts, graph.post_retweets)
    rows = {r.original_id: r for r in reach.cascade_reach(graph, roots, WINDOW).collect()}
    root = rows[101]  # retweeted directly by 202 (account 2) and 302 (account 3)
    assert (root.n_direct, root.direct_audience) == (2, 600 + 800)
    assert (root.n_indirect, root.indirect_audience, root.max_depth) == (2, 500 + 9000, 3)
