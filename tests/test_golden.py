"""The detector on the hand-built graph: every stage against values worked out on paper."""

from __future__ import annotations

import pytest

from echoscope.operators import engagement, feed, reach, scoring, selection
from golden import WINDOW, account_rows, build_graph


@pytest.fixture(scope="module")
def graph(spark):
    return build_graph(spark)


def by_id(df, key="account_id"):
    return {row[key]: row.asDict() for row in df.collect()}


def test_selected_posts(graph):
    rows = selection.topic_posts(graph, WINDOW).collect()
    assert sorted({r.post_id for r in rows}) == [
        101, 102, 104, 201, 202, 203, 301, 302, 401, 402, 501, 601, 1001, 1003
    ]
    # post 102 also carries the Campaign definition 3, which does not count for engagement
    assert sorted(r.definition_id for r in rows if r.post_id == 102) == [1]
    assert all(r.date_filter == 1 for r in rows)


def test_post_reach(graph):
    reached = {r.original_id: r.post_reach for r in reach.post_reach(graph, WINDOW).collect()}
    assert reached == {101: 2400, 102: 2200, 201: 610, 301: 870, 401: 50, 501: 540}


def test_engagement_collapses_equal_sides(graph):
    rows = by_id(engagement.account_engagement(graph, WINDOW))
    expected = {
        1: (14, 0, 49),
        2: (1, 2, 3),
        3: (3, 1, 30),
        4: (1, 1, 0),
        5: (1, 0, 0),
        6: (0, 0, 99),
        10: (0, 2, 0),
    }
    got = {k: (v["retweets_received"], v["retweets_made"], v["likes_received"]) for k, v in rows.items()}
    assert got == expected
    added = by_id(engagement.account_engagement_sides_added(graph, WINDOW))
    assert added[3]["likes_received"] == 60


def test_features_and_activity(graph):
    features = by_id(scoring.account_features(graph, WINDOW))
    assert sorted(features) == [1, 2, 3, 4, 5]
    assert {k: v["reach"] for k, v in features.items()} == {
        1: 2300.0, 2: 610.0, 3: 870.0, 4: 50.0, 5: 540.0
    }
    assert {k: v["follow_gap"] for k, v in features.items()} == {1: 900, 2: 300, 3: 750, 4: 0, 5: 495}
    activity = by_id(scoring.account_activity(graph, WINDOW))
    assert activity[5]["age_days"] == 0 and activity[5]["activity"] == 0.0
    assert activity[1]["activity"] == pytest.approx(111.4)
    assert activity[4]["activity"] == pytest.approx(2.1)
    assert {k for k, v in activity.items() if v["status"] == "active"} == {1, 2, 3}
    stats = scoring.population_stats(graph, WINDOW).collect()[0]
    assert stats.population == 5 and stats.active == 3
    assert stats.mean_activity == pytest.approx(57.78)
    assert stats.mean_retweets_received == pytest.approx(4.0)


def test_scores_scaling_and_classes(graph):
    rows = by_id(scoring.classified_accounts(graph, WINDOW))
    assert sorted(rows) == [1, 2, 3]
    expected = {
        1: (150.0, 115216.666667, 4.433498, 102.174440, "1"),
        2: (3533.333333, 2452.0, 104.433498, 2.174440, "2"),
        3: (220.0, 27241.25, 6.502463, 24.157611, "1"),
    }
    for account, (inter, eff, s_inter, s_eff, cls) in expected.items():
        row = rows[account]
        assert row["interactivity"] == pytest.approx(inter, rel=1e-9, abs=1e-6)
        assert row["effectivity"] == pytest.approx(eff, rel=1e-9, abs=1e-6)
        assert row["scaled_interactivity"] == pytest.approx(s_inter, abs=1e-6)
        assert row["scaled_effectivity"] == pytest.approx(s_eff, abs=1e-6)
        assert row["active_type"] == cls
        assert row["date_filter"] == 1


def test_feed_order_follows_published_score_names(graph):
    ranked = feed.ranked_feed(graph, WINDOW).orderBy("position").collect()
    assert [r.accountId for r in ranked] == [3, 1, 2]
    assert [r.position for r in ranked] == [1, 2, 3]
    unswapped = feed.ranked_feed_unswapped(graph, WINDOW).orderBy("position").collect()
    assert [r.accountId for r in unswapped] == [1, 3, 2]


def test_single_account_is_not_above_its_own_mean(spark):
    # Only account 1 keeps posting; its activity is the mean, so nobody is active.
    overrides = {a: {"is_blacklisted": True} for a in range(2, 11)}
    graph = build_graph(spark, accounts=account_rows(overrides))
    assert [r.account_id for r in scoring.account_features(graph, WINDOW).collect()] == [1]
    assert scoring.classified_accounts(graph, WINDOW).collect() == []
    assert scoring.classified_fill_scaled(graph, WINDOW).collect() == []
    assert feed.ranked_feed(graph, WINDOW).columns[-1] == "position"
