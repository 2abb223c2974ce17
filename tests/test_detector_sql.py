"""Every detector query against its reference SQL, on the sample tables and the odd tables."""

from __future__ import annotations

import os

import pytest

from echoscope.operators import detector_sql as sql
from echoscope.operators import amplification, engagement, feed, reach, scoring, selection
from echoscope.runs import TopicWindow
from echoscope.sources.graph import read_graph, read_table
from sqlcheck import assert_same_rows

QUERIES = {
    "eligible_accounts": (lambda g, w: selection.eligible_accounts(g.accounts), sql.ELIGIBLE_ACCOUNTS_SQL),
    "topic_posts": (selection.topic_posts, sql.TOPIC_POSTS_SQL),
    "topic_originals": (selection.topic_originals, sql.TOPIC_ORIGINALS_SQL),
    "topic_retweets": (selection.topic_retweets, sql.TOPIC_RETWEETS_SQL),
    "engagement_by_kind": (engagement.engagement_by_kind, sql.ENGAGEMENT_BY_KIND_SQL),
    "retweet_pivot": (engagement.retweet_pivot, sql.RETWEET_PIVOT_SQL),
    "account_engagement": (engagement.account_engagement, sql.ACCOUNT_ENGAGEMENT_SQL),
    "account_engagement_sides_added": (
        engagement.account_engagement_sides_added,
        sql.ACCOUNT_ENGAGEMENT_SIDES_ADDED_SQL,
    ),
    "retweet_edges": (reach.retweet_edges, sql.RETWEET_EDGES_SQL),
    "retweet_edges_strict_topic": (reach.retweet_edges_strict_topic, sql.RETWEET_EDGES_STRICT_TOPIC_SQL),
    "post_reach": (reach.post_reach, sql.POST_REACH_SQL),
    "retweet_edge_listing": (reach.retweet_edge_listing, sql.RETWEET_EDGE_LISTING_SQL),
    "post_reach_listing": (reach.post_reach_listing, sql.POST_REACH_LISTING_SQL),
    "account_reach": (reach.account_reach, sql.ACCOUNT_REACH_SQL),
    "account_reach_by_name": (reach.account_reach_by_name, sql.ACCOUNT_REACH_BY_NAME_SQL),
    "top_reach_posts": (reach.top_reach_posts, sql.TOP_REACH_POSTS_SQL),
    "account_features": (scoring.account_features, sql.ACCOUNT_FEATURES_SQL),
    "account_activity": (scoring.account_activity, sql.ACCOUNT_ACTIVITY_SQL),
    "account_activity_keep_unreached": (
        scoring.account_activity_keep_unreached,
        sql.ACCOUNT_ACTIVITY_KEEP_UNREACHED_SQL,
    ),
    "population_stats": (scoring.population_stats, sql.POPULATION_STATS_SQL),
    "active_scores": (scoring.active_scores, sql.ACTIVE_SCORES_SQL),
    "scaled_scores": (scoring.scaled_scores, sql.SCALED_SCORES_SQL),
    "scaled_scores_min_subtracted": (
        scoring.scaled_scores_min_subtracted,
        sql.SCALED_SCORES_MIN_SUBTRACTED_SQL,
    ),
    "classified_accounts": (scoring.classified_accounts, sql.CLASSIFIED_ACCOUNTS_SQL),
    "classified_fill_scaled": (scoring.classified_fill_scaled, sql.CLASSIFIED_FILL_SCALED_SQL),
    "score_summary": (feed.score_summary, sql.SCORE_SUMMARY_SQL),
    "influencer_ranking": (feed.influencer_ranking, sql.INFLUENCER_RANKING_SQL),
    "interactive_ranking": (feed.interactive_ranking, sql.INTERACTIVE_RANKING_SQL),
    "ranked_feed": (feed.ranked_feed, sql.RANKED_FEED_SQL),
    "ranked_feed_unswapped": (feed.ranked_feed_unswapped, sql.RANKED_FEED_UNSWAPPED_SQL),
    "country_class_summary": (feed.country_class_summary, sql.COUNTRY_CLASS_SUMMARY_SQL),
}

# (tables folder, keyword, days): the default run, a wide run, and another keyword.
RUNS = [
    ("sf0.01", "#lanternfest", 1),
    ("odd", "#lanternfest", 1),
    ("sf0.01", "#lanternfest", 30),
    ("odd", "#summit_1", 30),
]


@pytest.fixture(scope="module")
def graphs(spark, data_root):
    return {name: read_graph(spark, os.path.join(data_root, name)) for name in {r[0] for r in RUNS}}


@pytest.mark.parametrize("tables,keyword,days", RUNS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(graphs, data_root, name, tables, keyword, days):
    build, query = QUERIES[name]
    window = TopicWindow(keyword=keyword, days=days)
    expected = sql.for_run(query, keyword=keyword, days=days)
    assert_same_rows(build(graphs[tables], window), expected, os.path.join(data_root, tables))


@pytest.mark.parametrize("tables,keyword,days", RUNS)
def test_distinct_audience_matches_reference_sql(spark, graphs, data_root, tables, keyword, days):
    folder = os.path.join(data_root, tables)
    follows = read_table(spark, folder, "account_follows")
    found = amplification.distinct_audience_reach(graphs[tables], follows, TopicWindow(keyword=keyword, days=days))
    expected = sql.for_run(sql.DISTINCT_AUDIENCE_REACH_SQL, keyword=keyword, days=days)
    assert_same_rows(found, expected, folder)


FEED_QUERIES = ["classified_accounts", "score_summary", "influencer_ranking", "interactive_ranking", "ranked_feed", "ranked_feed_unswapped"]


@pytest.mark.parametrize("name", FEED_QUERIES)
def test_feed_of_the_default_run_on_the_larger_tables(spark, data_root, name):
    # the default run's feed is empty on the small tables; on sf0.1 it holds both classes
    folder = os.path.join(data_root, "sf0.1")
    build, query = QUERIES[name]
    assert assert_same_rows(build(read_graph(spark, folder), TopicWindow()), query, folder) > 0
