"""Ready-to-run jobs: each takes a session and the folder holding the graph tables.

These are the functions a scheduler or a notebook calls. Each reads the tables it needs
from ``graph_dir`` (``<graph_dir>/<table>.parquet``) with declared schemas, runs one job with
its documented defaults (keyword ``#lanternfest``, ``as_of`` 2026-12-01T00:00:00Z, one day)
and returns a DataFrame. Jobs that write files take an output folder and write named tables inside it (never
replacing the folder itself); without one they use a new folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.operators import (
    amplification, attribution, audiences, campaign, circles, cores, engagement, feed, merges, network, quality, reach,
    scoring, selection, sketches, spread,
)
from echoscope.plans import backtest, detector
from echoscope.streaming import alerts
from echoscope.streaming import jobs as streams
from echoscope.streaming import post_reach as live_reach
from echoscope.runs import DEFAULT_AS_OF, DEFAULT_KEYWORD, TopicWindow, daily_plan
from echoscope.session import fresh_folder, replace_table
from echoscope.sources import reports
from echoscope.sources.graph import read_graph, read_table

BACKFILL_FIRST = datetime(2026, 11, 2, tzinfo=timezone.utc)
BACKFILL_LAST = datetime(2026, 12, 1, tzinfo=timezone.utc)
BACKTEST_LAST = datetime(2026, 11, 30, tzinfo=timezone.utc)
FORECAST_CUTOFF = datetime(2026, 11, 24, tzinfo=timezone.utc)
CHANGES_FIRST = datetime(2026, 11, 3, tzinfo=timezone.utc)


def _window(keyword: str, as_of: datetime, days: int) -> TopicWindow:
    return TopicWindow(keyword=keyword, as_of=as_of, days=days)


def _graph(spark: SparkSession, graph_dir: str, with_captures: bool = False):
    return read_graph(spark, graph_dir, with_captures=with_captures)


# Typed loading and selection -------------------------------------------------------------


def load_accounts(spark: SparkSession, graph_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the typed accounts table under ``out_folder`` and return it as written."""
    path = f"{(out_folder or fresh_folder(spark, 'typed-accounts')).rstrip('/')}/accounts"
    replace_table(selection.load_accounts(read_table(spark, graph_dir, "accounts")).write, path)
    return spark.read.parquet(path)


def load_posts(spark: SparkSession, graph_dir: str, out_folder: str | None = None) -> DataFrame:
    """Write the typed posts table, partitioned by post day, under ``out_folder``."""
    path = f"{(out_folder or fresh_folder(spark, 'typed-posts')).rstrip('/')}/posts"
    typed = selection.load_posts(read_table(spark, graph_dir, "posts"))
    replace_table(typed.write.partitionBy("created_day"), path)
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def eligible_accounts(spark: SparkSession, graph_dir: str) -> DataFrame:
    """Accounts allowed into scoring: not blacklisted, on the platform, with a valid creation time."""
    return selection.eligible_accounts(read_table(spark, graph_dir, "accounts"))


def topic_posts(
    spark: SparkSession,
    graph_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = 1,
) -> DataFrame:
    """The keyword's posts by eligible authors in the interval, one row per post and matching topic."""
    return selection.topic_posts(_graph(spark, graph_dir), _window(keyword, as_of, days))


def topic_originals(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The keyword's selected originals with their authors' profiles."""
    return selection.topic_originals(_graph(spark, graph_dir), _window(keyword, as_of, days))


def topic_retweets(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The keyword's selected retweets with the retweeting authors' profiles."""
    return selection.topic_retweets(_graph(spark, graph_dir), _window(keyword, as_of, days))


# Engagement and reach --------------------------------------------------------------------


def engagement_by_kind(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Reply, retweet and like totals per account and post kind."""
    return engagement.engagement_by_kind(_graph(spark, graph_dir), _window(keyword, as_of, days))


def retweet_pivot(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Retweets each posting account's originals received and retweets it made."""
    return engagement.retweet_pivot(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_engagement(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """One engagement row per posting account, with its profile."""
    return engagement.account_engagement(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_engagement_sides_added(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Engagement with the likes of both post kinds always added."""
    return engagement.account_engagement_sides_added(
        _graph(spark, graph_dir), _window(keyword, as_of, days)
    )


def retweet_edges(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Retweet links into the keyword's originals, with follower counts of both ends."""
    return reach.retweet_edges(_graph(spark, graph_dir), _window(keyword, as_of, days))


def retweet_edges_strict_topic(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Retweet links into originals carrying the keyword as a Keyword definition, each once."""
    return reach.retweet_edges_strict_topic(_graph(spark, graph_dir), _window(keyword, as_of, days))


def post_reach(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Audience of each retweeted original: author followers plus every retweeter's."""
    return reach.post_reach(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_reach(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Mean audience per retweeted original, per author."""
    return reach.account_reach(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_reach_by_name(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Reach grouped by exact user name, so namesakes merge."""
    return reach.account_reach_by_name(_graph(spark, graph_dir), _window(keyword, as_of, days))


def retweet_edge_listing(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The retweet links for reading: by author name, newest post first, with both names."""
    return reach.retweet_edge_listing(_graph(spark, graph_dir), _window(keyword, as_of, days))


def post_reach_listing(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The audience of each retweeted original for reading: by author name, newest post first."""
    return reach.post_reach_listing(_graph(spark, graph_dir), _window(keyword, as_of, days))


def top_reach_posts(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1, k: int = 100
):
    """The originals with the largest reach in the interval."""
    return reach.top_reach_posts(_graph(spark, graph_dir), _window(keyword, as_of, days), k)


# Scoring ---------------------------------------------------------------------------------


def account_features(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The scoring population: posting accounts with reach, their engagement and follow gap."""
    return scoring.account_features(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_activity(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Activity rate of each population account against the run mean."""
    return scoring.account_activity(_graph(spark, graph_dir), _window(keyword, as_of, days))


def account_activity_keep_unreached(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Activity when accounts without retweeted originals stay in with reach 0."""
    return scoring.account_activity_keep_unreached(
        _graph(spark, graph_dir), _window(keyword, as_of, days)
    )


def population_stats(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Run statistics, written as SQL over the detector's registered views."""
    from echoscope.operators import views

    return views.population_stats_sql(spark, _graph(spark, graph_dir), _window(keyword, as_of, days))


def active_scores(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Interactivity and effectivity of each active account."""
    return scoring.active_scores(_graph(spark, graph_dir), _window(keyword, as_of, days))


def scaled_scores(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Both scores scaled by their range over the active accounts."""
    return scoring.scaled_scores(_graph(spark, graph_dir), _window(keyword, as_of, days))


def scaled_scores_min_subtracted(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Min-max scaled scores (0..100) and the classes that result."""
    return scoring.scaled_scores_min_subtracted(
        _graph(spark, graph_dir), _window(keyword, as_of, days)
    )


def classified_accounts(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The detail table: active accounts with features, scores and class."""
    return scoring.classified_accounts(_graph(spark, graph_dir), _window(keyword, as_of, days))


def classified_fill_scaled(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Classes when missing scaled scores count as 0."""
    return scoring.classified_fill_scaled(_graph(spark, graph_dir), _window(keyword, as_of, days))


# Feed ------------------------------------------------------------------------------------


def score_summary(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The published nine-column summary of the active accounts."""
    return feed.score_summary(_graph(spark, graph_dir), _window(keyword, as_of, days))


def influencer_ranking(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Influencers ranked by their published score."""
    return feed.influencer_ranking(_graph(spark, graph_dir), _window(keyword, as_of, days))


def interactive_ranking(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Interactive users ranked by their published score."""
    return feed.interactive_ranking(_graph(spark, graph_dir), _window(keyword, as_of, days))


def ranked_feed(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The published feed: ranked influencers, then ranked interactive users."""
    return feed.ranked_feed(_graph(spark, graph_dir), _window(keyword, as_of, days))


def ranked_feed_unswapped(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The ranked feed with each scaled score under its own name."""
    return feed.ranked_feed_unswapped(_graph(spark, graph_dir), _window(keyword, as_of, days))


def feed_json_batches(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1, batch_size: int = 500
):
    """The feed cut into numbered batches, each one JSON array payload."""
    return feed.feed_json_batches(
        _graph(spark, graph_dir), _window(keyword, as_of, days), batch_size
    )


def country_class_summary(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Influencers and interactive users per normalized country code."""
    return feed.country_class_summary(_graph(spark, graph_dir), _window(keyword, as_of, days))


# Report sinks ----------------------------------------------------------------------------


def detail_report_roundtrip(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Write the detail table as report files under ``out_folder`` and read it back."""
    path = f"{(out_folder or fresh_folder(spark, 'detail-report')).rstrip('/')}/detail"
    detail = scoring.classified_accounts(_graph(spark, graph_dir), _window(keyword, as_of, days))
    reports.write_detail_report(detail, path)
    return reports.read_detail_report(spark, path)


def summary_report_roundtrip(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Write the summary as delimited text and as the hand-off; read the text back."""
    folder = out_folder or fresh_folder(spark, "summary-report")
    summary = feed.score_summary(_graph(spark, graph_dir), _window(keyword, as_of, days))
    reports.write_summary_csv(summary, f"{folder}/summary")
    reports.write_handoff(reports.read_summary_csv(spark, f"{folder}/summary"), f"{folder}/handoff")
    return reports.read_summary_csv(spark, f"{folder}/summary")


def json_feed_roundtrip(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Write the ranked feed as JSON records with explicit nulls and read it back."""
    path = f"{(out_folder or fresh_folder(spark, 'feed-json')).rstrip('/')}/feed"
    reports.write_feed_json(
        feed.ranked_feed(_graph(spark, graph_dir), _window(keyword, as_of, days)), path
    )
    return reports.read_feed_json(spark, path)


# Whole jobs ------------------------------------------------------------------------------


def influencer_detection_run(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """The detector job; returns the detail rows it wrote under ``out_folder``."""
    folder = out_folder or fresh_folder(spark, "detection")
    return detector.run_detection(spark, graph_dir, folder, _window(keyword, as_of, days))


def daily_scoring_backfill(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD,
    first: datetime = BACKFILL_FIRST, last: datetime = BACKFILL_LAST,
):
    """Daily runs from ``first`` through ``last`` into a day-partitioned table under ``out_folder``."""
    path = f"{(out_folder or fresh_folder(spark, 'daily-backfill')).rstrip('/')}/scores"
    return detector.daily_backfill(spark, _graph(spark, graph_dir), path, keyword, first, last)


def class_changes_daily(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, first: datetime = CHANGES_FIRST,
    last: datetime = BACKFILL_LAST,
):
    """Accounts entering, leaving or switching class between consecutive days."""
    return detector.class_changes_daily(_graph(spark, graph_dir), keyword, first, last)


def multi_keyword_scoring(spark, graph_dir, as_of=DEFAULT_AS_OF, days=1):
    """Every tracked keyword scored on its own, in one job."""
    return detector.multi_keyword_scores(_graph(spark, graph_dir), as_of, days)


def language_community_scoring(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The keyword's accounts, each measured against others who write in the same language."""
    languages = read_table(spark, graph_dir, "post_languages")
    return detector.language_scores(_graph(spark, graph_dir), languages, _window(keyword, as_of, days))


def cross_topic_influencers(spark, graph_dir, as_of=DEFAULT_AS_OF, days=1, min_keywords: int = 2):
    """Accounts that are influencers for several tracked keywords in the same interval."""
    scores = detector.multi_keyword_scores(_graph(spark, graph_dir), as_of, days)
    return detector.cross_topic_influencers(scores, min_keywords)


def class_stability(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, first: datetime = BACKFILL_FIRST, last: datetime = BACKFILL_LAST
):
    """How steadily each account is classified over the daily runs of a keyword."""
    daily = detector.daily_backfill_scores(_graph(spark, graph_dir), keyword, first, last)
    return detector.class_stability(daily)


def classification_backtest(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, first: datetime = BACKFILL_FIRST, last: datetime = BACKTEST_LAST
):
    """Retweets that the accounts of each class drew in the day after each daily run."""
    found = backtest.classification_backtest(_graph(spark, graph_dir), daily_plan(keyword, first, last))
    return found.drop("keyword")


def scoring_on_refreshed_data(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """The detector on the graph refreshed with captures taken before as_of."""
    graph = _graph(spark, graph_dir, with_captures=True)
    return detector.scoring_on_refreshed_data(graph, _window(keyword, as_of, days))


# Graph-wide analyses ---------------------------------------------------------------------


def account_degree_centrality(spark, graph_dir):
    """In- and out-degree centrality in the account retweet graph."""
    g = _graph(spark, graph_dir)
    return network.account_degree_centrality(g.posts, g.post_retweets)


def approx_distinct_retweeters(spark, graph_dir):
    """Estimated distinct retweeters per account, from sketches."""
    g = _graph(spark, graph_dir)
    return network.approx_distinct_retweeters(g.posts, g.post_retweets)


def retweet_cascade_roots(spark, graph_dir):
    """Root post and depth of every retweet's chain."""
    g = _graph(spark, graph_dir)
    return network.retweet_cascade_roots(g.posts, g.post_retweets)


def cascade_sizes(spark, graph_dir):
    """Size, depth and participants of every retweet cascade."""
    g = _graph(spark, graph_dir)
    return network.cascade_sizes(network.retweet_cascade_roots(g.posts, g.post_retweets), g.posts)


def cascade_reach(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Audience of the keyword's originals from direct retweets and from retweets of retweets."""
    g = _graph(spark, graph_dir)
    roots = network.retweet_cascade_roots(g.posts, g.post_retweets)
    return reach.cascade_reach(g, roots, _window(keyword, as_of, days))


def retweet_pagerank(spark, graph_dir):
    """PageRank of accounts over the weighted retweet graph."""
    g = _graph(spark, graph_dir)
    return network.retweet_pagerank(g.posts, g.post_retweets)


def retweet_communities(spark, graph_dir):
    """Connected components of the undirected account retweet graph."""
    g = _graph(spark, graph_dir)
    return network.retweet_communities(g.posts, g.post_retweets)


def modularity_communities(spark, graph_dir):
    """Circles of accounts that mostly retweet each other, inside the connected groups."""
    g = _graph(spark, graph_dir)
    return circles.modularity_communities(circles.weighted_pairs(g.posts, g.post_retweets))


def retweet_core_numbers(spark, graph_dir):
    """How deep each account sits in the core of the retweet graph."""
    g = _graph(spark, graph_dir)
    return cores.core_numbers(cores.neighbour_pairs(g.posts, g.post_retweets))


def retweet_clustering(spark, graph_dir):
    """How far the accounts around each account also retweet one another."""
    g = _graph(spark, graph_dir)
    return cores.triangle_counts(cores.neighbour_pairs(g.posts, g.post_retweets))


def retweet_step_audience(spark, graph_dir, steps: int = 3):
    """Estimated accounts that each account influences within one, two and more steps of retweeting."""
    g = _graph(spark, graph_dir)
    return spread.step_audience(g.posts, g.post_retweets, steps)


def cascade_virality(spark, graph_dir):
    """Mean distance between a cascade's posts: low for broadcasts, high for chains."""
    g = _graph(spark, graph_dir)
    return spread.cascade_virality(network.retweet_cascade_roots(g.posts, g.post_retweets), g.post_retweets)


def retweet_attribution(spark, graph_dir):
    """The followed account that last showed each retweeter the post, and what followed from the retweet."""
    g = _graph(spark, graph_dir)
    roots = network.retweet_cascade_roots(g.posts, g.post_retweets)
    return attribution.retweet_attribution(roots, g.posts, read_table(spark, graph_dir, "account_follows"))


def shared_audience_accounts(spark, graph_dir, similarity: float = 0.2, min_shared: int = 3):
    """Pairs of accounts followed by largely the same people, to find a stand-in for a campaign."""
    return audiences.shared_audience_accounts(read_table(spark, graph_dir, "account_follows"), similarity, min_shared)


def daily_top_retweeted(spark, graph_dir, k: int = 10):
    """Each day's most retweeted originals."""
    g = _graph(spark, graph_dir)
    return network.daily_top_retweeted(g.posts, g.post_retweets, k)


def keyword_cooccurrence(spark, graph_dir):
    """Posts shared by every co-occurring pair of topics, with the Jaccard index."""
    g = _graph(spark, graph_dir)
    return network.keyword_cooccurrence(g.post_definitions, g.definitions)


def coordinated_retweeters(spark, graph_dir, window_minutes: int = 10, min_shared: int = 2):
    """Pairs of accounts that repeatedly retweet the same originals within minutes of each other."""
    g = _graph(spark, graph_dir)
    return amplification.coordinated_retweeters(g.posts, g.post_retweets, window_minutes, min_shared)


def keyword_burst_detection(spark, graph_dir, z: float = 3.0):
    """Hourly posts of every topic, and whether they stand out from the topic's week before."""
    g = _graph(spark, graph_dir)
    return amplification.keyword_bursts(g.posts, g.post_definitions, g.definitions, z)


def distinct_audience_reach(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Different followers of the author and retweeters of each retweeted keyword original."""
    follows = read_table(spark, graph_dir, "account_follows")
    return amplification.distinct_audience_reach(
        _graph(spark, graph_dir), follows, _window(keyword, as_of, days)
    )


def campaign_account_selection(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=30, budget: int = 20
):
    """Accounts whose followers together cover the most people, each picked for the new ones it adds."""
    follows = read_table(spark, graph_dir, "account_follows")
    return campaign.campaign_accounts(
        _graph(spark, graph_dir), follows, _window(keyword, as_of, days), budget
    )


def approx_keyword_audience(spark, graph_dir):
    """Estimated distinct authors per topic, from sketches."""
    g = _graph(spark, graph_dir)
    return sketches.approx_keyword_audience(g.posts, g.post_definitions)


def approx_top_keywords(spark, graph_dir):
    """Topics holding a large share of all post-topic links."""
    return sketches.approx_top_keywords(read_table(spark, graph_dir, "post_definitions"))


def approx_activity_quantiles(spark, graph_dir, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1):
    """Approximate quantiles of activity over the scoring population."""
    return sketches.approx_activity_quantiles(_graph(spark, graph_dir), _window(keyword, as_of, days))


# Data quality ----------------------------------------------------------------------------


def validate_graph(spark, graph_dir):
    """Rows failing each named data-quality check, per table."""
    return quality.validate_graph(_graph(spark, graph_dir))


def quarantine_bad_posts(spark, graph_dir, out_folder: str | None = None):
    """Write the clean posts and the quarantine; return the quarantine as written."""
    folder = out_folder or fresh_folder(spark, "quarantine")
    posts = read_table(spark, graph_dir, "posts")
    quality.quarantine_posts(posts, f"{folder}/clean", f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def namesake_accounts(spark, graph_dir):
    """Accounts whose names collide once surrounding spaces and case are ignored."""
    return quality.namesake_accounts(read_table(spark, graph_dir, "accounts"))


def late_arrival_report(spark, graph_dir):
    """Per post day: late and early arrivals and the largest lag."""
    return quality.late_arrival_report(read_table(spark, graph_dir, "posts"))


def keyword_daily_volume(spark, graph_dir):
    """Daily posts, originals, retweets and authors of every topic."""
    return quality.keyword_daily_volume(_graph(spark, graph_dir))


# Merges of the capture streams -----------------------------------------------------------


def upsert_post_counters(spark, graph_dir, out_folder: str | None = None, cutoff: datetime | None = None):
    """Write the merged posts and the set-aside observations; return the merged posts."""
    folder = out_folder or fresh_folder(spark, "post-counters")
    posts = read_table(spark, graph_dir, "posts")
    observations = read_table(spark, graph_dir, "post_counters")
    merges.merge_post_counters(posts, observations, f"{folder}/posts", f"{folder}/orphans", cutoff)
    return spark.read.parquet(f"{folder}/posts")


def upsert_account_profiles(spark, graph_dir, out_folder: str | None = None, cutoff: datetime | None = None):
    """Write the merged accounts table and return it as written."""
    folder = out_folder or fresh_folder(spark, "account-profiles")
    accounts = read_table(spark, graph_dir, "accounts")
    updates = read_table(spark, graph_dir, "account_updates")
    merges.merge_account_profiles(accounts, updates, f"{folder}/accounts", cutoff)
    return spark.read.parquet(f"{folder}/accounts")


def profile_history_versions(spark, graph_dir, out_folder: str | None = None, cutoff: datetime | None = None):
    """Write the profile version history and return it as written."""
    folder = out_folder or fresh_folder(spark, "profile-history")
    accounts = read_table(spark, graph_dir, "accounts")
    updates = read_table(spark, graph_dir, "account_updates")
    replace_table(merges.profile_history_versions(accounts, updates, cutoff).write, f"{folder}/history")
    return spark.read.parquet(f"{folder}/history")


def follower_growth(spark, graph_dir):
    """Follower change between each account's first and last capture."""
    return merges.follower_growth(read_table(spark, graph_dir, "account_updates"))


def counter_velocity(spark, graph_dir):
    """Retweets gained per hour between each post's first and last observation."""
    return merges.counter_velocity(read_table(spark, graph_dir, "post_counters"))


# Streams ---------------------------------------------------------------------------------


def _stream_folder(spark, out_folder, label):
    return (out_folder or fresh_folder(spark, label)).rstrip("/")


def stream_ingest_posts(spark, graph_dir, out_folder: str | None = None):
    """Stream the posts file(s) into the typed, day-partitioned table; return the table."""
    folder = _stream_folder(spark, out_folder, "stream-posts")
    source = streams.StreamSource.for_table(spark, graph_dir, "posts")
    streams.ingest_posts(spark, source, f"{folder}/posts", f"{folder}/checkpoint")
    return streams.read_ingested_posts(spark, f"{folder}/posts")


def stream_latest_counters(spark, graph_dir, out_folder: str | None = None):
    """Stream counter observations into per-post latest counters; return the current table."""
    folder = _stream_folder(spark, out_folder, "stream-counters")
    source = streams.StreamSource.for_table(spark, graph_dir, "post_counters")
    streams.maintain_latest_counters(spark, source, f"{folder}/counters", f"{folder}/checkpoint")
    return streams.read_latest_counters(spark, f"{folder}/counters")


def stream_keyword_hourly_counts(spark, graph_dir, out_folder: str | None = None):
    """Stream posts into hourly per-topic counts; return the current counts."""
    folder = _stream_folder(spark, out_folder, "stream-hourly")
    source = streams.StreamSource.for_table(spark, graph_dir, "posts")
    links = read_table(spark, graph_dir, "post_definitions")
    streams.hourly_topic_counts(spark, source, links, f"{folder}/hourly", f"{folder}/checkpoint")
    return streams.read_hourly_counts(spark, f"{folder}/hourly")


def stream_profile_upsert(spark, graph_dir, out_folder: str | None = None):
    """Stream profile captures into the accounts table; return the merged accounts."""
    folder = _stream_folder(spark, out_folder, "stream-profiles")
    source = streams.StreamSource.for_table(spark, graph_dir, "account_updates")
    streams.maintain_profiles(spark, source, f"{folder}/profiles", f"{folder}/checkpoint")
    return streams.read_profiles(spark, f"{folder}/profiles", read_table(spark, graph_dir, "accounts"))


def stream_live_ranked_feed(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Stream posts, re-scoring and republishing the feed after each batch; return the feed."""
    folder = _stream_folder(spark, out_folder, "stream-feed")
    source = streams.StreamSource.for_table(spark, graph_dir, "posts")
    streams.live_ranked_feed(
        spark,
        source,
        _graph(spark, graph_dir),
        f"{folder}/received",
        f"{folder}/feed",
        f"{folder}/checkpoint",
        _window(keyword, as_of, days),
    )
    return streams.read_live_feed(spark, f"{folder}/feed")


def stream_post_reach(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Stream posts into running audiences of the keyword's originals; return the current ones."""
    folder = _stream_folder(spark, out_folder, "stream-reach")
    source = streams.StreamSource.for_table(spark, graph_dir, "posts")
    live_reach.maintain_post_reach(
        spark, source, _graph(spark, graph_dir), f"{folder}/reach", f"{folder}/checkpoint", _window(keyword, as_of, days)
    )
    return live_reach.read_post_reach(spark, f"{folder}/reach")


def feed_change_alerts(
    spark, graph_dir, out_folder: str | None = None, keyword=DEFAULT_KEYWORD, as_of=DEFAULT_AS_OF, days=1
):
    """Stream posts and log which accounts each hour's arrivals moved in the feed; return the alerts."""
    folder = _stream_folder(spark, out_folder, "feed-alerts")
    source = streams.StreamSource.for_table(spark, graph_dir, "posts")
    alerts.feed_change_alerts(
        spark, source, _graph(spark, graph_dir), folder, f"{folder}/checkpoint", _window(keyword, as_of, days)
    )
    return alerts.read_alerts(spark, folder)


# Learned models --------------------------------------------------------------------------


def blacklist_classifier(spark, graph_dir, model_path: str | None = None):
    """Fit the blacklist model on non-held-out accounts, save it, score the held-out ones."""
    from echoscope.operators import learning

    path = model_path or fresh_folder(spark, "blacklist-model")
    accounts = read_table(spark, graph_dir, "accounts")
    model = learning.fit_blacklist_model(accounts)
    model.save(path)
    from pyspark.ml import PipelineModel

    return learning.blacklist_scores(PipelineModel.load(path), accounts)


def retweet_count_forecast(spark, graph_dir, model_path: str | None = None):
    """Fit the retweet forecast on observed posts, save it, forecast every observed post."""
    from pyspark.ml import PipelineModel

    from echoscope.operators import learning

    path = model_path or fresh_folder(spark, "forecast-model")
    g = _graph(spark, graph_dir, with_captures=True)
    frame = learning.forecast_frame(g.posts, g.accounts, g.post_counters)
    learning.fit_forecast_model(frame).save(path)
    return learning.retweet_forecasts(PipelineModel.load(path), frame)


def influencer_forecast(
    spark, graph_dir, keyword=DEFAULT_KEYWORD, cutoff: datetime = FORECAST_CUTOFF, model_path: str | None = None
):
    """How likely each account is to be an influencer in the week after the cut-off.

    The model is saved to ``model_path``, which must not exist yet. Without eligible accounts there is no
    model and no row.
    """
    from pyspark.ml import PipelineModel

    from echoscope.operators import forecasts

    frame = forecasts.influencer_frame(_graph(spark, graph_dir), keyword, cutoff)
    if frame.isEmpty():
        return frame.select("account_id", F.lit(0.0).alias("score"))
    path = model_path or fresh_folder(spark, "influencer-model")
    forecasts.fit_influencer_model(frame).save(path)
    return forecasts.influencer_scores(PipelineModel.load(path), frame)
