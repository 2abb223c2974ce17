"""The detector's intermediate tables as SQL views, for analysts who prefer SQL.

``register_detector_views`` names each stage of one run as a temporary view; the statistics
below are then plain SQL over those views. The views are lazy: each query over them plans the
stages it needs, like any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from echoscope.operators import engagement, feed, reach, scoring, selection
from echoscope.runs import TopicWindow
from echoscope.sources.graph import Graph

# Population statistics of one run, over the view of account activity.
POPULATION_STATS_QUERY = """
SELECT count(*)                                AS population,
       avg(activity)                           AS mean_activity,
       avg(retweets_received)                  AS mean_retweets_received,
       count_if(status = 'active')             AS active
FROM account_activity
"""


def register_detector_views(spark: SparkSession, graph: Graph, window: TopicWindow | None = None) -> list[str]:
    """Register the stages of one run as temporary views; return their names."""
    window = window or TopicWindow()
    population = scoring.population(graph, window)
    views: dict[str, DataFrame] = {
        "eligible_accounts": selection.eligible_accounts(graph.accounts, window.platform),
        "topic_posts": selection.topic_posts(graph, window),
        "account_engagement": engagement.account_engagement(graph, window),
        "retweet_edges": reach.retweet_edges(graph, window),
        "post_reach": reach.post_reach(graph, window),
        "account_reach": reach.account_reach(graph, window),
        "account_activity": scoring.with_activity(population),
        "classified_accounts": scoring.classified_from_features(population),
        "score_summary": feed.summarize(scoring.classified_from_features(population).drop("keyword", "as_of")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def population_stats_sql(spark: SparkSession, graph: Graph, window: TopicWindow | None = None) -> DataFrame:
    """Population statistics written as SQL over the registered views."""
    register_detector_views(spark, graph, window)
    return spark.sql(POPULATION_STATS_QUERY)
