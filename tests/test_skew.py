"""A viral post or a star's followers must not leave their rows to one task."""

from __future__ import annotations

from echoscope.operators.amplification import distinct_audience_reach
from echoscope.operators.reach import retweet_edges
from golden import WINDOW, account_rows, build_graph, post_rows


def test_links_to_a_viral_original_are_split(spark):
    # Made up: nearly all retweets are of post 101.
    first = 10_000
    n = 200_000
    graph = build_graph(spark, account_rows(), post_rows())
    viral = spark.range(first, first + n).selectExpr("id AS retweet_id", "101L AS original_id")
    others = spark.range(first + n, first + n + 2000).selectExpr("id AS retweet_id", "id - 200000 AS original_id")
    retweets = spark.range(first, first + n).selectExpr(
        "id AS post_id", "2L AS account_id", "'2024-01-30T06:00:00Z' AS created_at", "true AS is_retweet",
        "0L AS reply_count", "0L AS retweet_count", "0L AS favorite_count", "timestamp'2024-01-30 14:00:00' AS ingested_at",
    )
    graph = graph.with_tables(posts=graph.posts.union(retweets), post_retweets=viral.union(others).repartition(8))
    wanted = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        edges = retweet_edges(graph, WINDOW)
        assert len(edges.collect()) == n
        plan = edges._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    split = [line for line in plan.splitlines() if "skew=true" in line]
    assert any("original_id" in line for line in split), plan[:5000]


def _most_joined_rows(plan) -> int:
    """The most rows that one join of an executed plan made."""
    if "QueryStage" in plan.nodeName():
        return _most_joined_rows(plan.plan())
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _most_joined_rows(plan.executedPlan())
    children = plan.children()
    found = [_most_joined_rows(children.apply(k)) for k in range(children.size())]
    if "Join" in plan.nodeName():
        found.append(plan.metrics().apply("numOutputRows").value())
    return max(found, default=0)


def test_followers_of_a_star_are_not_repeated_for_each_post_it_spreads(spark):
    # Made up: account 3 has 2,000 followers and retweets 100 posts of account 2, which has 20.
    graph = build_graph(spark, account_rows(), post_rows())
    posts = spark.range(10_000, 10_200).selectExpr(
        "id AS post_id", "IF(id < 10100, 2L, 3L) AS account_id", "'2024-01-30T06:00:00Z' AS created_at", "id >= 10100 AS is_retweet",
        "0L AS reply_count", "0L AS retweet_count", "0L AS favorite_count", "timestamp'2024-01-30 14:00:00' AS ingested_at",
    )
    tags = spark.range(10_000, 10_100).selectExpr("id AS post_id", "1L AS definition_id")
    graph = graph.with_tables(
        posts=posts,
        post_retweets=spark.range(10_000, 10_100).selectExpr("id + 100 AS retweet_id", "id AS original_id"),
        post_definitions=tags.select(*graph.post_definitions.columns),
    )
    star = spark.range(2000).selectExpr("id AS follower_id", "3L AS followed_id")
    follows = star.union(star).union(spark.range(1990, 2010).selectExpr("id", "2L"))
    found = distinct_audience_reach(graph, follows, WINDOW)
    assert {tuple(row)[1:] for row in found.collect()} == {(2, 2, 2020, 2010)}
    assert found.count() == 100
    assert _most_joined_rows(found._jdf.queryExecution().executedPlan()) < 10_000
