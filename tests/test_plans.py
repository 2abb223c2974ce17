"""Physical plans: scoring stays in the JVM, filters reach the scan, no single-task windows."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from echoscope.operators import feed, reach, scoring
from echoscope.operators.selection import prepare_selection
from echoscope.runs import TopicWindow
from echoscope.sources.graph import read_graph


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scoring_has_no_python_and_no_global_window(spark, data_root):
    graph = read_graph(spark, os.path.join(data_root, "sf0.01"))
    detail = scoring.classified_accounts(graph, TopicWindow(days=30))
    detail.collect()
    plan = _plan(detail)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Window " not in plan and "WindowGroupLimit" not in plan


def test_time_prefilter_reaches_the_posts_scan(spark, data_root):
    graph = read_graph(spark, os.path.join(data_root, "sf0.01"))
    features = scoring.account_features(graph, TopicWindow())
    text = _plan(features)
    assert "GreaterThanOrEqual(created_at,2026-11-30)" in text
    assert "LessThan(created_at,2026-12-02)" in text


def test_feed_positions_avoid_an_unpartitioned_window(spark, data_root):
    graph = read_graph(spark, os.path.join(data_root, "sf0.01"))
    ranked = feed.ranked_feed(graph, TopicWindow(days=30))
    ranked.collect()
    assert "row_number()" not in _plan(ranked)


def test_typed_posts_table_prunes_days(spark, data_root, scratch):
    from echoscope.operators.selection import load_posts, windowed_posts
    from echoscope.runs import as_plan

    graph = read_graph(spark, os.path.join(data_root, "sf0.01"))
    load_posts(graph.posts).write.partitionBy("created_day").parquet(f"{scratch}/posts")
    typed = spark.read.parquet(f"{scratch}/posts")
    window = TopicWindow(days=2)
    rows = windowed_posts(typed, as_plan(window))
    assert "PartitionFilters: [isnotnull(created_day" in _plan(rows)
    on_typed = scoring.classified_accounts(graph.with_tables(posts=typed), window)
    on_raw = scoring.classified_accounts(graph, window)
    assert on_typed.exceptAll(on_raw).count() == 0 and on_raw.exceptAll(on_typed).count() == 0


@pytest.mark.parametrize("tables", ["sf0.1", "odd"])
def test_a_small_selection_goes_to_the_large_tables(spark, data_root, tables):
    graph, window = read_graph(spark, os.path.join(data_root, tables)), TopicWindow()
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "64k")
    try:
        prepared = prepare_selection(graph, window)
        edges = reach.retweet_edges_runs(prepared, window)
        assert "SortMergeJoin" not in _plan(edges)
    finally:
        spark.conf.set(key, before)
    directly = reach.retweet_edges_runs(graph, window)
    assert edges.exceptAll(directly).isEmpty() and directly.exceptAll(edges).isEmpty()
