"""Streams of posts: running audiences and feed alerts, whatever the cut and after restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from echoscope.operators.feed import ranked_feed
from echoscope.operators.reach import post_reach
from echoscope.runs import TopicWindow
from echoscope.sources.graph import read_graph
from echoscope.streaming import alerts
from echoscope.streaming import post_reach as live
from echoscope.streaming.jobs import StreamSource
from golden import WINDOW, build_graph

WEEK = TopicWindow(days=7)


def _arrive(table: pa.Table, folder: str, parts: range, of: int) -> None:
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // of)
    for k in parts:
        pq.write_table(table.slice(k * size, size), f"{folder}/part-{k:03d}.parquet")


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_running_audiences_equal_the_batch_result(spark, data_root, scratch, tables):
    graph = read_graph(spark, f"{data_root}/{tables}")
    posts = pq.read_table(f"{data_root}/{tables}/posts.parquet")
    order = list(range(posts.num_rows))
    random.Random(1).shuffle(order)  # retweets come before and long after their originals
    posts = posts.take(order)
    source = StreamSource(f"{scratch}/arrived", max_files_per_batch=2)
    for parts in (range(3), range(3, 5)):
        _arrive(posts, f"{scratch}/arrived", parts, 5)
        live.maintain_post_reach(spark, source, graph, f"{scratch}/reach", f"{scratch}/checkpoint", WEEK)
    found = live.read_post_reach(spark, f"{scratch}/reach")
    expected = post_reach(graph, WEEK)
    assert found.columns == expected.columns
    assert sorted(map(str, found.collect())) == sorted(map(str, expected.collect())) != []


def test_alerts_lead_to_the_feed_and_do_not_depend_on_the_cut(spark, scratch):
    graph = build_graph(spark)
    # Made-up arrivals: one post every 25 minutes, in an order of their own.
    rows = sorted(graph.posts.collect(), key=lambda row: row.post_id * 7919 % 101)
    start = dt.datetime(2024, 1, 30, 14, 10)
    times = [start + dt.timedelta(minutes=25 * k) for k in range(len(rows))]
    columns = {name: [row[name] for row in rows] for name in graph.posts.columns} | {"ingested_at": times}
    posts = pa.table(columns)
    _arrive(posts, f"{scratch}/whole", range(1), 1)
    alerts.feed_change_alerts(spark, StreamSource(f"{scratch}/whole"), graph, f"{scratch}/a", f"{scratch}/a/checkpoint", WINDOW)
    whole = alerts.read_alerts(spark, f"{scratch}/a").collect()
    assert len({(row.batch_start, row.account_id) for row in whole}) == len(whole)

    # The feed after each hour, scored on its own, against the alerts up to that hour.
    state = {}
    for hour in range(14, 24):
        end = dt.datetime(2024, 1, 30, hour) + dt.timedelta(hours=1)
        known = [row for row, at in zip(rows, times, strict=True) if at < end]
        feed = ranked_feed(graph.with_tables(posts=spark.createDataFrame(known, graph.posts.schema)), WINDOW)
        for row in whole:
            if row.batch_start.replace(tzinfo=None) == end - dt.timedelta(hours=1):
                assert state.get(row.account_id, (None, None)) == (row.previous_type, row.previous_position)
                state[row.account_id] = (row.current_type, row.current_position)
        assert {k: v for k, v in state.items() if v[0]} == {r.accountId: (r.activeType, r.position) for r in feed.collect()}
    assert len({row.batch_start for row in whole}) > 1

    # Files that cut hours in half, the last of them first; the job stops in between.
    source = StreamSource(f"{scratch}/cut", max_files_per_batch=1)
    for parts in ([2], [0, 1]):
        _arrive(posts, f"{scratch}/cut", parts, 3)
        alerts.feed_change_alerts(spark, source, graph, f"{scratch}/b", f"{scratch}/b/checkpoint", WINDOW)
    cut = alerts.read_alerts(spark, f"{scratch}/b")
    assert sorted(map(str, cut.collect())) == sorted(map(str, whole))
    assert sorted(map(tuple, alerts.apply_alerts(cut).collect())) == sorted((k, *v) for k, v in state.items() if v[0])


def test_more_hours_take_no_more_jobs(spark):
    rows = build_graph(spark).posts.collect()
    start = dt.datetime(2024, 1, 30, 14, tzinfo=dt.timezone.utc)
    counts = []
    for n_hours in (2, 12):
        # Made-up arrivals, dealt evenly over the hours.
        times = [start + dt.timedelta(hours=k % n_hours) for k in range(len(rows))]
        columns = [(*row[:-1], at) for row, at in zip(rows, times, strict=True)]
        graph = build_graph(spark)
        posts = spark.createDataFrame(columns, graph.posts.schema)
        graph = alerts.relevant_graph(graph.with_tables(posts=posts), WINDOW)
        group = f"feeds of {n_hours} hours"
        spark.sparkContext.setJobGroup(group, group)
        feeds = alerts.feeds_by_hour(graph, WINDOW, [start + dt.timedelta(hours=k) for k in range(n_hours)])
        assert feeds.count() > 0
        counts.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < counts[1] < 1.5 * counts[0]
