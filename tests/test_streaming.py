"""Streaming jobs: results after a stop and a restart equal the batch results."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from echoscope.operators import merges, selection
from echoscope.sources.graph import read_table
from echoscope.streaming import jobs as streams


def _split(source_file: str, folder: str, parts: int, sort_by: str | None = None, reverse: bool = False):
    """Cut one Parquet file into ``parts`` files in ``folder`` (arrival order = file order)."""
    table = pq.read_table(source_file)
    if sort_by:
        table = table.sort_by([(sort_by, "descending" if reverse else "ascending")])
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return files


def _stage(files, arrived: str, upto: int):
    os.makedirs(arrived, exist_ok=True)
    for path in files[:upto]:
        target = os.path.join(arrived, os.path.basename(path))
        if not os.path.exists(target):
            os.link(path, target)


def _equal(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_ingest_survives_a_restart(spark, odd, scratch):
    files = _split(f"{odd}/posts.parquet", f"{scratch}/parts", 4, sort_by="ingested_at")
    arrived = f"{scratch}/arrived"
    source = streams.StreamSource(arrived, max_files_per_batch=1)
    _stage(files, arrived, 2)
    streams.ingest_posts(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    _stage(files, arrived, 4)
    streams.ingest_posts(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    streams.ingest_posts(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    got = streams.read_ingested_posts(spark, f"{scratch}/table")
    assert _equal(got, selection.load_posts(read_table(spark, odd, "posts")))


def test_latest_counters_ignore_late_older_observations(spark, odd, scratch):
    # newest observations arrive first, so every later file holds older ones
    files = _split(f"{odd}/post_counters.parquet", f"{scratch}/parts", 3, sort_by="observed_at", reverse=True)
    arrived = f"{scratch}/arrived"
    source = streams.StreamSource(arrived, max_files_per_batch=1)
    _stage(files, arrived, 1)
    streams.maintain_latest_counters(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    _stage(files, arrived, 3)
    streams.maintain_latest_counters(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    got = streams.read_latest_counters(spark, f"{scratch}/table")
    expected = merges.latest_counters(read_table(spark, odd, "post_counters"))
    assert _equal(got.select(*expected.columns), expected)


def test_profile_stream_equals_batch_merge(spark, odd, scratch):
    files = _split(f"{odd}/account_updates.parquet", f"{scratch}/parts", 3, sort_by="captured_at", reverse=True)
    arrived = f"{scratch}/arrived"
    source = streams.StreamSource(arrived, max_files_per_batch=1)
    _stage(files, arrived, 2)
    streams.maintain_profiles(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    _stage(files, arrived, 3)
    streams.maintain_profiles(spark, source, f"{scratch}/table", f"{scratch}/ckpt")
    accounts = read_table(spark, odd, "accounts")
    got = streams.read_profiles(spark, f"{scratch}/table", accounts)
    expected = merges.upsert_account_profiles(accounts, read_table(spark, odd, "account_updates"))
    assert _equal(got, expected)


def test_hourly_counts_across_batches(spark, odd, scratch):
    from echoscope.operators.analysis_sql import KEYWORD_HOURLY_COUNTS_SQL
    from sqlcheck import assert_same_rows

    files = _split(f"{odd}/posts.parquet", f"{scratch}/parts", 4, sort_by="ingested_at")
    arrived = f"{scratch}/arrived"
    source = streams.StreamSource(arrived, max_files_per_batch=1)
    links = read_table(spark, odd, "post_definitions")
    _stage(files, arrived, 1)
    streams.hourly_topic_counts(spark, source, links, f"{scratch}/hourly", f"{scratch}/ckpt")
    _stage(files, arrived, 4)
    streams.hourly_topic_counts(spark, source, links, f"{scratch}/hourly", f"{scratch}/ckpt")
    assert_same_rows(streams.read_hourly_counts(spark, f"{scratch}/hourly"), KEYWORD_HOURLY_COUNTS_SQL, odd)
    closed = streams.read_closed_hourly_counts(spark, f"{scratch}/hourly")
    final = streams.read_hourly_counts(spark, f"{scratch}/hourly")
    assert closed.count() > 0
    # every window is closed at most once, and closed with its final counts
    assert closed.groupBy("definition_id", "window_start").count().where("count > 1").count() == 0
    assert closed.exceptAll(final).count() == 0


def test_live_feed_equals_the_batch_feed(spark, scratch):
    import datetime as dt

    from echoscope.operators import feed
    from echoscope.sources.graph import SCHEMAS
    from golden import WINDOW, build_graph, post_rows

    graph = build_graph(spark)
    arrived = f"{scratch}/arrived"
    rows = post_rows()
    stamp = dt.datetime(2024, 1, 30, 14, tzinfo=dt.timezone.utc)
    for part, chunk in enumerate([rows[:11], rows[11:]]):
        frame = spark.createDataFrame([tuple({**r, "ingested_at": stamp}[f] for f in SCHEMAS["posts"].fieldNames()) for r in chunk], SCHEMAS["posts"])
        frame.coalesce(1).write.mode("overwrite").parquet(f"{scratch}/staging-{part}")
    source = streams.StreamSource(arrived, file_glob="*.parquet", max_files_per_batch=1)
    os.makedirs(arrived)
    for part in range(2):
        for name in os.listdir(f"{scratch}/staging-{part}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/staging-{part}/{name}", f"{arrived}/{part}-{name}")
        streams.live_ranked_feed(
            spark, source, graph, f"{scratch}/received", f"{scratch}/feed", f"{scratch}/ckpt", WINDOW
        )
    live = streams.read_live_feed(spark, f"{scratch}/feed")
    batch = feed.ranked_feed(graph, WINDOW)
    assert _equal(live, batch)
    assert [r.accountId for r in live.orderBy("position").collect()] == [3, 1, 2]
