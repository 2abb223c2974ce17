"""Many runs in one job equal separate runs; positions, time parsing and profile history."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from echoscope.functions.positions import with_positions
from echoscope.functions.times import time_status, utc_date, valid_time, whole_second_text
from echoscope.operators import merges, scoring
from echoscope.plans import detector
from echoscope.runs import RunPlan, TopicWindow, daily_plan
from echoscope.sources.graph import read_graph

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def graph(spark, data_root):
    return read_graph(spark, os.path.join(data_root, "sf0.01"), with_captures=True)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_runs_in_one_job_equal_single_runs(spark, graph):
    first = dt.datetime(2026, 11, 10, tzinfo=UTC)
    last = dt.datetime(2026, 11, 13, tzinfo=UTC)
    cols = ["account_id", "active_type", "activity", "scaled_interactivity", "scaled_effectivity"]
    together = detector.daily_backfill_scores(graph, "#lanternfest", first, last)
    for day in range(4):
        as_of = first + dt.timedelta(days=day)
        single = scoring.classified_accounts(graph, TopicWindow(as_of=as_of))
        assert _rows(together.where(F.col("as_of") == F.lit(as_of)), cols) == _rows(single, cols)


def test_multi_day_windows_in_one_job_equal_single_runs(spark, graph):
    plan = daily_plan("#lanternfest", dt.datetime(2026, 11, 20, tzinfo=UTC), dt.datetime(2026, 11, 21, tzinfo=UTC), days=3)
    together = scoring.classified_accounts_runs(graph, plan)
    for as_of in plan.as_of:
        single = scoring.classified_accounts(graph, TopicWindow(as_of=as_of, days=3))
        cols = ["account_id", "activity", "scaled_effectivity"]
        assert _rows(together.where(F.col("as_of") == F.lit(as_of)), cols) == _rows(single, cols)


def test_every_keyword_in_one_job_equals_single_runs(spark, graph):
    together = detector.multi_keyword_scores(graph, dt.datetime(2026, 12, 1, tzinfo=UTC), days=30)
    keywords = [r.keyword for r in together.select("keyword").distinct().limit(3).collect()]
    cols = ["account_id", "active_type", "scaled_interactivity", "scaled_effectivity"]
    for keyword in keywords:
        single = scoring.classified_accounts(graph, TopicWindow(keyword=keyword, days=30))
        assert _rows(together.where(F.col("keyword") == keyword), cols) == _rows(single, cols)


def test_class_changes_compare_consecutive_days(spark, graph):
    first = dt.datetime(2026, 11, 10, tzinfo=UTC)
    last = dt.datetime(2026, 11, 14, tzinfo=UTC)
    daily = {
        (r.as_of.replace(tzinfo=None), r.account_id): r.active_type
        for r in detector.daily_backfill_scores(graph, "#lanternfest", first - dt.timedelta(days=1), last).collect()
    }
    expected = set()
    for offset in range(5):
        day = (first + dt.timedelta(days=offset)).replace(tzinfo=None)
        before = day - dt.timedelta(days=1)
        accounts = {a for d, a in daily if d in (day, before)}
        for account in accounts:
            prev, cur = daily.get((before, account)), daily.get((day, account))
            if prev != cur:
                change = "entered" if prev is None else "left" if cur is None else "switched"
                expected.add((day, account, prev, cur, change))
    got = {
        (r.as_of.replace(tzinfo=None), r.account_id, r.previous_type, r.current_type, r.change)
        for r in detector.class_changes_daily(graph, "#lanternfest", first, last).collect()
    }
    assert got == expected


def test_positions_match_a_sorted_numbering(spark):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b int, id int").repartition(9)
    ranked = with_positions(df, [F.col("a").asc(), F.col("b").desc(), F.col("id").asc()])
    expected = {r[2]: n + 1 for n, r in enumerate(sorted(rows, key=lambda r: (r[0], -r[1], r[2])))}
    assert {r.id: r.position for r in ranked.collect()} == expected


def test_time_text_parsing(spark):
    # Made-up raw times covering every accepted and rejected form.
    texts = [
        "2026-11-01T00:01:42Z",
        "2026-11-01T00:01:42.1Z",
        "2026-11-01T00:01:42.123456789Z",
        "0001-01-01T00:00:00Z",
        "2026-02-30T00:00:00Z",
        "2026-11-01T24:00:00Z",
        "2026-11-01 00:01:42Z",
        "2026-11-01T00:01:42",
        "30/11/2026 14:05",
        "N/A",
        "",
        None,
        " 2026-11-01T00:01:42Z",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        time_status("t").alias("status"),
        valid_time("t").alias("ts"),
        whole_second_text("t").alias("text"),
        utc_date(valid_time("t")).alias("day"),
    ).collect()
    status = {r.t: r.status for r in got}
    assert status["2026-11-01T00:01:42Z"] == "ok"
    assert status["2026-11-01T00:01:42.123456789Z"] == "ok"
    assert status["0001-01-01T00:00:00Z"] == "sentinel"
    assert status[""] == "missing" and status[None] == "missing"
    for bad in ["2026-02-30T00:00:00Z", "2026-11-01T24:00:00Z", "2026-11-01 00:01:42Z", "2026-11-01T00:01:42",
                "30/11/2026 14:05", "N/A", " 2026-11-01T00:01:42Z"]:
        assert status[bad] == "malformed", bad
    by_text = {r.t: r for r in got}
    fine = by_text["2026-11-01T00:01:42.123456789Z"]
    assert fine.ts == dt.datetime(2026, 11, 1, 0, 1, 42, 123456)
    assert fine.text == "2026-11-01T00:01:42Z" and fine.day == dt.date(2026, 11, 1)
    assert by_text["2026-11-01T00:01:42.1Z"].ts == dt.datetime(2026, 11, 1, 0, 1, 42, 100000)


def test_profile_history_matches_a_forward_fill(spark, data_root):
    g = read_graph(spark, os.path.join(data_root, "odd"), with_captures=True)
    history = merges.profile_history_versions(g.accounts, g.account_updates).toPandas()
    accounts = g.accounts.toPandas().set_index("account_id")
    updates = g.account_updates.toPandas().drop_duplicates(["account_id", "captured_at"])
    fields = merges.PROFILE_FIELDS
    sample = list(updates.account_id.unique()[:40]) + list(accounts.index[:20])
    for account in sample:
        mine = history[history.account_id == account].sort_values("version")
        caps = updates[updates.account_id == account].sort_values("captured_at")
        current = {f: accounts.loc[account, f] if account in accounts.index else None for f in fields}
        expected = [dict(current)] if account in accounts.index else []
        for _, cap in caps.iterrows():
            for f in fields:
                value = cap[f]
                if value is not None and value == value:
                    current[f] = value
            expected.append(dict(current))
        assert len(mine) == len(expected)
        assert list(mine.is_current) == [False] * (len(expected) - 1) + [True]
        for (_, row), want in zip(mine.iterrows(), expected):
            for f in fields:
                got, exp = row[f], want[f]
                if exp is None or exp != exp:
                    assert got is None or got != got, (account, f)
                else:
                    assert got == exp, (account, f)


def test_refreshed_scoring_uses_captures_before_as_of(spark, graph):
    window = TopicWindow(days=30)
    refreshed = detector.refreshed_graph(graph, window.as_of)
    direct = scoring.classified_accounts(refreshed, window).select(
        "account_id", "active_type", "activity", "scaled_interactivity", "scaled_effectivity"
    )
    job = detector.scoring_on_refreshed_data(graph, window)
    assert _rows(job, job.columns) == _rows(direct, job.columns)
    later = graph.account_updates.where(F.col("captured_at") >= F.lit(window.as_of)).count()
    merged = merges.upsert_account_profiles(graph.accounts, graph.account_updates, window.as_of)
    assert merged.where(F.col("profile_as_of") >= F.lit(window.as_of)).count() == 0 or later == 0


def test_run_plan_rejects_uneven_days():
    with pytest.raises(ValueError):
        RunPlan(as_of=(dt.datetime(2026, 11, 1, tzinfo=UTC), dt.datetime(2026, 11, 1, 6, tzinfo=UTC)))


def test_class_stability_counts_days_and_streaks(spark):
    # Made-up daily classes of two accounts.
    def day(d):
        return dt.datetime(2026, 11, d, tzinfo=UTC)

    rows = [(day(1), 7, "1"), (day(2), 7, "1"), (day(3), 7, "2"), (day(4), 7, "1"), (day(5), 7, "1"), (day(6), 7, "1"),
            (day(2), 9, "2"), (day(3), 9, "")]
    daily = spark.createDataFrame(rows, "as_of timestamp, account_id long, active_type string")
    got = {r.account_id: r for r in detector.class_stability(daily).collect()}
    assert (got[7].days_active, got[7].days_influencer, got[7].days_interactive, got[7].longest_influencer_streak) == (6, 5, 1, 3)
    assert (got[9].days_active, got[9].days_unclassified, got[9].longest_influencer_streak) == (2, 1, 0)


def test_cross_topic_influencers(spark):
    rows = [("#a", 1, "1", 1.0, 5.0), ("#b", 1, "1", 1.0, 3.0), ("#a", 2, "1", 1.0, 2.0), ("#b", 2, "2", 3.0, 1.0)]
    scores = spark.createDataFrame(rows, "keyword string, account_id long, active_type string, scaled_interactivity double, scaled_effectivity double")
    got = detector.cross_topic_influencers(scores).collect()
    assert [(r.account_id, r.n_keywords, r.keywords, r.mean_scaled_effectivity) for r in got] == [(1, 2, ["#a", "#b"], 4.0)]


def test_merging_newer_captures_extends_the_history(spark, data_root):
    g = read_graph(spark, os.path.join(data_root, "odd"), with_captures=True)
    cutoff = dt.datetime(2026, 11, 15, tzinfo=UTC)
    older = merges.profile_history_versions(g.accounts, g.account_updates, cutoff)
    merged = merges.merge_profile_history(older, g.accounts, g.account_updates)
    full = merges.profile_history_versions(g.accounts, g.account_updates)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    closed = older.where("is_current").join(full.where("is_current"), ["account_id", "version"], "left_anti")
    assert closed.count() > 0  # some current versions were closed by newer captures


def test_per_run_population_statistics_equal_single_runs(spark, graph):
    plan = daily_plan("#lanternfest", dt.datetime(2026, 11, 20, tzinfo=UTC), dt.datetime(2026, 11, 22, tzinfo=UTC))
    per_run = scoring.population_stats_runs(scoring.with_activity(scoring.population(graph, plan)))
    got = {r.as_of.replace(tzinfo=None): (r.population, r.active) for r in per_run.collect()}
    for as_of in plan.as_of:
        single = scoring.population_stats(graph, TopicWindow(as_of=as_of)).collect()[0]
        if single.population:
            assert got[as_of.replace(tzinfo=None)] == (single.population, single.active)


def test_backfill_resumes_and_replaces_days(spark, graph, scratch):
    out = f"{scratch}/backfill"
    first = dt.datetime(2026, 11, 10, tzinfo=UTC)
    detector.daily_backfill(spark, graph, out, "#lanternfest", first, first + dt.timedelta(days=1))

    def stamps():
        return {
            name: os.stat(os.path.join(out, name)).st_mtime_ns
            for name in os.listdir(out)
            if name.startswith("run_day=")
        }

    before = stamps()
    assert sorted(before) == ["run_day=2026-11-10", "run_day=2026-11-11"]
    rows = detector.daily_backfill(spark, graph, out, "#lanternfest", first, first + dt.timedelta(days=3))
    after = stamps()
    assert sorted(after) == [f"run_day=2026-11-{d}" for d in (10, 11, 12, 13)]
    assert all(after[d] == before[d] for d in before)  # written days were not recomputed
    expected = detector.daily_backfill_scores(graph, "#lanternfest", first, first + dt.timedelta(days=3))
    cols = ["as_of", "account_id", "active_type", "activity"]
    assert _rows(rows, cols) == _rows(expected, cols)
    detector.daily_backfill(spark, graph, out, "#lanternfest", first, first, recompute=True)
    again = stamps()
    assert again["run_day=2026-11-10"] != after["run_day=2026-11-10"]
    assert again["run_day=2026-11-12"] == after["run_day=2026-11-12"]
    assert _rows(spark.read.parquet(out).select(*cols), cols) == _rows(expected, cols)
