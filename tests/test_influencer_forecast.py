"""The influencer forecast: accuracy on the week it forecasts, and no use of later posts."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from echoscope.entrypoints import FORECAST_CUTOFF, influencer_forecast
from echoscope.operators import forecasts
from echoscope.plans.detector import daily_backfill_scores
from echoscope.runs import DEFAULT_KEYWORD
from echoscope.sources.graph import read_graph

DAY = dt.timedelta(days=1)


def _area_under_curve(scores: dict[int, float], positive: set[int]) -> float:
    won, below = 0.0, 0
    for _, tied in itertools.groupby(sorted((s, a) for a, s in scores.items()), key=lambda pair: pair[0]):
        hits = [account in positive for _, account in tied]
        won += sum(hits) * (below + hits.count(False) / 2)
        below += hits.count(False)
    return won / (below * (len(scores) - below))


def test_forecast_finds_next_weeks_influencers(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    scores = {r.account_id: r.score for r in influencer_forecast(spark, folder, model_path=f"{scratch}/model").collect()}
    daily = daily_backfill_scores(read_graph(spark, folder), DEFAULT_KEYWORD, FORECAST_CUTOFF + DAY, FORECAST_CUTOFF + 7 * DAY)
    positive = {r.account_id for r in daily.where("active_type = '1'").collect()} & set(scores)
    assert len(positive) >= 20 and _area_under_curve(scores, positive) >= 0.75
    assert all(0 <= s <= 1 for s in scores.values())


def test_later_posts_change_nothing(spark, data_root):
    graph = read_graph(spark, f"{data_root}/sf0.01")
    earlier = graph.with_tables(posts=graph.posts.where(f"ingested_at < timestamp '{FORECAST_CUTOFF.isoformat()}'"))
    both = []
    for tables in (graph, earlier):
        frame = forecasts.influencer_frame(tables, DEFAULT_KEYWORD, FORECAST_CUTOFF)
        scored = forecasts.influencer_scores(forecasts.fit_influencer_model(frame), frame)
        both.append({r.account_id: r.score for r in scored.collect()})
    assert both[0] == pytest.approx(both[1], abs=1e-9) and len(both[0]) > 1000
    assert graph.posts.count() > earlier.posts.count()


def test_accounts_without_posts_are_scored(spark, data_root):
    graph = read_graph(spark, f"{data_root}/sf0.001")
    silent = graph.with_tables(posts=graph.posts.limit(0))
    frame = forecasts.influencer_frame(silent, DEFAULT_KEYWORD, FORECAST_CUTOFF)
    scored = forecasts.influencer_scores(forecasts.fit_influencer_model(frame), frame).collect()
    assert scored and all(0 <= r.score <= 1 for r in scored)
