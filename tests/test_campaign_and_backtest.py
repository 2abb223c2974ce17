"""Campaign picks against plain greedy choice, and the backtest against single runs."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from echoscope.functions.times import SECONDS_PER_DAY
from echoscope.operators import campaign, scoring
from echoscope.plans.backtest import classification_backtest
from echoscope.runs import TopicWindow, daily_plan
from echoscope.sources.graph import read_graph
from golden import AS_OF, build_graph
from sqlcheck import duckdb_rows

UTC = dt.timezone.utc


def _greedy(reached: dict[int, set[int]], budget: int):
    covered: set[int] = set()
    picks = []
    while len(picks) < budget:
        gain, account = min((-len(own - covered), account) for account, own in reached.items())
        if not gain:
            break
        covered |= reached[account]
        picks.append((len(picks) + 1, account, len(reached[account]), -gain, len(covered)))
    return picks


@pytest.mark.parametrize(("seed", "page", "budget"), [(1, 3, 12), (2, 256, 30), (3, 1, 5)])
def test_picks_equal_plain_greedy_choice(spark, seed, page, budget):
    rng = random.Random(seed)
    reached = {a: {rng.randrange(60) for _ in range(rng.choice([1, 2, 4, 4, 9, 20]))} for a in range(24)}
    reached[30] = reached[3] | reached[5]  # one that holds two others
    rows = [(account, follower) for account, own in reached.items() for follower in own]
    found = campaign.greedy_cover(spark.createDataFrame(rows, "account_id long, follower_id long"), budget, page)
    assert found == _greedy(reached, budget)


def test_nobody_is_picked_without_followers(spark):
    assert campaign.greedy_cover(spark.createDataFrame([], "account_id long, follower_id long"), 5) == []


def test_repeated_links_count_once_and_strangers_do_not_compete(spark):
    follows = spark.createDataFrame([(9, 1), (9, 1), (1, 1), (8, 2), (5, 77)], "follower_id long, followed_id long")
    picked = campaign.campaign_accounts(build_graph(spark), follows, TopicWindow("#alpha", AS_OF, 1)).collect()
    assert [tuple(row) for row in picked] == [(1, 1, 2, 2, 2), (2, 2, 1, 1, 3)]


def test_backtest_counts_the_day_after_each_run(spark, data_root):
    folder = f"{data_root}/sf0.01"
    graph = read_graph(spark, folder)
    plan = daily_plan("#lanternfest", dt.datetime(2026, 11, 4, tzinfo=UTC), dt.datetime(2026, 11, 6, tzinfo=UTC))
    found = {(r.as_of.replace(tzinfo=None), r.account_group): tuple(r)[3:] for r in classification_backtest(graph, plan).collect()}
    expected = {}
    for as_of in plan.as_of:
        _, links = duckdb_rows("SELECT DISTINCT retweet_id, original_id FROM post_retweets", folder)
        _, posts = duckdb_rows("SELECT post_id, account_id, try_cast(created_at AS TIMESTAMPTZ) FROM posts", folder)
        author = {post: account for post, account, _ in posts}
        day = as_of.replace(tzinfo=None)
        made = {p for p, _, at in posts if at and 0 <= (at - day).total_seconds() < SECONDS_PER_DAY}
        drawn = collections.Counter(author.get(original) for retweet, original in links if retweet in made)
        window = TopicWindow(as_of=as_of)
        classes = {r.account_id: r.active_type for r in scoring.classified_accounts(graph, window).collect()}
        groups = collections.defaultdict(list)
        for row in scoring.account_activity(graph, window).collect():
            groups["passive" if row.status == "passive" else classes[row.account_id]].append(drawn[row.account_id])
        for group, own in groups.items():
            expected[day, group] = (len(own), sum(n > 0 for n in own), pytest.approx(sum(own) / len(own)))
    assert found == expected and any(n for _, n, _ in found.values())
