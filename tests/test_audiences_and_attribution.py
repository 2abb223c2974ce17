"""Shared audiences, sources of retweets and scores by language against plain computations."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from echoscope.operators import attribution, network, scoring
from echoscope.plans.detector import language_scores
from echoscope.runs import TopicWindow
from echoscope.sources.graph import read_graph, read_table

FOLLOWS = "follower_id long, followed_id long"


def _sources(times, authors, root_of, follows):
    """Each retweet's source by looking at every earlier post of its cascade."""
    found = {}
    for retweet, root in root_of.items():
        if retweet not in times:
            continue
        members = [p for p, r in root_of.items() if r == root] + [root]
        seen = [
            (times[p], p) for p in members
            if p in times and times[p] < times[retweet] and authors[p] != authors[retweet] and (authors[retweet], authors[p]) in follows
        ]
        found[retweet] = max(seen)[1] if seen else None
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_sources_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    start = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    links = {p: rng.choice([0, 1, 2, *range(3, p)][: p]) for p in range(3, 90)}  # 0 to 2 are originals, 0 is not in posts
    authors = {p: rng.randrange(14) for p in range(1, 90)}
    times = {p: rng.randrange(40) for p in authors}
    follows = {(a, b) for a in range(14) for b in range(14) if rng.random() < (1 if a == 5 else 0.3)}
    posts = [(p, authors[p], (start + dt.timedelta(minutes=times[p])).strftime("%Y-%m-%dT%H:%M:%SZ")) for p in authors]
    posts[20] = (posts[20][0], None, posts[20][2])
    posts[30] = (*posts[30][:2], "no time")
    for k in (20, 30):
        del times[posts[k][0]]
    root_of = {}
    for p in links:
        root = p
        while root in links:
            root = links[root]
        root_of[p] = root
    source = _sources(times, authors, root_of, follows)
    downstream = collections.Counter()
    for retweet in source:
        above = source[retweet]
        while above is not None:
            downstream[above] += 1
            above = source.get(above)
    expected = {(p, root_of[p], authors[p], s, authors.get(s), downstream[p]) for p, s in source.items()}

    post_rows = spark.createDataFrame(posts, "post_id long, account_id long, created_at string")
    roots = network.retweet_cascade_roots(
        post_rows, spark.createDataFrame([*links.items()] * 2, "retweet_id long, original_id long")
    )
    found = attribution.retweet_attribution(roots, post_rows, spark.createDataFrame([*follows] * 2, FOLLOWS)).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert max(downstream.values()) > 3


def test_languages_are_scored_as_if_alone(spark, data_root):
    folder = f"{data_root}/sf0.01"
    graph, languages = read_graph(spark, folder), read_table(spark, folder, "post_languages")
    window = TopicWindow(days=30)
    found = collections.defaultdict(set)
    for row in language_scores(graph, languages, window).collect():
        found[row.lang].add((row.account_id, row.active_type, round(row.activity, 6)))
    known = [r.lang for r in languages.where("lang is not null").groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    assert set(found) <= set(known)
    for lang in known[:2]:
        own = graph.with_tables(posts=graph.posts.join(languages.where(F.col("lang") == lang), "post_id", "left_semi"))
        alone = scoring.classified_accounts(own, window).collect()
        assert found[lang] == {(r.account_id, r.active_type, round(r.activity, 6)) for r in alone} and alone
