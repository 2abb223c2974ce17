"""Iterative graph algorithms and sketches against brute-force versions."""

from __future__ import annotations

import os

import numpy as np
import pytest

from echoscope.operators import network, sketches
from echoscope.operators.analysis_sql import _ARCS
from echoscope.sources.graph import SCHEMAS, read_graph
from sqlcheck import duckdb_rows


def _arcs(data_root, tables="sf0.01"):
    _, rows = duckdb_rows(_ARCS + "SELECT src, dst, weight FROM arcs", os.path.join(data_root, tables))
    return rows


def _dense_pagerank(arcs, damping=0.85):
    nodes = sorted({a for a, _, _ in arcs} | {b for _, b, _ in arcs})
    index = {n: i for i, n in enumerate(nodes)}
    out = {}
    for src, _, w in arcs:
        out[src] = out.get(src, 0) + w
    n = len(nodes)
    rank = np.full(n, 1.0 / n)
    for _ in range(5000):
        flow = np.zeros(n)
        for src, dst, w in arcs:
            flow[index[dst]] += rank[index[src]] * w / out[src]
        dangling = sum(rank[index[x]] for x in nodes if x not in out)
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.max(np.abs(new - rank) / new) < 1e-15:
            rank = new
            break
        rank = new
    return {x: rank[index[x]] for x in nodes}


def _components(arcs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for src, dst, _ in arcs:
        a, b = find(src), find(dst)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(m), len(m)) for m in groups.values() for x in m}


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_graph(spark, os.path.join(data_root, "sf0.001"))


def test_a_pagerank_round_moves_the_ranks_once(spark, sample, monkeypatch):
    kept = []
    frame = type(sample.posts)
    checkpoint = frame.checkpoint

    def note_and_store(rows, *args, **kwargs):
        found = checkpoint(rows, *args, **kwargs)
        kept.append(rows)
        return found

    monkeypatch.setattr(frame, "checkpoint", note_and_store)
    network.retweet_pagerank(sample.posts, sample.post_retweets)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kept[-1].select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ReusedExchange" in plan


def test_pagerank_matches_dense_power_iteration(spark, data_root, sample):
    expected = _dense_pagerank(_arcs(data_root, "sf0.001"))
    got = {r.account_id: r.rank for r in network.retweet_pagerank(sample.posts, sample.post_retweets).collect()}
    assert set(got) == set(expected)
    assert max(abs(got[k] - v) / v for k, v in expected.items()) < 1e-6
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_components_match_union_find(spark, data_root):
    g = read_graph(spark, os.path.join(data_root, "sf0.01"))
    expected = _components(_arcs(data_root))
    got = {
        r.account_id: (r.component_id, r.component_size)
        for r in network.retweet_communities(g.posts, g.post_retweets).collect()
    }
    assert got == expected


def test_long_chains_end_next_to_a_loop(spark):
    # Made-up links: a chain down to post 0, which isn't stored, a loop, and a tail into the loop.
    links = [(k, k - 1) for k in range(1, 150)] + [(1000, 1001), (1001, 1000)] + [(k, k - 1) for k in range(1002, 1040)]
    posts = spark.createDataFrame([(k,) for k, _ in links], "post_id long")
    found = network.retweet_cascade_roots(posts, spark.createDataFrame(links, "retweet_id long, original_id long")).collect()
    expected = {(k, 0, k, False) if k < 1000 else (k, None, None, False) for k, _ in links}
    assert {tuple(r) for r in found} == expected and len(found) == len(links)


def test_cascade_roots_on_chains_and_loops(spark):
    # Made-up posts and links: a chain 4 -> 3 -> 2 -> 1, a loop 10 -> 11 -> 12 -> 10 with a
    # tail 13 -> 10, a retweet of a deleted post 21 -> 99, and a repeated link.
    posts = spark.createDataFrame(
        [(p, p * 10, "2026-11-01T00:00:00Z", p != 1, 0, 0, 0, None) for p in [1, 2, 3, 4, 10, 11, 12, 13, 21]],
        SCHEMAS["posts"],
    )
    links = spark.createDataFrame(
        [(2, 1), (3, 2), (4, 3), (4, 3), (10, 11), (11, 12), (12, 10), (13, 10), (21, 99)],
        SCHEMAS["post_retweets"],
    )
    roots = {r.retweet_id: (r.root_id, r.depth, r.root_exists) for r in network.retweet_cascade_roots(posts, links).collect()}
    assert roots == {
        2: (1, 1, True),
        3: (1, 2, True),
        4: (1, 3, True),
        10: (None, None, False),
        11: (None, None, False),
        12: (None, None, False),
        13: (None, None, False),
        21: (99, 1, False),
    }
    sizes = {r.root_id: r.asDict() for r in network.cascade_sizes(network.retweet_cascade_roots(posts, links), posts).collect()}
    assert sizes[1]["n_retweets"] == 3 and sizes[1]["max_depth"] == 3 and sizes[1]["n_accounts"] == 3
    assert sizes[1]["root_account_id"] == 10
    assert sizes[99]["root_account_id"] is None


def test_distinct_count_sketches_stay_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    g = read_graph(spark, folder)
    _, exact = duckdb_rows(
        _ARCS + "SELECT dst, count(*) FROM arcs GROUP BY dst", folder
    )
    exact = dict(exact)
    est = {r.account_id: r.est_retweeters for r in network.approx_distinct_retweeters(g.posts, g.post_retweets).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - v) <= max(0.05 * v, 2) for k, v in exact.items())
    _, audience = duckdb_rows(
        "SELECT pd.definition_id, count(DISTINCT p.account_id) FROM post_definitions pd "
        "JOIN posts p USING (post_id) WHERE p.account_id IS NOT NULL GROUP BY 1",
        folder,
    )
    audience = dict(audience)
    est = {r.definition_id: r.est_authors for r in sketches.approx_keyword_audience(g.posts, g.post_definitions).collect()}
    assert set(est) == set(audience)
    assert all(abs(est[k] - v) <= max(0.03 * v, 2) for k, v in audience.items())


def test_heavy_hitter_topics(spark, data_root):
    folder = os.path.join(data_root, "odd")
    g = read_graph(spark, folder)
    _, shares = duckdb_rows(
        "WITH l AS (SELECT DISTINCT post_id, definition_id FROM post_definitions) "
        "SELECT definition_id, count(*) / (SELECT count(*) FROM l) FROM l GROUP BY 1",
        folder,
    )
    shares = dict(shares)
    top = {r.definition_id: r.est_share for r in sketches.approx_top_keywords(g.post_definitions).collect()}
    assert all(k in top for k, v in shares.items() if v >= 0.01)
    assert all(shares[k] >= 0.005 for k in top)
    assert all(abs(top[k] - shares[k]) <= 0.001 for k in top)


def test_activity_quantiles_are_population_values(spark, data_root):
    from echoscope.operators.scoring import population, with_activity
    from echoscope.runs import TopicWindow

    g = read_graph(spark, os.path.join(data_root, "sf0.01"))
    window = TopicWindow(days=30)
    values = sorted(r.activity for r in with_activity(population(g, window)).collect())
    n = len(values)
    for row in sketches.approx_activity_quantiles(g, window).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.activity]
        # ties placed most favourably: some rank of the value lies in the allowed band
        assert ranks and min(ranks) <= n * (row.p + 0.01) and max(ranks) >= n * (row.p - 0.01)
