"""Cores, triangles, communities, distant audiences and cascades against brute force."""

from __future__ import annotations

import collections
import itertools
import random

import pytest

from echoscope.operators import circles, cores, network, spread
from echoscope.operators.components import stored
from echoscope.sources.graph import SCHEMAS, read_graph


def _neighbours(pairs):
    found = collections.defaultdict(set)
    for a, b in pairs:
        found[a].add(b)
        found[b].add(a)
    return found


def _graph():
    """Chains and trees off cycles, cliques in a ring, a star, and random links."""
    rng = random.Random(6)
    pairs = {(k, k + 1) for k in range(300)}  # a chain
    pairs |= {(k, k + 1) for k in range(400, 520)} | {(400, 520)}  # a cycle
    pairs |= {(450, 1000)} | {(k, k + 1) for k in range(1000, 1100)}  # a tail off the cycle
    pairs |= {(460, 1200), (1200, 1201), (1201, 470)}  # a detour between two of its accounts
    for at in (2000, 2100):
        pairs |= set(itertools.combinations(range(at, at + 7), 2))
    pairs |= {(2000, 2050), (2050, 2060), (2060, 2100)}  # a bridge between cliques
    pairs |= {(3000, k) for k in range(3001, 3200)}  # a star
    pairs |= {(rng.randrange(4000, 4060), rng.randrange(4000, 4060)) for _ in range(300)}
    return sorted({(min(p), max(p)) for p in pairs if p[0] != p[1]})


def _cores(neighbours):
    left = {v: set(n) for v, n in neighbours.items()}
    found, k = {}, 0
    while left:
        k += 1
        while low := [v for v, n in left.items() if len(n) < k]:
            for v in low:
                found[v] = k - 1
                for n in left.pop(v):
                    if n in left:
                        left[n].discard(v)
    return found


def test_core_numbers_equal_peeling_also_on_long_chains(spark):
    pairs = _graph()
    neighbours = _neighbours(pairs)
    found = cores.core_numbers(spark.createDataFrame(pairs, "a long, b long")).collect()
    expected = _cores(neighbours)
    assert {r.account_id: (r.n_neighbours, r.core_number) for r in found} == {
        v: (len(n), expected[v]) for v, n in neighbours.items()
    }
    assert len(found) == len(neighbours)


def test_triangles_equal_brute_force(spark):
    pairs = _graph()
    neighbours = _neighbours(pairs)
    found = {r.account_id: tuple(r)[1:] for r in cores.triangle_counts(spark.createDataFrame(pairs, "a long, b long")).collect()}
    for v, own in neighbours.items():
        n = sum(b in neighbours[a] for a, b in itertools.combinations(sorted(own), 2))
        pairs_of_own = len(own) * (len(own) - 1) / 2
        assert found[v] == (len(own), n, pytest.approx(n / pairs_of_own) if pairs_of_own else None)
    assert len(found) == len(neighbours) and sum(n for _, n, _ in found.values()) % 3 == 0


def test_pairs_of_neighbours_are_tried_once_for_all_three_accounts(spark):
    found = cores.triangle_counts(spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long"))
    # Neighbours of one account, the pair that closes them, and the accounts without triangles.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 3
    assert {tuple(row) for row in found.collect()} == {(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 2, 1, 1.0)}


def test_triangles_of_odd_pairs(spark):
    # Made up: pairs the other way round, one that comes twice, one with itself, and missing ends.
    pairs = [(3, 1), (2, 1), (2, 3), (2, 3), (4, 4), (4, 1), (None, 1), (2, None), (None, None), (7, 8)]
    found = cores.triangle_counts(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.account_id: (r.n_neighbours, r.n_triangles) for r in found} == {
        None: (4, 0), 1: (4, 3), 2: (4, 2), 3: (3, 2), 4: (3, 2), 7: (1, 0), 8: (1, 0),
    }


def test_repeated_and_reversed_links_are_one_pair(spark):
    posts = spark.createDataFrame([(k, k % 3) for k in range(6)], "post_id long, account_id long")
    links = spark.createDataFrame([(0, 1), (0, 1), (4, 3), (2, 5), (3, 7)], "retweet_id long, original_id long")
    assert [tuple(r) for r in cores.neighbour_pairs(posts, links).collect()] == [(0, 1)]


def _modularity(pairs, group):
    m = sum(pairs.values())
    inside, total = collections.Counter(), collections.Counter()
    for (a, b), w in pairs.items():
        inside[group[a]] += w * (group[a] == group[b])
        total[group[a]] += w
        total[group[b]] += w
    return sum(inside[g] / m - (total[g] / (2 * m)) ** 2 for g in total)


def _sequential_louvain(pairs):
    """One account at a time, then communities as nodes, until nothing pays."""
    members = {v: v for pair in pairs for v in pair}
    level = dict(pairs)
    while True:
        near = collections.defaultdict(collections.Counter)
        strength = collections.Counter()
        for (a, b), w in level.items():
            near[a][b] += w
            near[b][a] += w
            strength[a] += w
            strength[b] += w
        m2 = sum(strength.values())
        group = {v: v for v in strength}
        total = collections.Counter(strength)
        moved_ever, moved = False, True
        while moved:
            moved = False
            for v in sorted(group):
                weights = collections.Counter()
                for n, w in near[v].items():
                    if n != v:
                        weights[group[n]] += w
                home = group[v]
                total[home] -= strength[v]
                best = max([home, *weights], key=lambda g: (weights[g] - strength[v] * total[g] / m2, g == home))
                total[best] += strength[v]
                if best != home:
                    group[v], moved, moved_ever = best, True, True
        members = {v: group[g] for v, g in members.items()}
        if not moved_ever:
            return members
        merged = collections.Counter()
        for (a, b), w in level.items():
            merged[tuple(sorted((group[a], group[b])))] += w
        level = merged


def _check_communities(spark, pairs):
    rows = [(a, b, w) for (a, b), w in pairs.items()]
    found = circles.modularity_communities(spark.createDataFrame(rows, "a long, b long, weight long")).collect()
    group = {r.account_id: r.community_id for r in found}
    assert len(found) == len(group) == len({v for pair in pairs for v in pair})
    own = collections.defaultdict(set)
    for v, g in group.items():
        own[g].add(v)
    neighbours = _neighbours(pairs)
    for g, accounts in own.items():
        assert g == min(accounts)
        reached, waiting = {g}, [g]
        while waiting:
            new = neighbours[waiting.pop()] & accounts - reached
            reached |= new
            waiting += new
        assert reached == accounts
    assert all(r.community_size == len(own[r.community_id]) for r in found)
    assert _modularity(pairs, group) >= 0.9 * _modularity(pairs, _sequential_louvain(pairs))
    return group


def test_planted_groups_are_found(spark):
    rng = random.Random(3)
    pairs = collections.Counter()
    for _ in range(9000):
        a, b = rng.randrange(200), rng.randrange(200)
        if a != b and (a // 25 == b // 25 or rng.random() < 0.02):
            pairs[min(a, b), max(a, b)] += 1
    group = _check_communities(spark, pairs)
    assert len({(v // 25, g) for v, g in group.items()}) == 8


def test_communities_of_the_retweet_graph_come_close_to_the_sequential_method(spark, data_root):
    graph = read_graph(spark, f"{data_root}/sf0.01")
    rows = circles.weighted_pairs(graph.posts, graph.post_retweets).collect()
    _check_communities(spark, {(r.a, r.b): r.weight for r in rows})


def test_no_links_give_no_rows(spark):
    none = spark.createDataFrame([], "a long, b long, weight long")
    posts = spark.createDataFrame([], SCHEMAS["posts"])
    links = spark.createDataFrame([], SCHEMAS["post_retweets"])
    assert circles.modularity_communities(none).count() == 0
    assert cores.core_numbers(none.select("a", "b")).count() == 0
    assert cores.triangle_counts(none.select("a", "b")).count() == 0
    assert spread.step_audience(posts, links).count() == 0
    assert spread.cascade_virality(network.retweet_cascade_roots(posts, links), links).count() == 0


def test_step_audiences_lie_near_exact_counts(spark, data_root):
    graph = read_graph(spark, f"{data_root}/sf0.01")
    arcs = network.account_arcs(graph.posts, graph.post_retweets).collect()
    retweeters = collections.defaultdict(set)
    for arc in arcs:
        retweeters[arc.dst].add(arc.src)
    found = {(r.account_id, r.steps): r.est_accounts for r in spread.step_audience(graph.posts, graph.post_retweets).collect()}
    assert len(found) == 3 * len(retweeters)
    for account in list(retweeters):
        reached = {account}
        for step in (1, 2, 3):
            reached |= {src for own in list(reached) for src in retweeters.get(own, ())}
            exact = len(reached) - 1
            assert abs(found[account, step] - exact) <= max(2, 0.1 * exact)


def test_virality_is_the_mean_distance_between_posts(spark):
    rng = random.Random(8)
    parent = {100 + k: 1 for k in range(6)}  # all direct
    parent |= {200 + k: 199 + k for k in range(1, 40)}  # one chain, its root is 200
    for k in range(1, 60):
        parent[300 + k] = 300 + rng.randrange(max(0, k - 9), k)
    parent |= {900: 901, 901: 900, 902: 900}  # a loop has no root
    links = spark.createDataFrame([*parent.items(), *list(parent.items())[:9]], "retweet_id long, original_id long")
    posts = spark.createDataFrame([(1, 5)], "post_id long, account_id long")
    found = spread.cascade_virality(network.retweet_cascade_roots(posts, links), links).collect()

    def path(v):
        return [v, *(path(parent[v]) if v in parent else [])]

    trees = collections.defaultdict(dict)
    for v in [v for v in parent if v < 900]:
        own = path(v)
        trees[own[-1]].update({v: own, own[-1]: own[-1:]})
    expected = {}
    for root, tree in trees.items():
        distances = [
            len(a) + len(b) - 2 * len(set(a) & set(b)) for a, b in itertools.combinations(tree.values(), 2)
        ]
        expected[root] = (len(tree), pytest.approx(sum(distances) / len(distances)))
    assert {r.root_id: tuple(r)[1:] for r in found} == expected


def test_rounds_of_core_numbers_broadcast_no_nodes(spark, capsys):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1)], "a long, b long, n long")
    cores._without_nodes(edges, spark.createDataFrame([(1,)], "node long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_sketches_are_written_once_for_each_step(spark, monkeypatch):
    written = []

    def count_and_store(rows, label):
        written.append(label)
        return stored(rows, label)

    monkeypatch.setattr(spread, "stored", count_and_store)
    posts = spark.createDataFrame([(1, 10), (2, 20), (3, 30)], "post_id long, account_id long")
    retweets = spark.createDataFrame([(2, 1), (3, 2)], "retweet_id long, original_id long")
    found = spread.step_audience(posts, retweets, 2)
    assert {(r.account_id, r.steps, round(r.est_accounts)) for r in found.collect()} == {(10, 1, 1), (10, 2, 2), (20, 1, 1), (20, 2, 1)}
    assert written.count("reached-accounts") == 3
