"""Prefix tries, clusters and shards against plain versions on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import heapq
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from echoscope.llm import conversation_trie as tries
from echoscope.llm.node_slots import NodeSlots
from echoscope.llm.plane_clusters import cluster_vectors, pack_planes, plane_products, unpack_planes
from echoscope.llm.sharding import shard_texts

TURNS = "conv_id long, turn int, role string, text string, node string, depth int, bytes int"
VECTORS = "vec_id long, embedding array<double>, cluster string, norm int, planes int"
CENTROID_COLS = ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def _turns(seed: int = 3) -> list[tuple]:
    """Made-up chat turns: shared beginnings, copies, gaps in the ids, nulls and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv in [*range(60), 71, 72, 74, 998, 1001, -3, -8]:
        if conv % 13 == 5:
            continue
        for turn in range(rng.choice([1, 2, 3, 5, 9, 12])):
            text = rng.choice(["hi", "yes", "é", "", None]) if turn < 3 else f"{rng.randrange(4)}"
            rows.append((conv, turn or None, rng.choice(["user", None]) if turn % 2 else "user", text))
    rows += [(20, turn, "user", f"{turn % 7}") for turn in range(20, 150)]
    rows += [(conv, turn, "user", f"{turn}") for conv in range(2000, 2040, 5) for turn in range(4)]
    rows += [(2003, 0, "user", "0")] * 3
    rng.shuffle(rows)
    return rows


def _nodes(rows: list[tuple]) -> set[tuple]:
    turns = collections.defaultdict(list)
    for conv, turn, role, text in rows:
        turns[conv].append((turn is not None, turn, role or "", text or ""))
    turns = {conv: [(role, text) for *_, role, text in sorted(own, key=lambda t: (t[0], t[1] or 0))] for conv, own in turns.items()}
    members = collections.defaultdict(list)
    for conv, own in turns.items():
        h = zlib.crc32(str(conv).encode()) % 9
        rebuilt = turns.get(conv - int(math.fmod(conv, 5)), [])[:h] + own[h:]
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append((conv, d == len(rebuilt)))
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(own)[0],
            len(node),
            min(members[node[:-1]])[0] if node else None,
            len(own),
            children[node],
            leaves[node],
            saved[node],
            hashlib.sha256(",".join(str(c) for c, ends in sorted(own) if ends).encode()).hexdigest(),
        )
        for node, own in members.items()
    }


def test_trie_matches_whole_sequences(spark):
    rows = _turns()
    # Equal turns of one conversation are ordered by content hash; here they are copies.
    turns = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], TURNS).repartition(5)
    found = [tuple(row) for row in tries.conversation_trie(turns).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _nodes(rows)


def test_parts_of_a_long_conversation_pass_their_sums_on(monkeypatch):
    monkeypatch.setattr(tries, "LEVELS", 4)
    monkeypatch.setattr(tries, "TABLE_ROWS", 5)
    rng = random.Random(1)
    paths = {conv: [0] + [rng.randrange(2) for _ in range(rng.randrange(1, 30))] for conv in range(12)}
    key = lambda conv, d: hashlib.md5(str(paths[conv][: d + 1]).encode()).digest()
    first = {}
    rows = []
    for conv, path in paths.items():
        for d in reversed(range(len(path))):
            value = rng.randrange(100) if first.setdefault(key(conv, d), conv) == conv else 0
            rows.append((conv, d, key(conv, d), key(conv, d - 1) if d else None, 1, value))
            rows.append((*rows[-1][:4], 0, 0))
    expected = collections.Counter()
    for conv, d, _, _, _, value in rows:
        for above in range(d + 1):
            expected[key(conv, above)] += value
    fields = ["conv_id", "depth", "node", "parent", "n_leaves", "saved_tokens"]
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    table = pa.table([pa.array(list(c), k) for c, k in zip(zip(*rows), kinds)], fields)
    sums = collections.Counter()
    for part in tries._accumulate(iter(table.to_batches(max_chunksize=7))):
        for node, value in zip(part["node"].to_pylist(), part["saved_tokens"].to_pylist()):
            sums[node] += value
    assert {k: v for k, v in sums.items() if v} == {k: v for k, v in expected.items() if v}


def test_slots_are_dense_and_unknown_digests_have_none():
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 2**63, (5000, 2), np.uint64)
    digests[100:200, 0] = digests[0, 0]
    slots = NodeSlots(np.concatenate([digests, digests[:50]]))
    assert sorted(slots.find(digests)) == list(range(len(digests))) == list(range(len(slots)))
    assert (slots.find(digests + np.uint64(1)) == -1).all()
    assert (NodeSlots(digests[:0]).find(digests[:3]) == -1).all()


def test_an_empty_table_has_no_nodes_clusters_or_shards(spark, no_texts):
    assert tries.conversation_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    assert shard_texts(no_texts).count() == 0


def test_plane_products_are_dot_products():
    rng = np.random.default_rng(2)
    for most in (1, 2, 50, 1 << 20):
        one, other = (rng.integers(-most, most, (n, 64)) for n in (9, 4))
        assert (unpack_planes(pack_planes(one)) == one).all()
        assert (plane_products(pack_planes(one), pack_planes(other)) == one @ other.T).all()


def _clusters(rows, n_clusters, rounds):
    kept = [
        (key, [math.floor(64 * x) for x in v])
        for key, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in kept[:n_clusters]]

    def assign():
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in distances]

    for _ in range(rounds):
        own = collections.defaultdict(list)
        for (k, _), (_, v) in zip(assign(), kept):
            own[k].append(v)
        for k, vs in own.items():
            centroids[k] = [sum(column) // len(vs) for column in zip(*vs)]
    found = assign()
    inertia = collections.Counter()
    for k, d in found:
        inertia[k] += d
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(key, k, d, inertia[k], sum(inertia.values()), digests[k]) for (key, _), (k, d) in zip(kept, found)]


@pytest.mark.parametrize(("n_rows", "scale"), [(300, 0.3), (10, 0.3), (80, 900.0)])
def test_clusters_match_plain_k_means(spark, n_rows, scale):
    rng = random.Random(n_rows)
    rows = [(k, [rng.gauss(k % 5 / 9, 1) * scale for _ in range(64)]) for k in range(n_rows)]
    rows += [(n_rows + k, rows[0][1]) for k in range(40 if n_rows > 10 else 0)]  # one common vector
    odd = [None, [], [0.1] * 63, [0.1] * 65, [None] * 64, [0.1] * 63 + [math.nan], [math.inf] * 64, [0.1] * 63 + [None]]
    rows += [(9000 + k, v) for k, v in enumerate(odd)]
    vectors = spark.createDataFrame([(*row, "x", 1, 2) for row in rows], VECTORS).repartition(3)
    found = cluster_vectors(vectors).select(*CENTROID_COLS).collect()
    assert sorted(map(tuple, found)) == sorted(_clusters(rows, 16, 3))


def test_shards_balance_whole_groups(texts, rows):
    found = {row.doc_id: row for row in shard_texts(texts, 4).collect()}
    raw = {key: (text or "").encode() for key, text, *_ in rows}
    assert {k: (r.size, r.text_crc32, r.law, r.grown_shard) for k, r in found.items()} == {
        k: (len(t) + 1, zlib.crc32(t), "bytes", None) for k, t in raw.items()
    }
    shard_of = {}
    assert all(shard_of.setdefault(raw[k], r.shard) == r.shard for k, r in found.items())
    slots = collections.defaultdict(list)
    for r in found.values():
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    groups = collections.Counter()
    for text in raw.values():
        groups[text] += len(text) + 1
    heap = [0] * 4
    for size in sorted(groups.values(), reverse=True):
        heapq.heapreplace(heap, heap[0] + size)
    loads = collections.Counter()
    for r in found.values():
        loads[r.shard] += r.size
    assert sorted(loads.values()) == pytest.approx(sorted(heap), abs=sum(heap) / 1000)


def test_repeated_rows_stay_together_and_count_each_time(texts, rows):
    twice = shard_texts(texts.union(texts), 3).collect()
    assert len(twice) == 2 * len(rows)
    assert len({(r.shard, r.slot) for r in twice}) == len(twice)
