"""The prefix trie of conversations: what their shared beginnings save when each is processed once.

A node is a distinct sequence of first turns, known by a 128-bit digest. Whole subtrees can hold a large
part of all conversations, so tasks never need one: a task takes any conversations with all their
prefixes, gives each prefix a slot, puts every node's own value where the node's first conversation is,
and adds values up towards the root. What tasks find for the same node is summed by Spark.

Work is cut by conversation and, within one, by ``LEVELS`` turns at a time; no step holds more of a
conversation than that.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoscope.llm.node_slots import NodeSlots
from echoscope.operators.components import stored

FAMILY = 5  # conversations in a row that may share the first one's beginning
MOST_LENT = 8  # turns
LEVELS = 4096
TABLE_ROWS = 500_000
END_BITS = 12  # ids that differ in these only are written into one string before hashing
ROOT = bytes(16)
PATH_FIELDS = ["conv_id", "depth", "node", "parent", "bytes", "ends"]
PATH_SCHEMA = "conv_id long, depth long, node binary, parent binary, bytes long, ends boolean"
SUM_FIELDS = ["node", "n_leaves", "saved_tokens"]
SUM_SCHEMA = "node binary, n_leaves long, saved_tokens long"


def lent_turns(conv_id: int) -> int:
    """How many first turns a conversation takes from the first one of its family."""
    return zlib.crc32(str(conv_id).encode()) % (MOST_LENT + 1)


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All prefixes of all rebuilt conversations, from turns ordered by family, first conversation first."""
    family = conv = None
    lent: list[tuple[bytes, int]] = []
    last = None  # the latest prefix, held back until it is known whether the conversation ends there
    position = borrowed = depth = 0
    node = ROOT
    found: list[tuple] = []

    def step(turn: bytes, size: int) -> None:
        nonlocal node, depth, last
        found.append((*last, False))
        parent, node = node, hashlib.blake2b(node + turn, digest_size=16).digest()
        depth += 1
        last = (conv, depth, node, parent, size)

    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("family", "conv_id", "turn_key", "bytes"))
        for own_family, own_conv, turn, size in zip(*columns, strict=True):
            if own_conv != conv:
                if last is not None:
                    found.append((*last, True))
                if own_family != family:
                    family, lent = own_family, []
                conv, position, depth, node = own_conv, 0, 0, ROOT
                borrowed = lent_turns(conv) if conv != family else 0
                last = (conv, 0, ROOT, None, 0)
                for other in lent[:borrowed]:
                    step(*other)
            position += 1
            if conv == family and position <= MOST_LENT:
                lent.append((turn, size))
            if position > borrowed:
                step(turn, size)
        if found:
            yield _path_rows(found)
            found.clear()
    if last is not None:
        yield _path_rows([(*last, True)])


def _path_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, PATH_FIELDS)


def prefixes(turns: DataFrame) -> DataFrame:
    """One row for each prefix of each rebuilt conversation, the empty one included."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    keyed = turns.where("conv_id is not null").select(
        family.alias("family"),
        "conv_id",
        "turn",
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn_key"),
        F.octet_length(text).cast("long").alias("bytes"),
    )
    order = [F.col("family"), F.col("conv_id") != F.col("family"), F.col("conv_id"), F.asc_nulls_first("turn"), F.col("turn_key")]
    sorted_turns = keyed.repartition("family").sortWithinPartitions(*order).drop("turn")
    return sorted_turns.mapInArrow(_rebuild, PATH_SCHEMA)


def _digests(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.fill_null(ROOT).to_pylist()), np.uint64).reshape(-1, 2)


def _subtree_sums(rows: pa.Table) -> pa.RecordBatch:
    """What the rows' values add up to at each of their nodes and at those above."""
    nodes, depth = _digests(rows["node"].combine_chunks()), rows["depth"].to_numpy()
    slots = NodeSlots(nodes)
    at = slots.find(nodes)
    sums = np.zeros((2, len(slots)), np.int64)
    np.add.at(sums[0], at, rows["n_leaves"].to_numpy())
    np.add.at(sums[1], at, rows["saved_tokens"].to_numpy())
    levels, parents = np.zeros(len(slots), np.int64), np.full(len(slots), -1, np.int64)
    levels[at] = depth
    linked = depth % LEVELS != 0  # rows above belong to another part of the work
    parents[at[linked]] = slots.find(_digests(rows["parent"].combine_chunks())[linked])
    order = np.argsort(-levels, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(levels[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(sums[0], parents[level], sums[0, level])
        np.add.at(sums[1], parents[level], sums[1, level])
    keys = pa.array([row.tobytes() for row in slots.digests], pa.binary())
    return pa.RecordBatch.from_arrays([keys, sums[0], sums[1]], SUM_FIELDS)


def _carried(rows: pa.Table, carry: tuple) -> tuple[pa.Table, tuple]:
    """Let each part of a conversation pass its own values on to the part above it.

    Rows are ordered by conversation, deepest first, and may repeat a depth. ``carry`` is the row before:
    its conversation, its depth, and the sum of that conversation's values so far.
    """
    conv, depth = rows["conv_id"].to_numpy(), rows["depth"].to_numpy()
    values = np.stack([rows["n_leaves"].to_numpy(), rows["saved_tokens"].to_numpy()])
    before = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(values, axis=1)], axis=1)
    starts = np.flatnonzero(np.concatenate(([True], conv[1:] != conv[:-1])))
    first = np.repeat(starts, np.diff(np.append(starts, len(conv))))
    own = before[:, :-1] - before[:, first]
    total = before[:, -1] - before[:, starts[-1]]
    if carry[0] == conv[0]:
        own[:, first == 0] += carry[2][:, None]
        total = total + carry[2] * (starts[-1] == 0)
    new_depth = np.ones(len(conv), bool)
    new_depth[1:] = (conv[1:] != conv[:-1]) | (depth[1:] != depth[:-1])
    new_depth[0] = (conv[0], depth[0]) != carry[:2]
    below = np.where(new_depth & ((depth + 1) % LEVELS == 0), own, 0)
    columns = [rows["node"], rows["parent"], rows["depth"], values[0] + below[0], values[1] + below[1]]
    return pa.table(columns, ["node", "parent", "depth", "n_leaves", "saved_tokens"]), (conv[-1], depth[-1], total)


def _accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[pa.Table] = []
    carry = (None, None, None)
    ended = None  # the conversation and part of the last row taken
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        part = np.stack([rows["conv_id"].to_numpy(), rows["depth"].to_numpy() // LEVELS])
        rows, carry = _carried(rows, carry)
        if sum(map(len, waiting)) >= TABLE_ROWS:
            # A part that goes on stays together with its beginning.
            new = (part != ended[:, None]).any(axis=0)
            cut = int(np.argmax(new)) if new.any() else len(rows)
            waiting.append(rows.slice(0, cut))
            if cut < len(rows):
                yield _subtree_sums(pa.concat_tables(waiting))
                waiting = []
            rows = rows.slice(cut)
        waiting.append(rows)
        ended = part[:, -1]
    if waiting:
        yield _subtree_sums(pa.concat_tables(waiting))


def subtree_sums(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes of each node's subtree.

    A node's own value stands in the row of its smallest conversation; the other rows of ``paths`` only
    tell which nodes lie above.
    """
    own = nodes.select(
        "conv_id",
        "depth",
        "node",
        "parent",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
    )
    zero = F.lit(0).cast("long")
    above = paths.select("conv_id", "depth", "node", "parent", zero.alias("n_leaves"), zero.alias("saved_tokens"))
    rows = above.union(own).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    return rows.mapInArrow(_accumulate, SUM_SCHEMA).groupBy("node").agg(*(F.sum(c).alias(c) for c in SUM_FIELDS[1:]))


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        found = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if own != node:
                if node is not None:
                    found.append((node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in found], pa.binary()), pa.array([d for _, d in found], pa.string())],
            ["node", "ends_sha256"],
        )
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids in ascending order.

    Ids are first joined into strings of at most ``2**END_BITS``, so the task that hashes a very
    common conversation reads few rows and holds one string at a time.
    """
    span = F.shiftright("conv_id", END_BITS)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    spans = paths.where("ends").groupBy("node", span.alias("span")).agg(ids.alias("ids"))
    return spans.repartition("node").sortWithinPartitions("node", "span").mapInArrow(_hash_ends, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The nodes of the trie of all rebuilt conversations, each named by its smallest conversation.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. Turns are taken in order, nulls
    first and equal ones by content; null roles and texts count as empty, repeated rows as turns of
    their own; rows with a null ``conv_id`` are left out. A conversation begins with up to eight turns of
    the first one in its family of five, which stand for a context that they share, and goes on with
    its own. ``saved_tokens`` is what a subtree saves, in bytes of text, if every node is processed once
    and not once for each conversation. No turns give no nodes.
    """
    paths = stored(prefixes(turns), "conversation-prefixes")
    distinct = paths.groupBy("node", "parent", "depth", "bytes").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")
    )
    children = distinct.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    nodes = distinct.join(children.withColumnRenamed("parent", "node"), "node", "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    named = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(subtree_sums(paths, nodes), "node").join(end_digests(paths), "node", "left")
    return found.join(named, "parent", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def share_conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of the ``conversations`` table."""
    return conversation_trie(spark.read.parquet(f"{folder}/conversations.parquet"))
