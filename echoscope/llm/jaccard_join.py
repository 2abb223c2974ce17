"""Near-duplicate texts by the Jaccard similarity of their word shingles, exactly.

Two sets that are similar enough share a member of their prefixes: the first few shingles of each,
in one order for all texts. Shingles that fewer distinct sets have come first, so most of a prefix meets
nothing, and unrelated texts rarely meet at all. Only a share of all shingles, chosen by hash and a
half larger than a prefix, is counted for this; the others follow in the order of their hashes. Those that
stand out in a rough count of all texts, as in a family of thousands of near copies, come last, so that
members with too many changes of their own don't meet in what they share.

The join works on groups. Copies (equal sets) are one class; classes with the same prefix and size are
one group. Group pairs that share a prefix shingle are filtered by size and by where the shingle
stands, then expanded into members, whose whole sets are compared.

What is asked for is which texts hang together, so the join first links every group to one leader
among those it meets. In a family of thousands of near copies this connects nearly all of them
with one comparison each. Only pairs that are not connected yet are then compared, all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoscope.llm.shingles import shingle_sets
from echoscope.llm.tallies import TABLE_SCHEMA, sum_tables, table_slices
from echoscope.llm.texts import read_documents, scramble, text_parts
from echoscope.operators.components import connected_components, stored

PART_BYTES = 500_000  # of text at once: a word becomes several 8-byte numbers
CELLS = 1 << 20
FILTER_CELLS = 1 << 22
SPREAD = 256  # parts that a set is counted in
COUNTED_SHARE = 1.5  # of a prefix's share of all shingles
PROFILE_SCHEMA = "doc_id long, n_shingles long, set_key binary, n_counted long, shingles array<long>, spread binary, parity array<long>"


def shingle_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How far the shingles of each hash cell stand out by their number of texts, in steps; 0 if they don't.

    The table has a fixed size, and only the order of shingles depends on it, so a rare shingle in a
    busy cell costs time but loses no pair.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for _, data, offsets in text_parts(batches, part_bytes=PART_BYTES):
            sets = shingle_sets(data, offsets, width)
            cells += np.bincount(np.concatenate(sets) & np.uint64(CELLS - 1), minlength=CELLS)
        yield from table_slices(np.minimum(cells, 2**31 - 1).astype(np.int32))

    counts = sum_tables(texts.select("text").mapInArrow(count, TABLE_SCHEMA), (CELLS,))
    usual = counts.mean() + 4 * np.sqrt(counts.mean()) + 8
    return np.minimum(4 * np.log2(np.maximum(counts / usual, 1)), 255).astype(np.uint8)


def _spread(shingles: np.ndarray) -> bytes:
    parts = np.bincount((shingles & np.uint64(SPREAD - 1)).astype(np.int64), minlength=SPREAD)
    return parts.astype(np.uint16 if len(shingles) < 65536 else np.uint32).tobytes()


def _spread_counts(spread: pa.Scalar) -> np.ndarray:
    raw = spread.as_buffer()
    return np.frombuffer(raw, np.uint16 if raw.size == 2 * SPREAD else np.uint32).astype(np.int64)


def _parity(spread: bytes) -> np.ndarray:
    """Which parts hold an odd number of shingles, as ``SPREAD`` bits."""
    counts = np.frombuffer(spread, np.uint16 if len(spread) == 2 * SPREAD else np.uint32)
    return np.packbits(counts & 1).view(np.int64)


def possible_pairs(profiles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that can be similar enough: no part has more in common than its smaller count.

    This drops nearly all unrelated texts at a small part of the cost of whole sets, and no others.
    """

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            possible = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                one, other = _spread_counts(one), _spread_counts(other)
                common = int(np.minimum(one, other).sum())
                possible.append(100 * common >= percent * (int(one.sum() + other.sum()) - common))
            yield batch.select(["a", "b"]).filter(pa.array(possible, pa.bool_()))

    spreads = profiles.where("n_shingles > 0").select("doc_id", "spread")
    both = pairs.select("a", "b").distinct().join(spreads.toDF("a", "one"), "a")
    both = both.join(spreads.toDF("b", "other"), "b").select("a", "b", "one", "other")
    return both.mapInArrow(bound, "a long, b long")


def profile_texts(texts: DataFrame, levels: np.ndarray, width: int, percent: int) -> DataFrame:
    """Size and digest of each text's shingle set, the shingles that can be in its prefix, and its spread.

    These are the ``n_counted`` shingles below a limit that is the same for all texts, and those that
    follow if the prefix is longer.
    """
    shared = texts.sparkSession.sparkContext.broadcast(levels)
    limit = np.uint64(min(COUNTED_SHARE * (1 - percent / 100), 1) * (2**64 - 2**12))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, offsets in text_parts(batches, part_bytes=PART_BYTES):
            sets = shingle_sets(data, offsets, width)
            counted, found = [], []
            for own in sets:
                level = shared.value[own & np.uint64(CELLS - 1)].astype(np.int16)
                level += (level > 0) | (own > limit)
                counted.append(int(np.count_nonzero(level == 0)))
                first = np.argsort(level, kind="stable")
                found.append(own[first[: max(counted[-1], prefix_size(len(own), percent))]])
            ends = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
            spreads = [_spread(own) for own in sets]
            parity = np.concatenate([_parity(spread) for spread in spreads])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").cast(pa.int64()),
                    np.array([len(x) for x in sets], np.int64),
                    pa.array([hashlib.blake2b(own.tobytes(), digest_size=16).digest() for own in sets], pa.binary()),
                    np.array(counted, np.int64),
                    pa.ListArray.from_arrays(ends, np.concatenate(found).view(np.int64)),
                    pa.array(spreads, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(parity) + 1, SPREAD // 64, dtype=np.int32), parity),
                ],
                ["doc_id", "n_shingles", "set_key", "n_counted", "shingles", "spread", "parity"],
            )

    return texts.select("doc_id", "text").mapInArrow(profile, PROFILE_SCHEMA)


def prefix_size(size: int, percent: int) -> int:
    """How many first shingles two similar sets can't both have without a common one."""
    return size - -(-percent * size // 100) + 1 if size else 0


def prefix_rows(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, doc_id, n_shingles, place)`` for prefix shingles that several sets have.

    ``place`` counts from 0 in the order of all texts. Shingles of a single set come before the others;
    they need no rows.
    """
    rows = sets.select("doc_id", F.posexplode("shingles").alias("at", "shingle"))
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    met = rows.join(counts, "shingle").join(sets.select("doc_id", "n_shingles", "n_counted"), "doc_id")
    # Shingles that were not counted keep their place among the hashes.
    counted = F.col("at") < F.col("n_counted")
    own = Window.partitionBy("doc_id", "n_shingles", "n_counted", counted)
    rank = F.row_number().over(own.orderBy("n_sets", "at"))
    alone = F.col("n_counted") - F.count("*").over(own)
    place = F.when(counted, alone + rank - 1).otherwise(F.col("at"))
    size = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    return met.select("shingle", "doc_id", "n_shingles", place.alias("place")).where(F.col("place") < size)


def group_heads(rows: DataFrame, percent: int) -> DataFrame:
    """``(doc_id, head)`` for sets whose whole prefix is in ``rows``: the first set with the same one."""
    size = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    prefixes = rows.groupBy("doc_id", "n_shingles").agg(F.array_sort(F.collect_list("shingle")).alias("prefix"))
    keyed = prefixes.where(F.size("prefix") == size).select("doc_id", F.md5(F.to_json(F.struct("n_shingles", "prefix"))).alias("key"))
    heads = keyed.groupBy("key").agg(F.min("doc_id").alias("head"))
    return keyed.join(heads, "key").select("doc_id", "head")


def _id_cells(ids: np.ndarray) -> np.ndarray:
    return (scramble(ids.astype(np.int64).view(np.uint64)) & np.uint64(FILTER_CELLS - 1)).astype(np.int64)


def wanted_cells(ids: DataFrame) -> np.ndarray:
    """Which hash cells have an id: a filter of fixed size that lets every wanted id pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(FILTER_CELLS // 32, np.int32)
        for batch in batches:
            found = np.unique(_id_cells(batch.column(0).to_numpy()))
            np.bitwise_or.at(cells.view(np.uint32), found >> 5, np.uint32(1) << (found & 31).astype(np.uint32))
        # One cell for each byte, so that adding up tasks can't carry into the next.
        yield from table_slices((cells.view(np.uint8) > 0).astype(np.int32))

    return sum_tables(ids.mapInArrow(count, TABLE_SCHEMA), (FILTER_CELLS // 8,)) > 0


def linked_pairs(
    texts: DataFrame, profiles: DataFrame, pairs: DataFrame, width: int, percent: int
) -> DataFrame:
    """The pairs (a, b) of ids whose whole shingle sets are similar enough.

    Texts that no pair asks for are mostly left where they are by a filter of fixed size; the join
    afterwards is exact.
    """
    pairs = stored(possible_pairs(profiles, pairs, percent), "candidate-pairs").distinct()
    wanted = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    passing = texts.sparkSession.sparkContext.broadcast(wanted_cells(wanted))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            passed = passing.value[_id_cells(ids.fill_null(0).to_numpy(zero_copy_only=False)) >> 3]
            batch = batch.filter(pa.array(passed & ids.is_valid().to_numpy(zero_copy_only=False)))
            for part, data, offsets in text_parts([batch], part_bytes=PART_BYTES):
                sets = [own.tobytes() for own in shingle_sets(data, offsets, width)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())],
                    ["doc_id", "shingles"],
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("one"), batch.column("other"), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                at = np.minimum(np.searchsorted(one, other), len(one) - 1)
                common = int(np.count_nonzero(one[at] == other))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    sets = texts.select("doc_id", "text").mapInArrow(read, "doc_id long, shingles binary")
    sets = stored(sets.join(wanted, "doc_id", "left_semi"), "shingle-sets")
    both = pairs.join(sets.toDF("a", "one"), "a").join(sets.toDF("b", "other"), "b")
    return both.select("a", "b", "one", "other").mapInArrow(compare, "a long, b long")


def _may_link(percent: int):
    """Whether two sets can be similar enough, by size and by the places of their first common shingle.

    What both have from that shingle on must reach the least overlap.
    """
    n, n_a = F.col("n_shingles"), F.col("n_shingles_a")
    rest = F.least(n_a - F.col("place_a"), n - F.col("place"))
    sizes_fit = (n * 100 >= n_a * percent) & (n_a * 100 >= n * percent)
    return sizes_fit & (rest * (100 + percent) >= (n_a + n) * percent)


def _few_differences(percent: int):
    """Whether two sets can be similar enough, by the parts of which one has an odd number and the other not.

    Each stands for a shingle that only one of them has. Blocks of several sets have no parity and pass.
    """
    parts = (F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("parity_a")[k])) for k in range(SPREAD // 64))
    differences = sum(parts, F.lit(0))
    allowed = (F.col("n_shingles") + F.col("n_shingles_a")) * (100 - percent)
    return F.coalesce(differences * (100 + percent) <= allowed, F.lit(True))


def shared_shingles(rows: DataFrame) -> DataFrame:
    """The rows ``(shingle, head, n_shingles, place)`` of shingles that two or more groups have."""
    met = rows.groupBy("shingle").agg(F.min("head").alias("low"), F.max("head").alias("high"))
    return rows.join(met.where("low < high").select("shingle"), "shingle")


def leader_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Each group's head with one leader that shares a prefix shingle and may be similar."""
    band = F.floor(F.log("n_shingles") / np.log(100 / percent)).cast("int")
    rows = rows.withColumn("band", band)
    leaders = rows.groupBy("shingle", "band").agg(F.min(F.struct("head", "n_shingles", "place")).alias("leader"))
    leaders = leaders.select("shingle", "band", "leader.*").toDF("shingle", "band", "head_a", "n_shingles_a", "place_a")
    met = rows.join(leaders, ["shingle", "band"]).where("head_a < head").where(_may_link(percent))
    return met.groupBy("head").agg(F.min("head_a").alias("leader")).toDF("a", "b")


def open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs of blocks in different components that may hold similar members.

    Every such pair has a block outside the largest component that meets at its shingle, so a family
    that is connected already is not paired with itself.
    """
    mixed = (
        rows.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("shingle")
    )
    rows = stored(rows.join(mixed, "shingle"), "open-shingles")
    most = (
        rows.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    small = rows.join(most, "shingle").where("component != largest")
    small = small.select("shingle", *(F.col(c).alias(f"{c}_a") for c in ("block", "component", "n_shingles", "place", "parity")))
    pairs = small.join(rows, "shingle").where(F.col("component_a") != F.col("component"))
    return pairs.where(_may_link(percent) & _few_differences(percent)).select("block_a", "block").distinct()


def near_duplicates(texts: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles`` and ``component_id``, the smallest linked id.

    Two texts link when their sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent``; ids are integers. Null texts and texts without words are linked with nothing, not
    even each other. Repeated rows give repeated results.
    """
    profiles = stored(profile_texts(texts, shingle_levels(texts, width), width, percent), "text-profiles")
    full = profiles.where("n_shingles > 0 and doc_id is not null").drop("spread", "parity")
    classes = stored(full.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "set-classes")
    sets = full.join(classes, ["set_key", "doc_id"], "left_semi").dropDuplicates(["doc_id", "set_key"])
    rows = stored(prefix_rows(sets, percent), "prefix-shingles")
    members = classes.select("doc_id").distinct().join(group_heads(rows, percent), "doc_id", "left")
    members = stored(members.select("doc_id", F.coalesce("head", "doc_id").alias("head")), "group-members")
    heads = members.where("doc_id = head").select("head")
    rows = rows.withColumnRenamed("doc_id", "head").join(heads, "head", "left_semi")
    rows = stored(shared_shingles(rows), "shared-shingles")
    within = members.where("doc_id > head").toDF("a", "b")
    links = stored(
        linked_pairs(texts, profiles, leader_pairs(rows, percent).union(within), width, percent),
        "leader-links",
    )

    # A block is what one component holds of a group.
    found = connected_components(links).toDF("doc_id", "component")
    members = members.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    blocks = members.groupBy("head", "component").agg(F.min("doc_id").alias("block"), F.count("*").alias("n_sets"))
    members = stored(members.join(blocks, ["head", "component"]), "block-members")
    single = members.where("doc_id = block and n_sets = 1").select("doc_id")
    parity = profiles.join(single, "doc_id", "left_semi").groupBy("doc_id").agg(F.any_value("parity").alias("parity"))
    blocks = members.where("doc_id = block").select("head", "component", "block")
    same_group = blocks.join(blocks.toDF("head", "component_b", "block_b"), "head").where("block < block_b")
    signed = blocks.join(parity.withColumnRenamed("doc_id", "block"), "block", "left")
    across = open_pairs(rows.join(signed, "head"), percent).union(same_group.select("block", "block_b"))
    across = across.toDF("block_a", "block_b")
    inside = members.select("doc_id", "block")
    expanded = (
        across.join(inside.toDF("a", "block_a"), "block_a").join(inside.toDF("b", "block_b"), "block_b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    )
    more = linked_pairs(texts, profiles, expanded, width, percent)
    # Members that one component holds already stay linked through it.
    joined = reduce(DataFrame.union, [found.toDF("a", "b"), more, members.select("doc_id", "doc_id")])
    components = connected_components(joined).toDF("class_id", "component_id")

    classes = classes.toDF("set_key", "class_id").join(components, "class_id")
    found = profiles.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: 90 percent of its 3-word shingles in common."""
    return near_duplicates(read_documents(spark, folder), width=3, percent=90)
