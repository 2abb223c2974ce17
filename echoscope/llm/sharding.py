"""Shards of nearly equal size that keep equal texts together.

Groups are placed by longest processing time first: the largest one left goes to the shard that has
least. The heap on the driver holds at most ``2 * BINS`` entries whatever the input: a group above one
part in ``BINS`` of all bytes is an entry of its own (there are fewer than ``BINS``), and smaller
groups are dealt by their hash over ``BINS`` bins, which are placed like groups. Shards therefore
differ by about one bin, unless a single group is larger than a fair share.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echoscope.llm.texts import read_documents
from echoscope.operators.components import stored

BINS = 1 << 16
PLACED_SCHEMA = "doc_id long, size long, text_crc32 long, shard int, chunk int, place long"


def least_loaded(sizes: Iterable[int], n_shards: int) -> list[int]:
    """The shard of each size, given in descending order; of equally full shards the first is taken."""
    loads = [(0, shard) for shard in range(n_shards)]
    found = []
    for size in sizes:
        load, shard = loads[0]
        found.append(shard)
        heapq.heapreplace(loads, (load + size, shard))
    return found


def schedule_groups(rows: DataFrame, n_shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted keys of large groups, their shards, and the shard of each bin of small ones.

    ``rows`` has the ``key`` (a 64-bit hash) of each row's group and the row's ``size``.
    """
    groups = rows.groupBy("key").agg(F.sum("size").alias("size"))
    large = F.col("size") * BINS > rows.select(F.sum("size")).scalar()
    item = F.when(large, F.col("key")).otherwise(F.pmod("key", F.lit(BINS)))
    items = groups.groupBy(large.alias("large"), item.alias("item")).agg(F.sum("size").alias("size"))
    items = sorted(items.collect(), key=lambda row: (-row.size, row.large, row.item))
    shards = least_loaded((row.size for row in items), n_shards)
    bins = np.zeros(BINS, np.int32)
    alone = {}
    for row, shard in zip(items, shards, strict=True):
        if row.large:
            alone[row.item] = shard
        else:
            bins[row.item] = shard
    keys = sorted(alone)
    return np.array(keys, np.int64), np.array([alone[key] for key in keys], np.int32), bins


def shard_texts(texts: DataFrame, n_shards: int = 8) -> DataFrame:
    """The shard of every row, and a ``slot`` in it that counts from 0 without gaps.

    ``texts`` has ``doc_id`` (an integer) and ``text``. A row's size is its number of UTF-8 bytes plus 1;
    a null text counts as empty. Equal texts share a shard however many they are, repeated rows and rows
    with a null id included. The law is ``bytes``: shards hold nearly equally many, and adding one means
    dealing anew, so ``grown_shard`` is null.
    """
    text = F.coalesce("text", F.lit(""))
    measured = texts.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    measured = stored(measured, "measured-texts")
    shared = texts.sparkSession.sparkContext.broadcast(schedule_groups(measured, n_shards))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, alone, bins = shared.value
        held = np.zeros(n_shards, np.int64)
        for batch in batches:
            key = batch.column("key").to_numpy()
            shard = bins[key & (BINS - 1)]
            if len(keys):
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                shard = np.where(keys[at] == key, alone[at], shard)
            places = np.zeros(len(key), np.int64)
            for k in range(n_shards):
                mine = np.flatnonzero(shard == k)
                places[mine] = held[k] + np.arange(len(mine))
                held[k] += len(mine)
            chunk = np.full(len(key), TaskContext.get().partitionId(), np.int32)
            columns = [batch.column("doc_id").cast(pa.int64()), batch.column("size"), batch.column("text_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, shard.astype(np.int32), chunk, places],
                ["doc_id", "size", "text_crc32", "shard", "chunk", "place"],
            )

    # Each task numbers what it writes; then only the tasks' counts are added up.
    placed = stored(measured.mapInArrow(place, PLACED_SCHEMA), "placed-texts")
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = placed.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    chunks = chunks.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return placed.join(chunks, ["shard", "chunk"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("first") + F.col("place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in eight shards."""
    return shard_texts(read_documents(spark, folder))
