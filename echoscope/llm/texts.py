"""Whole texts as byte arrays, and their words as 64-bit hashes.

The operators read texts as Arrow batches. :func:`text_parts` cuts a batch into parts of
bounded size, so that the arrays made from a part stay small; a single text longer than the
bound makes a part of its own. :func:`hash_words` finds the words of all texts of a part at
once. A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_BYTES = 2_000_000
PART_TEXTS = 50_000
POWER_TABLES = ("up", "down")

_IN_WORD = np.ones(256, bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, np.uint64)
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]
_kept: dict[int, dict] = {}


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The id and text of every row of the ``documents`` table."""
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")


def held_out_rows(column: str, folds: int, fold: int):
    """Whether a row belongs to the held-out fold: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string")) % folds == fold


def kept_for_stage() -> dict:
    """What the tasks of one stage keep for each other in a worker.

    Workers outlive stages; the first task of another stage drops it, so that it takes no memory from
    later work.
    """
    context = TaskContext.get()
    stage = context.stageId() if context else -1
    if stage not in _kept:
        _kept.clear()
        _kept[stage] = {}
    return _kept[stage]


def free_memory() -> None:
    """Drop the power tables and give freed memory back to the system.

    A worker stays for a while after its task, next to those of later stages.
    """
    kept = kept_for_stage()
    for name in POWER_TABLES:
        kept.pop(name, None)
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_parts(
    batches: Iterator[pa.RecordBatch], column: str = "text", part_bytes: int = PART_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, offsets): text ``i`` of the part is ``bytes[offsets[i]:offsets[i+1]]``.

    A null text counts as empty. A batch without rows yields nothing.
    """
    kept_for_stage()
    for batch in batches:
        texts = batch.column(column)
        if texts.null_count:
            texts = pc.fill_null(texts, "")
        raw = texts.buffers()
        ends = np.frombuffer(raw[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)
        ends = ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(raw[2], np.uint8) if raw[2] else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(ends, ends[first] + part_bytes, side="right")) - 1
            last = min(max(last, first + 1), first + PART_TEXTS, len(texts))
            yield (
                batch.slice(first, last - first),
                data[ends[first] : ends[last]],
                ends[first : last + 1] - ends[first],
            )
            first = last
    free_memory()


def powers(name: str, base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next part.

    The long table of a text beyond ``PART_BYTES`` is not kept.
    """
    kept = kept_for_stage()
    found = kept.get(name)
    if found is None or len(found) < n:
        size = n if n > PART_BYTES + 1 else 1 << max(16, int(n).bit_length())
        found = np.full(size, base % 2**64, np.uint64)
        found[:1] = 1
        np.cumprod(found, out=found)
        if n <= PART_BYTES + 1:
            kept[name] = found
    return found[:n]


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits, one to one."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def running_hash(data: np.ndarray, lower: bool) -> np.ndarray:
    """Prefix sums from which :func:`span_hashes` hashes any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    values = (_LOWERED_VALUES if lower else _BYTE_VALUES)[data]
    values *= powers("up", _BASE, len(data))
    np.cumsum(values, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[start, end)``; equal spans hash alike wherever they lie."""
    down = powers("down", pow(_BASE, -1, 2**64), len(sums))
    return scramble((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word.

    The third array has one more entry than there are texts: the number of all words.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and for each text the number of its first word."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(running_hash(data, lower=True), starts, ends), firsts


def count_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array and how often each occurs."""
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])
    return values[first], np.diff(np.append(first, len(values)))


def join_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start .. start + length - 1``, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
