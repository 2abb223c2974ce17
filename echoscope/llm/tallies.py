"""Counts over all documents, gathered inside tasks and summed by Spark.

:class:`Tally` counts by 64-bit key inside a task and hands over each batch of distinct keys once,
so a frequent key costs one row per task. Where the keys fall into a table of fixed size, tasks
send whole numpy tables instead, cut into slices that :func:`sum_tables` adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from echoscope.llm.texts import count_sorted

SLICE_CELLS = 4096
TABLE_SCHEMA = "slice int, tasks int, cells binary"


class Tally:
    """Sums of counts by key. ``full`` tells when to call ``drain`` to keep memory bounded."""

    def __init__(self, limit: int = 3_000_000):
        self.limit = limit
        self.keys = np.zeros(0, np.uint64)
        self.counts = np.zeros(0, np.int64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.n_waiting = 0

    def add(self, values: np.ndarray) -> None:
        """Count the values, which may repeat and are sorted in place."""
        values.sort()
        self.add_counts(*count_sorted(values))

    def add_counts(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(len(self.keys), self.limit // 4):
            self._merge()

    def _merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)])
        self.keys = keys[first]
        self.counts = np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.n_waiting = [], 0

    @property
    def full(self) -> bool:
        return len(self.keys) > self.limit

    def drain(self) -> tuple[np.ndarray, np.ndarray]:
        """All keys with their counts; the tally is empty afterwards."""
        self._merge()
        found = self.keys, self.counts
        self.__init__(self.limit)
        return found


def table_slices(table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each slice of a task's table that is not all zero."""
    cells = np.ascontiguousarray(table).reshape(-1)
    task = TaskContext.get().partitionId() // 64
    slices = [
        (k, cells[at : at + SLICE_CELLS])
        for k, at in enumerate(range(0, len(cells), SLICE_CELLS))
    ]
    slices = [(k, part.tobytes()) for k, part in slices if part.any()]
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([k for k, _ in slices], pa.int32()),
            pa.array([task] * len(slices), pa.int32()),
            pa.array([part for _, part in slices], pa.binary()),
        ],
        ["slice", "tasks", "cells"],
    )


def sum_tables(
    slices: DataFrame, shape: tuple[int, ...], kind: type = np.int32, summed: type | None = None
) -> np.ndarray:
    """The sum of all tasks' tables, on the driver. Its size is that of one table.

    Slices are added for 64 tasks at a time first, so no group grows with the number of tasks
    by more than a row for each 64. Cells of ``kind`` are summed to cells of type ``summed``, by default
    the same. Sums of 32-bit integers stop at the largest value.
    """
    summed = summed or kind

    def adding(given: type):
        def add(group: pa.Table) -> pa.Table:
            total = np.zeros(SLICE_CELLS, np.float64)
            for cells in group["cells"]:
                found = np.frombuffer(cells.as_py(), given)
                total[: len(found)] += found
            if summed is np.int32:
                total = np.minimum(total, np.iinfo(np.int32).max)
            return pa.table(
                {"slice": group["slice"][:1], "tasks": group["tasks"][:1], "cells": [total.astype(summed).tobytes()]},
                schema=group.schema,
            )

        return add

    added = slices.groupBy("slice", "tasks").applyInArrow(adding(kind), TABLE_SCHEMA)
    added = added.groupBy("slice").applyInArrow(adding(summed), TABLE_SCHEMA)
    size = int(np.prod(shape))
    total = np.zeros(-(-size // SLICE_CELLS) * SLICE_CELLS, summed)
    for row in added.select("slice", "cells").collect():
        total[row.slice * SLICE_CELLS :][:SLICE_CELLS] = np.frombuffer(row.cells, summed)
    return total[:size].reshape(shape)
