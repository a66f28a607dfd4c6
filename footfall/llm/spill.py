"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, these live in the executor's ``SPARK_LOCAL_DIRS`` and are scoped to a
single task attempt. They are anonymous, so they are cleaned up however the attempt ends.
"""

import heapq
import os
import tempfile
from collections import deque
from typing import BinaryIO

import numpy as np

from footfall.llm.arrays import run_start_mask


def create_spill_file() -> BinaryIO:
    """Create an anonymous temporary file in the executor's spill directory."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)


def allocate_spill_array(length: int, dtype: np.dtype, memory: int) -> np.ndarray:
    """Allocate a zero-filled array, memory-mapped if it has more than ``memory`` entries."""
    if length <= memory:
        return np.zeros(length, dtype)
    with create_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


class SpillQueue:
    """A priority queue of integer tuples that keeps at most ``memory`` of them in memory.

    Each tuple is a row of three longs, the first being its key. ``bounds`` partitions the keys into
    buckets. The lowest bucket is popped first, or the highest if ``direction`` is -1, and each
    bucket is FIFO. Tuples are pushed and popped in whole runs.
    """

    def __init__(self, bounds: np.ndarray, direction: int, memory: int):
        self._bounds = bounds
        self._direction = direction
        self._room = memory
        self._runs: dict[int, deque] = {}
        self._waiting: list[int] = []
        self._file: BinaryIO | None = None

    def __bool__(self) -> bool:
        return bool(self._waiting)

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue tuples. Sorting them by key first minimises the number of runs."""
        buckets = np.searchsorted(self._bounds, tuples[:, 0], "right") - 1
        starts = np.flatnonzero(run_start_mask(buckets)).tolist()
        for bucket, start, end in zip(
            buckets[starts].tolist(), starts, [*starts[1:], None]
        ):
            if bucket not in self._runs:
                self._runs[bucket] = deque()
                heapq.heappush(self._waiting, self._direction * bucket)
            self._runs[bucket].append(self._store(tuples[start:end]))

    def pop(self, target_rows: int) -> tuple[np.ndarray, range]:
        """Dequeue runs from the first bucket until it is empty or ``target_rows`` is reached.

        Returns the tuples and the bucket's key range.
        """
        bucket = self._direction * self._waiting[0]
        runs, popped_runs = self._runs[bucket], []
        while runs and target_rows > 0:
            popped_runs.append(self._load(runs.popleft()))
            target_rows -= len(popped_runs[-1])
        if not runs:
            del self._runs[bucket]
            heapq.heappop(self._waiting)
        return np.concatenate(popped_runs), range(
            self._bounds[bucket], self._bounds[bucket + 1]
        )

    def close(self) -> None:
        """Close the spill file to release its disk space."""
        if self._file is not None:
            self._file.close()

    def _store(self, run: np.ndarray) -> np.ndarray | tuple[int, int]:
        if len(run) <= self._room:
            self._room -= len(run)
            return run.copy()
        if self._file is None:
            self._file = create_spill_file()
        return self._file.seek(0, os.SEEK_END), self._file.write(run.tobytes())

    def _load(self, run: np.ndarray | tuple[int, int]) -> np.ndarray:
        if isinstance(run, np.ndarray):
            self._room += len(run)
            return run
        offset, size = run
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int64).reshape(-1, 3)
