"""A task-local priority queue that spills to sorted files when it exceeds its memory capacity."""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa

from celltide.sources.filesystem import resolve_arrow_filesystem

Entry = tuple[bytes, Sequence[int]]

FAN_IN = 16

_ENTRY_SCHEMA = pa.schema({"key": pa.binary(), "numbers": pa.list_(pa.int64())})
_ENTRIES_PER_BATCH = 1024


class SpillingQueue:
    """A priority queue of integer lists, keyed by bytes and consumed in ascending key order.

    At ``capacity`` entries the heap is spilled to a sorted file in ``folder``. Once ``fan_in``
    files have the same merge level they are compacted into one, so the number of open files and
    buffers grows only logarithmically with the entry count. A file is deleted as soon as it is
    exhausted, and closing the queue deletes the rest.
    """

    def __init__(self, folder: str, capacity: int, fan_in: int = FAN_IN) -> None:
        if fan_in < 2:
            raise ValueError("a merge takes at least two files")
        self._folder = folder
        self._capacity = capacity
        self._fan_in = fan_in
        self._fresh: list[Entry] = []
        self._files: list[_SpillFile] = []

    def push(self, key: bytes, values: Sequence[int]) -> None:
        heapq.heappush(self._fresh, (key, values))
        if len(self._fresh) >= self._capacity:
            self._spill()

    def take(self, key: bytes) -> Iterator[Sequence[int]]:
        """Pop and yield all values for ``key``. The queue must not contain a smaller key."""
        while self._fresh and self._fresh[0][0] == key:
            yield heapq.heappop(self._fresh)[1]
        while self._files and self._files[0].head[0] == key:
            file = self._files[0]
            _, values = next(file)
            if file.head:
                heapq.heapreplace(self._files, file)
            else:
                heapq.heappop(self._files)
            yield values

    def close(self) -> None:
        while self._files:
            self._files.pop().close()

    def _spill(self) -> None:
        heapq.heappush(
            self._files, _SpillFile(self._folder, sorted(self._fresh), merges=0)
        )
        self._fresh = []
        for level in itertools.count():
            level_files = [file for file in self._files if file.merges == level]
            if len(level_files) < self._fan_in:
                return
            merged = _SpillFile(
                self._folder, heapq.merge(*level_files, key=itemgetter(0)), level + 1
            )
            self._files = sorted([merged, *(file for file in self._files if file.head)])


class _SpillFile(Iterator[Entry]):
    """Sorted entries written to a new file and read back in batches. ``head`` is the next entry.

    The file name is unique, so attempts of the same task never collide.
    """

    def __init__(self, folder: str, entries: Iterable[Entry], merges: int) -> None:
        self.merges = merges
        fs, folder = resolve_arrow_filesystem(folder)
        fs.create_dir(folder)
        path = f"{folder}/{uuid4().hex}.arrow"
        with ExitStack() as cleanup:
            with fs.open_output_stream(path) as file, pa.ipc.new_stream(
                file, _ENTRY_SCHEMA
            ) as writer:
                cleanup.callback(fs.delete_file, path)
                for chunk in itertools.batched(entries, _ENTRIES_PER_BATCH):
                    writer.write_batch(
                        pa.record_batch([*map(list, zip(*chunk))], schema=_ENTRY_SCHEMA)
                    )
            batches = pa.ipc.open_stream(
                cleanup.enter_context(fs.open_input_stream(path))
            )
            self._rest = (
                entry for batch in batches for entry in zip(*batch.to_pydict().values())
            )
            self.head: Entry | None = next(self._rest)
            self._cleanup = cleanup.pop_all()

    def __next__(self) -> Entry:
        if self.head is None:
            raise StopIteration
        entry, self.head = self.head, next(self._rest, None)
        if self.head is None:
            self.close()
        return entry

    def __lt__(self, other: _SpillFile) -> bool:
        return self.head[0] < other.head[0]

    def close(self) -> None:
        self._cleanup.close()
