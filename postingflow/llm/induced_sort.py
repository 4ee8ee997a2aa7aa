"""Induced suffix sorting in bounded memory, based on eSAIS (Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* (`small`) if it sorts before the next suffix, and *L-type* otherwise. An *LMS* suffix
(`is_valley`) is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending
scan induces the order of all L-type suffixes and a descending scan that of the S-type ones. LMS suffixes
are sorted by naming the LMS substrings and recursively sorting the suffixes of the reduced text.

Each scan pops chunks of suffix tuples from a priority queue that spills to disk, and pushes the suffixes
that start one symbol earlier. Besides its position and longest common prefix (LCP) length, a tuple holds
a *context*: a bit field (cell) with the suffix's first symbol and type, plus as many preceding cells as
fit in 64 bits. Scans therefore look up a context only for LMS suffixes and when one is exhausted.

Per-position arrays are memory-mapped once they exceed the budget, so no allocation grows with the
text. Naming LMS substrings and computing LCPs at run boundaries still need random access to them.
"""

import heapq
import os
import tempfile
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from postingflow.llm.arrays import run_bounds, stable_argsort

# `common` is the LCP with the previously queued tuple. `seed` is true for scan inputs and false for induced tuples.
_TUPLE_DTYPE = np.dtype(
    [
        ("position", np.int32),
        ("common", np.int16),
        ("seed", np.bool_),
        ("context", np.uint64),
    ],
    align=True,
)
_TUPLE_ENTRIES = _TUPLE_DTYPE.itemsize // 8
_UNKNOWN = -1

# Sorted suffix positions, and the LCP of each suffix with the previous one.
Run = tuple[np.ndarray, np.ndarray]

# A `Run` plus the contexts of its suffixes.
CarriedRun = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Workspace:
    """Spill settings: arrays and queues with more than `budget` entries spill to temporary files in `folder`.

    Without a folder they stay in memory, and exceeding `most_unspilled` entries raises MemoryError.
    """

    folder: str | None = None
    budget: int = 1 << 22
    most_unspilled: int = 1 << 26

    @property
    def chunk(self) -> int:
        return max(self.budget // 64, 4)

    def overflows(self, num_entries: int) -> bool:
        if self.folder is None and num_entries > self.most_unspilled:
            raise MemoryError(
                f"{num_entries} entries must spill; pass a workspace whose folder all executors have mounted"
            )
        return self.folder is not None and num_entries > self.budget

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder)

    def array(self, size: int, dtype: type) -> np.ndarray:
        if not self.overflows(size):
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))

    def chunks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.chunk, size))
            for start in range(0, size, self.chunk)
        ]


class SpillQueue:
    """A priority queue of int64 arrays that spills to disk. Arrays of equal priority are popped in FIFO order."""

    def __init__(self, workspace: Workspace):
        self._space = workspace
        self._priorities: list[int] = []
        self._lanes: dict[int, deque] = {}
        self._in_memory = 0
        self._file: BinaryIO | None = None

    def __bool__(self) -> bool:
        return bool(self._priorities)

    def push(self, priority: int, entries: np.ndarray) -> None:
        if priority not in self._lanes:
            self._lanes[priority] = deque()
            heapq.heappush(self._priorities, priority)
        if self._space.overflows(self._in_memory + len(entries)):
            self._file = self._file or self._space.file()
            self._lanes[priority].append(
                (self._file.seek(0, os.SEEK_END), self._file.write(entries.tobytes()))
            )
        else:
            self._lanes[priority].append(entries.copy())
            self._in_memory += len(entries)

    def pop(self, min_entries: int) -> tuple[int, np.ndarray]:
        """Return the lowest priority and its oldest arrays, concatenated until `min_entries` is reached or none remain."""
        priority = self._priorities[0]
        fifo, popped = self._lanes[priority], []
        while fifo and min_entries > 0:
            entries = fifo.popleft()
            if isinstance(entries, tuple):
                offset, num_bytes = entries
                self._file.seek(offset)
                entries = np.frombuffer(self._file.read(num_bytes), np.int64)
            else:
                self._in_memory -= len(entries)
            popped.append(entries)
            min_entries -= len(entries)
        if not fifo:
            del self._lanes[heapq.heappop(self._priorities)]
        return priority, np.concatenate(popped)

    def close(self) -> None:
        if self._file:
            self._file.close()


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty half-open ranges using a sparse table."""
    levels = np.frexp((ends - starts).astype(np.float32))[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels.astype(np.int64) * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


class _RecursionLevel:
    """The text at one recursion level, ending in a unique 0 sentinel. `offsets` maps its positions to the original text.

    `splitters` are ascending symbols with less than one chunk of suffixes between adjacent ones. Each
    splitter, and each gap between splitters, has its own priorities in the queue.
    """

    def __init__(
        self,
        sorter: "_Sorter",
        symbols: np.ndarray,
        splitters: np.ndarray,
        offsets: np.ndarray | None,
    ):
        self.sorter = sorter
        self.space = sorter.space
        self.size = len(symbols)
        self.symbols = symbols
        self.splitters = splitters
        self.offsets = offsets
        self.small = self.space.array(self.size, np.bool_)
        self.small[-1] = True
        for chunk in reversed(self.space.chunks(self.size - 1)):
            current = symbols[chunk]
            following = symbols[chunk.start + 1 : chunk.stop + 1]
            run_ends = np.flatnonzero(np.append(current != following, True))
            is_s_type = np.append(current < following, self.small[chunk.stop])[run_ends]
            self.small[chunk] = np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[:-1]
        self.cell_bits = int(symbols.max()).bit_length() + 1
        self._contexts = self.space.array(self.size, np.uint64)
        for chunk in self.space.chunks(self.size):
            self._contexts[chunk] = self._pack(chunk)

    def _pack(self, chunk: slice) -> np.ndarray:
        """Bit-pack the contexts of a chunk, with each suffix's own cell in the lowest bits.

        The 0 sentinel is S-type, so a cell is 0 only when it is absent.
        """
        cells_per_context = 64 // self.cell_bits
        window = slice(max(chunk.start - cells_per_context + 1, 0), chunk.stop)
        cells = self.symbols[window].astype(np.uint64) << 1 | self.small[window]
        contexts = cells.copy()
        for lag in range(1, cells_per_context):
            contexts[lag:] |= cells[:-lag] << lag * self.cell_bits
        return contexts[chunk.start - window.start :]

    def contexts_at(self, positions: np.ndarray) -> np.ndarray:
        return self._contexts[positions]

    def step_back(
        self, positions: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes that start one symbol earlier, reloading any context with only its own cell left."""
        positions = positions - 1
        contexts = contexts >> self.cell_bits
        exhausted = np.flatnonzero(contexts < 1 << self.cell_bits)
        contexts[exhausted] = self.contexts_at(positions[exhausted])
        return positions, contexts

    def original(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.offsets is None else self.offsets[positions]

    def is_valley(self, positions: np.ndarray) -> np.ndarray:
        return self.small[positions] & ~self.small[positions - 1]

    def induce(self, lms_runs: Iterable[Run], with_prefixes: bool) -> Run:
        """Induce the order of all suffixes from the sorted LMS suffixes."""
        positions = self.space.array(self.size, np.int32)
        lcp = self.space.array(self.size + 1, np.int16)
        contexts = self.space.array(self.size, np.uint64)
        num_filled = 0
        seeds = ((run, run_lcp, self.contexts_at(run)) for run, run_lcp in lms_runs)
        for run, run_lcp, run_contexts in _InductionScan(
            self, descending=False, with_prefixes=with_prefixes
        ).run(seeds):
            l_indices = np.flatnonzero((run_contexts & 1 == 0) | (run == self.size - 1))
            chunk = slice(num_filled, num_filled + len(l_indices))
            positions[chunk], lcp[chunk], contexts[chunk] = (
                run[l_indices],
                run_lcp[l_indices],
                run_contexts[l_indices],
            )
            num_filled = chunk.stop

        # The second scan enqueues all its seeds before yielding, so they can safely be overwritten in place.
        chunks = reversed(self.space.chunks(num_filled))
        seeds = (
            (positions[chunk][::-1], lcp[1:][chunk][::-1], contexts[chunk][::-1])
            for chunk in chunks
        )
        end = self.size
        for run, run_lcp, _ in _InductionScan(
            self, descending=True, with_prefixes=with_prefixes
        ).run(seeds):
            positions[end - len(run) : end], lcp[1:][end - len(run) : end] = (
                run[::-1],
                run_lcp[::-1],
            )
            end -= len(run)
        lcp[0] = 0
        return positions, lcp[:-1]

    def _differ(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether the LMS substrings starting at each pair of positions differ."""
        differs = self.symbols[left] != self.symbols[right]
        active_pairs = np.flatnonzero(~differs & (left != right))
        offset = 1
        while len(active_pairs):
            left_pos = left[active_pairs] + offset
            right_pos = right[active_pairs] + offset
            is_equal = (self.symbols[left_pos] == self.symbols[right_pos]) & (
                self.small[left_pos] == self.small[right_pos]
            )
            differs[active_pairs[~is_equal]] = True
            active_pairs = active_pairs[is_equal & ~self.is_valley(left_pos)]
            offset = offset + 1
        return differs

    def _sorted_valleys(self) -> Iterator[Run]:
        workspace = self.space
        lms_positions, lms_index_at, num_lms = (
            workspace.array(self.size // 2, np.int32),
            workspace.array(self.size // 2 + 1, np.int32),
            0,
        )
        for chunk in workspace.chunks(self.size):
            chunk_lms = chunk.start + np.flatnonzero(
                self.is_valley(np.arange(chunk.start, chunk.stop))
            )
            (
                lms_positions[num_lms : num_lms + len(chunk_lms)],
                lms_index_at[chunk_lms // 2],
            ) = chunk_lms, num_lms + np.arange(len(chunk_lms))
            num_lms += len(chunk_lms)

        # Inducing from unsorted LMS suffixes sorts them by LMS substring. Each substring is then named by its rank.
        unsorted_runs = (
            (lms_positions[span], np.full(span.stop - span.start, _UNKNOWN))
            for span in workspace.chunks(num_lms)
        )
        substring_order, _ = self.induce(unsorted_runs, with_prefixes=False)
        reduced_text, offsets, order = (
            workspace.array(num_lms, np.int32) for _ in range(3)
        )
        splitters = []
        prev_position = self.size - 1
        last_rank = 0
        num_ranked = 0
        for chunk in workspace.chunks(self.size):
            chunk_lms = substring_order[chunk][
                self.is_valley(substring_order[chunk])
            ].astype(np.int64)
            if len(chunk_lms):
                ranks = last_rank + np.cumsum(
                    self._differ(np.append(prev_position, chunk_lms[:-1]), chunk_lms)
                )
                lms_indices = lms_index_at[chunk_lms // 2]
                reduced_text[lms_indices], offsets[lms_indices] = ranks, self.original(
                    chunk_lms
                )
                order[num_ranked : num_ranked + len(chunk_lms)] = lms_indices
                splitters += ranks[
                    -num_ranked % workspace.chunk :: workspace.chunk
                ].tolist()
                prev_position = chunk_lms[-1]
                last_rank = ranks[-1]
                num_ranked = num_ranked + len(chunk_lms)
        del substring_order, lms_index_at

        if last_rank + 1 < num_lms:
            order, lcp = _RecursionLevel(
                self.sorter, reduced_text, np.unique(splitters), offsets
            ).sort()
        else:
            lcp = np.broadcast_to(_UNKNOWN, num_lms)
        return (
            (lms_positions[order[span]], lcp[span])
            for span in workspace.chunks(num_lms)
        )

    def sort(self) -> Run:
        return self.induce(self._sorted_valleys(), with_prefixes=True)


class _InductionScan:
    """One pass that induces a level's L-type (ascending) or S-type (descending) suffixes from sorted seeds."""

    def __init__(self, level: _RecursionLevel, descending: bool, with_prefixes: bool):
        self.level = level
        self.descending = descending
        self.with_prefixes = with_prefixes
        self.top = int(np.iinfo(level.symbols.dtype).max)
        self.splitters = (
            self.top - level.splitters[::-1] if descending else level.splitters
        )
        self.queue = SpillQueue(level.space)

    def _keys(self, contexts: np.ndarray) -> np.ndarray:
        own_cells = contexts & (1 << self.level.cell_bits) - 1
        symbols = (own_cells >> 1).astype(self.level.symbols.dtype)
        return self.top - symbols if self.descending else symbols

    def _inducing(self, contexts: np.ndarray) -> np.ndarray:
        prev_contexts = contexts >> self.level.cell_bits
        return np.flatnonzero(
            (prev_contexts & 1 == self.descending) & (prev_contexts > 0)
        )

    def _push(self, run: CarriedRun, keys: np.ndarray, seed: bool) -> None:
        """Enqueue suffixes sorted by ascending `keys`. A splitter's seeds are popped after all its induced suffixes."""
        tuples = np.zeros(len(keys), _TUPLE_DTYPE)
        tuples["position"], tuples["common"], tuples["context"], tuples["seed"] = (
            *run,
            seed,
        )
        bucket_starts = run_bounds(keys)[:-1]
        tuples["common"][bucket_starts] = _UNKNOWN
        gap_indices = np.searchsorted(self.splitters, keys[bucket_starts])
        priorities = 3 * gap_indices + (
            np.searchsorted(self.splitters, keys[bucket_starts], "right") - gap_indices
        ) * (1 + seed)
        priority_starts = run_bounds(priorities)[:-1]
        entries = tuples.view(np.int64)
        bounds = [
            *(_TUPLE_ENTRIES * bucket_starts[priority_starts]).tolist(),
            len(entries),
        ]
        for priority, start, end in zip(
            priorities[priority_starts].tolist(), bounds, bounds[1:]
        ):
            self.queue.push(priority, entries[start:end])

    def _predecessors(
        self, run: CarriedRun, min_key: int
    ) -> tuple[CarriedRun, np.ndarray]:
        """Return the suffixes induced by a run whose keys are at least `min_key`, and those keys in ascending order.

        The LCP of adjacent suffixes in a bucket is their first symbol plus the minimum LCP between their inducers.
        """
        positions, lcp, contexts = run
        inducers = self._inducing(contexts)
        keys = self._keys(contexts[inducers] >> self.level.cell_bits)
        order = stable_argsort(keys)[np.count_nonzero(keys < min_key) :]
        inducers, keys = inducers[order], keys[order]
        induced, induced_contexts = self.level.step_back(
            positions[inducers], contexts[inducers]
        )
        induced_lcp = np.full(len(induced), _UNKNOWN, np.int16)
        if self.with_prefixes:
            same_bucket = np.flatnonzero(keys[1:] == keys[:-1]) + 1
            symbol_width = self.level.original(
                induced[same_bucket] + 1
            ) - self.level.original(induced[same_bucket])
            min_lcp = _range_minima(
                lcp, inducers[same_bucket - 1] + 1, inducers[same_bucket] + 1
            )
            induced_lcp[same_bucket] = np.minimum(
                symbol_width + min_lcp, self.level.sorter.depth
            )
        return (induced, induced_lcp, induced_contexts), keys

    def _sort_gap(self, tuples: np.ndarray, key_limit: int) -> CarriedRun:
        """Sort the suffixes in one gap (keys below `key_limit`), including those they induce within that gap."""
        positions = tuples["position"].astype(np.int64)
        contexts = tuples["context"]
        layers = []
        inducers = [np.arange(len(tuples))]
        count = 0
        while len(positions):
            layers.append((positions, contexts))
            inducing = self._inducing(contexts)
            inducing = inducing[
                self._keys(contexts[inducing] >> self.level.cell_bits) < key_limit
            ]
            inducers.append(count + inducing)
            count += len(positions)
            positions, contexts = self.level.step_back(
                positions[inducing], contexts[inducing]
            )
        positions, contexts, successors = map(np.concatenate, (*zip(*layers), inducers))

        # Order within a bucket: previously induced suffixes, then newly induced ones, then seeds.
        precedence = np.concatenate(
            [2 * tuples["seed"], np.ones(count - len(tuples), np.int64)]
        )
        keys = self._keys(contexts).astype(np.int64)
        keys = 3 * (keys - keys.min()) + precedence
        order = stable_argsort(keys)
        induced_slots = np.flatnonzero(precedence[order] == 1)
        rank = np.empty(count, np.int64)
        rank[order] = np.arange(count)
        # Break ties between newly induced suffixes by prefix doubling on the ranks of their inducers.
        tied = order[induced_slots]
        keys = keys[order[induced_slots]]
        while len(bounds := run_bounds(keys)) <= len(tied):
            rank[tied] = np.repeat(induced_slots[bounds[:-1]], np.diff(bounds))
            keys = rank[tied] * count + rank[successors[tied]]
            successors = successors[successors]
            key_order = np.argsort(keys, kind="stable")
            tied, keys = tied[key_order], keys[key_order]
        order[induced_slots] = tied
        lcp = np.concatenate(
            [tuples["common"], np.full(count - len(tuples), _UNKNOWN, np.int16)]
        )
        return positions[order], lcp[order], contexts[order]

    def run(self, seeds: Iterable[CarriedRun]) -> Iterator[CarriedRun]:
        level = self.level
        with closing(self.queue):
            for positions, lcp, contexts in seeds:
                keys = self._keys(contexts)
                order = stable_argsort(keys)
                self._push(
                    (positions[order], lcp[order], contexts[order]),
                    keys[order],
                    seed=True,
                )
            key_limits, prev_position = [
                *self.splitters.tolist(),
                self.top + 1,
            ], level.size - 1
            while self.queue:
                priority, entries = self.queue.pop(_TUPLE_ENTRIES * level.space.chunk)
                tuples, key_limit = (
                    entries.view(_TUPLE_DTYPE),
                    key_limits[priority // 3],
                )
                if priority % 3:
                    positions, lcp = (
                        tuples["position"].astype(np.int64),
                        tuples["common"].copy(),
                    )
                    contexts = tuples["context"]
                else:
                    positions, lcp, contexts = self._sort_gap(tuples, key_limit)
                if self.with_prefixes:
                    boundaries = np.flatnonzero(lcp == _UNKNOWN)
                    preceding = np.where(
                        boundaries > 0, positions[boundaries - 1], prev_position
                    )
                    lcp[boundaries] = level.sorter.compare(
                        level.original(preceding), level.original(positions[boundaries])
                    )
                self._push(
                    *self._predecessors((positions, lcp, contexts), key_limit),
                    seed=False,
                )
                prev_position = positions[-1]
                yield positions, lcp, contexts


@dataclass(frozen=True)
class _Sorter:
    padded_text: np.ndarray
    depth: int
    space: Workspace

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute LCPs directly from the text, for the boundaries between separately queued runs."""
        lcp = np.zeros(len(left), np.int16)
        active_pairs = np.flatnonzero(left != right)
        offset = 0
        while len(active_pairs) and offset < self.depth:
            width = min(3 * offset + 4, self.depth - offset)
            windows = sliding_window_view(self.padded_text[offset:], width)
            differs = windows[left[active_pairs]] != windows[right[active_pairs]]
            first_mismatch = differs.argmax(axis=1)
            is_equal = (first_mismatch == 0) & ~differs[:, 0]
            lcp[active_pairs] = offset + np.where(is_equal, width, first_mismatch)
            active_pairs = active_pairs[is_equal]
            offset = offset + width
        return lcp


def build_suffix_array(
    text: np.ndarray, depth: int, workspace: Workspace = Workspace()
) -> Run:
    """Return the suffix array and LCP array of `text`, with LCP values capped at `depth`.

    `text` must hold at least two and fewer than 2**31 small unsigned integers, and end in a unique 0 sentinel.
    """
    if not 1 < len(text) < 2**31 or not 0 < depth < 2**15:
        raise ValueError("the text's length or the depth is out of range")
    padded = workspace.array(len(text) + depth, text.dtype)
    padded[: len(text)] = text
    return _RecursionLevel(
        _Sorter(padded, depth, workspace),
        text,
        np.arange(int(text.max()) + 1),
        offsets=None,
    ).sort()
