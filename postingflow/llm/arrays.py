"""Executor-side array helpers: ragged arrays, hashing and batch tokenization.

A ragged array is a flat array plus row offsets, `bounds`: row `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# A word is a run of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BYTE_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `lengths[i]` consecutive integers starting at each `starts[i]`."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def reduce_rows(
    values: np.ndarray, bounds: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row of a ragged array with `ufunc`; empty rows yield 0."""
    non_empty = np.diff(bounds) > 0
    reduced = ufunc.reduceat(values, bounds[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs over which every column is constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def true_runs(mask: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the maximal runs of true values. Runs never cross a row boundary."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the half-open ranges, which must be sorted by start and may overlap."""
    edges = np.maximum.accumulate(
        np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    )
    return np.repeat(
        np.arange(len(edges) - 1) % 2 == 1, np.diff(edges).astype(np.int64)
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers in [0, 2**32). Sorting keys packed with their index is much faster."""
    if keys.itemsize <= 2:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.uint64) << 32) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & 0xFFFFFFFF).view(np.int64)


def group(hashes: np.ndarray, *extra_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids by ascending 64-bit hash; return (first index of each group, group id of each entry).

    Entries belong to the same group if they match on `hashes` and on all `extra_keys`.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    packed &= ~index_mask
    columns = (hashes, *extra_keys)
    bounds = run_bounds(*(column[order] for column in columns))
    # The packed sort compared only the high bits of each hash. Re-sort the few prefix collisions by the full key.
    collisions = bounds[1:-1][packed[bounds[1:-1]] == packed[bounds[1:-1] - 1]]
    if len(collisions):
        prefixes = np.unique(packed[collisions])
        starts = np.searchsorted(packed, prefixes)
        positions = ranges(starts, np.searchsorted(packed, prefixes, "right") - starts)
        order[positions] = order[positions][
            np.lexsort([column[order[positions]] for column in reversed(columns)])
        ]
        bounds = run_bounds(*(column[order] for column in columns))
    group_ids = np.empty(len(hashes), np.int32)
    group_ids[order] = row_indices(bounds)
    return order[bounds[:-1]], group_ids


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def combine_hashes(hashes: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Combine `hashes` and `others` element-wise into order-sensitive hashes."""
    return mix64(hashes * _GOLDEN + np.asarray(others).astype(np.uint64, copy=False))


def window_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every complete sliding window of `width` values spaced `stride` apart."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = combine_hashes(hashes[: -step * stride], hashes[step * stride :])
        span += step
    return hashes


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start positions of all windows of `width` values that fit within a row of a ragged array."""
    return ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert an Arrow string or binary array to a ragged array of bytes. Nulls become empty rows."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array holding the raw bytes of each row."""
    buffers = [
        None,
        pa.py_buffer(bounds * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span. Different seeds give independent hashes."""
    blocks = uint64_windows(data)
    salt = mix64(np.array([seed + 1], np.uint64))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix64(
                (blocks[offsets] & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]) + salt
            ),
            remaining,
        )

    hashes = hash_blocks(starts, ends - starts)
    long_spans = np.flatnonzero(ends - starts > 8)
    counts = (ends[long_spans] - starts[long_spans] - 1) // 8
    offsets = np.repeat(starts[long_spans], counts) + 8 * ranges(
        np.ones_like(long_spans), counts
    )
    hashes[long_spans] += reduce_rows(
        hash_blocks(offsets, np.repeat(ends[long_spans], counts) - offsets),
        lengths_to_bounds(counts),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """The matches of `WORD_PATTERN` in a batch of texts. `bounds` holds the range of word indices for each text."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> "Words":
        """Tokenize the texts, first lowercasing ASCII letters if `lower` is set."""
        data, byte_bounds = flatten_bytes(texts)
        if lower:
            data = data | ((data - ord("A") < 26).view(np.uint8) << 5)
        starts, ends = true_runs(
            (data != 0x20) & (data - 0x09 > 0x0D - 0x09), byte_bounds
        )
        return cls(
            data, byte_bounds, starts, ends, np.searchsorted(starts, byte_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, seed)
