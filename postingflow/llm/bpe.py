"""Byte-level BPE as a tree reduction.

Encodings form a monoid: two adjacent encodings join into the encoding of their concatenated bytes.
Each piece is split recursively into short leaves, and the halves are joined by re-encoding a window
of tokens around the split point. A token sequence is the BPE encoding of its bytes if and only if
every adjacent pair in it is, so once re-encoding leaves a window's first and last tokens unchanged,
nothing outside the window can change. Until then, the window size doubles. Joins are vectorized over
all nodes at the same depth, across all pieces in a batch.
"""

import base64
import heapq
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce

from postingflow.llm import arrays
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    map_batches,
    map_texts,
    unpack_rows,
    wrap,
)

# Pre-tokenization regex of the public byte-level vocabularies. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8
_MATRIX_BYTES = 48
_BATCH_BYTES = 4 << 20

_ID_BITS = 21
_NO_MERGE = (1 << _ID_BITS) - 1
_EMPTY = -1


def _hash_slots(pairs: np.ndarray, size: int) -> np.ndarray:
    return (pairs * 0x2545F4914F6CDD1D >> 40) & (size - 1)


@dataclass(frozen=True)
class Vocabulary:
    """BPE `tokens` indexed by id (also their rank), and a hash table mapping id pairs to their merged id."""

    tokens: pa.Array
    lengths: np.ndarray
    byte_ids: np.ndarray
    merges: np.ndarray
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        if max(ranks.values()) >= _NO_MERGE or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"a vocabulary needs all 256 bytes, and ranks below {_NO_MERGE}"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )
        pending = np.array(
            [
                (ranks[token[:split_at]] << _ID_BITS | ranks[token[split_at:]])
                << _ID_BITS
                | rank
                for token, rank in ranks.items()
                for split_at in range(1, len(token))
                if token[:split_at] in ranks and token[split_at:] in ranks
            ],
            np.int64,
        )
        merges = np.full(8 << len(pending).bit_length(), _EMPTY)
        slots = _hash_slots(pending >> _ID_BITS, len(merges))
        while len(pending):
            is_free = merges[slots] == _EMPTY
            merges[slots[is_free]] = pending[is_free]
            collided = merges[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(merges)
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(
            tokens, np.diff(arrays.flatten_bytes(tokens)[1]), byte_ids, merges, pattern
        )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one Base64-encoded token and its rank per line. Only the driver needs the file."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each (`left`, `right`) pair, or `_NO_MERGE` if there is none."""
        pairs = (left << _ID_BITS | right).ravel()
        slots = _hash_slots(pairs, len(self.merges))
        found = self.merges.take(slots)
        probing = np.flatnonzero((found >> _ID_BITS != pairs) & (found != _EMPTY))
        while len(probing):
            slots[probing] += 1
            found[probing] = entries = self.merges.take(slots[probing], mode="wrap")
            probing = probing[
                (entries >> _ID_BITS != pairs[probing]) & (entries != _EMPTY)
            ]
        return (found & _NO_MERGE).reshape(left.shape)


class _MergeForest:
    """Encoding state for concatenated pieces. `token_at` holds each token's id at its first byte and -1 elsewhere."""

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray):
        self.vocabulary, self.data = vocabulary, data
        self.token_at = np.full(len(data), _EMPTY, np.int32)
        self._ranks: dict[bytes, int] = {}

    def reduce(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode disjoint byte ranges."""
        is_leaf = ends - starts <= _LEAF_BYTES
        self._encode_directly(starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            # Splitting at a power of two keeps token boundaries aligned across both halves of a repeated-byte run.
            splits = starts + (1 << np.log2(ends - starts - 1).astype(np.int64))
            self.reduce(
                np.column_stack([starts, splits]).ravel(),
                np.column_stack([splits, ends]).ravel(),
            )
            self._join(starts, splits, ends)

    def _join(self, starts: np.ndarray, splits: np.ndarray, ends: np.ndarray) -> None:
        snapshot = self.token_at.copy()
        # Pieces that are encoded later have no tokens yet, so mark the range ends as boundaries too.
        is_boundary = np.append(snapshot != _EMPTY, True)
        is_boundary[ends] = True
        bounds = np.flatnonzero(is_boundary)
        first, split, last = (
            np.searchsorted(bounds, offsets) for offsets in (starts, splits, ends)
        )
        radius = 1
        while len(split):
            low = np.maximum(split - radius, first)
            high = np.minimum(split + radius, last)
            self._encode_directly(bounds[low], bounds[high])
            left_changed = (low > first) & (
                self.token_at[bounds[low]] != snapshot[bounds[low]]
            )
            right_changed = (high < last) & (
                self.token_at[bounds[high - 1]] != snapshot[bounds[high - 1]]
            )
            unstable = left_changed | right_changed
            first = first[unstable]
            split = split[unstable]
            last = last[unstable]
            radius = 2 * radius

    def _encode_directly(self, starts: np.ndarray, ends: np.ndarray) -> None:
        """Merge each range's lowest-rank pair until none is left, batching ranges of equal token count as a matrix."""
        vocabulary = self.vocabulary
        lengths = ends - starts
        self.token_at[arrays.ranges(starts, lengths)] = _EMPTY
        is_long = lengths > _MATRIX_BYTES
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            self._encode_long(start, end)

        max_width = lengths[~is_long].max(initial=0)
        row_starts = starts[:0]
        tokens = np.zeros((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            row_starts = np.concatenate([row_starts, new_starts])
            tokens = np.vstack(
                [
                    tokens,
                    vocabulary.byte_ids[
                        self.data[new_starts[:, None] + np.arange(width)]
                    ],
                ]
            )
            candidates = vocabulary.merged(
                tokens[:, :-1], tokens[:, 1:]
            ) << 8 | np.arange(width - 1)
            best = np.ascontiguousarray(candidates.T).min(
                axis=0, initial=_NO_MERGE << 8
            )
            done = best >> 8 == _NO_MERGE
            sizes = vocabulary.lengths[tokens[done]]
            self.token_at[row_starts[done, None] + sizes.cumsum(axis=1) - sizes] = (
                tokens[done]
            )
            row_starts = row_starts[~done]
            tokens = tokens[~done]
            best = best[~done]
            tokens = np.where(
                np.arange(width - 1) < (best & 0xFF)[:, None],
                tokens[:, :-1],
                tokens[:, 1:],
            )
            tokens[np.arange(len(best)), best & 0xFF] = best >> 8

    def _encode_long(self, start: int, end: int) -> None:
        """Apply the same merges using a heap. Fallback for the rare window that exceeds `_MATRIX_BYTES`."""
        self._ranks = self._ranks or {
            token: rank for rank, token in enumerate(self.vocabulary.tokens.to_pylist())
        }
        window = self.data[start:end].tobytes()
        ranks = self._ranks
        heap = []
        next_offset = {offset: offset + 1 for offset in range(len(window))}
        prev_offset = {offset + 1: offset for offset in range(len(window))}

        def push_candidate(left: int | None) -> None:
            right = next_offset.get(next_offset.get(left))
            if right and window[left:right] in ranks:
                heapq.heappush(heap, (ranks[window[left:right]], left, right))

        for offset in range(len(window)):
            push_candidate(offset)
        while heap:
            _, left, right = heapq.heappop(heap)
            if next_offset.get(next_offset.get(left)) == right:
                del next_offset[next_offset[left]]
                next_offset[left], prev_offset[right] = right, left
                push_candidate(left)
                push_candidate(prev_offset.get(left))
        for left, right in next_offset.items():
            self.token_at[start + left] = ranks[window[left:right]]


def encode_batch(
    vocabulary: Vocabulary, texts: pa.Array | pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of `texts` as a ragged array.

    Each distinct piece is encoded once. A piece that is already in the vocabulary becomes a single token.
    """
    pretokenize = regex.compile(vocabulary.pattern).findall
    pieces_per_text = [
        pa.array(pretokenize(text or ""), pa.binary()) for text in texts.to_pylist()
    ]
    pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
    data, piece_bounds = arrays.flatten_bytes(pieces.dictionary)
    vocab_ids = (
        pc.index_in(pieces.dictionary, vocabulary.tokens).fill_null(_EMPTY).to_numpy()
    )

    forest = _MergeForest(vocabulary, data)
    forest.token_at[piece_bounds[:-1]] = vocab_ids
    forest.reduce(
        piece_bounds[:-1][vocab_ids == _EMPTY], piece_bounds[1:][vocab_ids == _EMPTY]
    )
    token_starts = np.flatnonzero(forest.token_at != _EMPTY)
    first_token = np.searchsorted(token_starts, piece_bounds)
    piece_indices = pieces.indices.to_numpy()
    counts = np.diff(first_token)[piece_indices]
    ids = forest.token_at[token_starts][
        arrays.ranges(first_token[piece_indices], counts)
    ]
    return (
        ids,
        arrays.lengths_to_bounds(counts)[
            arrays.lengths_to_bounds(
                [len(text_pieces) for text_pieces in pieces_per_text]
            )
        ],
    )


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> bytes:
    """Decode `ids` to bytes. Long inputs are halved, decoded independently and concatenated."""
    if len(ids) > 4096:
        return decode_ids(vocabulary, ids[: len(ids) // 2]) + decode_ids(
            vocabulary, ids[len(ids) // 2 :]
        )
    tokens = vocabulary.tokens.take(ids)
    if tokens.null_count:
        raise IndexError("an id is not in the vocabulary")
    return arrays.flatten_bytes(tokens)[0].tobytes()


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `text` with `ids` and `n_tokens`, without special tokens. Null or empty text yields no ids."""

    def encode_texts(texts: pa.ChunkedArray) -> Columns:
        ids, bounds = encode_batch(vocabulary, texts)
        return {"ids": arrays.to_list_array(ids, bounds), "n_tokens": np.diff(bounds)}

    return map_texts(docs, encode_texts, "ids array<int>, n_tokens long", _BATCH_BYTES)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace `ids` with the `decoded` bytes. Nulls decode to empty bytes; an out-of-vocabulary id raises an error."""

    def decode_batch(table: pa.Table) -> Columns:
        return {
            ROW_ID: table[ROW_ID],
            "decoded": [
                decode_ids(vocabulary, ids.values.to_numpy()) for ids in table["ids"]
            ],
        }

    rows = wrap(
        encoded_df, ["ids", "decoded"], ids=coalesce(array_compact("ids"), array())
    )
    return unpack_rows(
        map_batches(rows, decode_batch, schema_with_row_struct(rows, "decoded binary"))
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, to audit token files.

    Replaces `text` with `n_tokens`, `packed_ids` (little-endian unsigned 32-bit integers) and the
    bytes `decoded` from them. Null or empty text yields 0 and two empty values.
    """

    def encode_and_decode(texts: pa.ChunkedArray) -> Columns:
        ids, bounds = encode_batch(vocabulary, texts)
        return {
            "n_tokens": np.diff(bounds),
            "packed_ids": arrays.to_binary_array(ids.astype("<u4"), bounds),
            "decoded": [
                decode_ids(vocabulary, text_ids)
                for text_ids in np.split(ids, bounds[1:-1])
            ],
        }

    return map_texts(
        docs,
        encode_and_decode,
        "n_tokens long, packed_ids binary, decoded binary",
        _BATCH_BYTES,
    )
