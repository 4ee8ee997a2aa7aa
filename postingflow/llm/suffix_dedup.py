"""Remove duplicate byte strings from a corpus, using sharded suffix arrays.

Shards can be sorted independently without missing a match, because identical windows go to the same shard:

1. A window's *anchor* is its minimizer: the substring with the lowest hash, which depends only on the
   window's bytes. A window whose anchor is unique in the corpus cannot be a duplicate and is not shuffled.
2. Every other anchor is assigned a *leader*, one of the documents containing it, as its partition key.
   Adjacent windows usually share a leader, so they are merged into one segment, and identical segments
   are deduplicated before sharding.
3. Each shard builds a suffix array of its segments by external induced sorting. A window is a duplicate
   if its suffix has a long enough common prefix (LCP) with an adjacent suffix.

A passage found in a third of all documents would make its leader's shard unbounded. To handle this skew,
the segments of such a leader are split again and each piece is keyed by its own anchor. While skew remains,
the anchor length grows, up to the full window. The pieces are sorted like any other segment.
"""

import logging
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    lit,
    md5,
    pmod,
    shiftleft,
    struct,
    unhex,
)

from postingflow.llm import arrays
from postingflow.llm.blocks import (
    BLOCK,
    BLOCK_BYTES,
    Block,
    Entries,
    deal,
    exchange,
    map_blocks,
    pack_blocks,
)
from postingflow.llm.induced_sort import Workspace, build_suffix_array
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    map_batches,
    checkpoint_and_free_shuffle,
    unpack_rows,
    pack_text_rows,
)
from postingflow.operators.skew import lookup_join
from postingflow.session import get_checkpoint_dir
from postingflow.sources import files

log = logging.getLogger(__name__)

_RESULTS = "kept binary, n_bytes long, spans array<struct<start: long, end: long>>"
_SEGMENTS = f"{BLOCK} int, offset long, leader long, data binary"
_MATCHES = "segment binary, start long, end long"

_ANCHOR_BYTES = 64
_STRETCH_BYTES = 1 << 15

# Maximum windows per segment. This bounds the length of single-byte runs that a scan has to traverse.
_SEGMENT_WINDOWS = 4096

# In a shard's text, 0 is the end-of-text sentinel and 1 terminates each segment.
_SEPARATOR, _FIRST_BYTE = 1, 2


def _window_fits(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions where a window of `length` bytes fits before the end of its text."""
    return arrays.ranges_to_mask(
        bounds[:-1], np.maximum(bounds[1:] - length + 1, bounds[:-1]), bounds[-1]
    )


def _anchored_runs(
    data: np.ndarray, bounds: np.ndarray, length: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and anchor hashes of the runs of windows that share an anchor occurrence."""
    uint64s_per_anchor = max(anchor_bytes // 8, 1)
    candidates_per_window = length - 8 * uint64s_per_anchor + 1
    is_valid_start = _window_fits(bounds, length)
    runs = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for offset in range(0, len(data) - length + 1, _STRETCH_BYTES):
        chunk = data[offset : offset + _STRETCH_BYTES + length - 1]
        hashes = arrays.window_hashes(
            arrays.mix64(arrays.uint64_windows(chunk)[:-7].copy()),
            uint64s_per_anchor,
            stride=8,
        )
        minimizers = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < candidates_per_window:
            step = min(span, candidates_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        is_valid = is_valid_start[offset : offset + len(minimizers)]
        run_bounds = arrays.run_bounds(minimizers, is_valid)
        starts = run_bounds[:-1][is_valid[run_bounds[:-1]]]
        ends = run_bounds[1:][is_valid[run_bounds[:-1]]]
        runs.append(
            (offset + starts, offset + ends, hashes[minimizers[starts] & 0xFFFFFFFF])
        )
    return tuple(map(np.concatenate, zip(*runs)))


def _with_anchors(table: pa.Table, length: int) -> dict:
    starts, ends, anchors = _anchored_runs(
        *arrays.flatten_bytes(table["text"]), length, min(_ANCHOR_BYTES, length // 2)
    )
    return {
        "rows": table,
        "run_starts": starts,
        "run_lengths": ends - starts,
        "anchors": anchors,
    }


def _propose_leaders(block: Block) -> Entries:
    _, bounds = arrays.flatten_bytes(block["rows"]["text"])
    first_indices, group_ids = arrays.group(block["anchors"])
    doc_indices = np.searchsorted(bounds, block["run_starts"], "right").astype(
        np.uint64
    )
    leaders = np.full(len(first_indices), np.iinfo(np.uint32).max, np.uint32)
    np.minimum.at(
        leaders,
        group_ids,
        arrays.combine_hashes(arrays.mix64(doc_indices), block[BLOCK]).astype(
            np.uint32
        ),
    )
    return {
        "key": block["anchors"][first_indices],
        "count": np.minimum(np.bincount(group_ids), 2),
        "leader": leaders | 1,
    }


def _elect_leaders(entries: Entries) -> Entries:
    """Return the smallest proposed leader for each anchor, or 0 if the anchor occurs only once."""
    first_indices, group_ids = arrays.group(entries["key"])
    leaders = entries["leader"][first_indices]
    np.minimum.at(leaders, group_ids, entries["leader"])
    return {
        "leader": np.where(np.bincount(group_ids, entries["count"]) > 1, leaders, 0)[
            group_ids
        ]
    }


def _build_segments(block: Block, length: int) -> Columns:
    data, _ = arrays.flatten_bytes(block["rows"]["text"])
    leaders = block["leader"][arrays.group(block["anchors"])[1]]
    starts, lengths, leaders = (
        values[leaders > 0]
        for values in (block["run_starts"], block["run_lengths"], leaders)
    )
    # Runs are contiguous as long as the cumulative number of skipped windows is unchanged.
    merged_bounds = arrays.run_bounds(
        leaders, starts - arrays.lengths_to_bounds(lengths)[:-1]
    )
    starts, lengths, leaders = (
        starts[merged_bounds[:-1]],
        arrays.reduce_rows(lengths, merged_bounds),
        leaders[merged_bounds[:-1]],
    )

    segment_counts = -(-lengths // _SEGMENT_WINDOWS)
    offsets = np.repeat(starts, segment_counts) + _SEGMENT_WINDOWS * arrays.ranges(
        np.zeros_like(segment_counts), segment_counts
    )
    ends = (
        np.minimum(
            offsets + _SEGMENT_WINDOWS, np.repeat(starts + lengths, segment_counts)
        )
        + length
        - 1
    )
    return {
        BLOCK: np.full(len(offsets), block[BLOCK]),
        "offset": offsets,
        "leader": np.repeat(leaders, segment_counts),
        "data": [data[offset:end].tobytes() for offset, end in zip(offsets, ends)],
    }


def _split_by_anchor(segments: pa.Table, length: int, anchor_bytes: int) -> Columns:
    """Split `segments` into runs of windows that share an anchor, using the anchor hash as the new leader."""
    data, bounds = arrays.flatten_bytes(segments["data"])
    starts, ends, anchors = _anchored_runs(data, bounds, length, anchor_bytes)
    segment_indices = np.searchsorted(bounds, starts, "right") - 1
    return {
        BLOCK: segments[BLOCK].take(segment_indices),
        "offset": segments["offset"].to_numpy()[segment_indices]
        + starts
        - bounds[segment_indices],
        "leader": anchors.view(np.int64),
        "data": [
            data[start : end + length - 1].tobytes() for start, end in zip(starts, ends)
        ],
    }


def _uncrowded(
    segments: DataFrame, length: int, crowded_bytes: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split the segments of skewed leaders, those with more than `crowded_bytes`.

    Returns all segments with a 128-bit content hash, the distinct segments with their `copies` count,
    and the total bytes of the distinct segments.
    """
    anchor_sizes = iter([*range(_ANCHOR_BYTES, length, _ANCHOR_BYTES), length])
    while True:
        segments = checkpoint_and_free_shuffle(
            segments.withColumn("segment", unhex(md5("data")))
        )
        distinct_segments = checkpoint_and_free_shuffle(
            segments.groupBy("leader", "segment", "data").agg(
                count("*").alias("copies")
            )
        )
        leader_sizes = checkpoint_and_free_shuffle(
            distinct_segments.groupBy("leader").agg(
                F.sum(F.length("data")).alias("bytes")
            )
        )
        total_bytes, max_bytes = (
            value or 0
            for value in leader_sizes.agg(F.sum("bytes"), F.max("bytes")).first()
        )
        if max_bytes <= crowded_bytes or not (anchor_bytes := next(anchor_sizes, None)):
            return segments, distinct_segments, total_bytes
        unhashed_segments = segments.drop("segment")
        skewed_leaders = leader_sizes.filter(col("bytes") > crowded_bytes)
        split_batch = partial(
            _split_by_anchor, length=length, anchor_bytes=anchor_bytes
        )
        # Use small batches: with one window per piece, the output is `length` times the size of the input.
        split_segments = map_batches(
            lookup_join(unhashed_segments, skewed_leaders, ["leader"], "left_semi"),
            split_batch,
            _SEGMENTS,
            BLOCK_BYTES // length,
        )
        segments = lookup_join(
            unhashed_segments, skewed_leaders, ["leader"], "left_anti"
        ).unionByName(split_segments)


def _matched_ranges(
    segments: pa.Table, bounds: np.ndarray, repeated: np.ndarray, length: int
) -> Columns:
    """Return the byte ranges of `segments` covered by windows at `repeated` positions or in duplicate segments."""
    in_duplicate_segment = np.repeat(segments["copies"].to_numpy() > 1, np.diff(bounds))
    starts, ends = arrays.true_runs(
        (repeated | in_duplicate_segment) & _window_fits(bounds, length), bounds
    )
    segment_indices = np.searchsorted(bounds, starts, "right") - 1
    starts = starts - bounds[segment_indices]
    ends = ends - bounds[segment_indices] + length - 1
    return {
        "segment": segments["segment"].take(segment_indices),
        "start": starts,
        "end": ends,
    }


def _search_shard(segments: pa.Table, length: int, workspace: Workspace) -> pa.Table:
    data, bounds = arrays.flatten_bytes(segments["data"])
    separators = bounds[1:] + np.arange(len(segments))
    text = workspace.array(len(data) + len(segments) + 1, np.uint16)
    text[separators] = _SEPARATOR
    for index, (start, end) in enumerate(zip(bounds, bounds[1:])):
        text[start + index : end + index] = (
            data[start:end].astype(np.uint16) + _FIRST_BYTE
        )

    suffix_array, lcp = build_suffix_array(text, length, workspace)
    repeated = workspace.array(len(text), np.bool_)
    for chunk in workspace.chunks(len(text)):
        ranks = chunk.start + np.flatnonzero(lcp[chunk] == length)
        repeated[suffix_array[ranks]] = repeated[suffix_array[ranks - 1]] = True
    return pa.table(
        _matched_ranges(segments, bounds, np.delete(repeated[:-1], separators), length)
    )


def _remove_matches(block: Block) -> Columns:
    data, bounds = arrays.flatten_bytes(block["rows"]["text"])
    packed_ranges = np.sort(np.array(block["matches"] or [], np.int64))
    is_removed = arrays.ranges_to_mask(
        packed_ranges >> 32, packed_ranges & 0xFFFFFFFF, len(data)
    )
    starts, ends = arrays.true_runs(is_removed, bounds)
    span_bounds = np.searchsorted(starts, bounds)
    doc_offsets = bounds[arrays.row_indices(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    return {
        ROW_ID: block["rows"][ROW_ID],
        "kept": arrays.to_binary_array(
            data[~is_removed],
            bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds],
        ),
        "n_bytes": np.diff(bounds),
        "spans": arrays.to_list_array(spans, span_bounds),
    }


def shared_workspace(spark: SparkSession) -> Workspace:
    """Create a workspace that spills to the checkpoint directory. Memory mapping requires it to be a mounted path."""
    location = urlsplit(files.qualify_path(spark, get_checkpoint_dir(spark)))
    if location.scheme == "file":
        return Workspace(location.path)
    log.warning(
        "suffix sorting cannot spill to %s; a shard that needs to will fail",
        location.geturl(),
    )
    return Workspace()


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    shard_bytes: int = 2 << 20,
    crowded_bytes: int = 32 << 20,
    workspace: Workspace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove from the UTF-8 encoding of `text` every sequence of `length` bytes that occurs more than once.

    Replaces `text` with `kept` (binary, since a removal may split a character), `n_bytes` and `spans`,
    the maximal removed ranges. All occurrences are removed, within and across documents, and duplicates
    are detected on the original input. The other parameters affect only performance: shards hold about
    `shard_bytes`, a leader with more than `crowded_bytes` is split, and sorting spills to `workspace`.

    Null text is treated as empty, text shorter than `length` bytes is unchanged, and duplicate rows of
    at least that length lose all their bytes. Document ids are ignored.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    sort_workspace = workspace or shared_workspace(docs.sparkSession)
    rows = pack_text_rows(docs, _RESULTS)
    block_fields = ["rows", "run_starts", "run_lengths", "anchors"]
    packed = pack_blocks(
        rows, block_bytes, partial(_with_anchors, length=length), block_fields
    )
    leaders = exchange(
        packed,
        ask=_propose_leaders,
        request={"key": np.uint64, "count": np.uint8, "leader": np.uint32},
        answer=_elect_leaders,
        reply={"leader": np.uint32},
        expected_entries=4 * packed.n_bytes // length,
    )
    build_segments = partial(_build_segments, length=length)
    segments = map_blocks(packed.plus(leaders).blocks, build_segments, _SEGMENTS)
    segments, distinct_segments, distinct_bytes = _uncrowded(
        segments, length, crowded_bytes
    )

    n_shards = distinct_bytes // shard_bytes + 1
    matches = (
        distinct_segments.withColumn("shard", pmod(F.hash("leader"), lit(n_shards)))
        .transform(deal, "shard", n_shards)
        .groupBy("shard")
        .applyInArrow(
            lambda table: _search_shard(table, length, sort_workspace), _MATCHES
        )
    )
    matches_by_segment = checkpoint_and_free_shuffle(
        matches.groupBy("segment").agg(
            collect_list(struct("start", "end")).alias("ranges")
        )
    )
    match_ranges = lookup_join(
        segments.drop("data"), matches_by_segment, ["segment"]
    ).select(BLOCK, "offset", inline("ranges"))
    packed_range = (
        shiftleft(col("offset") + col("start"), 32) + col("offset") + col("end")
    )
    matches_by_block = match_ranges.groupBy(BLOCK).agg(
        collect_list(packed_range).alias("matches")
    )
    blocks_with_matches = packed.plus(matches_by_block).blocks.select("rows", "matches")
    return unpack_rows(
        map_blocks(
            blocks_with_matches, _remove_matches, schema_with_row_struct(rows, _RESULTS)
        )
    )
