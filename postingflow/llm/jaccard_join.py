"""Exact Jaccard similarity clustering of documents using PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Shingle sets are banded by size, which turns the Jaccard threshold into a bound on the Hamming distance
between two sets. The shingle domain is hashed into parts of three cells each, and every subset of two
cells of a part gives one signature. Similar sets differ in at most one cell of some part, so they
share a signature. Nothing is sampled or capped, and three optimizations keep the work near linear:

- Identical sets are deduplicated into one node, and shingles unique to one document are only counted.
- Prefix filtering keeps just enough signatures per set to cover its allowed distance, rarest first, so
  boilerplate creates no bucket unless a text is mostly boilerplate.
- Buckets are not expanded into all pairs. Members are compared with one hub, and only those left
  outside the hub's component are compared with the others, in tiles of bounded size. Heavily
  overlapping buckets, such as those of pages built from one template, are merged and searched once.

Every joined table grows with the corpus, so all joins are sort-merge joins and no rows pass through the Spark driver.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from postingflow.llm import arrays
from postingflow.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Entries,
    exchange,
    map_blocks,
    pack_blocks,
)
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    row_join_key,
    checkpoint_and_free_shuffle,
    wrap,
)
from postingflow.operators.graph import connected_components, with_component
from postingflow.operators.skew import merge_lookup_join

_CELLS = 3
_SUBSETS = np.array(list(combinations(range(_CELLS), _CELLS - 1)))
_LEAST_PARTS = 8
_BYTES_PER_SHINGLE = 6

# Each probe scans every set in its tile, so limit the number of sets per tile as well as the number of shingles.
_TILE_SETS = 1 << 10

_SETS = """doc_id long, row_key long, n_shingles long, node long,
           commonness double, shared array<long>, signatures array<long>"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent`%."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie between 1 and 100"
            )

    def links(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts numbers, arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def least_overlap(self, size):
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        return -(-self.percent * size // 100)


def _shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes, and each text's set as a ragged array of indices into them."""
    words = arrays.Words.of(texts, lower=True)
    # Pad texts shorter than the shingle width so they produce one shingle.
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    lengths = words.counts + padding
    shingles = arrays.window_hashes(hashes, width)[
        arrays.window_starts(arrays.lengths_to_bounds(lengths), width)
    ]
    first_idx, shingle_ids = arrays.group(shingles)
    pairs = np.sort(
        np.repeat(np.arange(len(lengths)) << 32, np.maximum(lengths - width + 1, 0))
        | shingle_ids
    )
    pairs = pairs[arrays.run_bounds(pairs)[:-1]]
    return (
        shingles[first_idx],
        pairs & 0xFFFFFFFF,
        np.searchsorted(pairs, np.arange(len(lengths) + 1) << 32),
    )


def _count_shingles(block: Block, width: int) -> Entries:
    shingles, shingle_ids, _ = _shingle_sets(block["rows"]["text"], width)
    return {"key": shingles, "documents": np.bincount(shingle_ids)}


def _compute_shingle_frequencies(entries: Entries) -> Entries:
    """Return each shingle's log-scaled document `frequency`, which is 0 only if it occurs in a single document."""
    _, group_ids = arrays.group(arrays.mix64(entries["key"].astype(np.uint64)))
    return {
        "frequency": (4 * np.log2(np.bincount(group_ids, entries["documents"]))).astype(
            np.uint8
        )[group_ids]
    }


def _band_signatures(
    shared: np.ndarray, frequency: np.ndarray, band: int, parts: int, max_distance: int
) -> np.ndarray:
    """Return signatures such that any set in the band within Hamming distance `max_distance` shares at least one."""
    salted = arrays.combine_hashes(shared, band)
    cell_ids = ((salted >> 32) * np.uint64(parts * _CELLS) >> 32).view(np.int64)
    hash_sums = np.zeros(parts * _CELLS, np.uint64)
    min_frequency = np.full(parts * _CELLS, 255, np.uint8)
    np.add.at(hash_sums, cell_ids, salted)
    np.minimum.at(min_frequency, cell_ids, frequency)
    hash_sums = hash_sums.reshape(parts, _CELLS)[:, _SUBSETS].sum(axis=2).ravel()
    min_frequency = (
        min_frequency.reshape(parts, _CELLS)[:, _SUBSETS].min(axis=2).ravel()
    )

    # Prefix filter: all sets sort signatures in the same order, so those before the first match are all mismatches.
    # One mismatched signature in a part implies one difference, and mismatching all of them implies a second.
    order = np.argsort(min_frequency, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    increments = np.zeros(len(order), np.int64)
    increments[rank.reshape(parts, -1).min(axis=1)] = increments[
        rank.reshape(parts, -1).max(axis=1)
    ] = 1
    min_distance = np.cumsum(increments[: np.count_nonzero(min_frequency < 255)])
    prefix = order[
        : min(
            np.searchsorted(min_distance, max_distance, "right") + 1, len(min_distance)
        )
    ]
    signatures = arrays.combine_hashes(hash_sums[prefix], prefix)
    # Sets that could match on empty cells alone would all land in one bucket, so they use shingles as signatures instead.
    return (
        signatures
        if min_distance[-1] > max_distance
        else np.concatenate([signatures, salted[: max_distance + 1]])
    )


def compute_signatures(
    shared: np.ndarray, frequency: np.ndarray, size: int, similarity: SimilarityConfig
) -> np.ndarray:
    """Return the signatures of a set of `size` shingles, given the sorted hashes of those other sets may share.

    Band b holds the sets with fewer than 2**b shared shingles. A pair is matched in the band of its smaller set.
    """

    def allowed_distance(overlap: int) -> int:
        return overlap * (100 - similarity.percent) // similarity.percent

    signatures = []
    for band in range(
        similarity.least_overlap(size).bit_length(), len(shared).bit_length() + 1
    ):
        max_size = (1 << band) - 1
        max_distance = allowed_distance(min(len(shared), max_size)) - (
            size - len(shared)
        )
        signatures.append(
            _band_signatures(
                shared,
                frequency,
                band,
                allowed_distance(max_size) + _LEAST_PARTS,
                max_distance,
            )
        )
    return np.concatenate(signatures)


def _build_set_rows(block: Block, similarity: SimilarityConfig) -> Columns:
    """Return one row per document, computing signatures once per distinct set in the block that may have a match."""
    rows = block["rows"]
    shingles, shingle_ids, bounds = _shingle_sets(
        rows["text"], similarity.shingle_words
    )
    shingles = shingles[shingle_ids]
    frequency = block["frequency"][shingle_ids]
    sizes = np.diff(bounds)
    nodes = arrays.reduce_rows(arrays.mix64(shingles), bounds)
    n_shared = arrays.reduce_rows(frequency > 0, bounds)

    shared = [None] * len(rows)
    signatures = [None] * len(rows)
    first_idx = arrays.group(nodes)[0]
    for row in first_idx[
        n_shared[first_idx] >= np.maximum(similarity.least_overlap(sizes[first_idx]), 1)
    ]:
        shared_idx = bounds[row] + np.flatnonzero(
            frequency[bounds[row] : bounds[row + 1]]
        )
        shared[row] = shingles[shared_idx].view(np.int64)
        signatures[row] = compute_signatures(
            shingles[shared_idx], frequency[shared_idx], int(sizes[row]), similarity
        ).view(np.int64)
    return {
        "doc_id": rows["doc_id"],
        "row_key": rows["row_key"],
        "n_shingles": sizes,
        "node": np.where(sizes > 0, nodes.view(np.int64), rows["row_key"].to_numpy()),
        # Break ties by hash so that hub selection is deterministic across task retries.
        "commonness": (arrays.reduce_rows(frequency, bounds) + nodes / 2**64)
        / np.maximum(sizes, 1),
        "shared": shared,
        "signatures": signatures,
    }


def _build_stars(sets: DataFrame) -> DataFrame:
    """Return (`hub`, `node`) edges from the set with the highest `commonness` in each signature bucket to the others."""
    exploded = sets.select(
        "node", "commonness", explode("signatures").alias("signature")
    )
    buckets = exploded.groupBy("signature").agg(
        max_by("node", "commonness").alias("hub"), count("*").alias("sets")
    )
    hubs = buckets.filter(col("sets") > 1).select("signature", "hub")
    with_hubs = merge_lookup_join(exploded, hubs, ["signature"])
    return with_hubs.filter(col("hub") != col("node")).select("hub", "node").distinct()


def _link_to_hubs(
    stars: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    hubs = sets.select("node", "n_shingles", "shared").toDF(
        "hub", "hub_shingles", "hub_shared"
    )
    pairs = merge_lookup_join(
        stars.join(sets.select("node", "n_shingles", "shared").hint("merge"), "node"),
        hubs,
        ["hub"],
    )
    overlap = F.size(array_intersect("shared", "hub_shared")).cast("long")
    linked = pairs.filter(
        similarity.links(overlap, col("n_shingles"), col("hub_shingles"))
    )
    return linked.select(col("hub").alias("a"), col("node").alias("b"))


class _TileIndex:
    """Inverted index over the sets in one tile, keyed by each set's prefix of rarest shingles."""

    def __init__(self, tile: pa.Table, similarity: SimilarityConfig):
        shared = tile["shared"].combine_chunks()
        self.similarity = similarity
        self.sizes = tile["n_shingles"].to_numpy()
        self.lengths = shared.value_lengths().to_numpy().astype(np.int64)
        self.bounds = arrays.lengths_to_bounds(self.lengths)
        first_idx, shingle_ids = arrays.group(
            shared.flatten().to_numpy().view(np.uint64)
        )
        # Renumber shingles by ascending frequency. Linked sets then share at least one prefix shingle.
        rank = arrays.stable_argsort(arrays.stable_argsort(np.bincount(shingle_ids)))
        self.shingles = (
            np.sort((arrays.row_indices(self.bounds) << 32) | rank[shingle_ids])
            & 0xFFFFFFFF
        )
        self.n_leading = self.lengths - similarity.least_overlap(self.sizes) + 1
        prefixes = self.shingles[arrays.ranges(self.bounds[:-1], self.n_leading)]
        self.holders = np.repeat(np.arange(len(tile)), self.n_leading)[
            arrays.stable_argsort(prefixes)
        ]
        self.n_holders = np.bincount(prefixes, minlength=len(first_idx))
        self.first_holder = arrays.lengths_to_bounds(self.n_holders)
        self.last_leading = self.shingles[self.bounds[:-1] + self.n_leading - 1]
        self.in_probe = np.zeros(len(first_idx), bool)

    def linked(self, probe: int, names: np.ndarray) -> np.ndarray:
        """Return the rows linked to row `probe`, skipping those with the same label in `names`."""
        is_linked = self.similarity.links
        lengths = self.lengths
        sizes = self.sizes
        probe_set = self.shingles[self.bounds[probe] : self.bounds[probe + 1]]
        prefix = probe_set[: self.n_leading[probe]]
        candidates = self.holders[
            arrays.ranges(self.first_holder[prefix], self.n_holders[prefix])
        ]
        prefix_hits = np.bincount(candidates, minlength=len(names))
        candidates = np.flatnonzero((prefix_hits > 0) & (names != names[probe]))
        # The prefix that ends first has been fully compared, so only that set's suffix can add to the overlap.
        ends_first = np.where(
            self.last_leading[candidates] < self.last_leading[probe], candidates, probe
        )
        max_overlap = np.minimum(
            prefix_hits[candidates] + (lengths - self.n_leading)[ends_first],
            np.minimum(lengths[candidates], len(probe_set)),
        )
        candidates = candidates[is_linked(max_overlap, sizes[candidates], sizes[probe])]
        if not len(candidates):
            return candidates
        self.in_probe[probe_set] = True
        is_common = self.in_probe[
            self.shingles[arrays.ranges(self.bounds[candidates], lengths[candidates])]
        ]
        self.in_probe[probe_set] = False
        overlaps = arrays.reduce_rows(
            is_common, arrays.lengths_to_bounds(lengths[candidates])
        )
        return candidates[is_linked(overlaps, sizes[candidates], sizes[probe])]


def _num_strips(n_shingles: Column, tile_shingles: int) -> Column:
    return ceil(
        greatest(F.sum(n_shingles) / tile_shingles, count(n_shingles) / _TILE_SETS)
    )


def _assign_tiles(is_probe: Column) -> Column:
    """Replicate each set across one row of its tile grid and, if `is_probe`, across one column as a probe."""

    def tile_struct(row: Column, column: Column, probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(probe).alias("probe")
        )

    def index_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    member_tiles = transform(
        index_range("columns"),
        lambda column: tile_struct(pmod("node", "rows"), column, probe=False),
    )
    probe_tiles = transform(
        index_range("rows"),
        lambda row: tile_struct(row, pmod("node", "columns"), probe=True),
    )
    return inline(
        when(is_probe, concat(member_tiles, probe_tiles)).otherwise(member_tiles)
    )


def _find_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough edges (`a`, `b`) between components to connect each probe to all similar members of the tile.

    A pair of probes occurs twice in a grid, and is only compared where the smaller node id is the probe.
    """
    index = _TileIndex(tile, similarity)
    components = tile["component"].to_numpy().copy()
    nodes, is_outside, is_probe = (
        tile[name].to_numpy() for name in ("node", "outside", "probe")
    )
    links = []
    for probe in np.flatnonzero(is_probe):
        compared_elsewhere = is_probe | (is_outside & (nodes < nodes[probe]))
        if len(
            matches := index.linked(
                probe, np.where(compared_elsewhere, components[probe], components)
            )
        ):
            matched_components = np.unique(components[matches])
            links += [
                (components[probe], component) for component in matched_components
            ]
            components[np.isin(components, matched_components)] = components[probe]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), names=["a", "b"])


def _plan_grids(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the grid size (`rows`, `columns`) and shingles shuffled (`shipped`) for each hub with unconnected members."""
    n_shared = col("n_shared")
    n_probe_shared = when(col("component") != col("home"), col("n_shared"))
    n_rows = _num_strips(n_shared, tile_shingles)
    n_columns = _num_strips(n_probe_shared, tile_shingles)
    grids = members.groupBy("hub").agg(
        n_rows.alias("rows"),
        n_columns.alias("columns"),
        (
            F.sum(n_shared).cast("double") * n_columns
            + F.sum(n_probe_shared).cast("double") * n_rows
        ).alias("shipped"),
        (F.min("component") != F.max("component")).alias("divided"),
    )
    return grids.filter("divided").drop("divided")


def _merge_overlapping_stars(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Merge stars that share sets under one hub wherever a combined grid shuffles less data than separate grids.

    Templated pages, which each belong to many hubs, are then shuffled once, while long chains of small stars stay separate.
    """
    grids = checkpoint_and_free_shuffle(_plan_grids(members, tile_shingles))
    members = checkpoint_and_free_shuffle(
        merge_lookup_join(members, grids, ["hub"], "left_semi")
    )
    if grids.isEmpty():
        return members
    star_groups = checkpoint_and_free_shuffle(
        connected_components(
            members.select(col("hub").alias("a"), col("node").alias("b"))
        )
    )
    members = with_component(members, "hub", star_groups, into="family")
    merged = members.withColumn("hub", col("family")).drop("home").distinct()
    sizes = merged.groupBy("hub", "component").count()
    largest_components = sizes.groupBy("hub").agg(
        max_by("component", struct("count", "component")).alias("home")
    )
    merged = checkpoint_and_free_shuffle(
        merge_lookup_join(merged, largest_components, ["hub"])
    )

    unmerged_costs = (
        with_component(grids, "hub", star_groups, into="hub")
        .groupBy("hub")
        .agg(F.sum("shipped").alias("apart"))
    )
    to_merge = (
        _plan_grids(merged, tile_shingles)
        .join(unmerged_costs.hint("merge"), "hub")
        .filter(col("shipped") < col("apart"))
    )
    to_merge = to_merge.select(col("hub").alias("family"))
    unmerged = merge_lookup_join(members, to_merge, ["family"], "left_anti")
    return checkpoint_and_free_shuffle(
        unmerged.unionByName(
            merge_lookup_join(merged, to_merge, ["family"], "left_semi")
        ).drop("family")
    )


def _tiles(
    stars: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Assign sets to tiles. Every link the hub comparison missed has an endpoint outside its hub's component."""
    members = with_component(
        with_component(stars, "node", components), "hub", components, into="home"
    )
    sizes = sets.select(
        "node", "n_shingles", F.size("shared").cast("long").alias("n_shared")
    )
    members = checkpoint_and_free_shuffle(members.join(sizes.hint("merge"), "node"))
    min_sizes = members.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    members = merge_lookup_join(members, min_sizes, ["hub"]).filter(
        similarity.links(col("n_shared"), col("n_shingles"), col("smallest"))
    )
    # Checkpoint between joins on hub. Otherwise they share one shuffle, which prevents skewed hubs from being split.
    members = _merge_overlapping_stars(
        checkpoint_and_free_shuffle(members.drop("smallest")), tile_shingles
    )
    members = merge_lookup_join(members, _plan_grids(members, tile_shingles), ["hub"])
    members = members.join(sets.select("node", "shared").hint("merge"), "node")
    is_outside = (col("component") != col("home")).alias("outside")
    return members.select(
        "hub",
        "node",
        "component",
        "n_shingles",
        "shared",
        is_outside,
        _assign_tiles(is_outside),
    )


def _count_tile_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Count the `links` of each `node` in a tile. Core sets never probe, so matching probes update their counts."""
    index = _TileIndex(tile, similarity)
    nodes, copies, is_core, is_probe = (
        tile[name].to_numpy() for name in ("node", "copies", "core", "probe")
    )
    link_counts = np.zeros(len(tile), np.int64)
    for probe in np.flatnonzero(is_probe):
        matches = index.linked(probe, nodes)
        link_counts[probe] = copies[matches[~is_probe[matches]]].sum()
        link_counts[matches[is_core[matches]]] += copies[probe]
    return pa.table({"node": nodes, "links": link_counts}).filter(link_counts > 0)


def _count_links_per_node(
    clustered: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
) -> DataFrame:
    """Return `n_links` for each `node` in `sets`: the number of other rows that each of its rows is linked to."""
    members = (
        clustered.groupBy("component", "node")
        .agg(count("*").alias("copies"))
        .join(sets.hint("merge"), "node")
    )
    centres = members.groupBy("component").agg(
        max_by("node", "commonness").alias("node")
    )
    centres = centres.join(sets.hint("merge"), "node").select(
        "component", col("shared").alias("centre")
    )
    # Overlap with the centre gives a lower bound on the overlap between two sets, so any two core sets are linked.
    min_overlap = 2 * F.size(array_intersect("shared", "centre")).cast("long") - F.size(
        "centre"
    )
    core_flag = similarity.links(
        min_overlap, col("n_shingles"), col("n_shingles")
    ).alias("core")
    columns = ["component", "node", "copies", "n_shingles", "shared"]
    members = checkpoint_and_free_shuffle(
        merge_lookup_join(members, centres, ["component"]).select(*columns, core_flag)
    )

    is_core = col("core")
    grids = members.groupBy("component").agg(
        _num_strips(F.size("shared"), tile_shingles).alias("rows"),
        _num_strips(when(~is_core, F.size("shared")), tile_shingles).alias("columns"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
    )
    members = merge_lookup_join(members, grids, ["component"])
    known_counts = members.select(
        "node",
        (when(is_core, col("core_copies")).otherwise(col("copies")) - 1).alias("links"),
    )
    tiled = members.filter(col("columns") > 0).select(
        *columns, is_core, _assign_tiles(~is_core)
    )
    tiles = tiled.groupBy("component", "row", "column")
    tile_counts = tiles.applyInArrow(
        lambda table: _count_tile_links(table, similarity), "node long, links long"
    )
    return (
        known_counts.union(tile_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("n_links"))
    )


def _row_key() -> Column:
    return xxhash64(col("doc_id").cast("long"), col("text").cast("string"))


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return every row with its set's `node` and an arbitrary `component` label, plus the sets that may have a link."""
    rows = docs.select(
        col("doc_id").cast("long"),
        _row_key().alias("row_key"),
        col("text").cast("string"),
    )
    packed = pack_blocks(rows, block_bytes)
    # A 32-bit hash is enough here: collisions only overestimate a shingle's frequency.
    frequencies = exchange(
        packed,
        ask=partial(_count_shingles, width=similarity.shingle_words),
        request={"key": np.uint32, "documents": np.uint32},
        answer=_compute_shingle_frequencies,
        reply={"frequency": np.uint8},
        expected_entries=packed.n_bytes // _BYTES_PER_SHINGLE,
    )
    build_rows = partial(_build_set_rows, similarity=similarity)
    set_rows = checkpoint_and_free_shuffle(
        map_blocks(packed.plus(frequencies).blocks, build_rows, _SETS)
    )
    sets = checkpoint_and_free_shuffle(
        set_rows.filter(col("shared").isNotNull())
        .drop("doc_id", "row_key")
        .dropDuplicates(["node"])
    )

    stars = checkpoint_and_free_shuffle(_build_stars(sets))
    hub_components = checkpoint_and_free_shuffle(
        connected_components(
            checkpoint_and_free_shuffle(_link_to_hubs(stars, sets, similarity))
        )
    )
    tiles = _tiles(stars, sets, hub_components, similarity, tile_shingles).groupBy(
        "hub", "row", "column"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _find_tile_links(tile, similarity), "a long, b long"
    )
    merged_components = connected_components(checkpoint_and_free_shuffle(tile_links))
    members = with_component(
        set_rows.select("doc_id", "row_key", "n_shingles", "node"),
        "node",
        hub_components,
    )
    return (
        checkpoint_and_free_shuffle(
            with_component(members, "component", merged_components)
        ),
        sets,
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1 << 19,
    block_bytes: int = BLOCK_BYTES,
    count_links: bool = False,
) -> DataFrame:
    """Return only `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for every row.

    Words are compared by 64-bit hash after ASCII lowercasing. A text shorter than a shingle counts as
    one shingle; a null or wordless text has none and links to nothing. Duplicate rows each get a
    result. A row with a null id is linked like any other and takes its group's id, if there is one.
    `tile_shingles` and `block_bytes` bound memory per task and do not affect the result.

    `count_links` adds `n_links`, the exact number of other rows that a row is directly linked to. Exact
    duplicates and texts close to their group's centre are counted in aggregate. Every other text is
    compared with its group in tiles, so the cost is quadratic for a large, loosely connected group.
    """
    clustered, sets = _assign_components(docs, similarity, tile_shingles, block_bytes)
    component_ids = clustered.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    result = merge_lookup_join(clustered, component_ids, ["component"]).select(
        "node", "doc_id", "n_shingles", "component_id"
    )
    if count_links:
        link_counts = _count_links_per_node(clustered, sets, similarity, tile_shingles)
        result = merge_lookup_join(result, link_counts, ["node"], "left").fillna(
            {"n_links": 0}
        )
    return result.drop("node")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 1 << 19,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each of the `near_duplicate_groups`, with all its columns.

    Ties on id are broken by the hash of the text. Duplicate rows are reduced to one.
    """
    clustered, _ = _assign_components(docs, similarity, tile_shingles, block_bytes)
    first_row = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))
    # Use the same join key type on both sides. Otherwise the join casts the key and shuffles all texts a second time.
    key_type = "struct<hash: long, doc_id: long>"
    canonical_key = row_join_key(first_row["doc_id"], first_row["row_key"]).cast(
        key_type
    )
    canonical_keys = clustered.groupBy("component").agg(canonical_key.alias("identity"))
    rows = wrap(
        docs,
        without=[],
        identity=row_join_key(col("doc_id"), _row_key()).cast(key_type),
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(canonical_keys.hint("merge"), "identity", "left_semi")
        .select(f"{ROW_ID}.*")
    )
