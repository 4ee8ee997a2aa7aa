"""Format conversations as prefix trees, so that a model computes shared turns only once.

Conversations that start with the same turns are merged into a tree with one node per turn. Tokens
are laid out depth first. Each token keeps its position id from its own conversation and attends
only to its node and that node's ancestors, so its context is the same as without the merge.

Sorting conversations puts them in left-to-right leaf order, so a task builds trees in one streaming
pass. Conversations are assigned to buckets using only hashes. A hot prefix with too much text under
it, such as a common system prompt, is salted to spread its branches across several buckets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from postingflow.llm import arrays
from postingflow.llm.bpe import Vocabulary, encode_batch
from postingflow.llm.chat_template import ChatTemplate, Turn
from postingflow.llm.tasks import (
    Columns,
    as_arrow_schema,
    map_batches,
    rebatch,
    checkpoint_and_free_shuffle,
)
from postingflow.operators.skew import lookup_join

DEFAULT_TEMPLATE = ChatTemplate()

_BATCH_BYTES = 4 << 20
_INTERVAL_FIELDS = "start: int, end: int"

# The token ids and loss mask of a turn.
Tokens = tuple[np.ndarray, np.ndarray]


def _tree_schema(id_type: DataType) -> str:
    return (
        "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
        f"nodes array<struct<{_INTERVAL_FIELDS}, parent: int, weight: int, attends: array<struct<{_INTERVAL_FIELDS}>>>>, "
        f"conversations array<struct<conv_id: {id_type.simpleString()}, last_node: int>>"
    )


@dataclass
class _PrefixTree:
    """A prefix tree built by appending to its rightmost `path`, a list of (turn, node index) pairs."""

    path: list[tuple[Turn, int]] = field(default_factory=list)
    nodes: list[dict] = field(default_factory=list)
    tokens: list[Tokens] = field(default_factory=list)
    first_positions: list[int] = field(default_factory=list)
    conversations: list[dict] = field(default_factory=list)
    length: int = 0

    def shared_turns(self, turns: list[Turn]) -> int:
        mismatches = (
            depth
            for depth, (turn, (path_turn, _)) in enumerate(zip(turns, self.path))
            if turn != path_turn
        )
        return next(mismatches, min(len(turns), len(self.path)))

    def has_room(
        self, turns: list[Turn], encoded: dict[Turn, Tokens], max_tokens: int
    ) -> bool:
        """Return whether the conversation shares a prefix with this tree and fits in it.

        A conversation that adds no tokens counts only against the limit on the number of conversations.
        """
        num_shared = self.shared_turns(turns)
        num_new_tokens = sum(len(encoded[turn][0]) for turn in turns[num_shared:])
        fits = not num_new_tokens or self.length + num_new_tokens <= max_tokens
        return num_shared > 0 and fits and len(self.conversations) < max_tokens

    def add(
        self, conv_id: object, turns: list[Turn], encoded: dict[Turn, Tokens]
    ) -> None:
        del self.path[self.shared_turns(turns) :]
        for turn in turns[len(self.path) :]:
            self._grow(turn, encoded[turn])
        for _, node_index in self.path:
            self.nodes[node_index]["weight"] += 1
        self.conversations.append({"conv_id": conv_id, "last_node": self.path[-1][1]})

    def _grow(self, turn: Turn, tokens: Tokens) -> None:
        parent = self.path[-1][1] if self.path else None
        inherited = [] if parent is None else self.nodes[parent]["attends"]
        start = self.length
        end = self.length + len(tokens[0])
        # A first child is contiguous with its parent, so a path has one interval per branch rather than per turn.
        attends = (
            [*inherited[:-1], (inherited[-1][0], end)]
            if inherited and inherited[-1][1] == start
            else [*inherited, (start, end)]
        )
        self.path.append((turn, len(self.nodes)))
        self.nodes.append(
            {
                "start": start,
                "end": end,
                "parent": parent,
                "weight": 0,
                "attends": attends,
            }
        )
        self.tokens.append(tokens)
        self.first_positions.append(sum(high - low for low, high in inherited))
        self.length = end


def _trees_to_columns(trees: list[_PrefixTree]) -> Columns:
    ids, loss_masks = zip(*(tokens for tree in trees for tokens in tree.tokens))
    first_positions = np.array(
        [position for tree in trees for position in tree.first_positions]
    )
    positions = arrays.ranges(
        first_positions, np.array([len(turn_ids) for turn_ids in ids])
    )
    bounds = arrays.lengths_to_bounds([tree.length for tree in trees])
    return {
        "input_ids": arrays.to_list_array(np.concatenate(ids), bounds),
        "position_ids": arrays.to_list_array(positions.astype(np.int32), bounds),
        "loss_mask": arrays.to_list_array(np.concatenate(loss_masks), bounds),
        "nodes": [tree.nodes for tree in trees],
        "conversations": [tree.conversations for tree in trees],
    }


def _encode_turns(
    turns: list[Turn], vocabulary: Vocabulary, template: ChatTemplate
) -> dict[Turn, Tokens]:
    """Tokenize each turn. Each control string is one token, and the texts between them are encoded separately."""
    control_ids = {
        control: len(vocabulary.tokens) + index
        for index, control in enumerate(template.controls)
    }
    turn_segments = [template.segments(turn) for turn in turns]
    # Appending an empty text after the closing control makes each turn a sequence of (control, text) pairs.
    ids, bounds = encode_batch(
        vocabulary,
        pa.array(
            [text for segments in turn_segments for text in (*segments[1::2], "")]
        ),
    )
    turn_bounds = arrays.lengths_to_bounds(
        [len(segments) // 2 + 1 for segments in turn_segments]
    )
    text_loss_mask = np.zeros(turn_bounds[-1], bool)
    text_loss_mask[turn_bounds[1:] - 2] = [
        role in template.learned_roles for role, _ in turns
    ]

    control_tokens = [
        control_ids[control] for segments in turn_segments for control in segments[::2]
    ]
    ids = np.insert(ids.astype(np.int32), bounds[:-1], control_tokens)
    control_loss_mask = np.roll(text_loss_mask, 1) & template.learns_closing
    loss_mask = np.insert(
        np.repeat(text_loss_mask, np.diff(bounds)), bounds[:-1], control_loss_mask
    )
    offsets = (bounds[turn_bounds] + turn_bounds).tolist()
    return {
        turn: (ids[start:end], loss_mask[start:end])
        for turn, start, end in zip(turns, offsets, offsets[1:])
    }


def _prefix_hashes(rows: DataFrame) -> DataFrame:
    """Return each conversation's size in `bytes` and the `path` of its prefix hashes. No text is shuffled."""
    hashed_df = rows.select(
        "conv_id",
        "turn",
        xxhash64("role", "text").alias("hash"),
        (octet_length("text") + 16).alias("bytes"),
    )
    depth_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"), "hash")
    cumulative_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("turn"))
    numbered_df = hashed_df.withColumn("depth", row_number().over(depth_window))
    prefixes_df = numbered_df.withColumn(
        "prefix", bit_xor(xxhash64("depth", "hash")).over(cumulative_window)
    )
    path = sort_array(collect_list(struct("depth", "prefix")))["prefix"]
    return prefixes_df.groupBy("conv_id").agg(
        path.alias("path"), F.sum("bytes").alias("bytes")
    )


def _assign_buckets(rows: DataFrame, bucket_bytes: int) -> DataFrame:
    """Assign a `bucket` to each conversation that shares its first turn with another.

    A branch of at most `bucket_bytes` stays in one bucket. A larger (hot) prefix is salted across as many
    buckets as its size requires, and each such branch below it is hashed into one of them, as is each
    conversation that ends on a hot prefix.
    """
    paths_df = checkpoint_and_free_shuffle(_prefix_hashes(rows)).withColumn(
        "root", col("path")[0]
    )
    shared_root_df = lookup_join(
        paths_df,
        paths_df.groupBy("root").count().filter("count > 1"),
        ["root"],
        "left_semi",
    )
    prefixes_df = shared_root_df.select(
        "*", posexplode("path").alias("depth", "prefix")
    ).select(
        "conv_id",
        "root",
        "bytes",
        "depth",
        "prefix",
        coalesce(get("path", col("depth") + 1), xxhash64("conv_id")).alias("branch"),
    )
    hot_prefixes_df = (
        prefixes_df.groupBy("prefix")
        .agg(ceil(F.sum("bytes") / bucket_bytes).alias("ways"))
        .filter("ways > 1")
    )
    salted_key = xxhash64("prefix", pmod("branch", "ways"))
    deepest_salted_key = max_by(salted_key, when(col("ways").isNotNull(), col("depth")))
    bucket = coalesce(deepest_salted_key, col("root")).alias("bucket")
    return checkpoint_and_free_shuffle(
        lookup_join(prefixes_df, hot_prefixes_df, ["prefix"], "left")
        .groupBy("conv_id", "root")
        .agg(bucket)
        .drop("root")
    )


def _string_or_empty(name: str) -> Column:
    return coalesce(col(name).cast("string"), lit("")).alias(name)


def format_trees(
    turns: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    tree_tokens: int = 1 << 15,
    bucket_bytes: int = 1 << 16,
) -> DataFrame:
    """Convert `turns` (`conv_id`, `turn`, `role`, `text`) into training sequences, one row per tree.

    - `input_ids`, `position_ids` and `loss_mask` have one entry per token. The template's control
      strings take the ids after the vocabulary's. The mask covers the texts of the learned roles and,
      if `learns_closing` is set, their closing controls. It never covers a turn's first token, so each
      target token is predicted from the preceding token in the row, as in an unmerged sequence.
    - `nodes` holds each turn's token range (`start`, `end`), its `parent`, and its loss `weight`: the
      number of conversations that share the node. A token attends causally to the tokens in the
      half-open intervals listed in its node's `attends`.
    - `conversations` holds each conversation's `conv_id` and `last_node`. Each is in exactly one tree.

    A new tree is started before the current one would exceed `tree_tokens`, duplicating any turns that
    both need. A longer conversation gets its own tree and is never truncated. Only conversations that
    share a prefix are shuffled a second time, in buckets of about `bucket_bytes`.

    Rows are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as separate
    turns; rows that tie on `turn` count as one prefix step during bucketing. A null role or text is
    treated as empty, rows with a null id form one conversation, and other columns are dropped.
    """
    rows = turns.select(
        "conv_id", "turn", _string_or_empty("role"), _string_or_empty("text")
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn").alias("last"), "turn", "role", "text"))
    )
    # A struct join key is never null, so null ids match and both branches below reuse the same shuffle.
    join_key = struct("conv_id").alias("key")
    conversations_df = (
        rows.select(join_key, "turn", "role", "text")
        .repartition("key")
        .groupBy("key")
        .agg(
            transform(sorted_turns, lambda turn: turn.dropFields("last", "turn")).alias(
                "turns"
            )
        )
        .join(
            _assign_buckets(rows, bucket_bytes).select(join_key, "bucket"),
            "key",
            "left",
        )
        .select("key.conv_id", "bucket", "turns")
    )
    unbucketed_df = conversations_df.filter("bucket IS NULL")
    bucketed_df = conversations_df.filter("bucket IS NOT NULL")
    sorted_df = bucketed_df.repartition("bucket").sortWithinPartitions(
        "bucket", "turns", "conv_id"
    )
    schema = _tree_schema(rows.schema["conv_id"].dataType)
    arrow_schema = as_arrow_schema(schema)

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, current_bucket = [], None
        for table in rebatch(batches, _BATCH_BYTES):
            conversations = [
                [(turn["role"], turn["text"]) for turn in conv]
                for conv in table["turns"].to_pylist()
            ]
            encoded = _encode_turns(
                list({turn: None for conv in conversations for turn in conv}),
                vocabulary,
                template,
            )
            for conv_id, bucket, conv in zip(
                table["conv_id"].to_pylist(), table["bucket"].to_pylist(), conversations
            ):
                if (
                    bucket is None
                    or bucket != current_bucket
                    or not trees[-1].has_room(conv, encoded, tree_tokens)
                ):
                    trees.append(_PrefixTree())
                trees[-1].add(conv_id, conv, encoded)
                current_bucket = bucket
            if len(trees) > 1:
                yield from pa.table(
                    _trees_to_columns(trees[:-1]), schema=arrow_schema
                ).to_batches()
                del trees[:-1]
        if trees:
            yield from pa.table(
                _trees_to_columns(trees), schema=arrow_schema
            ).to_batches()

    return unbucketed_df.unionByName(sorted_df).mapInArrow(build_trees, schema)


def decode_conversations(
    trees: DataFrame, vocabulary: Vocabulary, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Decode each conversation in the output of `format_trees` from the tokens that its last turn attends to.

    Returns `conv_id`, the `formatted` text, the `turns` parsed from it, and the unescaped `loss_text`
    covered by the loss mask. Raises an error if a conversation's position ids are not consecutive from 0.
    """
    token_bytes = pa.concat_arrays(
        [vocabulary.tokens, pa.array(template.controls, pa.binary())]
    )

    def decode_texts(ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        data, token_bounds = arrays.flatten_bytes(token_bytes.take(ids))
        return (
            arrays.to_binary_array(data, token_bounds[bounds])
            .cast(pa.large_string())
            .to_pylist()
        )

    def decode_batch(table: pa.Table) -> Columns:
        ids, positions, loss_mask = (
            table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            for name in ("input_ids", "position_ids", "loss_mask")
        )
        tree_starts = arrays.lengths_to_bounds(
            table["input_ids"].combine_chunks().value_lengths().to_numpy()
        )
        members = table["members"].combine_chunks()
        conv_ids, attends = members.flatten().flatten()
        starts, ends = (
            endpoints.to_numpy() for endpoints in attends.flatten().flatten()
        )
        tree_indices = members.value_parent_indices().to_numpy()[
            attends.value_parent_indices().to_numpy()
        ]
        attended = arrays.ranges(tree_starts[tree_indices] + starts, ends - starts)
        bounds = arrays.lengths_to_bounds(ends - starts)[
            arrays.lengths_to_bounds(attends.value_lengths().to_numpy())
        ]
        if not np.array_equal(
            positions[attended],
            arrays.ranges(np.zeros(len(conv_ids), np.int64), np.diff(bounds)),
        ):
            raise ValueError(
                "the position ids of a conversation do not count up from 0"
            )

        formatted = decode_texts(ids[attended], bounds)
        loss_texts = decode_texts(
            ids[attended][loss_mask[attended]],
            arrays.lengths_to_bounds(loss_mask[attended])[bounds],
        )
        return {
            "conv_id": conv_ids,
            "formatted": formatted,
            "turns": [template.parse(text) for text in formatted],
            "loss_text": [template.unescape(text) for text in loss_texts],
        }

    members = transform(
        "conversations",
        lambda conv: struct(conv.conv_id, col("nodes")[conv.last_node].attends),
    )
    id_type = trees.schema["conversations"].dataType.elementType["conv_id"].dataType
    return map_batches(
        trees.select(
            "input_ids", "position_ids", "loss_mask", members.alias("members")
        ),
        decode_batch,
        f"conv_id {id_type.simpleString()}, formatted string, turns array<struct<role: string, text: string>>, "
        "loss_text string",
        _BATCH_BYTES,
    )
