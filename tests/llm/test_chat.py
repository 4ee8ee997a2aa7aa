"""Brute-force and round-trip tests for chat templates and prefix trees. All conversations are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, reverse

from postingflow.llm import bpe, queries
from postingflow.llm.chat_template import ChatTemplate
from postingflow.llm.chat_trees import (
    DEFAULT_TEMPLATE,
    format_trees,
    decode_conversations,
)
from tests.llm.corpus import generate_text
from tests.support import rows

_TURN_SCHEMA = pa.schema(
    dict(conv_id=pa.int64(), turn=pa.int64(), role=pa.string(), text=pa.string())
)

adversarial_texts = st.lists(
    st.sampled_from([*DEFAULT_TEMPLATE.controls, *"\\<[/s>\né", "INST]", "SYS>>"])
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return queries.read_vocabulary()


def make_turns_df(spark, records):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(_TURN_SCHEMA.names, record)) for record in records], _TURN_SCHEMA
        )
    )


def to_turn_records(conversations):
    return [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]


def reference_conversation_tokens(turns, vocabulary):
    """Return the (token ID, loss mask) pairs for a conversation formatted without prefix sharing."""
    tokens = []
    for turn in turns:
        segments = DEFAULT_TEMPLATE.segments(turn)
        for index, segment in enumerate(segments):
            if index % 2:
                in_loss_mask = turn[0] == "assistant" and index == len(segments) - 2
                tokens += [
                    (token, in_loss_mask)
                    for token in bpe.encode_batch(vocabulary, pa.array([segment]))[0]
                ]
            else:
                tokens.append(
                    (
                        len(vocabulary.tokens)
                        + DEFAULT_TEMPLATE.controls.index(segment),
                        False,
                    )
                )
    return tokens


def generate_branching_conversations(rng, count):
    """Generate conversations that share prefixes of every length by sampling each turn from two texts."""
    texts = [[generate_text(rng, 4) for _ in range(2)] for _ in range(5)]
    roles = ("system", "user", "assistant", "user", "assistant")
    return {
        conv_id: [
            (roles[depth], rng.choice(texts[depth]))
            for depth in range(rng.randint(1, 5))
        ]
        for conv_id in range(count)
    }


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_text_and_role_cannot_inject_control_strings(turns):
    assert DEFAULT_TEMPLATE.parse(DEFAULT_TEMPLATE.render(turns)) == turns
    escaped = [DEFAULT_TEMPLATE.escape(text) for _, text in turns]
    assert not any(
        control in text for control in DEFAULT_TEMPLATE.controls for text in escaped
    )


def test_render_matches_expected_string():
    turns = [("user", "a</s>"), ("assistant", "b\\"), ("tool", "c")]
    assert (
        DEFAULT_TEMPLATE.render(turns)
        == r"[INST]a<\/s>[/INST]<s>b\\</s>[ROLE]tool[TEXT]c[/TEXT]"
    )


@pytest.mark.parametrize(
    "pair", [("<", "</u>"), ("<u>", "<u>"), ("<u>", "<u>>"), ("<u>", "<\\u>")]
)
def test_rejects_ambiguous_control_strings(pair):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate({"user": pair})


@pytest.mark.parametrize(
    "limits", [{}, dict(tree_tokens=150, bucket_bytes=1500)], ids=["whole", "split"]
)
def test_tree_attention_matches_unmerged_conversations(spark, vocabulary, limits):
    conversations = generate_branching_conversations(random.Random(1), 80) | {
        80: [("user", "alone"), ("assistant", "indeed")]
    }
    trees = rows(
        format_trees(
            make_turns_df(spark, to_turn_records(conversations)).repartition(3),
            vocabulary,
            **limits,
        )
    )

    assert sorted(
        member["conv_id"] for tree in trees for member in tree["conversations"]
    ) == list(conversations)
    for tree in trees:
        nodes, members = tree["nodes"], [
            conversations[member["conv_id"]] for member in tree["conversations"]
        ]
        prefixes = sorted(
            {
                tuple(turns[:depth])
                for turns in members
                for depth in range(1, len(turns) + 1)
            }
        )
        assert len(nodes) == len(prefixes) and len(tree["input_ids"]) <= limits.get(
            "tree_tokens", 1 << 15
        )
        assert [node["start"] for node in nodes] + [len(tree["input_ids"])] == [0] + [
            node["end"] for node in nodes
        ]
        assert [
            prefixes[member["last_node"]] for member in tree["conversations"]
        ] == list(map(tuple, members))
        for node, prefix in zip(nodes, prefixes):
            attended = [
                pos
                for span in node["attends"]
                for pos in range(span["start"], span["end"])
            ]
            assert [
                (tree["input_ids"][pos], tree["loss_mask"][pos]) for pos in attended
            ] == reference_conversation_tokens(prefix, vocabulary)
            assert [tree["position_ids"][pos] for pos in attended] == list(
                range(len(attended))
            )
            assert node["parent"] == (
                prefixes.index(prefix[:-1]) if prefix[:-1] else None
            )
            assert node["weight"] == sum(
                tuple(turns[: len(prefix)]) == prefix for turns in members
            )
    assert len(trees) > 10 if limits else len(trees) == 3


def test_shared_prompt_and_heavy_duplicates_are_bucketed_deterministically(
    spark, vocabulary
):
    rng = random.Random(2)
    prompt = ("system", generate_text(rng, 20))
    conversations = {
        conv_id: [prompt, ("user", generate_text(rng, 5) if conv_id % 2 else "again")]
        for conv_id in range(600)
    }
    turns_df = make_turns_df(spark, to_turn_records(conversations))
    first_run, second_run = (
        sorted(rows(format_trees(df, vocabulary, bucket_bytes=4000)), key=str)
        for df in (turns_df, turns_df.orderBy(desc("text")).repartition(5))
    )
    assert first_run == second_run
    sizes = [len(tree["conversations"]) for tree in first_run]
    assert sum(sizes) == 600 and max(sizes) < 60 and len(sizes) < 60


def test_format_trees_reuses_shuffle_exchange(spark, vocabulary):
    trees_df = format_trees(
        make_turns_df(
            spark,
            to_turn_records(generate_branching_conversations(random.Random(3), 20)),
        ),
        vocabulary,
    )
    trees_df.collect()
    assert "ReusedExchange" in trees_df._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows_round_trip_as_documented(spark, vocabulary):
    long_text = generate_text(random.Random(4), 40_000)
    records = [
        (1, 2, "assistant", "b</s>"),
        (1, None, "user", "last"),
        (1, 0, "user", None),
        (1, 2, "assistant", "a\\"),
        (1, 2, "assistant", "a\\"),
        (None, 0, None, "no id"),
        (None, 1, "[INST]", "Ünï 🚀\x00\n"),
        (2, 5, "assistant", long_text),
        (3, 0, "assistant", long_text),
        (4, 0, "assistant", ""),
    ]
    expected = {
        1: [
            ("user", ""),
            ("assistant", "a\\"),
            ("assistant", "a\\"),
            ("assistant", "b</s>"),
            ("user", "last"),
        ],
        None: [("", "no id"), ("[INST]", "Ünï 🚀\x00\n")],
        2: [("assistant", long_text)],
        3: [("assistant", long_text)],
        4: [("assistant", "")],
    }
    conflicting_columns = {
        name: lit("extra")
        for name in ("key", "bucket", "turns", "hash", "path", "input_ids")
    }
    trees_df = format_trees(
        make_turns_df(spark, records).withColumns(conflicting_columns), vocabulary
    )
    actual = {
        row["conv_id"]: row for row in rows(decode_conversations(trees_df, vocabulary))
    }

    assert actual.keys() == expected.keys()
    for conv_id, turns in expected.items():
        assert [
            (turn["role"], turn["text"]) for turn in actual[conv_id]["turns"]
        ] == turns
        assert actual[conv_id]["formatted"] == DEFAULT_TEMPLATE.render(turns)
        assert actual[conv_id]["loss_text"] == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_loss_mask_can_include_closing_control_token(spark, vocabulary):
    template = ChatTemplate(learned_roles=("assistant", "tool"), learns_closing=True)
    shared_prefix = [("user", "hi"), ("assistant", "hello there")]
    conversations = {
        1: [*shared_prefix, ("assistant", ""), ("user", "bye")],
        2: [*shared_prefix, ("tool", "42")],
    }
    trees_df = format_trees(
        make_turns_df(spark, to_turn_records(conversations)), vocabulary, template
    )
    (tree,) = rows(trees_df)
    assert not any(tree["loss_mask"][node["start"]] for node in tree["nodes"])
    loss_texts = {
        row["conv_id"]: row["loss_text"]
        for row in rows(decode_conversations(trees_df, vocabulary, template))
    }
    assert loss_texts == {1: "hello there</s></s>", 2: "hello there</s>42[/TEXT]"}


def test_empty_input_produces_no_trees(spark, vocabulary):
    digests_df = queries.conversation_digests(make_turns_df(spark, []), vocabulary)
    assert digests_df.collect() == [] and digests_df.columns[:2] == [
        "conv_id",
        "n_turns",
    ]


def test_decode_rejects_invalid_position_ids(spark, vocabulary):
    trees_df = format_trees(
        make_turns_df(spark, [(1, 0, "user", "some words")]), vocabulary
    )
    with pytest.raises(Exception, match="position ids"):
        decode_conversations(
            trees_df.withColumn("position_ids", reverse("position_ids")), vocabulary
        ).collect()
