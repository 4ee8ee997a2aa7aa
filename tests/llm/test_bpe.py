"""Tests that tree-reduction BPE encoding matches tiktoken and round-trips losslessly."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from postingflow.llm import bpe
from postingflow.llm.queries import read_vocabulary
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def build_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_texts(vocabulary: bpe.Vocabulary, texts) -> list[list[int]]:
    ids, offsets = bpe.encode_batch(vocabulary, pa.array(texts, pa.string()))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return build_reference_encoder(vocabulary)


@settings(deadline=None)
@given(
    st.lists(st.text() | st.text("ab'st1 \n\t\x1c\x85 .é語"), min_size=1, max_size=5)
)
def test_encoding_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_long_pieces_and_runs_with_unstable_merge_boundaries_match_tiktoken(
    vocabulary, expected_ids
):
    texts = [
        f"{prefix}{unit * 1_501}"
        for unit in ("a", "ab", "0", " ", "-", "語", "the")
        for prefix in ("", " ", "q")
    ]
    texts += [
        generate_text(random.Random(1), 2_000, "bb").replace(" ", ""),
        "<|endoftext|>",
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("seed", range(10))
def test_merges_match_tiktoken_for_any_rank_order(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(token)
        for length in range(2, 6)
        for token in product(b"ab", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 40),
    ]
    synthetic_vocab = bpe.Vocabulary.of(
        {token: rank for rank, token in enumerate(tokens)}
    )
    texts = [
        "".join(rng.choices("ab", [rng.random(), 0.1], k=rng.randrange(300)))
        for _ in range(100)
    ]
    assert encode_texts(synthetic_vocab, texts) == list(
        map(build_reference_encoder(synthetic_vocab), texts)
    )


def test_round_trip_preserves_edge_case_rows(spark, vocabulary, expected_ids):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_records()))
    texts = [
        (record["doc_id"], record["text"] or "") for record in make_edge_case_records()
    ]
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert Counter(
        collect_sorted(decoded_df, "doc_id", "n_tokens", "decoded")
    ) == Counter(
        (doc_id, len(expected_ids(text)), text.encode()) for doc_id, text in texts
    )
    assert Counter(
        collect_sorted(
            bpe.round_trip(docs_df, vocabulary), "doc_id", "packed_ids", "decoded"
        )
    ) == Counter(
        (doc_id, np.array(expected_ids(text), "<u4").tobytes(), text.encode())
        for doc_id, text in texts
    )
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark, vocabulary):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [None])], "doc_id long, ids array<int>"
    )
    assert collect_sorted(bpe.decode(ids_df, vocabulary)) == [(1, b""), (2, b"")]
    with pytest.raises(IndexError):
        bpe.decode_ids(vocabulary, np.array([len(vocabulary.tokens)]))
