"""Text likelihood under a hierarchical Pitman-Yor bigram model (Teh, 2006).

The code uses Chinese restaurant process terminology. Each context word has a restaurant whose dishes
are the words that follow it, so a dish is a bigram and its customers are that bigram's occurrences.
Each table adds one customer (counted in `guests`) to a parent restaurant shared by all contexts. The
parent's base distribution is uniform over the vocabulary plus one unknown word.

Predictions depend on the seating arrangement only through each dish's table count, so a Gibbs step
samples that count directly (Chen, Du and Buntine, 2011). As usual for distributed samplers, all dishes
in a sweep are resampled in parallel, conditioned on the previous sweep's totals. No restaurant is
gathered into a single task, and the vocabulary is never broadcast or collected. Random numbers are
derived by hashing the dish and sweep, so any block can reproduce a draw.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from postingflow.llm import arrays
from postingflow.llm.blocks import (
    BLOCK,
    BLOCK_BYTES,
    COUNT,
    Block,
    Entries,
    Parts,
    derive_blocks,
    exchange,
    map_blocks,
    pack_blocks,
)
from postingflow.llm.table_counts import TableCountDistribution
from postingflow.llm.tasks import (
    ROW_ID,
    Columns,
    schema_with_row_struct,
    unpack_rows,
    pack_text_rows,
)

_RESULT_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, perplexity double"
_BYTES_PER_PAIR, _BYTES_PER_WORD = 8, 32

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN = 0

# Per-word totals: the table count of its own restaurant, and its customer and table counts in the parent.
_TOTAL_FIELDS = ("tables", "guests", "parent_tables")


@dataclass(frozen=True)
class Prior:
    """Pitman-Yor hyperparameters for one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    @cached_property
    def law(self) -> TableCountDistribution:
        return TableCountDistribution(self.discount)

    def new_table_weight(self, tables):
        return self.strength + self.discount * tables


@dataclass(frozen=True)
class _SeatingState:
    """Corpus-wide totals after one sweep. `part` names the block columns that hold the sweep's per-word totals."""

    sweep: int
    vocabulary: int
    guests: int
    parent_tables: int

    def part(self, field: str) -> str:
        return f"{field}_{self.sweep}"


def _tokenize(table: pa.Table) -> Parts:
    words = arrays.Words.of(table["text"], lower=True)
    hashes = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
    first_idx, tokens = arrays.group(hashes)
    rows = table.drop_columns("text").append_column(
        "n_tokens", pa.array(words.counts + 1)
    )
    return {"rows": rows, "words": hashes[first_idx], "tokens": tokens}


def _distinct_bigrams(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and word of each distinct bigram in the block, and each token's bigram index."""
    words, tokens = block["words"], block["tokens"]
    first_idx, bigram_ids = arrays.group(
        arrays.combine_hashes(words[np.roll(tokens, 1)], words[tokens])
    )
    return tokens[first_idx - 1], tokens[first_idx], bigram_ids


def _count_bigrams(block: Block) -> Entries:
    context, word, bigram_ids = _distinct_bigrams(block)
    is_training = np.repeat(
        block["rows"]["training"].to_numpy(), block["rows"]["n_tokens"].to_numpy()
    )
    return {
        "key": arrays.combine_hashes(block["words"][context], block["words"][word]),
        "customers": np.bincount(bigram_ids[is_training], minlength=len(word)),
    }


def _sum_by_key(entries: Entries) -> dict[str, np.ndarray]:
    """Return the per-key totals for each entry. One entry per key, chosen by hash, is `owned`: its block handles the key."""
    permutation = arrays.stable_argsort(
        arrays.mix64(np.arange(len(entries["key"]), dtype=np.uint64)) >> 32
    )
    first_idx, permuted_ids = arrays.group(entries["key"][permutation])
    group_ids = np.empty_like(permuted_ids)
    owned = np.zeros(len(permutation), bool)
    group_ids[permutation], owned[permutation[first_idx]] = permuted_ids, True
    counts = {name: values for name, values in entries.items() if name != "key"}
    return {
        "owned": owned,
        **{
            name: np.bincount(group_ids, counts[name]).astype(np.int64)[group_ids]
            for name in counts
        },
    }


def _owned_dishes(block: Block) -> Parts:
    """Return the bigrams this block resamples. Singletons always have exactly one table, so they are only counted."""
    context, word, _ = _distinct_bigrams(block)
    is_singleton = block["owned"] & (block["customers"] == 1)
    is_repeated = block["owned"] & (block["customers"] > 1)
    return {
        "words": block["words"],
        "lone_tables": np.bincount(
            context[is_singleton], minlength=len(block["words"])
        ),
        "lone_guests": np.bincount(word[is_singleton], minlength=len(block["words"])),
        "context": context[is_repeated],
        "word": word[is_repeated],
        "customers": block["customers"][is_repeated],
    }


def _owned_sums(block: Block) -> Columns:
    parent_customers = block["guests"][block["owned"]]
    parent_tables = block["parent_tables"][block["owned"]]
    return {
        "vocabulary": [np.count_nonzero(parent_customers)],
        "guests": [parent_customers.sum()],
        "parent_tables": [parent_tables.sum()],
    }


@dataclass(frozen=True)
class _GibbsChain:
    """State of the Gibbs sampler. Sweep 0 gives each customer its own table, so its totals are the raw word counts."""

    context_prior: Prior
    parent_prior: Prior
    seed: int
    seatings: list[_SeatingState]

    def _draw_keys(self, dish_hashes: np.ndarray, sweep: int) -> np.ndarray:
        return arrays.combine_hashes(
            arrays.combine_hashes(dish_hashes, self.seed), sweep
        )

    def _parent_weight(self, seating: _SeatingState) -> float:
        return self.parent_prior.new_table_weight(seating.parent_tables) / (
            seating.vocabulary + 1
        )

    def _weights(
        self,
        block: Block,
        seating: _SeatingState,
        context: np.ndarray,
        word: np.ndarray,
    ) -> np.ndarray:
        """Return the unnormalized probability of a new table for `word` in the restaurant of `context`."""
        tables, parent_customers, parent_tables = (
            block[seating.part(field)] for field in _TOTAL_FIELDS
        )
        parent_probability = (
            parent_customers
            - self.parent_prior.discount * parent_tables
            + self._parent_weight(seating)
        )
        parent_probability /= self.parent_prior.strength + seating.guests
        return (
            self.context_prior.new_table_weight(tables)[context]
            * parent_probability[word]
        )

    def _tables(
        self,
        block: Block,
        sweep: int,
        bigrams: tuple[np.ndarray, np.ndarray, np.ndarray],
    ) -> np.ndarray:
        context, word, customers = bigrams
        if sweep == 0:
            return customers
        keys = self._draw_keys(
            arrays.combine_hashes(block["words"][context], block["words"][word]), sweep
        )
        weights = self._weights(block, self.seatings[sweep - 1], context, word)
        return self.context_prior.law.draw(customers, weights, keys)

    def reseat_contexts(self, block: Block) -> Entries:
        context = block["context"]
        word = block["word"]
        n_words = len(block["words"])
        tables = self._tables(
            block, len(self.seatings), (context, word, block["customers"])
        )
        return {
            "key": block["words"],
            "tables": block["lone_tables"] + np.bincount(context, tables, n_words),
            "guests": block["lone_guests"] + np.bincount(word, tables, n_words),
        }

    def reseat_parent(self, entries: Entries) -> Entries:
        totals = _sum_by_key(entries)
        parent_customers = totals["guests"]
        if not self.seatings:
            return {**totals, "parent_tables": np.minimum(parent_customers, 1)}
        weights = np.full(len(parent_customers), self._parent_weight(self.seatings[-1]))
        keys = self._draw_keys(entries["key"], len(self.seatings))
        return {
            **totals,
            "parent_tables": self.parent_prior.law.draw(
                parent_customers, weights, keys
            ),
        }

    def score(self, block: Block, samples: int) -> Columns:
        context, word, bigram_ids = _distinct_bigrams(block)
        initial_seating = self.seatings[0]
        word_counts = block[initial_seating.part("guests")]
        customers = block["customers"]
        repeated_idx = np.flatnonzero(customers > 1)
        bigrams = context[repeated_idx], word[repeated_idx], customers[repeated_idx]
        mass = np.zeros(len(word))
        tables = np.minimum(customers, 1)
        for seating in self.seatings[-samples:]:
            tables[repeated_idx] = self._tables(block, seating.sweep, bigrams)
            mass += customers - self.context_prior.discount * tables
            mass += self._weights(block, seating, context, word)
        probability = (
            mass / samples / (self.context_prior.strength + word_counts[context])
        )
        unigram_probability = (word_counts + 1) / (
            initial_seating.guests + initial_seating.vocabulary + 1
        )

        n_tokens = block["rows"]["n_tokens"].to_numpy()
        bounds = arrays.lengths_to_bounds(n_tokens)
        score = arrays.reduce_rows(np.log10(probability)[bigram_ids], bounds)
        return {
            ROW_ID: block["rows"][ROW_ID],
            "n_tokens": n_tokens,
            "n_known": arrays.reduce_rows((word_counts > 0)[block["tokens"]], bounds),
            "train_tokens": np.full(len(n_tokens), initial_seating.guests),
            "base_score": arrays.reduce_rows(
                np.log10(unigram_probability)[block["tokens"]], bounds
            ),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }


def score_likelihood(
    docs: DataFrame,
    training: Column,
    context_prior: Prior = Prior(discount=0.9, strength=10),
    parent_prior: Prior = Prior(discount=0.6, strength=10),
    burn_in: int = 2,
    samples: int = 3,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows where `training` is true, and replace every row's `text` with its scores.

    Tokens are the ASCII-lowercased words plus one end-of-text token. The result has `n_tokens`, `n_known`
    (tokens seen in training), `train_tokens`, `base_score` (log10 probability under an add-one unigram
    model), `score` (log10 probability under this model) and `perplexity`. A token's probability is
    averaged over `samples` Gibbs samples, taken after `burn_in` sweeps.

    A null or empty text has only the end-of-text token, training rows are not deduplicated, and a null
    `training` is treated as false. With no training data, every token is unknown and scores 0.
    """
    if burn_in < 0 or samples < 1:
        raise ValueError("need at least one sample and no negative burn-in")
    rows = pack_text_rows(docs, _RESULT_SCHEMA, training=coalesce(training, lit(False)))
    packed = pack_blocks(rows, block_bytes, _tokenize, ["rows", "words", "tokens"])
    bigram_counts = exchange(
        packed,
        ask=_count_bigrams,
        request={"key": np.uint64, "customers": COUNT},
        answer=_sum_by_key,
        reply={"customers": COUNT, "owned": np.bool_},
        expected_entries=packed.n_bytes // _BYTES_PER_PAIR,
    )
    parts = ["words", "lone_tables", "lone_guests", "context", "word", "customers"]
    bigram_blocks = derive_blocks(packed.plus(bigram_counts), _owned_dishes, parts)

    chain = _GibbsChain(context_prior, parent_prior, seed, seatings=[])
    sweep_totals: list[DataFrame] = []
    for sweep in range(1 + burn_in + samples):
        word_totals = exchange(
            bigram_blocks.plus(sweep_totals[-1]) if sweep_totals else bigram_blocks,
            ask=chain.reseat_contexts,
            request={"key": np.uint64, "tables": COUNT, "guests": COUNT},
            answer=chain.reseat_parent,
            reply={**dict.fromkeys(_TOTAL_FIELDS, COUNT), "owned": np.bool_},
            expected_entries=packed.n_bytes // _BYTES_PER_WORD,
        )
        corpus_totals = (
            map_blocks(
                word_totals,
                _owned_sums,
                "vocabulary long, guests long, parent_tables long",
            )
            .groupBy()
            .sum()
        )
        seating = _SeatingState(sweep, *(total or 0 for total in corpus_totals.first()))
        chain.seatings.append(seating)
        sweep_totals.append(
            word_totals.select(
                BLOCK,
                *(col(field).alias(seating.part(field)) for field in _TOTAL_FIELDS),
            )
        )

    # Reproducing a sample's draws requires the totals from the preceding sweep.
    scoring_input = packed.plus(
        bigram_counts.drop("owned"), sweep_totals[0], *sweep_totals[max(burn_in, 1) :]
    )
    return unpack_rows(
        map_blocks(
            scoring_input.blocks,
            partial(chain.score, samples=samples),
            schema_with_row_struct(rows, _RESULT_SCHEMA),
        )
    )
