"""Feature engineering shared by the models: the holdout split, trust labels and term extraction."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    max_by,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from postingflow.functions.columns import let, with_column_once
from postingflow.functions.html import block_text
from postingflow.functions.text import null_to_empty, words
from postingflow.operators.scoring import with_description_repartitioned
from postingflow.rules import SCAM, TRUSTED


def is_held_out() -> Column:
    """Check whether a job is in the deterministic 25% holdout set, used for evaluation and never for training."""
    return col("job_hash").rlike("^[0-3]")


def with_label(jobs: DataFrame, trust_records: DataFrame) -> DataFrame:
    """Add each job's latest trusted/scam `label`, or null. Undated records sort oldest; ties go to the highest id."""
    latest_labels = (
        trust_records.filter(col("classification").isin(TRUSTED, SCAM))
        .groupBy("job_hash")
        .agg(max_by("classification", struct("scored_at", "id")).alias("label"))
    )
    return jobs.join(latest_labels, "job_hash", "left")


def with_text(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Add `text`, the lowercased plain text of each job's description, or '' if it has none.

    An existing `text` column is reused, so several models can share a single pass of HTML parsing.
    """
    if "text" in jobs.columns:
        return jobs
    with_description = with_description_repartitioned(jobs, raw_jobs)
    return with_column_once(
        with_description, "text", lower(block_text(col("description")))
    ).drop("description")


def prefixed_words(name: str) -> Column:
    """Tokenize a column, prefixing each word with the column name to distinguish it from description words."""
    return transform(
        words(lower(null_to_empty(col(name)))),
        lambda word: concat(lit(f"{name}: "), word),
    )


def prefixed_values(values: dict[str, Column]) -> Column:
    """Build an array with one 'name: value' term per non-null value."""
    return array_compact(
        array(*(concat(lit(f"{name}: "), value) for name, value in values.items()))
    )


def word_ngrams(tokens: Column, length: int) -> Column:
    """Return the space-joined n-grams of `length` tokens. An input with fewer tokens yields one shorter n-gram."""

    def append_tokens(ngrams: Column, next_tokens: Column) -> Column:
        return zip_with(
            ngrams, next_tokens, lambda ngram, token: concat_ws(" ", ngram, token)
        )

    def build_ngrams(token_array: Column) -> Column:
        num_ngrams = size(token_array) - length + 1
        ngrams = reduce(
            append_tokens,
            (F.slice(token_array, start + 1, num_ngrams) for start in range(length)),
        )
        return when(num_ngrams > 0, ngrams).otherwise(
            array(array_join(token_array, " "))
        )

    return let(tokens, build_ngrams)
