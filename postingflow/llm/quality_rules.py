"""Quality rules with statistically guaranteed cutoffs, using only built-in Spark functions.

Two base rules always apply. For the others, every combination of candidate cutoffs is a null hypothesis,
"this rejects too many good documents in the stratum", tested on that stratum's own labelled documents
with an exact binomial test. A multiple-testing correction makes all passing combinations simultaneously
valid, so the best can be selected on the same labels (Angelopoulos et al., "Learn then Test", 2021).

The error budget is split equally across strata. Half of a stratum's budget goes to fixed-sequence testing
from lenient to strict, which needs no further correction and therefore few labels. The other half is split
across all combinations by Bonferroni correction, which lets a stratum disable only the rule that harms it.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    min_by,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from postingflow.llm.arrays import WORD_PATTERN
from postingflow.llm.tasks import (
    ROW_ID,
    row_join_key,
    checkpoint_and_free_shuffle,
    unpack_rows,
    wrap,
)
from postingflow.operators.skew import lookup_join

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_other",
)
_RESULT_COLUMNS = (*COUNT_COLUMNS, "base_failed", "kept", "failed_rules")


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `count` / `unit` ratio (both in `COUNT_COLUMNS`) exceeds one of the ascending `cutoffs`."""

    name: str
    count: str
    unit: str
    cutoffs: tuple[float, ...]

    def ratio(self) -> Column:
        return col(self.count) / greatest(self.unit, lit(1))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0.02, 0.05, 0.15)),
    Rule("capitals", "n_capitals", "word_chars", (0.2, 0.35, 0.5)),
    Rule("non_letters", "n_other", "word_chars", (0.25, 0.4, 0.6)),
    Rule("repeated_lines", "n_dup_lines", "n_lines", (0.3, 0.6)),
    Rule("long_words", "word_chars", "n_words", (12.0, 20.0)),
)


@dataclass(frozen=True)
class RiskBound:
    """With probability `confidence`, the rules reject at most `false_rejection` of any stratum's good documents.

    The bound covers documents that pass the base rules and assumes the labels are a random sample of the stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("both shares must lie between 0 and 1")


def _let(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` only once even if lambdas inside `func` reference it."""
    return transform(array(value), lambda bound: func(bound))[0]


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return reduce(
                or_,
                (
                    get(sorted_windows, index + offset)["window"] == item["window"]
                    for offset in (-1, 1)
                ),
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows,
        lambda window, start: struct(window.alias("window"), start.alias("start")),
    )
    n_repeated = _let(
        _let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return when(size(array_distinct(windows)) < size(windows), n_repeated).otherwise(0)


def _compute_counts(rows: DataFrame) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS` and `base_failed`."""
    text = col("text")
    words = col("words")
    lines = col("lines")

    def count_chars(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def window_at(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )

    tokenized = rows.withColumn("text", coalesce(text, lit(""))).withColumns(
        {
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    windows = transform(F.sequence(lit(0), size(words) - REPEAT_WINDOW), window_at)
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": count_chars(r"[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": when(
            size(words) > REPEAT_WINDOW, _let(windows, _count_repeated_words)
        ).otherwise(0),
        "n_lines": size(lines),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_other": count_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]+"),
    }
    doc_counts = tokenized.select(
        *rows.drop("text").columns,
        *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return doc_counts.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def max_tolerated_errors(samples: DataFrame, rate: float, level: float) -> DataFrame:
    """For each distinct `n`, return as `tolerated` the largest k with P(Binomial(n, rate) <= k) <= level, or null.

    Each term is derived from the previous one by their ratio. Terms over 15 standard deviations from the
    mean are below double precision and are skipped, so each sample size generates O(sqrt(n)) rows.
    """
    n, k = col("n"), col("k")
    half_width = 15 * sqrt(n * rate * (1 - rate)) + 80
    outcomes = F.sequence(
        greatest(floor(n * rate - half_width), lit(0)),
        least(ceil(n * rate + half_width), n),
    )
    log_ratio = when(k > 0, log((n - k + 1) / k * rate / (1 - rate))).otherwise(0.0)
    sample_window = Window.partitionBy("n")
    return (
        samples.select("n")
        .distinct()
        .select("n", explode(outcomes).alias("k"))
        .withColumn("term", F.sum(log_ratio).over(sample_window.orderBy("k")))
        .withColumn("term", exp(col("term") - F.max("term").over(sample_window)))
        .withColumn(
            "tail",
            F.sum("term").over(sample_window.orderBy("k"))
            / F.sum("term").over(sample_window),
        )
        .groupBy("n")
        .agg(F.max(when(col("tail") <= level, k)).alias("tolerated"))
    )


def build_cutoff_sequence(rules: Sequence[Rule]) -> list[tuple[int, ...]]:
    """Build the fixed sequence of combinations, each with one cutoff index per rule.

    An index past the last cutoff disables the rule. Rules are tightened round-robin, so each combination
    rejects a superset of what earlier ones reject and can pass its test only if they do.
    """
    sequence = [tuple(len(rule.cutoffs) for rule in rules)]
    while any(sequence[-1]):
        for index in [
            index for index, cutoff_index in enumerate(sequence[-1]) if cutoff_index
        ]:
            sequence.append(
                tuple(
                    cutoff_index - (i == index)
                    for i, cutoff_index in enumerate(sequence[-1])
                )
            )
    return sequence


def _calibrate_cutoffs(
    doc_counts: DataFrame, labels: DataFrame, rules: Sequence[Rule], risk: RiskBound
) -> DataFrame:
    """Return the `cutoffs` for each labelled `stratum`: one per rule, null where the rule is disabled."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("good"))
    )
    exceeded = array(
        *(
            sum((rule.ratio() > cutoff).cast("int") for cutoff in rule.cutoffs)
            for rule in rules
        )
    )
    pattern_counts = checkpoint_and_free_shuffle(
        doc_counts.filter(~col("base_failed"))
        .join(doc_labels, "doc_id")
        .select("doc_id", "good", "stratum", exceeded.alias("exceeded"))
        .distinct()
        .groupBy("stratum", "exceeded")
        .agg(
            count_if(col("good") == 1).alias("good"),
            count_if(col("good") == 0).alias("bad"),
        )
    )

    n_combinations = math.prod(len(rule.cutoffs) + 1 for rule in rules)
    level = (
        (1 - risk.confidence)
        / max(pattern_counts.select("stratum").distinct().count(), 1)
        / 2
    )

    # A combination id encodes one cutoff index per rule in mixed radix. The last disables all rules and needs no test.
    cutoff_indices, stride = [], 1
    for rule in rules:
        cutoff_indices.append(
            (floor(col("combination") / stride) % (len(rule.cutoffs) + 1)).cast("int")
        )
        stride *= len(rule.cutoffs) + 1
    is_rejected = reduce(
        or_,
        (
            col("exceeded")[index] > cutoff_index
            for index, cutoff_index in enumerate(cutoff_indices)
        ),
    )
    error_counts = checkpoint_and_free_shuffle(
        pattern_counts.withColumn(
            "combination", explode(F.sequence(lit(0), lit(n_combinations - 1)))
        )
        .groupBy("stratum", "combination")
        .agg(
            F.sum("good").alias("n"),
            F.sum(when(is_rejected, col("good")).otherwise(0)).alias(
                "wrongly_rejected"
            ),
            F.sum(when(is_rejected, 0).otherwise(col("bad"))).alias("wrongly_kept"),
        )
    )
    in_sequence = array(*cutoff_indices).isin(
        [array(*map(lit, step)) for step in build_cutoff_sequence(rules)]
    )

    def filter_passing(hypotheses: DataFrame, alpha: float) -> DataFrame:
        with_limits = lookup_join(
            hypotheses,
            max_tolerated_errors(hypotheses, risk.false_rejection, alpha),
            ["n"],
        )
        return with_limits.filter(
            (col("wrongly_rejected") <= col("tolerated"))
            | (col("combination") == n_combinations - 1)
        )

    valid = filter_passing(error_counts.filter(in_sequence), level).union(
        filter_passing(error_counts.filter(~in_sequence), level / n_combinations)
    )
    cutoffs = array(
        *(
            get(lit([*map(float, rule.cutoffs)]), cutoff_index)
            for rule, cutoff_index in zip(rules, cutoff_indices)
        )
    )
    sort_key = struct(
        col("wrongly_rejected") + col("wrongly_kept"),
        -sum(cutoff_indices),
        "combination",
    )
    return checkpoint_and_free_shuffle(
        valid.groupBy("stratum").agg(min_by(cutoffs, sort_key).alias("cutoffs"))
    )


def _apply_rules(
    rows: DataFrame, labels: DataFrame, rules: Sequence[Rule], risk: RiskBound
) -> DataFrame:
    doc_counts = checkpoint_and_free_shuffle(_compute_counts(rows))
    stratum_cutoffs = _calibrate_cutoffs(doc_counts, labels, rules, risk)
    failed_rules = array_compact(
        array(
            *(
                when(rule.ratio() > col("cutoffs")[index], rule.name)
                for index, rule in enumerate(rules)
            )
        )
    )
    evaluated = lookup_join(
        doc_counts, stratum_cutoffs, ["stratum"], "left"
    ).withColumn("failed_rules", failed_rules)
    return evaluated.withColumn(
        "kept", ~col("base_failed") & (size("failed_rules") == 0)
    )


def _input_columns(docs: DataFrame, stratum: str) -> dict[str, Column]:
    return {
        "doc_id": docs["doc_id"],
        "stratum": docs[stratum].cast("string"),
        "text": docs["text"].cast("string"),
    }


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Replace `text` with the `COUNT_COLUMNS`, `base_failed`, `kept`, and the names of its `failed_rules`.

    The base rules reject a text with fewer than 10 words, or with over 20% of its words in repeated 5-word
    windows. `labels` (`doc_id`, `quality`: 1 good, 0 bad) is the holdout set: the candidate cutoffs are
    fixed in advance and are not fitted to it. Each value of the `stratum` column gets the combination with
    the fewest errors among those that meet the risk bound. Ties go to the most lenient combination, then to
    the one that is stricter in the later rules.

    A stratum with no labels, or too few to validate any cutoff, gets only the base rules. Null forms its
    own stratum. Null or empty texts fail the base rules. Calibration ignores null ids and null labels,
    counts duplicate rows once, and treats conflicting labels as good.
    """
    rows = wrap(docs, ["text", *_RESULT_COLUMNS], **_input_columns(docs, stratum))
    return unpack_rows(
        _apply_rules(rows, labels, rules, risk).select(ROW_ID, *_RESULT_COLUMNS)
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with all their original columns."""
    inputs = _input_columns(docs, stratum)
    row_key = row_join_key(inputs["doc_id"], xxhash64(*inputs.values()))
    rows = docs.select(
        row_key.alias("row_key"),
        *(column.alias(name) for name, column in inputs.items())
    )
    rejected = (
        _apply_rules(rows, labels, rules, risk).filter(~col("kept")).select("row_key")
    )
    return docs.join(rejected, row_key == rejected["row_key"], "left_anti")
