"""Mix sources to target weights by entropy balancing (Hainmueller, 2012), using only built-in Spark functions.

Among all sampling rates that give each source its target word count, these minimize the relative
entropy to sampling every document once. They have the form min(cap, exp(tilt * size)), with one
dual variable `tilt` per source, so long documents deviate most from one copy. Newton's method solves
the dual with one aggregation per step, and the per-source table is never collected to the driver.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regexp_count,
    sequence,
    shiftright,
    try_divide,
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
from postingflow.operators.ranking import with_row_number, with_running_total
from postingflow.operators.skew import lookup_join

_RESULT_COLUMNS = ("size", "source_size", "target", "taken", "rate", "copies")

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100

# Rates are converted to fixed point with this many fractional bits, so that running totals are exact.
_UNIT_BITS = 20
_UNITS = 1 << _UNIT_BITS
_NUM_OFFSETS = 32


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _allocate_targets(
    sources: DataFrame, weights: Sequence[float] | DataFrame, cap: int
) -> DataFrame:
    """Allocate the total word count by weight, redistributing any excess over a source's cap to the other sources."""
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(
            col("source").cast("string").alias("source")
        ).agg(F.max("weight").alias("weight"))
        weighted = lookup_join(sources, source_weights, ["source"], "left").withColumn(
            "weight", greatest("weight", lit(0.0))
        )
    else:
        cyclic_weight = lit([*map(float, weights)])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        weighted = with_row_number(
            sources, "place", [asc_nulls_last("source")]
        ).withColumn("weight", cyclic_weight)

    size = col("source_size")
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap * size
        remaining_words, uncapped_weight = weighted.agg(
            F.sum(when(is_capped, (1 - cap) * size).otherwise(size)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return weighted.select(
                "source",
                size,
                least(weight * words_per_weight, (cap * size).cast("double")).alias(
                    "target"
                ),
            )
        words_per_weight = remaining_words / uncapped_weight


def _sampling_rate(cap: int) -> Column:
    """Return a document's expected number of copies. Targets at zero or at the cap have no finite tilt."""
    return (
        when((col("target") <= 0) | (col("size") == 0), 0.0)
        .when(col("target") >= cap * col("source_size"), float(cap))
        .otherwise(least(exp(col("tilt") * col("size")), lit(float(cap))))
    )


def _newton_step(size_counts: DataFrame, duals: DataFrame, cap: int) -> DataFrame:
    """Run one Newton step on the dual. The gradient is `expected - target` and the diagonal Hessian is `curvature`."""
    expected_words = col("documents") * col("size") * _sampling_rate(cap)
    totals = (
        lookup_join(size_counts, duals, ["source"])
        .groupBy(*duals.drop("solved").columns)
        .agg(
            _deterministic_sum(expected_words).alias("expected"),
            _deterministic_sum(
                when(_sampling_rate(cap) < cap, expected_words * col("size"))
            ).alias("curvature"),
        )
    )
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    max_words = cap * col("source_size")

    def logit(total: Column) -> Column:
        return log(total) - log(max_words - total)

    # The gradient saturates near zero words and near the cap. The logit scale avoids this and converges faster.
    step = try_divide(
        (logit(target) - logit(expected)) * expected * (max_words - expected),
        max_words * col("curvature"),
    )
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    converged = F.abs(expected - target) <= _TOLERANCE * greatest(target, lit(1))
    in_bracket = (low < tilt + step) & (tilt + step < high)
    next_tilt = (
        when(converged, tilt).when(in_bracket, tilt + step).otherwise((low + high) / 2)
    )
    return totals.withColumns(
        {"tilt": next_tilt, "low": low, "high": high, "solved": converged}
    ).drop("expected", "curvature")


def _solve_duals(size_counts: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    # This bracket spans zero copies to the cap for a one-word document. Steps outside it fall back to bisection.
    duals = targets.withColumns(
        {"tilt": lit(0.0), "low": lit(-64.0), "high": lit(math.log(cap) + 1)}
    )
    for _ in range(_MAX_NEWTON_STEPS):
        duals = checkpoint_and_free_shuffle(_newton_step(size_counts, duals, cap))
        if not duals.agg(count_if(~col("solved"))).first()[0]:
            return duals.select("source", "source_size", "target", "tilt")
    raise ArithmeticError("the sampling rates did not converge")


def _systematic_sample(rates: DataFrame) -> DataFrame:
    """Add `copies` and `taken` by systematic sampling: one copy each time the cumulative rate crosses an integer.

    Each source starts its cumulative rate at the candidate offset that brings it closest to its target.
    """
    rates = rates.withColumn("units", F.round(col("rate") * _UNITS).cast("long"))
    cumulative = checkpoint_and_free_shuffle(
        with_running_total(rates, "units", ["size", "row_key"], ["source"])
    )

    def count_copies(offset: Column | int) -> Column:
        running_total = col("through") + offset * (_UNITS // _NUM_OFFSETS)
        return shiftright(running_total, _UNIT_BITS) - shiftright(
            running_total - col("units"), _UNIT_BITS
        )

    errors = array(
        *(
            F.abs(F.sum(count_copies(offset) * col("size")) - F.max("target"))
            for offset in range(_NUM_OFFSETS)
        )
    )
    best_offsets = cumulative.groupBy("source").agg(errors.alias("misses"))
    best_offsets = best_offsets.select(
        "source", (array_position("misses", array_min("misses")) - 1).alias("offset")
    )
    sampled = lookup_join(cumulative, best_offsets, ["source"]).withColumn(
        "copies", count_copies(col("offset"))
    )
    return sampled.withColumn("taken", col("copies") * col("size"))


def _build_sampling_plan(
    rows: DataFrame, weights: Sequence[float] | DataFrame, cap: int
) -> DataFrame:
    if cap < 1:
        raise ValueError("most_copies must be at least 1")
    rows = checkpoint_and_free_shuffle(rows)
    size_counts = checkpoint_and_free_shuffle(
        rows.groupBy("source", "size").agg(count("*").alias("documents"))
    )
    sources = checkpoint_and_free_shuffle(
        size_counts.groupBy("source").agg(
            F.sum(col("size") * col("documents")).alias("source_size")
        )
    )
    duals = _solve_duals(size_counts, _allocate_targets(sources, weights, cap), cap)

    return _systematic_sample(
        lookup_join(rows, duals, ["source"]).withColumn("rate", _sampling_rate(cap))
    )


def _input_columns(seed: int) -> dict[str, Column]:
    source = col("source").cast("string")
    text = coalesce(col("text").cast("string"), lit(""))
    return {
        "source": source,
        "size": regexp_count(text, lit(WORD_PATTERN)).cast("long"),
        "row_key": row_join_key(
            col("doc_id"), xxhash64(lit(seed), "doc_id", source, text)
        ),
    }


def plan_mixture(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replace `text` with `size` (its word count), `source_size`, `target`, `taken`, `rate` and `copies`.

    The mixture has the same total word count as `docs`. `weights` is either a DataFrame of `source` and
    `weight`, where missing sources get zero weight, or a sequence that is cycled over the sources in
    code point order, nulls last. No target exceeds `most_copies` times its source's size.

    Rates are rounded by systematic sampling over each source's documents, ordered by size with a seeded
    hash as tiebreaker. As a result, `copies` is the rate rounded up or down, a source deviates from its
    target by at most half its longest document plus 0.01%, and the output is deterministic. A null source
    forms its own group, null or wordless texts get zero copies, and duplicate rows are rounded individually.
    """
    rows = wrap(docs, ["text", *_RESULT_COLUMNS], **_input_columns(seed))
    return unpack_rows(
        _build_sampling_plan(rows, weights, most_copies).select(
            ROW_ID, *_RESULT_COLUMNS
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] | DataFrame,
    most_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated by the number of `copies` that `plan_mixture` assigns.

    Rows with the same id, source and text are deduplicated, and one of them supplies the copies for all.
    """
    inputs = _input_columns(seed)
    plan = _build_sampling_plan(
        docs.select(*(column.alias(name) for name, column in inputs.items())),
        weights,
        most_copies,
    )
    copy_counts = plan.filter(col("copies") > 0).select(
        "row_key", col("copies").cast("int")
    )
    rows = wrap(docs, without=[], row_key=inputs["row_key"]).dropDuplicates(["row_key"])
    return (
        rows.join(copy_counts, "row_key")
        .select(ROW_ID, explode(sequence(lit(1), "copies")))
        .select(f"{ROW_ID}.*")
    )
