"""Skew-tolerant ranks, running totals and quantiles.

A standard window function processes each group in a single task. These operators range-partition the
rows into slices, compute within each slice, and combine the results using one offset per slice.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    when,
)

from postingflow.operators.skew import SLICE, lookup_join, with_range_slices
from postingflow.session import materialize

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


def top_k(
    df: DataFrame,
    output_col: str,
    k: int,
    order_by: SortOrder,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, rank).filter(col(output_col) <= k)


def with_row_number(
    df: DataFrame, output_col: str, order_by: SortOrder, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number sorted by `order_by`, per group or over the whole DataFrame.

    Uses a distributed sort and collects only the partition sizes to the driver.
    """
    sort_cols = [*group_cols, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = from_json(lit(str(list(offsets))), "array<bigint>")[partition_id]
    numbered = sorted_df.withColumn(
        output_col, partition_offset + col(output_col) % (1 << _ROW_BITS)
    )
    if not group_cols:
        return numbered
    group_offsets = numbered.groupBy(*group_cols).agg(
        (F.min(output_col) - 1).alias("rows_before")
    )
    return (
        lookup_join(numbered, group_offsets, group_cols)
        .withColumn(output_col, col(output_col) - col("rows_before"))
        .drop("rows_before")
    )


def with_running_total(
    df: DataFrame, weight_col: str, order_by: SortOrder, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive running total of `weight_col` as `through`, and its overall sum as `group_total`."""
    sliced = materialize(with_range_slices(df, [*group_cols, *order_by]))
    slice_keys = [*group_cols, SLICE]
    group_window = Window.partitionBy(*group_cols)
    preceding_slices_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(F.sum(weight_col).alias("slice_total"))
        .select(
            *slice_keys,
            coalesce(F.sum("slice_total").over(preceding_slices_window), lit(0)).alias(
                "through"
            ),
            F.sum("slice_total").over(group_window).alias("group_total"),
        )
    )
    running_window = (
        Window.partitionBy(*slice_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lookup_join(sliced, slice_offsets, slice_keys).withColumn(
        "through", col("through") + F.sum(weight_col).over(running_window)
    )


def exact_quantiles(
    counts: DataFrame,
    value_col: str,
    weight_col: str,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles per group from a frequency table of values.

    The result also includes each group's total count (`rows`) and non-null count (`valued_rows`).
    """
    weighted = counts.withColumn(
        "valued", when(col(value_col).isNotNull(), col(weight_col)).otherwise(0)
    )
    cumulative = with_running_total(
        weighted, "valued", [value_col], group_cols
    ).withColumnRenamed("group_total", "valued_rows")

    def value_at(position: Column) -> Column:
        contains_position = (col("through") - col("valued") <= position) & (
            position < col("through")
        )
        return F.max(when(contains_position, col(value_col)))

    def quantile(probability: float) -> Column:
        position = (col("valued_rows") - 1) * probability
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * (position - floor(position))

    return cumulative.groupBy(*group_cols, "valued_rows").agg(
        F.sum(weight_col).alias("rows"),
        *(quantile(probability).alias(name) for name, probability in quantiles.items()),
    )
