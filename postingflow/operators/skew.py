"""Join and partitioning helpers for skewed keys and for joins where one side is much smaller than the other."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    spark_partition_id,
    struct,
    xxhash64,
)

SLICE = "slice"

# Groups with more rows than this are not processed by a single window task.
HOT_GROUP_ROWS = 100_000
_MAX_HOT_KEYS = 10_000

# Maximum number of 8-byte key hashes to broadcast.
BROADCAST_KEYS = 1_000_000

Prefilter = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Null-safe join of `rows`, whose keys may be heavily skewed, to a `lookup_df` with few rows per key.

    Adaptive query execution broadcasts a side that turns out to be small, and otherwise splits skewed
    partitions across tasks. However, it only splits when both inputs come directly from a shuffle and
    nothing downstream relies on their partitioning, which is not the case when a group's aggregate is
    joined back to its rows. Wrapping the join keys in a struct forces dedicated shuffles for the join.
    """
    keyed_lookup = lookup_df.withColumn("lookup_key", struct(*keys)).drop(*keys)
    return rows.join(keyed_lookup, struct(*keys) == col("lookup_key"), how).drop(
        "lookup_key"
    )


def merge_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` as a sort-merge join, for a `lookup_df` that grows with the data. Hot keys are still split.

    This avoids broadcasts, which the driver builds as hash tables several times larger than the size
    checked against the broadcast threshold. A plan with many joins builds several of them at once.
    """
    return lookup_join(rows, lookup_df.hint("merge"), keys, how)


def is_broadcastable(max_rows: int | None) -> bool:
    """Check whether `max_rows` unhashed keys, each with a few numeric values, fit in the space of `BROADCAST_KEYS` hashes."""
    return max_rows is not None and 10 * max_rows <= BROADCAST_KEYS


def broadcast_if_small(keys_df: DataFrame, max_rows: int | None) -> DataFrame:
    """Add a broadcast hint to `keys_df` if its row count is known to be small enough."""
    return broadcast(keys_df) if is_broadcastable(max_rows) else keys_df


def unfiltered(table: DataFrame) -> DataFrame:
    """Return `table` unchanged, as a no-op `Prefilter`."""
    return table


def build_join_prefilter(
    keys_df: DataFrame,
    key: str,
    count: int | None = None,
    otherwise: Prefilter = unfiltered,
) -> Prefilter:
    """Build a filter that reduces a large table's shuffle in a later join with `keys_df`, which has `count` rows.

    If `keys_df` is small, its key hashes are broadcast and a semi join drops nearly all non-matching rows
    at the scan. If not, fall back to `otherwise`. The join result is the same either way.
    """
    if (keys_df.count() if count is None else count) > BROADCAST_KEYS:
        return otherwise
    key_hashes = broadcast(keys_df.select(xxhash64(key).alias("wanted_hash")))
    return lambda table: table.join(
        key_hashes, xxhash64(key) == col("wanted_hash"), "left_semi"
    )


def find_hot_keys(rows: DataFrame, key: str, min_rows: int = HOT_GROUP_ROWS) -> list:
    """Return the keys of the 10,000 largest groups above `min_rows`. Any group past that cap has under 0.01% of the rows.

    Callers use this only to choose between two exact strategies for processing a group.
    """
    large_groups = rows.groupBy(key).count().filter(col("count") > min_rows)
    return [row[key] for row in large_groups.orderBy(desc("count")).take(_MAX_HOT_KEYS)]


def with_range_slices(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition `rows` evenly by `order` and add the partition ID as `slice`. A hot group spans many partitions.

    Range boundaries are sampled and vary between actions, so materialize the result before reusing it.
    """
    return rows.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
