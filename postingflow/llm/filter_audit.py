"""Audit what each filter in a cleaning pipeline removes, for every possible filter order.

The texts are scanned once to build a per-document bitmask of failed filters. Documents with the same
mask behave identically in every order, so each corpus part is aggregated to one cell of counts per mask.
A recursive CTE then extends every order prefix with each unused filter. It tracks the bits applied so
far and joins the part's cells, emitting the metrics for one more step at each recursion level.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    right,
    row_number,
    sequence,
    sha2,
    size,
    struct,
    substr,
    unhex,
)

from postingflow.functions.columns import case_when, is_true, with_column_once
from postingflow.llm.arrays import WORD_PATTERN
from postingflow.llm.tasks import checkpoint_and_free_shuffle
from postingflow.operators.skew import lookup_join

# The output has one row per step of each order: 35,280 rows per part at this limit.
MAX_FILTERS = 7

# Each step metric maps to the count field to sum and the predicate that selects the cells.
# `bit` is the current step's filter and `applied` is the bitmask of the preceding filters.
_REMOVED_AT_STEP = "(cell.mask & applied) = 0 AND (cell.mask & bit) != 0"
_METRICS = {
    "kept": ("documents", "(cell.mask & (applied | bit)) = 0"),
    "removed": ("documents", _REMOVED_AT_STEP),
    "redundant": ("documents", "(cell.mask & applied) != 0 AND (cell.mask & bit) != 0"),
    "unique_fails": ("documents", "cell.mask = bit"),
    "good_lost": ("good", _REMOVED_AT_STEP),
    "toxic_lost": ("toxic", _REMOVED_AT_STEP),
}

_STEP_METRICS_SQL = ", ".join(
    f"aggregate(cells, 0L, (total, cell) -> total + if({predicate}, cell.{field}, 0L))"
    for field, predicate in _METRICS.values()
)

# LIMIT ALL disables Spark's row limit for recursive CTEs. The recursion ends once every filter is applied.
_PREFIXES_SQL = f"""
WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(_METRICS)}) AS (
    SELECT part, '', 0, {", ".join("0L" for _ in _METRICS)} FROM {{parts}}
    UNION ALL
    SELECT part, concat(prefix, letter), applied | bit, {_STEP_METRICS_SQL}
    FROM (SELECT part, prefix, applied, cells, inline(filters) FROM prefixes JOIN {{parts}} USING (part))
    WHERE (applied & bit) = 0
)
SELECT * FROM prefixes LIMIT ALL
"""


def default_filters() -> dict[str, Column]:
    """Return the default failure conditions: too short, too repetitive, too much uppercase, and markup symbols."""
    text = col("text")
    word_count = size("words").cast("long")
    return {
        "A": word_count < 50,
        "B": 100 * size(array_distinct("words")).cast("long") < 65 * word_count,
        "C": 100 * regexp_count(text, lit("[A-Z]")).cast("long")
        > 5 * length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(
    docs: DataFrame, filters: Mapping[str, Column], part: str
) -> DataFrame:
    """Return (`doc_id`, `part`, `mask`) rows, where bit i of `mask` is set if the document fails the i-th filter.

    The bit after the last filter marks an exact duplicate of a document with a smaller id.
    """
    texts_df = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    tokenized_df = with_column_once(
        texts_df, "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    mask = sum(
        (
            is_true(condition).cast("int") * (1 << bit)
            for bit, condition in enumerate(filters.values())
        ),
        lit(0),
    )
    masks_df = checkpoint_and_free_shuffle(
        tokenized_df.select(
            "doc_id",
            "part",
            mask.alias("mask"),
            unhex(sha2("text", 256)).alias("digest"),
        )
    )

    id_ranges_df = masks_df.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates_df = id_ranges_df.filter(col("first_id") < col("last_id"))
    is_duplicate = is_true(col("first_id") < col("doc_id")).cast("int")
    full_mask = col("mask") + is_duplicate * (1 << len(filters))
    return lookup_join(masks_df, duplicates_df, ["digest"], "left").select(
        "doc_id", "part", full_mask.alias("mask")
    )


def _count_by_mask(masks_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each part's `cells`: the total, good and toxic document counts for each distinct mask."""
    doc_labels_df = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            bool_or(col("quality") == 1).alias("is_good"),
            bool_or(col("toxic") == 1).alias("is_toxic"),
        )
    )
    counts_df = (
        lookup_join(masks_df, doc_labels_df, ["doc_id"], "left")
        .groupBy("part", "mask")
        .agg(
            count("*").alias("documents"),
            count_if("is_good").alias("good"),
            count_if("is_toxic").alias("toxic"),
        )
    )
    return counts_df.groupBy("part").agg(
        collect_list(struct("mask", "documents", "good", "toxic")).alias("cells")
    )


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column] | None = None,
    copy_filter: str = "E",
    part: str = "source",
) -> DataFrame:
    """Return document counts per `part`, `filter_order` and 1-based `step`, including zero counts.

    - `kept`: remaining after the step. `removed`: removed by the step. `good_lost` and `toxic_lost`: removed
      documents with `quality` or `toxic`, respectively, set to 1 in `labels` (`doc_id`, `quality`, `toxic`).
    - `redundant`: fail the step's filter but were already removed. `unique_fails`: fail only this filter.
    - `shapley`: documents removed by the filter, summed over all orders. Dividing by the number of orders
      gives its Shapley value: its average marginal contribution to the total removed.

    `filters` maps a letter to a failure condition on the `text` and `words` columns, and defaults to
    `default_filters`. An additional deduplication filter, named by `copy_filter`, fails a document whose
    text matches one with a smaller id anywhere in the table, whether or not that document is removed.

    Null texts and null parts are treated as ''. Every row counts as a document. Rows with the same id are
    not duplicates of each other, and rows with a null id are excluded from duplicate detection and have no
    label. If an id has several labels, any 1 counts, but only once. Other columns are ignored, and empty
    input yields no rows.
    """
    filters = default_filters() if filters is None else filters
    letters = [*filters, copy_filter]
    if (
        len(letters) > MAX_FILTERS
        or len(set("".join(letters))) != len(letters)
        or not all(letters)
    ):
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )

    filter_bits = [
        struct(lit(letter).alias("letter"), lit(1 << bit).alias("bit"))
        for bit, letter in enumerate(letters)
    ]
    parts_df = checkpoint_and_free_shuffle(
        _count_by_mask(failure_masks(docs, filters, part), labels)
    ).withColumn("filters", array(*filter_bits))
    prefixes_df = checkpoint_and_free_shuffle(
        docs.sparkSession.sql(_PREFIXES_SQL, parts=parts_df)
    )

    orders_df = prefixes_df.filter(length("prefix") == len(letters)).select(
        "part", col("prefix").alias("filter_order")
    )
    steps_df = orders_df.withColumn(
        "step", explode(sequence(lit(1), lit(len(letters))))
    )
    filter_window = Window.partitionBy("part", right("prefix", lit(1)))
    return (
        steps_df.withColumn("prefix", left("filter_order", "step"))
        .join(prefixes_df, ["part", "prefix"])
        .select(
            "part",
            "filter_order",
            "step",
            *_METRICS,
            F.sum("removed").over(filter_window).alias("shapley"),
        )
    )


def rank_filter_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total `cost` and 1-based `rank` of each `filter_order` within each `part` of an audit.

    All orders keep the same documents, so the cheapest ranks first. A step's cost is its input document
    count times the filter's entry in `costs` (default 1). Ties are broken alphabetically.
    """
    letter = substr("filter_order", "step", lit(1))
    unit_cost = case_when(
        ((letter == name, float(cost)) for name, cost in costs.items()), 1.0
    )
    # Decimal sums are order-independent, so floating-point rounding cannot break ties.
    step_cost = unit_cost.cast("decimal(18, 9)") * (col("kept") + col("removed")).cast(
        "decimal(19)"
    )
    totals_df = audit_df.groupBy("part", "filter_order").agg(
        F.sum(step_cost).alias("cost")
    )
    rank = row_number().over(Window.partitionBy("part").orderBy("cost", "filter_order"))
    return totals_df.select(
        "part", "filter_order", col("cost").cast("double"), rank.alias("rank")
    )
