"""Approximate aggregations using fixed-size sketches, for metrics whose exact value would shuffle every observation."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from postingflow.functions.identity import employer_key
from postingflow.functions.salary import midpoint
from postingflow.functions.text import fold
from postingflow.functions.times import utc_date
from postingflow.operators.cleaning import with_salary
from postingflow.operators.loading import get_first_observations, get_valid_observations
from postingflow.operators.scoring import with_skills
from postingflow.operators.scrapers import relevant
from postingflow.rules import DEFAULT_SEARCH, Search

# 2^14 registers: about 16 KB per sketch and a standard error of 0.8%.
_HLL_BITS = 14
# A quantile's rank error is at most 1 / accuracy of the group size.
_QUANTILE_ACCURACY = 1_000
# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def daily_sketches(postings: DataFrame) -> DataFrame:
    """Per feed and day, count valid observations exactly and build HyperLogLog sketches of postings and companies."""
    return (
        get_valid_observations(postings)
        .groupBy("source", utc_date(col("run_at")).alias("run_date"))
        .agg(
            count("*").alias("sightings"),
            hll_sketch_agg("job_hash", _HLL_BITS).alias("postings"),
            # Hash first: a blank company normalizes to the empty string, which the sketch would ignore.
            hll_sketch_agg(xxhash64(fold(col("company"))), _HLL_BITS).alias(
                "companies"
            ),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings, companies and cumulative postings per feed and day from `daily_sketches` alone."""
    cumulative_sketch = hll_union_agg("postings").over(
        Window.partitionBy("source").orderBy("run_date")
    )
    return sketches.select(
        "source",
        "run_date",
        "sightings",
        hll_sketch_estimate("postings").alias("distinct_postings"),
        hll_sketch_estimate("companies").alias("distinct_companies"),
        hll_sketch_estimate(cumulative_sketch).alias("postings_to_date"),
    )


def pay_percentiles_by_skill(
    postings: DataFrame, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Estimate the 10th, 50th and 90th pay percentiles per currency, role and skill, over distinct postings."""
    observations = get_valid_observations(relevant(postings, search.titles))
    # Most observations have no salary; null out their descriptions to reduce the shuffle size.
    pruned = observations.withColumn(
        "description", when(col("salary_raw") != "", col("description"))
    )
    first_observations = with_salary(
        get_first_observations(pruned, ["title", "salary_raw", "description"])
    )
    pay = midpoint(col("salary_min"), col("salary_max"))
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    estimates = percentile_approx(pay, list(quantiles.values()), _QUANTILE_ACCURACY)
    percentile_cols = [
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    ]
    return (
        with_skills(first_observations.filter(pay.isNotNull()), search.rubric)
        .withColumn("skill", explode("skills"))
        .groupBy("salary_currency", "role_type", "skill")
        .agg(count("*").alias("posting_count"), *percentile_cols)
    )


def find_frequent_employers(postings: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find employers with at least `min_share` of the observations that name one, using a single-pass top-k sketch.

    The count error is less than a quarter of `min_share`. A threshold of three quarters of `min_share`
    therefore gives no false negatives and reports no employer below half of `min_share`.
    """
    max_items_tracked = lit(math.ceil(20 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    employers = postings.select(employer_key(col("company")).alias("company")).dropna()
    partial_sketches = (
        employers.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("company"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global aggregate would fail with no sketches to combine.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("total_sightings"),
    )
    top_employers = inline(
        call_function("approx_top_k_estimate", col("sketch"), top_k)
    ).alias("company", "sightings")
    threshold = col("total_sightings") * min_share * 0.75
    return merged_sketch.select(top_employers, "total_sightings").filter(
        col("sightings") >= threshold
    )
