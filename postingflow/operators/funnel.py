"""Funnel metrics: observation counts at each stage of loading, cleaning and scoring.

Each posting has exactly one first observation. Each report therefore counts all rows with a cheap
aggregate, processes only the first observations further, and derives duplicate counts by subtraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count,
    count_if,
    format_string,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from postingflow.functions.identity import rejection_reason, truncate_location
from postingflow.functions.labels import is_accessible, is_relevant
from postingflow.operators import cleaning, scoring
from postingflow.operators.loading import get_first_observations, get_valid_observations
from postingflow.operators.scrapers import relevant
from postingflow.operators.skew import lookup_join
from postingflow.rules import DEFAULT_SEARCH, TARGET_TITLES, Search

_NOT_REMOTE_REASON = "location"


def load_stats(postings: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Count the rows inserted, updated and skipped as invalid in each run."""
    totals = postings.groupBy("run_at").agg(
        count("*").alias("input_rows"), count(rejection_reason()).alias("skipped")
    )
    new_rows = get_first_observations(
        get_valid_observations(postings), ["run_at"]
    ).join(raw_jobs, "job_hash", "left_anti")
    counts = totals.join(
        new_rows.groupBy("run_at").agg(count("*").alias("inserted")), "run_at", "left"
    ).fillna(0)
    updated = col("input_rows") - col("inserted") - col("skipped")
    return counts.select(
        "run_at", "input_rows", "inserted", updated.alias("updated"), "skipped"
    )


def stage_stats(raw_jobs: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return a single row with the counts that cleaning and then scoring the tables would report."""
    unscored_count = scoring.unscored(jobs).agg(count("*")).scalar()
    cleaning_counts = cleaning.classify_pending_rows(raw_jobs, jobs).agg(
        *cleaning.outcome_counts()
    )
    return cleaning_counts.withColumn("scored", col("added") + unscored_count)


def location_rejection_reason() -> Column:
    """Return a `reason` column that is 'location' for non-remote rows and null otherwise."""
    return when(
        ~is_accessible(truncate_location(col("location"))), _NOT_REMOTE_REASON
    ).alias("reason")


def count_run_outcomes(
    postings: DataFrame, new_rows: DataFrame, titles: Sequence[str]
) -> DataFrame:
    """Count all observations by `run_at` and `reason`, plus separate `is_first` counts for new postings."""
    reason = when(is_relevant(col("title"), titles), rejection_reason()).otherwise(
        "irrelevant_title"
    )
    validated = postings.select(
        "run_at", reason.alias("reason"), lit(False).alias("is_first")
    )
    outcomes = validated.union(new_rows.select("run_at", "reason", lit(True)))
    return outcomes.groupBy(*validated.columns).agg(count("*").alias("rows"))


def get_effective_outcomes(outcome_log: DataFrame) -> DataFrame:
    """Return the logged outcomes that count towards each run's totals.

    A full load of a run recounts all its observations, superseding earlier counts except the `is_first` ones.
    """
    last_full_load = F.max(
        when(col("is_whole_run"), col("load_no")).otherwise(0)
    ).alias("last_whole")
    joined = lookup_join(
        outcome_log, outcome_log.groupBy("run_at").agg(last_full_load), ["run_at"]
    )
    return joined.filter(col("is_first") | (col("load_no") >= col("last_whole")))


def build_run_logs(outcomes: DataFrame, per: Sequence[str] = ("run_at",)) -> DataFrame:
    """Count scraped, loaded, deduplicated and rejected rows per run, with a map of rejection reason to count."""
    is_rejected = col("reason").isNotNull()

    def sum_rows_where(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("rows"))))

    scraped = sum_rows_where(~col("is_first"))
    loaded = sum_rows_where(col("is_first") & ~is_rejected)
    reasons = sort_array(collect_list(when(is_rejected, struct("reason", "rows"))))
    totals = outcomes.groupBy(*per, "reason", "is_first").agg(
        F.sum("rows").alias("rows")
    )
    # A single partition is enough: there are only about a dozen rows per run.
    return (
        totals.coalesce(1)
        .groupBy(*per)
        .agg(
            scraped.alias("rows_scraped"),
            loaded.alias("rows_loaded"),
            (scraped - loaded - sum_rows_where(is_rejected)).alias("rows_deduplicated"),
            sum_rows_where(is_rejected).alias("rows_rejected"),
            map_from_entries(reasons).alias("rejection_reasons"),
        )
    )


def run_logs(
    postings: DataFrame, raw_jobs: DataFrame, titles: Sequence[str] = TARGET_TITLES
) -> DataFrame:
    """Return the run log rows that loading `postings` into `raw_jobs` would produce."""
    observations = get_valid_observations(relevant(postings, titles)).withColumn(
        "reason", location_rejection_reason()
    )
    new_rows = get_first_observations(observations, ["run_at", "reason"]).join(
        raw_jobs, "job_hash", "left_anti"
    )
    return build_run_logs(count_run_outcomes(postings, new_rows, titles))


def format_rejection_reasons() -> Column:
    """Format `rejection_reasons` as comma-separated 'reason=count' pairs, sorted by reason."""
    entries = sort_array(map_entries("rejection_reasons"))
    return array_join(
        transform(
            entries, lambda entry: format_string("%s=%d", entry.key, entry.value)
        ),
        ",",
    )


def source_funnel(postings: DataFrame, search: Search = DEFAULT_SEARCH) -> DataFrame:
    """Count the observations per source that would reach each stage, starting from an empty store.

    A posting that appears in several sources is attributed to the one that observed it first.
    """
    has_target_title = is_relevant(col("title"), search.titles)
    validation_counts = postings.groupBy("source").agg(
        count("*").alias("sightings"),
        count_if(has_target_title).alias("relevant"),
        count_if(has_target_title & rejection_reason().isNull()).alias("valid"),
    )
    first_seen = get_first_observations(
        get_valid_observations(relevant(postings, search.titles)),
        scoring.SCORING_INPUT_COLUMNS,
    )
    score_stats = (
        scoring.with_prospective_score(first_seen, search.rubric)
        .groupBy("source")
        .agg(
            count("*").alias("first_seen"),
            count("ranking_score").alias("accepted"),
            count_if(col("ranking_score") >= search.min_score).alias("worth_applying"),
            avg("ranking_score").alias("avg_score"),
        )
    )
    return validation_counts.join(score_stats, "source", "left").fillna(
        0, ["first_seen", "accepted", "worth_applying"]
    )
