"""Posting lifetimes, sessions and change history, which the first-write-wins store does not retain."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lag,
    lead,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    unix_micros,
)

from postingflow.functions.times import MICROS_PER_HOUR, to_micros
from postingflow.operators.loading import get_valid_observations
from postingflow.operators.ranking import with_row_number
from postingflow.operators.skew import (
    HOT_GROUP_ROWS,
    SLICE,
    find_hot_keys,
    lookup_join,
    with_range_slices,
)
from postingflow.session import materialize

SESSION_GAP = timedelta(hours=60)


def compute_posting_lifetimes(postings: DataFrame) -> DataFrame:
    """Return each posting's first and last run, the number of runs missed in between, and its discovery lag."""
    lag_hours = (unix_micros("run_at") - unix_micros("posted_at")) / MICROS_PER_HOUR
    lifetimes = (
        get_valid_observations(postings)
        .groupBy("job_hash")
        .agg(
            count("*").alias("sightings"),
            count_distinct("run_at").alias("runs_seen"),
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            min_by(lag_hours, "ingest_seq").alias("lag_hours"),
        )
    )
    ranked_runs = with_row_number(
        postings.select("run_at").distinct(), "age", [desc("run_at")]
    )
    for run_col in ("first_run", "last_run"):
        lifetimes = lookup_join(
            lifetimes, ranked_runs.toDF(run_col, f"{run_col}_age"), [run_col]
        )
    runs_spanned = col("first_run_age") - col("last_run_age") + 1
    return lifetimes.select(
        "job_hash",
        "sightings",
        "runs_seen",
        "first_run",
        "last_run",
        (runs_spanned - col("runs_seen")).alias("runs_missed"),
        (col("last_run_age") == 1).alias("still_listed"),
        "lag_hours",
    )


def _group_unchanged_intervals(
    observations: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Collapse consecutive observations with the same `state` into one interval, within each group."""
    time_window = Window.partitionBy(*group_cols).orderBy("scraped_at", "ingest_seq")
    version_window = Window.partitionBy(*group_cols).orderBy("version_no")
    return (
        observations.withColumn(
            "is_edit", ~col("state").eqNullSafe(lag("state").over(time_window))
        )
        .withColumn("version_no", count_if("is_edit").over(time_window))
        .groupBy(*group_cols, "version_no", "state")
        .agg(F.min("scraped_at").alias("valid_from"), count("*").alias("sightings"))
        .withColumns(
            {
                "valid_to": lead("valid_from").over(version_window),
                "previous": lag("state").over(version_window),
            }
        )
    )


def _merge_slice_intervals(intervals: DataFrame) -> DataFrame:
    """Merge intervals computed per slice, comparing only the boundaries of adjacent slices."""
    slice_keys = ["job_hash", SLICE]
    slice_window = Window.partitionBy("job_hash").orderBy(SLICE)
    continues_previous = col("opening").eqNullSafe(col("state_before")).cast("int")
    boundaries = (
        intervals.groupBy(*slice_keys)
        .agg(
            min_by("state", "version_no").alias("opening"),
            max_by("state", "version_no").alias("closing"),
            F.min("valid_from").alias("opens_at"),
            count("*").alias("stretches"),
        )
        .withColumn("state_before", lag("closing").over(slice_window))
        .withColumn("closes_at", lead("opens_at").over(slice_window))
        .withColumn(
            "shift",
            F.sum(col("stretches") - continues_previous).over(slice_window)
            - col("stretches"),
        )
    )
    return (
        intervals.join(boundaries, slice_keys)
        .groupBy(
            "job_hash", (col("version_no") + col("shift")).alias("version_no"), "state"
        )
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("sightings").alias("sightings"),
            max_by(coalesce("valid_to", "closes_at"), SLICE).alias("valid_to"),
            min_by(coalesce("previous", "state_before"), SLICE).alias("previous"),
        )
    )


def versions(postings: DataFrame, hot_key_threshold: int = HOT_GROUP_ROWS) -> DataFrame:
    """Build an SCD Type 2 history: one row per interval with unchanged location, salary and description.

    Descriptions are compared by SHA-256 and never shuffled. To handle skew, a posting with more than
    `hot_key_threshold` observations is split into time slices that are processed separately and then merged.
    """
    state = struct(
        "location", "salary_raw", unhex(sha2("description", 256)).alias("description")
    )
    observations = get_valid_observations(postings).select(
        "job_hash", "scraped_at", "ingest_seq", state.alias("state")
    )

    hot_keys = find_hot_keys(observations, "job_hash", hot_key_threshold)
    is_hot = col("job_hash").isin(hot_keys)
    history = _group_unchanged_intervals(observations.filter(~is_hot), ["job_hash"])
    if hot_keys:
        sliced = with_range_slices(
            materialize(observations.filter(is_hot)),
            ["job_hash", "scraped_at", "ingest_seq"],
        )
        history = history.unionByName(
            _merge_slice_intervals(
                materialize(_group_unchanged_intervals(sliced, ["job_hash", SLICE]))
            )
        )

    description_changed = col("previous").isNotNull() & ~col(
        "previous.description"
    ).eqNullSafe(col("state.description"))
    return history.select(
        "job_hash",
        col("version_no").cast("int"),
        "valid_from",
        "valid_to",
        "state.location",
        "state.salary_raw",
        description_changed.alias("description_changed"),
        "sightings",
    )


def build_partial_sessions(
    observations: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate observations into one partial session per `job_hash` and time bucket of length `gap`.

    Observations in the same bucket always belong to the same session, so `merge_sessions` receives at
    most one row per bucket, however often a posting is observed.
    """
    time_bucket = floor(unix_micros("scraped_at") / max(to_micros(gap), 1)).alias(
        "period"
    )
    return (
        observations.groupBy("job_hash", time_bucket)
        .agg(
            F.min("scraped_at").alias("spell_start"),
            F.max("scraped_at").alias("last_seen_at"),
            count("*").alias("sightings"),
        )
        .drop("period")
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each posting's partial or existing sessions that overlap or are at most `gap` apart."""
    time_window = Window.partitionBy("job_hash").orderBy("spell_start", "last_seen_at")
    previous_end = F.max("last_seen_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "is_relisting",
            unix_micros("spell_start") - unix_micros(previous_end) > to_micros(gap),
        )
        .withColumn("spell_no", count_if("is_relisting").over(time_window))
        .groupBy("job_hash", "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell_no")
    )
