"""Verify employer job boards, maintain the watch list and measure each watched board's yield."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    length,
    lit,
    max_by,
    struct,
    transform,
    when,
)

from postingflow.functions.identity import content_hash, has_identity
from postingflow.functions.labels import is_relevant
from postingflow.functions.payloads import extract_json_objects, own_title
from postingflow.operators import feeds, responses, scrapers
from postingflow.operators.ranking import with_row_number
from postingflow.operators.skew import lookup_join
from postingflow.rules import TARGET_TITLES

SLUG_LENGTH_RANGE = (2, 40)


def candidate_slugs(company_slugs: DataFrame) -> DataFrame:
    """Return the distinct slugs that are valid board names: 2 to 40 characters and not all digits."""
    slug = col("slug")
    return (
        company_slugs.filter(
            length(slug).between(*SLUG_LENGTH_RANGE) & slug.rlike("[^0-9]")
        )
        .select(slug)
        .distinct()
    )


def count_board_jobs(
    board_checks: DataFrame, titles: Sequence[str] = TARGET_TITLES
) -> DataFrame:
    """Count `total_jobs` and `matching_jobs` in the response body of each board check.

    Both are 0 unless the status is exactly 200 and the entire body is valid. Individual elements
    are not validated or deduplicated before counting.
    """
    parsed_checks = board_checks.withColumn(
        "elements",
        when(col("status") == 200, extract_json_objects(col("body"), "jobs")),
    )
    matching_titles = F.filter(
        transform("elements", own_title), lambda title: is_relevant(title, titles)
    )
    return parsed_checks.select(
        "run_at",
        "slug",
        "check_seq",
        coalesce(array_size("elements"), lit(0)).cast("bigint").alias("total_jobs"),
        coalesce(array_size(matching_titles), lit(0))
        .cast("bigint")
        .alias("matching_jobs"),
    )


def get_latest_checks(check_counts: DataFrame) -> DataFrame:
    """Return the latest check per run and slug, even if it failed and an earlier one succeeded."""
    count_cols = [
        col_name
        for col_name in check_counts.columns
        if col_name not in ("run_at", "slug", "check_seq")
    ]
    return check_counts.groupBy("run_at", "slug").agg(
        F.max("check_seq").alias("check_seq"),
        *(max_by(col_name, "check_seq").alias(col_name) for col_name in count_cols)
    )


def verified_boards(
    company_slugs: DataFrame,
    board_checks: DataFrame,
    titles: Sequence[str] = TARGET_TITLES,
) -> DataFrame:
    """Return the candidate boards that list at least one job, per run."""
    live_boards = get_latest_checks(count_board_jobs(board_checks, titles)).filter(
        col("total_jobs") > 0
    )
    return live_boards.join(candidate_slugs(company_slugs), "slug", "left_semi").select(
        live_boards.columns
    )


def relevant_boards(boards: DataFrame) -> DataFrame:
    """Filter checked boards to those that list at least one target role."""
    return boards.filter(col("matching_jobs") > 0).select(
        "run_at", "slug", "total_jobs", "matching_jobs"
    )


def with_list_rank(boards: DataFrame) -> DataFrame:
    """Add `list_rank`, ranking the boards of each run by `matching_jobs` descending."""
    return with_row_number(
        boards, "list_rank", [desc("matching_jobs"), "slug"], ["run_at"]
    )


def watch_list_changes(
    boards: DataFrame, board_checks: DataFrame, initial_watch_list: DataFrame
) -> DataFrame:
    """Label each relevant board as 'added', 'kept' or 'dropped' compared with the previous run.

    The earliest run is compared with `initial_watch_list`. Runs are read from `board_checks` because
    a run with no relevant boards must still mark every board as dropped.
    """
    runs = with_row_number(
        board_checks.select("run_at").distinct(), "run_no", ["run_at"]
    )
    run_no = col("run_no")
    matching_jobs = col("matching_jobs")
    null_count = lit(None).cast("bigint")
    as_current = struct(
        run_no, null_count.alias("matching_before"), matching_jobs.alias("matching_now")
    )
    as_previous = struct(
        (run_no + 1).alias("run_no"),
        matching_jobs.alias("matching_before"),
        null_count.alias("matching_now"),
    )
    snapshots = (
        lookup_join(boards, runs, ["run_at"])
        .select("slug", inline(array(as_current, as_previous)))
        .union(initial_watch_list.select("slug", lit(1), matching_jobs, null_count))
    )
    comparison = snapshots.groupBy("run_no", "slug").agg(
        F.max("matching_before").alias("matching_before"),
        F.max("matching_now").alias("matching_now"),
    )
    change_type = (
        when(col("matching_before").isNull(), "added")
        .when(col("matching_now").isNull(), "dropped")
        .otherwise("kept")
    )
    return lookup_join(comparison, runs, ["run_no"]).select(
        "run_at",
        "slug",
        change_type.alias("movement"),
        "matching_before",
        "matching_now",
    )


def board_yield(
    watch_list: DataFrame,
    pages: DataFrame,
    raw_jobs: DataFrame,
    titles: Sequence[str] = TARGET_TITLES,
) -> DataFrame:
    """Count polling runs, runs with a valid response, relevant postings and new postings per watched board."""
    slug = col("feed_key").alias("slug")
    poll_counts = (
        responses.count_page_elements(pages, "greenhouse")
        .groupBy(slug, "run_at")
        .agg(count("elements").alias("sound_pages"))
        .groupBy("slug")
        .agg(
            count("*").alias("runs_polled"),
            count_if(col("sound_pages") > 0).alias("runs_answered"),
        )
    )
    posting_counts = (
        scrapers.relevant(feeds.parse(pages, "greenhouse"), titles)
        .filter(has_identity())
        .select(slug, content_hash().alias("job_hash"))
        .distinct()
        .join(
            raw_jobs.select("job_hash", lit(True).alias("is_stored")),
            "job_hash",
            "left",
        )
        .groupBy("slug")
        .agg(
            count("*").alias("relevant_postings"),
            count_if(col("is_stored").isNull()).alias("new_postings"),
        )
    )
    return (
        watch_list.select("slug")
        .distinct()
        .join(poll_counts, "slug", "left")
        .join(posting_counts, "slug", "left")
        .fillna(0)
    )


def board_status(check_counts: DataFrame) -> DataFrame:
    """Return each board's status as of its latest run and the number of runs since it was last live.

    Checks are first deduplicated to one per run, so a board's window partition holds one row per week.
    """
    live_run_at = when(col("total_jobs") > 0, col("run_at"))
    runs = get_latest_checks(check_counts).withColumn(
        "last_live_run", F.max(live_run_at).over(Window.partitionBy("slug"))
    )
    latest_total = max_by("total_jobs", "run_at")
    return runs.groupBy("slug").agg(
        F.max("run_at").alias("last_run"),
        (latest_total > 0).alias("is_live"),
        latest_total.alias("total_jobs"),
        F.max("last_live_run").alias("last_live_run"),
        count_if(
            col("last_live_run").isNull() | (col("run_at") > col("last_live_run"))
        ).alias("dead_runs"),
    )
