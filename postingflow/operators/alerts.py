"""Select the top-ranked new jobs for each audience and build the daily digest messages."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    sort_array,
    struct,
)

from postingflow.functions.columns import case_when
from postingflow.functions.labels import audiences_of
from postingflow.functions.times import utc_date
from postingflow.operators.marts import job_sort_order
from postingflow.operators.ranking import top_k
from postingflow.rules import DEFAULT_AUDIENCES, MATCH_SCORE_THRESHOLD, Audience

LOOKBACK_WINDOW = timedelta(hours=24)
MAX_ALERTS_PER_LIST = 20
DIGEST_TIME = timedelta(hours=7)


def _is_match(min_score: float) -> Column:
    return col("is_active") & (col("ranking_score") >= min_score)


def is_recent_match(
    as_of: datetime, min_score: float = MATCH_SCORE_THRESHOLD
) -> Column:
    """Check that a job is active, meets `min_score` and was created at most 24 hours before `as_of`; may be null."""
    return _is_match(min_score) & (
        col("created_at") >= as_of.astimezone(UTC) - LOOKBACK_WINDOW
    )


def recent_matches(
    jobs: DataFrame, as_of: datetime, min_score: float = MATCH_SCORE_THRESHOLD
) -> DataFrame:
    """Return the jobs that qualify for an alert at `as_of`."""
    return jobs.filter(is_recent_match(as_of, min_score))


def route_to_audiences(
    jobs: DataFrame, audiences: Sequence[Audience] = DEFAULT_AUDIENCES
) -> DataFrame:
    """Explode each job into one row per `audience` that its title matches."""
    return jobs.withColumn("audience", explode(audiences_of(col("title"), audiences)))


def top_alerts(
    routed_jobs: DataFrame,
    group_cols: Sequence[str] = ("audience",),
    length: int = MAX_ALERTS_PER_LIST,
) -> DataFrame:
    """Return the top jobs per group with their `alert_rank`. A group never exceeds `length` rows, even with ties."""
    return top_k(routed_jobs, "alert_rank", length, job_sort_order(), group_cols)


def _top_alerts_with_counts(routed_jobs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return `top_alerts` with `matched`, the number of jobs in each group before the limit is applied.

    The count is a separate aggregation because counting in the ranking window would stop Spark from
    applying the limit before the shuffle and would send all of an audience's rows to one task.
    """
    return top_alerts(routed_jobs, group_cols).join(
        routed_jobs.groupBy(*group_cols).agg(count("*").alias("matched")), group_cols
    )


def _format_digest_entry() -> Column:
    score = col("ranking_score").try_cast("bigint").cast("string")
    fields = (col("title"), col("company_name"), col("location"), score, col("url"))
    return format_string(
        "%s - %s\nlocation: %s\nscore: %s/100\napply: %s\n\n",
        *(coalesce(field, lit("None")) for field in fields),
    )


def digests(
    jobs: DataFrame,
    as_of: datetime,
    audiences: Sequence[Audience] = DEFAULT_AUDIENCES,
    min_score: float = MATCH_SCORE_THRESHOLD,
) -> DataFrame:
    """Build one digest per audience with recent matches. The subject counts all matches; the body lists the top ones."""
    digest_date = as_of.astimezone(UTC).date()
    alerts = _top_alerts_with_counts(
        route_to_audiences(recent_matches(jobs, as_of, min_score), audiences),
        ["audience"],
    )
    alerts_by_audience = alerts.groupBy("audience", "matched").agg(
        count("*").alias("listed"),
        sort_array(
            collect_list(
                struct("alert_rank", "job_hash", _format_digest_entry().alias("text"))
            )
        ).alias("entries"),
    )
    recipient = case_when(
        (
            (col("audience") == audience.name, audience.recipient)
            for audience in audiences
        ),
        "",
    )
    subject = format_string(
        f"%d %s jobs found today ({digest_date:%b %d})", "matched", "audience"
    )
    body = format_string(
        f"job digest - {digest_date:%B %d, %Y}\n\nhi %s, here are today's top %s matches.\n\n%s",
        recipient,
        "audience",
        array_join("entries.text", ""),
    )
    return alerts_by_audience.select(
        lit(digest_date).alias("digest_date"),
        "audience",
        "matched",
        "listed",
        subject.alias("subject"),
        body.alias("body"),
        recipient.alias("recipient"),
        col("entries.job_hash").alias("job_hashes"),
    )


def backfill_alerts(
    jobs: DataFrame,
    audiences: Sequence[Audience] = DEFAULT_AUDIENCES,
    min_score: float = MATCH_SCORE_THRESHOLD,
) -> DataFrame:
    """Backfill the daily alert lists, assigning each job to the first 07:00 UTC digest after it was created."""
    matches = jobs.filter(_is_match(min_score) & col("created_at").isNotNull())
    digest_date = utc_date(col("created_at"), shift=timedelta(days=1) - DIGEST_TIME)
    group_cols = ["digest_date", "audience"]
    alerts = _top_alerts_with_counts(
        route_to_audiences(matches.withColumn("digest_date", digest_date), audiences),
        group_cols,
    )
    return alerts.select(
        *group_cols, "job_hash", "alert_rank", "ranking_score", "matched"
    )
