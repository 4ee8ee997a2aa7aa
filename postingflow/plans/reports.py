"""Jobs that refresh the store's reporting tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postingflow import schemas
from postingflow.functions import labels
from postingflow.operators import dashboard, funnel, history, market, scoring, sketches
from postingflow.operators.dashboard import DEFAULT_FILTERS, Controls
from postingflow.operators.marts import filter_active
from postingflow.rules import DEFAULT_RUBRIC, DEFAULT_SEARCH, Rubric, Search
from postingflow.schemas import JOBS, RAW_JOBS
from postingflow.session import materialize
from postingflow.sources.store import Snapshot, Store


def refresh_dashboard(
    store: Store, filters: Controls = DEFAULT_FILTERS, rubric: Rubric = DEFAULT_RUBRIC
) -> DataFrame:
    """Write the dashboard's panel metrics and job cards in one commit, and return the metrics.

    Descriptions are scanned once to materialize a few features per job, from which every panel is computed.
    """
    with store.transaction() as transaction:
        active_jobs = scoring.with_description(
            filter_active(transaction.read(JOBS)), transaction.read(RAW_JOBS)
        )
        job_features = materialize(
            scoring.with_skills(active_jobs, rubric).select(
                "job_hash",
                "title",
                "company_name",
                "location",
                "url",
                "experience_level",
                "salary_min",
                "salary_max",
                "ranking_score",
                "beginner_friendly",
                "is_active",
                "role_type",
                "skills",
                labels.is_unrestricted(col("location")).alias("unrestricted"),
                labels.has_warning(col("description")).alias("has_warning"),
            )
        )
        card_columns = [
            name for name in schemas.DASHBOARD_CARDS.columns if name != "list_rank"
        ]
        cards = dashboard.with_card_fields(
            dashboard.matching_jobs(job_features, filters)
        ).select(*card_columns, "ranking_score")
        transaction.replace(
            schemas.DASHBOARD_CARDS,
            dashboard.with_list_rank(cards).drop("ranking_score"),
        )
        return transaction.replace(
            schemas.DASHBOARD_PANELS, dashboard.build_panels(job_features, filters)
        )


def snapshot_trends(
    store: Store, snapshot_date: date, rubric: Rubric = DEFAULT_RUBRIC
) -> DataFrame:
    """Write the skill demand snapshot for `snapshot_date`, overwriting any existing snapshot for that date."""
    with store.transaction() as transaction:
        job_skills = market.extract_job_skills(
            filter_active(transaction.read(JOBS)), transaction.read(RAW_JOBS), rubric
        )
        snapshot = market.build_trend_snapshot(job_skills, snapshot_date)
        return transaction.replace_where(
            schemas.TREND_SNAPSHOTS, col("snapshot_date") == snapshot_date, snapshot
        )


def read_run_log(snapshot: Snapshot) -> DataFrame:
    """Return one row per run from its logged load outcomes, or from its stored preview if it has not been loaded."""
    outcomes = funnel.get_effective_outcomes(snapshot.read(schemas.LOAD_OUTCOMES))
    loaded_runs = funnel.build_run_logs(outcomes).withColumn("is_loaded", lit(True))
    return loaded_runs.unionByName(
        snapshot.read(schemas.RUN_LOGS).join(loaded_runs, "run_at", "left_anti")
    )


def log_run_previews(
    postings: DataFrame, store: Store, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Upsert a preview of what each run in `postings` would load into the raw table, and return the full run log.

    A new preview replaces any earlier one for the same run.
    """
    with store.transaction() as transaction:
        transaction.upsert(
            schemas.RUN_LOGS,
            funnel.run_logs(postings, transaction.read(RAW_JOBS), search.titles),
        )
        return read_run_log(transaction)


def rebuild_version_history(postings: DataFrame, store: Store) -> DataFrame:
    """Rebuild the version history from all observations, since late-arriving data can change any part of it."""
    with store.transaction() as transaction:
        return transaction.replace(schemas.POSTING_VERSIONS, history.versions(postings))


def write_daily_sketches(postings: DataFrame, store: Store) -> DataFrame:
    """Upsert sketches for the complete days in `postings`, and return distinct count estimates for all stored days."""
    with store.transaction() as transaction:
        transaction.upsert(schemas.DAILY_SKETCHES, sketches.daily_sketches(postings))
        return sketches.estimate_distinct_counts(
            transaction.read(schemas.DAILY_SKETCHES)
        )
