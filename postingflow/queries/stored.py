"""View, scoring and maintenance queries over the stored jobs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postingflow.functions import points
from postingflow.operators import marts, scoring, upkeep
from postingflow.operators.skew import lookup_join
from postingflow.plans import maintenance, models
from postingflow.queries.inputs import (
    DEFAULT_AS_OF,
    read_jobs_and_raw_jobs,
    trial_database,
    create_scratch_store,
)
from postingflow.schemas import (
    ENRICHED_JOB_COLUMNS,
    JOBS,
    POSTINGS,
    RAW_JOBS,
    ROLE_RUBRICS,
)
from postingflow.session import new_scratch_path
from postingflow.sources import views
from postingflow.sources.rubrics import load_rubric
from postingflow.sources.tables import read_table

DEFAULT_EXPIRY_CHECK = datetime(2026, 9, 15, tzinfo=UTC)


def stg_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging view: active jobs with their reporting columns."""
    jobs = read_table(spark, data_dir, JOBS)
    views.create_temp_views(jobs)
    return marts.build_staged_jobs(jobs)


def fct_active_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart view: active jobs that score at least 45, ordered by descending score."""
    jobs = read_table(spark, data_dir, JOBS)
    views.create_temp_views(jobs)
    return marts.build_jobs_mart(jobs)


def table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the jobs into a store and read them back, with default values for missing columns."""
    store = create_scratch_store(spark, data_dir)
    maintenance.import_tables(data_dir, store)
    descriptions_df = store.read(RAW_JOBS).select(
        col("id").alias("raw_job_id"), col("description").alias("raw_description")
    )
    return lookup_join(
        store.read(JOBS), descriptions_df, ["raw_job_id"], "left"
    ).select(
        "job_hash",
        "id",
        "title",
        "salary_min",
        "ranking_score",
        "is_active",
        "created_at",
        "raw_description",
        *ENRICHED_JOB_COLUMNS,
    )


def jobs_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each job to its description, which is stored only in `raw_jobs`."""
    return scoring.with_description(*read_jobs_and_raw_jobs(spark, data_dir)).select(
        "job_hash", "title", "description"
    )


def experience_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's experience score from its stored experience level."""
    score = points.experience_points(col("experience_level"))
    return read_table(spark, data_dir, JOBS).select(
        "job_hash", score.alias("experience_score")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's quality score from its salary, URL, source and remote flag."""
    return read_table(spark, data_dir, JOBS).select(
        "job_hash", points.quality_points().alias("quality_score")
    )


def ranking_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's total score and its three components under the current rules."""
    scored_df = scoring.with_scores(
        scoring.with_description(*read_jobs_and_raw_jobs(spark, data_dir))
    )
    return scored_df.select(
        "job_hash", "skill_score", "experience_score", "quality_score", "total"
    )


def score_with_rubrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the active jobs against the user-defined rubric table of roles and skills."""
    rubric = load_rubric(read_table(spark, data_dir, ROLE_RUBRICS))
    jobs, raw_jobs = read_jobs_and_raw_jobs(spark, data_dir)
    return scoring.with_scores(
        scoring.with_description(marts.filter_active(jobs), raw_jobs), rubric
    ).select(
        "job_hash",
        col("role_type").alias("role_name"),
        points.match_role(col("title"), rubric).isNull().alias("by_default"),
        "skill_score",
        "total",
    )


def rescore_all_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the jobs whose score changes under the current rules, and whether each enters or leaves the mart."""
    return maintenance.rescore(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS), as_of
    )


def store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data integrity violations in `jobs` and `raw_jobs`."""
    return upkeep.audit_integrity(
        read_table(spark, data_dir, RAW_JOBS), read_table(spark, data_dir, JOBS)
    )


def expire_stale_jobs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_EXPIRY_CHECK
) -> DataFrame:
    """Deactivate stale jobs and return the last-seen time and expiry flag of each previously active job."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    return maintenance.expire(read_table(spark, data_dir, POSTINGS), store, as_of)


def store_upkeep(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_EXPIRY_CHECK
) -> DataFrame:
    """Publish a store's views once, then snapshot them from another session before and after each maintenance step."""
    store = create_scratch_store(spark, data_dir)
    reader_session = spark.newSession()
    snapshot_path = new_scratch_path(spark, "seen")
    maintenance.import_tables(data_dir, store)
    with trial_database(spark) as database:

        def snapshot_views(stage: str) -> None:
            reader_session.sql(
                f"""SELECT :stage AS stage, job_hash, ranking_score, created_at, coalesce(in_mart, false) AS in_mart
                FROM {database}.stg_jobs
                LEFT JOIN (SELECT job_hash, true AS in_mart FROM {database}.fct_active_jobs) USING (job_hash)""",
                {"stage": stage},
            ).write.save(snapshot_path, "parquet", "append")

        models.publish(store, database=database)
        snapshot_views("published")
        maintenance.run_maintenance(
            read_table(spark, data_dir, POSTINGS),
            store,
            as_of,
            after_step=snapshot_views,
        )
    return spark.read.parquet(snapshot_path)
