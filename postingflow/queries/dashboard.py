"""Dashboard queries, covering every value of the role filter."""

from pyspark.sql import DataFrame, SparkSession

from postingflow.operators import dashboard, market
from postingflow.operators.dashboard import DEFAULT_FILTERS, Controls
from postingflow.operators.marts import filter_active
from postingflow.plans import reports
from postingflow.queries.inputs import read_jobs_and_raw_jobs, create_scratch_store
from postingflow.schemas import JOBS, RAW_JOBS
from postingflow.sources.tables import read_table


def ranked_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all active jobs ranked by score, with their descriptions and flags."""
    return dashboard.ranked_jobs(*read_jobs_and_raw_jobs(spark, data_dir))


def browse_jobs(
    spark: SparkSession, data_dir: str, controls: Controls = DEFAULT_FILTERS
) -> DataFrame:
    """Return the jobs that match the dashboard filters, ranked by score."""
    display_columns = (
        "title",
        "company_name",
        "location",
        "experience_level",
        "ranking_score",
        "url",
    )
    matching = dashboard.matching_jobs(read_table(spark, data_dir, JOBS), controls)
    ranked = dashboard.with_list_rank(
        matching.select("role_filter", "job_hash", *display_columns)
    )
    return ranked.select("role_filter", "job_hash", "list_rank", *display_columns)


def job_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display card for each active, scored job."""
    jobs, raw_jobs = read_jobs_and_raw_jobs(spark, data_dir)
    cards = dashboard.with_card_fields(
        dashboard.with_flags(filter_active(jobs), raw_jobs)
    )
    return cards.select("job_hash", "score", "featured", "tags", "salary_label")


def header_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active jobs and their distinct companies."""
    return dashboard.header_counts(read_table(spark, data_dir, JOBS))


def kpi_readouts(
    spark: SparkSession, data_dir: str, controls: Controls = DEFAULT_FILTERS
) -> DataFrame:
    """Return the header counts and KPIs."""
    return dashboard.compute_kpis(read_table(spark, data_dir, JOBS), controls)


def skills_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most requested skills among active jobs."""
    jobs, raw_jobs = read_jobs_and_raw_jobs(spark, data_dir)
    return dashboard.skills_demand(
        market.extract_job_skills(filter_active(jobs), raw_jobs)
    )


def top_companies(
    spark: SparkSession, data_dir: str, controls: Controls = DEFAULT_FILTERS
) -> DataFrame:
    """Return the eight employers with the most jobs matching the dashboard filters."""
    return dashboard.top_companies(
        dashboard.matching_jobs(read_table(spark, data_dir, JOBS), controls)
    )


def share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill and company chart bars, each as an integer percentage of its chart's maximum."""
    jobs, raw_jobs = read_jobs_and_raw_jobs(spark, data_dir)
    return dashboard.build_bar_panels(
        market.extract_job_skills(filter_active(jobs), raw_jobs),
        dashboard.matching_jobs(jobs),
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching jobs for every combination of filter values."""
    return dashboard.compute_facet_counts(read_table(spark, data_dir, JOBS))


def dashboard_refresh(
    spark: SparkSession, data_dir: str, controls: Controls = DEFAULT_FILTERS
) -> DataFrame:
    """Write all dashboard metrics and job cards, and return the metrics."""
    return reports.refresh_dashboard(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS), controls
    )
