"""Job attributes from text extraction and ML models. These have no SQL equivalent and are tested on accuracy."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postingflow.learning import resume
from postingflow.learning.scam_signals import discover_markers
from postingflow.operators import eligibility, marts
from postingflow.plans import enrichment
from postingflow.queries.inputs import (
    DEFAULT_AS_OF,
    read_jobs_and_raw_jobs,
    create_scratch_store,
)
from postingflow.schemas import (
    COMPANIES,
    JOB_ADVERTS,
    JOBS,
    RAW_JOBS,
    RESUMES,
    ROLE_RUBRICS,
    TRUST_RECORDS,
)
from postingflow.session import run_concurrently
from postingflow.sources.rubrics import load_rubric
from postingflow.sources.tables import read_optional_table, read_table


def job_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each job's required and preferred skills, visa policy and time zone requirement, with the source text."""
    adverts = read_optional_table(spark, data_dir, JOB_ADVERTS)
    return enrichment.populate_requirements(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS), adverts=adverts
    )


def trust_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each job's trust score and class with a model trained on the labels of other jobs."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    return enrichment.train_trust(read_table(spark, data_dir, TRUST_RECORDS), store)


def scam_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the phrases and features that indicate a scam, with the supporting evidence for each."""
    return discover_markers(
        *read_jobs_and_raw_jobs(spark, data_dir),
        read_table(spark, data_dir, TRUST_RECORDS),
    )


def scam_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scam signals found in each job and those typical of its employer."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    return enrichment.flag_scams(read_table(spark, data_dir, TRUST_RECORDS), store)


def salary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each job's annual salary with a model trained on the jobs that list one."""
    return enrichment.train_salary_model(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    )


def resume_match_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each job against each of the user's resumes and each role in their rubric."""
    rubric = load_rubric(read_table(spark, data_dir, ROLE_RUBRICS))
    resumes = resume.build_profiles(
        read_optional_table(spark, data_dir, RESUMES), enrichment.known_skills(rubric)
    )
    roles = (replace(role, name=f"role:{role.name}") for role in rubric)
    return resume.score_profiles(
        *read_jobs_and_raw_jobs(spark, data_dir), (*resumes, *roles)
    )


def best_fitting_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching rubric role for each job, with the matched skills and related terms."""
    rubric = load_rubric(read_table(spark, data_dir, ROLE_RUBRICS))
    return enrichment.match_resume(
        create_scratch_store(spark, data_dir, RAW_JOBS, JOBS), rubric
    )


def country_eligibility(
    spark: SparkSession, data_dir: str, country: str = "NG"
) -> DataFrame:
    """Return the country restrictions of each job in the mart and whether an applicant in `country` is eligible."""
    jobs, raw_jobs = read_jobs_and_raw_jobs(spark, data_dir)
    job_texts = raw_jobs.unionByName(
        read_optional_table(spark, data_dir, JOB_ADVERTS), allowMissingColumns=True
    )
    return eligibility.with_eligibility(
        marts.build_jobs_mart(jobs), job_texts, country
    ).select(
        "job_hash",
        "location",
        "ranking_score",
        "location_countries",
        "text_countries",
        "eligible",
    )


def vetted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the jobs mart in rank order, excluding known or suspected scams, duplicates and reposts."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    trust_records = read_table(spark, data_dir, TRUST_RECORDS)
    with store.transaction() as transaction:

        def resolve_duplicates() -> None:
            enrichment.link_duplicates(transaction)
            enrichment.mark_reposts(transaction)
            enrichment.group_vacancies(transaction)

        run_concurrently(
            spark,
            resolve_duplicates,
            partial(enrichment.train_trust, trust_records, transaction),
        )
    return enrichment.vetted_jobs(store.snapshot())


def enrich_store(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the full enrichment pipeline using the resume with the lowest id and return all stored jobs."""
    store = create_scratch_store(spark, data_dir, RAW_JOBS, JOBS)
    enrichment.enrich_all(
        store,
        read_table(spark, data_dir, RESUMES).orderBy("resume_id").limit(1),
        as_of,
        read_table(spark, data_dir, TRUST_RECORDS),
        read_optional_table(spark, data_dir, JOB_ADVERTS),
        load_rubric(read_table(spark, data_dir, ROLE_RUBRICS)),
    )
    return enrichment.with_scam_flags(store.read(JOBS), store.read(COMPANIES)).select(
        "job_hash",
        "id",
        "company_id",
        "original_job_id",
        "duplicate_confidence",
        "required_skills",
        "preferred_skills",
        "visa_sponsorship",
        "timezone_requirement",
        "trust_score",
        "trust_classification",
        "scam_signals",
        "scam_flags",
        "resume_match_score",
        "ranking_score",
        "created_at",
        "updated_at",
    )
