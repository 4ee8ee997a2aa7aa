"""Enrichment steps that populate the `jobs` and `companies` columns the daily run leaves at their defaults.

Each step writes only the columns it owns, so the steps can run in any order. Only jobs whose values changed
are updated, and their `updated_at` is set to `as_of`, which defaults to the current time.
"""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from postingflow import schemas
from postingflow.functions.columns import string_array
from postingflow.functions.text import strip
from postingflow.learning import features, pay, resume, scam_signals, trust
from postingflow.operators import (
    companies,
    duplicates,
    marts,
    reposts,
    requirements,
    scoring,
)
from postingflow.operators.skew import lookup_join, build_join_prefilter
from postingflow.rules import DEFAULT_RUBRIC, Rubric, get_all_skills
from postingflow.schemas import (
    COMPANIES,
    JOBS,
    PAY_ESTIMATES,
    PAY_MODEL,
    RAW_JOBS,
    SCAM_MARKERS,
    TRUST_MODEL,
    Table,
)
from postingflow.session import materialize, set_aside, run_concurrently
from postingflow.sources.store import Snapshot, Store, Transaction

log = logging.getLogger(__name__)

_LINK_COLUMNS = ("original_job_id", "duplicate_confidence")
_REQUIREMENT_COLUMNS = (
    "required_skills",
    "preferred_skills",
    "visa_sponsorship",
    "timezone_requirement",
)
_TRUST_COLUMNS = ("trust_score", "trust_classification")

# Job columns that scam detection, the trust model and resume matching need in addition to the text.
_MODEL_INPUTS = (
    "job_hash",
    "id",
    "title",
    "company_name",
    "source",
    "url",
    "salary_max",
    "created_at",
)

_TRUST_EXAMPLES_KEY = "trust_model_examples"


def _update_job_columns(
    transaction: Transaction,
    updates: DataFrame,
    columns: Sequence[str],
    as_of: datetime | None,
) -> None:
    """Update `columns` and `updated_at` for the jobs whose stored values differ from `updates`."""
    existing = transaction.read(JOBS).select(
        "job_hash", struct(*columns).alias("stored")
    )
    changed = updates.join(existing, "job_hash").filter(
        ~struct(*columns).eqNullSafe(col("stored"))
    )
    updated_at = lit(as_of or datetime.now(UTC)).alias("updated_at")
    transaction.update(
        JOBS, changed.select("job_hash", *columns, updated_at), [*columns, "updated_at"]
    )


def _write_companies(transaction: Transaction, dimension: DataFrame) -> DataFrame:
    column_mapping = {"company_name": "name", "company_id": "id"}
    upserted = transaction.upsert(
        COMPANIES, dimension.withColumnsRenamed(column_mapping)
    )
    return upserted.withColumnsRenamed(
        {stored_name: name for name, stored_name in column_mapping.items()}
    )


def link_companies(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Upsert the company dimension, populate each job's `company_id`, and return the companies."""
    with store.transaction() as transaction:
        jobs = transaction.read(JOBS)
        dimension = _write_companies(
            transaction, companies.build_company_dimension(jobs)
        )
        _update_job_columns(
            transaction,
            companies.with_company_id(jobs, dimension),
            ["company_id"],
            as_of,
        )
    return dimension


def _write_cluster_links(transaction: Transaction) -> DataFrame:
    return transaction.replace(
        schemas.CLUSTER_LINKS, duplicates.duplicate_clusters(transaction.read(JOBS))
    )


def _write_repost_links(transaction: Transaction) -> DataFrame:
    repost_links = reposts.find_reposts(
        transaction.read(JOBS), transaction.read(RAW_JOBS)
    )
    return transaction.replace(schemas.REPOST_LINKS, repost_links)


def _resolve_original_jobs(snapshot: Snapshot) -> DataFrame:
    """Link each repost to its original, and any other job to the oldest job in its cluster with confidence 0."""
    clusters = snapshot.read(schemas.CLUSTER_LINKS).withColumnRenamed(
        "original_job_id", "oldest"
    )
    with_reposts = (
        snapshot.read(JOBS)
        .select("job_hash")
        .join(snapshot.read(schemas.REPOST_LINKS), "job_hash", "left")
    )
    joined = with_reposts.join(clusters, "job_hash", "left").fillna(
        {"duplicate_confidence": 0.0}
    )
    return joined.withColumn("original_job_id", coalesce("original_job_id", "oldest"))


def link_duplicates(
    store: Store | Transaction, as_of: datetime | None = None
) -> DataFrame:
    """Populate `original_job_id` from clusters of jobs that share a URL or listing."""
    with store.transaction() as transaction:
        clusters = _write_cluster_links(transaction)
        _update_job_columns(
            transaction, _resolve_original_jobs(transaction), _LINK_COLUMNS, as_of
        )
    return clusters


def mark_reposts(
    store: Store | Transaction, as_of: datetime | None = None
) -> DataFrame:
    """Fill `original_job_id` and `duplicate_confidence` of the jobs whose description repeats an earlier one."""
    with store.transaction() as transaction:
        repost_links = _write_repost_links(transaction)
        _update_job_columns(
            transaction, _resolve_original_jobs(transaction), _LINK_COLUMNS, as_of
        )
    return repost_links


def _write_vacancies(transaction: Transaction) -> DataFrame:
    repost_links = transaction.read(schemas.REPOST_LINKS).drop("duplicate_confidence")
    links = transaction.read(schemas.CLUSTER_LINKS).union(repost_links)
    return transaction.replace(
        schemas.VACANCIES, duplicates.vacancies(transaction.read(JOBS), links)
    )


def group_vacancies(store: Store | Transaction) -> DataFrame:
    """Group jobs into vacancies using the stored cluster and repost links."""
    with store.transaction() as transaction:
        return _write_vacancies(transaction)


def vetted_jobs(snapshot: Snapshot) -> DataFrame:
    """Return the browsable jobs, excluding the scams and duplicate listings that enrichment has found so far."""
    return marts.vetted_jobs(
        *map(snapshot.read, (JOBS, schemas.VERDICTS, schemas.VACANCIES))
    )


def known_skills(rubric: Rubric) -> tuple[str, ...]:
    """Return the built-in and rubric skills, which are recognized without being learned from the adverts."""
    return (*requirements.KNOWN_SKILLS, *get_all_skills(rubric))


def _extract_requirements(
    snapshot: Snapshot, rubric: Rubric, adverts: DataFrame | None
) -> DataFrame:
    descriptions = scoring.with_description_repartitioned(
        snapshot.read(JOBS).select("job_hash"), snapshot.read(RAW_JOBS)
    )
    adverts = schemas.JOB_ADVERTS.empty(snapshot.spark) if adverts is None else adverts
    joined = descriptions.join(
        adverts.selectExpr("job_hash", "description AS advert"), "job_hash", "left"
    )
    has_advert, has_raw_text = (
        strip(col(name)) != "" for name in ("advert", "description")
    )
    job_texts = joined.select(
        "job_hash",
        when(has_advert, "advert").when(has_raw_text, "raw").alias("text_source"),
        when(has_advert, col("advert"))
        .otherwise(col("description"))
        .alias("description"),
    )
    return requirements.requirements(job_texts, known_skills(rubric))


def populate_requirements(
    store: Store,
    rubric: Rubric = DEFAULT_RUBRIC,
    adverts: DataFrame | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Fill each job's visa sponsorship, time zone and its required and preferred skills.

    They are read from the job's full advert or, if `adverts` has no text for it, from the feed's description.
    """
    with store.transaction() as transaction:
        job_requirements = _extract_requirements(transaction, rubric, adverts)
        _update_job_columns(transaction, job_requirements, _REQUIREMENT_COLUMNS, as_of)
    return job_requirements


def match_resume(
    store: Store, profile: Rubric, as_of: datetime | None = None
) -> DataFrame:
    """Populate `resume_match_score`, using the roles in `profile` as the user's skills."""
    with store.transaction() as transaction:
        matches = materialize(
            resume.match_resumes(
                transaction.read(JOBS), transaction.read(RAW_JOBS), profile
            )
        )
        _update_job_columns(transaction, matches, ["resume_match_score"], as_of)
    return matches


def _detect_scam_signals(
    transaction: Transaction, jobs: DataFrame, trust_records: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write the scam markers and the companies with their flags, and return the per-job signals and the companies."""
    raw_jobs = transaction.read(RAW_JOBS)
    markers = transaction.replace(
        SCAM_MARKERS, scam_signals.discover_markers(jobs, raw_jobs, trust_records)
    )
    signals = materialize(scam_signals.detect_job_signals(jobs, raw_jobs, markers))
    companies_with_flags = companies.build_company_dimension(jobs).join(
        scam_signals.flag_employers(signals), "company_name"
    )
    return signals, _write_companies(transaction, companies_with_flags)


def with_scam_flags(jobs: DataFrame, stored_companies: DataFrame) -> DataFrame:
    """Add the `scam_flags` of each job's company, or an empty array if no company matches."""
    flags = stored_companies.select(col("name").alias("company_name"), "scam_flags")
    jobs_with_flags = lookup_join(jobs, flags, ["company_name"], "left")
    return jobs_with_flags.withColumn(
        "scam_flags", coalesce("scam_flags", string_array(()))
    )


def flag_scams(
    trust_records: DataFrame, store: Store, as_of: datetime | None = None
) -> DataFrame:
    """Write the scam markers, populate job `scam_signals` and company `scam_flags`, and return both per job."""
    with store.transaction() as transaction:
        signals, _ = _detect_scam_signals(
            transaction, transaction.read(JOBS), trust_records
        )
        _update_job_columns(transaction, signals, ["scam_signals"], as_of)
        return with_scam_flags(signals, transaction.read(COMPANIES))


def _record_model_metrics(
    transaction: Transaction, model_table: Table, metrics: dict
) -> None:
    log.info("%s on held-out jobs: %s", model_table.name, metrics)
    transaction.marks[f"{model_table.name}_quality"] = metrics


def _load_weights(snapshot: Snapshot, model: Table) -> DataFrame:
    if not snapshot.has(model):
        raise LookupError(f"the store has no {model.name} yet; train one first")
    return snapshot.read(model)


def _with_matching_raw_rows(
    snapshot: Snapshot, recent_jobs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized jobs and the raw table prefiltered to them, to avoid shuffling older descriptions."""
    jobs = materialize(recent_jobs)
    return jobs, snapshot.read(RAW_JOBS, build_join_prefilter(jobs, "job_hash"))


def _score_trust(
    transaction: Transaction, jobs: DataFrame, trust_records: DataFrame
) -> DataFrame:
    """Score all jobs and save the verdicts and model. Retrain only if the training data changed, to keep scores stable."""
    labelled = features.with_label(jobs, trust_records)
    terms = materialize(trust.job_terms(labelled, transaction.read(RAW_JOBS), "label"))
    checksum = trust.training_data_checksum(terms)
    if transaction.marks.get(_TRUST_EXAMPLES_KEY) != checksum:
        transaction.replace(TRUST_MODEL, trust.train(terms))
        transaction.marks[_TRUST_EXAMPLES_KEY] = checksum
    trust_scores = materialize(trust.rate(terms, transaction.read(TRUST_MODEL)))
    transaction.replace(
        schemas.VERDICTS, trust_scores.select(*schemas.VERDICTS.columns).dropna()
    )
    _record_model_metrics(
        transaction, TRUST_MODEL, trust.held_out_quality(trust_scores)
    )
    return trust_scores.select(
        "job_hash", "label", features.is_held_out().alias("held_out"), *_TRUST_COLUMNS
    )


def train_trust(
    trust_records: DataFrame, store: Store | Transaction, as_of: datetime | None = None
) -> DataFrame:
    """Train on the verdicts, populate every job's trust columns, and save the model with its holdout metrics."""
    with store.transaction() as transaction:
        trust_scores = _score_trust(transaction, transaction.read(JOBS), trust_records)
        _update_job_columns(transaction, trust_scores, _TRUST_COLUMNS, as_of)
    return trust_scores


def apply_trust(store: Store, as_of: datetime | None = None) -> DataFrame:
    """Populate the trust columns of unscored jobs using the saved model."""
    with store.transaction() as transaction:
        unscored_jobs = transaction.read(JOBS).filter(
            col("trust_classification").isNull()
        )
        terms = trust.job_terms(*_with_matching_raw_rows(transaction, unscored_jobs))
        trust_scores = materialize(
            trust.rate(terms, _load_weights(transaction, TRUST_MODEL))
        )
        _update_job_columns(transaction, trust_scores, _TRUST_COLUMNS, as_of)
    return trust_scores


def train_salary_model(store: Store) -> DataFrame:
    """Train on disclosed salaries, estimate every job's pay, and save the model with its holdout error."""
    with store.transaction() as transaction:
        terms = materialize(
            pay.job_terms(transaction.read(JOBS), transaction.read(RAW_JOBS))
        )
        weights = transaction.replace(PAY_MODEL, pay.train(terms))
        estimates = transaction.replace(PAY_ESTIMATES, pay.estimate(terms, weights))
        _record_model_metrics(transaction, PAY_MODEL, pay.evaluate_holdout(estimates))
    return estimates


def apply_pay(store: Store) -> DataFrame:
    """Estimate pay for jobs that have no estimate yet, using the saved model."""
    with store.transaction() as transaction:
        new_jobs = transaction.read(JOBS).join(
            transaction.read(PAY_ESTIMATES), "job_hash", "left_anti"
        )
        terms = pay.job_terms(*_with_matching_raw_rows(transaction, new_jobs))
        return transaction.append(
            PAY_ESTIMATES, pay.estimate(terms, _load_weights(transaction, PAY_MODEL))
        )


def _compute_match_scores(
    jobs: DataFrame, raw_jobs: DataFrame, profile: Rubric
) -> DataFrame:
    return materialize(
        resume.match_resumes(jobs, raw_jobs, profile).select(
            "job_hash", "resume_match_score"
        )
    )


def enrich_all(
    store: Store,
    user_resume: DataFrame,
    as_of: datetime,
    trust_records: DataFrame,
    adverts: DataFrame | None = None,
    rubric: Rubric = DEFAULT_RUBRIC,
) -> None:
    """Populate the company, duplicate, requirement, trust and match columns in one write to `jobs` and one commit.

    `user_resume` has one row with a `resume_text`; if it is empty, every match score is 0. Rerunning on the
    same input changes no jobs. The steps run concurrently, and the models share a single read of the job texts.
    """
    with store.transaction() as transaction:
        spark = store.spark
        jobs = transaction.read(JOBS)
        raw_jobs = transaction.read(RAW_JOBS)
        profile = resume.build_profiles(user_resume, known_skills(rubric))

        def compute_link_columns() -> dict[Sequence[str], DataFrame]:
            run_concurrently(
                spark,
                partial(_write_cluster_links, transaction),
                partial(_write_repost_links, transaction),
            )
            _write_vacancies(transaction)
            return {_LINK_COLUMNS: _resolve_original_jobs(transaction)}

        def compute_model_columns() -> dict[Sequence[str], DataFrame]:
            with set_aside(
                features.with_text(jobs.select(*_MODEL_INPUTS), raw_jobs), "texts"
            ) as texts:
                trust_scores, (signals, dimension), matches = run_concurrently(
                    spark,
                    partial(_score_trust, transaction, texts, trust_records),
                    partial(_detect_scam_signals, transaction, texts, trust_records),
                    partial(_compute_match_scores, texts, raw_jobs, profile),
                )
            return {
                ("company_id",): companies.with_company_id(jobs, dimension),
                _TRUST_COLUMNS: trust_scores,
                ("scam_signals",): signals,
                ("resume_match_score",): matches,
            }

        def compute_requirement_columns() -> dict[Sequence[str], DataFrame]:
            return {
                _REQUIREMENT_COLUMNS: _extract_requirements(
                    transaction, rubric, adverts
                )
            }

        updates = jobs.select("job_hash")
        for step_result in run_concurrently(
            spark,
            compute_link_columns,
            compute_model_columns,
            compute_requirement_columns,
        ):
            for columns, df in step_result.items():
                updates = updates.join(df.select("job_hash", *columns), "job_hash")
        _update_job_columns(transaction, updates, updates.columns[1:], as_of)
