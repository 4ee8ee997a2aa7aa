"""DuckDB reference SQL for the queries in `stored`."""

from postingflow.queries import rules_sql as sql
from postingflow.queries.ingestion_sql import (
    BACKFILLED_JOBS,
    BACKFILLED_RAW_JOBS,
    JOB_COLUMNS,
)

_SCORED_JOBS = f"({sql.with_total_score(sql.with_description())})"

STG_JOBS = f"SELECT id, {JOB_COLUMNS}, created_at FROM jobs WHERE is_active"

FCT_ACTIVE_JOBS = f"""
    SELECT * EXCLUDE (id) FROM ({STG_JOBS}) WHERE ranking_score >= 45 ORDER BY ranking_score DESC, job_hash"""

TABLE_IO = """
    SELECT j.job_hash, j.id, j.title, salary_min, ranking_score, is_active, created_at,
        r.description AS raw_description,
        NULL::BIGINT AS company_id, NULL::VARCHAR AS employment_type, NULL::VARCHAR AS timezone_requirement,
        NULL::VARCHAR AS trust_classification, NULL::BIGINT AS original_job_id, NULL::VARCHAR AS rejection_reason,
        false AS visa_sponsorship, []::VARCHAR[] AS required_skills, []::VARCHAR[] AS preferred_skills,
        []::VARCHAR[] AS scam_signals, 0::DOUBLE AS trust_score, 0::DOUBLE AS resume_match_score,
        0::DOUBLE AS duplicate_confidence
    FROM jobs j LEFT JOIN raw_jobs r ON r.id = j.raw_job_id"""

JOBS_WITH_DESCRIPTION = (
    f"SELECT job_hash, title, description FROM {sql.with_description()}"
)

EXPERIENCE_SCORES = (
    f"SELECT job_hash, {sql.EXPERIENCE_POINTS} AS experience_score FROM jobs"
)

QUALITY_SCORES = f"SELECT job_hash, {sql.QUALITY_POINTS} AS quality_score FROM jobs"

RANKING_SCORES = f"""
    SELECT job_hash, skill_score, {sql.EXPERIENCE_POINTS} AS experience_score, {sql.QUALITY_POINTS} AS quality_score,
        total
    FROM {_SCORED_JOBS}"""


def _normalize_list_sql(column: str) -> str:
    return f"list_distinct(list_transform({column}, lambda entry: nullif(lower(entry), ''))) AS {column}"


SCORE_WITH_RUBRICS = f"""
    WITH roles AS (
        SELECT role_name, match_order, {_normalize_list_sql("match_keywords")}, {_normalize_list_sql("skills")}, {_normalize_list_sql("priority_skills")}
        FROM role_rubrics
    ), assigned AS (
        SELECT j.*, (
            SELECT min(match_order) FROM (SELECT match_order, unnest(match_keywords) AS keyword FROM roles)
            WHERE contains(lower(j.title), keyword)
        ) AS matched_order
        FROM {sql.with_description()} j WHERE is_active
    )
    SELECT job_hash, role_name, matched_order IS NULL AS by_default,
        CAST(if(description <> '', least(40, coalesce(list_sum(list_transform(skills, lambda skill:
            if(contains({sql.SKILL_TEXT}, skill), if(list_contains(priority_skills, skill), 5, 2), 0))), 0)), 0)
            AS INTEGER) AS skill_score,
        CAST(skill_score + {sql.EXPERIENCE_POINTS} + {sql.QUALITY_POINTS} AS DOUBLE) AS total
    FROM assigned JOIN roles ON match_order = coalesce(matched_order, (SELECT min(match_order) FROM roles))"""

RESCORE_ALL_JOBS = f"""
    SELECT job_hash, ranking_score AS old_score, total AS new_score,
        CASE WHEN is_active AND ranking_score < 45 AND total >= 45 THEN 'enters'
            WHEN is_active AND ranking_score >= 45 AND total < 45 THEN 'leaves' ELSE 'none' END AS effect
    FROM {_SCORED_JOBS} WHERE ranking_score NOT IN (0, total)"""

STORE_AUDIT = f"""
    SELECT job_hash, 'no_raw_row' AS problem FROM jobs WHERE job_hash NOT IN (SELECT job_hash FROM raw_jobs)
    UNION ALL SELECT job_hash, 'wrong_raw_id' FROM jobs JOIN raw_jobs r USING (job_hash) WHERE raw_job_id IS DISTINCT
    FROM r.id
    UNION ALL SELECT job_hash, 'salary_bounds' FROM jobs
        WHERE (salary_min IS NULL) <> (salary_max IS NULL) OR salary_min > salary_max
    UNION ALL SELECT job_hash, 'unknown_level' FROM jobs
        WHERE coalesce(experience_level, '') NOT IN ('intern', 'junior', 'mid', 'senior', 'manager')
    UNION ALL SELECT job_hash, 'bad_score' FROM jobs WHERE coalesce(ranking_score, -1) NOT BETWEEN 0 AND 100
    UNION ALL SELECT job_hash, 'hash_mismatch' FROM raw_jobs WHERE NOT {sql.HAS_REQUIRED_FIELDS} OR {sql.JOB_HASH} <> job_hash
    UNION ALL SELECT job_hash, 'no_mark' FROM raw_jobs WHERE is_processed IS NULL
    UNION ALL SELECT job_hash, 'lost_job' FROM raw_jobs
        WHERE is_processed AND {sql.is_accessible_location("location")} AND job_hash NOT IN (SELECT job_hash FROM jobs)"""

EXPIRE_STALE_JOBS = f"""
    SELECT job_hash, greatest(created_at, r.scraped_at, last_run) AS last_seen_at,
        coalesce(last_seen_at < TIMESTAMPTZ '2026-09-15 00:00:00+00' - INTERVAL 720 HOURS, false) AS expired
    FROM jobs LEFT JOIN raw_jobs r USING (job_hash)
    LEFT JOIN (SELECT job_hash, max(run_at) AS last_run FROM {sql.VALID_SIGHTINGS} GROUP BY job_hash) USING (job_hash)
    WHERE is_active"""

STORE_UPKEEP = f"""
    WITH caught_up AS MATERIALIZED (FROM {BACKFILLED_JOBS}),
    rescored AS MATERIALIZED (
        SELECT job_hash, if(ranking_score <> 0, total, ranking_score) AS ranking_score, created_at, is_active,
            last_seen_at
        FROM ({sql.with_total_score(sql.with_description("caught_up", BACKFILLED_RAW_JOBS))})
    ),
    stale AS (
        SELECT job_hash FROM rescored
        LEFT JOIN (SELECT job_hash, max(run_at) AS last_run FROM {sql.VALID_SIGHTINGS} GROUP BY job_hash) USING (job_hash)
        WHERE greatest(created_at, last_seen_at, last_run) < TIMESTAMPTZ '2026-09-15 00:00:00+00' - INTERVAL 720 HOURS
    )
    SELECT stage, job_hash, ranking_score, created_at, coalesce(ranking_score >= 45, false) AS in_mart
    FROM (
        SELECT 'published' AS stage, * FROM jobs
        UNION ALL BY NAME SELECT 'caught_up' AS stage, * FROM caught_up
        UNION ALL BY NAME SELECT 'rescored' AS stage, * FROM rescored
        UNION ALL BY NAME SELECT 'expired' AS stage, * FROM rescored WHERE job_hash NOT IN (FROM stale)
    )
    WHERE is_active"""
