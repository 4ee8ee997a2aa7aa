"""DuckDB SQL equivalents of the queries in `ingestion`."""

from postingflow.queries import rules_sql as sql
from postingflow.queries.feeds_sql import UNION_FEEDS
from postingflow.queries.rules_sql import AS_OF, count_where

JOB_COLUMNS = """job_hash, title, company_name, location, experience_level, source, url, salary_min, salary_max,
    salary_currency, ranking_score, beginner_friendly, is_remote, posted_at"""

_PAYLOAD = "source, title, company, location, salary_raw, skills_raw, description, url, posted_at"
_EMPTY_RAW_JOBS = "(FROM raw_jobs LIMIT 0)"
_EMPTY_JOBS = "(FROM jobs LIMIT 0)"
_FEED_ORDER = "run_at, list_position(['greenhouse', 'himalayas', 'wfhng'], source), page_seq, position"

RELEVANT_POSTINGS = f"(FROM postings WHERE {sql.IS_RELEVANT})"


def merged(
    postings: str, order_by: str = "ingest_seq", raw_jobs: str = "raw_jobs"
) -> str:
    """Build SQL for `raw_jobs` after upserting `postings`, adding `outcome`, `first_run` and `was_waiting`."""
    return f"""(
        WITH sighted AS MATERIALIZED (
            SELECT * REPLACE ({sql.STORED_LOCATION} AS location),
                max(run_at) OVER (PARTITION BY job_hash) AS last_run,
                    min(run_at) OVER (PARTITION BY job_hash) AS first_run
            FROM (SELECT *, {sql.JOB_HASH} AS job_hash FROM {postings} WHERE {sql.REJECTION_REASON} IS NULL)
            QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY {order_by}) = 1
        )
        SELECT job_hash, id, {_PAYLOAD}, coalesce(last_run, scraped_at) AS scraped_at,
            if(last_run IS NULL, r.is_processed, false) AS is_processed,
            if(last_run IS NULL, 'untouched', 'updated') AS outcome, first_run, NOT r.is_processed AS was_waiting
        FROM {raw_jobs} r LEFT JOIN (SELECT job_hash, first_run, last_run FROM sighted) USING (job_hash)
        UNION ALL
        SELECT job_hash, NULL, {_PAYLOAD}, last_run, false, 'inserted', first_run, false
        FROM sighted WHERE job_hash NOT IN (SELECT job_hash FROM {raw_jobs}))"""


def _classified_raw_jobs_sql(raw_jobs: str, jobs: str) -> str:
    return f"""(
        SELECT *, CASE WHEN NOT {sql.is_accessible_location("location")} THEN 'rejected'
            WHEN job_hash IN (SELECT job_hash FROM {jobs}) THEN 'known'
            WHEN length(location) > 255 THEN 'error' ELSE 'added' END AS verdict
        FROM {raw_jobs} WHERE NOT is_processed)"""


def _new_jobs_sql(raw_jobs: str, jobs: str) -> str:
    return f"""(
        SELECT *, id AS raw_job_id, company AS company_name, {sql.EXPERIENCE_LEVEL} AS experience_level,
            {sql.IS_BEGINNER_FRIENDLY} AS beginner_friendly, true AS is_remote, true AS is_active
        FROM ({sql.with_salary(_classified_raw_jobs_sql(raw_jobs, jobs))}) WHERE verdict = 'added')"""


def processed_jobs_sql(
    raw_jobs: str, added_at: str, jobs: str = "jobs", known_at_scoring: str = "true"
) -> str:
    """Build SQL for `jobs` after cleaning `raw_jobs` and scoring, adding `is_new`, `was_scored` and `last_seen_at`."""
    return f"""(
        WITH loaded AS MATERIALIZED (FROM {raw_jobs})
        SELECT * FROM (
            SELECT {JOB_COLUMNS}, created_at, is_active, false AS is_new, was_scored FROM (
                SELECT * REPLACE (if(ranking_score = 0, total, ranking_score) AS ranking_score),
                    ranking_score = 0 AS was_scored
                FROM ({sql.with_total_score(sql.with_description(jobs, f"(FROM loaded WHERE {known_at_scoring})"))})
            )
            UNION ALL
            SELECT {JOB_COLUMNS}, {added_at}, is_active, true, true
            FROM (SELECT *, total AS ranking_score FROM ({sql.with_total_score(_new_jobs_sql("loaded", jobs))}))
        ) LEFT JOIN (SELECT job_hash, scraped_at AS last_seen_at FROM loaded) USING (job_hash))"""


_SCRAPED_AND_LOADED = merged(f"({UNION_FEEDS})", _FEED_ORDER)
_FIRST_RUN = "(SELECT min(run_at) FROM postings)"

JOBS_FROM_SCRATCH = processed_jobs_sql(
    merged(RELEVANT_POSTINGS, raw_jobs=_EMPTY_RAW_JOBS),
    "(SELECT max(run_at) FROM postings)",
    _EMPTY_JOBS,
)

DAILY_RUN = f"""
    SELECT {JOB_COLUMNS}, created_at, is_new
    FROM {processed_jobs_sql(_SCRAPED_AND_LOADED, "(SELECT max(run_at) FROM feed_pages)")}
    WHERE is_active AND ranking_score >= 45"""

INGEST_POSTINGS = f"""
    SELECT {JOB_COLUMNS}, created_at FROM {JOBS_FROM_SCRATCH} WHERE ranking_score >= 45
    ORDER BY ranking_score DESC, job_hash"""

SCRAPE_AND_LOAD = f"SELECT job_hash, {_PAYLOAD}, scraped_at, is_processed, outcome FROM {_SCRAPED_AND_LOADED}"

UPSERT_RAW_JOBS = f"SELECT job_hash, {_PAYLOAD}, scraped_at, is_processed, outcome FROM {merged('postings')}"

UNSEEN_JOBS = """
    SELECT job_hash, id, title, company, location, is_processed
    FROM raw_jobs WHERE job_hash NOT IN (SELECT job_hash FROM jobs)"""

CLEAN_JOBS = f"""
    SELECT job_hash, t.verdict AS outcome, raw_job_id, a.title, company_name, a.location, salary_min, salary_max,
        salary_currency, experience_level, beginner_friendly
    FROM {_classified_raw_jobs_sql("raw_jobs", "jobs")} t LEFT JOIN {_new_jobs_sql("raw_jobs", "jobs")} a USING (job_hash)"""

SCORE_JOBS = f"""
    SELECT job_hash, id, if(j.ranking_score = 0, total, j.ranking_score) AS ranking_score,
        if(j.ranking_score = 0, {AS_OF}, updated_at) AS updated_at, coalesce(j.ranking_score = 0, false) AS scored
    FROM ({sql.with_total_score(sql.with_description())}) j"""

RESUME_STOPPED_RUN = f"""
    SELECT job_hash, if(is_new, 'cleaned_and_scored', 'scored') AS work, title, experience_level, ranking_score,
        created_at, {AS_OF} AS updated_at,
        coalesce(is_active AND ranking_score >= 45 AND created_at >= {AS_OF} - INTERVAL 24 HOURS, false)
            AS is_recent_match
    FROM {processed_jobs_sql("raw_jobs", AS_OF)} WHERE was_scored"""

BACKFILLED_RAW_JOBS = merged(RELEVANT_POSTINGS, "run_at, ingest_seq")

BACKFILLED_JOBS = processed_jobs_sql(
    BACKFILLED_RAW_JOBS,
    added_at=f"if(was_waiting, {_FIRST_RUN}, first_run)",
    known_at_scoring=f"outcome <> 'inserted' OR first_run = {_FIRST_RUN}",
)

BACKFILL_DAILY_RUNS = f"SELECT {JOB_COLUMNS}, created_at, is_active, last_seen_at, is_new FROM {BACKFILLED_JOBS}"

LOAD_STATS = f"""
    WITH inserting AS (
        SELECT min(ingest_seq) FROM {sql.VALID_SIGHTINGS} WHERE job_hash NOT IN (SELECT job_hash FROM raw_jobs)
        GROUP BY job_hash
    )
    SELECT run_at, count(*) AS input_rows, {count_where("outcome = 'inserted'")} AS inserted,
        {count_where("outcome = 'updated'")} AS updated, {count_where("outcome = 'skipped'")} AS skipped
    FROM (
        SELECT run_at, CASE WHEN {sql.REJECTION_REASON} IS NOT NULL THEN 'skipped'
            WHEN ingest_seq IN (FROM inserting) THEN 'inserted' ELSE 'updated' END AS outcome
        FROM postings
    )
    GROUP BY run_at"""

STAGE_STATS = f"""
    SELECT count(*) AS waiting, {count_where("verdict IN ('added', 'known')")} AS accepted,
        {count_where("verdict = 'added'")} AS added, {count_where("verdict = 'rejected'")} AS rejected,
        {count_where("verdict = 'error'")} AS errors,
            added + (SELECT count(*) FROM jobs WHERE ranking_score = 0) AS scored
    FROM {_classified_raw_jobs_sql("raw_jobs", "jobs")}"""


def _run_counts_sql(postings: str) -> str:
    """Build SQL for one run log row per `run_at`, processing `postings` in `ingest_seq` order."""
    return f"""
    WITH outcomes AS (
        SELECT run_at, CASE WHEN NOT {sql.IS_RELEVANT} THEN 'irrelevant_title'
            WHEN {sql.REJECTION_REASON} IS NOT NULL THEN {sql.REJECTION_REASON}
            WHEN {sql.JOB_HASH} IN (SELECT job_hash FROM raw_jobs)
                OR ingest_seq NOT IN (
                    SELECT min(ingest_seq) FROM {postings} WHERE {sql.IS_RELEVANT} AND {sql.REJECTION_REASON} IS NULL
                    GROUP BY {sql.JOB_HASH}
                ) THEN 'deduplicated'
            WHEN NOT {sql.is_accessible_location(sql.STORED_LOCATION)} THEN 'location' ELSE 'loaded' END AS outcome
        FROM {postings}
    )
    SELECT run_at, CAST(sum(n) AS BIGINT) AS rows_scraped,
        CAST(sum(if(outcome = 'loaded', n, 0)) AS BIGINT) AS rows_loaded,
        CAST(sum(if(outcome = 'deduplicated', n, 0)) AS BIGINT) AS rows_deduplicated,
        CAST(sum(if(rejected, n, 0)) AS BIGINT) AS rows_rejected,
        coalesce(string_agg(outcome || '=' || n, ',' ORDER BY outcome) FILTER (WHERE rejected), '') AS rejection_reasons
    FROM (SELECT run_at, outcome, outcome NOT IN ('loaded', 'deduplicated') AS rejected, count(*) AS n FROM outcomes
        GROUP BY ALL)
    GROUP BY run_at"""


RUN_LOGS = _run_counts_sql("postings")

_SCRAPED_AS_ONE_RUN = f"""(
    SELECT * REPLACE (0 AS run_at)
    FROM (SELECT *, row_number() OVER (ORDER BY {_FEED_ORDER}) AS ingest_seq FROM ({UNION_FEEDS})))"""

# Row counts that the daily pipeline logs when it processes all landing data as a single run.
SCRAPED_RUN_COUNTS = (
    f"SELECT * EXCLUDE (run_at) FROM ({_run_counts_sql(_SCRAPED_AS_ONE_RUN)})"
)

SOURCE_FUNNEL = f"""
    SELECT source, count(*) AS sightings, {count_where(sql.IS_RELEVANT)} AS relevant,
        {count_where(f"{sql.IS_RELEVANT} AND {sql.REJECTION_REASON} IS NULL")} AS valid, count(job_hash) AS first_seen,
        count(ranking_score) AS accepted, {count_where("ranking_score >= 45")} AS worth_applying,
        avg(ranking_score) AS avg_score
    FROM postings
    LEFT JOIN (SELECT ingest_seq, job_hash FROM {sql.FIRST_RELEVANT_SIGHTINGS}) USING (ingest_seq)
    LEFT JOIN (SELECT job_hash, ranking_score FROM {JOBS_FROM_SCRATCH}) USING (job_hash)
    GROUP BY source"""
