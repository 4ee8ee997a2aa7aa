"""DuckDB SQL equivalents of the queries in `employers`."""

from postingflow.queries import rules_sql as sql
from postingflow.queries.dashboard_sql import RANKED_JOBS
from postingflow.queries.feeds_sql import GREENHOUSE_POSTINGS, VALID_BODY, text_field
from postingflow.rules import TARGET_TITLES

LATEST_CHECKS = f"""(
    SELECT run_at, slug, check_seq, coalesce(len(elements), 0) AS total_jobs,
        coalesce(len(list_filter(elements, lambda element: {sql.has_phrase(text_field("title"), TARGET_TITLES)})), 0)
            AS matching_jobs
    FROM (
        SELECT *, CASE WHEN status = 200 THEN json_extract({VALID_BODY}, '$.jobs[*]') END AS elements
        FROM board_checks QUALIFY row_number() OVER (PARTITION BY run_at, slug ORDER BY check_seq DESC) = 1
    ))"""

CLEAN_COMPANY_SLUGS = """
    SELECT DISTINCT slug FROM company_slugs
    WHERE length(slug) BETWEEN 2 AND 40 AND NOT regexp_full_match(slug, '[0-9]+')"""

VERIFIED_COMPANIES = f"""
    SELECT run_at, slug, check_seq, total_jobs FROM {LATEST_CHECKS}
    WHERE total_jobs > 0 AND slug IN ({CLEAN_COMPANY_SLUGS})"""

COMPANY_RELEVANCE = f"SELECT run_at, slug, total_jobs, matching_jobs FROM {LATEST_CHECKS} WHERE matching_jobs > 0"

REFRESH_COMPANIES = f"""
    SELECT *, row_number() OVER (PARTITION BY run_at ORDER BY matching_jobs DESC, slug) AS list_rank,
        run_at = (SELECT max(run_at) FROM board_checks) AS is_current
    FROM ({COMPANY_RELEVANCE}) WHERE slug IN ({CLEAN_COMPANY_SLUGS})"""

WATCH_LIST_CHANGES = f"""
    WITH newer AS ({REFRESH_COMPANIES}), older AS (
        SELECT (SELECT min(run_at) FROM board_checks c WHERE c.run_at > n.run_at) AS run_at, slug, matching_jobs
        FROM newer n
        UNION ALL SELECT (SELECT min(run_at) FROM board_checks), slug, max(matching_jobs) FROM watch_list GROUP BY slug
    )
    SELECT run_at, slug, CASE WHEN o.slug IS NULL THEN 'added' WHEN n.slug IS NULL THEN 'dropped'
        ELSE 'kept' END AS movement,
        o.matching_jobs AS matching_before, n.matching_jobs AS matching_now
    FROM newer n FULL JOIN (FROM older WHERE run_at IS NOT NULL) o USING (run_at, slug)"""

BOARD_YIELD = f"""
    WITH polls AS (
        SELECT feed_key, run_at, status < 400 AND json_type({VALID_BODY}, '$.jobs') = 'ARRAY' AS sound
        FROM feed_pages WHERE source = 'greenhouse'
    ), listed AS (SELECT DISTINCT feed_key, {sql.JOB_HASH} AS job_hash FROM {GREENHOUSE_POSTINGS} WHERE {sql.IS_RELEVANT})
    SELECT slug, (SELECT count(DISTINCT run_at) FROM polls WHERE feed_key = slug) AS runs_polled,
        (SELECT count(DISTINCT run_at) FROM polls WHERE feed_key = slug AND sound) AS runs_answered,
        (SELECT count(*) FROM listed WHERE feed_key = slug) AS relevant_postings,
        (SELECT count(*) FROM listed WHERE feed_key = slug AND job_hash NOT IN (SELECT job_hash FROM raw_jobs))
            AS new_postings
    FROM (SELECT DISTINCT slug FROM watch_list)"""

COMPANY_LISTS_IO = """
    SELECT *, count(*) AS copies
    FROM (
        SELECT 'relevant' AS list_name, slug, total_jobs, matching_jobs FROM watch_list
        UNION ALL SELECT 'raw', slug, NULL, NULL FROM company_slugs
    )
    WHERE slug IS NOT NULL GROUP BY ALL"""

COMPANY_DIMENSION = """
    SELECT company_name, min(id) AS company_id, count(*) AS job_count, min(j.created_at) AS created_at,
        max(j.created_at) AS updated_at
    FROM jobs j WHERE company_name IS NOT NULL GROUP BY company_name"""

COMPANY_HIRING_PACE = f"""
    WITH dated AS (
        SELECT company_name, {sql.utc_date("created_at")} AS added_on
        FROM jobs WHERE created_at IS NOT NULL AND company_name <> 'unknown'
    )
    SELECT company_name, job_date, {sql.count_where("added_on = job_date")} AS new_jobs,
        {sql.count_where("job_date - added_on BETWEEN 0 AND 6")} AS last_7_days,
        {sql.count_where("job_date - added_on BETWEEN 7 AND 13")} AS previous_7_days,
        {sql.count_where("added_on <= job_date")} AS jobs_to_date
    FROM (SELECT DISTINCT company_name, added_on AS job_date FROM dated) JOIN dated USING (company_name)
    GROUP BY ALL"""

HIDDEN_RESTRICTIONS = f"""
    SELECT company_name, count(*) AS unrestricted_jobs, {sql.count_where("has_warning")} AS warned_jobs,
        warned_jobs / unrestricted_jobs AS warned_share,
        arg_min(job_hash, list_rank) FILTER (WHERE has_warning) AS example_job_hash
    FROM ({RANKED_JOBS}) WHERE unrestricted AND company_name <> 'unknown'
    GROUP BY company_name HAVING warned_jobs > 0"""
