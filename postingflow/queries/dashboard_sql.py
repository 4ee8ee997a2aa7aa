"""DuckDB reference SQL for the queries in `dashboard`."""

from postingflow.queries import rules_sql as sql
from postingflow.queries.rules_sql import count_where

_ROLE_FILTERS = (
    "(SELECT unnest(['all', 'data engineering', 'product management']) AS role_filter)"
)
_JOBS_PER_ROLE_FILTER = f"(SELECT *, unnest(['all'] || {sql.AUDIENCES}) AS role_filter FROM jobs WHERE is_active)"


def _bar_chart_sql(counts_sql: str, label_column: str) -> str:
    return f"""
        SELECT *,
            CAST(row_number() OVER (PARTITION BY role_filter ORDER BY job_count DESC, {label_column}) AS INTEGER) AS list_rank,
            CAST(round_even(job_count / max(job_count) OVER (PARTITION BY role_filter) * 100, 0) AS INTEGER)
                AS bar_percent
        FROM ({counts_sql}) QUALIFY list_rank <= 8"""


RANKED_JOBS = f"""
    SELECT job_hash, row_number() OVER (ORDER BY ranking_score DESC NULLS LAST, job_hash) AS list_rank, title,
        company_name, location, ranking_score, experience_level, source, salary_min, salary_max, beginner_friendly,
        url, posted_at, description, {sql.IS_UNRESTRICTED} AS unrestricted, {sql.HAS_VISA_WARNING} AS has_warning
    FROM {sql.with_description()} WHERE is_active"""

BROWSE_JOBS = f"""
    SELECT role_filter, job_hash,
        row_number() OVER (PARTITION BY role_filter ORDER BY ranking_score DESC, job_hash) AS list_rank,
        title, company_name, location, experience_level, ranking_score, url
    FROM {_JOBS_PER_ROLE_FILTER} WHERE ranking_score >= 45 AND lower(experience_level) IN ('junior', 'mid')"""

JOB_CARDS = f"""
    SELECT job_hash, CAST(trunc(ranking_score) AS INTEGER) AS score, ranking_score >= 80 AS featured,
        concat_ws(',', coalesce(nullif(experience_level, ''), 'N/A'), if(unrestricted, 'Unrestricted', NULL),
            if(beginner_friendly, 'Entry-level', NULL), if(has_warning, 'Verify', NULL)) AS tags,
        if(salary_min <> 0 AND salary_max <> 0, format('${{:,}} - ${{:,}}',
            CAST(round_even(salary_min, 0) AS BIGINT), CAST(round_even(salary_max, 0) AS BIGINT)), NULL) AS salary_label
    FROM ({RANKED_JOBS}) WHERE ranking_score IS NOT NULL"""

HEADER_COUNTS = """
    SELECT count(*) AS total,
        (SELECT count(*) FROM (SELECT DISTINCT company_name FROM jobs WHERE is_active)) AS companies
    FROM jobs WHERE is_active"""

KPI_READOUTS = f"""
    SELECT role_filter, (SELECT total FROM ({HEADER_COUNTS})) AS total,
        (SELECT companies FROM ({HEADER_COUNTS})) AS companies,
        (SELECT count(*) FROM ({BROWSE_JOBS}) b WHERE b.role_filter = f.role_filter) AS matched,
        (SELECT count(*) FROM jobs WHERE is_active AND ranking_score >= 60) AS strong,
        (SELECT count(*) FROM jobs WHERE is_active AND beginner_friendly) AS entry_level,
        (SELECT count(*) FROM jobs WHERE is_active AND {sql.IS_UNRESTRICTED}) AS unrestricted
    FROM {_ROLE_FILTERS} f"""

SKILLS_DEMAND = _bar_chart_sql(
    f"""
    SELECT role_filter, skill, count(*) AS job_count
    FROM (
        SELECT unnest(['all', role_type]) AS role_filter, skill
        FROM (SELECT role_type, unnest(skills) AS skill FROM {sql.JOB_SKILLS} WHERE is_active)
    ) GROUP BY ALL""",
    "skill",
)

TOP_COMPANIES = _bar_chart_sql(
    f"""
    SELECT role_filter, company_name, count(*) AS job_count, avg(ranking_score) AS avg_score
    FROM ({BROWSE_JOBS}) WHERE company_name <> 'unknown' GROUP BY ALL""",
    "company_name",
)

SHARE_OF_MAX = f"""
    SELECT role_filter, 'skill' AS panel, skill AS label, job_count AS amount, bar_percent FROM ({SKILLS_DEMAND})
    UNION ALL SELECT role_filter, 'company', company_name, job_count, bar_percent FROM ({TOP_COMPANIES})"""

FILTER_FACETS = f"""
    WITH by_score AS (SELECT *, CAST(unnest(range(101)) AS INTEGER) AS min_score FROM {_ROLE_FILTERS}),
        by_level AS (SELECT *, unnest(['any', 'intern', 'junior', 'mid', 'senior', 'manager']) AS level_filter
            FROM by_score),
        by_beginner AS (SELECT *, unnest([false, true]) AS beginner_only FROM by_level),
        controls AS (SELECT *, unnest([false, true]) AS unrestricted_only FROM by_beginner)
    SELECT c.*, count(*) FILTER (
        WHERE ranking_score >= min_score AND (level_filter = 'any' OR level_filter = lower(experience_level))
            AND (NOT beginner_only OR beginner_friendly) AND (NOT unrestricted_only OR unrestricted)
    ) AS matched
    FROM controls c LEFT JOIN (SELECT *, {sql.IS_UNRESTRICTED} AS unrestricted FROM {_JOBS_PER_ROLE_FILTER}) USING (role_filter)
    GROUP BY ALL"""

DASHBOARD_REFRESH = f"""
    {SHARE_OF_MAX}
    UNION ALL
    SELECT role_filter, 'readout', unnest(['total', 'companies', 'matched', 'strong', 'entry_level', 'unrestricted']),
        unnest([total, companies, matched, strong, entry_level, unrestricted]), NULL
    FROM ({KPI_READOUTS})
    UNION ALL
    SELECT role_filter, 'card', label,
        {count_where("if(label = 'featured', featured, list_contains(string_split(tags, ',')[2:], label))")}, NULL
    FROM (SELECT *, unnest(['featured', 'Unrestricted', 'Entry-level', 'Verify']) AS label FROM {_ROLE_FILTERS})
    LEFT JOIN (FROM ({BROWSE_JOBS}) JOIN ({JOB_CARDS}) USING (job_hash)) USING (role_filter)
    GROUP BY role_filter, label"""
