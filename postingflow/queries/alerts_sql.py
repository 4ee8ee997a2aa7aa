"""DuckDB reference SQL for the queries in `alerts`."""

from postingflow.queries import rules_sql as sql

RECENT_MATCHES = f"""
    SELECT job_hash, title, company_name, location, ranking_score, experience_level, salary_min, salary_max, url,
        source, beginner_friendly
    FROM jobs WHERE is_active AND ranking_score >= 45 AND created_at >= {sql.AS_OF} - INTERVAL 24 HOURS
    ORDER BY ranking_score DESC, job_hash"""


def _ranked_alerts_sql(jobs_sql: str, partition_by: str) -> str:
    return f"""(
        SELECT *, CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY ranking_score DESC, job_hash) AS INTEGER)
            AS alert_rank,
            count(*) OVER (PARTITION BY {partition_by}) AS matched
        FROM (SELECT *, unnest({sql.AUDIENCES}) AS audience FROM ({jobs_sql})))"""


_TODAY_ALERTS = _ranked_alerts_sql(RECENT_MATCHES, "audience")

ROUTE_ALERTS = f"SELECT audience, job_hash, title, ranking_score FROM {_TODAY_ALERTS}"

TOP_ALERTS = f"""
    SELECT audience, job_hash, alert_rank, title, company_name, location, ranking_score, url
    FROM {_TODAY_ALERTS} WHERE alert_rank <= 20"""

DAILY_DIGEST = rf"""
    SELECT audience, matched, count(*) AS listed, matched || ' ' || audience || ' jobs found today (Aug 31)' AS subject,
        e'job digest - August 31, 2026\n\nhi reader, here are today''s top ' || audience || e' matches.\n\n'
            || string_agg(
            title || ' - ' || coalesce(company_name, 'None') || e'\nlocation: ' || coalesce(location, 'None')
                || e'\nscore: ' || CAST(trunc(ranking_score) AS BIGINT) || e'/100\napply: ' || coalesce(url, 'None')
                    || e'\n\n',
            '' ORDER BY alert_rank) AS body
    FROM {_TODAY_ALERTS} WHERE alert_rank <= 20 GROUP BY audience, matched"""

_DATED_MATCHES = f"""
    SELECT *, {sql.utc_date("created_at - INTERVAL 7 HOURS")} + 1 AS digest_date
    FROM jobs WHERE is_active AND ranking_score >= 45 AND created_at IS NOT NULL"""

DIGEST_BACKFILL = f"""
    SELECT digest_date, audience, job_hash, alert_rank, ranking_score, matched
    FROM {_ranked_alerts_sql(_DATED_MATCHES, "digest_date, audience")} WHERE alert_rank <= 20"""
