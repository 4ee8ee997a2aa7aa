"""DuckDB reference SQL for the results of the queries in `streams` after all input has been processed."""

from postingflow.queries import feeds_sql, ingestion_sql
from postingflow.queries import rules_sql as sql
from postingflow.queries.employers_sql import LATEST_CHECKS
from postingflow.queries.rules_sql import count_where

STREAM_INGEST = f"""
    SELECT {ingestion_sql.JOB_COLUMNS}
    FROM {ingestion_sql.processed_jobs_sql(ingestion_sql.merged(ingestion_sql.RELEVANT_POSTINGS), "first_run")} WHERE is_new"""

STREAM_JOB_ALERTS = f"""
    SELECT unnest({sql.AUDIENCES}) AS audience, job_hash, ingest_seq, run_at, title, company, url, ranking_score
    FROM {sql.FIRST_RELEVANT_SIGHTINGS}
    JOIN (SELECT job_hash, ranking_score FROM {ingestion_sql.JOBS_FROM_SCRATCH}) USING (job_hash)
    WHERE ranking_score >= 45 AND job_hash NOT IN (SELECT job_hash FROM raw_jobs)"""

STREAM_SOURCE_VOLUME = f"""
    SELECT window_start, source, count(*) AS sightings, {count_where(sql.IS_RELEVANT)} AS relevant,
        count({sql.REJECTION_REASON}) AS invalid, {count_where("coalesce(description, '') = ''")} AS no_description,
        {count_where("scraped_at < run_at")} AS late
    FROM (SELECT *, to_timestamp((floor(epoch(scraped_at) / 86400) - unnest([0, 1, 2])) * 86400) AS window_start
        FROM postings)
    GROUP BY window_start, source"""

STREAM_LISTING_SPELLS = f"""
    WITH gaps AS (
        SELECT *, epoch(scraped_at - lag(scraped_at) OVER (PARTITION BY job_hash ORDER BY scraped_at)) AS seconds
        FROM {sql.VALID_SIGHTINGS}
    )
    SELECT job_hash, min(scraped_at) AS spell_start, max(scraped_at) AS last_seen_at, count(*) AS sightings
    FROM (SELECT *, {count_where("seconds > 60 * 3600")} OVER (PARTITION BY job_hash ORDER BY scraped_at) AS spell
        FROM gaps)
    GROUP BY job_hash, spell"""

STREAM_FEED_POSTINGS = f"""
    SELECT page_seq, position, run_at, source, title, company, url, location, salary_raw, posted_at,
        fetched_at AS scraped_at
    FROM (
        FROM {feeds_sql.GREENHOUSE_POSTINGS} UNION ALL BY NAME FROM {feeds_sql.HIMALAYAS_POSTINGS}
        UNION ALL BY NAME FROM {feeds_sql.REMOTIVE_POSTINGS} UNION ALL BY NAME FROM {feeds_sql.WFHNG_POSTINGS}
    )
    WHERE {sql.IS_RELEVANT}"""

STREAM_ATTACH_DETAILS = f"""
    SELECT page_seq, position, detail_seq, run_at, feed_key, job_id, title, description
    FROM {feeds_sql.GREENHOUSE_POSTINGS} p JOIN {feeds_sql.VALID_DETAILS} d USING (run_at, feed_key, job_id)
    WHERE {sql.IS_RELEVANT} AND abs(epoch(d.fetched_at - p.fetched_at)) <= 24 * 3600"""

STREAM_BOARD_STATUS = f"""
    WITH weeks AS (FROM {LATEST_CHECKS})
    SELECT *,
        (SELECT count(*) FROM weeks w WHERE w.slug = s.slug AND coalesce(run_at > last_live_run, true)) AS dead_runs
    FROM (
        SELECT slug, max(run_at) AS last_run, arg_max(w.total_jobs, run_at) > 0 AS is_live,
            arg_max(w.total_jobs, run_at) AS total_jobs, max(run_at) FILTER (WHERE w.total_jobs > 0) AS last_live_run
        FROM weeks w GROUP BY slug
    ) s"""
