"""DuckDB SQL equivalents of the queries in `history`."""

from postingflow.queries import rules_sql as sql

POSTING_LIFETIMES = f"""
    SELECT * EXCLUDE (lag_hours),
        (SELECT count(DISTINCT run_at) FROM postings WHERE run_at BETWEEN first_run AND last_run) - runs_seen
            AS runs_missed,
        last_run = (SELECT max(run_at) FROM postings) AS still_listed, lag_hours
    FROM (
        SELECT job_hash, count(*) AS sightings, count(DISTINCT run_at) AS runs_seen, min(run_at) AS first_run,
            max(run_at) AS last_run,
            first((epoch_us(run_at) - epoch_us(posted_at)) / 3.6e9 ORDER BY ingest_seq) AS lag_hours
        FROM {sql.VALID_SIGHTINGS} GROUP BY job_hash
    )"""

POSTING_VERSIONS = f"""
    WITH compared AS (
        SELECT *, row_number() OVER in_time AS place, count(*) OVER (PARTITION BY job_hash) AS places,
            place > 1 AND description IS DISTINCT FROM lag(description) OVER in_time AS description_changed,
            location IS DISTINCT FROM lag(location) OVER in_time
                OR salary_raw IS DISTINCT FROM lag(salary_raw) OVER in_time AS terms_changed
        FROM {sql.VALID_SIGHTINGS} WINDOW in_time AS (PARTITION BY job_hash ORDER BY scraped_at, ingest_seq)
    )
    SELECT job_hash, CAST(row_number() OVER edits AS INTEGER) AS version_no, scraped_at AS valid_from,
        lead(scraped_at) OVER edits AS valid_to, location, salary_raw, description_changed,
        coalesce(lead(place) OVER edits, places + 1) - place AS sightings
    FROM compared WHERE place = 1 OR description_changed OR terms_changed
    WINDOW edits AS (PARTITION BY job_hash ORDER BY place)"""

# Reflexive transitive closure of `links`: every (node, other) pair connected by a path.
_REACHABILITY_CTE = """reach AS (
    SELECT node, node AS other FROM nodes
    UNION SELECT reach.node, links.other FROM reach JOIN links ON links.node = reach.other)"""

DUPLICATE_CLUSTERS = f"""
    WITH RECURSIVE nodes AS (
        SELECT id AS node, job_hash, {sql.strip("url")} AS url, {sql.fold("title")} AS title,
            {sql.fold("company_name")} AS company, coalesce({sql.fold("location")}, '') AS location
        FROM jobs
    ), links AS (
        SELECT a.node, b.node AS other FROM nodes a JOIN nodes b USING (url) WHERE url <> ''
        UNION SELECT a.node, b.node FROM nodes a JOIN nodes b USING (title, company, location)
            WHERE title <> '' AND company NOT IN ('', 'unknown')
    ), {_REACHABILITY_CTE}
    SELECT job_hash, node AS id, nullif(min(other), node) AS original_job_id, count(*) AS cluster_size
    FROM nodes JOIN reach USING (node) GROUP BY job_hash, node"""

EMPLOYER_ALIASES = f"""
    WITH RECURSIVE uses AS (
        SELECT {sql.fold("company")} AS node, {sql.strip("url")} AS url, count(*) AS n
        FROM postings WHERE node NOT IN ('', 'unknown') GROUP BY ALL
    ), nodes AS (SELECT node, CAST(sum(n) AS BIGINT) AS sightings FROM uses GROUP BY node),
    links AS (SELECT DISTINCT a.node, b.node AS other FROM uses a JOIN uses b USING (url) WHERE url <> ''), {_REACHABILITY_CTE}
    SELECT own.node AS alias, first(other ORDER BY peer.sightings DESC, other) AS employer, own.sightings,
        count(*) AS alias_count
    FROM nodes own JOIN reach ON reach.node = own.node JOIN nodes peer ON peer.node = reach.other
    GROUP BY own.node, own.sightings"""
