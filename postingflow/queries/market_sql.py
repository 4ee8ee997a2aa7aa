"""DuckDB reference SQL for the queries in `market`, including exact baselines for the approximate ones."""

from postingflow.queries import rules_sql as sql

_ACTIVE_SKILLS = f"""
    (SELECT *, count(*) OVER (PARTITION BY role_type) AS role_jobs FROM {sql.JOB_SKILLS} WHERE is_active)"""

TREND_SNAPSHOTS = f"""
    SELECT DATE '2026-08-31' AS snapshot_date, role_type, skill, count(*) AS job_count,
        avg((salary_min + salary_max) / 2) FILTER (WHERE salary_currency = 'USD' AND salary_min > 0 AND salary_max > 0)
            AS avg_salary,
        {sql.count_where("is_remote")} AS remote_count
    FROM (SELECT *, unnest(skills) AS skill FROM {_ACTIVE_SKILLS}) GROUP BY ALL"""

SKILL_TRENDS = f"""
    WITH weekly AS (
        SELECT CAST(date_trunc('week', {sql.utc_date("created_at")}) AS DATE) AS week_start, role_type, skills
        FROM {sql.JOB_SKILLS} WHERE created_at IS NOT NULL
    ), counted AS (
        SELECT week_start, role_type, skill, count(*) AS job_count
        FROM (SELECT *, unnest(skills) AS skill FROM weekly) GROUP BY ALL
    )
    SELECT c.*, role_jobs, job_count / role_jobs AS job_share, (
        SELECT avg(CAST(list_contains(skills, c.skill) AS INTEGER)) FROM weekly w
        WHERE w.role_type = c.role_type AND w.week_start = c.week_start - 7
    ) AS previous_share
    FROM counted c JOIN (SELECT week_start, role_type, count(*) AS role_jobs FROM weekly GROUP BY ALL)
        USING (week_start, role_type)"""

SKILL_PAIRS = f"""
    WITH asked AS (
        SELECT *, count(*) OVER (PARTITION BY role_type, skill) AS skill_jobs
        FROM (SELECT job_hash, role_type, role_jobs, unnest(skills) AS skill FROM {_ACTIVE_SKILLS})
    )
    SELECT a.role_type, a.skill AS skill_a, b.skill AS skill_b, count(*) AS jobs_both, a.skill_jobs AS jobs_a,
        b.skill_jobs AS jobs_b, count(*) * a.role_jobs / (a.skill_jobs * b.skill_jobs) AS lift
    FROM asked a JOIN asked b ON a.job_hash = b.job_hash AND a.skill < b.skill
    GROUP BY a.role_type, a.skill, b.skill, a.skill_jobs, b.skill_jobs, a.role_jobs"""

SKILL_BUNDLES = f"""
    WITH RECURSIVE asked AS MATERIALIZED (
        SELECT role_type, role_jobs, skills, unnest(skills) AS skill FROM {_ACTIVE_SKILLS}
    ), frequent AS (
        SELECT role_type, role_jobs, [skill] AS members, count(*) AS job_count
        FROM asked GROUP BY ALL HAVING count(*) * 20 >= role_jobs
        UNION ALL
        SELECT a.role_type, a.role_jobs, list_append(members, skill), count(*)
        FROM frequent f JOIN asked a ON a.role_type = f.role_type AND skill > members[-1]
            AND list_has_all(skills, members)
        GROUP BY ALL HAVING count(*) * 20 >= a.role_jobs
    )
    SELECT role_type, array_to_string(members, ',') AS bundle, CAST(len(members) AS INTEGER) AS bundle_size, job_count,
        job_count / role_jobs AS support, NOT EXISTS (
            FROM frequent larger
            WHERE larger.role_type = f.role_type AND len(larger.members) > len(f.members)
                AND list_has_all(larger.members, f.members)
        ) AS is_maximal
    FROM frequent f"""

TAG_DEMAND = f"""
    SELECT role_type, tag, count(DISTINCT job_hash) AS posting_count,
        count(DISTINCT nullif({sql.fold("company")}, 'unknown')) AS companies,
        list_contains({sql.role_skill_list("skills")}, tag) AS in_rubric
    FROM (
        SELECT job_hash, company, {sql.ROLE_TYPE} AS role_type, {sql.fold("unnest(string_split(skills_raw, ','))")} AS tag
        FROM {sql.FIRST_RELEVANT_SIGHTINGS}
    )
    WHERE tag <> '' GROUP BY role_type, tag"""

SALARY_BENCHMARKS = f"""
    SELECT salary_currency, coalesce(role, 'all') AS role_type, coalesce(level, 'all') AS seniority,
        count(*) AS job_count,
        count(pay) AS with_salary, quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS p50,
            quantile_cont(pay, 0.75) AS p75
    FROM (
        SELECT salary_currency, {sql.ROLE_TYPE} AS role,
            if(lower(experience_level) IN ('intern', 'junior', 'mid', 'senior', 'manager'), lower(experience_level),
                'other') AS level,
            if(salary_min > 0 AND salary_max > 0, (salary_min + salary_max) / 2, NULL) AS pay
        FROM jobs WHERE is_active AND salary_currency IS NOT NULL
    )
    GROUP BY salary_currency, ROLLUP (role, level)"""

EXACT_DISTINCT_POSTINGS = f"""
    WITH dated AS (SELECT source, {sql.utc_date("run_at")} AS run_date, job_hash, company FROM {sql.VALID_SIGHTINGS})
    SELECT source, run_date, count(*) AS sightings, count(DISTINCT job_hash) AS distinct_postings,
        count(DISTINCT {sql.fold("company")}) AS distinct_companies,
        (SELECT count(DISTINCT job_hash) FROM dated e WHERE e.source = d.source AND e.run_date <= d.run_date)
            AS postings_to_date
    FROM dated d GROUP BY source, run_date"""

SORTED_PAY_PER_SKILL = f"""
    SELECT salary_currency, role_type, skill, list_sort(list((salary_min + salary_max) / 2)) AS pay
    FROM (SELECT *, unnest(skills) AS skill
        FROM ({sql.with_skills(f"({sql.with_salary(sql.FIRST_RELEVANT_SIGHTINGS)})")}))
    WHERE salary_min IS NOT NULL GROUP BY ALL"""

EXACT_EMPLOYER_SIGHTINGS = f"""
    SELECT {sql.fold("company")} AS employer, count(*) AS sightings
    FROM postings WHERE employer NOT IN ('', 'unknown') GROUP BY employer"""
