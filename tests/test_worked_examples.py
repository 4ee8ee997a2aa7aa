"""End-to-end tests of the report queries on small inputs with hand-computed results.

Each test covers the query's boundary conditions, null handling, and tie-breaking.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest

from postingflow.queries import catalog
from tests.support import (
    INPUT_TABLES,
    make_arrow_table,
    check,
    day,
    hash_of,
    job,
    make_page,
    make_posting,
    rows,
    collect_sorted,
)

DATA = "data engineering"
PRODUCT = "product management"
PRODUCT_MANAGER_TITLE = "Product Manager"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given records, leaving all other tables empty."""

    def run_query(query_name, **records_by_table):
        for table in INPUT_TABLES:
            pq.write_table(
                make_arrow_table(table, records_by_table.get(table.name, ())),
                tmp_path / f"{table.name}.parquet",
            )
        return catalog()[query_name](spark, str(tmp_path))

    return run_query


def stored(*jobs):
    return {"jobs": jobs, "raw_jobs": jobs}


def make_raw_job_from_sighting(posting, job_id=1, **fields):
    key_fields = {name: posting[name] for name in ("title", "company", "url")}
    return job(job_id, job_hash=hash_of(posting), **key_fields, **fields)


DASHBOARD_JOBS = [
    job(1, ranking_score=60.0, beginner_friendly=True),
    job(
        2,
        ranking_score=59.9,
        title=PRODUCT_MANAGER_TITLE,
        company_name="unknown",
        location="Remote - US",
        beginner_friendly=None,
    ),
    job(
        3,
        ranking_score=45.0,
        title=None,
        company_name=None,
        location="Worldwide",
        experience_level="JUNIOR",
    ),
    job(4, ranking_score=44.9, company_name=None, location=None),
    job(5, ranking_score=None, company_name="acme", location=" remote"),
    job(6, ranking_score=99.0, company_name="Gone", is_active=None),
]


def test_header_counts(run):
    assert rows(run("header_counts", jobs=DASHBOARD_JOBS)) == [
        {"total": 5, "companies": 4}
    ]


def test_kpi_readouts(run):
    assert collect_sorted(run("kpi_readouts", jobs=DASHBOARD_JOBS)) == [
        ("all", 5, 4, 3, 1, 1, 2),
        (DATA, 5, 4, 1, 1, 1, 2),
        (PRODUCT, 5, 4, 1, 1, 1, 2),
    ]


def test_filter_facets(run):
    match_counts = {
        row[:-1]: row[-1]
        for row in collect_sorted(run("filter_facets", jobs=DASHBOARD_JOBS))
    }
    assert len(match_counts) == 7_272
    assert [
        match_counts["all", score, "any", False, False]
        for score in (0, 44, 45, 46, 60, 61)
    ] == [4, 4, 3, 2, 1, 0]
    assert (
        match_counts["all", 45, "junior", False, True],
        match_counts["all", 0, "junior", True, False],
    ) == (1, 0)
    assert (
        match_counts[PRODUCT, 59, "mid", False, False],
        match_counts[PRODUCT, 0, "any", False, True],
    ) == (1, 0)


def test_ranked_jobs(run):
    jobs = [
        job(1, job_hash="b", description="<a title='HYBRID'>"),
        job(2, job_hash="a", description=None, location="Remote "),
        job(3, job_hash="0", ranking_score=None, location=None),
        job(4, is_active=False),
    ]
    ranked_df = run("ranked_jobs", jobs=jobs, raw_jobs=jobs[:2])
    assert collect_sorted(
        ranked_df, "list_rank", "job_hash", "description", "unrestricted", "has_warning"
    ) == [
        (1, "a", None, False, False),
        (2, "b", "<a title='HYBRID'>", True, True),
        (3, "0", "", False, False),
    ]


def test_skills_demand(run):
    tables = stored(
        job(
            1, description="sql python airflow dbt docker azure spark pandas snowflake"
        ),
        job(2, title="SQL Product Manager", description=None),
        job(3, description="python", is_active=None),
    )
    demand_rows = collect_sorted(
        run("skills_demand", **tables),
        "role_filter",
        "list_rank",
        "skill",
        "job_count",
        "bar_percent",
    )
    single_job_skills = [
        "airflow",
        "azure",
        "dbt",
        "docker",
        "pandas",
        "python",
        "snowflake",
        "spark",
    ]
    assert demand_rows == [
        ("all", 1, "sql", 2, 100),
        *(
            ("all", rank, skill, 1, 50)
            for rank, skill in enumerate(single_job_skills[:7], start=2)
        ),
        *(
            (DATA, rank, skill, 1, 100)
            for rank, skill in enumerate(single_job_skills, start=1)
        ),
        (PRODUCT, 1, "sql", 1, 100),
    ]


def test_top_companies(run):
    company_names = [*"hgfedcbB", "a", "unknown", "unknown", None, None]
    jobs = [
        job(job_id, title=None, company_name=name)
        for job_id, name in enumerate(company_names)
    ]
    jobs += [
        job(20, title=None, company_name="h", ranking_score=45.0),
        job(21, company_name="g", ranking_score=44.0),
    ]
    chart_rows = collect_sorted(
        run("top_companies", jobs=jobs),
        "list_rank",
        "company_name",
        "avg_score",
        "bar_percent",
    )
    assert chart_rows == [
        (1, "h", 47.5, 100),
        *((rank, name, 50, 50) for rank, name in enumerate("Babcdef", start=2)),
    ]


STORE_WITH_PENDING_JOBS = {
    "raw_jobs": [
        job(1, is_processed=False, location="Remote" + "." * 249),
        job(2, is_processed=False, location="Remote" + "." * 250),
        job(3, is_processed=False, location=None),
        job(4, is_processed=False, location="Hybrid"),
        job(5, is_processed=None),
    ],
    "jobs": [
        job(3, ranking_score=0.0, is_active=False),
        job(4, ranking_score=None),
        job(9),
    ],
}


def test_unseen_jobs(run):
    assert collect_sorted(
        run("unseen_jobs", **STORE_WITH_PENDING_JOBS), "id", "is_processed"
    ) == [(1, False), (2, False), (5, None)]


def test_stage_stats(run):
    expected = dict(waiting=4, accepted=2, added=1, rejected=1, errors=1, scored=2)
    assert rows(run("stage_stats", **STORE_WITH_PENDING_JOBS)) == [expected]


def test_load_stats(run):
    existing_posting = make_posting(5, url="known")
    postings = [
        make_posting(2),
        make_posting(3, company=" ACME"),
        make_posting(1, run_at=day(2)),
        make_posting(4, title=None),
        existing_posting,
    ]
    assert collect_sorted(
        run(
            "load_stats",
            postings=postings,
            raw_jobs=[make_raw_job_from_sighting(existing_posting)],
        )
    ) == [(day(1), 4, 0, 3, 1), (day(2), 1, 1, 0, 0)]


def test_source_funnel(run):
    # A mid-level remote posting from this source with a URL scores 43 before skill points are added.
    postings = [
        make_posting(1, description="docker"),
        make_posting(2, url="bare", description=None),
        make_posting(3, url="x", location="HQ"),
        make_posting(4, url=None),
        make_posting(5, title="Chef"),
        make_posting(6, source="remotive"),
    ]
    assert collect_sorted(run("source_funnel", postings=postings)) == [
        ("himalayas", 5, 4, 3, 3, 2, 1, 44),
        ("remotive", 1, 1, 1, 0, 0, 0, None),
    ]


def test_feed_health(run):
    populated_page = make_page(2, "remotive", [{}, None], status=399)
    pages = [
        make_page(1, "remotive", [{}], status=400),
        populated_page,
        populated_page,
        make_page(3, "remotive", [], page_no=2),
        make_page(4, "remotive", [{}], page_no=3, status=None),
        make_page(5, "remotive", feed_key="devops", body=None),
    ]
    assert rows(run("feed_health", feed_pages=pages).drop("run_at", "source")) == [
        dict(
            responses=5,
            failed=2,
            broken=1,
            empty=1,
            with_postings=1,
            elements=2,
            requests=4,
            retried=1,
            lost=2,
        )
    ]


def test_store_audit(run):
    raw_a, raw_b, raw_c, raw_d = (
        make_raw_job_from_sighting(make_posting(job_id, url=f"u{job_id}"), job_id)
        for job_id in range(4)
    )
    raw_jobs = [
        raw_a,
        {**raw_b, "is_processed": None},
        raw_c,
        {**raw_d, "location": "Hybrid", "title": None},
    ]
    jobs = [
        {**raw_a, "ranking_score": 100.0, "salary_min": 5.0, "salary_max": 5.0},
        {**raw_b, "raw_job_id": None, "ranking_score": 100.5, "salary_min": 1.0},
        job(9, job_hash="orphan", ranking_score=None, experience_level="Mid"),
    ]
    assert set(collect_sorted(run("store_audit", raw_jobs=raw_jobs, jobs=jobs))) == {
        *(
            (raw_b["job_hash"], violation)
            for violation in ("no_mark", "wrong_raw_id", "bad_score", "salary_bounds")
        ),
        *(
            ("orphan", violation)
            for violation in ("no_raw_row", "bad_score", "unknown_level")
        ),
        (raw_c["job_hash"], "lost_job"),
        (raw_d["job_hash"], "hash_mismatch"),
    }


def test_company_relevance_returns_sorted_rows(run):
    checks = [
        check(9, "aa", [PRODUCT_MANAGER_TITLE], run_at=day(8)),
        check(1, "bb", [PRODUCT_MANAGER_TITLE, None]),
        check(2, "aa", [PRODUCT_MANAGER_TITLE]),
        check(3, "cc", [PRODUCT_MANAGER_TITLE, PRODUCT_MANAGER_TITLE, "Chef"]),
        check(4, "cafe", ["Chef"]),
        check(5, "shut", [PRODUCT_MANAGER_TITLE]),
        check(6, "shut", []),
    ]
    assert [
        tuple(row.values())
        for row in rows(run("company_relevance", board_checks=checks))
    ] == [
        (day(1), "cc", 3, 2),
        (day(1), "aa", 1, 1),
        (day(1), "bb", 2, 1),
        (day(8), "aa", 1, 1),
    ]


def test_board_yield(run):
    board_postings = [
        {"title": title, "absolute_url": url}
        for title, url in (
            (PRODUCT_MANAGER_TITLE, "old"),
            (PRODUCT_MANAGER_TITLE, "new"),
            ("Chef", "x"),
        )
    ]
    pages = [
        make_page(1, "greenhouse", board_postings),
        make_page(2, "greenhouse", board_postings, run_at=day(2)),
        make_page(3, "greenhouse", board_postings, run_at=day(3), status=None),
        make_page(4, "greenhouse", board_postings, feed_key="Data"),
    ]
    watch_list = [
        dict(slug=slug, total_jobs=1, matching_jobs=1)
        for slug in ("data", "data", "idle")
    ]
    existing_raw_job = make_raw_job_from_sighting(
        dict(title=PRODUCT_MANAGER_TITLE, company="Data", url="old")
    )
    assert collect_sorted(
        run(
            "board_yield",
            feed_pages=pages,
            watch_list=watch_list,
            raw_jobs=[existing_raw_job],
        )
    ) == [("data", 3, 2, 2, 1), ("idle", 0, 0, 0, 0)]


def test_company_hiring_pace(run):
    timestamps = [day(1), day(1, hours=17.99), day(7), day(8, hours=-6), day(15), None]
    jobs = [
        job(job_id, created_at=timestamp, is_active=None)
        for job_id, timestamp in enumerate(timestamps)
    ]
    jobs += [job(8, company_name="unknown"), job(9, company_name=None)]
    assert [
        (row[1].day, *row[2:])
        for row in collect_sorted(run("company_hiring_pace", jobs=jobs))
    ] == [(1, 2, 2, 0, 2), (7, 1, 3, 0, 3), (8, 1, 2, 2, 4), (15, 1, 1, 2, 5)]


def test_hidden_restrictions(run):
    tables = stored(
        job(1, job_hash="a", description="hybrid", ranking_score=None),
        job(2, job_hash="c", description="On-Site"),
        job(3, job_hash="b", description="visa sponsorship"),
        job(4, description=None),
        job(5, description="hybrid", location="Remote - US", ranking_score=99.0),
        job(6, description="hybrid", company_name="unknown"),
        job(7, description="fine", company_name="Open"),
    )
    assert collect_sorted(run("hidden_restrictions", **tables)) == [
        ("Acme", 4, 3, 0.75, "b")
    ]


def paid(job_id, min_salary, max_salary, **fields):
    return job(
        job_id,
        **{
            "salary_min": min_salary,
            "salary_max": max_salary,
            "salary_currency": "USD",
            **fields,
        },
    )


def test_trend_snapshots(run):
    tables = stored(
        paid(1, 10.0, 20.0, description="dbt dbt"),
        paid(2, 30.0, 40.0, description="dbt", is_remote=None),
        paid(3, 0.0, 90.0, description="dbt"),
        paid(4, 50.0, 60.0, description="docker", salary_currency="usd"),
        paid(5, 50.0, 60.0, description="docker", is_active=False),
    )
    assert collect_sorted(run("trend_snapshots", **tables)) == [
        (date(2026, 8, 31), DATA, "dbt", 3, 25, 2),
        (date(2026, 8, 31), DATA, "docker", 1, None, 1),
    ]


def test_skill_trends(run):
    # 2026-09-07 is a Monday.
    week_start = day(7, hours=-6)
    tables = stored(
        job(
            1,
            created_at=day(7, hours=-6, seconds=-1),
            description="dbt",
            is_active=False,
        ),
        job(2, created_at=day(1), description=None),
        job(3, created_at=week_start, description="dbt docker"),
        job(4, created_at=day(21), description="dbt"),
        job(5, created_at=None, description="dbt"),
    )
    assert collect_sorted(run("skill_trends", **tables).drop("role_type")) == [
        (date(2026, 8, 31), "dbt", 1, 2, 0.5, None),
        (date(2026, 9, 7), "dbt", 1, 1, 1, 0.5),
        (date(2026, 9, 7), "docker", 1, 1, 1, 0),
        (date(2026, 9, 21), "dbt", 1, 1, 1, None),
    ]


def test_skill_pairs(run):
    descriptions = ["github", "git", "dbt", None]
    tables = stored(
        *(
            job(job_id, description=description)
            for job_id, description in enumerate(descriptions)
        ),
        job(9, is_active=None),
    )
    assert collect_sorted(run("skill_pairs", **tables)) == [
        (DATA, "git", "github", 1, 2, 1, 2)
    ]


def test_tag_demand(run):
    postings = [
        make_posting(1, skills_raw=" SQL,sql,,Rust\u00a0"),
        make_posting(2, skills_raw="later"),
        make_posting(3, url="b", company="Unknown ", skills_raw="sql"),
        make_posting(4, url="c", skills_raw=None),
        make_posting(5, title=PRODUCT_MANAGER_TITLE, skills_raw="python"),
        make_posting(6, title="Chef", skills_raw="sql"),
    ]
    assert collect_sorted(run("tag_demand", postings=postings)) == [
        (DATA, "rust", 1, 1, False),
        (DATA, "sql", 2, 1, True),
        (PRODUCT, "python", 1, 1, False),
    ]


def test_salary_benchmarks(run):
    jobs = [
        paid(1, 10.0, 10.0),
        paid(2, 5.0, 15.0, experience_level="MID"),
        paid(3, 50.0, 10.0),
        paid(4, 70.0, 70.0),
        paid(5, 0.0, 9.0, experience_level=None),
        paid(6, 1.0, 1.0, salary_currency=None),
    ]
    assert collect_sorted(
        run("salary_benchmarks", jobs=jobs).drop("salary_currency")
    ) == [
        ("all", "all", 5, 4, 10, 20, 40),
        (DATA, "all", 5, 4, 10, 20, 40),
        (DATA, "mid", 4, 4, 10, 20, 40),
        (DATA, "other", 1, 0, None, None, None),
    ]


def test_posting_lifetimes(run):
    postings = [
        make_posting(1, run_at=day(5), posted_at=day(5, hours=1.5)),
        make_posting(2),
        make_posting(3),
        make_posting(4, run_at=day(2), title=None),
        make_posting(5, url="gone", posted_at=None),
    ]
    assert collect_sorted(
        run("posting_lifetimes", postings=postings).drop("job_hash")
    ) == [(1, 1, day(1), day(1), 0, False, None), (3, 2, day(1), day(5), 1, True, -1.5)]


def test_score_with_rubrics(run):
    rubrics = [
        dict(
            role_name="late",
            match_order=2,
            match_keywords=["ETL ", "data"],
            skills=["C++"],
            priority_skills=["go"],
        ),
        dict(
            role_name="early",
            match_order=1,
            match_keywords=["data"],
            skills=["SQL", "sql"],
            priority_skills=["Sql"],
        ),
    ]
    tables = stored(
        job(1, job_hash="a", description="sql c++"),
        job(2, job_hash="b", title="ETL lead", description="c++ go"),
        job(3, job_hash="c", title="SQL ETL", description=None),
    )
    assert collect_sorted(
        run("score_with_rubrics", role_rubrics=rubrics, **tables)
    ) == [
        ("a", "early", False, 5, 48),
        ("b", "late", False, 2, 45),
        ("c", "early", True, 0, 43),
    ]


def test_stream_source_volume(run):
    postings = [
        make_posting(
            1,
            run_at=day(4),
            scraped_at=day(4, hours=-6, microseconds=-1),
            title="Chef",
            description="",
        ),
        make_posting(2, run_at=day(4, hours=-6), url=None, description=None),
    ]
    assert [
        (row[0].day, *row[2:])
        for row in collect_sorted(run("stream_source_volume", postings=postings))
    ] == [
        (1, 1, 0, 0, 1, 1),
        (2, 2, 1, 1, 2, 1),
        (3, 2, 1, 1, 2, 1),
        (4, 1, 1, 1, 1, 0),
    ]


def test_weekly_cycle(run):
    def make_board_page(seq, slug, *titles):
        board_postings = [
            {"title": title, "absolute_url": f"{slug}/{title}"} for title in titles
        ]
        return make_page(
            seq, "greenhouse", board_postings, feed_key=slug, run_at=day(9)
        )

    dual_role_title = "Junior Data Platform Product Manager"
    result_df = run(
        "weekly_cycle",
        company_slugs=[{"slug": slug} for slug in ("live", "live", "shut")],
        board_checks=[
            check(1, "shut", [PRODUCT_MANAGER_TITLE]),
            check(2, "live", [PRODUCT_MANAGER_TITLE], run_at=day(8)),
        ],
        watch_list=[dict(slug="shut", total_jobs=1, matching_jobs=1)],
        feed_pages=[
            make_board_page(
                1, "live", dual_role_title, "Data Engineer", PRODUCT_MANAGER_TITLE
            )
        ]
        * 2
        + [make_board_page(2, "shut", "Data Engineer")],
        jobs=[job(1, url="stored")],
    )
    assert collect_sorted(
        result_df, "url", "ranking_score", "created_at", "is_new", "recipients"
    ) == [
        ("live/Data Engineer", 45, day(9), True, "data reader"),
        (f"live/{dual_role_title}", 50, day(9), True, "data reader,product reader"),
        ("stored", 50, day(0), False, ""),
    ]
