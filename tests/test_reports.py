"""Tests for edge cases and persisted output of the alerts, dashboard, market reports and weekly job."""

import json
import random
from collections import Counter
from datetime import date
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import pytest

from postingflow import schemas
from postingflow.operators import alerts, boards, dashboard, market, marts
from postingflow.operators.dashboard import Controls
from postingflow.plans import enrichment, reports, weekly
from postingflow.rules import DEFAULT_RUBRIC
from postingflow.schemas import (
    BOARD_CHECKS,
    COMPANY_SLUGS,
    JOBS,
    POSTINGS,
    RAW_JOBS,
    WATCH_LIST,
)
from tests.support import (
    check,
    day,
    frame,
    job,
    make_posting,
    rows,
    seed,
    collect_sorted,
)

NOW = day(5, hours=1)


def test_vetted_jobs_keeps_top_scoring_active_non_scam_listing_per_vacancy(spark):
    jobs = [
        job(1, ranking_score=90.0, is_active=False),
        job(2, ranking_score=80.0, trust_classification="scam"),
        job(3, ranking_score=70.0, trust_classification="trusted"),
        job(4, ranking_score=60.0),
        job(5, ranking_score=None),
        job(6, ranking_score=75.0),
        job(7, ranking_score=44.0),
        job(8, trust_classification="trusted"),
        job(9, trust_classification="scam"),
    ]
    verdicts_df = frame(
        spark, schemas.VERDICTS, [job(8, label="scam"), job(9, label="trusted")]
    )
    vacancies_df = frame(
        spark, schemas.VACANCIES, [dict(id=number, vacancy=4) for number in range(1, 6)]
    )
    vetted_rows = rows(
        marts.vetted_jobs(frame(spark, JOBS, jobs), verdicts_df, vacancies_df)
    )
    assert [row["url"] for row in vetted_rows] == [
        f"https://jobs.example/{number}" for number in (6, 3, 9)
    ]


def test_recent_matches_boundary_conditions(spark):
    jobs = [
        job(1, created_at=day(4, hours=1), ranking_score=45.0),
        job(2, created_at=day(4, hours=1, seconds=-1)),
        job(3, created_at=day(9)),
        job(4, created_at=NOW, ranking_score=44.9),
        job(5, created_at=NOW, is_active=None),
        job(6, created_at=None),
    ]
    assert collect_sorted(
        alerts.recent_matches(frame(spark, JOBS, jobs), NOW), "id"
    ) == [(1,), (3,)]


def test_digest_counts_all_matches_and_lists_top_twenty(spark):
    top_job = job(
        0, created_at=NOW, ranking_score=99.9, title="100% ETL", location=None
    )
    (digest,) = rows(
        alerts.digests(
            frame(
                spark,
                JOBS,
                [top_job, *(job(number, created_at=NOW) for number in range(1, 25))],
            ),
            NOW,
        )
    )
    assert (digest["matched"], digest["listed"], digest["subject"]) == (
        25,
        20,
        "25 data engineering jobs found today (Sep 05)",
    )
    assert digest["body"].startswith(
        "job digest - September 05, 2026\n\nhi reader, here are today's top data engineering matches.\n\n"
        "100% ETL - Acme\nlocation: None\nscore: 99/100\napply: https://jobs.example/0\n\nData Engineer - Acme\n"
    )
    assert digest["body"].count("apply: ") == 20


def test_backfill_digest_date_rolls_over_at_seven(spark):
    jobs = [
        job(1, created_at=day(5, hours=1, microseconds=-1)),
        job(2, created_at=day(5, hours=1)),
    ]
    assert collect_sorted(
        alerts.backfill_alerts(frame(spark, JOBS, jobs)), "digest_date"
    ) == [(date(2026, 9, 5),), (date(2026, 9, 6),)]


@pytest.mark.parametrize(
    "controls, listed",
    [
        (Controls(role="all"), [1, 2, 3]),
        (Controls(role="all", levels=()), [1, 2, 3, 4]),
        (Controls(role="all", min_score=60), [2]),
        (Controls(role="all", beginner_only=True), [2]),
        (Controls(role="all", unrestricted_only=True), [1, 3]),
        (Controls(role="product management"), [3]),
    ],
)
def test_dashboard_filters_select_matching_jobs(spark, controls, listed):
    jobs = [
        job(1, title=None, beginner_friendly=None),
        job(
            2,
            ranking_score=60.0,
            experience_level="JUNIOR",
            beginner_friendly=True,
            location="Remote - US",
        ),
        job(3, title="Product Manager"),
        job(4, experience_level=None),
        job(5, ranking_score=None),
    ]
    assert collect_sorted(
        dashboard.matching_jobs(frame(spark, JOBS, jobs), controls), "id"
    ) == [(number,) for number in listed]


def test_derives_dashboard_card_fields(spark):
    jobs = [
        job(
            1,
            ranking_score=80.0,
            experience_level="",
            beginner_friendly=True,
            description="Hybrid",
            salary_min=100_000.5,
            salary_max=80_001.5,
        ),
        job(2, ranking_score=79.9, location=None, salary_min=0.0, salary_max=1.0),
    ]
    cards_df = dashboard.with_card_fields(
        dashboard.with_flags(frame(spark, JOBS, jobs), frame(spark, RAW_JOBS, jobs[:1]))
    )
    assert collect_sorted(
        cards_df, "id", "score", "featured", "tags", "salary_label"
    ) == [
        (1, 80, True, "N/A,Unrestricted,Entry-level,Verify", "$100,000 - $80,002"),
        (2, 79, False, "mid", None),
    ]


def test_bar_chart_percentages_round_half_to_even(spark):
    counts_df = spark.createDataFrame(
        [("all", "a", 8), ("all", "c", 1), ("all", "b", 3)],
        "role_filter string, skill string, job_count int",
    )
    assert collect_sorted(
        dashboard.build_bar_chart(counts_df, "skill"), "list_rank", "bar_percent"
    ) == [(1, 100), (2, 38), (3, 12)]


def test_dashboard_refresh_persists_panels_and_cards_ranked_by_score(store):
    jobs = [job(1), job(2, ranking_score=90.0, description="dbt")]
    panels_df = reports.refresh_dashboard(seed(store, jobs, jobs))
    assert collect_sorted(store.read(schemas.DASHBOARD_PANELS)) == collect_sorted(
        panels_df
    )
    assert ("product management", "card", "Verify", 0, None) in collect_sorted(
        panels_df
    )
    assert collect_sorted(
        store.read(schemas.DASHBOARD_CARDS), "role_filter", "list_rank", "score"
    ) == [
        ("all", 1, 90),
        ("all", 2, 50),
        ("data engineering", 1, 90),
        ("data engineering", 2, 50),
    ]


def test_trend_snapshot_rerun_overwrites_only_its_date(spark, store):
    jobs = [job(1, description="dbt"), job(2, description="docker")]
    seed(store, jobs, jobs)
    for number in (1, 2):
        reports.snapshot_trends(store, day(number).date())
    with store.transaction() as transaction:
        transaction.update(
            JOBS, frame(spark, JOBS, [job(2, is_active=False)]), ["is_active"]
        )
    reports.snapshot_trends(store, day(2).date())
    assert collect_sorted(
        store.read(schemas.TREND_SNAPSHOTS), "snapshot_date", "skill"
    ) == [(day(1).date(), "dbt"), (day(1).date(), "docker"), (day(2).date(), "dbt")]


def test_run_log_rerun_overwrites_only_its_run(spark, store):
    reports.log_run_previews(
        frame(spark, POSTINGS, [make_posting(1), make_posting(2, run_at=day(2))]), store
    )
    reports.log_run_previews(
        frame(
            spark,
            POSTINGS,
            [
                make_posting(2, run_at=day(2), location="Hybrid"),
                make_posting(3, run_at=day(2), title="Chef"),
            ],
        ),
        store,
    )
    assert collect_sorted(store.read(schemas.RUN_LOGS)) == [
        (day(1), 1, 1, 0, 0, [], False),
        (day(2), 2, 0, 0, 2, [("irrelevant_title", 1), ("location", 1)], False),
    ]


def test_links_jobs_to_companies(store):
    enrichment.link_companies(
        seed(
            store,
            jobs=[
                job(2),
                job(1),
                job(3, company_name="acme"),
                job(4, company_name=None, company_id=9),
            ],
        )
    )
    assert collect_sorted(
        store.read(schemas.COMPANIES), "name", "id", "is_verified"
    ) == [("Acme", 1, False), ("acme", 3, False)]
    assert collect_sorted(store.read(JOBS), "id", "company_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, None),
    ]


def test_frequent_skill_sets_match_brute_force_counts(spark):
    rng = random.Random(8)
    role = DEFAULT_RUBRIC[1]
    baskets = [
        sorted(rng.sample(role.skills[::2], rng.randrange(9))) for _ in range(93)
    ] + [sorted(role.skills[-10:])] * 7
    skills_df = spark.createDataFrame(
        [(role.name, basket) for basket in baskets],
        "role_type string, skills array<string>",
    )

    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, 11)
        for subset in combinations(basket, size)
    )
    frequent = {subset: count for subset, count in counts.items() if count >= 7}
    non_maximal = {
        smaller
        for subset in frequent
        for smaller in combinations(subset, len(subset) - 1)
    }
    expected = sorted(
        (",".join(subset), count, subset not in non_maximal)
        for subset, count in frequent.items()
    )
    assert (
        collect_sorted(
            market.mine_frequent_skill_sets(skills_df, min_support=0.07),
            "bundle",
            "job_count",
            "is_maximal",
        )
        == expected
    )


def test_mines_frequent_skill_sets_for_role_with_sixty_skills(spark):
    baskets = [("wide", [f"s{number:02}", f"s{number + 30}"]) for number in range(30)]
    skill_sets_df = market.mine_frequent_skill_sets(
        spark.createDataFrame(baskets, "role_type string, skills array<string>"), 1 / 30
    )
    assert Counter(
        collect_sorted(skill_sets_df, "bundle_size", "job_count", "is_maximal")
    ) == {(1, 1, False): 60, (2, 1, True): 30}


def test_weekly_job_overwrites_both_board_lists_as_json(spark, store):
    def read_json_records(table):
        (folder,) = store.snapshot().folders(table)
        lines = (
            line
            for file in Path(urlparse(folder).path).glob("*.json")
            for line in file.read_text().splitlines()
        )
        return sorted(map(json.loads, lines), key=lambda record: record["slug"])

    slugs_df = frame(
        spark,
        COMPANY_SLUGS,
        [
            {"slug": slug}
            for slug in ("3m", "3m", "cafe", "old", "12345", "a", "x" * 41, None)
        ],
    )
    checks = [check(1, "old", ["Data Engineer"])]
    weekly.refresh_board_lists(slugs_df, frame(spark, BOARD_CHECKS, checks), store)
    titles_by_slug = {
        "3m": ["Data Engineer", None],
        "cafe": ["Chef"],
        "12345": ["Data Engineer"],
        "a": ["Data Engineer"],
        "x" * 41: ["Data Engineer"],
    }
    checks += [
        check(seq, slug, titles, run_at=day(8))
        for seq, (slug, titles) in enumerate(titles_by_slug.items(), start=2)
    ]
    weekly.refresh_board_lists(slugs_df, frame(spark, BOARD_CHECKS, checks), store)
    weekly.refresh_board_lists(slugs_df, frame(spark, BOARD_CHECKS, []), store)

    assert read_json_records(schemas.VERIFIED_BOARDS) == [
        {"slug": "3m"},
        {"slug": "cafe"},
    ]
    assert read_json_records(schemas.WATCHED_BOARDS) == [
        {"slug": "3m", "total_jobs": 2, "matching_jobs": 1}
    ]


def test_run_with_no_jobs_drops_all_watched_boards(spark):
    checks_df = frame(
        spark,
        BOARD_CHECKS,
        [
            check(1, "acme", ["Data Engineer"]),
            check(2, "acme", [], run_at=day(8)),
            check(3, "acme", ["ETL Engineer"], run_at=day(15)),
        ],
    )
    initial_list_df = frame(
        spark,
        WATCH_LIST,
        [dict(slug="acme", total_jobs=9, matching_jobs=count) for count in (2, 5)],
    )
    watch_lists_df = boards.relevant_boards(
        boards.verified_boards(initial_list_df, checks_df)
    )
    assert collect_sorted(
        boards.watch_list_changes(watch_lists_df, checks_df, initial_list_df).drop(
            "slug"
        )
    ) == [
        (day(1), "kept", 5, 1),
        (day(8), "dropped", 1, None),
        (day(15), "added", None, 1),
    ]
