"""Tests that sketch estimates stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from postingflow.operators import sketches
from postingflow.plans import reports
from postingflow.queries import market, market_sql
from postingflow.schemas import POSTINGS
from postingflow.sources.tables import read_table
from tests.support import (
    day,
    run_duckdb_query,
    frame,
    make_posting,
    rows,
    collect_sorted,
)


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.1"


def test_distinct_counts_support_incremental_daily_updates(spark, data_dir, store):
    postings = read_table(spark, str(data_dir), POSTINGS)
    reports.write_daily_sketches(postings.filter(col("run_at") <= day(8)), store)
    incremental_df = reports.write_daily_sketches(
        postings.filter(col("run_at") >= day(7)), store
    )

    exact_rows = sorted(
        tuple(row.values())
        for row in run_duckdb_query(
            market_sql.EXACT_DISTINCT_POSTINGS, data_dir
        ).to_pylist()
    )
    for estimates_df in (
        incremental_df,
        market.approx_distinct_postings(spark, str(data_dir)),
    ):
        for estimate, expected in zip(
            collect_sorted(estimates_df), exact_rows, strict=True
        ):
            assert estimate[:3] == expected[:3]
            assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_distinct_counts_include_blank_companies_and_exclude_invalid_postings(spark):
    postings = frame(
        spark,
        POSTINGS,
        [
            make_posting(1),
            make_posting(2, company=" ACME"),
            make_posting(3, company=" "),
            make_posting(4, company=None),
        ],
    )
    assert collect_sorted(
        sketches.estimate_distinct_counts(sketches.daily_sketches(postings))
    ) == [("himalayas", day(1).date(), 3, 2, 2, 2)]


def test_pay_quantiles_are_within_rank_error_bound(spark, data_dir):
    pay_by_group = {
        tuple(row.values())[:3]: row["pay"]
        for row in run_duckdb_query(
            market_sql.SORTED_PAY_PER_SKILL, data_dir
        ).to_pylist()
    }
    estimates = collect_sorted(market.approx_salary_quantiles(spark, str(data_dir)))
    assert [estimate[:3] for estimate in estimates] == sorted(pay_by_group)
    for *group, count, p10, p50, p90 in estimates:
        sorted_pay = pay_by_group[tuple(group)]
        assert count == len(sorted_pay) and p10 <= p50 <= p90
        for probability, value in ((0.1, p10), (0.5, p50), (0.9, p90)):
            ranks = range(
                bisect_left(sorted_pay, value) + 1, bisect_right(sorted_pay, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_pay_quantiles_use_only_first_observations_with_salary(spark):
    records = [
        make_posting(pay, url=str(pay), salary_raw=f"{pay}k", description="dbt")
        for pay in range(11, 21)
    ]
    records += [
        make_posting(1, salary_raw=None, description="dbt"),
        make_posting(2, salary_raw="900k", description="dbt"),
        make_posting(
            3,
            url="title only",
            title="ETL Developer",
            salary_raw="£20k-£30k",
            description=None,
        ),
        make_posting(4, url=None, salary_raw="900k", description="dbt"),
    ]
    assert collect_sorted(
        sketches.pay_percentiles_by_skill(frame(spark, POSTINGS, records)).drop(
            "role_type"
        )
    ) == [
        ("GBP", "etl", 1, 25_000, 25_000, 25_000),
        ("USD", "dbt", 10, 11_000, 15_000, 19_000),
    ]


def assert_heavy_hitters(result_df, exact_counts: dict[str, int]):
    total = sum(exact_counts.values())
    rows_by_company = {row["company"]: row for row in rows(result_df)}
    assert {
        name for name, count in exact_counts.items() if count >= 0.002 * total
    } <= set(rows_by_company)
    for name, row in rows_by_company.items():
        assert exact_counts[name] >= 0.001 * total
        assert abs(row["sightings"] - exact_counts[name]) <= math.ceil(0.0005 * total)
        assert row["total_sightings"] == total


def test_finds_frequent_employers_in_sample_data(spark, data_dir):
    exact_counts = dict(
        tuple(row.values())
        for row in run_duckdb_query(
            market_sql.EXACT_EMPLOYER_SIGHTINGS, data_dir
        ).to_pylist()
    )
    assert_heavy_hitters(
        market.approx_heavy_employers(spark, str(data_dir)), exact_counts
    )


def test_finds_frequent_employers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    company = (
        when(row_id % 3 == 0, "société 🚀")
        .when(row_id % 300 == 1, "just enough")
        .when(row_id % 1_200 == 2, "too few")
    ).otherwise(row_id.cast("string"))
    postings = spark.range(0, 300_000, 1, 6).select(company.alias("company"))
    assert_heavy_hitters(
        sketches.find_frequent_employers(postings),
        dict(collect_sorted(postings.groupBy("company").count())),
    )
