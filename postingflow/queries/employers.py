"""Queries for employer boards, watch lists and hiring activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit

from postingflow.operators import boards, companies
from postingflow.plans import enrichment, weekly
from postingflow.queries.inputs import read_jobs_and_raw_jobs, create_scratch_store
from postingflow.schemas import (
    BOARD_CHECKS,
    COMPANY_SLUGS,
    FEED_PAGES,
    JOBS,
    RAW_JOBS,
    WATCH_LIST,
    Table,
)
from postingflow.session import new_scratch_path
from postingflow.sources.company_lists import read_company_list, write_json_lines
from postingflow.sources.tables import read_table


def _read_slugs_and_checks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, COMPANY_SLUGS), read_table(
        spark, data_dir, BOARD_CHECKS
    )


def clean_company_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate slugs that are eligible for a board check."""
    return boards.candidate_slugs(read_table(spark, data_dir, COMPANY_SLUGS))


def verified_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidates whose board listed at least one job, per weekly run."""
    return weekly.verify_boards(
        *_read_slugs_and_checks(spark, data_dir), create_scratch_store(spark, data_dir)
    )


def company_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checked boards with a target role, candidate or not, sorted by run, descending match count and slug."""
    board_counts = boards.count_board_jobs(read_table(spark, data_dir, BOARD_CHECKS))
    return boards.relevant_boards(boards.get_latest_checks(board_counts)).orderBy(
        "run_at", desc("matching_jobs"), "slug"
    )


def refresh_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked watch list for every weekly run, and store the latest as the current list."""
    return weekly.refresh_board_lists(
        *_read_slugs_and_checks(spark, data_dir), create_scratch_store(spark, data_dir)
    )


def watch_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boards added, kept and dropped by each weekly run."""
    slugs, checks = _read_slugs_and_checks(spark, data_dir)
    watch_lists = boards.relevant_boards(boards.verified_boards(slugs, checks))
    return boards.watch_list_changes(
        watch_lists, checks, read_table(spark, data_dir, WATCH_LIST)
    )


def board_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polling yield metrics for each watched board."""
    return boards.board_yield(
        *(
            read_table(spark, data_dir, table)
            for table in (WATCH_LIST, FEED_PAGES, RAW_JOBS)
        )
    )


def company_lists_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the candidate and watch lists through JSON, and count the occurrences of each entry."""

    def round_trip(list_name: str, table: Table) -> DataFrame:
        path = new_scratch_path(spark, f"{list_name}-list")
        write_json_lines(read_table(spark, data_dir, table), path)
        return read_company_list(spark, path, table).withColumn(
            "list_name", lit(list_name)
        )

    entries = round_trip("raw", COMPANY_SLUGS).unionByName(
        round_trip("relevant", WATCH_LIST), allowMissingColumns=True
    )
    return entries.groupBy("list_name", *WATCH_LIST.columns).agg(
        count("*").alias("copies")
    )


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension and each job's foreign key to it, and return the dimension."""
    return enrichment.link_companies(create_scratch_store(spark, data_dir, JOBS))


def company_hiring_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employer's new job counts per day, for the trailing week and for the week before."""
    return companies.compute_hiring_pace(read_table(spark, data_dir, JOBS))


def hidden_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employers whose location-unrestricted jobs mention possible visa or on-site requirements."""
    return companies.hidden_restrictions(*read_jobs_and_raw_jobs(spark, data_dir))
