"""Queries that apply the row-level business rules to scraped postings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from postingflow.functions import html, identity, labels, points, salary
from postingflow.operators import cleaning, loading, scoring, scrapers
from postingflow.schemas import POSTINGS
from postingflow.session import repartition_if_small
from postingflow.sources.tables import read_table


def _read_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, POSTINGS)


def _read_repartitioned_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = _read_postings(spark, data_dir)
    return repartition_if_small(postings, POSTINGS.key, postings)


def _select_with_ingest_seq(postings: DataFrame, **columns: Column) -> DataFrame:
    return postings.select(
        "ingest_seq", *(column.alias(name) for name, column in columns.items())
    )


def valid_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each posting and return its validity flag and rejection reason."""
    return loading.validate(_read_postings(spark, data_dir)).select(
        "ingest_seq", "is_valid", "reason", "location"
    )


def enforce_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings that have all required fields but are rejected for exceeding a column length limit."""
    _, rejected_df = loading.split_valid(_read_postings(spark, data_dir))
    return rejected_df.filter(identity.has_identity()).select(
        "ingest_seq", "source", "reason"
    )


def relevant_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings whose title matches a target role."""
    return scrapers.relevant(_read_postings(spark, data_dir)).select(
        "ingest_seq", "source", "title", "company", "url"
    )


def hash_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the content hash of each posting that has a title, company and URL."""
    complete_df = _read_postings(spark, data_dir).filter(identity.has_identity())
    return complete_df.select("ingest_seq", identity.content_hash().alias("job_hash"))


def accessible_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each location and flag whether it allows remote work."""
    location = col("location")
    return _select_with_ingest_seq(
        _read_postings(spark, data_dir),
        verdict=labels.location_verdict(location),
        accessible=labels.is_accessible(location),
    )


def unrestricted_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings whose location has no country restriction."""
    return _select_with_ingest_seq(
        _read_postings(spark, data_dir),
        unrestricted=labels.is_unrestricted(col("location")),
    )


def visa_warning_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings whose description mentions visas or on-site work."""
    return _select_with_ingest_seq(
        _read_repartitioned_postings(spark, data_dir),
        has_warning=labels.has_warning(col("description")),
    )


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each free-text salary into a minimum, a maximum and a currency."""
    parsed_df = cleaning.with_salary(_read_postings(spark, data_dir))
    return parsed_df.select("ingest_seq", "salary_min", "salary_max", "salary_currency")


def salary_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the currency of each free-text salary."""
    return _select_with_ingest_seq(
        _read_postings(spark, data_dir),
        salary_currency=salary.salary_currency(col("salary_raw")),
    )


def html_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from each HTML description."""
    return _select_with_ingest_seq(
        _read_repartitioned_postings(spark, data_dir),
        description_text=html.visible_text(col("description")),
    )


def experience_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each posting's experience level from its title."""
    return _select_with_ingest_seq(
        _read_postings(spark, data_dir),
        experience_level=labels.experience_level(col("title")),
    )


def beginner_friendly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag postings whose title or visible description text contains an entry-level phrase."""
    is_beginner_friendly = labels.is_beginner_friendly(col("title"), col("description"))
    return _select_with_ingest_seq(
        _read_repartitioned_postings(spark, data_dir),
        beginner_friendly=is_beginner_friendly,
    )


def role_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting the role type used for skill scoring."""
    return _select_with_ingest_seq(
        _read_postings(spark, data_dir), role_type=points.role_type(col("title"))
    )


def skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matched skills and skill score for each posting."""
    return scoring.with_skills(_read_repartitioned_postings(spark, data_dir)).select(
        "ingest_seq",
        "role_type",
        array_join("skills", ",").alias("skills"),
        "skill_score",
    )
