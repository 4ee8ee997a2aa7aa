"""DataFrame transformations for skill extraction and ranking scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, lower, when

from postingflow import rules
from postingflow.functions import points
from postingflow.functions.columns import with_column_once
from postingflow.functions.identity import truncate_location
from postingflow.functions.text import is_non_empty, null_to_empty
from postingflow.operators import cleaning
from postingflow.rules import DEFAULT_RUBRIC, Rubric
from postingflow.session import repartition_if_small

# Posting columns that determine whether a posting becomes a job and how it is scored.
SCORING_INPUT_COLUMNS = (
    "source",
    "title",
    "company",
    "location",
    "salary_raw",
    "description",
    "url",
)


def with_description(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Add each job's `description` from `raw_jobs`, preserving nulls. Jobs without a raw row get ''."""
    descriptions = raw_jobs.select(
        "job_hash", "description", lit(True).alias("has_raw_row")
    )
    description = when(col("has_raw_row"), col("description")).otherwise("")
    return (
        jobs.join(descriptions, "job_hash", "left")
        .withColumn("description", description)
        .drop("has_raw_row")
    )


def with_description_repartitioned(jobs: DataFrame, raw_jobs: DataFrame) -> DataFrame:
    """Like `with_description`, but repartition small inputs so that expensive downstream parsing uses all cores."""
    return with_description(
        repartition_if_small(jobs, ["job_hash"], raw_jobs.select("description")),
        raw_jobs,
    )


def with_skills(df: DataFrame, rubric: Rubric = DEFAULT_RUBRIC) -> DataFrame:
    """Add `role_type`, the role's `skills` found in `title` and raw `description`, and their `skill_score`.

    Skills in the title count as matches, but a row without a description scores zero.
    """
    role = col("role_type")
    text = lower(
        concat(null_to_empty(col("title")), lit(" "), null_to_empty(col("description")))
    )
    prepared_df = df.withColumns(
        {"role_type": points.role_type(col("title"), rubric), "lowered": text}
    )
    skills_df = with_column_once(
        prepared_df, "skills", points.extract_skills(col("lowered"), role, rubric)
    )
    score = when(
        is_non_empty(col("description")),
        points.skill_points(col("skills"), role, rubric),
    ).otherwise(0)
    return skills_df.withColumn("skill_score", score).drop("lowered")


def with_scores(
    jobs_with_description: DataFrame, rubric: Rubric = DEFAULT_RUBRIC
) -> DataFrame:
    """Add the `with_skills` columns, `experience_score`, `quality_score` and the `total` score out of 100."""
    total = col("skill_score") + col("experience_score") + col("quality_score")
    return (
        with_skills(jobs_with_description, rubric)
        .withColumn(
            "experience_score", points.experience_points(col("experience_level"))
        )
        .withColumn("quality_score", points.quality_points())
        .withColumn("total", total.cast("double"))
    )


def unscored(jobs: DataFrame) -> DataFrame:
    """Return the jobs that have not been scored yet. Null scores are manual edits and are excluded."""
    return jobs.filter(col("ranking_score") == rules.UNSCORED)


def find_score_changes(
    jobs: DataFrame,
    raw_jobs: DataFrame,
    rubric: Rubric = DEFAULT_RUBRIC,
    min_score: float = rules.MATCH_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the scored jobs whose score changes under `rubric`, and whether each 'enters' or 'leaves' the mart."""
    old_score = col("ranking_score")
    new_score = col("total")
    rescored = with_scores(
        with_description(jobs.filter(old_score != rules.UNSCORED), raw_jobs), rubric
    )
    effect = (
        when(
            col("is_active") & (old_score < min_score) & (new_score >= min_score),
            "enters",
        )
        .when(
            col("is_active") & (old_score >= min_score) & (new_score < min_score),
            "leaves",
        )
        .otherwise("none")
    )
    return rescored.filter(old_score != new_score).select(
        "job_hash",
        old_score.alias("old_score"),
        new_score.alias("new_score"),
        effect.alias("effect"),
    )


def with_prospective_score(
    observations: DataFrame, rubric: Rubric = DEFAULT_RUBRIC
) -> DataFrame:
    """Add the `ranking_score` each observation would get in an empty store; null if cleaning would reject it."""
    has_valid_location = cleaning.is_valid_location(truncate_location(col("location")))
    scored = with_scores(cleaning.as_jobs(observations), rubric).withColumnRenamed(
        "company_name", "company"
    )
    return scored.select(
        *observations.columns,
        when(has_valid_location, col("total")).alias("ranking_score")
    )
