"""Role matching and the skill, experience and quality components of a job's ranking score."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    contains,
    least,
    lit,
    lower,
    size,
    when,
)

from postingflow import rules
from postingflow.functions.columns import case_when, matching_labels, string_array
from postingflow.functions.salary import has_salary
from postingflow.functions.text import (
    first_matching_label,
    is_non_empty,
    default_if_empty,
)
from postingflow.rules import DEFAULT_RUBRIC, Role, Rubric


def match_role(title: Column, rubric: Rubric = DEFAULT_RUBRIC) -> Column:
    """Return the first role with a keyword in the title, or null if none matches."""
    return first_matching_label(
        lower(title), {role.name: role.keywords for role in rubric}, None
    )


def role_type(title: Column, rubric: Rubric = DEFAULT_RUBRIC) -> Column:
    """Return the role used for skill scoring: the matched role, falling back to the first in the rubric."""
    return coalesce(match_role(title, rubric), lit(rubric[0].name if rubric else None))


def skills_for_role(
    role_name: Column, rubric: Rubric, get_skills: Callable[[Role], Column]
) -> Column:
    """Return the array that `get_skills` produces for the row's role."""
    return case_when(
        ((role_name == role.name, get_skills(role)) for role in rubric),
        string_array(()),
    )


def extract_skills(
    lower_text: Column, role_name: Column, rubric: Rubric = DEFAULT_RUBRIC
) -> Column:
    """Return a sorted array of the role's skills found in `lower_text`, which must already be lowercase."""
    return skills_for_role(
        role_name,
        rubric,
        lambda role: matching_labels(
            {skill: contains(lower_text, lit(skill)) for skill in sorted(role.skills)}
        ),
    )


def skill_points(
    skills: Column, role_name: Column, rubric: Rubric = DEFAULT_RUBRIC
) -> Column:
    """Score an array of distinct skills, capped at `MAX_SKILL_POINTS`."""
    priority_skills = skills_for_role(
        role_name, rubric, lambda role: string_array(role.priority_skills)
    )
    bonus = rules.PRIORITY_SKILL_POINTS - rules.SKILL_POINTS
    points = (
        size(skills) * rules.SKILL_POINTS
        + size(array_intersect(skills, priority_skills)) * bonus
    )
    return least(points, lit(rules.MAX_SKILL_POINTS))


def experience_points(level: Column) -> Column:
    """Score a stored level, ignoring case. Early-career roles score highest; a missing level defaults to mid."""
    lower_level = lower(default_if_empty(level, lit(rules.DEFAULT_LEVEL)))
    cases = (
        (lower_level == name, points) for name, points in rules.LEVEL_POINTS.items()
    )
    return case_when(cases, rules.OTHER_LEVEL_POINTS)


def quality_points() -> Column:
    """Score a job on data completeness and source reliability."""
    source_cases = (
        (col("source") == name, points) for name, points in rules.SOURCE_POINTS.items()
    )
    return (
        when(
            has_salary(col("salary_min"), col("salary_max")), rules.SALARY_POINTS
        ).otherwise(0)
        + when(is_non_empty(col("url")), rules.URL_POINTS).otherwise(0)
        + case_when(source_cases, rules.OTHER_SOURCE_POINTS)
        + when(col("is_remote"), rules.REMOTE_POINTS).otherwise(0)
    )
