"""Load a user-defined scoring rubric from a table with one row per role."""

from pyspark.sql import DataFrame

from postingflow.rules import Role, Rubric

# A rubric is configuration that is inlined as literals in every task's plan, so its size is capped.
MAX_ROLES = 1_000


def _normalize_entries(values: list[str | None] | None) -> tuple[str, ...]:
    return tuple(dict.fromkeys(value.lower() for value in values or () if value))


def load_rubric(role_rubrics: DataFrame) -> Rubric:
    """Load roles by `match_order`. Entries are lowercased, not trimmed; nulls, empties and duplicates are dropped."""
    rows = role_rubrics.orderBy("match_order", "role_name").take(MAX_ROLES + 1)
    if len(rows) > MAX_ROLES:
        raise ValueError(f"a rubric may have at most {MAX_ROLES} roles")
    return tuple(
        Role(
            row.role_name,
            _normalize_entries(row.match_keywords),
            _normalize_entries(row.skills),
            _normalize_entries(row.priority_skills),
        )
        for row in rows
    )
