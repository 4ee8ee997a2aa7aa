"""Business rules: phrase lists, scoring weights, thresholds and limits.

Phrases are matched as literal substrings of lower-cased text. Word boundaries are ignored, and dots and
trailing spaces are significant.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

# Title phrases that select which postings are collected.
TARGET_TITLES = (
    "data engineer",
    "analytics engineer",
    "etl developer",
    "etl engineer",
    "data platform engineer",
    "data warehouse engineer",
    "product manager",
    "product management",
)

# Location phrases per remote work category; the first matching category is used.
LOCATION_PHRASES = {
    "onsite": (
        "onsite",
        "on-site",
        "on site",
        "in office",
        "in-office",
        "hybrid",
        "headquarters",
        "hq",
    ),
    "worldwide": (
        "worldwide",
        "anywhere",
        "global",
        "international",
        "fully remote",
        "all countries",
        "remote (africa",
        "africa friendly",
        "remote - africa",
    ),
    "remote": ("remote",),
}
ACCESSIBLE_LOCATION_CATEGORIES = ("blank", "worldwide", "remote")

# Location phrases that indicate no country restriction.
UNRESTRICTED_PHRASES = ("africa friendly", "worldwide", "anywhere", "global")

# Description phrases that suggest a visa or on-site requirement.
VISA_WARNING_PHRASES = (
    "visa sponsorship",
    "sponsor visa",
    "no sponsorship",
    "authorized to work in",
    "work authorization",
    "must be based in",
    "must reside in",
    "on-site",
    "in-office",
    "hybrid",
)

# Title phrases per experience level; the first matching level is used.
LEVEL_PHRASES = {
    "intern": ("intern",),
    "junior": ("junior", "jr.", "jr ", "entry", "associate", "graduate", "new grad"),
    "senior": ("senior", "sr.", "sr ", "lead", "principal", "staff", "head of"),
    "manager": ("manager", "director", "vp ", "vice president", "chief"),
}
DEFAULT_LEVEL = "mid"

# Phrases that mark a posting as beginner-friendly.
BEGINNER_PHRASES = (
    "entry level",
    "junior",
    "no experience",
    "new grad",
    "recent graduate",
    "0-1 year",
    "0-2 year",
    "internship",
    "associate",
    "beginner",
    "early career",
)

# Ranking score weights: up to 40 points for skills, 30 for experience level and 30 for listing quality.
SKILL_POINTS = 2
PRIORITY_SKILL_POINTS = 5
MAX_SKILL_POINTS = 40
LEVEL_POINTS = {"intern": 20, "junior": 30, "mid": 25, "senior": 10, "manager": 0}
OTHER_LEVEL_POINTS = 15
SALARY_POINTS = 10
URL_POINTS = 5
SOURCE_POINTS = {"greenhouse": 10, "himalayas": 8}
OTHER_SOURCE_POINTS = 5
REMOTE_POINTS = 5

LEVELS = tuple(LEVEL_POINTS)

# Score thresholds. A stored score of exactly 0 means "not scored yet".
UNSCORED = 0.0
MATCH_SCORE_THRESHOLD = 45
STRONG_SCORE_THRESHOLD = 60
FEATURED_SCORE_THRESHOLD = 80
MAX_SCORE = 100

# Maximum lengths of stored columns, in code points.
MAX_SOURCE_LENGTH = 50
MAX_TEXT_LENGTH = 255
MAX_URL_LENGTH = 500
MAX_RAW_LOCATION_LENGTH = 500

# Page limit for each paginated feed, and the categories read from the Remotive feed.
PAGE_LIMITS = {"himalayas": 30, "wfhng": 50}
REMOTIVE_CATEGORIES = ("data", "software-development", "devops", "engineering")

# Placeholder used when a feed provides no company name.
UNKNOWN_COMPANY = "unknown"

# Trust classification labels.
TRUSTED, SCAM = "trusted", "scam"


@dataclass(frozen=True)
class Role:
    """A job category, defined by the title keywords that match it and the skills it is scored on."""

    name: str
    keywords: tuple[str, ...]
    skills: tuple[str, ...]
    priority_skills: tuple[str, ...] = ()


# Roles in match order. The first role is also the fallback for unmatched titles.
Rubric = tuple[Role, ...]

DEFAULT_RUBRIC: Rubric = (
    Role(
        "data engineering",
        keywords=("data engineer", "analytics engineer", "etl", "data platform"),
        skills=(
            "python",
            "sql",
            "airflow",
            "dbt",
            "docker",
            "postgresql",
            "postgres",
            "snowflake",
            "streamlit",
            "pandas",
            "git",
            "github",
            "azure",
            "databricks",
            "spark",
            "pyspark",
            "etl",
            "elt",
            "pipeline",
        ),
        priority_skills=("python", "sql", "airflow", "dbt", "spark", "azure"),
    ),
    Role(
        "product management",
        keywords=("product manager", "product management"),
        skills=(
            "roadmap",
            "product strategy",
            "stakeholder",
            "agile",
            "scrum",
            "user research",
            "customer discovery",
            "prioritization",
            "backlog",
            "cross-functional",
            "go-to-market",
            "product vision",
            "kpi",
            "a/b test",
            "analytics",
            "sql",
            "jira",
            "wireframe",
            "okr",
            "product launch",
            "user experience",
        ),
        priority_skills=(
            "roadmap",
            "product strategy",
            "stakeholder",
            "cross-functional",
            "okr",
        ),
    ),
)


def get_all_skills(rubric: Rubric) -> tuple[str, ...]:
    """Return the distinct skills across all roles in the rubric."""
    return tuple(dict.fromkeys(skill for role in rubric for skill in role.skills))


@dataclass(frozen=True)
class Audience:
    """The subscribers of a digest. Each audience is also an option in the dashboard's role filter.

    A job has exactly one `Role` but can match zero or more audiences.
    """

    name: str
    keywords: tuple[str, ...]
    recipient: str = "reader"


DEFAULT_AUDIENCES = (
    Audience(
        "data engineering",
        ("data engineer", "analytics engineer", "etl", "data platform"),
    ),
    Audience("product management", ("product manager",)),
)


@dataclass(frozen=True)
class Search:
    """A user's job search configuration: target titles, scoring rubric, audiences to notify and minimum score."""

    titles: tuple[str, ...] = TARGET_TITLES
    rubric: Rubric = DEFAULT_RUBRIC
    audiences: tuple[Audience, ...] = DEFAULT_AUDIENCES
    min_score: float = MATCH_SCORE_THRESHOLD

    def addressed_to(self, recipients: Mapping[str, str]) -> "Search":
        """Return a copy of this search with the recipients of the named audiences overridden."""
        if unknown_audiences := recipients.keys() - {
            audience.name for audience in self.audiences
        }:
            raise ValueError(
                f"no such audience: {', '.join(sorted(unknown_audiences))}"
            )
        updated_audiences = (
            replace(
                audience, recipient=recipients.get(audience.name, audience.recipient)
            )
            for audience in self.audiences
        )
        return replace(self, audiences=tuple(updated_audiences))


DEFAULT_SEARCH = Search()
