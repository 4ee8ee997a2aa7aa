"""DuckDB expressions for the row-level business rules, shared by the `*_sql` modules.

The SQL favours readability over performance: it is a reference implementation for the tests, not for production use.
"""

from collections.abc import Iterable, Mapping
from html.entities import name2codepoint

from postingflow import rules

AS_OF = "TIMESTAMPTZ '2026-08-31 07:00:00+00'"

_WHITESPACE_PATTERN = r"[\s\p{Z}\x0b\x1c-\x1f\x{85}]+"
_HTML_MARKUP_PATTERN = (
    r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
    r"""|</?[a-z](?:"[^"]*"|'[^']*'|[^>])*>|<[/!?][^>]*>"""
)


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def string_list_literal(values: Iterable[str]) -> str:
    return f"[{', '.join(map(quoted, values))}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def fold(text: str) -> str:
    return f"lower({strip(text)})"


def has_phrase(text: str, phrases: Iterable[str]) -> str:
    condition = " OR ".join(
        f"contains(lower({text}), {quoted(phrase)})" for phrase in phrases
    )
    return f"coalesce({condition}, false)"


def _when_clauses(text: str, phrases_by_label: Mapping[str, Iterable[str]]) -> str:
    return " ".join(
        f"WHEN {has_phrase(text, phrases)} THEN {quoted(label)}"
        for label, phrases in phrases_by_label.items()
    )


def utc_date(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def classify_location(location: str) -> str:
    return f"""
        CASE WHEN coalesce({strip(location)}, '') = '' THEN 'blank' {_when_clauses(location, rules.LOCATION_PHRASES)}
            ELSE 'other' END"""


def is_accessible_location(location: str) -> str:
    return f"({classify_location(location)} NOT IN ('onsite', 'other'))"


def _decode_html_entities(text: str) -> str:
    entity_names = string_list_literal(f"&{name};" for name in name2codepoint)
    return rf"""array_to_string(list_transform(regexp_extract_all({text}, '&#?\w+;|[^&]+|&'), lambda token: CASE
        WHEN regexp_full_match(token, '&#[0-9]+;') THEN chr(TRY_CAST(token[3:-2] AS INTEGER))
        WHEN regexp_full_match(token, '(?i)&#x[0-9a-f]+;') THEN chr(TRY_CAST('0x' || token[4:-2] AS INTEGER))
        ELSE coalesce(chr({list(name2codepoint.values())}[list_position({entity_names}, token)]), token) END), '')"""


def _split_on_markup(html: str) -> str:
    return (
        f"regexp_split_to_array(coalesce({html}, ''), {quoted(_HTML_MARKUP_PATTERN)})"
    )


def visible_text(html: str) -> str:
    text_nodes = f"list_transform({_split_on_markup(html)}, lambda piece: {strip(_decode_html_entities('piece'))})"
    return f"coalesce(array_to_string(list_filter({text_nodes}, lambda kept: kept <> ''), ' '), '')"


def inline_text(html: str) -> str:
    return f"coalesce(array_to_string(list_transform({_split_on_markup(html)}, lambda piece: {_decode_html_entities('piece')}), ''), '')"


def with_salary(relation: str) -> str:
    """Return SQL that adds `salary_min`, `salary_max` and `salary_currency` to `relation`, parsed from `salary_raw`."""
    salary_expr = "compact"
    for suffix, multiplier in (
        ("k", 1_000),
        ("K", 1_000),
        ("m", 1_000_000),
        ("M", 1_000_000),
    ):
        salary_expr = rf"""array_to_string(list_transform(regexp_extract_all({salary_expr}, '(?s)[0-9]+\.?[0-9]*{suffix}|.'),
            lambda part: CASE WHEN length(part) = 1 THEN part
                ELSE printf('%.0f', trunc(TRY_CAST(part[:-2] AS DOUBLE) * {multiplier})) END), '')"""
    return f"""
        SELECT * EXCLUDE (compact, amounts), list_min(amounts) AS salary_min, list_max(amounts) AS salary_max,
            CASE WHEN regexp_matches(compact, '£|GBP') THEN 'GBP' WHEN regexp_matches(compact, '€|EUR') THEN 'EUR'
                WHEN contains(compact, 'CAD') THEN 'CAD' ELSE 'USD' END AS salary_currency
        FROM (
            SELECT *, list_filter(CAST(regexp_extract_all({salary_expr}, '[0-9]+') AS DOUBLE[]),
                lambda amount: amount BETWEEN 10000 AND 1000000) AS amounts
            FROM (SELECT *, replace(replace(coalesce(salary_raw, ''), ',', ''), ' ', '') AS compact FROM {relation})
        )"""


def role_skill_list(attribute: str) -> str:
    """Return a CASE expression that maps `role_type` to the role's skill list named by `attribute`."""
    cases = (
        f"WHEN {quoted(role.name)} THEN {string_list_literal(getattr(role, attribute))}"
        for role in rules.DEFAULT_RUBRIC
    )
    return f"CASE role_type {' '.join(cases)} END"


IS_RELEVANT = has_phrase("title", rules.TARGET_TITLES)
HAS_REQUIRED_FIELDS = "coalesce(title <> '' AND company <> '' AND url <> '', false)"
JOB_HASH = f"sha256({fold('title')} || {fold('company')} || {strip('url')})"
STORED_LOCATION = "left(coalesce(location, ''), 500)"
REJECTION_REASON = """CASE WHEN coalesce(title, '') = '' THEN 'missing_title' WHEN coalesce(company, '') = ''
    THEN 'missing_company'
    WHEN coalesce(url, '') = '' THEN 'missing_url' WHEN length(source) > 50 THEN 'long_source'
    WHEN length(title) > 255 THEN 'long_title' WHEN length(company) > 255 THEN 'long_company'
    WHEN length(salary_raw) > 255 THEN 'long_salary' WHEN length(url) > 500 THEN 'long_url' END"""
EXPERIENCE_LEVEL = f"CASE {_when_clauses('title', rules.LEVEL_PHRASES)} ELSE 'mid' END"
ROLE_TYPE = f"""
    CASE {_when_clauses('title', {role.name: role.keywords for role in rules.DEFAULT_RUBRIC})} ELSE 'data engineering' END"""
IS_UNRESTRICTED = f"(coalesce(lower(location) = 'remote', false) OR {has_phrase('location', rules.UNRESTRICTED_PHRASES)})"
HAS_VISA_WARNING = has_phrase("description", rules.VISA_WARNING_PHRASES)
IS_BEGINNER_FRIENDLY = (
    f"regexp_matches(lower(coalesce(title, '') || ' ' || {visible_text('description')}),"
    f" {quoted('|'.join(rules.BEGINNER_PHRASES))})"
)
AUDIENCES = "list_filter([{}], lambda name: name IS NOT NULL)".format(
    ", ".join(
        f"CASE {_when_clauses('title', {audience.name: audience.keywords})} END"
        for audience in rules.DEFAULT_AUDIENCES
    )
)
SKILL_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
EXPERIENCE_POINTS = """CASE lower(coalesce(experience_level, '')) WHEN 'intern' THEN 20 WHEN 'junior' THEN 30
    WHEN 'mid' THEN 25 WHEN '' THEN 25 WHEN 'senior' THEN 10 WHEN 'manager' THEN 0 ELSE 15 END"""
QUALITY_POINTS = """(if(salary_min <> 0 AND salary_max <> 0, 10, 0) + if(url <> '', 5, 0) + if(is_remote, 5, 0)
    + CASE source WHEN 'greenhouse' THEN 10 WHEN 'himalayas' THEN 8 ELSE 5 END)"""


def with_skills(relation: str) -> str:
    """Return SQL that adds `role_type`, `skills` and `skill_score` to `relation`, based on `title` and `description`."""
    return f"""
        SELECT *, CAST(if(description <> '', least(40, coalesce(list_sum(list_transform(skills,
            lambda skill: if(list_contains({role_skill_list('priority_skills')}, skill), 5, 2))), 0)), 0) AS INTEGER)
                AS skill_score
        FROM (
            SELECT *, list_sort(list_filter({role_skill_list('skills')}, lambda skill: contains({SKILL_TEXT}, skill)))
                AS skills
            FROM (SELECT *, {ROLE_TYPE} AS role_type FROM {relation})
        )"""


def with_total_score(relation: str) -> str:
    """Return SQL that adds the skill columns and `total` score to a jobs `relation` with a `description` column."""
    return f"""
        SELECT *, CAST(skill_score + {EXPERIENCE_POINTS} + {QUALITY_POINTS} AS DOUBLE) AS total
        FROM ({with_skills(relation)})"""


def with_description(jobs: str = "jobs", raw_jobs: str = "raw_jobs") -> str:
    return f"""(
        SELECT j.*, if(r.job_hash IS NULL, '', r.description) AS description
        FROM {jobs} j LEFT JOIN {raw_jobs} r ON j.job_hash = r.job_hash)"""


VALID_SIGHTINGS = (
    f"(SELECT *, {JOB_HASH} AS job_hash FROM postings WHERE {REJECTION_REASON} IS NULL)"
)
FIRST_RELEVANT_SIGHTINGS = f"""(
    SELECT * FROM {VALID_SIGHTINGS} WHERE {IS_RELEVANT}
    QUALIFY row_number() OVER (PARTITION BY job_hash ORDER BY ingest_seq) = 1)"""
JOB_SKILLS = f"({with_skills(with_description())})"
