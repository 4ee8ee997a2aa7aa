"""DuckDB SQL equivalents of the queries in `feeds`."""

from postingflow.queries import rules_sql as sql
from postingflow.queries.rules_sql import count_where, strip


def text_field(path: str, json_expr: str = "element") -> str:
    """Build SQL that extracts the JSON field at `path` if it is a string, and yields NULL otherwise."""
    return f"CASE WHEN json_type({json_expr}, '$.{path}') = 'VARCHAR' THEN json_extract_string({json_expr}, '$.{path}') END"


def _text_field_or_empty(path: str) -> str:
    return f"coalesce({text_field(path)}, '')"


def _comma_join(path: str) -> str:
    return (
        f"coalesce(array_to_string(json_extract_string(element, '$.{path}'), ', '), '')"
    )


VALID_BODY = "CAST(CASE WHEN json_valid(body) THEN body END AS JSON)"

_PAGES = f"""(
    SELECT *, CASE WHEN status < 400 AND json_type(listing) = 'ARRAY' THEN json_extract(listing, '$[*]') END AS elements
    FROM (
        SELECT * EXCLUDE (body), if(source = 'wfhng', {VALID_BODY}, json_extract({VALID_BODY}, '$.jobs')) AS listing
        FROM (SELECT DISTINCT * FROM feed_pages)
    ))"""

_ELEMENTS = f"""(
    SELECT * EXCLUDE (item), CASE WHEN json_type(item) = 'OBJECT' THEN item END AS element
    FROM (
        SELECT * EXCLUDE (listing, elements), unnest(elements) AS item,
            CAST(unnest(range(len(elements))) AS INTEGER) AS position
        FROM {_PAGES}
    ))"""

_OBJECTS = rf"""(
    SELECT *, CASE
        WHEN source = 'himalayas' THEN CASE
            WHEN regexp_full_match(json_extract(element, '$.pubDate'), '-?[1-9]\d*|"\d+"') AND seconds < 253402300800
            THEN to_timestamp(seconds) END
        WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST(written || ' 00:00:00Z' AS TIMESTAMPTZ)
        WHEN regexp_full_match(written, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(written || 'Z' AS TIMESTAMPTZ)
        WHEN source <> 'wfhng' AND regexp_full_match(written,
            '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(written AS TIMESTAMPTZ)
        END AS posted_at
    FROM (
        SELECT *, TRY_CAST(json_extract_string(element, '$.pubDate') AS BIGINT) AS seconds,
            CASE source WHEN 'greenhouse' THEN {text_field("updated_at")} WHEN 'remotive'
                THEN {text_field("publication_date")}
                ELSE {text_field("date_gmt")} END AS written
        FROM {_ELEMENTS}
        WHERE element IS NOT NULL AND source IN ('greenhouse', 'himalayas', 'remotive', 'wfhng')
    ))"""


def _postings_sql(source: str, columns: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT page_seq, position, run_at, source, feed_key, fetched_at, posted_at, {columns}
            FROM {_OBJECTS} WHERE source = '{source}'
        ) WHERE title <> '' AND url <> '' AND (company <> '' OR source = 'greenhouse'))"""


GREENHOUSE_POSTINGS = _postings_sql(
    "greenhouse",
    rf"""json_extract_string(element, '$.id') AS job_id, {strip(text_field("title"))} AS title,
    coalesce(nullif({strip(text_field("company_name"))}, ''), array_to_string(list_transform(
        regexp_extract_all(feed_key, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])), '')) AS company,
    {strip(text_field("absolute_url"))} AS url, {_text_field_or_empty("location.name")} AS location,
    contains(lower({_text_field_or_empty("location.name")}), 'remote') AS is_remote""",
)

HIMALAYAS_POSTINGS = _postings_sql(
    "himalayas",
    f"""{strip(text_field("title"))} AS title, {strip(text_field("companyName"))} AS company,
    {strip(f"coalesce(nullif({text_field('applicationLink')}, ''), {text_field('guid')})")} AS url,
    if(json_array_length(element, '$.locationRestrictions') > 0, {_comma_join("locationRestrictions[*]")}, 'Worldwide')
        AS location,
    if(TRY_CAST((element ->> 'minSalary') AS DOUBLE) <> 0 AND TRY_CAST((element ->> 'maxSalary') AS DOUBLE) <> 0,
        (element ->> 'minSalary') || '-' || (element ->> 'maxSalary') || ' '
            || coalesce({text_field("currency")}, 'USD'),
        '') AS salary_raw,
    {_comma_join("categories[*]")} AS skills_raw, {_text_field_or_empty("description")} AS description,
    {_text_field_or_empty("employmentType")} AS employment_type, true AS is_remote""",
)

_ALL_CATEGORIES = _postings_sql(
    "remotive",
    f"""{strip(text_field("title"))} AS title, {strip(text_field("company_name"))} AS company,
    {strip(text_field("url"))} AS url, {_text_field_or_empty("candidate_required_location")} AS location,
    {_text_field_or_empty("salary")} AS salary_raw, {_comma_join("tags[*]")} AS skills_raw, {_text_field_or_empty("description")} AS description,
    true AS is_remote""",
)
REMOTIVE_POSTINGS = f"""
    (FROM {_ALL_CATEGORIES} WHERE feed_key IN ('data', 'software-development', 'devops', 'engineering'))"""

WFHNG_POSTINGS = _postings_sql(
    "wfhng",
    f"""{sql.inline_text(strip(text_field("title.rendered")))} AS title, 'unknown' AS company,
    coalesce(nullif({text_field("metas._job_apply_url")}, ''), {text_field("link")}) AS url,
    'Remote (Africa friendly)' AS location, {_text_field_or_empty("metas._job_salary")} AS salary_raw,
    {_comma_join("metas._job_category.*")} AS skills_raw, {sql.visible_text(text_field("content.rendered"))} AS description,
    true AS is_remote""",
)

_PAGINATED_POSTINGS = (
    f"(FROM {HIMALAYAS_POSTINGS} UNION ALL BY NAME FROM {WFHNG_POSTINGS})"
)

VALID_DETAILS = f"""(
    SELECT DISTINCT detail_seq, run_at, feed_key, job_id, fetched_at, {text_field("content", VALID_BODY)} AS description
    FROM job_details WHERE status < 400 AND job_id <> '0' AND description <> '')"""

_DETAILED_POSTINGS = f"""(
    SELECT p.*, d.description
    FROM {GREENHOUSE_POSTINGS} p LEFT JOIN (
        FROM {VALID_DETAILS} QUALIFY row_number() OVER (PARTITION BY run_at, feed_key, job_id ORDER BY detail_seq) = 1
    ) d USING (run_at, feed_key, job_id))"""


def _deduplicate_by_url(relation: str) -> str:
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY run_at, source, url) AS copies FROM {relation}
        QUALIFY row_number() OVER (PARTITION BY run_at, source, url ORDER BY page_seq, position) = 1)"""


_BOARD_COLUMNS = "page_seq, position, run_at, feed_key, job_id, title, company, url, location, is_remote, posted_at"
_TEXT_COLUMNS = "title, company, url, location, salary_raw, skills_raw, description"

EXPLODE_FEED_PAGES = f"""
    SELECT page_seq, position, run_at, source, feed_key, element IS NOT NULL AS is_object,
        {text_field("title")} AS title, CAST(element AS VARCHAR) AS element
    FROM {_ELEMENTS}"""

PAGE_CUTOFF = f"""
    WITH walked AS (SELECT * FROM {_PAGES} WHERE source IN ('himalayas', 'wfhng'))
    SELECT page_seq, run_at, source, feed_key, page_no, CASE
        WHEN page_no > if(source = 'himalayas', 30, 50) THEN 'over_limit'
        WHEN page_no - 1 > (
            SELECT count(DISTINCT e.page_no) FROM walked e
            WHERE e.run_at = p.run_at AND e.source = p.source AND e.feed_key = p.feed_key
                AND e.page_no BETWEEN 1 AND p.page_no - 1 AND len(e.elements) > 0
        ) THEN 'after_stop'
        WHEN elements IS NULL THEN 'failed' WHEN len(elements) = 0 THEN 'empty' ELSE 'kept' END AS verdict
    FROM walked p"""

FEED_HEALTH = f"""
    SELECT run_at, source, count(*) AS responses, {count_where("status IS NULL OR status >= 400")} AS failed,
        {count_where("status < 400 AND size IS NULL")} AS broken, {count_where("size = 0")} AS empty,
        {count_where("size > 0")} AS with_postings, CAST(coalesce(sum(size), 0) AS BIGINT) AS elements,
        count(DISTINCT (feed_key, page_no)) AS requests,
        count(DISTINCT (feed_key, page_no)) FILTER (WHERE tries > 1) AS retried,
        count(DISTINCT (feed_key, page_no)) FILTER (WHERE sound = 0) AS lost
    FROM (
        SELECT run_at, source, feed_key, page_no, status, len(elements) AS size,
            count(*) OVER request AS tries, count(elements) OVER request AS sound
        FROM {_PAGES} WINDOW request AS (PARTITION BY run_at, source, feed_key, page_no)
    )
    GROUP BY run_at, source"""

POSTED_TIMESTAMPS = f"SELECT page_seq, position, source, posted_at FROM {_OBJECTS}"

NORMALIZE_GREENHOUSE = f"SELECT {_BOARD_COLUMNS} FROM {GREENHOUSE_POSTINGS}"

NORMALIZE_HIMALAYAS = f"""
    SELECT page_seq, position, run_at, {_TEXT_COLUMNS}, employment_type, posted_at, is_remote
    FROM {HIMALAYAS_POSTINGS}"""

NORMALIZE_REMOTIVE = f"""
    SELECT page_seq, position, run_at, feed_key, {_TEXT_COLUMNS}, posted_at, is_remote FROM {_ALL_CATEGORIES}"""

NORMALIZE_WFHNG = f"SELECT page_seq, position, run_at, {_TEXT_COLUMNS}, posted_at, is_remote FROM {WFHNG_POSTINGS}"

WATCHED_BOARDS = """
    SELECT DISTINCT page_seq, run_at, feed_key, status
    FROM feed_pages WHERE source = 'greenhouse' AND feed_key IN (SELECT slug FROM watch_list)"""

ATTACH_DETAILS = f"SELECT page_seq, position, run_at, feed_key, job_id, title, description FROM {_DETAILED_POSTINGS}"

DEDUP_BY_URL = f"SELECT run_at, source, url, page_seq, position, title, copies FROM {_deduplicate_by_url(_PAGINATED_POSTINGS)}"

_SCRAPED_BOARD_POSTINGS = f"(FROM {_DETAILED_POSTINGS} WHERE {sql.IS_RELEVANT} AND feed_key IN (SELECT slug FROM watch_list))"

_KEPT_PAGES = f"SELECT page_seq FROM ({PAGE_CUTOFF}) WHERE verdict = 'kept'"
_SCRAPED_PAGED_POSTINGS = _deduplicate_by_url(
    f"(FROM {_PAGINATED_POSTINGS} WHERE {sql.IS_RELEVANT} AND page_seq IN ({_KEPT_PAGES}))"
)

SCRAPE_GREENHOUSE = (
    f"SELECT {_BOARD_COLUMNS}, description FROM {_SCRAPED_BOARD_POSTINGS}"
)

SCRAPE_PAGED_FEEDS = f"""
    SELECT run_at, source, url, page_seq, position, title, company, location, salary_raw, skills_raw, description,
        posted_at, copies
    FROM {_SCRAPED_PAGED_POSTINGS}"""

SCRAPE_REMOTIVE = f"""
    SELECT page_seq, position, run_at, feed_key, {_TEXT_COLUMNS}, posted_at, is_remote
    FROM {REMOTIVE_POSTINGS} WHERE {sql.IS_RELEVANT}"""

UNION_FEEDS = f"""
    SELECT page_seq, position, run_at, source, {_TEXT_COLUMNS}, posted_at, employment_type, is_remote,
        fetched_at AS scraped_at
    FROM (FROM {_SCRAPED_BOARD_POSTINGS} UNION ALL BY NAME FROM {_SCRAPED_PAGED_POSTINGS})"""
