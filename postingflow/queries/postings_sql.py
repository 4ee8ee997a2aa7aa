"""DuckDB reference SQL for the queries in `postings`."""

from postingflow.queries import rules_sql as sql

VALID_POSTINGS = f"""
    SELECT ingest_seq, {sql.REJECTION_REASON} IS NULL AS is_valid, {sql.REJECTION_REASON} AS reason, {sql.STORED_LOCATION} AS location
    FROM postings"""

ENFORCE_WIDTHS = f"SELECT ingest_seq, source, {sql.REJECTION_REASON} AS reason FROM postings WHERE reason LIKE 'long%'"

RELEVANT_TITLES = f"SELECT ingest_seq, source, title, company, url FROM postings WHERE {sql.IS_RELEVANT}"

HASH_POSTINGS = f"SELECT ingest_seq, {sql.JOB_HASH} AS job_hash FROM postings WHERE {sql.HAS_REQUIRED_FIELDS}"

ACCESSIBLE_LOCATIONS = f"""
    SELECT ingest_seq, {sql.classify_location("location")} AS verdict, {sql.is_accessible_location("location")} AS accessible
    FROM postings"""

UNRESTRICTED_FLAG = (
    f"SELECT ingest_seq, {sql.IS_UNRESTRICTED} AS unrestricted FROM postings"
)

VISA_WARNING_FLAG = (
    f"SELECT ingest_seq, {sql.HAS_VISA_WARNING} AS has_warning FROM postings"
)

SALARY_RANGES = f"SELECT ingest_seq, salary_min, salary_max, salary_currency FROM ({sql.with_salary('postings')})"

SALARY_CURRENCY = f"SELECT ingest_seq, salary_currency FROM ({SALARY_RANGES})"

HTML_TO_TEXT = f"SELECT ingest_seq, {sql.visible_text('description')} AS description_text FROM postings"

EXPERIENCE_LEVELS = (
    f"SELECT ingest_seq, {sql.EXPERIENCE_LEVEL} AS experience_level FROM postings"
)

BEGINNER_FRIENDLY = (
    f"SELECT ingest_seq, {sql.IS_BEGINNER_FRIENDLY} AS beginner_friendly FROM postings"
)

ROLE_TYPES = f"SELECT ingest_seq, {sql.ROLE_TYPE} AS role_type FROM postings"

SKILL_SCORES = f"""
    SELECT ingest_seq, role_type, coalesce(array_to_string(skills, ','), '') AS skills, skill_score
    FROM ({sql.with_skills("postings")})"""
