"""Validation rules and deduplication keys for postings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, length, sha2, substring, when

from postingflow import rules
from postingflow.functions.columns import case_when
from postingflow.functions.text import fold, is_non_empty, null_to_empty, strip

# Length checks in evaluation order: rejection reason -> (column, maximum length).
_COLUMN_LENGTH_LIMITS = {
    "long_source": ("source", rules.MAX_SOURCE_LENGTH),
    "long_title": ("title", rules.MAX_TEXT_LENGTH),
    "long_company": ("company", rules.MAX_TEXT_LENGTH),
    "long_salary": ("salary_raw", rules.MAX_TEXT_LENGTH),
    "long_url": ("url", rules.MAX_URL_LENGTH),
}


def has_identity() -> Column:
    """Check whether a posting has the title, company and url required for its content hash."""
    return (
        is_non_empty(col("title"))
        & is_non_empty(col("company"))
        & is_non_empty(col("url"))
    )


def content_hash() -> Column:
    """Compute the SHA-256 hash of a posting's normalized title, normalized company and stripped url.

    Feeds provide no stable id, so this is the deduplication key across runs and feeds. The fields
    are concatenated without a separator; changing that would invalidate stored hashes.
    """
    return sha2(
        concat(fold(col("title")), fold(col("company")), strip(col("url"))), 256
    )


def rejection_reason() -> Column:
    """Return the reason a posting fails validation, or null if it is valid."""
    required_checks = [
        (~is_non_empty(col(name)), f"missing_{name}")
        for name in ("title", "company", "url")
    ]
    length_checks = [
        (length(name) > limit, reason)
        for reason, (name, limit) in _COLUMN_LENGTH_LIMITS.items()
    ]
    return case_when(required_checks + length_checks)


def truncate_location(location: Column) -> Column:
    """Truncate the location to the raw table's column length, replacing null with an empty string."""
    return substring(null_to_empty(location), 1, rules.MAX_RAW_LOCATION_LENGTH)


def employer_key(company: Column) -> Column:
    """Return the normalized company name, or null if it is blank or the unknown-company placeholder."""
    normalized = fold(company)
    return when(~normalized.isin("", rules.UNKNOWN_COMPANY), normalized)
