"""Keyword-based labels and flags for titles, locations and descriptions. Results are never null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, when

from postingflow import rules
from postingflow.functions.columns import is_true, matching_labels, let
from postingflow.functions.html import visible_text
from postingflow.functions.text import (
    contains_any,
    first_matching_label,
    null_to_empty,
    strip,
)


def is_relevant(title: Column, titles: Iterable[str] = rules.TARGET_TITLES) -> Column:
    """Check whether the title contains one of the target roles."""
    return contains_any(lower(title), titles)


def location_verdict(location: Column) -> Column:
    """Classify a location as 'blank', 'onsite', 'worldwide', 'remote' or 'other'. On-site phrases take precedence."""
    category = first_matching_label(lower(location), rules.LOCATION_PHRASES, "other")
    return when(strip(null_to_empty(location)) == "", "blank").otherwise(category)


def is_accessible(location: Column) -> Column:
    """Check whether the job can be done remotely. 'Remote - US' qualifies; a country name alone does not."""
    return location_verdict(location).isin(*rules.ACCESSIBLE_LOCATION_CATEGORIES)


def is_unrestricted(location: Column) -> Column:
    """Check whether the location is open to applicants from any country."""
    lower_location = lower(location)
    return is_true(lower_location == "remote") | contains_any(
        lower_location, rules.UNRESTRICTED_PHRASES
    )


def has_warning(description: Column) -> Column:
    """Check whether the description, including markup, mentions visas or on-site work in any context."""
    return contains_any(lower(description), rules.VISA_WARNING_PHRASES)


def experience_level(title: Column) -> Column:
    """Infer the seniority level from the title."""
    return first_matching_label(lower(title), rules.LEVEL_PHRASES, rules.DEFAULT_LEVEL)


def is_beginner_friendly(title: Column, description: Column) -> Column:
    """Check whether the title or the description's visible text contains a beginner-friendly phrase."""
    lower_text = lower(
        concat(null_to_empty(title), lit(" "), visible_text(description))
    )
    return let(lower_text, lambda text: contains_any(text, rules.BEGINNER_PHRASES))


def audiences_of(
    title: Column, audiences: Iterable[rules.Audience] = rules.DEFAULT_AUDIENCES
) -> Column:
    """Return an array of the names of the audiences whose keywords match the title."""
    lower_title = lower(title)
    return matching_labels(
        {
            audience.name: contains_any(lower_title, audience.keywords)
            for audience in audiences
        }
    )
