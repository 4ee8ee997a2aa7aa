"""Map each feed's JSON format to the common posting schema.

`parse` takes batch or streaming page rows and returns one row per well-formed posting, with the page's
columns and the posting's `position`. No step requires a shuffle. JSON null is treated as a missing field.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    map_values,
    nullif,
    regexp_extract,
    size,
    struct,
    when,
)

from postingflow import rules
from postingflow.functions.columns import case_when, is_true, with_column_once
from postingflow.functions.html import inline_text, visible_text
from postingflow.functions.payloads import (
    integer_value,
    nonzero_number_text,
    string_value,
)
from postingflow.functions.text import (
    contains_any,
    default_if_empty,
    null_to_empty,
    strip,
    title_case,
)
from postingflow.functions.times import from_epoch_seconds, from_iso
from postingflow.operators.responses import explode_elements


def _parse_epoch_seconds(value: Column) -> Column:
    """Parse Unix epoch seconds from a JSON integer or a string of digits. The number 0 means the date is missing."""
    seconds_from_string = regexp_extract(
        string_value(value), r"\A[0-9]+\z", 0
    ).try_cast("bigint")
    return from_epoch_seconds(
        coalesce(nullif(integer_value(value), lit(0)), seconds_from_string)
    )


class _FeedFormat(NamedTuple):
    """A feed's DDL schema and timestamp parser. Fields are read as variants where their JSON type matters."""

    fields: str
    date_field: str
    posted_at: Callable[[Column], Column]


_FEED_FORMATS = {
    "greenhouse": _FeedFormat(
        "id string, title variant, absolute_url variant, company_name string, location struct<name:string>",
        "updated_at string",
        lambda job: from_iso(job["updated_at"]),
    ),
    "himalayas": _FeedFormat(
        "title variant, companyName variant, applicationLink variant, guid variant, minSalary variant,"
        " maxSalary variant, currency string, locationRestrictions array<string>, categories array<string>,"
        " description string, employmentType string",
        "pubDate variant",
        lambda job: _parse_epoch_seconds(job["pubDate"]),
    ),
    "remotive": _FeedFormat(
        "title variant, company_name variant, url variant, candidate_required_location string, salary string,"
        " tags array<string>, description string",
        "publication_date string",
        lambda job: from_iso(job["publication_date"]),
    ),
    "wfhng": _FeedFormat(
        "title struct<rendered:string>, content struct<rendered:string>, link string,"
        " metas struct<_job_apply_url:string, _job_salary:string, _job_category:string>",
        "date_gmt string",
        lambda job: from_iso(job["date_gmt"], allow_zone=False),
    ),
}


def _with_job_struct(elements: DataFrame, *fields: str) -> DataFrame:
    """Parse each `element` into a `job` struct, which is null if the element is not a JSON object."""
    return with_column_once(
        elements, "job", from_json("element", ", ".join(fields))
    ).drop("element")


def _parse_feed_objects(elements: DataFrame, source: str) -> DataFrame:
    """Parse one feed's elements into a `job` struct and add `posted_at`."""
    feed_format = _FEED_FORMATS[source]
    return _with_job_struct(
        elements, feed_format.fields, feed_format.date_field
    ).withColumn("posted_at", feed_format.posted_at(col("job")))


def _select_posting_columns(
    parsed_elements: DataFrame,
    title: Column,
    company: Column,
    url: Column,
    **columns: Column
) -> DataFrame:
    """Replace the `job` struct with the given posting columns."""
    identity = struct(title.alias("title"), company.alias("company"), url.alias("url"))
    flattened = with_column_once(parsed_elements, "identity", identity).select(
        "*", "identity.*"
    )
    return flattened.withColumns(columns).drop("job", "identity")


def _stripped_string(value: Column) -> Column:
    return strip(string_value(value))


def _comma_join(values: Column) -> Column:
    return null_to_empty(array_join(values, ", "))


def parse_posted_times(pages: DataFrame) -> DataFrame:
    """Parse the UTC posting time of every object in the supported feeds; null if the date cannot be parsed."""
    source = col("source")
    elements = explode_elements(pages.filter(source.isin(*_FEED_FORMATS))).filter(
        col("element").isNotNull()
    )
    parsed_elements = _with_job_struct(
        elements, *(feed_format.date_field for feed_format in _FEED_FORMATS.values())
    )
    posted_at = case_when(
        (source == name, feed_format.posted_at(col("job")))
        for name, feed_format in _FEED_FORMATS.items()
    )
    return parsed_elements.select(
        "page_seq", "position", source, posted_at.alias("posted_at")
    )


def _parse_greenhouse(elements: DataFrame) -> DataFrame:
    """Parse Greenhouse employer board postings. They have no salary, and descriptions require a separate request."""
    job = col("job")
    location = null_to_empty(job["location"]["name"])
    return _select_posting_columns(
        _parse_feed_objects(elements, "greenhouse"),
        title=_stripped_string(job["title"]),
        company=default_if_empty(
            strip(job["company_name"]), title_case(col("feed_key"))
        ),
        url=_stripped_string(job["absolute_url"]),
        job_id=job["id"],
        location=location,
        is_remote=contains_any(lower(location), ["remote"]),
    )


def _parse_himalayas(elements: DataFrame) -> DataFrame:
    """Parse Himalayas remote job postings, formatting the salary range and country restrictions as strings."""
    job = col("job")
    application_link = job["applicationLink"]
    countries = job["locationRestrictions"]
    salary = concat(
        nonzero_number_text(job["minSalary"]),
        lit("-"),
        nonzero_number_text(job["maxSalary"]),
        lit(" "),
        coalesce(job["currency"], lit("USD")),
    )
    return _select_posting_columns(
        _parse_feed_objects(elements, "himalayas"),
        title=_stripped_string(job["title"]),
        company=_stripped_string(job["companyName"]),
        url=_stripped_string(
            when(application_link.try_cast("string") != "", application_link).otherwise(
                job["guid"]
            )
        ),
        location=when(size(countries) > 0, _comma_join(countries)).otherwise(
            "Worldwide"
        ),
        salary_raw=null_to_empty(salary),
        skills_raw=_comma_join(job["categories"]),
        description=null_to_empty(job["description"]),
        employment_type=null_to_empty(job["employmentType"]),
        is_remote=lit(True),
    )


def _parse_remotive(elements: DataFrame) -> DataFrame:
    """Parse postings from the Remotive category feed."""
    job = col("job")
    return _select_posting_columns(
        _parse_feed_objects(elements, "remotive"),
        title=_stripped_string(job["title"]),
        company=_stripped_string(job["company_name"]),
        url=_stripped_string(job["url"]),
        location=null_to_empty(job["candidate_required_location"]),
        salary_raw=null_to_empty(job["salary"]),
        skills_raw=_comma_join(job["tags"]),
        description=null_to_empty(job["description"]),
        is_remote=lit(True),
    )


def _parse_wfhng(elements: DataFrame) -> DataFrame:
    """Parse postings from the regional wfhng board, which has HTML in its titles and provides no employer name."""
    job = col("job")
    metadata = job["metas"]
    return _select_posting_columns(
        _parse_feed_objects(elements, "wfhng"),
        title=inline_text(strip(job["title"]["rendered"])),
        company=lit(rules.UNKNOWN_COMPANY),
        url=default_if_empty(metadata["_job_apply_url"], job["link"]),
        location=lit("Remote (Africa friendly)"),
        salary_raw=null_to_empty(metadata["_job_salary"]),
        skills_raw=_comma_join(
            map_values(from_json(metadata["_job_category"], "map<string,string>"))
        ),
        description=visible_text(job["content"]["rendered"]),
        is_remote=lit(True),
    )


# Maps each feed to its parser. Parsers add the posting columns to every row, even those that fail `has_required_fields`.
FEED_PARSERS = {
    "greenhouse": _parse_greenhouse,
    "himalayas": _parse_himalayas,
    "remotive": _parse_remotive,
    "wfhng": _parse_wfhng,
}


def has_required_fields() -> Column:
    """Check that a `FEED_PARSERS` output row has a title, URL and employer. A Greenhouse board implies its employer."""
    has_employer = (col("company") != "") | (col("source") == "greenhouse")
    return is_true((col("title") != "") & (col("url") != "") & has_employer)


def parse(pages: DataFrame, source: str) -> DataFrame:
    """Parse one feed's pages into postings, dropping rows that lack required fields."""
    return FEED_PARSERS[source](explode_elements(pages, source)).filter(
        has_required_fields()
    )
