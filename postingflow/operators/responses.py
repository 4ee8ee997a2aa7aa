"""Validate and parse landed listing responses, and compute feed health metrics.

A response may land more than once. Deduplication runs after parsing, once each row is reduced to the
columns the job needs, so that full response bodies are never shuffled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    count_if,
    dense_rank,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    when,
)

from postingflow.functions.columns import case_when, is_true, with_column_once
from postingflow.functions.payloads import extract_json_objects, own_title
from postingflow.operators.skew import lookup_join
from postingflow.rules import PAGE_LIMITS

# Identifies a pagination sequence: the consecutive pages that one run fetched for one saved search.
PAGINATION_KEY = ["run_at", "source", "feed_key"]

# This feed returns a top-level JSON array; all others wrap theirs in {"jobs": [...]}.
BARE_ARRAY_FEED = "wfhng"


def is_successful() -> Column:
    """Check whether the request received a response with a non-error HTTP status."""
    return col("status").isNotNull() & (col("status") < 400)


def parse_page_elements(source: str | None = None) -> Column:
    """Parse a page's array of postings. Return null unless the request succeeded and the whole body is valid JSON.

    If all rows come from one feed, pass `source` to keep the other feeds' envelope out of the query plan.
    """
    body = when(is_successful(), col("body"))
    if source:
        return extract_json_objects(body, None if source == BARE_ARRAY_FEED else "jobs")
    is_bare_array = col("source") == BARE_ARRAY_FEED
    return when(is_bare_array, extract_json_objects(body, None)).otherwise(
        extract_json_objects(body, "jobs")
    )


def _filter_by_source(pages: DataFrame, source: str | None) -> DataFrame:
    return pages.filter(col("source") == source) if source else pages


def explode_elements(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Explode the valid pages of one or all feeds into one row per element; `element` is null for non-objects."""
    elements = posexplode(parse_page_elements(source)).alias("position", "element")
    return _filter_by_source(pages, source).select("*", elements).drop("body")


def explode_elements_outer(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Like `explode_elements`, but also emit a row with a null `position` for each page without elements.

    `is_sound` distinguishes empty pages from failed or malformed ones. Only the latter keep their `body`.
    """
    parsed = with_column_once(
        _filter_by_source(pages, source), "elements", parse_page_elements(source)
    )
    is_valid = col("elements").isNotNull()
    validated = parsed.withColumns(
        {"is_sound": is_valid, "body": when(~is_valid, col("body"))}
    )
    return validated.select(
        "*", posexplode_outer("elements").alias("position", "element")
    ).drop("elements")


def is_page_representative() -> Column:
    """Return a predicate that is true for exactly one row per page."""
    return coalesce(col("position"), lit(0)) == 0


def deduplicate_responses(elements: DataFrame) -> DataFrame:
    """Drop duplicate rows from responses that landed more than once."""
    return elements.dropDuplicates(["page_seq", "position"])


def explode_pages(pages: DataFrame) -> DataFrame:
    """Return the deduplicated elements with their titles. A malformed page or element never affects another."""
    return deduplicate_responses(explode_elements(pages)).select(
        "page_seq",
        "position",
        *PAGINATION_KEY,
        col("element").isNotNull().alias("is_object"),
        own_title(col("element")).alias("title"),
        "element",
    )


def count_page_elements(pages: DataFrame, source: str | None = None) -> DataFrame:
    """Return the pages of one or all feeds with an `elements` count instead of the body; null for invalid pages."""
    element_count = array_size(parse_page_elements(source)).alias("elements")
    return _filter_by_source(pages, source).select(
        "page_seq", *PAGINATION_KEY, "page_no", "status", element_count
    )


def _page_limit(limits: Mapping[str, int]) -> Column:
    return case_when(
        (col("source") == source, limit) for source, limit in limits.items()
    ).cast("int")


def is_within_limit(limits: Mapping[str, int] = PAGE_LIMITS) -> Column:
    return ~is_true(col("page_no") > _page_limit(limits))


def filter_before_stop_page(elements: DataFrame) -> DataFrame:
    """Given rows of non-empty pages, keep those before the first gap in each pagination sequence.

    Up to that gap, a page's number equals its dense rank. Pass only deduplicated pages within the page
    limit, which bounds each window partition by the number of results one search can return.
    """
    page_no = col("page_no")
    rank = dense_rank().over(
        Window.partitionBy(*PAGINATION_KEY, page_no > 0).orderBy(page_no)
    )
    return (
        elements.withColumn("page_rank", rank)
        .filter(page_no <= col("page_rank"))
        .drop("page_rank")
    )


def find_stop_pages(
    page_sizes: DataFrame, limits: Mapping[str, int] = PAGE_LIMITS
) -> DataFrame:
    """Return `stop_no` per pagination sequence: the first page number with no non-empty response, or limit + 1.

    A successful retry fills the gap left by a failed request. The collected set of page numbers is
    bounded by the limit, regardless of how many responses the sequence has.
    """
    limit = _page_limit(limits)
    non_empty_pages = collect_set(
        when(col("page_no").between(1, limit) & (col("elements") > 0), col("page_no"))
    )
    stop_no = array_min(array_except(sequence(lit(1), limit + 1), non_empty_pages))
    return page_sizes.groupBy(*PAGINATION_KEY).agg(stop_no.alias("stop_no"))


def cutoff_reason(limits: Mapping[str, int] = PAGE_LIMITS) -> Column:
    """Return why a row is past the end of its pagination sequence, or null. Requires a join with `find_stop_pages`."""
    page_no = col("page_no")
    return when(page_no > _page_limit(limits), "over_limit").when(
        page_no > col("stop_no"), "after_stop"
    )


def classify_pages(
    pages: DataFrame, limits: Mapping[str, int] = PAGE_LIMITS
) -> DataFrame:
    """Classify each response of a paginated feed as 'over_limit', 'after_stop', 'failed', 'empty' or 'kept'."""
    page_sizes = count_page_elements(
        pages.filter(col("source").isin(*limits))
    ).distinct()
    page_outcome = (
        when(col("elements").isNull(), "failed")
        .when(col("elements") == 0, "empty")
        .otherwise("kept")
    )
    return lookup_join(
        page_sizes, find_stop_pages(page_sizes, limits), PAGINATION_KEY
    ).select(
        "page_seq",
        *PAGINATION_KEY,
        "page_no",
        coalesce(cutoff_reason(limits), page_outcome).alias("verdict"),
    )


def feed_health(pages: DataFrame) -> DataFrame:
    """Per run and feed, count responses by outcome and requests that were retried or never got a valid response."""
    element_count = col("elements")
    counts = {
        "responses": F.count("*"),
        "failed": count_if(~is_successful()),
        "broken": count_if(is_successful() & element_count.isNull()),
        "empty": count_if(element_count == 0),
        "with_postings": count_if(element_count > 0),
        "elements": coalesce(F.sum(element_count), lit(0)),
    }
    responses = count_page_elements(pages).distinct()
    requests = responses.groupBy(*PAGINATION_KEY, "page_no").agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return requests.groupBy("run_at", "source").agg(
        *(F.sum(name).alias(name) for name in counts),
        F.count("*").alias("requests"),
        count_if(col("responses") > 1).alias("retried"),
        count_if(col("empty") + col("with_postings") == 0).alias("lost"),
    )
