"""Extract each feed's relevant postings from landed responses."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from postingflow.functions.columns import is_true, with_column_once
from postingflow.functions.labels import is_relevant
from postingflow.functions.payloads import string_value, parse_strict_json
from postingflow.operators import feeds, responses
from postingflow.operators.responses import deduplicate_responses
from postingflow.operators.skew import lookup_join, build_join_prefilter
from postingflow.rules import PAGE_LIMITS, REMOTIVE_CATEGORIES, TARGET_TITLES
from postingflow.schemas import FEED_POSTINGS

# Join key between a detail response and its posting: same run, board and job ID.
DETAIL_KEY = ["run_at", "feed_key", "job_id"]


@dataclass(frozen=True)
class LandingData:
    """Fetched responses and the settings used to filter them. Only Greenhouse needs `details` and `watch_list`."""

    pages: DataFrame
    details: DataFrame | None = None
    watch_list: DataFrame | None = None
    titles: Sequence[str] = TARGET_TITLES
    page_limits: Mapping[str, int] = field(default_factory=PAGE_LIMITS.copy)
    categories: Sequence[str] = REMOTIVE_CATEGORIES

    def since(self, first_run: datetime) -> Self:
        """Return a copy containing only the responses of runs at or after `first_run`."""
        is_in_range = col("run_at") >= first_run
        details = None if self.details is None else self.details.filter(is_in_range)
        return replace(self, pages=self.pages.filter(is_in_range), details=details)

    def runs(self) -> DataFrame:
        """Return the `responses` count and `last_landed_at` per `run_at`, without reading response bodies."""
        response_dfs = [
            df.select("run_at", "fetched_at")
            for df in (self.pages, self.details)
            if df is not None
        ]
        aggregations = count("*").alias("responses"), F.max("fetched_at").alias(
            "last_landed_at"
        )
        return (
            reduce(DataFrame.union, response_dfs).groupBy("run_at").agg(*aggregations)
        )


# To add a feed, write a function of this type that returns page columns, `position` and posting columns.
Scraper = Callable[[LandingData], DataFrame]


def relevant(postings: DataFrame, titles: Sequence[str] = TARGET_TITLES) -> DataFrame:
    """Keep the postings whose title matches one of the target roles."""
    return postings.filter(is_relevant(col("title"), titles))


def filter_by_watch_list(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Keep the Greenhouse rows (pages or postings) whose board slug is on the watch list."""
    slugs = watch_list.select(col("slug").alias("feed_key"))
    return lookup_join(
        df.filter(col("source") == "greenhouse"), slugs, ["feed_key"], "left_semi"
    )


def has_detail_id() -> Column:
    """Check whether a Greenhouse posting has an ID that can be used to request its details."""
    return col("job_id") != "0"


def filter_valid_details(details: DataFrame) -> DataFrame:
    """Keep the successful detail responses with a non-empty `description`, which is left escaped as received."""
    content = parse_strict_json(col("body"), "struct<content:variant>")["content"]
    parsed = with_column_once(
        details.filter(responses.is_successful() & has_detail_id()), "content", content
    )
    valid_details = parsed.withColumn(
        "description", string_value(col("content"))
    ).filter(col("description") != "")
    return valid_details.select("detail_seq", *DETAIL_KEY, "description", "fetched_at")


def attach_details(postings: DataFrame, details: DataFrame) -> DataFrame:
    """Add the `description` from each Greenhouse posting's first valid detail response, or null if there is none."""
    first_details = (
        filter_valid_details(details)
        .groupBy(*DETAIL_KEY)
        .agg(min_by("description", "detail_seq").alias("description"))
    )
    return lookup_join(postings, first_details, DETAIL_KEY, "left")


def deduplicate_by_url(postings: DataFrame) -> DataFrame:
    """Keep the first posting per run, feed and URL, with the number of occurrences in `copies`.

    Listings shift during pagination, so the same posting often appears on two pages. Apply
    `deduplicate_responses` to the input first.
    """
    key_cols = ["run_at", "source", "url"]
    non_key_struct = struct(
        *(name for name in postings.columns if name not in key_cols)
    )
    first_posting = min_by(non_key_struct, struct("page_seq", "position")).alias(
        "first"
    )
    return (
        postings.groupBy(*key_cols)
        .agg(first_posting, count("*").alias("copies"))
        .select(*key_cols, "first.*", "copies")
    )


def greenhouse(landing: LandingData) -> DataFrame:
    """Return relevant postings from the watched Greenhouse boards, with their descriptions.

    If the watch list is small enough to broadcast, other boards are filtered out before parsing.
    """
    slugs = landing.watch_list.select(col("slug").alias("feed_key"))
    postings = relevant(
        feeds.parse(
            build_join_prefilter(slugs, "feed_key")(landing.pages), "greenhouse"
        ),
        landing.titles,
    )
    return attach_details(
        deduplicate_responses(filter_by_watch_list(postings, landing.watch_list)),
        landing.details,
    )


def select_relevant_with_page_rows(
    elements: DataFrame, source: str, titles: Sequence[str]
) -> DataFrame:
    """Parse one feed's elements, keeping relevant postings (flagged `is_wanted`) and a representative row per page."""
    is_wanted = feeds.has_required_fields() & is_relevant(col("title"), titles)
    parsed = feeds.FEED_PARSERS[source](elements).withColumn("is_wanted", is_wanted)
    return parsed.filter(col("is_wanted") | responses.is_page_representative())


def _scrape_paginated_feed(landing: LandingData, source: str) -> DataFrame:
    """Scrape a paginated feed, parsing each body once to both extract postings and detect non-empty pages."""
    pages = landing.pages.filter(responses.is_within_limit(landing.page_limits))
    elements = deduplicate_responses(
        select_relevant_with_page_rows(
            responses.explode_elements(pages, source), source, landing.titles
        )
    )
    return deduplicate_by_url(
        responses.filter_before_stop_page(elements)
        .filter("is_wanted")
        .drop("is_wanted")
    )


def himalayas(landing: LandingData) -> DataFrame:
    """Return relevant postings from the remote job board up to each stop page, deduplicated by URL per run."""
    return _scrape_paginated_feed(landing, "himalayas")


def wfhng(landing: LandingData) -> DataFrame:
    """Return relevant postings from the regional job board up to each stop page, deduplicated by URL per run."""
    return _scrape_paginated_feed(landing, "wfhng")


def is_configured_feed(categories: Sequence[str] = REMOTIVE_CATEGORIES) -> Column:
    """Check whether a page belongs to a known feed and, for Remotive, to one of the `categories`."""
    source = col("source")
    return is_true(
        source.isin(*feeds.FEED_PARSERS)
        & ((source != "remotive") | col("feed_key").isin(*categories))
    )


def remotive(landing: LandingData) -> DataFrame:
    """Return relevant postings from the configured Remotive categories, skipping any whose request failed."""
    pages = landing.pages.filter(is_configured_feed(landing.categories))
    return deduplicate_responses(
        relevant(feeds.parse(pages, "remotive"), landing.titles)
    )


DAILY_SCRAPERS: tuple[Scraper, ...] = (greenhouse, himalayas, wfhng)


def to_common_schema(postings: DataFrame) -> DataFrame:
    """Conform one feed's postings to the schema shared by all feeds, filling missing columns with null."""
    return FEED_POSTINGS.conform(postings.withColumnRenamed("fetched_at", "scraped_at"))


def scrape(
    landing: LandingData, scrapers: Sequence[Scraper] = DAILY_SCRAPERS
) -> DataFrame:
    """Union the postings of all feeds as observations. `ingest_seq` orders them by run, feed, page and position."""
    feed_dfs = (
        to_common_schema(scraper(landing)).withColumn(
            "ingest_seq",
            struct("run_at", lit(index).alias("feed"), "page_seq", "position"),
        )
        for index, scraper in enumerate(scrapers)
    )
    return reduce(DataFrame.unionByName, feed_dfs)
