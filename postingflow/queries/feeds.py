"""Queries that parse raw feed responses from the landing zone into postings."""

from pyspark.sql import DataFrame, SparkSession

from postingflow.operators import feeds, responses, scrapers
from postingflow.operators.responses import deduplicate_responses
from postingflow.plans.daily import read_landing
from postingflow.schemas import FEED_PAGES, JOB_DETAILS, WATCH_LIST
from postingflow.sources.tables import read_table

_PLACE = ("page_seq", "position", "run_at")
_BOARD_COLUMNS = (
    *_PLACE,
    "feed_key",
    "job_id",
    "title",
    "company",
    "url",
    "location",
    "is_remote",
    "posted_at",
)
_TEXT_COLUMNS = (
    "title",
    "company",
    "url",
    "location",
    "salary_raw",
    "skills_raw",
    "description",
)
_CATEGORY_COLUMNS = (*_PLACE, "feed_key", *_TEXT_COLUMNS, "posted_at", "is_remote")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED_PAGES)


def explode_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid response into one row per array element, as a JSON string."""
    return responses.explode_pages(_read_pages(spark, data_dir))


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response of a paginated feed as kept, or with the reason it is excluded."""
    return responses.classify_pages(_read_pages(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed and empty responses, retries and requests that never succeeded, per run and feed."""
    return responses.feed_health(_read_pages(spark, data_dir))


def posted_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each posting's date from its feed-specific format into a UTC timestamp."""
    return deduplicate_responses(feeds.parse_posted_times(_read_pages(spark, data_dir)))


def normalize_greenhouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all Greenhouse postings to the common schema."""
    return deduplicate_responses(
        feeds.parse(_read_pages(spark, data_dir), "greenhouse")
    ).select(*_BOARD_COLUMNS)


def normalize_himalayas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all Himalayas postings to the common schema."""
    postings = deduplicate_responses(
        feeds.parse(_read_pages(spark, data_dir), "himalayas")
    )
    return postings.select(
        *_PLACE, *_TEXT_COLUMNS, "employment_type", "posted_at", "is_remote"
    )


def normalize_remotive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all Remotive postings to the common schema, regardless of category."""
    return deduplicate_responses(
        feeds.parse(_read_pages(spark, data_dir), "remotive")
    ).select(*_CATEGORY_COLUMNS)


def normalize_wfhng(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all postings from the regional wfhng board to the common schema."""
    postings = deduplicate_responses(feeds.parse(_read_pages(spark, data_dir), "wfhng"))
    return postings.select(*_PLACE, *_TEXT_COLUMNS, "posted_at", "is_remote")


def watched_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Greenhouse responses for slugs on the watch list, which are the ones the daily pipeline reads."""
    watched_pages = scrapers.filter_by_watch_list(
        _read_pages(spark, data_dir), read_table(spark, data_dir, WATCH_LIST)
    )
    return watched_pages.select("page_seq", "run_at", "feed_key", "status").distinct()


def attach_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each Greenhouse posting to the description in its detail response, or null if there is none."""
    postings = deduplicate_responses(
        feeds.parse(_read_pages(spark, data_dir), "greenhouse")
    )
    detailed_postings = scrapers.attach_details(
        postings, read_table(spark, data_dir, JOB_DETAILS)
    )
    return detailed_postings.select(
        *_PLACE, "feed_key", "job_id", "title", "description"
    )


def dedup_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each URL per run and paginated feed, with its occurrence count."""
    pages = _read_pages(spark, data_dir)
    postings = feeds.parse(pages, "himalayas").unionByName(
        feeds.parse(pages, "wfhng"), allowMissingColumns=True
    )
    occurrences = postings.select(
        "run_at", "source", "url", "page_seq", "position", "title"
    )
    return scrapers.deduplicate_by_url(responses.deduplicate_responses(occurrences))


def scrape_greenhouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevant postings from Greenhouse boards on the watch list, with their descriptions."""
    return scrapers.greenhouse(read_landing(spark, data_dir)).select(
        *_BOARD_COLUMNS, "description"
    )


def scrape_paged_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relevant paginated-feed postings up to the first failed or empty page, deduplicated by URL per run."""
    landing = scrapers.LandingData(_read_pages(spark, data_dir))
    return (
        scrapers.himalayas(landing)
        .unionByName(scrapers.wfhng(landing), allowMissingColumns=True)
        .select(
            "run_at",
            "source",
            "url",
            "page_seq",
            "position",
            "title",
            "company",
            "location",
            "salary_raw",
            "skills_raw",
            "description",
            "posted_at",
            "copies",
        )
    )


def scrape_remotive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the relevant Remotive postings."""
    return scrapers.remotive(scrapers.LandingData(_read_pages(spark, data_dir))).select(
        *_CATEGORY_COLUMNS
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the postings from the three daily feeds."""
    return scrapers.scrape(read_landing(spark, data_dir)).drop("ingest_seq")
