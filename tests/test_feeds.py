"""Tests for parsing raw feed responses from the landing zone into postings."""

from datetime import UTC, datetime

from postingflow.operators import feeds, responses, scrapers
from postingflow.schemas import FEED_PAGES, JOB_DETAILS, WATCH_LIST
from tests.support import day, make_detail, frame, make_page, rows, collect_sorted


def make_board_job(job_id, **fields):
    return {
        "id": job_id,
        "title": "Data Engineer",
        "absolute_url": f"https://boards.example/{job_id}",
        **fields,
    }


def make_remote_job(url, **fields):
    return {
        "title": "Data Engineer",
        "companyName": "Acme",
        "applicationLink": url,
        **fields,
    }


def parse_feed_page(spark, source, elements, *columns, **page_fields):
    pages_df = frame(spark, FEED_PAGES, [make_page(1, source, elements, **page_fields)])
    return collect_sorted(feeds.parse(pages_df, source), "position", *columns)


def test_malformed_elements_and_failed_pages_do_not_affect_others(spark):
    ok_page = make_page(1, "remotive", [None, {"title": 7}, "{}", {"title": " A "}])
    pages = [
        ok_page,
        ok_page,
        make_page(2, "remotive", [{}], status=500),
        make_page(3, "remotive", [{}], status=None),
        make_page(4, "wfhng", [{}], status=304),
    ]
    exploded_df = responses.explode_pages(frame(spark, FEED_PAGES, pages))
    assert collect_sorted(
        exploded_df, "page_seq", "position", "is_object", "title"
    ) == [
        (1, 0, False, None),
        (1, 1, True, None),
        (1, 2, False, None),
        (1, 3, True, " A "),
        (4, 0, True, None),
    ]


def test_parses_greenhouse_postings(spark):
    elements = [
        make_board_job(1, location="Remote", updated_at="2026-07-01"),
        make_board_job(None, company_name=" Acme\u00a0", location={"name": " REMOTE"}),
        make_board_job(3, title=" \t"),
        make_board_job(4, title=17),
        make_board_job(5, absolute_url=None),
    ]
    columns = ("job_id", "company", "location", "is_remote", "posted_at")
    assert parse_feed_page(
        spark, "greenhouse", elements, *columns, feed_key="acme-labs"
    ) == [
        (0, "1", "Acme-Labs", "", False, datetime(2026, 7, 1, tzinfo=UTC)),
        (1, None, "Acme", " REMOTE", True, None),
    ]


def test_parses_himalayas_postings(spark):
    elements = [
        make_remote_job(
            "",
            guid=" g ",
            minSalary=50000,
            maxSalary=70000,
            pubDate=86400,
            categories=["b", "a"],
        ),
        make_remote_job(
            "u",
            minSalary=50000.0,
            maxSalary=12345678.5,
            currency="",
            pubDate="0",
            locationRestrictions=["Peru", "Chad"],
        ),
        make_remote_job(
            None,
            guid="g",
            minSalary=0,
            maxSalary=70000,
            pubDate=0,
            locationRestrictions=[],
            categories=None,
        ),
        make_remote_job("u", minSalary="50000", maxSalary=70000, pubDate=1782896400000),
        make_remote_job(" ", guid="g"),
        make_remote_job("u", companyName=""),
    ]
    columns = ("url", "salary_raw", "location", "skills_raw", "posted_at")
    assert parse_feed_page(spark, "himalayas", elements, *columns) == [
        (
            0,
            "g",
            "50000-70000 USD",
            "Worldwide",
            "b, a",
            datetime(1970, 1, 2, tzinfo=UTC),
        ),
        (
            1,
            "u",
            "50000.0-12345678.5 ",
            "Peru, Chad",
            "",
            datetime(1970, 1, 1, tzinfo=UTC),
        ),
        (2, "g", "", "Worldwide", "", None),
        (3, "u", "", "Worldwide", "", None),
    ]


def test_parses_wfhng_postings(spark):
    title = {"rendered": " <b>Data</b> Engineer &#8211; Remote "}
    elements = [
        {
            "title": title,
            "link": " l ",
            "metas": {"_job_category": [], "_job_apply_url": "", "_job_salary": "40k"},
        },
        {
            "title": title,
            "content": {"rendered": "<p>a</p><p>b</p>"},
            "metas": {"_job_apply_url": "u", "_job_category": {"9": "z", "10": "a"}},
        },
        {"title": {"rendered": "<br>"}, "link": "l"},
        {"title": title, "metas": None},
    ]
    columns = ("title", "url", "salary_raw", "skills_raw", "description")
    assert parse_feed_page(spark, "wfhng", elements, *columns) == [
        (0, "Data Engineer – Remote", " l ", "40k", "", ""),
        (1, "Data Engineer – Remote", "u", "", "z, a", "a b"),
    ]


def test_remotive_parses_all_categories_but_scrapes_only_configured_ones(spark):
    elements = [
        {
            "title": "Data Engineer",
            "company_name": "Acme",
            "url": "u",
            "tags": ["x", "y"],
        },
        {"title": "T", "company_name": " ", "url": "u"},
    ]
    assert parse_feed_page(spark, "remotive", elements, "skills_raw", "salary_raw") == [
        (0, "x, y", "")
    ]
    assert parse_feed_page(spark, "remotive", elements, feed_key="sales") == [(0,)]
    pages_df = frame(
        spark,
        FEED_PAGES,
        [
            make_page(1, "remotive", elements),
            make_page(2, "remotive", elements, feed_key="sales"),
        ],
    )
    assert collect_sorted(
        scrapers.remotive(scrapers.LandingData(pages_df)), "feed_key"
    ) == [("data",)]


def test_pagination_stops_at_first_empty_or_missing_page(spark):
    elements = [make_remote_job("u")]
    cases = [
        (make_page(1, "himalayas", elements, status=503), "failed"),
        (make_page(2, "himalayas", elements), "kept"),
        (make_page(3, "himalayas", [], page_no=2), "empty"),
        (make_page(4, "himalayas", elements, page_no=3), "after_stop"),
        (make_page(5, "himalayas", elements, page_no=4), "over_limit"),
        (
            make_page(
                6, "himalayas", elements, page_no=2, feed_key="first page never landed"
            ),
            "after_stop",
        ),
        (make_page(7, "himalayas", elements, run_at=day(2)), "kept"),
        (make_page(8, "himalayas", [None], run_at=day(2), page_no=2), "kept"),
        (make_page(9, "himalayas", elements, run_at=day(2), page_no=3), "kept"),
    ]
    pages_df = frame(spark, FEED_PAGES, [page for page, _ in cases] * 2)
    classified_df = responses.classify_pages(pages_df, {"himalayas": 3})
    assert collect_sorted(classified_df, "page_seq", "verdict") == [
        (page["page_seq"], verdict) for page, verdict in cases
    ]


def test_himalayas_scraper_keeps_first_relevant_posting_per_url(spark):
    duplicate_page = make_page(
        3,
        "himalayas",
        [make_remote_job("u"), make_remote_job("U"), make_remote_job("u")],
        feed_key="other",
    )
    pages = [
        make_page(1, "himalayas", [make_remote_job("u", title="Chef")]),
        make_page(2, "himalayas", [make_remote_job("u")], page_no=3),
        duplicate_page,
        duplicate_page,
        make_page(4, "himalayas", [make_remote_job("u")], run_at=day(2)),
    ]
    scraped_df = scrapers.himalayas(
        scrapers.LandingData(frame(spark, FEED_PAGES, pages))
    )
    assert collect_sorted(scraped_df, "page_seq", "position", "url", "copies") == [
        (3, 0, "u", 2),
        (3, 1, "U", 1),
        (4, 0, "u", 1),
    ]


def test_greenhouse_scraper_joins_first_valid_detail_from_same_run(spark):
    pages = [
        make_page(
            1,
            "greenhouse",
            [
                make_board_job(1),
                make_board_job(2),
                make_board_job(0),
                make_board_job(None),
            ],
        ),
        make_page(2, "greenhouse", [make_board_job(1)], feed_key="Data"),
    ]
    details = [
        make_detail(1, "1", "failed", status=404),
        make_detail(2, "1", ""),
        make_detail(3, "1", 5),
        make_detail(5, "1", "second"),
        make_detail(4, "1", "&lt;p&gt;"),
        make_detail(4, "1", "&lt;p&gt;"),
        make_detail(6, "2", "other run", run_at=day(2)),
        make_detail(7, "0", "no id"),
    ]
    watch_list = [
        dict(slug="data", total_jobs=count, matching_jobs=1) for count in (1, 2)
    ]
    landing_data = scrapers.LandingData(
        frame(spark, FEED_PAGES, pages),
        frame(spark, JOB_DETAILS, details),
        frame(spark, WATCH_LIST, watch_list),
    )
    assert collect_sorted(
        scrapers.greenhouse(landing_data), "position", "description"
    ) == [(0, "&lt;p&gt;"), (1, None), (2, None), (3, None)]


def test_feed_argument_order_determines_ingest_order(spark):
    pages = [
        make_page(1, "himalayas", [make_remote_job("u")]),
        make_page(
            2,
            "remotive",
            [{"title": "Data Engineer", "company_name": "Acme", "url": "u"}],
        ),
    ]
    scraped_df = scrapers.scrape(
        scrapers.LandingData(frame(spark, FEED_PAGES, pages)),
        [scrapers.remotive, scrapers.himalayas],
    )
    assert rows(scraped_df.orderBy("ingest_seq"), "source", "employment_type") == [
        {"source": "remotive", "employment_type": None},
        {"source": "himalayas", "employment_type": ""},
    ]
