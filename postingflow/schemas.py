"""Explicit schemas for every table that is read or written. Schemas are never inferred from files."""

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Metadata columns added by the store: whether a row is an insert or an update, and the sequence number of its write.
IS_NEW = "is_new"
WRITE_ORDER = "write_order"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, column types, primary key and defaults for columns that a writer omits."""

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    format: str = "parquet"

    def ddl(self, *names: str) -> str:
        """Return the DDL schema string for the given columns, or for all columns if none are given."""
        return ", ".join(
            f"{name} {self.columns[name]}" for name in names or self.columns
        )

    def cell(self, name: str, available_columns: Collection[str]) -> str:
        """Return SQL that casts a column to its declared type, using its default if not in `available_columns`."""
        default = self.defaults.get(name)
        value = (
            f"`{name}`"
            if name in available_columns
            else "array()" if default == [] else json.dumps(default)
        )
        return f"CAST({value} AS {self.columns[name]}) AS `{name}`"

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast `df` to this schema. Missing columns get their defaults; nulls in existing columns are preserved."""
        available_columns = set(df.columns)
        return df.selectExpr(
            *(self.cell(name, available_columns) for name in self.columns)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return self.conform(spark.range(0).select()).limit(0)


# Landing zone inputs.

FEED_PAGES = Table(
    "feed_pages",
    dict(
        page_seq="bigint",
        run_at="timestamp",
        source="string",
        feed_key="string",
        page_no="int",
        status="int",
        body="string",
        fetched_at="timestamp",
    ),
    key=("page_seq",),
)

JOB_DETAILS = Table(
    "job_details",
    dict(
        detail_seq="bigint",
        run_at="timestamp",
        feed_key="string",
        job_id="string",
        status="int",
        body="string",
        fetched_at="timestamp",
    ),
    key=("detail_seq",),
)

BOARD_CHECKS = Table(
    "board_checks",
    dict(
        check_seq="bigint",
        run_at="timestamp",
        slug="string",
        status="int",
        body="string",
        fetched_at="timestamp",
    ),
    key=("check_seq",),
)

POSTINGS = Table(
    "postings",
    dict(
        ingest_seq="bigint",
        run_at="timestamp",
        source="string",
        title="string",
        company="string",
        url="string",
        location="string",
        salary_raw="string",
        skills_raw="string",
        description="string",
        posted_at="timestamp",
        employment_type="string",
        is_remote="boolean",
        scraped_at="timestamp",
    ),
    key=("ingest_seq",),
)

COMPANY_SLUGS = Table("company_slugs", dict(slug="string"))

WATCH_LIST = Table(
    "watch_list", dict(slug="string", total_jobs="bigint", matching_jobs="bigint")
)

TRUST_RECORDS = Table(
    "trust_records",
    dict(
        id="bigint", job_hash="string", classification="string", scored_at="timestamp"
    ),
    key=("id",),
)

ROLE_RUBRICS = Table(
    "role_rubrics",
    dict(
        role_name="string",
        match_order="int",
        match_keywords="array<string>",
        skills="array<string>",
        priority_skills="array<string>",
    ),
    key=("role_name",),
)

JOB_ADVERTS = Table(
    "job_adverts",
    dict(job_hash="string", id="bigint", description="string"),
    key=("job_hash",),
)

RESUMES = Table(
    "resumes", dict(resume_id="bigint", resume_text="string"), key=("resume_id",)
)

# Stored tables.

RAW_JOBS = Table(
    "raw_jobs",
    dict(
        job_hash="string",
        id="bigint",
        source="string",
        title="string",
        company="string",
        location="string",
        salary_raw="string",
        skills_raw="string",
        description="string",
        url="string",
        posted_at="timestamp",
        scraped_at="timestamp",
        is_processed="boolean",
    ),
    key=("job_hash",),
    defaults=dict(is_processed=False),
)

# Enrichment columns, which the daily run leaves at their defaults.
ENRICHED_JOB_COLUMNS = dict(
    company_id="bigint",
    employment_type="string",
    timezone_requirement="string",
    trust_classification="string",
    original_job_id="bigint",
    rejection_reason="string",
    visa_sponsorship="boolean",
    required_skills="array<string>",
    preferred_skills="array<string>",
    scam_signals="array<string>",
    trust_score="double",
    resume_match_score="double",
    duplicate_confidence="double",
)

JOBS = Table(
    "jobs",
    dict(
        job_hash="string",
        id="bigint",
        raw_job_id="bigint",
        title="string",
        company_name="string",
        location="string",
        is_remote="boolean",
        experience_level="string",
        salary_min="double",
        salary_max="double",
        salary_currency="string",
        ranking_score="double",
        beginner_friendly="boolean",
        is_active="boolean",
        source="string",
        url="string",
        posted_at="timestamp",
        scraped_at="timestamp",
        created_at="timestamp",
        updated_at="timestamp",
        **ENRICHED_JOB_COLUMNS,
    ),
    key=("job_hash",),
    defaults=dict(
        is_remote=False,
        ranking_score=0.0,
        beginner_friendly=False,
        is_active=True,
        visa_sponsorship=False,
        required_skills=[],
        preferred_skills=[],
        scam_signals=[],
        trust_score=0.0,
        resume_match_score=0.0,
        duplicate_confidence=0.0,
    ),
)

# Job columns exposed in reports.
REPORTING_COLUMNS = (
    "job_hash",
    "title",
    "company_name",
    "location",
    "experience_level",
    "source",
    "url",
    "salary_min",
    "salary_max",
    "salary_currency",
    "ranking_score",
    "beginner_friendly",
    "is_remote",
    "posted_at",
    "created_at",
)

# The duplicate links that `original_job_id` is derived from, and the vacancies formed by combining both link types.
CLUSTER_LINKS = Table(
    "cluster_links",
    dict(job_hash="string", original_job_id="bigint"),
    key=("job_hash",),
)

REPOST_LINKS = Table(
    "repost_links",
    dict(**CLUSTER_LINKS.columns, duplicate_confidence="double"),
    key=("job_hash",),
)

VACANCIES = Table("vacancies", dict(id="bigint", vacancy="bigint"), key=("id",))

# The latest label for each classified job.
VERDICTS = Table("verdicts", dict(job_hash="string", label="string"), key=("job_hash",))

COMPANIES = Table(
    "companies",
    dict(
        name="string",
        id="bigint",
        domain="string",
        is_verified="boolean",
        employee_count="string",
        trust_score="double",
        domain_age_days="int",
        linkedin_exists="boolean",
        ats_platform="string",
        scam_flags="array<string>",
        created_at="timestamp",
        updated_at="timestamp",
    ),
    key=("name",),
    defaults=dict(is_verified=False, trust_score=0.0, scam_flags=[]),
)

VERIFIED_BOARDS = Table(
    "verified_boards", COMPANY_SLUGS.columns, key=("slug",), format="json"
)

WATCHED_BOARDS = Table(
    "watched_boards", WATCH_LIST.columns, key=("slug",), format="json"
)

COMPLETED_RUNS = Table("completed_runs", dict(run_at="timestamp"), key=("run_at",))

# High-water mark per fetcher run: how much had landed when an incremental daily run last read it.
LOADED_RUNS = Table(
    "loaded_runs",
    dict(run_at="timestamp", responses="bigint", last_landed_at="timestamp"),
    key=("run_at",),
)

DIGESTS = Table(
    "digests",
    dict(
        digest_date="date",
        audience="string",
        matched="bigint",
        listed="bigint",
        subject="string",
        body="string",
        recipient="string",
        job_hashes="array<string>",
    ),
    key=("digest_date", "audience"),
)

# Append-only record counts by outcome for each load. The run log is aggregated from this table.
LOAD_OUTCOMES = Table(
    "load_outcomes",
    dict(
        load_no="int",
        run_at="timestamp",
        reason="string",
        is_first="boolean",
        rows="bigint",
        is_whole_run="boolean",
    ),
)

PIPELINE_LOGS = Table(
    "pipeline_logs",
    dict(
        run_id="string",
        dag_id="string",
        status="string",
        rows_scraped="bigint",
        rows_loaded="bigint",
        rows_deduplicated="bigint",
        rows_rejected="bigint",
        rejection_reasons="map<string,bigint>",
        error_message="string",
        started_at="timestamp",
        finished_at="timestamp",
    ),
    key=("run_id",),
)

RUN_LOGS = Table(
    "run_logs",
    dict(
        run_at="timestamp",
        rows_scraped="bigint",
        rows_loaded="bigint",
        rows_deduplicated="bigint",
        rows_rejected="bigint",
        rejection_reasons="map<string,bigint>",
        is_loaded="boolean",
    ),
    key=("run_at",),
    defaults=dict(is_loaded=False),
)

TREND_SNAPSHOTS = Table(
    "trend_snapshots",
    dict(
        snapshot_date="date",
        role_type="string",
        skill="string",
        job_count="bigint",
        avg_salary="double",
        remote_count="bigint",
    ),
    key=("snapshot_date", "role_type", "skill"),
)

DASHBOARD_PANELS = Table(
    "dashboard_panels",
    dict(
        role_filter="string",
        panel="string",
        label="string",
        amount="bigint",
        bar_percent="int",
    ),
    key=("role_filter", "panel", "label"),
)

DASHBOARD_CARDS = Table(
    "dashboard_cards",
    dict(
        role_filter="string",
        list_rank="bigint",
        job_hash="string",
        title="string",
        company_name="string",
        location="string",
        url="string",
        score="int",
        featured="boolean",
        tags="string",
        salary_label="string",
    ),
    key=("role_filter", "job_hash"),
)

POSTING_VERSIONS = Table(
    "posting_versions",
    dict(
        job_hash="string",
        version_no="int",
        valid_from="timestamp",
        valid_to="timestamp",
        location="string",
        salary_raw="string",
        description_changed="boolean",
        sightings="bigint",
    ),
    key=("job_hash", "version_no"),
)

DAILY_SKETCHES = Table(
    "daily_sketches",
    dict(
        source="string",
        run_date="date",
        sightings="bigint",
        postings="binary",
        companies="binary",
    ),
    key=("source", "run_date"),
)

SCAM_MARKERS = Table(
    "scam_markers",
    dict(
        kind="string",
        signal="string",
        judged_jobs="bigint",
        scam_jobs="bigint",
        scam_employers="bigint",
        strength="double",
    ),
    key=("kind", "signal"),
)

TRUST_MODEL = Table("trust_model", dict(bucket="int", weight="double"), key=("bucket",))

PAY_MODEL = Table("pay_model", TRUST_MODEL.columns, key=("bucket",))

PAY_ESTIMATES = Table(
    "pay_estimates",
    dict(
        job_hash="string",
        stated_pay="double",
        held_out="boolean",
        estimated_pay="double",
    ),
    key=("job_hash",),
)

# Tables maintained by the streaming jobs.

SEEN_PAGES = Table("seen_pages", dict(page_seq="bigint"), key=("page_seq",))

QUARANTINED_PAGES = Table("quarantined_pages", FEED_PAGES.columns, key=("page_seq",))

FEED_POSTINGS = Table(
    "feed_postings",
    dict(
        page_seq="bigint",
        position="int",
        run_at="timestamp",
        source="string",
        title="string",
        company="string",
        url="string",
        location="string",
        salary_raw="string",
        skills_raw="string",
        description="string",
        posted_at="timestamp",
        employment_type="string",
        is_remote="boolean",
        scraped_at="timestamp",
    ),
    key=("page_seq", "position"),
)

BOARD_POSTINGS = Table(
    "board_postings",
    dict(
        page_seq="bigint",
        position="int",
        run_at="timestamp",
        feed_key="string",
        job_id="string",
        title="string",
        listed_at="timestamp",
    ),
    key=("page_seq", "position"),
)

BOARD_DETAILS = Table(
    "board_details",
    dict(
        detail_seq="bigint",
        run_at="timestamp",
        feed_key="string",
        job_id="string",
        description="string",
        fetched_at="timestamp",
    ),
    key=("detail_seq",),
)

DETAILED_POSTINGS = Table(
    "detailed_postings",
    dict(
        page_seq="bigint",
        position="int",
        detail_seq="bigint",
        run_at="timestamp",
        feed_key="string",
        job_id="string",
        title="string",
        description="string",
    ),
    key=("page_seq", "position", "detail_seq"),
)

JUDGED_POSTINGS = Table("judged_postings", dict(job_hash="string"), key=("job_hash",))

ALERT_OUTBOX = Table(
    "alert_outbox",
    dict(
        audience="string",
        job_hash="string",
        ingest_seq="bigint",
        run_at="timestamp",
        title="string",
        company="string",
        url="string",
        ranking_score="double",
    ),
    key=("audience", "job_hash"),
)

SOURCE_VOLUME = Table(
    "source_volume",
    dict(
        window_start="timestamp",
        source="string",
        sightings="bigint",
        relevant="bigint",
        invalid="bigint",
        no_description="bigint",
        late="bigint",
    ),
    key=("window_start", "source"),
)

LISTING_SPELLS = Table(
    "listing_spells",
    dict(
        job_hash="string",
        spells="array<struct<spell_start:timestamp,last_seen_at:timestamp,sightings:bigint>>",
    ),
    key=("job_hash",),
)

BOARD_RUNS = Table(
    "board_runs",
    dict(run_at="timestamp", slug="string", check_seq="bigint", total_jobs="bigint"),
)

BOARD_STATUS = Table(
    "board_status",
    dict(
        slug="string",
        last_run="timestamp",
        is_live="boolean",
        total_jobs="bigint",
        last_live_run="timestamp",
        dead_runs="bigint",
    ),
    key=("slug",),
)

STORED_TABLES = {
    table.name: table
    for table in (
        RAW_JOBS,
        JOBS,
        COMPANIES,
        VERIFIED_BOARDS,
        WATCHED_BOARDS,
        COMPLETED_RUNS,
        DIGESTS,
        RUN_LOGS,
        TREND_SNAPSHOTS,
        DASHBOARD_PANELS,
        DASHBOARD_CARDS,
        POSTING_VERSIONS,
        DAILY_SKETCHES,
        SCAM_MARKERS,
        TRUST_MODEL,
        PAY_MODEL,
        PAY_ESTIMATES,
        SEEN_PAGES,
        QUARANTINED_PAGES,
        FEED_POSTINGS,
        BOARD_POSTINGS,
        BOARD_DETAILS,
        DETAILED_POSTINGS,
        JUDGED_POSTINGS,
        ALERT_OUTBOX,
        SOURCE_VOLUME,
        LISTING_SPELLS,
        BOARD_RUNS,
        BOARD_STATUS,
        CLUSTER_LINKS,
        REPOST_LINKS,
        VACANCIES,
        VERDICTS,
        LOAD_OUTCOMES,
        PIPELINE_LOGS,
        LOADED_RUNS,
    )
}
