"""The command line: one subcommand per job, for a scheduler or `spark-submit` to call."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from postingflow import schemas
from postingflow.operators import scrapers
from postingflow.operators.dashboard import DEFAULT_FILTERS, Controls
from postingflow.plans import (
    backfill,
    cycle,
    daily,
    enrichment,
    maintenance,
    models,
    reports,
    runs,
    weekly,
)
from postingflow.queries import catalog
from postingflow.rules import (
    DEFAULT_AUDIENCES,
    DEFAULT_RUBRIC,
    LEVELS,
    MATCH_SCORE_THRESHOLD,
    TARGET_TITLES,
    Search,
)
from postingflow.schemas import (
    BOARD_CHECKS,
    COMPANY_SLUGS,
    FEED_PAGES,
    JOB_DETAILS,
    POSTINGS,
    TRUST_RECORDS,
    Table,
)
from postingflow.session import build_session
from postingflow.sources import views
from postingflow.sources.company_lists import load_company_list
from postingflow.sources.rubrics import load_rubric
from postingflow.sources.store import Snapshot, Store
from postingflow.sources.tables import read_optional_table, read_table, stream_table
from postingflow.streaming import postings as posting_streams
from postingflow.streaming import responses as response_streams


@dataclasses.dataclass(frozen=True)
class Call:
    """One invocation: the session, and the inputs and settings that its options name."""

    spark: SparkSession
    options: argparse.Namespace

    @property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @property
    def as_of(self) -> datetime:
        return self.options.as_of or datetime.now(UTC)

    @property
    def search(self) -> Search:
        options = self.options
        rubric = DEFAULT_RUBRIC
        if options.rubric:
            rubric = load_rubric(
                self.spark.read.schema(schemas.ROLE_RUBRICS.ddl()).parquet(
                    options.rubric
                )
            )
        audiences = tuple(
            dataclasses.replace(audience, recipient=options.recipient)
            for audience in DEFAULT_AUDIENCES
            if audience.name in options.audiences
        )
        return Search(
            tuple(options.titles), rubric, audiences, options.min_score
        ).addressed_to(dict(options.address))

    def table(self, table: Table) -> DataFrame:
        return read_table(self.spark, self.options.input, table)

    @property
    def adverts(self) -> DataFrame | None:
        return (
            read_optional_table(self.spark, self.options.input, schemas.JOB_ADVERTS)
            if self.options.input
            else None
        )

    def stream(self, table: Table) -> DataFrame:
        return stream_table(
            self.spark, self.options.input, table, self.options.files_per_batch
        )


FEEDS = {
    scraper.__name__: scraper
    for scraper in (*scrapers.DAILY_SCRAPERS, scrapers.remotive)
}

REPORTS = {
    "run-logs": lambda call: reports.log_run_previews(
        call.table(POSTINGS), call.store, call.search
    ),
    "versions": lambda call: reports.rebuild_version_history(
        call.table(POSTINGS), call.store
    ),
    "sketches": lambda call: reports.write_daily_sketches(
        call.table(POSTINGS), call.store
    ),
}

ENRICHMENTS = {
    "companies": lambda call: enrichment.link_companies(call.store, call.as_of),
    "duplicates": lambda call: enrichment.link_duplicates(call.store, call.as_of),
    "reposts": lambda call: enrichment.mark_reposts(call.store, call.as_of),
    "vacancies": lambda call: enrichment.group_vacancies(call.store),
    "requirements": lambda call: enrichment.populate_requirements(
        call.store, call.search.rubric, call.adverts, call.as_of
    ),
    "resume-match": lambda call: enrichment.match_resume(
        call.store, call.search.rubric, call.as_of
    ),
    "trust": lambda call: enrichment.apply_trust(call.store, call.as_of),
    "pay": lambda call: enrichment.apply_pay(call.store),
}

TRAININGS = {
    "trust": lambda call: enrichment.train_trust(
        call.table(TRUST_RECORDS), call.store, call.as_of
    ),
    "scam-signals": lambda call: enrichment.flag_scams(
        call.table(TRUST_RECORDS), call.store, call.as_of
    ),
    "pay": lambda call: enrichment.train_salary_model(call.store),
}

STREAMS = {
    "ingest": lambda call, every: posting_streams.ingest(
        call.stream(POSTINGS), call.store, call.search, every
    ),
    "alerts": lambda call, every: posting_streams.job_alerts(
        call.stream(POSTINGS), call.store, call.search, every
    ),
    "volume": lambda call, every: posting_streams.source_volume(
        call.stream(POSTINGS), call.store, call.search, every, call.options.max_lateness
    ),
    "spells": lambda call, every: posting_streams.listing_spells(
        call.stream(POSTINGS), call.store, every=every
    ),
    "postings": lambda call, every: response_streams.feed_postings(
        call.stream(FEED_PAGES), call.store, call.search.titles, every
    ),
    "details": lambda call, every: response_streams.attach_details(
        call.stream(FEED_PAGES),
        call.stream(JOB_DETAILS),
        call.store,
        titles=call.search.titles,
        every=every,
        max_lateness=call.options.max_lateness,
        grid=call.options.grid,
    ),
    "boards": lambda call, every: response_streams.board_status(
        call.stream(BOARD_CHECKS), call.store, every
    ),
}


def run_import(call: Call) -> None:
    """Copy exported raw_jobs and jobs tables into the store."""
    maintenance.import_tables(call.options.input, call.store)


def run_daily(call: Call) -> None:
    """Scrape the landed responses, load, clean and score them, write the digests and publish the models."""
    options = call.options
    feeds = [FEEDS[name] for name in options.feeds]
    chosen = {
        name: getattr(options, name)
        for name in ("since", "watch_list", "database", "run_id", "only_new")
    }
    counts = daily.run(
        options.input, call.store, options.as_of, call.search, feeds, **chosen
    )
    print(json.dumps(counts))


def run_cycle(call: Call) -> None:
    """Run the weekly job and then the daily job, on the earlier watch list if the refresh fails."""
    options = call.options
    counts = cycle.run_weekly_cycle(
        options.input,
        call.store,
        options.as_of,
        call.search,
        options.database,
        options.only_new,
    )
    print(json.dumps(counts))


def run_resume(call: Call) -> None:
    """Finish a daily run that stopped after its load."""
    with runs.logged(call.store, "resume", started_at=call.as_of) as run:
        counts = daily.resume(
            call.store, run.started_at, call.search, call.options.database
        ).counts
    print(json.dumps(counts))


def run_backfill(call: Call) -> None:
    """Apply the runs of parsed postings, up to --as-of, that the store has not completed."""
    with runs.logged(call.store, "backfill") as run:
        counts = backfill.backfill_runs(
            call.table(POSTINGS), call.store, call.options.as_of, call.search, run
        )
    print(json.dumps(counts))


def run_weekly(call: Call) -> None:
    """Verify the candidate boards and replace the watch list."""
    listed = call.options.candidates
    with runs.logged(call.store, "weekly"):
        slugs = (
            load_company_list(call.spark, listed, COMPANY_SLUGS)
            if listed
            else call.table(COMPANY_SLUGS)
        )
        weekly.refresh_board_lists(
            slugs, call.table(BOARD_CHECKS), call.store, call.search.titles
        )


def run_dashboard(call: Call) -> None:
    """Write the dashboard's figures and job cards."""
    options, search = call.options, call.search
    controls = Controls(
        min_score=search.min_score,
        levels=tuple(options.levels),
        beginner_only=options.beginner_only,
        unrestricted_only=options.unrestricted_only,
        audiences=search.audiences,
    )
    reports.refresh_dashboard(call.store, controls, search.rubric)


def run_trends(call: Call) -> None:
    """Store the day's snapshot of skill demand."""
    reports.snapshot_trends(call.store, call.as_of.date(), call.search.rubric)


def run_report(call: Call) -> None:
    """Update one of the reporting tables that are made from parsed postings."""
    REPORTS[call.options.name](call)


def run_enrich(call: Call) -> None:
    """Fill further columns of the stored jobs; 'trust' and 'pay' use the saved models."""
    ENRICHMENTS[call.options.name](call)


def run_enrich_all(call: Call) -> None:
    """Fill all company, duplicate, requirement, trust and match columns in one commit."""
    resumes = read_optional_table(call.spark, call.options.input, schemas.RESUMES)
    chosen = call.options.resume_id
    own = (
        resumes.orderBy("resume_id").limit(1)
        if chosen is None
        else resumes.filter(resumes["resume_id"] == chosen)
    )
    enrichment.enrich_all(
        call.store,
        own,
        call.as_of,
        call.table(TRUST_RECORDS),
        call.adverts,
        call.search.rubric,
    )


def run_train(call: Call) -> None:
    """Learn a model and apply it to all stored jobs."""
    TRAININGS[call.options.name](call)


def run_rescore(call: Call) -> None:
    """Rescore the stored jobs after a rubric change."""
    maintenance.rescore(call.store, call.as_of, call.search)


def run_expire(call: Call) -> None:
    """Deactivate the jobs that no feed lists any more."""
    maintenance.expire(
        call.table(POSTINGS), call.store, call.as_of, timedelta(days=call.options.days)
    )


def run_upkeep(call: Call) -> None:
    """Catch up on missed runs of parsed postings, rescore the stored jobs and deactivate the stale ones."""
    as_of = call.as_of
    stale_after = timedelta(days=call.options.days)
    with runs.logged(call.store, "upkeep", started_at=as_of) as run:
        counts = maintenance.run_maintenance(
            call.table(POSTINGS),
            call.store,
            as_of,
            call.search,
            stale_after,
            logged_as=run,
        )
    print(json.dumps(counts))


def run_publish(call: Call) -> None:
    """Publish the views stg_jobs and fct_active_jobs, which from then on follow every change to the jobs."""
    models.publish(call.store, call.search.min_score, call.options.database)


def run_withdraw(call: Call) -> None:
    """Stop renewing the published views."""
    models.withdraw(call.store)


def run_compact(call: Call) -> None:
    """Fold each stored table's changes into one folder, and list the folders that are no longer needed."""
    print(json.dumps(maintenance.compact(call.store)))


def run_stream(call: Call) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    STREAMS[call.options.name](call, call.options.every).awaitTermination()


def _write_or_show(call: Call, rows: DataFrame) -> None:
    if call.options.output:
        rows.write.save(call.options.output, call.options.format)
    else:
        rows.show(truncate=60)


def _read_stored_table(snapshot: Snapshot, table: Table) -> DataFrame:
    return (
        reports.read_run_log(snapshot)
        if table is schemas.RUN_LOGS
        else snapshot.read(table)
    )


def run_export(call: Call) -> None:
    """Show a stored table, or write it to a new folder."""
    _write_or_show(
        call,
        _read_stored_table(
            call.store.snapshot(), schemas.STORED_TABLES[call.options.name]
        ),
    )


def run_sql(call: Call) -> None:
    """Run a SQL query over the stored tables and the views stg_jobs, fct_active_jobs and vetted_jobs."""
    snapshot = call.store.snapshot()
    for table in {
        *filter(snapshot.has, schemas.STORED_TABLES.values()),
        schemas.RUN_LOGS,
    }:
        _read_stored_table(snapshot, table).createOrReplaceTempView(table.name)
    views.create_temp_views(
        snapshot.read(schemas.JOBS), views.get_mart_threshold(snapshot)
    )
    enrichment.vetted_jobs(snapshot).createOrReplaceTempView("vetted_jobs")
    _write_or_show(call, call.spark.sql(call.options.statement))


def run_query(call: Call) -> None:
    """Show a query's result over a folder of tables, or write it to a new folder."""
    query = catalog()[call.options.name]
    given = {"as_of": call.as_of, "country": call.options.country}
    taken = inspect.signature(query).parameters
    settings = {name: value for name, value in given.items() if value and name in taken}
    _write_or_show(call, query(call.spark, call.options.input, **settings))


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def build_parser() -> argparse.ArgumentParser:
    """A subcommand per `run_*` function, whose docstring is its help text."""
    reads, stores, clock, search, scrapes, publishes, delivers = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    reads.add_argument(
        "--input", required=True, help="folder with one <table>.parquet per input table"
    )
    stores.add_argument(
        "--store", required=True, help="root folder of the stored tables"
    )
    clock.add_argument(
        "--as-of",
        type=_utc_time,
        help="the run's time in ISO 8601; UTC unless it names an offset",
    )
    audiences = [audience.name for audience in DEFAULT_AUDIENCES]
    search.add_argument(
        "--titles",
        nargs="+",
        default=TARGET_TITLES,
        help="phrases that make a title relevant",
    )
    search.add_argument(
        "--rubric",
        help="Parquet table of roles and skills to use instead of the default rubric",
    )
    search.add_argument(
        "--audiences",
        nargs="+",
        choices=audiences,
        default=audiences,
        help="who gets a digest",
    )
    search.add_argument(
        "--recipient", default="reader", help="the name that digests greet"
    )
    search.add_argument(
        "--address",
        nargs=2,
        action="append",
        default=[],
        metavar=("AUDIENCE", "NAME"),
        help="one audience's recipient",
    )
    scrapes.add_argument(
        "--only-new",
        action="store_true",
        help="skip runs that were read and have not grown since",
    )
    publishes.add_argument(
        "--database", help="catalog database for the views stg_jobs and fct_active_jobs"
    )
    search.add_argument(
        "--min-score",
        type=float,
        default=MATCH_SCORE_THRESHOLD,
        help="lowest score worth showing",
    )
    delivers.add_argument("--output", help="new folder to write to")
    delivers.add_argument("--format", default="parquet", help="any Spark file format")

    parser = argparse.ArgumentParser(
        prog="postingflow", description="Collect, score and report on job postings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[Call], None], *shared: argparse.ArgumentParser, names=None
    ) -> argparse.ArgumentParser:
        name = job.__name__.removeprefix("run_").replace("_", "-")
        summary = inspect.getdoc(job)
        added = commands.add_parser(
            name, parents=shared, help=summary, description=summary
        )
        added.set_defaults(job=job)
        if names:
            added.add_argument(
                "name", choices=list(names), metavar="name", help=", ".join(names)
            )
        return added

    command(run_import, reads, stores)
    each_day = command(run_daily, reads, stores, clock, search, scrapes, publishes)
    each_day.add_argument(
        "--watch-list", help="JSON list of the boards to read, as lines or as one array"
    )
    each_day.add_argument(
        "--run-id", help="the run's name in pipeline_logs; by default a new one"
    )
    each_day.add_argument(
        "--since", type=_utc_time, help="leave the responses of earlier runs unread"
    )
    each_day.add_argument(
        "--feeds",
        nargs="+",
        choices=list(FEEDS),
        default=[scraper.__name__ for scraper in scrapers.DAILY_SCRAPERS],
    )
    command(run_resume, stores, clock, search, publishes)
    command(run_cycle, reads, stores, clock, search, scrapes, publishes)
    command(run_backfill, reads, stores, clock, search)
    command(run_weekly, reads, stores, search).add_argument(
        "--candidates",
        help="JSON list of slugs to use instead of the company_slugs table",
    )
    dashboard = command(run_dashboard, stores, search)
    dashboard.add_argument(
        "--levels", nargs="*", choices=LEVELS, default=list(DEFAULT_FILTERS.levels)
    )
    dashboard.add_argument("--beginner-only", action="store_true")
    dashboard.add_argument("--unrestricted-only", action="store_true")
    command(run_trends, stores, clock, search)
    command(run_report, reads, stores, search, names=REPORTS)
    command(run_enrich, stores, clock, search, names=ENRICHMENTS).add_argument(
        "--input",
        help="folder with job_adverts.parquet, to read requirements from full adverts",
    )
    command(run_enrich_all, reads, stores, clock, search).add_argument(
        "--resume-id",
        type=int,
        help="the résumé to match; by default that with the lowest id",
    )
    command(run_train, reads, stores, clock, names=TRAININGS)
    command(run_rescore, stores, clock, search)
    command(run_expire, reads, stores, clock).add_argument(
        "--days", type=int, default=30
    )
    command(run_upkeep, reads, stores, clock, search).add_argument(
        "--days", type=int, default=30
    )
    command(run_publish, stores, search, publishes)
    command(run_withdraw, stores)
    command(run_compact, stores)
    stream = command(run_stream, reads, stores, search, names=STREAMS)
    stream.add_argument("--every", help="polling interval, such as '1 minute'")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--max-lateness",
        help="for volume and details: drop rows later than this, such as '5 days'",
    )
    stream.add_argument(
        "--grid",
        type=int,
        default=1,
        help="for details with --max-lateness: salts on each side",
    )
    command(run_export, stores, delivers, names=schemas.STORED_TABLES)
    command(run_sql, stores, delivers).add_argument("statement")
    command(run_query, reads, clock, delivers, names=catalog()).add_argument(
        "--country",
        help="for country_eligibility: the applicant's two-letter country code",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, in the given session or a new one."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("postingflow").setLevel(logging.INFO)
    options.job(Call(spark or build_session(), options))
