"""Weekly cycle: refresh the board watch list, then run the daily job against the same store."""

import logging
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from postingflow.plans import daily, runs, weekly
from postingflow.rules import DEFAULT_SEARCH, Search
from postingflow.schemas import BOARD_CHECKS, COMPANY_SLUGS, WATCHED_BOARDS
from postingflow.sources.store import Store, WriteConflictError
from postingflow.sources.tables import read_table

log = logging.getLogger(__name__)


def run_weekly_cycle(
    input_dir: str,
    store: Store,
    as_of: datetime | None = None,
    search: Search = DEFAULT_SEARCH,
    database: str | None = None,
    only_new: bool = False,
) -> dict[str, int]:
    """Refresh the JSON watch list, run the daily job with it, and return the counts.

    If the refresh fails, the error is logged, `refreshed` is 0 and the daily job falls back to the previous list.
    If no list exists, no boards are read, but the other feeds still run.
    """
    try:
        with runs.logged(store, "weekly", started_at=as_of):
            slugs, checks = (
                read_table(store.spark, input_dir, table)
                for table in (COMPANY_SLUGS, BOARD_CHECKS)
            )
            weekly.refresh_board_lists(slugs, checks, store, search.titles)
        refreshed = 1
    except (PySparkException, Py4JJavaError, WriteConflictError, OSError):
        log.exception("the watch list was not refreshed")
        refreshed = 0
    boards = store.read(WATCHED_BOARDS)
    counts = daily.run(
        input_dir,
        store,
        as_of,
        search,
        watch_list=boards,
        database=database,
        only_new=only_new,
    )
    return {"refreshed": refreshed, **counts}
