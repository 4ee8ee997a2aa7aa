"""Pipeline run logging: one row per run with its status, counts, timestamps and any error message."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from postingflow.operators import funnel
from postingflow.schemas import LOAD_OUTCOMES, PIPELINE_LOGS
from postingflow.session import describe_error
from postingflow.sources.store import Store, WriteConflictError

log = logging.getLogger(__name__)

_MAX_LOG_ATTEMPTS = 5


@dataclass
class RunContext:
    """An active run. The job sets `started_at` once its logical time is known, and `outcomes` once its load commits."""

    dag_id: str
    run_id: str
    started_at: datetime
    outcomes: DataFrame
    _start: float = field(default_factory=time.monotonic)

    def log_row(self, status: str, error: BaseException | None = None) -> DataFrame:
        elapsed = timedelta(seconds=time.monotonic() - self._start)
        return funnel.build_run_logs(self.outcomes, per=()).withColumns(
            {
                "run_id": lit(self.run_id),
                "dag_id": lit(self.dag_id),
                "status": lit(status),
                "error_message": lit(error and describe_error(error)).cast("string"),
                "started_at": lit(self.started_at),
                "finished_at": lit(
                    None if status == "running" else self.started_at + elapsed
                ).cast("timestamp"),
            }
        )


def _write(
    store: Store, run_id: str, row: DataFrame, attempts_left: int = _MAX_LOG_ATTEMPTS
) -> None:
    try:
        with store.transaction() as transaction:
            if (
                transaction.read(PIPELINE_LOGS)
                .filter(col("run_id") == run_id)
                .isEmpty()
            ):
                transaction.append(PIPELINE_LOGS, row)
            else:
                transaction.update(PIPELINE_LOGS, row, row.drop("run_id").columns)
            transaction.fold(PIPELINE_LOGS)
    except WriteConflictError:
        if attempts_left == 1:
            raise
        _write(store, run_id, row, attempts_left - 1)


def _try_log_run(
    store: Store, run: RunContext, status: str, error: BaseException | None = None
) -> None:
    """Log the run's status on a best-effort basis, so a logging failure cannot block the run or mask its error."""
    try:
        _write(store, run.run_id, run.log_row(status, error))
    except Exception:
        log.exception("run %s could not be logged as %s", run.run_id, status)


@contextmanager
def logged_on_failure(
    store: Store,
    dag_id: str,
    run_id: str | None = None,
    started_at: datetime | None = None,
) -> Iterator[RunContext]:
    """Like `logged`, but write a row only on failure. Intended for high-frequency work such as micro-batches."""
    empty_outcomes = LOAD_OUTCOMES.empty(store.spark)
    run = RunContext(
        dag_id,
        run_id or uuid.uuid4().hex,
        started_at or datetime.now(UTC),
        empty_outcomes,
    )
    try:
        yield run
    except (Exception, KeyboardInterrupt, SystemExit) as error:
        _try_log_run(store, run, "failed", error)
        raise


@contextmanager
def logged(
    store: Store,
    dag_id: str,
    run_id: str | None = None,
    started_at: datetime | None = None,
) -> Iterator[RunContext]:
    """Log the enclosed block as one run. Errors are logged and re-raised, even if the log write fails.

    The row has status 'running' and no end time until the block exits, so a killed process still leaves
    a record. Each run gets a unique ID by default, so a rerun preserves the failed run's row.
    A retry with the same `run_id` overwrites it.
    """
    with logged_on_failure(store, dag_id, run_id, started_at) as run:
        _try_log_run(store, run, "running")
        yield run
    _write(store, run.run_id, run.log_row("success"))
