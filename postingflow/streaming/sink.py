"""Exactly-once delivery of micro-batches into the store."""

import logging
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postingflow.plans import runs
from postingflow.schemas import STORED_TABLES
from postingflow.sources import views
from postingflow.sources.store import Store, Transaction, WriteConflictError

log = logging.getLogger(__name__)

_MAX_CONFLICT_RETRIES = 10


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that runs `process_batch` on each micro-batch in a separate transaction.

    The batch id is committed atomically with the batch's writes, so a batch that Spark replays
    after a restart is skipped. The checkpoint is kept inside the store, under `_streams`.
    The query triggers at the interval `every` or, if that is unset, stops once it has caught up.

    A batch that conflicts with a concurrent job, such as a compaction, is retried on the latest snapshot. Each
    batch also compacts the small directories of the tables it wrote, so that later batches do not slow down.
    A failed batch is logged in `pipeline_logs`, with a `run_id` prefixed by the stream and the batch id.

    Spark does no column pruning for `process_batch`, so `stream` should contain only the required columns.
    """
    stream_key = f"stream_{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            process_batch(transaction, batch)
            for table in transaction.written_tables():
                transaction.fold(STORED_TABLES[table])
            transaction.marks[stream_key] = batch_id

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        last_committed_id = store.snapshot().marks.get(stream_key, -1)
        if batch_id < last_committed_id:
            raise RuntimeError(
                f"the saved progress of stream {name} is behind the store; restore it from a backup"
            )
        if batch_id == last_committed_id:
            # Spark saves the state of stateful operators only if their output is consumed.
            batch.write.format("noop").mode("append").save()
            # The previous attempt may have stopped after the commit but before the views were refreshed.
            views.refresh_views(store.snapshot)
            return
        for _ in range(_MAX_CONFLICT_RETRIES):
            try:
                commit_batch(batch, batch_id)
                return
            except WriteConflictError as conflict:
                log.info(
                    "stream %s applies batch %d again; another job wrote %s",
                    name,
                    batch_id,
                    conflict,
                )
        commit_batch(batch, batch_id)

    def write_batch_with_failure_logging(batch: DataFrame, batch_id: int) -> None:
        with runs.logged_on_failure(
            store, stream_key, f"{stream_key}-{batch_id}-{uuid.uuid4().hex}"
        ):
            write_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch_with_failure_logging)
        .outputMode(output_mode)
        .option("checkpointLocation", posixpath.join(store.root, "_streams", name))
        .trigger(**trigger)
        .start()
    )
