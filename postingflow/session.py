"""Spark session setup and helpers for checkpointing intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from postingflow.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings affect performance, timestamp-based file pruning and disk usage, but never results.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # A single micro-batch overflows the default codegen cache, and isolated sessions do not share generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "postingflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. Master, memory and partition counts come from the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def describe_error(error: BaseException) -> str:
    """Return an error's type and first line. Spark wraps task failures, so JVM errors also include the root cause."""
    if not isinstance(error, Py4JJavaError):
        return f"{type(error).__name__}: {str(error).strip()}".splitlines()[0]
    java_error = root_cause = error.java_exception
    while cause := root_cause.getCause():
        root_cause = cause
    return "; caused by ".join(
        dict.fromkeys(
            exc.toString().splitlines()[0] for exc in (java_error, root_cause)
        )
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode, which falls back to a temporary directory
    that is deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="postingflow-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` so that downstream reads stay consistent even after an executor is lost."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def set_aside(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` as temporary Parquet files, which, unlike `materialize`, allows column pruning.

    The scratch directory created for the files is deleted when the context exits.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.save(path, "parquet")
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        fs, scratch_dir = files.get_filesystem_and_path(spark, path)
        fs.delete(scratch_dir, True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores, and return their results in order.

    Waits for all steps to finish. If any fail, raises the error of the first failed step in argument order.
    """
    get_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def compute_aggregates(df: DataFrame, *aggregates: Column) -> list:
    """Compute global aggregates in a single stage, using observed metrics to avoid a shuffle."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        *(agg.alias(f"total_{index}") for index, agg in enumerate(aggregates)),
    )
    observed_df.write.save(format="noop", mode="append")
    return [observation.get[f"total_{index}"] for index in range(len(aggregates))]


def repartition_if_small(
    rows: DataFrame, key_columns: Sequence[str], scan_df: DataFrame
) -> DataFrame:
    """Repartition `rows` across all cores if `scan_df`, the scan of the text to be parsed, has too few partitions.

    Long text compresses so well that one file split can hold minutes of work. A large table already
    has enough splits and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *key_columns)
        if scan_df.rdd.getNumPartitions() * 2 < parallelism
        else rows
    )
