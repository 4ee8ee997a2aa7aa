"""The weekly job: verify which employer boards are live and select the daily job's watch list.

It does not depend on the daily job, so a failure in one never blocks the other. If there are no
board checks, the stored lists are left unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postingflow.operators import boards
from postingflow.plans.stages import collect_timestamp
from postingflow.rules import TARGET_TITLES
from postingflow.schemas import VERIFIED_BOARDS, WATCHED_BOARDS
from postingflow.session import materialize
from postingflow.sources.store import Store


def verify_boards(
    company_slugs: DataFrame, board_checks: DataFrame, store: Store
) -> DataFrame:
    """Write the latest run's live boards as JSON, and return the live boards of every run."""
    verified = materialize(
        boards.verified_boards(company_slugs, board_checks).drop("matching_jobs")
    )
    if latest_run_at := collect_timestamp(board_checks, F.max("run_at")):
        with store.transaction() as transaction:
            transaction.replace(
                VERIFIED_BOARDS,
                verified.filter(col("run_at") == latest_run_at).select("slug"),
            )
    return verified


def refresh_board_lists(
    company_slugs: DataFrame,
    board_checks: DataFrame,
    store: Store,
    titles: Sequence[str] = TARGET_TITLES,
) -> DataFrame:
    """Overwrite the verified list and the watch list in one commit, and return every run's ranked watch list."""
    verified = materialize(boards.verified_boards(company_slugs, board_checks, titles))
    ranked = boards.with_list_rank(boards.relevant_boards(verified))
    latest_run_at = collect_timestamp(board_checks, F.max("run_at"))
    is_current = col("run_at") == latest_run_at
    if latest_run_at:
        with store.transaction() as transaction:
            transaction.replace(
                VERIFIED_BOARDS, verified.filter(is_current).select("slug")
            )
            transaction.replace(
                WATCHED_BOARDS,
                ranked.filter(is_current).select(*WATCHED_BOARDS.columns),
            )
    return ranked.withColumn("is_current", is_current)
