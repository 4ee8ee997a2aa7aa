"""Publish the reporting models `stg_jobs` and `fct_active_jobs` to the current and future sessions."""

from postingflow.rules import MATCH_SCORE_THRESHOLD
from postingflow.sources import views
from postingflow.sources.store import Store


def publish(
    store: Store, min_score: float = MATCH_SCORE_THRESHOLD, database: str | None = None
) -> None:
    """Publish both models as plain Spark SQL views that are refreshed whenever the jobs table changes.

    Any session can create the views by running the store's `models.sql`. If `database` is given, they are also
    registered in that catalog database, in addition to any configured earlier. No job data is read or copied.
    """
    previous_config = store.snapshot().marks.get(views.MARK)
    databases = {
        *(previous_config["databases"] if previous_config else ()),
        database,
    } - {None}
    view_config = views.ViewConfig(min_score, sorted(databases))._asdict()
    if view_config != previous_config:
        with store.transaction() as transaction:
            transaction.marks[views.MARK] = view_config
    views.refresh_views(store.snapshot)


def withdraw(store: Store) -> None:
    """Stop refreshing the views. They stay pinned to the current snapshot of the jobs until dropped."""
    with store.transaction() as transaction:
        transaction.marks[views.MARK] = None
