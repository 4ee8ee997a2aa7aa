"""Test that every query expressible in SQL returns the same rows and column types as its DuckDB reference query."""

import importlib
import importlib.util
import json
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from postingflow.queries import catalog
from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import assert_same_rows, run_duckdb_query

QUERIES = catalog()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def normalize_rows(table: pa.Table) -> list[tuple]:
    """Return rows as tuples, with the JSON in the `element` column in canonical form."""
    records = table.to_pylist()
    for record in records:
        if record.get("element"):
            record["element"] = json.dumps(
                json.loads(record["element"]), sort_keys=True
            )
    return [tuple(record.values()) for record in records]


def get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def kind_of_tables(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(kind_of_tables, data_root, tmp_path_factory):
    if kind_of_tables == "sample":
        return data_root / "sf0.01"
    write_tables = write_odd_tables if kind_of_tables == "odd" else write_empty_tables
    return write_tables(data_root / "sf0.01", tmp_path_factory.mktemp(kind_of_tables))


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query. Small Spark jobs are latency-bound, so they run concurrently."""
    selected_queries = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    )

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, str(data_dir)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, kind_of_tables, data_dir, name):
    actual = results[name].result()
    expected = run_duckdb_query(get_reference_sql(name), data_dir)
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(normalize_rows(actual), normalize_rows(expected))
    assert actual.num_rows > 0 or kind_of_tables == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_runs(results, kind_of_tables, name):
    assert (results[name].result().num_rows == 0) == (kind_of_tables == "empty")


@pytest.mark.parametrize(
    "name", ["fct_active_jobs", "recent_matches", "ingest_postings"]
)
def test_jobs_are_sorted_by_ranking_score_descending(results, name):
    sort_keys = [
        (-row["ranking_score"], row["job_hash"])
        for row in results[name].result().to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)
