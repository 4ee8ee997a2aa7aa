"""Check the exactly comparable columns of the corpus queries against DuckDB SQL, on sample data plus edge cases."""

import random

import duckdb
import pytest

from postingflow.llm import queries, queries_sql
from tests.llm.corpus import (
    documents,
    make_edge_case_records,
    generate_overlapping_texts,
)
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture(scope="module")
def data_dir(spark, data_root, tmp_path_factory):
    sample_dir = str(data_root / "sf0.01")
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *generate_overlapping_texts(random.Random(2), 30, (34, 35, 36)),
        "a b",
        "A\nB",
        "a #\n \n \na #",
        "a " * 6,
    ]
    records = [
        *make_edge_case_records(),
        *(dict(doc_id=-10 - index, text=text) for index, text in enumerate(texts)),
    ]
    docs = queries.read_documents(spark, sample_dir).unionByName(
        documents(spark, records)
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    for table in ("labels", "embeddings"):
        queries.read_input(spark, sample_dir, table).write.parquet(
            str(corpus_dir / f"{table}.parquet")
        )
    return corpus_dir


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.near_duplicates, queries_sql.NEAR_DUPLICATES, id="near_duplicates"
        ),
        pytest.param(
            queries.repeated_windows,
            queries_sql.REPEATED_WINDOWS,
            id="repeated_windows",
        ),
        pytest.param(
            queries.rule_verdicts, queries_sql.BASE_RULE_COUNTS, id="rule_verdicts"
        ),
        pytest.param(
            queries.likelihoods, queries_sql.UNIGRAM_LIKELIHOODS, id="likelihoods"
        ),
        pytest.param(
            queries.source_mixture, queries_sql.SOURCE_TARGETS, id="source_mixture"
        ),
        pytest.param(
            queries.vector_clusters, queries_sql.VECTOR_CLUSTERS, id="vector_clusters"
        ),
        pytest.param(
            queries.filter_interactions,
            queries_sql.FILTER_INTERACTIONS,
            id="filter_interactions",
        ),
    ],
)
def test_query_matches_duckdb_reference(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for table_path in data_dir.iterdir():
            connection.read_parquet(str(table_path / "*.parquet")).create_view(
                table_path.stem
            )
        expected = connection.sql(statement)
        assert_same_rows(
            collect_sorted(query(spark, str(data_dir)), *expected.columns),
            expected.fetchall(),
        )
