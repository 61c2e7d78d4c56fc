"""Check that every batch query with an exact result returns the same rows as its DuckDB reference SQL."""

import pytest

from tests.comparison import assert_same_rows, run_duckdb
from tests.restatements import STREAMING_QUERIES, REFERENCE_SQL

BATCH_QUERIES = [query for query in REFERENCE_SQL if query not in STREAMING_QUERIES]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    expected = run_duckdb(REFERENCE_SQL[query], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(query(spark, data_dir), expected)
