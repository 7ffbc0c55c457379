"""Test that corpus queries expressible in SQL match their SQL definitions exactly."""

import pytest

from reelmill.definitions import definition
from reelmill.llm import queries
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query", [queries.nearest_embeddings, queries.benchmark_overlap]
)
def test_query_matches_sql_definition(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, definition(query.__name__))
