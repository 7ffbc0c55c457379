"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

import pytest

from reelmill.definitions import definition, has_definition
from reelmill.registry import QUERIES
from tests.support import assert_matches_sql

QUERIES_REJECTING_EMPTY_INPUT = {
    "catalog_analysis_job",
    "catalog_cleaning_job",
    "raw_missing_ratio",
    "standard_missing_ratio",
}


@pytest.mark.parametrize("name", [name for name in QUERIES if has_definition(name)])
def test_query_matches_sql_definition(spark, any_dir, empty_dir, name):
    if any_dir == empty_dir and name in QUERIES_REJECTING_EMPTY_INPUT:
        with pytest.raises(ValueError, match="no rows"):
            QUERIES[name](spark, any_dir)
    else:
        assert_matches_sql(QUERIES[name](spark, any_dir), any_dir, definition(name))
