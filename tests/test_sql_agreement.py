"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_same_rows, run_sql
from tillcast.queries.catalog import all_queries


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), query.__name__.upper(), None)


@pytest.mark.parametrize(
    "query", [q for q in all_queries().values() if get_reference_sql(q)]
)
def test_query_matches_sql(spark, data_dir, query):
    expected = run_sql(get_reference_sql(query), data_dir)
    result_df = query(spark, data_dir)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
