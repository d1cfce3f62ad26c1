"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import os

import pytest

from compare import compare, duckdb_result, rows_of
from quotelake import jobs
from quotelake.reference_sql import reference_sql

QUERIES = sorted(reference_sql())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, tables_dir, name):
    df = getattr(jobs, name)(spark, tables_dir)
    got = rows_of(df.toPandas(), df.columns)
    want = rows_of(duckdb_result(tables_dir, reference_sql()[name]), df.columns)
    assert compare(got, want) == []
