"""Every analysis with reference SQL returns what the SQL returns, on clean and on odd data."""

import pytest

from dabba import jobs
from dabba.plans.reference import reference_names, reference_sql
from tests.compare import assert_same, duckdb_connection

NAMES = reference_names()


@pytest.fixture(scope="module")
def cons(sf0001, odd):
    return {"sf0001": duckdb_connection(sf0001), "odd": duckdb_connection(odd)}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, cons, sf0001, odd, name, folder):
    data_dir = {"sf0001": sf0001, "odd": odd}[folder]
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, cons[folder], reference_sql(name))
