"""Every job with result SQL returns the same rows as DuckDB running
that SQL over the same stored tables (regular and odd data)."""

import pytest

from compare import assert_same, duck
from conftest import data_dir
from cuadra.plans.sql import result_sql
from jobs import JOBS

SQL = result_sql()


@pytest.fixture(scope="module")
def ducks():
    return {sf: duck(data_dir(sf)) for sf in ("sf0.01", "odd")}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_result_sql(spark, ducks, name, sf):
    assert_same(JOBS[name](spark, data_dir(sf)), ducks[sf], SQL[name])
