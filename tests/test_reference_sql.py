"""Every job that has reference SQL returns exactly the rows DuckDB computes."""

import os

import pytest

from daybook.plans import jobs
from daybook.sql import oracles
from tests.compare import compare, duck

NAMES = sorted(oracles.all_sql())


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(f"{data_dir}/sf0.01")


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, data_dir, con, name):
    result = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    assert compare(result, con, oracles.all_sql()[name]) == ""


@pytest.mark.parametrize("name", sorted(oracles.WITHOUT_LOAD_TIME))
def test_loads_match_reference_apart_from_load_time(spark, data_dir, con, name):
    result = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    rows = result.drop("insert_dtime")
    assert compare(rows, con, oracles.WITHOUT_LOAD_TIME[name]) == ""
