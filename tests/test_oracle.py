"""Every query with a DuckDB statement beside its code gives the same rows."""

from __future__ import annotations

import os

import pytest

from nestloom.catalog import QUERIES
from tests.conftest import data_root
from tests.oracle import assert_matches_oracle, oracle_names, oracle_sql


@pytest.mark.parametrize("name", oracle_names())
@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_query_matches_duckdb(spark, name, data_set):
    data_dir = os.path.join(data_root(), data_set)
    assert_matches_oracle(QUERIES[name](spark, data_dir), oracle_sql(name), data_dir)


def test_every_statement_names_a_query():
    assert set(oracle_names()) <= set(QUERIES)
