"""Tests that every deterministic query matches its reference SQL."""

from simrec.plans.catalog import QUERIES, get_reference_sql
from tests.support import assert_tables_equal, run_sql, parametrize_runs

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@parametrize_runs(WITH_SQL, ["small", "odd"])
def test_query_matches_reference_sql(run):
    assert run.table.num_rows > 0
    assert_tables_equal(run.table, run_sql(run.data_dir, get_reference_sql(run.name)))


@parametrize_runs(WITH_SQL, ["empty"])
def test_query_matches_reference_sql_on_empty_input(run):
    assert_tables_equal(run.table, run_sql(run.data_dir, get_reference_sql(run.name)))
