"""Tests that each query with a SQL equivalent returns the same rows, on the sample data and on a corrupted copy."""

import pytest

from closebook.queries.catalog import QUERIES, equivalent_sql
from tests.compare import assert_matches_sql
from tests.damage import write_corrupted_copy
from tests.faults import losing_shuffle_output

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
# One query per parser and type of table change. The others run on corrupted data only in the sweep tests.
HIGH_RISK_QUERIES = {
    "nightly_load_marks",
    "load_prices_v1",
    "load_time_series",
    "upsert_bars",
}


@pytest.fixture(scope="module")
def damaged_dir(data_dir, tmp_path_factory):
    return write_corrupted_copy(data_dir, tmp_path_factory.mktemp("damaged"), seed=1)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    assert assert_matches_sql(spark, data_dir, QUERIES[name])


@pytest.mark.parametrize(
    "name",
    [
        (
            name
            if name in HIGH_RISK_QUERIES
            else pytest.param(name, marks=pytest.mark.sweep)
        )
        for name in QUERIES_WITH_SQL
    ],
)
def test_matches_sql_on_corrupted_data(spark, damaged_dir, name):
    assert_matches_sql(spark, damaged_dir, QUERIES[name])


@pytest.mark.parametrize("name", ["nightly_load_marks", "upsert_bars"])
def test_matches_sql_when_shuffle_output_is_lost(spark, data_root, name):
    with losing_shuffle_output(spark, jobs_apart=3) as shuffle_losses:
        assert assert_matches_sql(spark, f"{data_root}/sf0.001", QUERIES[name])
    assert shuffle_losses
