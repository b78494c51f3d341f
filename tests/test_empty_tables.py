"""Test that every query handles empty tables. Queries with no equivalent SQL are included in the default run."""

import pytest

from closebook.queries.catalog import QUERIES, equivalent_sql
from tests.build import write_data_dir
from tests.compare import declared_columns, rows


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    "name",
    [
        pytest.param(name, marks=[pytest.mark.sweep] * bool(equivalent_sql(query)))
        for name, query in QUERIES.items()
    ],
)
def test_query_handles_empty_input(spark, empty, name):
    expected = (
        [("security_prices", 0, 0, 0, 0, 0)] if name == "nightly_load_audit" else []
    )
    result = QUERIES[name](spark, empty)
    assert rows(result) == expected and result.dtypes == declared_columns()[name]
