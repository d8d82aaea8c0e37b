"""Check that every catalogue query with an exact result matches its DuckDB reference SQL."""

from functools import partial

import pytest

from heatledger.plans import estimates
from heatledger.plans.catalogue import QUERIES
from tests.support import (
    assert_same_table,
    run_sql,
    running_ahead,
    get_selected_param_values,
    get_reference_sql,
)

EXACT_QUERIES = [
    name for name, query in QUERIES.items() if query.__module__ != estimates.__name__
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield a future for each selected query and dataset.

    Auto-broadcast is disabled for the edge-case dataset to exercise the plans used for
    very large portfolios.
    """
    sessions = {"sample": spark, "awkward": spark.newSession()}
    sessions["awkward"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name, dataset):
        return QUERIES[name](sessions[dataset], str(folders[dataset])).toArrow()

    cases = get_selected_param_values(request, "name", "data")
    with running_ahead({case: partial(run_query, *case) for case in cases}) as futures:
        yield futures


@pytest.mark.parametrize("name", EXACT_QUERIES)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(results, folders, name, data):
    expected = run_sql(get_reference_sql(QUERIES[name]), folders[data])
    assert expected.num_rows > 0, "the data does not exercise this query"
    assert_same_table(results[name, data].result(), expected)
