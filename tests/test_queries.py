"""Every query that SQL can state, against its DuckDB statement, on three kinds of data."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from gatesight.queries.catalog import QUERIES, load_all_sql
from gatesight.sources import scratch
from tests.support import force_skew_handling, assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module", params=["sample", "awkward", "eventless"])
def outcomes(request, session, sample_data, awkward_dir, eventless_dir):
    """Both results of each selected query. Small jobs mostly wait, so several run at once."""
    data_dir = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_dir,
        "eventless": eventless_dir,
    }[request.param]

    @scratch.scope()
    def run(name):
        return QUERIES[name](session, data_dir).toArrow(), run_duckdb_query(
            name, data_dir
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [case["name"] for case in cases if case["outcomes"] == request.param]
    slicing = (
        force_skew_handling(session) if request.param == "awkward" else nullcontext()
    )
    with slicing, ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run, name) for name in reversed(selected)}


@pytest.mark.parametrize("name", load_all_sql())
def test_query_equals_its_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())
