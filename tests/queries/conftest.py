"""Fixtures that run the catalog query identified by each test's name or ``name`` parameter.

Spark scheduling overhead dominates on small tables, so all of a module's queries are submitted to
a thread pool up front and each test waits for its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linkmill.queries.catalog import run_query
from linkmill.storage.workspace import materialize


def query_name(test: pytest.Function) -> str:
    if hasattr(test, "callspec"):
        return test.callspec.params["name"]
    return test.name.removeprefix("test_")


@pytest.fixture(scope="module")
def outputs(tmp_path_factory):
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def started(request, spark, data_dir, outputs):
    def materialize_query(name: str):
        return materialize(run_query(name, spark, data_dir, str(outputs / name)))

    names = [
        query_name(test)
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(materialize_query, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    """Wait for the current test's query and return its result DataFrame."""
    return started[query_name(request.node)].result()


@pytest.fixture
def output(request, outputs) -> str:
    """Return the path where the current test's query writes its table or model."""
    return str(outputs / query_name(request.node))
