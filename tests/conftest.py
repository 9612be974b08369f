"""Shared fixtures: the Spark session and the sample warehouses."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from adweir.operators.ordered import MIN_SLICE_SETTING
from adweir.session import create_session_builder
from adweir.sources.warehouse import Warehouse
from tests.odd_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a deliberately non-UTC time zone, since no result may depend on it."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "4g",
        # Generated code runs only briefly in tests, so the optimizing JIT isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.artifact.isolation.enabled": "false",
        # Scan the sample tables in multiple slices, and small handwritten inputs in a single slice.
        MIN_SLICE_SETTING: "50",
    }
    session = (
        create_session_builder("tests")
        .master("local[4]")
        .config(map=settings)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples):
    """Return the path to a warehouse with about 10,000 events and all common data errors."""
    return os.path.join(samples, "sf0.01")


@pytest.fixture(scope="session")
def large_dir(samples):
    """Return the path to a warehouse ten times the sample's size, for accuracy tests."""
    return os.path.join(samples, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a synthetic warehouse of edge cases: ties, boundary values, nulls and hot keys."""
    warehouse_dir = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_warehouse(warehouse_dir)
    return warehouse_dir


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case warehouses."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    """Create empty tables for a job to write to."""
    tables = Warehouse.at(spark, str(tmp_path / "warehouse"))
    tables.create_missing()
    return tables


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the queries of a module's selected tests concurrently, as one query leaves cores idle."""

    def run_query(query, warehouse_dir):
        return query(spark, warehouse_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and "result" in test.fixturenames:
            warehouse_dir = request.getfixturevalue(
                f"{test.callspec.params['data_dir']}_dir"
            )
            futures[test] = pool.submit(
                run_query, test.callspec.params["query"], warehouse_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, query, data_dir):
    """Return the result of the test's ``query`` on its ``data_dir`` as an Arrow table."""
    return running_queries[request.node].result()
