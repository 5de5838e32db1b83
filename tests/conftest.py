"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlake.scratch import CHECKPOINT_DIR
from fleetlake.session import build_session, configured
from tests.odd_rows import write_edge_case_export
from tests.support import NO_BROADCAST_CONF, SMALL_SLICES_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The inputs are too small to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The directory containing the sf0.001, sf0.01 and sf0.1 exports."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def export(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_export(spark, tmp_path_factory) -> str:
    """A small export of edge cases: ties, duplicates, nulls and boundary values."""
    export_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_export(export_dir)
    return str(export_dir)


@pytest.fixture(scope="class")
def outcomes(request, check):
    """Futures of the class's ``check`` for each selected ``query``, run concurrently as small jobs are mostly idle."""
    queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(check, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def small_slices(spark):
    with configured(spark, SMALL_SLICES_CONF):
        yield


@pytest.fixture
def no_broadcasts(spark):
    with configured(spark, NO_BROADCAST_CONF):
        yield
