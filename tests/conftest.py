import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import chdir
from functools import cache, partial

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from starcast.queries.catalog import all_queries
from starcast.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Start Spark from a temp directory so that, as on a cluster, workers cannot import this package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("starcast tests", "local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories: three under TEST_DATA_DIR and one generated for the tests."""
    if not (root := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytest.ExitCode.USAGE_ERROR,
        )
    generated_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(generated_dir)
    return {
        "small": f"{root}/sf0.001",
        "medium": f"{root}/sf0.01",
        "odd": f"{root}/odd",
        "awkward": str(generated_dir),
    }


@pytest.fixture(scope="module")
def ahead(request) -> Iterator[Callable]:
    """Provide a wrapper that prefetches the results of a slow function of test parameters.

    Spark jobs on small data are mostly idle, so the calls needed by the module's selected tests run
    concurrently in a thread pool. Each test receives the result or exception of its own call.
    """
    pool = ThreadPoolExecutor(5)

    def prefetch(func: Callable, *param_names: str) -> Callable:
        submit_once = cache(partial(pool.submit, func))
        for test in request.session.items:
            params = test.callspec.params if hasattr(test, "callspec") else {}
            if test.module is request.module and params.keys() >= set(param_names):
                submit_once(*(params[name] for name in param_names))
        return lambda *args: submit_once(*args).result()

    yield prefetch
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def result_of(ahead, spark, folders) -> Callable[[str, str], pa.Table]:
    """Provide a function that returns the result for a query name and dataset name."""
    return ahead(
        lambda name, folder: all_queries()[name](spark, folders[folder]).toArrow(),
        "name",
        "folder",
    )
