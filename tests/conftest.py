import os
from concurrent.futures import ThreadPoolExecutor
from itertools import takewhile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from flockwise.plans.catalogue import get_all_jobs
from tests.odd_tables import write_edge_case_tables

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession. Its time zone is far from UTC to expose time-zone-dependent code."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("flockwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, data_root, tmp_path_factory):
    """Provide the standard dataset directory, or a small one with skewed keys, duplicates and extreme values."""
    if request.param != "awkward":
        return str(data_root / request.param)
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", edge_case_dir)
    return str(edge_case_dir)


@pytest.fixture(scope="module")
def start_job(spark):
    """Submit a built-in job once per input directory. Small jobs mostly wait on Spark, so they run concurrently."""
    futures = {}

    def run_job(name, input_dir):
        result = get_all_jobs()[name](spark, input_dir)
        return spark.createDataFrame(result.toArrow(), result.schema)

    def submit_job(name, input_dir):
        if (name, input_dir) not in futures:
            futures[name, input_dir] = pool.submit(run_job, name, input_dir)
        return futures[name, input_dir]

    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def job(request, start_job, data_dir):
    """Return the future for the job given by the test's ``name`` parameter, or by its name without ``test_``.

    Also submits the jobs for the remaining tests in the module.
    """
    tests = request.session.items
    remaining_tests = takewhile(
        lambda test: test.module is request.module, tests[tests.index(request.node) :]
    )
    job_names = [
        test.callspec.params.get("name", test.originalname.removeprefix("test_"))
        for test in remaining_tests
        if "job" in test.fixturenames
    ]
    return [start_job(name, data_dir) for name in job_names][0]
