"""Shared fixtures."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from docviews.session import build_session
from tests.support.folders import Dataset, write_folder
from tests.support.odd_catalog import make_edge_case_tables
from tests.support.site import SyncHarness

# "built-odd" and "built-empty" are generated by the tests; any other name is a folder in TEST_DATA_DIR.
# A suffix after "@" selects an entry of PLAN_CONFIGS.
DEFAULT_DATASETS = [
    "sf0.01",
    "built-odd",
    "built-odd@large",
    "built-odd@few-keys",
    "built-empty",
]

# Spark settings that force cluster-scale query plans on small data.
PLAN_CONFIGS = {
    # No broadcast joins or partition coalescing, as in a full load.
    "large": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.shuffle.partitions": "7",
    },
    # Every scan is treated as large while key filters are broadcast and pushed down, as in a normal sync cycle.
    "few-keys": {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"},
}
# Like "large", but every table also qualifies for a pre-join Bloom filter, and documents are compared by digest.
PLAN_CONFIGS["bulky"] = {
    **PLAN_CONFIGS["large"],
    "spark.sql.files.openCostInBytes": "1",
    "spark.sql.files.minPartitionNum": "1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="run the job comparisons on this dataset only (repeatable)",
    )
    parser.addoption(
        "--as-large",
        action="store_true",
        help="plan the compared jobs as if their input were large",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset_name",
            metafunc.config.getoption("dataset", None) or DEFAULT_DATASETS,
        )


def pytest_collection_modifyitems(items):
    """Run the job comparison tests last, so their jobs have time to finish in the background."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[6,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            # A zone far from UTC with daylight saving time exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Thousands of tiny jobs run fastest with a compact heap and fast JIT compilation.
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                f"-Dderby.system.home={base_dir} -XX:+UseParallelGC -Xmn400m -XX:+UseTransparentHugePages "
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+IgnoreUnrecognizedVMOptions"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sessions(spark):
    """Return one session per plan config, plus the default session keyed by the empty string."""
    sessions_by_plan = {plan: spark.newSession() for plan in PLAN_CONFIGS}
    for plan, settings in PLAN_CONFIGS.items():
        for key, value in settings.items():
            sessions_by_plan[plan].conf.set(key, value)
    return {"": spark, **sessions_by_plan}


@pytest.fixture(scope="session")
def cluster_like(sessions):
    return sessions["large"]


@pytest.fixture(scope="session")
def open_dataset(tmp_path_factory):
    @cache
    def open_by_name(name: str) -> Dataset:
        if "@" in name:
            return open_by_name(name.partition("@")[0])
        if name == "built-empty":
            return write_folder(tmp_path_factory.mktemp(name))
        if name.startswith("built-odd"):
            return write_folder(
                tmp_path_factory.mktemp(name), **make_edge_case_tables(seed=name)
            )
        if "TEST_DATA_DIR" not in os.environ:
            pytest.exit(
                f"Set TEST_DATA_DIR to the folder that holds {name}.",
                pytest.ExitCode.USAGE_ERROR,
            )
        return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)

    return open_by_name


@pytest.fixture
def site(spark, tmp_path):
    return SyncHarness(spark, tmp_path)


@pytest.fixture
def dataset(open_dataset, dataset_name):
    return open_dataset(dataset_name)


@pytest.fixture(scope="session", autouse=True)
def started_jobs(request, sessions, open_dataset):
    """Submit the jobs of all selected tests to a thread pool up front, since small jobs mostly wait on scheduling."""
    default_plan = "large" if request.config.getoption("as_large", False) else ""

    def run_job(job, dataset, plan):
        return job(sessions[plan or default_plan], dataset.path).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, name): pool.submit(
            run_job, job, open_dataset(name), name.partition("@")[2]
        )
        for job, name in dict.fromkeys(
            (case["job"], case["dataset_name"]) for case in cases
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, dataset_name):
    """Return the output of the test's ``job`` parameter on its dataset, as an Arrow table."""
    return started_jobs[job, dataset_name].result()
