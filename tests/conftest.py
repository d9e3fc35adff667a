import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlife.operators import trees
from fleetlife.session import build_session
from tests.awkward_fleet import write_tables
from tests.job_runs import ALL_DATA_FIXTURES, execute

pytest.register_assert_rewrite("tests.compare")

JVM_OPTIONS = "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of sample tables, which have about a hundred units per fleet."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates, gaps and malformed lines."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=ALL_DATA_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def finished_runs(request, spark, tmp_path_factory):
    """Run the jobs needed by this module's selected tests and return their completed futures."""
    tests = [item for item in request.session.items if item.module is request.module]
    cases = dict.fromkeys(
        t.callspec.params["run"] for t in tests if "run" in t.fixturenames
    )
    futures = {}
    with ThreadPoolExecutor(4) as pool:
        for job, data_fixture in cases:
            output = tmp_path_factory.mktemp(job.__name__) / "output"
            data_dir = request.getfixturevalue(data_fixture)
            futures[job, data_fixture] = pool.submit(
                execute, spark, job, data_dir, output
            )
    return futures


@pytest.fixture
def run(request, finished_runs):
    return finished_runs[request.param].result()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that groups span partition boundaries even on small data."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
