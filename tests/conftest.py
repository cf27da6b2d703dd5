import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from tidewheel.operators.slices import MIN_SLICE_ROWS_SETTING
from tidewheel.session import build_session


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=800m",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        # Results must not depend on the session time zone, so use one with an odd offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_slices(configure):
    """Lower the hot-key threshold so that small inputs exercise the sliced code path."""
    configure({MIN_SLICE_ROWS_SETTING: "1"})


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Run a check concurrently for all selected cases of a parametrized test.

    On small data, Spark spends most of its time in single-threaded query planning, so this makes a
    test over all jobs several times faster. Each case still passes or fails independently.
    """

    def run_concurrently(check):
        if request.node not in finished_cases:
            with ThreadPoolExecutor(max_workers=6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case] = pool.submit(
                            check, **case.callspec.params
                        )
        finished_cases[request.node].result()

    return run_concurrently
