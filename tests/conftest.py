"""Shared fixtures: a local Spark session and the input datasets for query tests."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadlake.plans.definitions import discover_queries
from roadlake.session import build_session
from tests import awkward
from tests.support import collect_dicts, sample_tables, write_tables

TABLE_SETS = ("sample", "awkward", "empty")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "roadlake-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            # Use a fractional-hour UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # On a few hundred rows, the optimising JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
                f" -Dderby.system.home={tmp_dir}"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=TABLE_SETS)
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def answers(request, spark):
    """Yield result futures keyed by (query name, data directory) for the module's selected tests.

    Query planning dominates the runtime on small tables, so several queries run concurrently.
    """
    queries = discover_queries()

    def run_query(name: str, data_dir: str) -> list[dict]:
        return collect_dicts(queries[name](spark, data_dir))

    cases = [
        (item.callspec.params["name"], f"{item.callspec.params['data_dir']}_dir")
        for item in request.session.items
        if item.module is request.module and "answers" in item.fixturenames
    ]
    cases = [(name, request.getfixturevalue(fixture)) for name, fixture in cases]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
