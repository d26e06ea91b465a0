import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from simrec.plans.catalog import run_query
from simrec.session import build_session
from simrec.settings import HOT_ROWS, TILE_ROWS
from simrec.sources.store import Store
from tests.made_up_data import make_edge_case_tables
from tests.support import QueryRun, write_data_dir

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "simrec tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The JVM's optimising JIT compiler is not worth its cost for thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with thresholds low enough for small data to hit all hot-key code paths."""
    session = spark.newSession()
    session.conf.set(HOT_ROWS, "150")
    session.conf.set(TILE_ROWS, "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_data(sample_data: str) -> str:
    return f"{sample_data}/sf0.001"


@pytest.fixture(scope="session")
def medium_data(sample_data: str) -> str:
    return f"{sample_data}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def no_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def finished_runs(
    request,
    tmp_path_factory,
    spark,
    cramped_spark,
    small_data,
    medium_data,
    odd_data,
    no_data,
) -> dict[tuple[str, str], Future]:
    """Run all selected tests' queries concurrently; a single query would leave most cores idle."""
    data_dirs = {
        "small": small_data,
        "medium": medium_data,
        "odd": odd_data,
        "empty": no_data,
    }
    output_dir = tmp_path_factory.mktemp("outputs")

    def execute_query(name: str, data: str) -> QueryRun:
        store = Store(
            cramped_spark if data == "odd" else spark,
            str(output_dir / f"{name}-{data}"),
        )
        result_df = run_query(store.spark, name, data_dirs[data], store.path)
        return QueryRun(name, data_dirs[data], store, result_df.toArrow())

    markers = (item.get_closest_marker("runs") for item in request.session.items)
    cases = dict.fromkeys(marker.args for marker in markers if marker)
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        return {case: pool.submit(execute_query, *case) for case in cases}


@pytest.fixture
def run(
    request: pytest.FixtureRequest, finished_runs: dict[tuple[str, str], Future]
) -> QueryRun:
    """Return the result of the query named by the test's `runs` marker."""
    return finished_runs[request.node.get_closest_marker("runs").args].result()


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
