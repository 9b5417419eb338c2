"""Shared fixtures for the Spark session and test data."""

import os
import shutil
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.support import write_parquet_file
from watchfloor import session

# Low thresholds force small test data through the query plans meant for large data.
LARGE_SCALE_CONF = {
    session.HOT_KEY_ROWS.key: 12,
    session.SMALL_INPUT_BYTES.key: 0,
    session.BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

Configure = Callable[[Mapping[str, object]], None]


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.01", help="the folder in TEST_DATA_DIR to query"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_session = (
        # Retry a failed task once, as a cluster would after losing an executor.
        SparkSession.builder.master("local[*,2]")
        .config(map=session.SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        # Use an unusual zone with daylight saving: results must not depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        # Hide the working directory from Python workers, which must run without the package.
        .config("spark.executorEnv.PYTHONSAFEPATH", "1")
        # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    yield spark_session
    spark_session.stop()


@pytest.fixture(scope="session")
def data_dir(pytestconfig: pytest.Config) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{pytestconfig.getoption('tables', 'sf0.01')}"


@pytest.fixture(scope="session")
def sample_dir(data_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Build a data folder from the ``samples`` edge cases and the ``data_dir`` model and rules."""
    folder = tmp_path_factory.mktemp("samples")
    tables = {
        "syslog_lines": samples.generate_syslog_lines(),
        "parsed_logs": samples.generate_parsed_logs(),
        "log_records": samples.records(),
        "feature_rows": samples.feature_rows(),
        "stored_alerts": samples.alerts(),
        "ip_history": samples.HISTORY,
    }
    for name, table_rows in tables.items():
        write_parquet_file(folder / f"{name}.parquet", name, table_rows)
    for name in ("saved_scaler", "saved_forest", "site_rules"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(params=["data_dir", "sample_dir"])
def any_tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Configure]:
    """Override session settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: Mapping[str, object]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_scale(configure: Configure) -> None:
    configure(LARGE_SCALE_CONF)


@pytest.fixture(params=[{}, LARGE_SCALE_CONF], ids=["small", "large"])
def any_scale(request: pytest.FixtureRequest, configure: Configure) -> None:
    configure(request.param)
