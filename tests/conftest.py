import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import recordings
from tickloom.session import build_session

# The tests run many tiny jobs that finish too quickly to benefit from the optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn768m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tickloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
            # A time zone with a fractional-hour offset and DST exposes any use of local time.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


class _LazyRecordings(dict):
    """Resolves the sample dataset path only when a test requests it."""

    def __missing__(self, name: str) -> str:
        return {"sample": os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")}[name]


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each test recording's name to its data directory."""
    return _LazyRecordings(
        awkward=recordings.write(
            tmp_path_factory.mktemp("awkward"), **recordings.generate_edge_case_tables()
        ),
        empty=recordings.write(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    return data_dirs[request.param]
