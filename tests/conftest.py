import os
import threading
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dewpoint.session import build_session, get_local_mode_settings
from dewpoint.sources.files import Folder
from tests import samples

MAX_LOSSES = 40


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a session with an unusual UTC offset, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = get_local_mode_settings(cores=4, memory="4g")
    # Test tasks are too short to benefit from the JVM's optimizing JIT compiler.
    java_options = (
        f"{settings['spark.driver.extraJavaOptions']} -XX:TieredStopAtLevel=1 -Xmn1g"
    )
    settings |= {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Fail on codegen compile errors instead of falling back to slow interpreted execution.
        "spark.sql.codegen.fallback": "false",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={temp_dir}",
    }
    session = build_session("dewpoint tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample dataset at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def fleets(data_root, tmp_path_factory) -> dict[str, str]:
    """Map each test dataset's name to its data directory."""
    return {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": samples.write_tables(
            tmp_path_factory.mktemp("awkward"), **samples.awkward()
        ),
        "empty": samples.write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture(params=["plain", "split"])
def both_forms(request, monkeypatch) -> None:
    """Run a test on both the default and the large-input code paths."""
    if request.param == "split":
        samples.force_large_input_path(monkeypatch)


@pytest.fixture
def losses(spark):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output():
        for _ in range(MAX_LOSSES):
            if stop_event.wait(0.3):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_injector = threading.Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
