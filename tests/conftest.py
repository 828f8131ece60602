import os
from pathlib import Path

import hypothesis
import pytest

from ridecast.session import create_session
from ridecast.sources.warehouse import Warehouse
from tests.awkward_feeds import generate_edge_case_feeds
from tests.rows import write_feeds

# Each Hypothesis example runs a Spark job, so use a few examples that each cover many cases.
hypothesis.settings.register_profile(
    "spark", max_examples=5, deadline=None, derandomize=True
)
hypothesis.settings.load_profile("spark")

_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=vfork"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        # Results must not depend on the session time zone: use one with its own DST that is neither UTC nor the city's.
        "spark.sql.session.timeZone": "Australia/Adelaide",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Limit JIT compilation, which takes longer than execution on small inputs.
        "spark.driver.extraJavaOptions": f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m {_VFORK_JVM_OPTION}",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # Skip checksum files: Hadoop spawns a chmod process for every local file, including checksums.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    # Retry failed tasks, as a cluster would.
    session = create_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("awkward"), **generate_edge_case_feeds())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
