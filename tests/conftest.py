import os
from pathlib import Path

import pytest

from heatledger.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        "-Duser.timezone=UTC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
        " -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        f" -Dderby.stream.error.file={tmp_dir / 'derby.log'}"
    )
    session = build_session(
        "heatledger tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": java_options,
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.shuffle.partitions": "8",
            # A fractional-hour UTC offset exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            # Generating plan descriptions is a major overhead across thousands of tiny queries.
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory of the realistic telemetry dataset."""
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Path:
    """Write a small edge-case dataset and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def folders(sample_data, awkward_data) -> dict[str, Path]:
    return {"sample": sample_data, "awkward": awkward_data}
