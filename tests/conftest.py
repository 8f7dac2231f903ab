import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from tillflow.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.sql.session.timeZone": "UTC",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
