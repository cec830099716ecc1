import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def _session_builder():
    from inundata.session import build_session
    return build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = _session_builder()("local[*]", app="inundata-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.inundata.store.dir": str(tmp_path_factory.mktemp("store")),
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")
