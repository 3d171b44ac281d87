import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from truthgauge.session import build_session
    scratch = tempfile.mkdtemp(prefix="truthgauge-tests-")
    session = build_session("local[4]", app="truthgauge-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch + "/ckpt",
                                   "truthgauge.store.dir": scratch + "/store",
                                   "spark.sql.warehouse.dir": scratch + "/warehouse"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path
