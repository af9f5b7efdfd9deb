import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers of the local session import the package from here too.
os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from eventtally.session import build_session

    scratch = tempfile.mkdtemp(prefix="eventtally-tests-")
    session = build_session(
        "local[*]", "eventtally-tests", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false",
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.sql.streaming.stateStore.providerClass":
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("eventtally.workDir", os.path.join(scratch, "work"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="eventtally-case-")
