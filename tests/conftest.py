import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    import tempfile
    from pingscope.session import build_session
    # Tests run without a cluster, so they name their own checkpoint folder.
    s = build_session(master="local[4]", app_name="pingscope-tests", shuffle_partitions=8,
                      extra={"spark.driver.memory": "4g",
                             "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pingscope-tests-")})
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
