import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from reelrank.session import build_session

    s = build_session(
        "local[4]",
        shuffle_partitions=8,
        app="reelrank-tests",
        **{"spark.ui.showConsoleProgress": "false", "spark.checkpoint.dir": str(tmp_path_factory.mktemp("ckpt"))},
    )
    yield s
    s.stop()
