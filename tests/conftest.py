import os
import time

import pytest

from ferry.plans.inputs import KEY_SETTING
from ferry.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

DATA_DIR = os.environ["TEST_DATA_DIR"]
# Key under which the stored credentials of the test tables were encrypted.
TABLES_KEY = "k7Qm2xVr9Lp4Zt8Wn3Jc6Hs1Fd5Gb0Ya"


def tables(scale: str) -> str:
    return os.path.join(DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("ferry-work")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(work),
        "spark.driver.memory": "4g",
        KEY_SETTING: TABLES_KEY,
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
