import os

import pytest

from tripgrid.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(sf: str) -> str:
    return os.path.join(DATA_DIR, sf)


@pytest.fixture(scope="session")
def spark():
    session = build_session("tripgrid-tests", master="local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()
