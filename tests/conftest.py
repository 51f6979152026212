import os
import tempfile

import duckdb
import pytest

from tributary.session import create_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SF = os.path.join(DATA_ROOT, "sf0.01")
TABLES = ["access_lines", "user_dump", "mails", "trades", "customer_updates", "persons",
          "person_links", "taxi_rides", "car_events", "documents", "telemetry_lines"]


@pytest.fixture(scope="session")
def spark():
    session = create_session("local[4]", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tributary-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return SF


@pytest.fixture(scope="session")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{SF}/{t}.parquet')")
    yield con
