import datetime as dt
import os
import tempfile
from collections import Counter

import duckdb
import pytest

from veilflow.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("veilflow-tests", master="local[4]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="veilflow-tests-"))
    yield session


@pytest.fixture(scope="session")
def small():
    """The smallest generated tables."""
    return os.path.join(DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(DATA_DIR, "odd")


def norm(value):
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def rows_of(df):
    return Counter(tuple(norm(v) for v in row) for row in df.collect())


def duck_rows(sql, tables_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return Counter(tuple(norm(v) for v in row) for row in con.sql(sql).fetchall())


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()
