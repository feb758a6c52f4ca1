"""Shared fixtures: one local session, the test-table folder and scratch output folders."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (sf0.001, sf0.01, sf0.1 or odd)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = REPO + os.pathsep + os.environ.get("PYTHONPATH", "")
    from ledgerscope.session import build_session
    session = build_session("local[4]", "ledgerscope-tests", {
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ckpt-", dir="/tmp"))
    scratch = tempfile.mkdtemp(prefix="tests-", dir="/tmp")
    for key, sub in (("ledgerscope.publish.dir", "published"), ("ledgerscope.state.dir", "state"),
                     ("ledgerscope.stream.dir", "streams")):
        session.conf.set(key, f"{scratch}/{sub}")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="case-", dir="/tmp")


def duckdb_over(base: str):
    """A DuckDB connection with one view per table file under ``base``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    """Comparable form of one value: floats to 10 significant digits, bytes as hex."""
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if hasattr(value, "isoformat") and not isinstance(value, str):
        return str(value)[:19].replace("T", " ")
    if hasattr(value, "as_tuple"):
        return int(value) if value == int(value) else float(value)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(normalise(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))
