import datetime as dt
import math
import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from stationlens.session import build_session

INPUT_TABLES = (
    "feed_payloads", "capture_runs", "station_listings", "status_listings",
    "earlier_status_loads", "weather_readings", "station_registry", "station_thresholds",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "stationlens-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationlens-ck-"))
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return str(Path(data_root()) / "sf0.001")


@pytest.fixture(scope="session")
def sf_medium():
    return str(Path(data_root()) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return str(Path(data_root()) / "odd")


def normalize(value):
    """Comparable form of a result value from Spark or DuckDB."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


_MARTS: dict[str, str] = {}


def mart_folder(spark, base_dir: str) -> str:
    """The station-health mart of ``base_dir`` as Parquet, for SQL that reports on it."""
    from stationlens.plans import marts

    if base_dir not in _MARTS:
        path = tempfile.mkdtemp(prefix="stationlens-mart-")
        marts.station_health(spark, base_dir).coalesce(1).write.mode("append").parquet(path)
        _MARTS[base_dir] = path
    return _MARTS[base_dir]


def duckdb_rows(base_dir: str, sql: str, spark=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if "station_health" in sql:
        con.execute(f"CREATE VIEW station_health AS SELECT * FROM read_parquet('{mart_folder(spark, base_dir)}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, base_dir: str, sql: str, columns=None):
    """The Spark result and the SQL statement give the same multiset of rows."""
    cols, expected = duckdb_rows(base_dir, sql, df.sparkSession)
    columns = columns or df.columns
    assert list(columns) == list(df.columns) or set(columns) <= set(df.columns)
    got = [tuple(normalize(r[c]) for c in columns) for r in df.collect()]
    idx = [cols.index(c) for c in columns]
    want = [tuple(normalize(r[i]) for i in idx) for r in expected]
    def key(t):
        return tuple((x is None, str(x)) for x in t)

    got.sort(key=key)
    want.sort(key=key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"\n got {g}\nwant {w}"
