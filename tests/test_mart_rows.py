"""The health mart and its reports on a few hand-written rows."""

import datetime as dt

import pytest

from stationlens import schemas
from stationlens.operators import health, reports

AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
# station: capacity, bikes, docks, disabled bikes, disabled docks, installed; and the expected class and fill ratio
STATIONS = {
    "fine": (20, 10, 10, 0, 0, True, "healthy", 0.5),
    "edge": (20, 3, 17, 1, 0, True, "low_bikes", 0.15),
    "full": (20, 17, 3, 0, 2, True, "low_docks", 0.85),
    "dead": (20, 10, 10, 0, 0, False, "offline", 0.5),
    "both": (0, 0, 0, 5, 0, True, "low_bikes", None),
}


@pytest.fixture(scope="module")
def mart(spark):
    runs = ("r1", "r2", "r3")
    facts = [(r, AT, k, AT, b, 0, x, d, y, up, True, True) for r in runs for k, (_, b, d, x, y, up, _, _) in STATIONS.items()]
    facts.append(("r1", AT, "unknown", AT, 1, 0, 0, 1, 0, True, True, True))  # in no dimension row
    stations = [(k, f"Station {k}", 40.7, -74.0, v[0], "1", "classic", AT, AT) for k, v in STATIONS.items()]
    weather = [("r1", dt.datetime(2026, 1, 1), 40.7, -74.0, 5.0, 0.0, 3.0)]
    return health.station_health(spark.createDataFrame(facts, schemas.STATUS_FACTS), spark.createDataFrame(stations, schemas.STATION_DIM),
                                 spark.createDataFrame(weather, schemas.WEATHER_FACTS), health.Thresholds(3, 3))


def test_classes_ratios_and_weather(mart):
    rows = mart.collect()
    assert len(rows) == 15
    assert {r.station_id: (r.health_status, r.bike_fill_ratio) for r in rows} == {k: v[6:] for k, v in STATIONS.items()}
    assert {(r.run_id, r.temperature_c) for r in rows} == {("r1", 5.0), ("r2", None), ("r3", None)}


def test_attention_order(mart):
    top = health.attention_top(mart.where("run_id = 'r2'"), 3).orderBy("queue_rank").collect()
    assert [(r.queue_rank, r.station_id, r.disabled_assets) for r in top] == [(1, "dead", 0), (2, "both", 5), (3, "edge", 1)]


def test_persistent_constraints(mart):
    rows = reports.persistent_constraints(mart).orderBy("constraint_rank").collect()
    assert [(r.station_name, r.snapshots, r.constrained_share) for r in rows] == [
        *((f"Station {k}", 3, 1.0) for k in ("both", "dead", "edge", "full")), ("Station fine", 3, 0.0)]
