"""Operator unit tests on small hand-built rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlens import schemas
from stationlens.operators import dimension, health, reports, validation
from stationlens.operators.health import Thresholds

T0 = dt.datetime(2026, 9, 8, 13, 45, tzinfo=dt.timezone.utc)


def _naive(t: dt.datetime) -> dt.datetime:
    """UTC wall-clock time, as a UTC session returns timestamps."""
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def _status(spark, rows, run_id="r1", at=T0):
    # (station_id, bikes, docks, bikes_disabled, installed, renting, returning)
    data = [(run_id, at, sid, None, b, 0, dis, d, 0, inst, rent, ret)
            for sid, b, d, dis, inst, rent, ret in rows]
    return spark.createDataFrame(data, schemas.STATUS_FACTS)


def _dim(spark, rows):
    # (station_id, name, capacity)
    data = [(sid, name, 40.7, -73.9, cap, "1", "classic", T0, T0) for sid, name, cap in rows]
    return spark.createDataFrame(data, schemas.STATION_DIM)


STATIONS = [("1", "Alder", 20), ("2", "Birch", 20), ("3", "Cedar", 40), ("4", "Elm", 10),
            ("5", "Fir", 0), ("6", "Hazel", None), ("7", "Larch", 10), ("8", "Alder", 20)]
STATUS = [("1", 4, 4, 0, True, True, True), ("2", 3, 17, 0, True, True, True),
          ("3", 23, 3, 14, True, True, True), ("4", 0, 0, 10, True, True, True),
          ("5", 0, 0, 0, False, True, True), ("6", 9, 9, 2, True, False, True),
          ("7", 12, 5, 0, True, True, False), ("8", 10, 10, 0, True, True, True)]


@pytest.fixture
def mart(spark):
    weather = spark.createDataFrame([], schemas.WEATHER_FACTS)
    return health.station_health(_status(spark, STATUS), _dim(spark, STATIONS), weather, Thresholds(3, 3))


def test_classification_ratio_and_queue(mart):
    rows = {r.station_id: r for r in mart.collect()}
    assert [rows[s].health_status for s in "12345678"] == [
        "healthy", "low_bikes", "low_docks", "low_bikes", "offline", "offline", "offline", "healthy"]
    assert rows["5"].bike_fill_ratio is None and rows["6"].bike_fill_ratio is None
    assert rows["7"].bike_fill_ratio == pytest.approx(1.2)
    queue = {r.station_id: r for r in health.attention_queue(mart).collect()}
    assert {s: queue[s].queue_rank for s in queue} == {"6": 1, "5": 2, "7": 3, "4": 4, "2": 5, "3": 6}
    # 23/40 is just below 0.575 as a double, so floor(x * 100 + 0.5) / 100 gives 0.57.
    assert queue["3"].bike_fill_ratio == 0.57 and queue["2"].bike_fill_ratio == 0.15


def test_breakdown_percentages(mart):
    got = {r.health_status: (r.stations, r.station_pct, r.breakdown_rank)
           for r in reports.network_health(mart).collect()}
    assert got == {"offline": (3, 37.5, 1), "healthy": (2, 25.0, 2), "low_bikes": (2, 25.0, 3),
                   "low_docks": (1, 12.5, 4)}


def test_persistent_constraints_merges_namesakes(spark):
    weather = spark.createDataFrame([], schemas.WEATHER_FACTS)
    two_runs = _status(spark, STATUS, "r1").unionByName(_status(spark, STATUS, "r2"))
    mart = health.station_health(two_runs, _dim(spark, STATIONS), weather, Thresholds(3, 3))
    rows = reports.persistent_constraints(mart).collect()
    assert [(r.station_name, r.snapshots, r.constrained_share, r.avg_bikes, r.avg_docks) for r in rows] == [
        ("Alder", 4, 0.0, 7.0, 7.0)]


def test_top_k_keeps_at_most_k_per_run(mart):
    top = health.attention_top(mart, 2).collect()
    assert sorted(r.queue_rank for r in top) == [1, 2]


def test_thresholds_validation(spark):
    ok = spark.createDataFrame([(1, 3, 3)], schemas.STATION_THRESHOLDS)
    assert health.validate_thresholds(ok) == Thresholds(3, 3)
    for bad in ([(1, -1, 3)], [(2, 3, 3)], [(1, None, 3)], [(1, 3, 3), (1, 3, 3)], []):
        with pytest.raises(health.ThresholdError):
            health.validate_thresholds(spark.createDataFrame(bad, schemas.STATION_THRESHOLDS))


def test_upsert_rename_null_capacity_omitted_and_new(spark):
    t1, t2 = T0, T0 + dt.timedelta(hours=1)
    registry = spark.createDataFrame([
        ("a", "Old A", 40.7, -73.9, 10, "1", "classic", T0 - dt.timedelta(days=9), T0),
        ("b", "B", 40.7, -73.9, 12, "1", "classic", T0 - dt.timedelta(days=9), T0),
        ("c", "C", 40.7, -73.9, 14, "1", "classic", T0 - dt.timedelta(days=9), T0),
    ], schemas.STATION_DIM)
    cands = spark.createDataFrame([
        ("r1", t1, 0, "a", "A", None, 40.7, -73.9, 10, "1", "classic", None),
        ("r2", t2, 0, "a", "New A", None, 40.7, -73.9, None, "1", "classic", None),
        ("r2", t2, 1, "d", "D", None, 40.8, -73.8, 9, None, None, None),
        # Made-up repeat of station b in one feed: the later position wins.
        ("r2", t2, 2, "b", "B ", None, 40.7, -73.9, 12, "1", "classic", None),
        ("r2", t2, 3, "b", "B", None, 40.7, -73.9, 13, "1", "classic", None),
    ], schemas.STATION_LISTINGS)
    out = {r.station_id: r for r in dimension.upsert_stations(registry, cands).collect()}
    t1, t2 = _naive(t1), _naive(t2)
    assert out["a"].station_name == "New A" and out["a"].capacity is None
    assert out["a"].first_seen_at == _naive(T0 - dt.timedelta(days=9)) and out["a"].last_seen_at == t2
    assert out["b"].capacity == 13 and out["b"].station_name == "B"
    assert out["c"].station_name == "C" and out["c"].last_seen_at == _naive(T0)
    assert out["d"].first_seen_at == t2
    history = dimension.station_history(registry, cands).where("station_id = 'a'").orderBy("valid_from").collect()
    assert [h.station_name for h in history] == ["Old A", "A", "New A"]
    assert history[-1].valid_to is None and history[0].valid_to == t1


def test_violations_on_made_up_runs(spark):
    # Made-up staged rows: run r2 repeats a station, r3 has an unreadable flag
    # and a NULL e-bike count, r4 is listed but has no rows anywhere.
    capture = spark.createDataFrame([(r, T0, "live", []) for r in ("r1", "r2", "r3", "r4")],
                                    schemas.CAPTURE_RUNS)
    listings = spark.createDataFrame(
        [(r, T0, 0, "s1", "S1", None, 40.7, -73.9, 10, None, None, None) for r in ("r1", "r2", "r3")],
        schemas.STATION_LISTINGS)
    status = spark.createDataFrame([
        ("r1", T0, 0, "s1", None, 1, 0, 0, 1, 0, "1", "true", " TRUE "),
        ("r2", T0, 0, "s1", None, 1, 0, 0, 1, 0, "1", "1", "1"),
        ("r2", T0, 1, "s1", None, 1, 0, 0, 1, 0, "1", "1", "1"),
        ("r3", T0, 0, "s1", None, 1, None, 0, 1, 0, "yes", "1", "1"),
    ], schemas.STATUS_LISTINGS)
    weather = spark.createDataFrame([], schemas.WEATHER_READINGS)
    got = sorted(tuple(r) for r in validation.load_violations(capture, listings, status, weather).collect())
    assert got == [
        ("r2", "status_listings", "duplicate_key", 1),
        ("r3", "status_listings", "null_required", 1),
        ("r3", "status_listings", "uncastable", 1),
        ("r4", "station_listings", "empty_feed", 1),
        ("r4", "status_listings", "empty_feed", 1),
    ]


def test_versions_need_only_the_days_of_changes(spark):
    # Made-up listings of one station, twice a day: its capacity changes on day 3 and back on day 4, and its type moves to its region's column on day 6.
    values = [(10, None, "x")] * 4 + [(10, None, "x"), (11, None, "x"), (11, None, "x"), (10, None, "x")] + [(10, None, "x")] * 2 + [(10, "x", None)] * 4
    times = [T0 + dt.timedelta(days=i // 2, hours=i % 2) for i in range(len(values))]
    listings = spark.createDataFrame([(f"r{i:02d}", t, 0, "a", "A", None, 40.7, -73.9, *v, None) for i, (t, v) in enumerate(zip(times, values))],
                                     schemas.STATION_LISTINGS)
    assert [r._day for r in dimension._change_days(listings.withColumn("_day", F.to_date("captured_at"))).orderBy("_day").collect()] == [
        times[i].date() for i in (0, 4, 6, 8, 10)]
    history = dimension.station_history(spark.createDataFrame([], schemas.STATION_DIM), listings).orderBy("valid_from").collect()
    assert [(h.valid_from, h.capacity, h.region_id) for h in history] == [
        (_naive(times[0]), 10, None), (_naive(times[5]), 11, None), (_naive(times[7]), 10, None), (_naive(times[10]), 10, "x")]
