"""Large tables are joined to small ones where they lie: their rows are not shuffled."""

import datetime as dt
import re

import pytest

from stationlens import schemas
from stationlens.operators import quality, validation
from stationlens.plans import analytics, marts
from stationlens.plans.history import History

AT = dt.datetime(2026, 1, 1, 8, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of staged tables with two runs of two stations, made up for the tests."""
    base = tmp_path_factory.mktemp("staged")
    runs, stations = ("r1", "r2"), (("a", 9), ("b", 1))
    tables = {
        "capture_runs": [(r, AT, "live", []) for r in runs],
        "station_listings": [(r, AT, i, s, f"Station {s}", s, 40.7, -74.0, 20, "1", "classic", []) for r in runs for i, (s, _) in enumerate(stations)],
        "status_listings": [(r, AT, i, s, AT, n, 0, 0, 20 - n, 0, "1", "1", "1") for r in runs for i, (s, n) in enumerate(stations)],
        "weather_readings": [(r, dt.datetime(2026, 1, 1), 40.7, -74.0, 5.0, 0.0, 3.0) for r in runs],
        "station_registry": [("a", "Station a", 40.7, -74.0, 20, "1", "classic", AT, AT)],
        "station_thresholds": [(1, 3, 3)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.INPUT_TABLES[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return str(base)


@pytest.fixture
def sizes_unknown(spark):
    """No table counts as small by its size alone."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [marts.station_health, marts.attention_polls, analytics.region_fill_quartiles_daily, analytics.capacity_inconsistency, analytics.ebike_share_region_daily, analytics.approx_fill_quantiles, marts.rebalancing_plan, marts.attention_queue, analytics.latest_station_state, marts.persistent_constraints, analytics.network_fill_timeseries, analytics.region_health_daily])
def test_status_rows_are_not_shuffled_for_joins(spark, folder, sizes_unknown, query):
    assert "SortMergeJoin" not in plan(query(spark, folder))


def test_quality_checks_match_stations_without_a_shuffle(spark, folder, sizes_unknown):
    history = History.read(spark, folder)
    matched = quality.with_station_match(history.staged.status_listings, history.stations)
    assert "SortMergeJoin" not in plan(matched)
    assert matched.where("_known").count() == 4


def test_stations_of_a_run_are_counted_without_shuffling_their_rows(spark, folder, sizes_unknown):
    s = History.read(spark, folder).staged
    found = validation.load_violations(s.capture_runs, s.station_listings, s.status_listings, s.weather_readings)
    assert not re.search(r"hashpartitioning\(run_id#\d+, station_id", plan(found))
    twice = s.status_listings.union(s.status_listings.where("run_id = 'r1'"))
    found = validation.load_violations(s.capture_runs, s.station_listings, twice, s.weather_readings)
    assert [tuple(r) for r in found.collect()] == [("r1", "status_listings", "duplicate_key", 2)]


def test_quality_checks_count_stations_without_shuffling_their_rows(spark, folder, sizes_unknown):
    s = History.read(spark, folder).staged
    metrics = quality.check_metrics(s.capture_runs, s.status_listings, s.station_registry)
    assert not re.search(r"hashpartitioning\(run_id#\d+, station_id", plan(metrics))
    assert {(r.run_id, r.status_rows_present, r.no_duplicate_station_status, r.no_orphan_station_status) for r in metrics.collect()} == {
        ("r1", 2, 0, 1), ("r2", 2, 0, 1)}
