"""Backfill by day: the same warehouse as one load, also after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from stationlens.operators import quality
from stationlens.plans import backfill, warehouse
from stationlens.sources.tables import StagedHistory


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=str)


def _tables(wh):
    cols = ["run_id", "source_mode", "station_rows", "status_rows", "weather_rows"]
    return [_rows(t) for t in (wh.stations(), wh.station_history(), wh.status_facts(), wh.weather_facts(), wh.audit().select(*cols))]


def _first_days(staged, days):
    """The staged runs of the first days; one of them gets a negative count, made up for the test, and one a missing flag."""
    first = staged.capture_runs.agg(F.min("captured_at")).first()[0]
    runs = staged.capture_runs.where(F.col("captured_at") < F.lit(first + dt.timedelta(days=days))).select("run_id").distinct()
    names = ("capture_runs", "station_listings", "status_listings", "weather_readings")
    some = staged.replace(**{n: getattr(staged, n).join(runs, "run_id", "left_semi").select(*getattr(staged, n).columns) for n in names})
    ids = [r[0] for r in runs.orderBy("run_id").collect()]
    status = (some.status_listings.withColumn("bikes_available", F.when(F.col("run_id") == ids[1], -1).otherwise(F.col("bikes_available")))
              .withColumn("is_renting", F.when(F.col("run_id") != ids[2], F.col("is_renting"))))
    return some.replace(status_listings=status), ids


def test_days_end_with_the_tables_of_one_load(spark, sf_small, tmp_path):
    staged, ids = _first_days(StagedHistory.read(spark, sf_small), 18)
    by_day, at_once = str(tmp_path / "days"), str(tmp_path / "once")
    part = backfill.backfill(staged, by_day, max_loads=2, raise_on_failure=False)  # stops early
    assert part.count() == 2
    with pytest.raises(quality.DataQualityError, match=ids[1]):
        backfill.backfill(staged, by_day)
    rows = _rows(backfill.backfill(staged, by_day, raise_on_failure=False))  # nothing is left to load
    warehouse.load(staged, at_once)
    once = warehouse.Warehouse(spark, at_once)
    assert _tables(warehouse.Warehouse(spark, by_day)) == _tables(once)
    together = str(tmp_path / "together")
    assert _rows(backfill.backfill(staged, together, days_per_load=3, raise_on_failure=False)) == rows
    last = dict(zip(backfill.DAY_COLUMNS, max(rows)))
    assert (last["stations"], last["versions"], last["status_rows"]) == (once.stations().count(), once.station_history().count(), once.status_facts().count())
    loaded = once.audit().count()
    assert (sum(r[1] for r in rows), sum(r[2] for r in rows)) == (loaded, len(ids) - loaded) and 0 < loaded < len(ids)
    assert sum(r[3] for r in rows) >= 1
