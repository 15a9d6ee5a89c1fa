"""Published documents, polls of the attention queue, and reports over a loaded warehouse."""

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from stationlens.operators import quality
from stationlens.plans import exports, marts, warehouse

UTC = dt.timezone.utc


def rows(df):
    return sorted((normalize(r) for r in df.collect()), key=str)


def test_reports_read_a_loaded_warehouse(spark, sf_small, tmp_path):
    folder = str(tmp_path / "warehouse")
    warehouse.warehouse_load(spark, sf_small, folder)
    for report in (marts.health_breakdown, marts.run_summary, marts.attention_top25):
        stored = rows(report(spark, folder))
        assert stored and stored == rows(report(spark, sf_small))


def test_polls_hand_out_each_queue_row_once(spark, sf_small):
    polls = marts.attention_polls(spark, sf_small)
    columns = marts.health_ops.ATTENTION_COLUMNS
    assert rows(polls.select(*columns)) == rows(marts.attention_queue(spark, sf_small).select(*columns))
    late = F.unix_micros("polled_at") - F.unix_micros("captured_at")
    assert polls.where((late < 0) | (late >= 86_400_000_000) | (F.unix_micros("polled_at") % 86_400_000_000 != 0)).isEmpty()


def test_poll_excludes_the_instant_itself(spark):
    at = dt.datetime(2026, 1, 2, tzinfo=UTC)
    queue = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2)], "run_id string, queue_rank int")
    captures = spark.createDataFrame([("a", at), ("b", at + dt.timedelta(microseconds=1))], "run_id string, captured_at timestamp")
    assert {(r.run_id, r.queue_rank) for r in marts.attention_since(queue, captures, at).collect()} == {("b", 1), ("b", 2)}
    assert marts.attention_since(queue, captures).count() == 3


def written_text(folder) -> str:
    return "".join(p.read_text(encoding="utf-8") for p in Path(folder).glob("part-*"))


@pytest.mark.parametrize("names", [[], ["one"], ['say "hi"', "two\nlines", "Café \\ 1"]])
def test_geojson_parses_whatever_the_names_hold(spark, tmp_path, names):
    places = spark.createDataFrame([(str(i), n, -74.0, 40.5, None) for i, n in enumerate(names)],
                                   "station_id string, station_name string, longitude double, latitude double, health_status string")
    exports.geojson_lines(places).write.text(str(tmp_path / "map"))
    document = json.loads(written_text(tmp_path / "map"))
    assert document["type"] == "FeatureCollection"
    assert [f["properties"] for f in document["features"]] == [
        {"station_id": str(i), "station_name": n, "health_status": None} for i, n in enumerate(names)]
    assert all(f["geometry"] == {"type": "Point", "coordinates": [-74.0, 40.5]} for f in document["features"])


def test_station_map_shows_every_station(spark, sf_small, tmp_path):
    shown = exports.station_map(spark, sf_small, str(tmp_path)).collect()
    features = json.loads(written_text(tmp_path / "station_map"))["features"]
    assert len(shown) == len(features) == len({r.station_id for r in shown})
    assert {f["properties"]["station_id"]: f["properties"]["health_status"] for f in features} == {
        r.station_id: r.health_status for r in shown}
    assert any(r.health_status for r in shown)


def test_export_ranks_only_the_published_run(spark, sf_small, tmp_path):
    top = exports.export_attention(spark, sf_small, str(tmp_path))
    runs = {r.run_id for r in top.collect()}
    assert len(runs) == 1
    plan = top._jdf.queryExecution().optimizedPlan().toString()
    assert f"= {runs.pop()}" in plan[plan.index("Window"):]


def test_failing_runs_are_all_named(spark):
    gate = spark.createDataFrame([("r1", True, ""), ("r2", False, "no_orphan_station_status"), ("r3", False, "status_rows_present")],
                                 "run_id string, passed boolean, failed_checks string")
    with pytest.raises(quality.DataQualityError, match="2 run.*r2: no_orphan_station_status; r3: status_rows_present"):
        quality.raise_for_failures(gate)
    quality.raise_for_failures(gate.where("passed"))
