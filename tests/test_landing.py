"""Landing jobs against independent SQL, and flattening round trips."""

import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from stationlens.plans import landing, landing_sql
from stationlens.sources import feeds, storage

CASES = [
    (landing.raw_missing_feeds, landing_sql.RAW_MISSING_FEEDS_SQL),
    (landing.raw_conflicts, landing_sql.RAW_CONFLICTS_SQL),
    (landing.raw_manifest, landing_sql.RAW_MANIFEST_SQL),
    (landing.payload_parse_errors, landing_sql.PAYLOAD_PARSE_ERRORS_SQL),
    (landing.flatten_stations, landing_sql.FLATTEN_STATIONS_SQL),
    (landing.flatten_status, landing_sql.FLATTEN_STATUS_SQL),
    (landing.flatten_weather, landing_sql.FLATTEN_WEATHER_SQL),
    (landing.feed_staging, landing_sql.FEED_STAGING_SQL),
    (landing.matched_sample, landing_sql.MATCHED_SAMPLE_SQL),
    (landing.sample_refresh, landing_sql.SAMPLE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_landing_writes_once_and_reports(spark, sf_medium, tmp_path):
    raw = str(tmp_path / "raw")
    first = landing.snapshot_landing(spark, sf_medium, raw)
    assert_same_rows(first, sf_medium, landing_sql.SNAPSHOT_LANDING_SQL)
    docs = spark.read.parquet(f"{raw}/documents")
    landed_runs = first.where("outcome = 'landed'").count()
    assert docs.count() == 3 * landed_runs
    assert docs.groupBy("run_id", "feed").count().where("count > 1").count() == 0
    landing.snapshot_landing(spark, sf_medium, raw)
    assert spark.read.parquet(f"{raw}/documents").count() == docs.count()
    assert spark.read.parquet(f"{raw}/manifest").count() == docs.count()


def _doc(spark, run_id, body: str, captured_at="2026-01-01 00:00:00"):
    return spark.createDataFrame([(run_id, body.encode("utf-8"))], "run_id string, body binary") \
        .withColumn("captured_at", F.lit(captured_at).cast("timestamp"))


def test_flatten_edge_cases(spark):
    # Made-up feed documents covering numeric ids, '007', both flag
    # spellings, epoch 0, a fractional epoch and awkward names.
    info = {"last_updated": 1.5, "data": {"stations": [
        {"station_id": 72, "name": "Comma, \"quote\"\nnewline é", "lat": 40.7, "lon": -73.9,
         "capacity": 12, "region_id": 5, "extra": 1},
        {"station_id": "007", "name": "Plain", "lat": 40.8, "lon": -73.8},
    ]}}
    status = {"last_updated": 1788010480.25, "data": {"stations": [
        {"station_id": 72, "last_reported": 0, "num_bikes_available": 3, "num_ebikes_available": None,
         "num_bikes_disabled": 0, "num_docks_available": 9, "num_docks_disabled": 1,
         "is_installed": 1, "is_renting": True, "is_returning": "false"},
    ]}}
    rows = feeds.flatten_stations(_doc(spark, "r1", json.dumps(info))).orderBy("position").collect()
    assert [r.station_id for r in rows] == ["72", "007"]
    assert rows[0].station_name == "Comma, \"quote\"\nnewline é"
    assert rows[0].region_id == "5" and rows[0].capacity == 12 and rows[1].capacity is None
    s = feeds.flatten_status(_doc(spark, "r1", json.dumps(status))).collect()[0]
    assert s.station_id == "72" and s.ebikes_available is None
    assert (s.is_installed, s.is_renting, s.is_returning) == (True, True, False)
    assert s.last_reported_at.year == 1970
    assert s.snapshot_at.microsecond == 250000
    empty = feeds.flatten_stations(_doc(spark, "r2", json.dumps({"data": {}})))
    assert empty.count() == 0


def test_missing_run_id_defaults_to_capture_second(spark):
    from stationlens import schemas
    from stationlens.sources import landing as raw

    # Made-up delivery without a run id.
    df = spark.createDataFrame([(1, None, "weather", "w.json", "u", __import__("datetime").datetime(
        2026, 9, 8, 13, 47, 17, 500000), "live", b"{}")], schemas.FEED_PAYLOADS)
    assert raw.with_run_ids(df).first().run_id == "20260908T134717Z"


def test_odd_elements_and_values_spoil_only_themselves(spark):
    # Made-up documents with an element that is no object, a count too large and a malformed time.
    status = '{"last_updated": 1, "data": {"stations": [5, {"station_id": "a", "num_bikes_available": 99999999999}]}}'
    rows = feeds.flatten_status(_doc(spark, "r", status)).orderBy("position").collect()
    assert [(r.position, r.station_id, r.bikes_available) for r in rows] == [(0, None, None), (1, "a", None)]
    weather = feeds.flatten_weather(_doc(spark, "r", '{"latitude": 1.5, "current": {"time": "soon"}}')).first()
    assert weather.latitude == 1.5 and weather.observed_at is None


def test_only_one_whole_json_object_parses(spark):
    from stationlens.sources import landing as raw

    bodies = ['{"a":1}', ' {"a":[1]}\n', '{"a":1} xyz', '{"a":1}{"b":2}', "{'a':1}", '{"a":1}] [', '{"a":1}} {', "[1]", "", " "]
    docs = spark.createDataFrame([(i, "r", "weather", b.encode()) for i, b in enumerate(bodies)],
                                 "delivery_id long, run_id string, feed string, body binary")
    got = {r.delivery_id: r.reason for r in raw.parse_errors(docs).collect()}
    assert got == {**{i: "not_json" for i in range(2, 7)}, 7: "not_object", 8: "empty", 9: "empty"}


def test_later_batch_is_compared_with_the_stored_copy(spark, tmp_path):
    from stationlens import schemas

    def batch(text):  # made-up deliveries of one run
        at = __import__("datetime").datetime(2026, 1, 1)
        return spark.createDataFrame([(i, "r", f, f, "u", at, "live", text.encode()) for i, f in enumerate(raw.REQUIRED_FEEDS)], schemas.FEED_PAYLOADS)

    from stationlens.sources import landing as raw

    runs, target = spark.createDataFrame([], schemas.CAPTURE_RUNS), str(tmp_path / "raw")
    outcomes = [landing.land_batch(batch(t), runs, target).first().outcome for t in ("{}", "{}", "[]")]
    assert outcomes == ["landed", "landed", "conflict"]
    assert {bytes(r.body) for r in spark.read.parquet(f"{target}/documents").collect()} == {b"{}"}


def test_runs_staged_again_replace_their_rows(spark, tmp_path):
    # Made-up status documents; the second delivery of run b lists no station, and one time is in microseconds.
    element = {"station_id": "1", "num_bikes_available": 2, "num_docks_available": 3, "is_installed": 1, "is_renting": 1, "is_returning": 1}
    full = json.dumps({"last_updated": 1.5, "data": {"stations": [element, {**element, "station_id": "2", "last_reported": 1767225600000000}]}})
    target = str(tmp_path / "staging")

    def stage(**bodies):
        docs = spark.createDataFrame([(r, "station_status", b.encode()) for r, b in bodies.items()], "run_id string, feed string, body binary")
        docs = docs.withColumn("captured_at", F.lit("2026-01-01").cast("timestamp"))
        landing.stage_documents(docs, docs.select("run_id"), target)
        rows = storage.staged_rows(spark, target, "status", feeds.flatten_status(docs).schema).collect()
        assert all(r.last_reported_at is None for r in rows)
        return sorted((r.run_id, r.station_id) for r in rows)

    assert stage(a=full, b=full) == [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2")]
    assert stage(b=json.dumps({"last_updated": 1.5, "data": {"stations": []}})) == [("a", "1"), ("a", "2")]
    assert stage(b=full) == [("a", "1"), ("a", "2"), ("b", "1"), ("b", "2")]
