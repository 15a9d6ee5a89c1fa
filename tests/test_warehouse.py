"""Warehouse load, restart, replay, exports and the snapshot job."""

import re

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from stationlens.operators import quality
from stationlens.plans import exports, job, loading, warehouse
from stationlens.sources import storage
from stationlens.sources.tables import StagedHistory


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(normalize(r[c]) for c in cols) for r in df.collect())


def test_load_matches_queries_and_survives_restart(spark, sf_medium, tmp_path):
    target = str(tmp_path / "wh")
    staged = StagedHistory.read(spark, sf_medium)
    try:
        warehouse.load(staged, target, stop_after="status")
    except warehouse.LoadStopped:
        pass
    wh = warehouse.Warehouse(spark, target)
    # Stopped before the audit: no run is visible yet.
    assert wh.status_facts().count() == 0
    warehouse.load(staged, target)
    warehouse.load(staged, target)
    wh = warehouse.Warehouse(spark, target)
    assert _rows(wh.stations()) == _rows(loading.station_upsert(spark, sf_medium))
    assert _rows(wh.status_facts()) == _rows(loading.status_facts(spark, sf_medium))
    assert _rows(wh.weather_facts()) == _rows(loading.weather_facts(spark, sf_medium))
    cols = ["run_id", "source_mode", "station_rows", "status_rows", "weather_rows"]
    assert _rows(wh.audit(), cols) == _rows(loading.run_audit(spark, sf_medium), cols)


def test_replaying_one_run_changes_nothing_else(spark, sf_medium, tmp_path):
    target = str(tmp_path / "wh")
    staged = StagedHistory.read(spark, sf_medium)
    warehouse.load(staged, target)
    wh = warehouse.Warehouse(spark, target)
    before, versions = _rows(wh.status_facts()), _rows(wh.station_history())
    run = wh.audit().orderBy("run_id").first().run_id
    one = staged.replace(
        capture_runs=staged.capture_runs.where(F.col("run_id") == run),
        station_listings=staged.station_listings.where(F.col("run_id") == run),
        status_listings=staged.status_listings.where(F.col("run_id") == run),
        weather_readings=staged.weather_readings.where(F.col("run_id") == run),
    )
    warehouse.load(one, target)
    wh = warehouse.Warehouse(spark, target)
    assert _rows(wh.status_facts()) == before
    assert _rows(wh.station_history()) == versions
    assert wh.audit().where(F.col("run_id") == run).count() == 1


def _state(wh):
    return [_rows(t) for t in (wh.stations(), wh.station_history(), wh.status_facts(), wh.weather_facts(), wh.audit())]


def _only(staged, runs, **changed):
    """The staged tables of some runs, with some of them replaced."""
    names = ("capture_runs", "station_listings", "status_listings", "weather_readings")
    return staged.replace(**{n: changed.get(n, getattr(staged, n)).where(runs) for n in names})


def test_invalid_reload_keeps_the_last_valid_load(spark, sf_small, tmp_path):
    target = str(tmp_path / "wh")
    staged = StagedHistory.read(spark, sf_small)
    warehouse.load(staged, target)
    before = _state(warehouse.Warehouse(spark, target))
    runs = [r[0] for r in warehouse.Warehouse(spark, target).audit().select("run_id").orderBy("run_id").take(2)]
    # Made up for the test: one run comes again with an unreadable flag, the other with other counts.
    again = staged.status_listings.withColumn("is_renting", F.when(F.col("run_id") == runs[0], "maybe").otherwise(F.col("is_renting")))
    again = again.withColumn("bikes_available", F.when(F.col("run_id") == runs[1], 77).otherwise(F.col("bikes_available")))
    renamed = staged.station_listings.withColumn("station_name", F.when(F.col("run_id") == runs[0], "renamed").otherwise(F.col("station_name")))
    warehouse.load(_only(staged, F.col("run_id") == runs[0], status_listings=again, station_listings=renamed), target)
    assert _state(warehouse.Warehouse(spark, target)) == before
    warehouse.load(_only(staged, F.col("run_id").isin(runs), status_listings=again, station_listings=renamed), target)
    wh = warehouse.Warehouse(spark, target)
    assert _state(wh)[:2] == before[:2] and _state(wh)[3] == before[3]
    assert [r[0] for r in wh.status_facts(runs[1:]).select("bikes_available").distinct().collect()] == [77]
    others = F.col("run_id") != runs[1]
    assert _rows(wh.status_facts().where(others)) == [r for r in before[2] if r[0] != runs[1]]


def test_reports_on_one_run_read_only_its_day(spark, sf_small, tmp_path):
    target = str(tmp_path / "wh")
    warehouse.load(StagedHistory.read(spark, sf_small), target)
    wh = warehouse.Warehouse(spark, target)
    row = wh.loads().orderBy("run_id").first()
    one = wh.status_facts([row.run_id])
    assert _rows(one) == _rows(wh.status_facts().where(F.col("run_id") == row.run_id)) != []
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*capture_day#\d+ (=|IN|INSET)", plan), plan
    assert wh.status_facts(["no such run"]).count() == 0


@pytest.mark.parametrize("step", ["dimension", "audit"])
def test_stopped_reload_shows_the_old_run(spark, sf_small, tmp_path, step):
    target = str(tmp_path / "wh")
    staged = StagedHistory.read(spark, sf_small)
    warehouse.load(staged, target)
    wh = warehouse.Warehouse(spark, target)
    before = [_rows(wh.status_facts()), _rows(wh.weather_facts()), _rows(wh.stations()), _rows(wh.audit())]
    changed = staged.replace(status_listings=staged.status_listings.withColumn("bikes_available", F.lit(99)))
    with pytest.raises(warehouse.LoadStopped):
        warehouse.load(changed, target, stop_after=step)
    wh = warehouse.Warehouse(spark, target)
    assert [_rows(wh.status_facts()), _rows(wh.weather_facts()), _rows(wh.stations()), _rows(wh.audit())] == before
    warehouse.load(changed, target)
    bikes = warehouse.Warehouse(spark, target).status_facts().select("bikes_available").distinct().collect()
    assert [r[0] for r in bikes] == [99]


def test_negative_bikes_fail_inventory_check(spark, sf_medium):
    # Fault injection: one status row of the run with the smallest id gets -1 bikes.
    staged = StagedHistory.read(spark, sf_medium)
    run = staged.status_listings.agg(F.min("run_id")).first()[0]
    station = staged.status_listings.where(F.col("run_id") == run).agg(F.min("station_id")).first()[0]
    faulty = staged.status_listings.withColumn("bikes_available", F.when(
        (F.col("run_id") == run) & (F.col("station_id") == station), F.lit(-1)).otherwise(F.col("bikes_available")))
    metrics = quality.check_metrics(staged.capture_runs, faulty,
                                    loading.station_upsert(spark, sf_medium))
    got = quality.single_check(metrics, "nonnegative_inventory").where(F.col("run_id") == run).first()
    clean = quality.single_check(quality.check_metrics(staged.capture_runs, staged.status_listings,
                                                       loading.station_upsert(spark, sf_medium)),
                                 "nonnegative_inventory").where(F.col("run_id") == run).first()
    assert got.observed == clean.observed + 1 and not got.passed


def test_attention_export_reads_back(spark, sf_medium, tmp_path):
    out = str(tmp_path / "out")
    top = exports.export_attention(spark, sf_medium, out)
    back = spark.read.options(**exports.CSV_READ_OPTIONS).schema(
        "station_name string, bikes_available int, docks_available int, disabled_assets int, "
        "health_status string, bike_fill_ratio double").csv(f"{out}/stations_needing_attention")
    assert _rows(back) == _rows(top.select(*back.columns))
    assert top.count() <= 25


def test_snapshot_job_outcomes(spark, sf_medium, tmp_path):
    result = job.snapshot_run_job(spark, sf_medium, str(tmp_path / "job"))
    rows = result.collect()
    assert {r.outcome for r in rows} <= {"refused", "rejected", "failed_checks", "published"}
    assert sum(r.exported for r in rows) <= 1
    exported = [r for r in rows if r.exported]
    if exported:
        assert exported[0].outcome == "published"
        assert spark.read.json(str(tmp_path / "job/exports/pipeline_summary")).count() == 1


def test_snapshot_job_names_runs_that_fail_their_checks(spark, sf_small, tmp_path):
    rows = job.snapshot_run_job(spark, sf_small, str(tmp_path / "quiet")).collect()
    failed = sorted(r.run_id for r in rows if r.outcome == "failed_checks")
    assert failed
    with pytest.raises(quality.DataQualityError) as error:
        job.run_snapshot_job(spark, sf_small, str(tmp_path / "job"))
    assert all(run in str(error.value) for run in failed) and f"{len(failed)} run(s)" in str(error.value)


def test_snapshot_job_rerun_adds_nothing(spark, sf_small, tmp_path):
    job_dir = str(tmp_path / "job")
    first = _rows(job.snapshot_run_job(spark, sf_small, job_dir))
    wh = warehouse.Warehouse(spark, f"{job_dir}/warehouse")
    facts = wh.status_facts().count()
    raw = spark.read.parquet(f"{job_dir}/raw/documents").count()
    second = _rows(job.snapshot_run_job(spark, sf_small, job_dir))
    wh = warehouse.Warehouse(spark, f"{job_dir}/warehouse")
    assert first == second
    assert wh.status_facts().count() == facts
    assert spark.read.parquet(f"{job_dir}/raw/documents").count() == raw
    keys = wh.status_facts().groupBy("run_id", "station_id").count().where("count > 1")
    assert keys.count() == 0


def test_summary_document_layout(spark, sf_medium, tmp_path):
    import glob
    import json

    out = str(tmp_path / "out")
    summary = exports.export_summary(spark, sf_medium, out).first()
    (path,) = glob.glob(f"{out}/pipeline_summary/part-*.json")
    with open(path, encoding="utf-8") as handle:
        lines = [line for line in handle if line.strip()]
    assert len(lines) == 1
    doc = json.loads(lines[0])
    assert list(doc) == ["run_id", "station_count", "health_breakdown"]
    assert doc["run_id"] == summary.run_id and doc["station_count"] == summary.station_count
    counts = list(doc["health_breakdown"].items())
    assert counts == sorted(counts, key=lambda kv: (-kv[1], kv[0]))
    assert sum(doc["health_breakdown"].values()) == doc["station_count"]


def test_tasks_that_sort_whole_tables_read_small_parts(spark, tmp_path):
    path, key = str(tmp_path / "t"), "spark.sql.files.maxPartitionBytes"
    spark.range(0, 40, 1, 40).write.parquet(path)

    def tasks() -> int:
        return spark.read.parquet(path).rdd.getNumPartitions()

    before = tasks()
    with storage.small_scans(spark, "1k"):
        assert tasks() == 40 > before
    assert spark.conf.get(key, None) is None and tasks() == before
