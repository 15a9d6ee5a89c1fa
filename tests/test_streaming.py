"""Streaming monitors give the same final result as their batch definitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import normalize
from stationlens.functions.expressions import flag_to_bool, health_status, utc_hour_start
from stationlens.operators.health import Thresholds
from stationlens.plans import landing, loading
from stationlens.sources.tables import read_table
from stationlens.streaming import payload_landing, status_monitor


def _rows(df):
    return sorted(tuple(normalize(v) for v in r) for r in df.collect())


def _batch_counted(spark, base):
    # Batch definition: first row per (run, station) in table order, valid
    # rows only, known stations only, classified with thresholds 3 and 3.
    st = read_table(spark, base, "status_listings").withColumn("_i", F.monotonically_increasing_id())
    ok = F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull() & F.col("docks_available").isNotNull()
    for c in ("is_installed", "is_renting", "is_returning"):
        ok = ok & flag_to_bool(c).isNotNull()
    first = (st.where(ok).withColumn("_r", F.row_number().over(
        Window.partitionBy("run_id", "station_id").orderBy("_i"))).where("_r = 1"))
    known = first.join(loading.station_upsert(spark, base).select("station_id"), "station_id", "left_semi")
    return known.withColumn("health_status", health_status(
        flag_to_bool("is_installed"), flag_to_bool("is_renting"), flag_to_bool("is_returning"),
        "bikes_available", "docks_available", F.lit(3), F.lit(3)))


def test_status_health_stream_equals_batch(spark, sf_medium, tmp_path):
    got = status_monitor.streaming_status_health(spark, sf_medium, str(tmp_path / "h"))
    want = _batch_counted(spark, sf_medium).groupBy("run_id", "health_status").agg(F.count(F.lit(1)).alias("stations"))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_first_row_of_a_split_file_wins_over_later_rows_and_batches(spark, tmp_path):
    import os

    # Made-up rows: every station is reported 40 times, first with 0 bikes and then with 9.
    rows = spark.range(0, 20_000, 1, 1).selectExpr(
        "'r' AS run_id", "CAST(id % 500 AS STRING) AS station_id", "TIMESTAMP'2026-01-01 00:00:00' AS snapshot_at",
        "IF(id < 500, 0, 9) AS bikes_available", "9 AS docks_available",
        "'1' AS is_installed", "'1' AS is_renting", "'1' AS is_returning", "uuid() AS filler")
    for i in range(2):
        part = rows if i == 0 else rows.where("bikes_available = 9")
        part.write.option("parquet.block.size", 50_000).mode("append").parquet(str(tmp_path / "in"))
        for f in (tmp_path / "in").glob("*.parquet"):
            if f.stat().st_mtime > 1_700_000_100:
                os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "60000")
    try:
        stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        counted = status_monitor.counted_rows(stream, rows.select("station_id").distinct(), Thresholds(3, 3))
        got = status_monitor._run_counts(counted, [F.col("bikes_available")], "n", str(tmp_path / "out"))
        assert [tuple(r) for r in got.collect()] == [(0, 500)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_hourly_stream_equals_batch(spark, sf_medium, tmp_path):
    got = status_monitor.streaming_hourly_health(spark, sf_medium, str(tmp_path / "w"))
    want = (_batch_counted(spark, sf_medium)
            .groupBy(utc_hour_start("snapshot_at").alias("window_start"), "health_status")
            .agg(F.count(F.lit(1)).alias("rows")))
    assert _rows(got) == _rows(want.select(*got.columns))


def test_offline_alerts_equal_batch_and_survive_rerun(spark, sf_medium, tmp_path):
    out = str(tmp_path / "a")
    got = status_monitor.streaming_offline_alerts(spark, sf_medium, out)
    want = status_monitor.offline_transitions(
        _batch_counted(spark, sf_medium).select("station_id", "run_id", "snapshot_at", "health_status"))
    assert _rows(got) == _rows(want.select(*got.columns))
    again = status_monitor.streaming_offline_alerts(spark, sf_medium, out)
    assert _rows(again) == _rows(got)


def test_payload_stream_equals_batch_classification(spark, sf_medium, tmp_path):
    out = str(tmp_path / "p")
    got = payload_landing.streaming_payload_landing(spark, sf_medium, out)
    want = landing.raw_conflicts(spark, sf_medium)
    assert _rows(got) == _rows(want.select(*got.columns))
    assert _rows(payload_landing.streaming_payload_landing(spark, sf_medium, out)) == _rows(got)
    raw = spark.read.parquet(f"{out}/raw")
    assert raw.groupBy("run_id", "feed").count().where("count > 1").count() == 0


def test_late_rows_across_micro_batches_correct_alerts(spark, sf_small, tmp_path):
    import os
    import shutil

    base = tmp_path / "tables"
    base.mkdir()
    for name in ("capture_runs", "station_listings", "weather_readings", "station_registry",
                 "station_thresholds", "feed_payloads"):
        shutil.copy(f"{sf_small}/{name}.parquet", base / f"{name}.parquet")
    status = read_table(spark, sf_small, "status_listings").cache()
    runs = sorted(r.run_id for r in status.select("run_id").distinct().collect())
    early, late = runs[: len(runs) // 2], runs[len(runs) // 2:]
    # The middle third of the early runs arrives last, after the late runs.
    held = early[len(early) // 3: 2 * len(early) // 3]
    parts = [
        [r for r in early if r not in held],
        late,
        held,
    ]
    target = base / "status_listings.parquet"
    target.mkdir()
    for i, part in enumerate(parts):
        out = tmp_path / f"part{i}"
        status.where(F.col("run_id").isin(part)).coalesce(1).write.parquet(str(out))
        (f,) = [p for p in os.listdir(out) if p.endswith(".parquet")]
        dest = target / f"part-{i}.parquet"
        shutil.copy(out / f, dest)
        os.utime(dest, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    got = status_monitor.streaming_offline_alerts(spark, str(base), str(tmp_path / "alerts"))
    want = status_monitor.offline_transitions(
        _batch_counted(spark, sf_small).select("station_id", "run_id", "snapshot_at", "health_status"))
    assert _rows(got) == _rows(want.select(*got.columns))
    batches = [p for p in os.listdir(tmp_path / "alerts" / "alerts") if p.startswith("batch_id=")]
    assert len(batches) == 3


def test_waiting_files_are_taken_in_a_few_batches_in_their_order(spark, sf_small, tmp_path):
    import os
    import shutil

    for name in ("capture_runs", "station_listings", "weather_readings", "station_thresholds"):
        shutil.copy(f"{sf_small}/{name}.parquet", tmp_path / f"{name}.parquet")
    # Repeated rows make every run invalid, so the known stations all come from the registry.
    loading.station_upsert(spark, sf_small).write.parquet(str(tmp_path / "station_registry.parquet"))
    # The same rows come 20 times, the last files with 0 bikes; the oldest file has the last name.
    status, target = read_table(spark, sf_small, "status_listings"), tmp_path / "status_listings.parquet"
    target.mkdir()
    for kind, rows in (("first", status), ("later", status.withColumn("bikes_available", F.col("bikes_available") * 0))):
        rows.coalesce(1).write.parquet(str(tmp_path / kind))
        (tmp_path / f"{kind}.file").write_bytes(next((tmp_path / kind).glob("part-*.parquet")).read_bytes())
    for i in range(20):
        file = target / f"part-{99 - i}.parquet"
        shutil.copy(tmp_path / ("later.file" if i else "first.file"), file)
        os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    got = status_monitor.streaming_status_health(spark, str(tmp_path), str(tmp_path / "out"))
    want = _batch_counted(spark, sf_small).groupBy("run_id", "health_status").agg(F.count(F.lit(1)).alias("stations"))
    assert _rows(got) == _rows(want.select(*got.columns))
    assert len(list((tmp_path / "out/counts").glob("batch_id=*"))) <= 8
    status_monitor.streaming_hourly_health(spark, str(tmp_path), str(tmp_path / "hourly"))
    assert len(list((tmp_path / "hourly/counts").glob("batch_id=*"))) <= 8


def test_a_run_split_over_batches_counts_each_station_once_without_state(spark, tmp_path):
    import os

    # Made-up rows: run r comes in three files; the second repeats station a with other bikes, and the third is a run of its own.
    parts = [[("r", "a", 0), ("r", "b", 0)], [("r", "a", 9), ("r", "c", 0), ("r", "c", 9)], [("s", "a", 5)]]
    for i, part in enumerate(parts):
        known = {f.name for f in tmp_path.glob("in/*.parquet")}
        (spark.createDataFrame(part, "run_id string, station_id string, bikes_available int")
         .selectExpr("*", "TIMESTAMP'2026-01-01 00:00:00' AS snapshot_at", "9 AS docks_available", "'1' AS is_installed", "'1' AS is_renting", "'1' AS is_returning")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
        for f in tmp_path.glob("in/*.parquet"):
            if f.name not in known:
                os.utime(f, (1_700_000_000 + i, 1_700_000_000 + i))
    rows = spark.read.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    counted = status_monitor.counted_rows(stream, rows.select("station_id").distinct(), Thresholds(3, 3))
    got = status_monitor._run_counts(counted, [F.col("run_id"), F.col("bikes_available")], "n", str(tmp_path / "out"))
    assert sorted(tuple(r) for r in got.collect()) == [("r", 0, 3), ("s", 5, 1)]
    assert not (tmp_path / "out/checkpoint/state").exists()
