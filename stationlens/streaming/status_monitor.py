"""Structured Streaming monitors over arriving status rows.

Status rows stream in; the station dimension and the thresholds are static
inputs.  Each (run_id, station_id) counts once: the row that arrived first,
by micro-batch, file (older ones first) and place in the file.  Invalid rows are skipped and
orphans drop out in a stream-static join.  Every query checkpoints its offsets,
and a batch that runs again replaces what it stored, so a restart neither loses nor double-counts rows.

Late rows must still count (a run may arrive long after later runs), so no
watermark closes a run.  Each micro-batch stores the rows that it counts and the
runs that it had; a later batch looks up earlier rows only where it has rows of
the same runs.  Counts are written once for each micro-batch and added up by the
reader, so a batch costs its own size.  Each batch also has a fixed cost, so
files that wait are taken in a few batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import OFFLINE, flag_to_bool, health_status
from ..operators.distinct import count_with_stations, numbered
from ..operators.health import Thresholds, validate_thresholds
from ..plans.history import History
from ..session import scratch_dir
from ..sources import storage
from ..sources.tables import read_table, table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int = 1
                 ) -> DataFrame:
    """An input table read as a stream of its files in arrival order.

    The table may be one file or a folder of files; new files that appear
    are picked up by later micro-batches.
    """
    path = table_path(base_dir, name)
    # A stream takes a single file only by a pattern; this one matches no other name.
    only = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.schema(schemas.INPUT_TABLES[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("basePath", base_dir)
            .parquet(only))


def status_stream(spark: SparkSession, base_dir: str, backlog_batches: int = 8) -> DataFrame:
    """status_listings read as a stream; files that wait now are taken in ``backlog_batches`` batches at most."""
    waiting = len(read_table(spark, base_dir, "status_listings").inputFiles())
    return table_stream(spark, base_dir, "status_listings", max(1, math.ceil(waiting / backlog_batches)))


COUNTED = ("run_id", "station_id", "snapshot_at", "bikes_available", "docks_available", "health_status")


def counted_rows(stream: DataFrame, stations: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Valid rows of known stations with their health class and their place in the order of arrival.

    ``stream`` reads files.  ``first_rows`` then picks the rows that count.
    """
    readable = F.lit(True)
    for c in schemas.FLAG_COLUMNS:
        readable = readable & flag_to_bool(c).isNotNull()
    valid = (stream.select("*", F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index").alias("arrival"))
             .where(F.col("station_id").isNotNull() & F.col("bikes_available").isNotNull()
                    & F.col("docks_available").isNotNull() & readable))
    return valid.join(F.broadcast(numbered(stations).checkpoint()), "station_id").select(
        "run_id", "station_id", "snapshot_at", "bikes_available", "docks_available",
        health_status(flag_to_bool("is_installed"), flag_to_bool("is_renting"), flag_to_bool("is_returning"),
                      "bikes_available", "docks_available", F.lit(thresholds.low_bike_threshold),
                      F.lit(thresholds.low_dock_threshold)).alias("health_status"),
        "arrival", "station_number")


def first_rows(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """The first row of each run and station that no earlier micro-batch had, stored under ``out_dir``.

    Most runs arrive once and whole, and their rows are stored as they come.  Only
    runs that repeat a station or began in an earlier batch have their rows
    compared with one another and with the stored rows of those batches.
    """
    spark, runs_dir, rows_dir = batch.sparkSession, f"{out_dir}/runs", f"{out_dir}/counted"
    counts = count_with_stations(batch, ["run_id"], {"rows": F.count(F.lit(1))}, "stations")
    counts.select("run_id", (F.col("rows") > F.col("stations")).alias("repeats")).write.mode("overwrite").parquet(f"{runs_dir}/batch_id={batch_id}")
    runs = spark.read.schema("run_id string, repeats boolean, batch_id long").parquet(runs_dir)
    now, before = runs.where(F.col("batch_id") == batch_id), runs.where(F.col("batch_id") < batch_id)
    again = before.withColumnRenamed("run_id", "run").join(F.broadcast(now), F.col("run").eqNullSafe(F.col("run_id")), "left_semi")
    earlier = [r.batch_id for r in again.select("batch_id").distinct().collect()]
    mixed = now.where("repeats").select(F.col("run_id").alias("run")).union(again.select("run")).distinct()
    of_mixed = F.col("run_id").eqNullSafe(F.col("run"))
    whole = batch.join(F.broadcast(mixed), of_mixed, "left_anti").select(*COUNTED)
    first = (batch.join(F.broadcast(mixed), of_mixed, "left_semi").groupBy("run_id", "station_id")
             .agg(F.min_by(F.struct(*COUNTED[2:]), "arrival").alias("first")).select("run_id", "station_id", "first.*"))
    if earlier:
        stored = (spark.read.schema(batch.select("run_id", "station_id").schema.add("batch_id", "long")).parquet(rows_dir)
                  .where(F.col("batch_id").isin(earlier)).join(F.broadcast(mixed), of_mixed, "left_semi")
                  .select(F.col("run_id").alias("old_run"), F.col("station_id").alias("old_station")))
        first = first.join(stored, F.col("run_id").eqNullSafe(F.col("old_run")) & (F.col("station_id") == F.col("old_station")), "left_anti")
    path = f"{rows_dir}/batch_id={batch_id}"
    whole.unionByName(first).write.mode("overwrite").parquet(path)
    return spark.read.schema(whole.schema).parquet(path)


def _static_inputs(spark: SparkSession, base_dir: str):
    h = History.read(spark, base_dir)
    stations = h.stations.checkpoint(eager=True)
    return stations, validate_thresholds(read_table(spark, base_dir, "station_thresholds"))


def _run_to_end(rows: DataFrame, write: Callable[[DataFrame, int], None], out_dir: str) -> None:
    """Hand the rows that each micro-batch of ``rows`` counts to ``write`` until the input ends."""
    q = (rows.writeStream.foreachBatch(lambda batch, batch_id: write(first_rows(batch, batch_id, out_dir), batch_id))
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _run_counts(rows: DataFrame, keys: list[Column], name: str, out_dir: str, only: str = "true") -> DataFrame:
    """Count streamed rows by ``keys`` to the end of the input; ``only`` tells which of the first rows to count.

    Each micro-batch writes the counts of its own rows to its own folder, so a
    replayed batch replaces what it wrote before.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(only).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch_id={batch_id}")

    _run_to_end(rows, write, out_dir)
    counts = rows.sparkSession.read.parquet(f"{out_dir}/counts").drop("batch_id")
    return counts.groupBy(*[c for c in counts.columns if c != name]).agg(F.sum(name).alias(name))


def run_status_health(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    stations, thresholds = _static_inputs(spark, base_dir)
    rows = counted_rows(status_stream(spark, base_dir), stations, thresholds)
    return _run_counts(rows, [F.col("run_id"), F.col("health_status")], "stations", out_dir)


def run_hourly_health(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    stations, thresholds = _static_inputs(spark, base_dir)
    rows = counted_rows(status_stream(spark, base_dir), stations, thresholds)
    hour = F.window("snapshot_at", "1 hour")["start"].alias("window_start")
    return _run_counts(rows, [hour, F.col("health_status")], "rows", out_dir, "snapshot_at IS NOT NULL")


def offline_transitions(history: DataFrame) -> DataFrame:
    """Counted rows that are offline while the station's previous row is not."""
    w = Window.partitionBy("station_id").orderBy("snapshot_at", "run_id")
    prev = history.withColumn("previous_status", F.lag("health_status").over(w))
    return (prev.where((F.col("health_status") == OFFLINE)
                       & (F.col("previous_status").isNull() | (F.col("previous_status") != OFFLINE)))
            .select("station_id", "run_id", "snapshot_at", "previous_status"))


ALERT_COLUMNS = ("station_id", "run_id", "snapshot_at", "previous_status")


def run_offline_alerts(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Emit offline alerts as rows arrive, correcting them when late rows land.

    The alert table is an append-only log merged on read.  Each micro-batch
    (keyed by its batch id, so a replayed batch overwrites only itself):

    * finds, per station it touches, the earliest (snapshot_at, run_id) of
      its new rows; only alerts at or after that point can change;
    * recomputes transitions over that tail plus the one row just before it,
      and writes them together with the station's restart point.

    A reader keeps an alert unless a later batch restarted that station at or
    before the alert's position.  With rows arriving in order the tail is
    just the new rows; finding each station's previous row reads the counted
    rows of earlier batches.
    """
    stations, thresholds = _static_inputs(spark, base_dir)
    rows = counted_rows(status_stream(spark, base_dir), stations, thresholds)
    rows_dir, alerts_dir, starts_dir = f"{out_dir}/counted", f"{out_dir}/alerts", f"{out_dir}/restarts"
    cols = ["station_id", "run_id", "snapshot_at", "health_status"]

    def write(batch: DataFrame, batch_id: int) -> None:
        start = batch.groupBy("station_id").agg(F.min(F.struct("snapshot_at", "run_id")).alias("start"))
        counted = spark.read.parquet(rows_dir).select(*cols).join(F.broadcast(start), "station_id")
        key = F.struct("snapshot_at", "run_id")
        tail = counted.where(key >= F.col("start")).select(*cols, F.lit(True).alias("_tail"))
        before = (counted.where(key < F.col("start")).groupBy("station_id")
                  .agg(F.max(F.struct("snapshot_at", "run_id", "health_status")).alias("p"))
                  .select("station_id", "p.run_id", "p.snapshot_at", "p.health_status",
                          F.lit(False).alias("_tail")))
        w = Window.partitionBy("station_id").orderBy("snapshot_at", "run_id")
        fresh = (tail.unionByName(before)
                 .withColumn("previous_status", F.lag("health_status").over(w))
                 .where(F.col("_tail") & (F.col("health_status") == OFFLINE)
                        & (F.col("previous_status").isNull() | (F.col("previous_status") != OFFLINE)))
                 .select(*ALERT_COLUMNS))
        fresh.write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")
        (start.select("station_id", F.col("start.snapshot_at").alias("start_at"),
                      F.col("start.run_id").alias("start_run"))
         .write.mode("overwrite").parquet(f"{starts_dir}/batch_id={batch_id}"))

    _run_to_end(rows, write, out_dir)
    return current_alerts(spark, alerts_dir, starts_dir)


def current_alerts(spark: SparkSession, alerts_dir: str, starts_dir: str) -> DataFrame:
    """Merge the alert log: drop alerts a later batch recomputed."""
    if not storage.path_exists(spark, alerts_dir):
        return spark.createDataFrame([], "station_id string, run_id string, snapshot_at timestamp, "
                                         "previous_status string")
    alerts = spark.read.parquet(alerts_dir).alias("a")
    starts = spark.read.parquet(starts_dir).alias("s")
    superseded = ((F.col("a.station_id") == F.col("s.station_id"))
                  & (F.col("s.batch_id") > F.col("a.batch_id"))
                  & (F.struct(F.col("s.start_at"), F.col("s.start_run"))
                     <= F.struct(F.col("a.snapshot_at"), F.col("a.run_id"))))
    return alerts.join(starts, superseded, "left_anti").select(*[F.col(f"a.{c}") for c in ALERT_COLUMNS])


def streaming_status_health(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-run health counts kept current from the status stream."""
    return run_status_health(spark, base_dir, out_dir or scratch_dir(spark, "stream-health"))


def streaming_hourly_health(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly event-time windows of station health from the status stream."""
    return run_hourly_health(spark, base_dir, out_dir or scratch_dir(spark, "stream-hourly"))


def streaming_offline_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One alert per transition into offline, late rows included."""
    return run_offline_alerts(spark, base_dir, out_dir or scratch_dir(spark, "stream-alerts"))

