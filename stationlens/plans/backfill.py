"""Backfill: loading a history day by day onto the warehouse.

The staged rows are first laid out by capture day, so a load reads only its own
days. Each load checks its runs against the stations as they stood at the end of
each run's day, and stores the results with its load id before it is committed.
A stopped backfill therefore goes on with the first day that no finished load
holds, and a day that is done is never loaded again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import utc_date
from ..operators import quality, validation
from ..operators.facts import capture_times
from ..session import scratch_dir
from ..sources import storage
from ..sources.tables import StagedHistory
from .history import History
from .warehouse import Warehouse, load

RUN_TABLES = {"capture_runs": schemas.CAPTURE_RUNS, "station_listings": schemas.STATION_LISTINGS,
              "status_listings": schemas.STATUS_LISTINGS, "weather_readings": schemas.WEATHER_READINGS}
DAY_COLUMNS = ("day", "loaded_runs", "rejected_runs", "failed_runs", "stations", "versions", "status_rows")
DAYS = "day date, loaded_runs long, rejected_runs long, failed_runs long, stations long, versions long, status_rows long"
CHECKS = "run_id string, check_order int, check_name string, passed boolean, observed double, expectation string"


def stage_by_day(staged: StagedHistory, runs: DataFrame, folder: str) -> None:
    """Write the staged rows of ``runs`` (run_id, day) to ``folder``, partitioned by day."""
    for name in RUN_TABLES:
        (storage.gather(getattr(staged, name).join(F.broadcast(runs), "run_id"), "day", "run_id")
         .write.partitionBy("day").parquet(f"{folder}/{name}"))


def read_days(staged: StagedHistory, folder: str, first: dt.date, last: dt.date) -> StagedHistory:
    """``staged`` with only the runs of some days, read from their partitions."""
    spark = staged.capture_runs.sparkSession
    return staged.replace(**{
        name: spark.read.schema(f"{schema.toDDL()}, day date").parquet(f"{folder}/{name}").where(F.col("day").between(first, last)).drop("day")
        for name, schema in RUN_TABLES.items()})


def _stations_by_day(wh: Warehouse) -> DataFrame:
    """Station versions with the days from and before which they are the current one; registry rows hold from the start."""
    stored = wh.latest("registry", schemas.STATION_DIM).select("station_id", F.col("first_seen_at").alias("valid_from"), F.lit(True).alias("stored"))
    return wh.station_history().join(stored, ["station_id", "valid_from"], "left").select(
        "station_id", "latitude", "longitude", F.when(F.col("stored").isNull(), utc_date("valid_from")).alias("from_day"),
        utc_date("valid_to").alias("to_day"))


def check_runs(wh: Warehouse, history: History, runs: DataFrame) -> DataFrame:
    """The six quality metrics of each accepted run against the stations at the end of its day."""
    rows = validation.accepted_only(history.staged.status_listings, history.violations).join(F.broadcast(runs), "run_id")
    known = _stations_by_day(wh).withColumnRenamed("station_id", "known_id")
    current = (F.coalesce(F.col("from_day") <= F.col("day"), F.lit(True)) & F.coalesce(F.col("to_day") > F.col("day"), F.lit(True)))
    matched = rows.join(F.broadcast(known), (rows["station_id"] == known["known_id"]) & current, "left").select(
        *rows.columns, F.col("known_id").isNotNull().alias("_known"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    return quality.metrics_from_matched(history.accepted_runs, matched)


def day_totals(wh: Warehouse) -> DataFrame:
    """Stations, versions and status rows that the warehouse held at the end of each day on which any came."""
    versions = _stations_by_day(wh).select("station_id", F.coalesce("from_day", F.lit("0001-01-01").cast("date")).alias("day"))
    firsts = versions.groupBy("station_id").agg(F.min("day").alias("day"))
    zero = F.lit(0).cast("long")
    events = (versions.select("day", zero.alias("stations"), F.lit(1).alias("versions"), zero.alias("status_rows"))
              .union(firsts.select("day", F.lit(1), zero, zero))
              .union(wh.loads().select(F.col("capture_day"), zero, zero, "status_rows")))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    counts = ("stations", "versions", "status_rows")
    return events.groupBy("day").agg(*[F.sum(c).alias(c) for c in counts]).select("day", *[F.sum(c).over(so_far).alias(c) for c in counts])


def backfill(staged: StagedHistory, warehouse_dir: str, days_per_load: int = 1, raise_on_failure: bool = True,
             max_loads: int | None = None) -> DataFrame:
    """Load every day of a history that is not loaded yet, in order; one row for each day loaded so far.

    The runs of ``days_per_load`` days that have any are committed together, which
    saves the fixed cost of a load where many days wait; the rows, checks and
    tables are the same for every number. Runs without a capture time are left
    out. ``max_loads`` ends the call early. At the end, one error names every run
    that failed its checks, unless ``raise_on_failure`` is off.
    """
    spark = staged.capture_runs.sparkSession
    done = Warehouse(spark, warehouse_dir).results("backfill_days", DAYS).select("day")
    runs = (capture_times(staged.capture_runs, staged.station_listings).select("run_id", utc_date("captured_at").alias("day"))
            .where("day IS NOT NULL").join(done, "day", "left_anti").select("run_id", "day").checkpoint(eager=True))
    days = [r.day for r in runs.select("day").distinct().orderBy("day").collect()]
    folder = scratch_dir(spark, "backfill")
    if days:
        stage_by_day(staged, runs, folder)

    def record(wh: Warehouse, history: History, load_id: str) -> None:
        metrics = check_runs(wh, history, runs).checkpoint(eager=True)
        wh.add_results(quality.quality_report(metrics), "quality_results", load_id)
        failed = quality.quality_gate(metrics).where("NOT passed").select("run_id", F.lit(True).alias("failed"))
        rejected = validation.rejected_runs(history.violations).withColumn("rejected", F.lit(True))
        outcomes = history.runs.join(runs, "run_id").join(failed, "run_id", "left").join(rejected, "run_id", "left").groupBy("day").agg(
            F.count_if(F.col("rejected").isNull()).alias("loaded_runs"), F.count("rejected").alias("rejected_runs"), F.count("failed").alias("failed_runs"))
        totals = day_totals(wh).withColumnRenamed("day", "until")
        latest = F.max_by(F.struct("stations", "versions", "status_rows"), "until").alias("held")
        rows = outcomes.join(totals, totals["until"] <= outcomes["day"], "left").groupBy(*outcomes.columns).agg(latest)
        held = [F.coalesce(f"held.{c}", F.lit(0)).alias(c) for c in ("stations", "versions", "status_rows")]
        wh.add_results(rows.select(*outcomes.columns, *held), "backfill_days", load_id)

    for i in range(0, len(days), days_per_load)[:max_loads]:
        some = days[i:i + days_per_load]
        load(read_days(staged, folder, some[0], some[-1]), warehouse_dir, check=record)
    wh = Warehouse(spark, warehouse_dir)
    if raise_on_failure:
        failed = wh.results("quality_results", CHECKS).where("NOT passed")
        quality.raise_for_failures(failed.groupBy("run_id").agg(
            F.lit(False).alias("passed"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("check_order", "check_name"))),
                                                                    lambda c: c["check_name"]), "; ").alias("failed_checks")))
    return wh.results("backfill_days", DAYS).select(*DAY_COLUMNS)


def history_backfill(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None, days_per_load: int = 92) -> DataFrame:
    """Backfill the staged history of a folder, a quarter in each load; failed checks are counted, not raised."""
    target = warehouse_dir or scratch_dir(spark, "backfill-warehouse")
    return backfill(StagedHistory.read(spark, base_dir), target, days_per_load, raise_on_failure=False)
