"""The scheduled snapshot job: land, stage, validate, load, check, publish.

One call handles a whole batch of deliveries: every run of the batch moves
through the same Spark plans together, and control returns to the driver
only at the writes and at the end, where runs that failed are reported.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..operators import health as health_ops
from ..operators import quality, reports, validation
from ..session import scratch_dir
from ..sources import feeds, landing, storage
from ..sources.tables import StagedHistory, read_table
from . import warehouse
from .exports import ATTENTION_CSV_COLUMNS, CSV_WRITE_OPTIONS
from .landing import append_landed, known_runs


def _flag_text(c: str) -> F.Column:
    return F.when(F.col(c), F.lit("true")).when(~F.col(c), F.lit("false"))


def stage_batch(docs: DataFrame, registry: DataFrame,
                thresholds: DataFrame) -> tuple[StagedHistory, DataFrame]:
    """Staged tables of the landed, parseable runs of a delivery batch.

    ``docs`` are the landed copies.  Returns the staged history of those
    runs (in the staged-table layout, flags as text) and the runs with
    unparseable documents.
    """
    bad_runs = landing.parse_errors(docs).select("run_id").distinct()
    good = docs.join(bad_runs, "run_id", "left_anti")
    stations = feeds.flatten_stations(good.where(F.col("feed") == "station_information"))
    status = feeds.flatten_status(good.where(F.col("feed") == "station_status"))
    weather = feeds.flatten_weather(good.where(F.col("feed") == "weather"))
    station_listings = stations.select(
        "run_id", "captured_at", "position", "station_id", "station_name",
        F.lit(None).cast("string").alias("short_name"), "latitude", "longitude", "capacity",
        "region_id", "station_type", F.lit(None).cast("array<string>").alias("rental_methods"))
    status_listings = status.select(
        *[c for c in schemas.STATUS_LISTINGS.fieldNames() if c not in schemas.FLAG_COLUMNS],
        *[_flag_text(c).alias(c) for c in schemas.FLAG_COLUMNS])
    manifest = (good.groupBy("run_id").agg(
        F.first("captured_at").alias("captured_at"), F.first("mode").alias("mode"),
        F.sort_array(F.collect_list(F.struct(
            F.col("feed").alias("name"), F.col("file_name").alias("file"),
            F.col("source_url").alias("url"), "bytes", "sha256"))).alias("sources")))
    staged = StagedHistory(
        capture_runs=manifest.select(*schemas.CAPTURE_RUNS.fieldNames()),
        station_listings=station_listings.select(*schemas.STATION_LISTINGS.fieldNames()),
        status_listings=status_listings.select(*schemas.STATUS_LISTINGS.fieldNames()),
        weather_readings=weather.select(*schemas.WEATHER_READINGS.fieldNames()),
        station_registry=registry,
        station_thresholds=thresholds,
    )
    return staged, bad_runs


def match_as_of_load(status: DataFrame, candidates: DataFrame, capture_runs: DataFrame,
                     base_stations: DataFrame) -> DataFrame:
    """Match each status row to the dimension as it stood right after its own run's load.

    Batch runs load in (captured_at, run_id) order, so a row of run k sees
    the stations listed by accepted batch runs up to and including k, over
    the dimension that existed before the batch.  Listings and status rows
    are interleaved per station in load order and the latest listing is
    carried forward with a window; a station's window holds at most two rows
    per batch run.
    """
    runs = capture_runs.groupBy("run_id").agg(F.max("captured_at").alias("_cap"))
    listed = (candidates.where(F.col("station_id").isNotNull())
              .groupBy("station_id", "run_id")
              .agg(F.max(F.struct("position", "latitude", "longitude")).alias("c"))
              .join(runs, "run_id")
              .select("station_id", "run_id", "_cap", F.lit(0).alias("_kind"),
                      F.lit(True).alias("_c_known"), F.col("c.latitude").alias("_c_lat"),
                      F.col("c.longitude").alias("_c_lon")))
    rows = status.join(runs, "run_id", "left").withColumn("_kind", F.lit(1))
    keyed = rows.where(F.col("station_id").isNotNull())
    both = keyed.unionByName(listed, allowMissingColumns=True)
    upto = (Window.partitionBy("station_id").orderBy("_cap", "run_id", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = both.select(
        "*",
        F.last("_c_known", ignorenulls=True).over(upto).alias("_bk"),
        F.last("_c_lat", ignorenulls=True).over(upto).alias("_blat"),
        F.last("_c_lon", ignorenulls=True).over(upto).alias("_blon"),
    ).where(F.col("_kind") == 1)
    base = base_stations.select("station_id", F.lit(True).alias("_dk"),
                                F.col("latitude").alias("_dlat"), F.col("longitude").alias("_dlon"))
    matched = carried.join(base, "station_id", "left").select(
        *status.columns,
        F.coalesce("_bk", "_dk").alias("_known"),
        F.when(F.col("_bk").isNotNull(), F.col("_blat")).otherwise(F.col("_dlat")).alias("_lat"),
        F.when(F.col("_bk").isNotNull(), F.col("_blon")).otherwise(F.col("_dlon")).alias("_lon"),
    )
    unkeyed = rows.where(F.col("station_id").isNull()).select(
        *status.columns, F.lit(None).cast("boolean").alias("_known"),
        F.lit(None).cast("double").alias("_lat"), F.lit(None).cast("double").alias("_lon"))
    return matched.unionByName(unkeyed)


def _write_staging(staged: StagedHistory, staging_dir: str) -> StagedHistory:
    """Write the batch's staging tables to the new folder ``staging_dir`` and read them back.

    Later steps (validation, load, checks) then read compact Parquet instead
    of parsing the raw documents again.
    """
    spark = staged.capture_runs.sparkSession
    frames = {}
    for name, schema in (("capture_runs", schemas.CAPTURE_RUNS),
                         ("station_listings", schemas.STATION_LISTINGS),
                         ("status_listings", schemas.STATUS_LISTINGS),
                         ("weather_readings", schemas.WEATHER_READINGS)):
        path = f"{staging_dir}/{name}"
        getattr(staged, name).write.parquet(path)
        frames[name] = spark.read.schema(schema).parquet(path)
    return staged.replace(**frames)


def run_snapshot_job(spark: SparkSession, base_dir: str, job_dir: str, raise_on_failure: bool = True,
                     warehouse_dir: str | None = None) -> DataFrame:
    """Land a delivery batch and load it onto the warehouse.

    The warehouse in ``warehouse_dir`` (default ``job_dir/warehouse``) is
    used as it stands; only when it holds no committed load yet is the staged
    history loaded first.  Returns one row per delivered run with its outcome
    ('refused', 'rejected', 'failed_checks' or 'published') and whether its
    outputs were exported (only the latest published run).  At the end, one
    error names every run that failed its checks, unless ``raise_on_failure``
    is off.
    """
    wh_dir = warehouse_dir or f"{job_dir}/warehouse"
    history = StagedHistory.read(spark, base_dir)
    if not warehouse.Warehouse(spark, wh_dir).versions:
        warehouse.load(history, wh_dir)
    wh = warehouse.Warehouse(spark, wh_dir)

    payloads = read_table(spark, base_dir, "feed_payloads")
    landed = known_runs(history.capture_runs, f"{job_dir}/raw")
    outcomes = landing.landing_outcomes(payloads, landed).checkpoint(eager=True)
    docs = landing.landed_documents(payloads, landed).checkpoint(eager=True)
    append_landed(docs, f"{job_dir}/raw")
    staged, bad_runs = stage_batch(docs, wh.stations(), history.station_thresholds)
    staged = _write_staging(staged, f"{job_dir}/staging/{uuid.uuid4().hex}")
    bad_runs = bad_runs.checkpoint(eager=True)
    violations = validation.load_violations(staged.capture_runs, staged.station_listings,
                                            staged.status_listings, staged.weather_readings)
    dim_before = wh.stations()  # its version stays readable after the load
    warehouse.load(staged, wh_dir)
    wh = warehouse.Warehouse(spark, wh_dir)

    accepted_listings = validation.accepted_only(staged.station_listings, violations)
    matched = match_as_of_load(staged.status_listings, accepted_listings, staged.capture_runs, dim_before)
    metrics = quality.metrics_from_matched(staged.capture_runs, matched)
    gate = quality.quality_gate(metrics)
    checked = quality.quality_report(metrics)
    earlier = storage.read_latest(spark, f"{job_dir}/quality_report", checked.schema)
    if earlier is not None:  # results of other runs stay
        checked = earlier.join(staged.capture_runs.select("run_id"), "run_id", "left_anti").select(*checked.columns).unionByName(checked)
    storage.write_new_version(checked, f"{job_dir}/quality_report")

    rejected = violations.select("run_id").unionByName(bad_runs).distinct().withColumn("_rej", F.lit(True))
    captured = staged.capture_runs.select("run_id", "captured_at")
    result = (outcomes.select("run_id", F.col("outcome").alias("_landing"))
              .join(rejected, "run_id", "left")
              .join(gate.select("run_id", F.col("passed").alias("_passed")), "run_id", "left")
              .join(captured, "run_id", "left"))
    outcome = (F.when(F.col("_landing") != landing.LANDED, F.lit("refused"))
               .when(F.col("_rej").isNotNull(), F.lit("rejected"))
               .when(~F.coalesce(F.col("_passed"), F.lit(False)), F.lit("failed_checks"))
               .otherwise(F.lit("published")))
    result = result.withColumn("outcome", outcome)
    latest = (result.where(F.col("outcome") == "published")
              .orderBy(F.desc("captured_at"), F.desc("run_id")).limit(1)
              .select("run_id", F.lit(True).alias("exported")))
    final = result.join(latest, "run_id", "left").select(
        "run_id", "outcome", F.coalesce("exported", F.lit(False)).alias("exported"))
    final = final.checkpoint(eager=True)

    published = final.where("exported").select("run_id")
    if row := published.first():
        health = wh.health([row.run_id])
        summary = reports.run_summary(health, published)
        summary.coalesce(1).write.mode("overwrite").json(f"{job_dir}/exports/pipeline_summary")
        top = health_ops.attention_top(health, 25)
        (top.coalesce(1).sortWithinPartitions("queue_rank").select(*ATTENTION_CSV_COLUMNS)
         .write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
         .csv(f"{job_dir}/exports/stations_needing_attention"))
    if raise_on_failure:
        quality.raise_for_failures(gate.join(final.where("outcome = 'failed_checks'"), "run_id", "left_semi"))
    return final


def snapshot_run_job(spark: SparkSession, base_dir: str, job_dir: str | None = None) -> DataFrame:
    """The outcome of every delivered run of a folder of input tables; failed checks are reported as outcomes."""
    return run_snapshot_job(spark, base_dir, job_dir or scratch_dir(spark, "job"), raise_on_failure=False)
