"""Landing, parsing, flattening and sampling jobs over delivered feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import require_checkpoint_dir, scratch_dir
from ..sources import feeds, landing, storage
from ..sources.tables import read_table
from ..operators import sampling


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "feed_payloads"), read_table(spark, base_dir, "capture_runs")


def _landed(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landed copy of each feed of each landed run, materialized once.

    Hashing, classification and the choice of copy read every body; the
    result is checkpointed so that parsing and sampling read the chosen
    copies instead of redoing that work (it is the raw table's content).
    """
    require_checkpoint_dir(spark)
    return landing.landed_documents(*_inputs(spark, base_dir)).checkpoint(eager=True)


def _parsed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents that parse to a JSON object."""
    docs = _landed(spark, base_dir)
    return docs.join(landing.parse_errors(docs).select("delivery_id"), "delivery_id", "left_anti")


def _feed(docs: DataFrame, feed: str) -> DataFrame:
    return docs.where(F.col("feed") == feed)


def raw_missing_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of the delivered batch lacking a required feed."""
    return landing.missing_feeds(read_table(spark, base_dir, "feed_payloads"))


def raw_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery classified as new, identical or conflicting."""
    return landing.classify_deliveries(*_inputs(spark, base_dir))


def snapshot_landing(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Land the delivered batch into a raw table and report each run's outcome."""
    payloads, runs = _inputs(spark, base_dir)
    target = raw_dir or scratch_dir(spark, "raw")
    return land_batch(payloads, runs, target)


def land_batch(feed_payloads: DataFrame, capture_runs: DataFrame, raw_dir: str) -> DataFrame:
    """Append the landed copies of a batch to ``raw_dir`` and return the outcomes.

    Deliveries are compared with the copies that earlier batches stored there.
    """
    capture_runs = known_runs(capture_runs, raw_dir)
    append_landed(landing.landed_documents(feed_payloads, capture_runs), raw_dir)
    return landing.landing_outcomes(feed_payloads, capture_runs)


def land_hours(feed_payloads: DataFrame, capture_runs: DataFrame, raw_dir: str) -> DataFrame:
    """Land deliveries in batches by the hour they were received, and report each run of each hour.

    Copies and manifest rows of newly landed runs are appended to ``raw_dir``.
    Nothing there is changed later: other bytes for a landed run are reported as a
    conflict, and landing the same hours again adds nothing and reports the same.
    """
    spark = feed_payloads.sparkSession
    batch = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    checked = landing.with_checksums(feed_payloads).withColumn("batch_hour", batch)
    checked = checked.select("batch_hour", "run_id", "feed", "received_at", "delivery_id", "sha256").checkpoint(eager=True)
    if storage.path_exists(spark, f"{raw_dir}/documents"):
        stored = spark.read.parquet(f"{raw_dir}/documents").select("run_id", "feed", "sha256", F.date_trunc("hour", "captured_at").alias("batch_hour"))
    else:
        stored = spark.createDataFrame([], "run_id string, feed string, sha256 string, batch_hour timestamp")
    outcomes = landing.hourly_outcomes(checked, capture_runs, stored).checkpoint(eager=True)
    landed = outcomes.where(F.col("outcome") == landing.LANDED).select("batch_hour", "run_id")
    chosen = checked.join(landed, ["batch_hour", "run_id"], "left_semi").select("delivery_id")
    append_landed(landing.landed_documents(feed_payloads.join(chosen, "delivery_id", "left_semi").select(*feed_payloads.columns), capture_runs), raw_dir)
    return outcomes


def hourly_landing(spark: SparkSession, base_dir: str, raw_dir: str | None = None) -> DataFrame:
    """Outcome of every run in every hourly batch of deliveries."""
    return land_hours(*_inputs(spark, base_dir), raw_dir or scratch_dir(spark, "hourly-raw"))


def known_runs(capture_runs: DataFrame, raw_dir: str) -> DataFrame:
    """``capture_runs`` with the stored manifest in place of the rows of runs landed in ``raw_dir``."""
    spark, path = capture_runs.sparkSession, f"{raw_dir}/manifest"
    if not storage.path_exists(spark, path):
        return capture_runs
    source = F.struct(F.col("feed").alias("name"), F.col("file_name").alias("file"), F.col("source_url").alias("url"), "bytes", "sha256")
    stored = (spark.read.parquet(path).groupBy("run_id")
              .agg(F.min("captured_at").alias("captured_at"), F.min("mode").alias("mode"), F.collect_list(source).alias("sources"))
              .checkpoint(eager=True))
    return capture_runs.join(stored, "run_id", "left_anti").select(*stored.columns).unionByName(stored)


def append_landed(landed: DataFrame, raw_dir: str) -> None:
    """Append landed copies to ``raw_dir/documents`` and their manifest rows.

    Keys already present are skipped, so landing the same batch again
    appends nothing, and the manifest catches up with the documents after an
    interrupted run.
    """
    spark = landed.sparkSession
    docs_path, manifest_path = f"{raw_dir}/documents", f"{raw_dir}/manifest"
    stored = _existing(spark, docs_path, landed.schema)
    new_docs = landed.join(stored.select("run_id", "feed"), ["run_id", "feed"], "left_anti")
    new_docs.write.mode("append").parquet(docs_path)
    all_docs = spark.read.schema(landed.schema).parquet(docs_path)
    manifest = landing.raw_manifest(all_docs)
    stored_manifest = _existing(spark, manifest_path, manifest.schema)
    (manifest.join(stored_manifest.select("run_id", "feed"), ["run_id", "feed"], "left_anti")
     .write.mode("append").parquet(manifest_path))


def _existing(spark: SparkSession, path: str, schema) -> DataFrame:
    """The stored table; an empty one only if nothing was written there yet."""
    if storage.path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def raw_manifest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Checksum manifest of each landed run's feeds."""
    return storage.write_and_read(landing.raw_manifest(landing.landed_documents(*_inputs(spark, base_dir))), "manifest", out_dir)


def payload_parse_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed documents that are not one UTF-8 JSON object."""
    return landing.parse_errors(landing.landed_documents(*_inputs(spark, base_dir)))


def flatten_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed station rows of every landed information document."""
    return feeds.flatten_stations(_feed(_parsed_documents(spark, base_dir), "station_information"))


def flatten_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed status rows of every landed status document."""
    return feeds.flatten_status(_feed(_parsed_documents(spark, base_dir), "station_status"))


def flatten_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The weather row of every landed weather document."""
    return feeds.flatten_weather(_feed(_parsed_documents(spark, base_dir), "weather"))


def stage_documents(docs: DataFrame, runs: DataFrame, staging_dir: str) -> None:
    """Flatten parseable documents of ``runs`` into the staging tables."""
    storage.stage_runs({
        "stations": feeds.flatten_stations(_feed(docs, "station_information")),
        "status": feeds.flatten_status(_feed(docs, "station_status")),
        "weather": feeds.flatten_weather(_feed(docs, "weather"))}, runs, staging_dir)


def feed_staging(spark: SparkSession, base_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Stage every landed run's feeds and report the rows staged per run.

    The three staging tables are added to ``staging_dir``, or a new folder under
    the checkpoint folder, where they replace earlier rows of the same runs; the
    counts are read back from what was written, so the documents are parsed once.
    """
    docs, target = _landed(spark, base_dir), staging_dir or scratch_dir(spark, "staging")
    errors = landing.parse_errors(docs)
    stage_documents(docs.join(errors.select("delivery_id"), "delivery_id", "left_anti"), docs.select("run_id").distinct(), target)
    stations, status, weather = (storage.staged_rows(spark, target, name, T.StructType([T.StructField("run_id", T.StringType())]))
                                 for name in ("stations", "status", "weather"))
    landed_runs = docs.select("run_id").distinct()
    counts = [
        stations.groupBy("run_id").agg(F.count(F.lit(1)).alias("station_rows")),
        status.groupBy("run_id").agg(F.count(F.lit(1)).alias("status_rows")),
        weather.groupBy("run_id").agg(F.count(F.lit(1)).alias("weather_rows")),
        errors.groupBy("run_id").agg(F.count(F.lit(1)).alias("_errors")),
    ]
    out = landed_runs
    for c in counts:
        out = out.join(c, "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("station_rows", "status_rows", "weather_rows")],
        F.col("_errors").isNull().alias("parsed"),
    )


def matched_sample(spark: SparkSession, base_dir: str, station_limit: int = 200) -> DataFrame:
    """Status elements of the first N listed stations of each sampled run."""
    docs = _parsed_documents(spark, base_dir)
    return sampling.matched_sample(docs, station_limit)


def sample_refresh(spark: SparkSession, base_dir: str, station_limit: int = 200,
                   sample_dir: str | None = None) -> DataFrame:
    """Compact per-run samples: documents and provenance written, counts returned."""
    docs = _parsed_documents(spark, base_dir)
    sampling.write_samples(docs, station_limit, sample_dir or scratch_dir(spark, "samples"))
    return sampling.sample_counts(docs, station_limit)
