"""Continuous landing of feed deliveries with Structured Streaming.

Deliveries stream in; each micro-batch is classified against the copies
landed by earlier batches (or the run manifest's hash), exactly as batch
landing does, and only 'new' documents are appended to the raw table.  The
batch id keys every write, so a micro-batch replayed after a restart
rewrites its own output instead of adding to it, and the raw table never
receives a key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources import landing
from ..sources.storage import path_exists
from ..sources.tables import read_table
from .status_monitor import table_stream

CLASSIFIED_SCHEMA = ("delivery_id bigint, run_id string, feed string, bytes bigint, "
                     "sha256 string, outcome string")
RAW_SCHEMA = "run_id string, feed string, delivery_id bigint, sha256 string, body binary, batch_id bigint"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def classify_batch(batch: DataFrame, landed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Classify one micro-batch against earlier landed copies and manifests."""
    checked = landing.with_checksums(batch)
    first = landing.first_deliveries(checked).select(
        "run_id", "feed", F.col("first.delivery_id").alias("first_id"),
        F.col("first.sha256").alias("first_sha256"))
    prior = landed.select("run_id", "feed", F.col("sha256").alias("landed_sha256"))
    ref = (first.join(manifest, ["run_id", "feed"], "left").join(prior, ["run_id", "feed"], "left"))
    joined = checked.join(ref, ["run_id", "feed"])
    reference = F.coalesce("manifest_sha256", "landed_sha256", "first_sha256")
    is_new = (F.col("manifest_sha256").isNull() & F.col("landed_sha256").isNull()
              & (F.col("delivery_id") == F.col("first_id")))
    outcome = (F.when(is_new, "new").when(F.col("sha256") == reference, "identical").otherwise("conflict"))
    return joined.select("delivery_id", "run_id", "feed", "bytes", "sha256", outcome.alias("outcome"), "body")


def run_payload_landing(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    manifest = landing.manifest_hashes(read_table(spark, base_dir, "capture_runs")).checkpoint(eager=True)
    raw_dir, results_dir = f"{out_dir}/raw", f"{out_dir}/classified"

    def write(batch: DataFrame, batch_id: int) -> None:
        # Only what earlier batches landed: a replayed batch must not meet its own documents.
        landed = _read_or_empty(spark, raw_dir, RAW_SCHEMA).where(F.col("batch_id") < batch_id)
        classified = classify_batch(batch, landed, manifest).checkpoint(eager=True)
        classified.drop("body").write.mode("overwrite").parquet(f"{results_dir}/batch_id={batch_id}")
        new = (classified.where(F.col("outcome") == "new")
               .join(landed.select("run_id", "feed"), ["run_id", "feed"], "left_anti")
               .select("run_id", "feed", "delivery_id", "sha256", "body"))
        new.write.mode("overwrite").parquet(f"{raw_dir}/batch_id={batch_id}")

    stream = table_stream(spark, base_dir, "feed_payloads")
    q = (stream.writeStream.foreachBatch(write)
         .option("checkpointLocation", f"{out_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return _read_or_empty(spark, results_dir, CLASSIFIED_SCHEMA).select(
        "delivery_id", "run_id", "feed", "bytes", "sha256", "outcome")


def streaming_payload_landing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land deliveries as they arrive; the result equals batch classification."""
    return run_payload_landing(spark, base_dir, out_dir or scratch_dir(spark, "stream-landing"))
