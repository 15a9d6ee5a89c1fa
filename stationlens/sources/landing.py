"""Raw landing of delivered feed documents.

A batch of deliveries (one row per delivered document, body as bytes) is
classified per run before anything is written: a run missing one of the
three required feeds, or holding a delivery whose bytes differ from the
reference copy, is refused whole.  Landed runs keep exactly one immutable
copy per (run_id, feed), the earliest delivery, and a checksum manifest.

Every step is an aggregate keyed by (run_id, feed) or run_id, so a batch of
any number of runs is one Spark job; the bodies themselves only travel with
the rows that are finally written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import run_id_from_time

# The three feeds every run needs.
REQUIRED_FEEDS = ("station_information", "station_status", "weather")

LANDED, MISSING_FEED, CONFLICT, IDENTICAL = "landed", "missing_feed", "conflict", "identical"


def with_run_ids(feed_payloads: DataFrame) -> DataFrame:
    """Deliveries whose run id, when missing, defaults to the capture time to the second."""
    return feed_payloads.withColumn("run_id", F.coalesce("run_id", run_id_from_time("received_at")))


def with_checksums(feed_payloads: DataFrame) -> DataFrame:
    """Deliveries with body size in bytes and lower-case hex SHA-256."""
    return with_run_ids(feed_payloads).withColumn("bytes", F.length("body").cast("long")).withColumn(
        "sha256", F.sha2("body", 256))


def manifest_hashes(capture_runs: DataFrame) -> DataFrame:
    """(run_id, feed, manifest_sha256) from each run's latest manifest row."""
    latest = capture_runs.groupBy("run_id").agg(F.max_by("sources", "captured_at").alias("sources"))
    return (latest.select("run_id", F.explode("sources").alias("src"))
            .select("run_id", F.col("src.name").alias("feed"),
                    F.col("src.sha256").alias("manifest_sha256"))
            .groupBy("run_id", "feed").agg(F.first("manifest_sha256").alias("manifest_sha256")))


def first_deliveries(checked: DataFrame) -> DataFrame:
    """The earliest delivery of each (run_id, feed) by (received_at, delivery_id)."""
    return checked.groupBy("run_id", "feed").agg(
        F.min(F.struct("received_at", "delivery_id", "sha256")).alias("first"))


def classify_deliveries(feed_payloads: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Every delivery labelled 'new', 'identical' or 'conflict'.

    The reference hash of a (run_id, feed) is the one its latest manifest
    lists, else the hash of its earliest delivery.  Bytes compare exactly.
    """
    return _classify(with_checksums(feed_payloads), capture_runs)


def _classify(checked: DataFrame, capture_runs: DataFrame) -> DataFrame:
    ref = (first_deliveries(checked)
           .join(manifest_hashes(capture_runs), ["run_id", "feed"], "left")
           .select("run_id", "feed",
                   F.col("first.delivery_id").alias("first_id"),
                   F.coalesce("manifest_sha256", F.col("first.sha256")).alias("ref_sha256"),
                   F.col("manifest_sha256").isNotNull().alias("in_manifest")))
    joined = checked.join(ref, ["run_id", "feed"])
    outcome = (F.when(~F.col("in_manifest") & (F.col("delivery_id") == F.col("first_id")), "new")
               .when(F.col("sha256") == F.col("ref_sha256"), "identical")
               .otherwise("conflict"))
    return joined.select("delivery_id", "run_id", "feed", "bytes", "sha256", outcome.alias("outcome"))


def missing_feeds(feed_payloads: DataFrame) -> DataFrame:
    """(run_id, feed) for each required feed a delivered run lacks."""
    feed_payloads = with_run_ids(feed_payloads)
    runs = feed_payloads.select("run_id").distinct()
    expected = runs.select("run_id", F.explode(F.array(*[F.lit(f) for f in REQUIRED_FEEDS])).alias("feed"))
    delivered = feed_payloads.select("run_id", "feed").distinct()
    return expected.join(delivered, ["run_id", "feed"], "left_anti")


def landing_outcomes(feed_payloads: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Per delivered run: 'missing_feed', 'conflict' or 'landed', feeds and deliveries."""
    return _outcomes(with_checksums(feed_payloads), capture_runs)


def _outcomes(checked: DataFrame, capture_runs: DataFrame) -> DataFrame:
    classified = _classify(checked, capture_runs)
    required = F.col("feed").isin(*REQUIRED_FEEDS)
    per_run = classified.groupBy("run_id").agg(
        F.count_distinct("feed").alias("feeds"),
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.when(required, F.col("feed"))).alias("_required"),
        F.count_if(F.col("outcome") == "conflict").alias("_conflicts"),
    )
    outcome = (F.when(F.col("_required") < len(REQUIRED_FEEDS), F.lit(MISSING_FEED))
               .when(F.col("_conflicts") > 0, F.lit(CONFLICT))
               .otherwise(F.lit(LANDED)))
    return per_run.select("run_id", outcome.alias("outcome"), "feeds", "deliveries")


def landed_documents(feed_payloads: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """The copy to keep for each feed of each landed run, with its manifest fields.

    captured_at is the run's least received_at and mode that earliest
    delivery's mode.
    """
    all_checked = with_checksums(feed_payloads)
    landed_runs = _outcomes(all_checked, capture_runs).where(F.col("outcome") == LANDED)
    checked = all_checked.join(landed_runs.select("run_id"), "run_id", "left_semi")
    keys = checked.groupBy("run_id", "feed").agg(
        F.min(F.struct("received_at", "delivery_id")).alias("k"))
    run_capture = checked.groupBy("run_id").agg(
        F.min(F.struct("received_at", "delivery_id", "mode")).alias("c"))
    first = checked.join(keys.select("run_id", "feed", F.col("k.delivery_id").alias("delivery_id")),
                         ["run_id", "feed", "delivery_id"], "left_semi")
    return first.join(run_capture, "run_id").select(
        "run_id", "feed", "delivery_id",
        F.col("c.received_at").alias("captured_at"), F.col("c.mode").alias("mode"),
        "file_name", "source_url", "bytes", "sha256", "body")


def hourly_outcomes(checked: DataFrame, capture_runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Per hour and run delivered in it: (batch_hour, run_id, outcome, deliveries), as if each hour landed in turn.

    ``checked`` are deliveries with their ``batch_hour`` and checksum, ``stored``
    the copies (run_id, feed, sha256, batch_hour) that are landed already. A run
    lands in the first hour that brings all required feeds and no conflict with its
    manifest; a refused hour leaves nothing behind. So the landing hour of every
    run is one aggregate, and all later hours compare with the copies of that hour.
    """
    hour = ["batch_hour", "run_id"]
    first = checked.groupBy(*hour, "feed").agg(F.min(F.struct("received_at", "delivery_id", "sha256")).alias("first"))
    first = first.join(manifest_hashes(capture_runs), ["run_id", "feed"], "left").select(
        *hour, "feed", F.col("first.sha256").alias("first_sha256"), F.coalesce("manifest_sha256", "first.sha256").alias("listed_sha256"))
    compared = checked.join(first, [*hour, "feed"])
    fresh = compared.groupBy(*hour).agg(
        F.count("*").alias("deliveries"), F.count_distinct(F.when(F.col("feed").isin(*REQUIRED_FEEDS), F.col("feed"))).alias("required"),
        F.count_if(F.col("sha256") != F.col("listed_sha256")).alias("conflicts"))
    complete = fresh.where((F.col("required") == len(REQUIRED_FEEDS)) & (F.col("conflicts") == 0))
    known = stored.groupBy("run_id").agg(F.min("batch_hour").alias("stored_hour"))
    landings = complete.groupBy("run_id").agg(F.min("batch_hour").alias("new_hour")).join(known, "run_id", "full").select(
        "run_id", F.coalesce("stored_hour", "new_hour").alias("landing_hour"), F.col("stored_hour").isNull().alias("new"))
    landed_now = first.join(landings.where("new"), "run_id").where("batch_hour = landing_hour")
    copies = stored.select("run_id", "feed", "sha256").union(landed_now.select("run_id", "feed", "first_sha256")).withColumnRenamed("sha256", "copy_sha256")
    later = compared.join(landings, "run_id").where("batch_hour > landing_hour").join(copies, ["run_id", "feed"], "left")
    differing = later.groupBy(*hour).agg(F.count_if(F.col("sha256") != F.coalesce("copy_sha256", "listed_sha256")).alias("differing"))
    outcome = (F.when(F.col("differing") > 0, CONFLICT).when(F.col("differing") == 0, IDENTICAL)
               .when(F.col("required") < len(REQUIRED_FEEDS), MISSING_FEED).when(F.col("conflicts") > 0, CONFLICT).otherwise(LANDED))
    return fresh.join(differing, hour, "left").select(*hour, outcome.alias("outcome"), "deliveries")


MANIFEST_COLUMNS = ("run_id", "feed", "captured_at", "mode", "file_name", "source_url", "bytes", "sha256")


def raw_manifest(landed: DataFrame) -> DataFrame:
    """Checksum manifest rows of landed documents (one per run and feed)."""
    return landed.select(*MANIFEST_COLUMNS)


def parse_errors(landed: DataFrame) -> DataFrame:
    """Landed documents that are not one UTF-8 JSON object, with the reason.

    The parser stops after the first value, so a text is parsed once inside
    brackets and once inside braces: whatever follows the value breaks at least
    one of them.
    """
    text = F.btrim(F.col("body").cast("string"), F.lit(" \t\n\r"))
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull())
    reason = (F.when(F.length(text) == 0, F.lit("empty"))
              .when(~F.is_valid_utf8("body") | ~whole, F.lit("not_json"))
              .when(~text.startswith("{"), F.lit("not_object")))
    return (landed.select("delivery_id", "run_id", "feed", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))
