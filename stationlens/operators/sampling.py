"""Key-consistent compact samples of landed feed documents.

A sample keeps the first N stations of each run's information feed, the
status elements of exactly those stations, and the weather document, so the
sample loads and joins like a full capture.  Elements are carried as
variants, which keep unknown fields and array order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import feeds


def _check_limit(station_limit: int) -> None:
    if station_limit < 0:
        raise ValueError("station_limit must be at least 0")


def sampled_runs(documents: DataFrame) -> DataFrame:
    """Runs whose information and status documents both parse."""
    return (documents.where(F.col("feed").isin("station_information", "station_status"))
            .groupBy("run_id").agg(F.count_distinct("feed").alias("n"))
            .where(F.col("n") == 2).select("run_id"))


def matched_sample(documents: DataFrame, station_limit: int = 200) -> DataFrame:
    """(run_id, position, station_id) of status elements of the first N stations.

    ``documents`` are landed, parseable documents with run_id, feed,
    captured_at and body.  Ids compare as exact text; NULL ids never match.
    """
    _check_limit(station_limit)
    runs = sampled_runs(documents)
    docs = documents.join(runs, "run_id", "left_semi")
    info = feeds.flatten_stations(docs.where(F.col("feed") == "station_information"))
    ids = (info.where((F.col("position") < station_limit) & F.col("station_id").isNotNull())
           .select("run_id", "station_id").distinct())
    status = feeds.flatten_status(docs.where(F.col("feed") == "station_status"))
    return status.join(ids, ["run_id", "station_id"], "left_semi").select("run_id", "position", "station_id")


def sample_counts(documents: DataFrame, station_limit: int = 200) -> DataFrame:
    """Per sampled run: stations kept (at most N) and matched status elements."""
    _check_limit(station_limit)
    runs = sampled_runs(documents)
    info = (documents.where(F.col("feed") == "station_information")
            .join(runs, "run_id", "left_semi")
            .select("run_id", F.from_json(F.col("body").cast("string"), feeds.ENVELOPE).alias("d")))
    kept = info.select("run_id", F.least(F.coalesce(F.size("d.data.stations"), F.lit(0)),
                                         F.lit(station_limit)).cast("long").alias("station_count"))
    kept = kept.where(F.col("station_count") >= 0)
    matched = (matched_sample(documents, station_limit)
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("status_count")))
    return kept.join(matched, "run_id", "left").select(
        "run_id", "station_count", F.coalesce("status_count", F.lit(0)).cast("long").alias("status_count"))


def _replace_stations(doc: F.Column, stations: F.Column) -> F.Column:
    """The envelope variant with data.stations replaced, other fields kept."""
    root = F.variant_get(doc, "$", "map<string,variant>")
    data = F.variant_get(doc, "$.data", "map<string,variant>")
    new_data = F.map_concat(F.map_filter(data, lambda k, v: k != "stations"),
                            F.create_map(F.lit("stations"), F.to_variant_object(stations)))
    return F.map_concat(F.map_filter(root, lambda k, v: k != "data"),
                        F.create_map(F.lit("data"), F.to_variant_object(new_data)))


def write_samples(documents: DataFrame, station_limit: int, sample_dir: str) -> None:
    """Write compact documents per run and feed plus a provenance record per run.

    Information documents keep their first N elements; status documents keep
    the elements of those stations in their original order; weather
    documents are copied unchanged.
    """
    _check_limit(station_limit)
    runs = sampled_runs(documents)
    docs = documents.join(runs, "run_id", "left_semi")
    parsed = docs.withColumn("v", F.parse_json(F.col("body").cast("string")))
    elements = F.variant_get(F.col("v"), "$.data.stations", "array<variant>")
    info = parsed.where(F.col("feed") == "station_information").select(
        "run_id", "v", F.slice(F.coalesce(elements, F.array().cast("array<variant>")), 1,
                               max(station_limit, 1)).alias("kept"))
    if station_limit == 0:
        info = info.withColumn("kept", F.array().cast("array<variant>"))
    ids = info.select("run_id", F.transform(
        "kept", lambda e: F.variant_get(e, "$.station_id", "string")).alias("ids"))
    info_out = info.select("run_id", F.lit("station_information").alias("feed"),
                           F.to_json(_replace_stations(F.col("v"), F.col("kept"))).alias("value"))
    status = (parsed.where(F.col("feed") == "station_status").join(ids, "run_id")
              .select("run_id", "v", F.filter(
                  F.coalesce(elements, F.array().cast("array<variant>")),
                  lambda e: F.array_contains(F.col("ids"), F.variant_get(e, "$.station_id", "string"))
              ).alias("kept")))
    status_out = status.select("run_id", F.lit("station_status").alias("feed"),
                               F.to_json(_replace_stations(F.col("v"), F.col("kept"))).alias("value"))
    weather_out = docs.where(F.col("feed") == "weather").select(
        "run_id", "feed", F.col("body").cast("string").alias("value"))
    (info_out.unionByName(status_out).unionByName(weather_out)
     .write.mode("overwrite").partitionBy("run_id", "feed").text(f"{sample_dir}/documents"))
    counts = sample_counts(documents, station_limit)
    provenance = docs.groupBy("run_id").agg(
        F.min("captured_at").alias("captured_at"),
        F.map_from_entries(F.collect_list(F.struct("feed", "source_url"))).alias("sources"))
    (provenance.join(counts, "run_id")
     .write.mode("overwrite").json(f"{sample_dir}/provenance"))
