"""Published outputs: the run summary JSON, the attention CSV, staging CSV.

Only the latest run that is accepted and passes its quality gate is
published; failing runs are never exported.  Each export is a bounded
result (one summary row, at most 25 queue rows), so it is moved to one
partition and written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import health as health_ops
from ..operators import quality, reports, timeseries
from ..operators.facts import latest_capture
from ..session import scratch_dir
from .history import History

CSV_WRITE_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "emptyValue": "",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8", "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "nullValue": "", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "mode": "FAILFAST",
}
ATTENTION_CSV_COLUMNS = ("station_name", "bikes_available", "docks_available", "disabled_assets",
                         "health_status", "bike_fill_ratio")


def published_run(h: History) -> DataFrame:
    """The accepted, gate-passing run with the greatest (captured_at, run_id)."""
    s = h.staged
    gate = quality.quality_gate(quality.check_metrics(s.capture_runs, s.status_listings, h.stations))
    passing = gate.where("passed").select("run_id").join(h.accepted_runs, "run_id", "left_semi")
    return (passing.join(latest_capture(s.capture_runs), "run_id")
            .orderBy(F.desc("captured_at"), F.desc("run_id")).limit(1).select("run_id"))


def published_rows(h: History) -> tuple[DataFrame, DataFrame]:
    """Station health and run id of the published run; both empty if there is none.

    The id is looked up first, so it filters the scans and only that run is
    classified and ranked.
    """
    run = published_run(h).first()
    only = F.lit(False) if run is None else F.col("run_id") == run["run_id"]
    return h.health.where(only), h.accepted_runs.where(only)


def export_summary(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Summary of the latest passing run, written as one JSON document."""
    summary = reports.run_summary(*published_rows(History.read(spark, base_dir)))
    target = output_dir or scratch_dir(spark, "exports")
    if not summary.isEmpty():
        summary.repartition(1).write.mode("overwrite").json(f"{target}/pipeline_summary")
    return summary


def export_attention(spark: SparkSession, base_dir: str, output_dir: str | None = None,
                     limit: int = 25) -> DataFrame:
    """Top of the latest passing run's attention queue, written as one CSV file."""
    health, _ = published_rows(History.read(spark, base_dir))
    top = health_ops.attention_top(health, limit)
    target = output_dir or scratch_dir(spark, "exports")
    if not top.isEmpty():
        (top.repartition(1).sortWithinPartitions("queue_rank").select(*ATTENTION_CSV_COLUMNS)
         .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(f"{target}/stations_needing_attention"))
    return top


def station_states(h: History) -> DataFrame:
    """Every known station's place, latest state and constrained share of its last seven days."""
    latest = timeseries.latest_station_state(h.health).select(
        "station_id", "health_status", "snapshot_at", "bikes_available", "docks_available")
    share = (timeseries.station_reliability_trailing(h.health, 7)
             .groupBy("station_id").agg(F.max_by("constrained_share", "day").alias("constrained_share")))
    return (h.stations.select("station_id", "station_name", "longitude", "latitude")
            .join(latest, "station_id", "left").join(share, "station_id", "left"))


def geojson_lines(places: DataFrame) -> DataFrame:
    """One GeoJSON FeatureCollection as text lines in one partition, a line for each row.

    ``places`` has station_id, longitude and latitude; all its other columns
    become properties too.
    """
    point = F.struct(F.lit("Point").alias("type"), F.array("longitude", "latitude").alias("coordinates"))
    properties = F.struct(*[c for c in places.columns if c not in ("longitude", "latitude")])
    feature = F.to_json(F.struct(F.lit("Feature").alias("type"), point.alias("geometry"), properties.alias("properties")),
                        {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    ends = places.sparkSession.createDataFrame(
        [(0, None, '{"type":"FeatureCollection","features":['), (2, None, "]}")], "part int, station_id string, line string")
    ordered = (places.select(F.lit(1).alias("part"), "station_id", feature.alias("line")).union(ends)
               .repartition(1).sortWithinPartitions("part", "station_id").withColumn("at", F.monotonically_increasing_id()))
    comma = F.when((F.col("part") == 1) & (F.col("at") > 1), ",").otherwise("")
    return ordered.select(F.concat(comma, "line").alias("value"))


def station_map(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """The station map, also written as one GeoJSON document."""
    states = station_states(History.read(spark, base_dir))
    target = output_dir or scratch_dir(spark, "exports")
    geojson_lines(states).write.mode("overwrite").text(f"{target}/station_map")
    return states


STAGING_CSV_COLUMNS = tuple(c for c in schemas.STATION_LISTINGS.fieldNames() if c != "rental_methods")


def write_staging_csv(station_listings: DataFrame, staging_dir: str) -> None:
    """Write station listings as header CSV, one folder per run.

    The run id stays a column of the files; the folder key is a copy of it.
    """
    (station_listings.select(*STAGING_CSV_COLUMNS, F.col("run_id").alias("run"))
     .write.mode("overwrite").options(**CSV_WRITE_OPTIONS).partitionBy("run").csv(staging_dir))


def read_staging_csv(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Read staged listings back with their declared types."""
    schema = schemas.struct_schema(*[(f.name, f.dataType) for f in schemas.STATION_LISTINGS.fields
                               if f.name != "rental_methods"], ("run", schemas.S))
    return (spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(staging_dir)
            .select(*STAGING_CSV_COLUMNS))


def staging_csv_roundtrip(spark: SparkSession, base_dir: str, staging_dir: str | None = None) -> DataFrame:
    """Write the staged listings as CSV and read them back."""
    from ..sources.tables import read_table

    target = staging_dir or scratch_dir(spark, "staging-csv")
    write_staging_csv(read_table(spark, base_dir, "station_listings"), target)
    return read_staging_csv(spark, target)
