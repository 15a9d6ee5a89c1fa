"""Flattening landed JSON feed documents into typed staging rows.

Each document is parsed with ``from_json`` against an explicit envelope
schema and its station array is exploded with positions, all inside one
whole-stage-generated pipeline: parse, explode and project fuse, and one
document is one task's unit of work.  Identifiers are declared as text so
numeric ids arrive in plain decimal and '007' stays '007'; flags are read as
text so both true/false and 1/0 survive; counts are read as doubles and
narrowed to int.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import epoch_seconds_to_timestamp, flag_to_bool

S, D = T.StringType(), T.DoubleType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


INFO_ELEMENT = _struct(("station_id", S), ("name", S), ("lat", D), ("lon", D), ("capacity", D),
                       ("region_id", S), ("station_type", S))
STATUS_ELEMENT = _struct(
    ("station_id", S), ("last_reported", D), ("num_bikes_available", D), ("num_ebikes_available", D),
    ("num_bikes_disabled", D), ("num_docks_available", D), ("num_docks_disabled", D),
    ("is_installed", S), ("is_renting", S), ("is_returning", S))


# Elements stay JSON text at first, so one that is no object spoils only its own row.
ENVELOPE = _struct(("last_updated", D), ("data", _struct(("stations", T.ArrayType(S, True)))))
WEATHER_DOCUMENT = _struct(("latitude", D), ("longitude", D), ("current", _struct(
    ("time", S), ("temperature_2m", D), ("precipitation", D), ("wind_speed_10m", D))))

# Malformed documents parse to NULL (and give no rows) instead of failing the
# batch; they are reported separately as parse errors.
_JSON_OPTIONS = {"mode": "PERMISSIVE"}


def _parse(body: str, schema: T.StructType) -> F.Column:
    return F.from_json(F.col(body).cast("string"), schema, _JSON_OPTIONS)


def _exploded(documents: DataFrame, element: T.StructType, *carry: str) -> DataFrame:
    parsed = documents.select(*carry, _parse("body", ENVELOPE).alias("doc"))
    rows = parsed.select(*carry, F.col("doc.last_updated").alias("_last_updated"),
                         F.posexplode(F.col("doc.data.stations")).alias("position", "text"))
    return rows.select(*carry, "_last_updated", "position", _parse("text", element).alias("e"))


def flatten_stations(info_documents: DataFrame) -> DataFrame:
    """One typed row per element of each information document's station array.

    ``info_documents`` has run_id, captured_at and body columns.
    """
    rows = _exploded(info_documents, INFO_ELEMENT, "run_id", "captured_at")
    return rows.select(
        "run_id", F.col("position").cast("int").alias("position"), "captured_at",
        F.col("e.station_id").alias("station_id"), F.col("e.name").alias("station_name"),
        F.col("e.lat").alias("latitude"), F.col("e.lon").alias("longitude"),
        F.col("e.capacity").try_cast("int").alias("capacity"),
        F.col("e.region_id").alias("region_id"), F.col("e.station_type").alias("station_type"),
    )


def flatten_status(status_documents: DataFrame) -> DataFrame:
    """One typed row per element of each status document's station array."""
    rows = _exploded(status_documents, STATUS_ELEMENT, "run_id")

    def count(name: str) -> F.Column:
        return F.col(f"e.{name}").try_cast("int")

    return rows.select(
        "run_id", F.col("position").cast("int").alias("position"),
        epoch_seconds_to_timestamp("_last_updated").alias("snapshot_at"),
        F.col("e.station_id").alias("station_id"),
        epoch_seconds_to_timestamp("e.last_reported").alias("last_reported_at"),
        count("num_bikes_available").alias("bikes_available"),
        count("num_ebikes_available").alias("ebikes_available"),
        count("num_bikes_disabled").alias("bikes_disabled"),
        count("num_docks_available").alias("docks_available"),
        count("num_docks_disabled").alias("docks_disabled"),
        flag_to_bool("e.is_installed").alias("is_installed"),
        flag_to_bool("e.is_renting").alias("is_renting"),
        flag_to_bool("e.is_returning").alias("is_returning"),
    )


def flatten_weather(weather_documents: DataFrame) -> DataFrame:
    """One row per weather document: coordinates and current conditions."""
    doc = weather_documents.select("run_id", _parse("body", WEATHER_DOCUMENT).alias("w"))
    return doc.where(F.col("w").isNotNull()).select(
        "run_id",
        F.when(F.col("w.current.time").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"),
               F.col("w.current.time").try_cast("timestamp_ntz")).alias("observed_at"),
        F.col("w.latitude").alias("latitude"), F.col("w.longitude").alias("longitude"),
        F.col("w.current.temperature_2m").alias("temperature_c"),
        F.col("w.current.precipitation").alias("precipitation_mm"),
        F.col("w.current.wind_speed_10m").alias("wind_speed_kmh"),
    )
