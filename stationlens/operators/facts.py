"""Typed fact rows and the load audit of accepted runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import flag_to_bool
from ..schemas import FLAG_COLUMNS, STATUS_COUNT_COLUMNS
from .validation import accepted_only


def typed_status(status_listings: DataFrame, *keep: str) -> DataFrame:
    """Status rows with delivered flag text converted to booleans, and the columns to ``keep``."""
    return status_listings.select(
        *keep, "run_id", "snapshot_at", "station_id", "last_reported_at", *STATUS_COUNT_COLUMNS,
        *[flag_to_bool(c).alias(c) for c in FLAG_COLUMNS],
    )


def status_facts(status_listings: DataFrame, violations: DataFrame) -> DataFrame:
    """Status facts of accepted runs: one typed row per run and station."""
    return typed_status(accepted_only(status_listings, violations))


def weather_facts(weather_readings: DataFrame, violations: DataFrame) -> DataFrame:
    """The single weather row of each accepted run, unchanged."""
    return accepted_only(weather_readings, violations).select(
        "run_id", "observed_at", "latitude", "longitude",
        "temperature_c", "precipitation_mm", "wind_speed_kmh",
    )


def station_candidates(station_listings: DataFrame, violations: DataFrame) -> DataFrame:
    """Station listings of accepted runs, the input of the dimension upsert."""
    return accepted_only(station_listings, violations)


def latest_capture(capture_runs: DataFrame) -> DataFrame:
    """Per run, its latest capture time and that capture's mode."""
    return capture_runs.groupBy("run_id").agg(
        F.max("captured_at").alias("captured_at"),
        F.max_by("mode", "captured_at").alias("mode"),
        F.count(F.lit(1)).alias("captures"),
    )


def capture_times(capture_runs: DataFrame, station_listings: DataFrame) -> DataFrame:
    """Per run, its latest capture time in the run list or its own listings."""
    both = capture_runs.select("run_id", "captured_at").union(station_listings.select("run_id", "captured_at"))
    return both.groupBy("run_id").agg(F.max("captured_at").alias("captured_at"))


def run_audit(capture_runs: DataFrame, station_listings: DataFrame, status_listings: DataFrame,
              weather_readings: DataFrame, violations: DataFrame,
              loaded_at: F.Column | None = None) -> DataFrame:
    """One audit row per accepted run: load time, source mode, staged counts."""
    from .validation import all_runs

    runs = accepted_only(all_runs(capture_runs, station_listings, status_listings, weather_readings),
                         violations)
    counts = [
        station_listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("station_rows")),
        status_listings.groupBy("run_id").agg(F.count(F.lit(1)).alias("status_rows")),
        weather_readings.groupBy("run_id").agg(F.count(F.lit(1)).alias("weather_rows")),
    ]
    out = runs.join(latest_capture(capture_runs).select("run_id", "mode"), "run_id", "left")
    for c in counts:
        out = out.join(c, "run_id", "left")
    return out.select(
        "run_id",
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("loaded_at"),
        F.col("mode").alias("source_mode"),
        *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("station_rows", "status_rows", "weather_rows")],
    )
