"""The station-health mart and the attention queue built on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    HEALTHY, fill_ratio, health_status, round_half_up, severity,
)
from .ranking import rank_within_groups, top_k_within_groups


class ThresholdError(ValueError):
    """The thresholds table is not exactly one valid row."""


@dataclass(frozen=True)
class Thresholds:
    low_bike_threshold: int
    low_dock_threshold: int


def validate_thresholds(station_thresholds: DataFrame) -> Thresholds:
    """Check the one-row thresholds table and return its values.

    Reads at most two rows back: the table must have exactly one row with
    config_id 1 and both thresholds non-NULL and at least 0.
    """
    rows = station_thresholds.select("config_id", "low_bike_threshold", "low_dock_threshold").limit(2).collect()
    if len(rows) != 1:
        raise ThresholdError(f"station_thresholds must hold exactly one row, found {len(rows)}"
                             + (" or more" if len(rows) == 2 else ""))
    row = rows[0]
    if row.config_id != 1:
        raise ThresholdError(f"station_thresholds config_id must be 1, found {row.config_id}")
    for name in ("low_bike_threshold", "low_dock_threshold"):
        value = row[name]
        if value is None:
            raise ThresholdError(f"station_thresholds {name} is NULL")
        if value < 0:
            raise ThresholdError(f"station_thresholds {name} must be at least 0, found {value}")
    return Thresholds(int(row.low_bike_threshold), int(row.low_dock_threshold))


def station_health(status_facts: DataFrame, stations: DataFrame, weather_facts: DataFrame,
                   thresholds: Thresholds, extra_station_columns: tuple[str, ...] = ()) -> DataFrame:
    """Status facts joined to current station attributes and the run's weather.

    Orphan status rows drop out (inner join on station_id); weather is the
    same run's row or NULL.  Thresholds are validated literals, so the
    classification folds into the projection with no join at all.  The
    dimension has one row per station and the weather one per run, where the
    facts have one for each pair of them, so both are broadcast and the facts
    are never shuffled.
    ``extra_station_columns`` appends dimension columns such as region_id.
    """
    dim = stations.select("station_id", "station_name", "latitude", "longitude", "capacity",
                          *extra_station_columns)
    weather = weather_facts.select("run_id", "temperature_c", "precipitation_mm", "wind_speed_kmh")
    joined = status_facts.join(F.broadcast(dim), "station_id").join(F.broadcast(weather), "run_id", "left")
    return joined.select(
        "run_id", "snapshot_at", "station_id", "station_name", "latitude", "longitude", "capacity",
        "bikes_available", "ebikes_available", "docks_available", "bikes_disabled", "docks_disabled",
        "is_renting", "is_returning", "temperature_c", "precipitation_mm", "wind_speed_kmh",
        health_status("is_installed", "is_renting", "is_returning", "bikes_available",
                      "docks_available", F.lit(thresholds.low_bike_threshold),
                      F.lit(thresholds.low_dock_threshold)).alias("health_status"),
        fill_ratio("bikes_available", "capacity").alias("bike_fill_ratio"),
        *extra_station_columns,
    )


ATTENTION_COLUMNS = (
    "run_id", "queue_rank", "station_id", "station_name", "bikes_available", "docks_available",
    "disabled_assets", "health_status", "bike_fill_ratio",
)


def _attention_rows(health: DataFrame) -> DataFrame:
    return health.where(F.col("health_status") != HEALTHY).select(
        "run_id", "station_id", "station_name", "bikes_available", "docks_available",
        (F.col("bikes_disabled") + F.col("docks_disabled")).alias("disabled_assets"),
        "health_status",
        round_half_up("bike_fill_ratio", 2).alias("bike_fill_ratio"),
        severity("health_status").alias("_severity"),
    )


# Queue order inside a run: severity, most disabled assets first, then name
# by byte order and id to make the order total.
def _queue_order() -> list[F.Column]:
    return [F.col("_severity").asc(), F.col("disabled_assets").desc_nulls_last(),
            F.col("station_name").asc_nulls_first(), F.col("station_id").asc()]


def attention_queue(health: DataFrame) -> DataFrame:
    """Every non-healthy station of every run, ranked from 1 per run."""
    ranked = rank_within_groups(_attention_rows(health), ["run_id"], _queue_order(), "queue_rank")
    return ranked.select(*ATTENTION_COLUMNS)


def attention_top(health: DataFrame, limit: int = 25) -> DataFrame:
    """The first ``limit`` rows of each run's attention queue."""
    if limit < 0:
        raise ValueError("limit must be at least 0")
    ranked = top_k_within_groups(_attention_rows(health), ["run_id"], _queue_order(), limit, "queue_rank")
    return ranked.select(*ATTENTION_COLUMNS)
