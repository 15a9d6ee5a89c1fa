"""Mart and report jobs over a folder of staged tables.

Each function takes a session and a folder and returns a lazy DataFrame. The
folder holds either staged tables, which are validated first, or a loaded
warehouse, whose stored facts are read as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import health as health_ops
from ..operators import rebalancing, reports
from ..operators.facts import capture_times
from ..sources.tables import read_table
from .history import History
from .warehouse import Warehouse


def loaded_mart(spark: SparkSession, folder: str, run_ids: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Station health and the loaded runs of a warehouse or of staged tables.

    With ``run_ids``, only the stored days of those runs are read from a warehouse.
    """
    warehouse = Warehouse(spark, folder)
    if warehouse.versions:
        return warehouse.health(run_ids), warehouse.audit().select("run_id")
    history = History.read(spark, folder)
    return history.health, history.accepted_runs


def station_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """The station-health mart over every accepted run."""
    return loaded_mart(spark, base_dir)[0]


def attention_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run's non-healthy stations ranked for rebalancing and repair."""
    return health_ops.attention_queue(loaded_mart(spark, base_dir)[0])


def attention_since(queue: DataFrame, captures: DataFrame, instant: dt.datetime | None = None) -> DataFrame:
    """The whole queue of each run captured after ``instant``; of every run without one.

    ``captures`` has run_id and captured_at, one row per run. A consumer who
    passes the time of its previous poll gets every run once.
    """
    new = captures if instant is None else captures.where(F.col("captured_at") > F.lit(instant))
    return queue.join(F.broadcast(new), "run_id")


def attention_polls(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a consumer gets who polls the attention queues at every UTC midnight."""
    h = History.read(spark, base_dir)
    captures = capture_times(h.staged.capture_runs, h.staged.station_listings)
    at, day = F.unix_micros("captured_at"), F.lit(86_400_000_000)
    midnight = F.timestamp_micros(at + F.pmod(-at, day))
    queue = attention_since(health_ops.attention_queue(h.health), captures)
    return queue.select(midnight.alias("polled_at"), "captured_at", *health_ops.ATTENTION_COLUMNS)


def attention_top25(spark: SparkSession, base_dir: str, limit: int = 25) -> DataFrame:
    """The exported top of each run's attention queue."""
    return health_ops.attention_top(loaded_mart(spark, base_dir)[0], limit)


def health_breakdown(spark: SparkSession, base_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    """Stations per health status and run."""
    return reports.health_breakdown(loaded_mart(spark, base_dir, run_ids)[0], run_ids)


def network_health(spark: SparkSession, base_dir: str, run_ids: list[str] | None = None) -> DataFrame:
    """Health breakdown with percentages and rank per run."""
    return reports.network_health(loaded_mart(spark, base_dir, run_ids)[0], run_ids)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations classified and status map per accepted run."""
    return reports.run_summary(*loaded_mart(spark, base_dir))


def persistent_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 20 station names by share of snapshots not healthy."""
    return reports.persistent_constraints(loaded_mart(spark, base_dir)[0])


def rebalancing_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bikes to move between stations in every run, nearest pairs first."""
    thresholds = health_ops.validate_thresholds(read_table(spark, base_dir, "station_thresholds"))
    return rebalancing.rebalancing_plan(loaded_mart(spark, base_dir)[0], thresholds)


def health_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated thresholds row; raises when the table is invalid."""
    df = read_table(spark, base_dir, "station_thresholds")
    health_ops.validate_thresholds(df)
    return df
