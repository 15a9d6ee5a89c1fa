"""Load-side jobs: validation, dimension, facts and audit over staged tables.

These write what a load leaves in each warehouse table to ``out_dir``, by
default a new folder under the checkpoint folder, and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimension
from ..sources.storage import write_and_read
from ..sources.tables import read_table
from .history import History


def load_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule each staged run breaks; such runs are rejected whole."""
    return History.read(spark, base_dir).violations


def station_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current station dimension after loading every accepted run."""
    return write_and_read(History.read(spark, base_dir).stations, "dim_station", out_dir)


def status_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed status facts of accepted runs."""
    return write_and_read(History.read(spark, base_dir).status_facts, "fact_station_status", out_dir)


def weather_facts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The weather fact of each accepted run."""
    return write_and_read(History.read(spark, base_dir).weather_facts, "fact_weather", out_dir)


def run_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One audit row per accepted run with its staged row counts."""
    return write_and_read(History.read(spark, base_dir).audit(), "run_audit", out_dir)


def station_dim_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Versioned station attributes with validity intervals."""
    h = History.read(spark, base_dir)
    return write_and_read(dimension.station_history(h.staged.station_registry, h.candidates), "dim_station_history", out_dir)


def station_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations whose attributes changed since the stored registry."""
    h = History.read(spark, base_dir)
    return dimension.station_changes(read_table(spark, base_dir, "station_registry"), h.stations)


def namesake_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names held by several station ids in the current dimension."""
    return dimension.namesake_stations(History.read(spark, base_dir).stations)
