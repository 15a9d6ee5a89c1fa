"""Readers for the input tables, always with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table by name with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class StagedHistory:
    """The staged tables of a history of runs plus the stored dimension.

    Each field is a lazy DataFrame; nothing is read until an action runs.
    """

    capture_runs: DataFrame
    station_listings: DataFrame
    status_listings: DataFrame
    weather_readings: DataFrame
    station_registry: DataFrame
    station_thresholds: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "StagedHistory":
        return cls(*(read_table(spark, base_dir, name) for name in (
            "capture_runs", "station_listings", "status_listings",
            "weather_readings", "station_registry", "station_thresholds",
        )))

    def replace(self, **frames: DataFrame) -> "StagedHistory":
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        values.update(frames)
        return StagedHistory(**values)
