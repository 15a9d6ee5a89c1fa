"""Exact counts per run that need the number of different stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def numbered(stations: DataFrame) -> DataFrame:
    """Every station id with a number of its own; the numbers of a partition follow one another."""
    return stations.select("station_id", F.monotonically_increasing_id().alias("station_number"))


def count_with_stations(rows: DataFrame, keys: list[str], counts: dict[str, Column], name: str) -> DataFrame:
    """Per ``keys``, the ``counts`` and, as ``name``, how many different station ids the rows hold.

    ``count_distinct`` would shuffle a row for each run and station. Here each
    station has a number and so a bit in one of a few 64-bit words. The rows of a
    run lie together, so most of them are reduced to these words where they are
    read, and only the words are shuffled. NULL ids are not counted.
    Rows with a ``station_number`` already keep it.
    """
    if "station_number" not in rows.columns:
        ids = rows.where("station_id IS NOT NULL").select("station_id").distinct()
        rows = rows.join(F.broadcast(numbered(ids)), "station_id", "left")
    bit = F.expr("shiftleft(1L, CAST(station_number % 64 AS INT))")
    words = (rows.groupBy(*keys, F.expr("station_number div 64").alias("_word"))
             .agg(F.bit_or(bit).alias("_stations"), *[c.alias(n) for n, c in counts.items()]))
    stations = F.coalesce(F.sum(F.bit_count("_stations")), F.lit(0)).alias(name)
    return words.groupBy(*keys).agg(*[F.sum(n).alias(n) for n in counts], stations)
