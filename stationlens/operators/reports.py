"""Network health reports over the station-health mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import HEALTHY, round_half_away, round_half_up


def health_breakdown(health: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """Stations per health status in each run; absent statuses have no row."""
    if run_ids is not None:
        health = health.where(F.col("run_id").isin(list(run_ids)))
    return health.groupBy("run_id", "health_status").agg(F.count(F.lit(1)).alias("stations"))


def network_health(health: DataFrame, run_ids: list[str] | None = None) -> DataFrame:
    """Breakdown with each status's percentage of the run, largest first.

    The window runs per run over at most four grouped rows.
    """
    b = health_breakdown(health, run_ids)
    per_run = Window.partitionBy("run_id")
    order = Window.partitionBy("run_id").orderBy(F.desc("stations"), F.asc("health_status"))
    pct = 100.0 * F.col("stations").cast("double") / F.sum("stations").over(per_run)
    return b.select(
        "run_id", "health_status", "stations",
        round_half_up(pct, 1).alias("station_pct"),
        F.row_number().over(order).alias("breakdown_rank"),
    )


def run_summary(health: DataFrame, accepted_runs: DataFrame) -> DataFrame:
    """Per accepted run: stations classified and a status-to-count map.

    Map entries are ordered by count descending, then status.  A run without
    classified stations gets 0 and an empty map.
    """
    b = health_breakdown(health)
    entries = (b.groupBy("run_id").agg(
        F.sum("stations").alias("station_count"),
        F.sort_array(F.collect_list(F.struct(
            (-F.col("stations")).alias("k"), F.col("health_status").alias("s"),
            F.col("stations").alias("n")))).alias("e")))
    summary = accepted_runs.select("run_id").join(entries, "run_id", "left")
    breakdown = F.map_from_entries(F.transform(
        F.coalesce(F.col("e"), F.array().cast("array<struct<k:bigint,s:string,n:bigint>>")),
        lambda x: F.struct(x["s"], x["n"])))
    return summary.select(
        "run_id",
        F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
        breakdown.cast("map<string,bigint>").alias("health_breakdown"),
    )


def persistent_constraints(health: DataFrame, min_snapshots: int = 3, top: int = 20) -> DataFrame:
    """Station names most often not healthy over all snapshots.

    Groups by name, so namesakes merge; keeps names with at least
    ``min_snapshots`` rows and returns the ``top`` by rounded share, then
    snapshots, then name.
    """
    agg = health.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("snapshots"),
        round_half_away(F.avg((F.col("health_status") != HEALTHY).cast("int")), 3).alias("constrained_share"),
        round_half_away(F.avg("bikes_available"), 1).alias("avg_bikes"),
        round_half_away(F.avg("docks_available"), 1).alias("avg_docks"),
    ).where(F.col("snapshots") >= min_snapshots)
    order = [F.desc("constrained_share"), F.desc("snapshots"), F.asc("station_name")]
    best = agg.orderBy(*order).limit(top)
    # The ranking window runs over the ``top`` rows of the bounded top-k only.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("constraint_rank"),
        "station_name", "snapshots", "constrained_share", "avg_bikes", "avg_docks",
    )
