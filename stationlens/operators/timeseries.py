"""Time-windowed reliability and history reports over the health mart.

Per-station sequences (streaks, outages, turnover) use windows partitioned
by station_id and ordered by (snapshot_at, run_id).  A station has at most
one fact row per run, so each window group is bounded by the number of runs,
not by the size of the network.  Everything else is a grouped aggregate
with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import (
    HEALTHY, LOW_BIKES, LOW_DOCKS, OFFLINE, share, utc_date, utc_hour,
)


def _frac(cond: F.Column, total: F.Column) -> F.Column:
    return share(F.count_if(cond), total)


def _station_order() -> Window:
    return Window.partitionBy("station_id").orderBy("snapshot_at", "run_id")


def station_reliability_daily(health: DataFrame) -> DataFrame:
    """Per station and UTC day: snapshots and the share of each problem class."""
    status = F.col("health_status")
    n = F.count(F.lit(1))
    return (health.withColumn("day", utc_date("snapshot_at"))
            .groupBy("station_id", "day")
            .agg(n.alias("snapshots"),
                 _frac(status == OFFLINE, n).alias("offline_share"),
                 _frac(status == LOW_BIKES, n).alias("low_bikes_share"),
                 _frac(status == LOW_DOCKS, n).alias("low_docks_share"),
                 _frac(status != HEALTHY, n).alias("constrained_share")))


def station_reliability_trailing(health: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day constrained share per station for each day it reported.

    Rows are first reduced to one per station and day; the window then spans
    calendar days (gaps allowed) over those daily rows.
    """
    daily = (health.withColumn("day", utc_date("snapshot_at"))
             .groupBy("station_id", "day")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count_if(F.col("health_status") != HEALTHY).alias("c")))
    w = (Window.partitionBy("station_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select(
        "station_id", "day",
        F.sum("n").over(w).alias("snapshots"),
        share(F.sum("c").over(w), F.sum("n").over(w)).alias("constrained_share"),
    )


def region_health_daily(health_with_region: DataFrame) -> DataFrame:
    """Health mix per region, day and status, with the share of the region's day."""
    counts = (health_with_region.withColumn("day", utc_date("snapshot_at"))
              .groupBy("region_id", "day", "health_status")
              .agg(F.count(F.lit(1)).alias("rows")))
    # At most four grouped rows per region and day share a window.
    total = F.sum("rows").over(Window.partitionBy("region_id", "day"))
    return counts.select("region_id", "day", "health_status", "rows",
                         share(F.col("rows"), total).alias("share"))


def hourly_health_profile(health: DataFrame) -> DataFrame:
    """Per station and UTC hour of day: how often it is low or offline."""
    status = F.col("health_status")
    n = F.count(F.lit(1))
    return (health.withColumn("hour_utc", utc_hour("snapshot_at"))
            .groupBy("station_id", "hour_utc")
            .agg(n.alias("snapshots"),
                 _frac(status == LOW_BIKES, n).alias("low_bikes_share"),
                 _frac(status == LOW_DOCKS, n).alias("low_docks_share"),
                 _frac(status == OFFLINE, n).alias("offline_share")))


def constrained_streaks(health: DataFrame) -> DataFrame:
    """Longest run of consecutive non-healthy snapshots per station.

    Islands are numbered by the count of healthy rows seen so far; the
    earliest streak wins ties.
    """
    w = _station_order()
    marked = health.select(
        "station_id", "snapshot_at", "run_id",
        (F.col("health_status") != HEALTHY).alias("bad"),
    ).withColumn("island", F.sum(F.when(~F.col("bad"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    streaks = (marked.where("bad").groupBy("station_id", "island")
               .agg(F.count(F.lit(1)).alias("len"),
                    F.min("snapshot_at").alias("start"), F.max("snapshot_at").alias("end")))
    best = streaks.groupBy("station_id").agg(
        F.min(F.struct((-F.col("len")).alias("neg"), "start", "end")).alias("b"))
    stations = health.select("station_id").distinct()
    return stations.join(best, "station_id", "left").select(
        "station_id",
        F.coalesce(-F.col("b.neg"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def offline_episodes(health: DataFrame) -> DataFrame:
    """Each maximal run of offline snapshots per station, with its recovery time."""
    w = _station_order()
    marked = health.select(
        "station_id", "snapshot_at", "run_id",
        (F.col("health_status") == OFFLINE).alias("off"),
        F.lead("snapshot_at").over(w).alias("next_at"),
    ).withColumn("island", F.sum(F.when(~F.col("off"), 1).otherwise(0)).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (marked.where("off").groupBy("station_id", "island")
            .agg(F.min(F.struct("snapshot_at", "run_id")).alias("first"),
                 F.max(F.struct("snapshot_at", "run_id", "next_at")).alias("last"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("station_id",
                    F.col("first.run_id").alias("first_run_id"),
                    F.col("first.snapshot_at").alias("started_at"),
                    F.col("last.snapshot_at").alias("last_offline_at"),
                    "snapshots",
                    F.col("last.next_at").alias("recovered_at")))


def station_turnover_daily(health: DataFrame) -> DataFrame:
    """Summed absolute change in available bikes between consecutive snapshots."""
    w = _station_order()
    pairs = health.select(
        "station_id", "snapshot_at",
        F.abs(F.col("bikes_available") - F.lag("bikes_available").over(w)).alias("change"),
        F.lag("snapshot_at").over(w).alias("prev_at"),
    ).where(F.col("prev_at").isNotNull())
    return (pairs.withColumn("day", utc_date("snapshot_at"))
            .groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("pairs"), F.sum("change").cast("long").alias("turnover")))


def region_fill_quartiles_daily(health_with_region: DataFrame) -> DataFrame:
    """Exact quartiles of the bike fill ratio per region and day, always values that occur.

    The aggregate keeps a count for each distinct value, so repeated values
    are combined before the shuffle.
    """
    quartile = "percentile_disc({}) WITHIN GROUP (ORDER BY bike_fill_ratio)"
    return (health_with_region.where(F.col("bike_fill_ratio").isNotNull())
            .groupBy("region_id", utc_date("snapshot_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), F.expr(quartile.format(0.25)).alias("q1_fill"),
                 F.expr(quartile.format(0.5)).alias("median_fill"), F.expr(quartile.format(0.75)).alias("q3_fill")))


def latest_station_state(health: DataFrame) -> DataFrame:
    """Each station's most recent classified snapshot, by (snapshot_at, run_id)."""
    latest = health.groupBy("station_id").agg(F.max(F.struct(
        "snapshot_at", "run_id", "health_status", "bikes_available", "docks_available",
        "bike_fill_ratio")).alias("s"))
    return latest.select("station_id", "s.run_id", "s.snapshot_at", "s.health_status",
                         "s.bikes_available", "s.docks_available", "s.bike_fill_ratio")


def network_fill_timeseries(health: DataFrame) -> DataFrame:
    """Network totals per run, with fill over stations of known positive capacity."""
    sized = F.col("capacity") > 0
    return health.groupBy("run_id").agg(
        F.min("snapshot_at").alias("snapshot_at"),
        F.count(F.lit(1)).alias("stations"),
        F.sum("bikes_available").cast("long").alias("total_bikes"),
        F.sum("ebikes_available").cast("long").alias("total_ebikes"),
        F.sum("docks_available").cast("long").alias("total_docks"),
        share(F.sum(F.when(sized, F.col("bikes_available"))),
              F.sum(F.when(sized, F.col("capacity")))).alias("fill_ratio"),
    )


def threshold_sensitivity(health: DataFrame, low: int = 0, high: int = 10) -> DataFrame:
    """Health mix when both thresholds take each value from ``low`` to ``high``.

    Rows are first reduced to counts per (offline, bikes, docks), with counts
    above ``high`` clamped since they compare the same for every threshold;
    only that small table is expanded across thresholds.
    """
    clamp = high + 1
    reduced = health.groupBy(
        (F.col("health_status") == OFFLINE).alias("off"),
        F.least(F.col("bikes_available"), F.lit(clamp)).alias("b"),
        F.least(F.col("docks_available"), F.lit(clamp)).alias("d"),
    ).agg(F.count(F.lit(1)).alias("n"))
    t = F.col("threshold")
    status = (F.when(F.col("off"), F.lit(OFFLINE)).when(F.col("b") <= t, F.lit(LOW_BIKES))
              .when(F.col("d") <= t, F.lit(LOW_DOCKS)).otherwise(F.lit(HEALTHY)))
    return (reduced.withColumn("threshold", F.explode(F.sequence(F.lit(low), F.lit(high))))
            .groupBy("threshold", status.alias("health_status"))
            .agg(F.sum("n").alias("rows")))


def daily_network_summary(health: DataFrame) -> DataFrame:
    """Per UTC day and status: runs that day, rows and share of the day's rows."""
    dated = health.withColumn("day", utc_date("snapshot_at"))
    per_day = dated.groupBy("day").agg(F.count_distinct("run_id").alias("runs"),
                                       F.count(F.lit(1)).alias("_total"))
    per_status = dated.groupBy("day", "health_status").agg(F.count(F.lit(1)).alias("rows"))
    return per_status.join(per_day, "day").select(
        "day", "health_status", "runs", "rows", share(F.col("rows"), F.col("_total")).alias("share"))


def weather_health_effect(health: DataFrame) -> DataFrame:
    """Constrained and low-bike shares by wet/dry and 5-degree temperature band."""
    wet = F.when(F.col("precipitation_mm") > 0, True).when(F.col("precipitation_mm") == 0, False)
    band = (F.floor(F.col("temperature_c") / 5) * 5).cast("int")
    n = F.count(F.lit(1))
    return health.groupBy(wet.alias("wet"), band.alias("temperature_band")).agg(
        n.alias("rows"),
        _frac(F.col("health_status") != HEALTHY, n).alias("constrained_share"),
        _frac(F.col("health_status") == LOW_BIKES, n).alias("low_bikes_share"),
    )


def ebike_share_region_daily(health_with_region: DataFrame) -> DataFrame:
    """Share of available bikes that are e-bikes per region and UTC day."""
    agg = (health_with_region.withColumn("day", utc_date("snapshot_at"))
           .groupBy("region_id", "day")
           .agg(F.sum("bikes_available").cast("long").alias("bikes"),
                F.sum("ebikes_available").cast("long").alias("ebikes")))
    return agg.select("region_id", "day", "bikes", "ebikes",
                      F.when(F.col("bikes") != 0, F.col("ebikes") / F.col("bikes")).alias("ebike_share"))
