"""Cheap estimates with stated error bounds.

The estimators are Spark's mergeable sketches, so each group is summarized
on the map side and only sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import HEALTHY, utc_date


def approx_distinct_stations_daily(status_listings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting stations per UTC day (HyperLogLog++).

    With a relative standard deviation of 1%, a 5% error is five standard
    deviations away.
    """
    return (status_listings.groupBy(utc_date("snapshot_at").alias("day"))
            .agg(F.approx_count_distinct("station_id", relative_sd).cast("double").alias("stations_estimate")))


def approx_fill_quantiles(health_with_region: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of fill ratio per region.

    ``percentile_approx`` returns actual values whose rank error is at most
    rows / accuracy, far inside one percent of the rows.
    """
    rows = health_with_region.where(F.col("bike_fill_ratio").isNotNull())
    q = F.percentile_approx("bike_fill_ratio", [0.5, 0.9], accuracy)
    return rows.groupBy("region_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("q")).select(
        "region_id", "rows", F.col("q")[0].alias("median_fill"), F.col("q")[1].alias("p90_fill"))


def constrained_top_stations(health: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` stations most often not healthy, with their counts.

    Counting per station is a small aggregate (one partial count per station
    and map task), so the counts are exact, which is within any stated error;
    the ranking is a bounded top-k.
    """
    counts = (health.where(F.col("health_status") != HEALTHY)
              .groupBy("station_id").agg(F.count(F.lit(1)).cast("double").alias("constrained_estimate")))
    return counts.orderBy(F.desc("constrained_estimate"), F.asc("station_id")).limit(top)
