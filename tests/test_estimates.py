"""Estimates and learned models against exact or held-out references."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlens.functions.expressions import utc_date
from stationlens.plans import analytics
from stationlens.plans.history import History
from stationlens.sources.tables import read_table


def test_distinct_estimates_within_five_percent(spark, sf_medium):
    est = analytics.approx_distinct_stations_daily(spark, sf_medium)
    exact = (read_table(spark, sf_medium, "status_listings").where(F.col("station_id").isNotNull())
             .groupBy(utc_date("snapshot_at").alias("day")).agg(F.count_distinct("station_id").alias("n")))
    joined = est.join(exact, "day", "full")
    assert joined.where(F.col("n").isNull() | F.col("stations_estimate").isNull()).count() == 0
    assert joined.where(F.abs(F.col("stations_estimate") - F.col("n")) > 0.05 * F.col("n")).count() == 0


def test_fill_quantiles_within_rank_error(spark, sf_medium):
    got = analytics.approx_fill_quantiles(spark, sf_medium)
    h = History.read(spark, sf_medium).health_with_region.where(F.col("bike_fill_ratio").isNotNull())
    w = Window.partitionBy("region_id").orderBy("bike_fill_ratio")
    ranked = h.select("region_id", "bike_fill_ratio", F.row_number().over(w).alias("r"),
                      F.count(F.lit(1)).over(Window.partitionBy("region_id")).alias("n"))
    for q, col in ((0.5, "median_fill"), (0.9, "p90_fill")):
        cond = [ranked["region_id"].eqNullSafe(got["region_id"]),
                ranked["bike_fill_ratio"] == got[col]]
        hits = (ranked.join(got, cond)
                .where(F.abs(F.col("r") - q * F.col("n")) <= 0.01 * F.col("n") + 1)
                .select(ranked["region_id"]).distinct().count())
        assert hits == got.count()


def test_profile_clusters_cover_stations(spark, sf_medium):
    out = analytics.station_profile_clusters(spark, sf_medium)
    health = History.read(spark, sf_medium).health.where(F.col("bike_fill_ratio").isNotNull())
    assert out.count() == health.select("station_id").distinct().count()
    assert out.select("cluster").distinct().count() <= 6
    assert out.where(F.col("distance") < 0).count() == 0
