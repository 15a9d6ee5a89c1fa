"""History analytics, diagnostics and quality jobs over a folder of staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approximate, diagnostics, quality, timeseries
from ..session import scratch_dir
from ..sources import storage
from ..sources.tables import StagedHistory
from .history import History


def _metrics(h: History) -> DataFrame:
    s = h.staged
    return quality.check_metrics(s.capture_runs, s.status_listings, h.stations)


def _own_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metrics of the checks that need no station, so neither loads nor the dimension are worked out."""
    staged = StagedHistory.read(spark, base_dir)
    rows = staged.status_listings.select("*", F.lit(True).alias("_known"), *[F.lit(None).cast("double").alias(c) for c in ("_lat", "_lon")])
    return quality.metrics_from_matched(staged.capture_runs, rows)


# Quality checks -----------------------------------------------------------

def check_rows_present(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run has status rows."""
    return quality.single_check(_own_metrics(spark, base_dir), "status_rows_present")


def check_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """No station appears twice in a run's status."""
    return quality.single_check(_own_metrics(spark, base_dir), "no_duplicate_station_status")


def check_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every status row belongs to a known station."""
    return quality.single_check(_metrics(History.read(spark, base_dir)), "no_orphan_station_status")


def check_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """No negative bike or dock counts."""
    return quality.single_check(_own_metrics(spark, base_dir), "nonnegative_inventory")


def check_coordinates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reported stations lie inside the service area."""
    return quality.single_check(_metrics(History.read(spark, base_dir)), "valid_station_coordinates")


def check_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """At least 95% of a run's status rows have station metadata."""
    return quality.single_check(_metrics(History.read(spark, base_dir)), "station_metadata_coverage")


def quality_report(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """All six checks for every run, also written as a new version of a results table.

    Six small rows per run do not justify a folder per run, so the table is
    written whole, as the next version under ``quality_report``.
    """
    report = quality.quality_report(_metrics(History.read(spark, base_dir)))
    target = output_dir or scratch_dir(spark, "quality")
    path = storage.write_new_version(report, f"{target}/quality_report")
    return spark.read.schema(report.schema).parquet(path).select(*report.columns)


def quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run: passed, and the failed check names in order."""
    return quality.quality_gate(_metrics(History.read(spark, base_dir)))


def quality_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs and failures per capture day and check."""
    h = History.read(spark, base_dir)
    return quality.quality_trend(quality.quality_report(_metrics(h)), h.staged.capture_runs)


# Reliability and history --------------------------------------------------

def station_reliability_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.station_reliability_daily(History.read(spark, base_dir).health)


def station_reliability_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.station_reliability_trailing(History.read(spark, base_dir).health, 7)


def region_health_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.region_health_daily(History.read(spark, base_dir).health_with_region)


def hourly_health_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.hourly_health_profile(History.read(spark, base_dir).health)


def constrained_streaks(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.constrained_streaks(History.read(spark, base_dir).health)


def offline_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.offline_episodes(History.read(spark, base_dir).health)


def station_turnover_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.station_turnover_daily(History.read(spark, base_dir).health)


def latest_station_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.latest_station_state(History.read(spark, base_dir).health)


def network_fill_timeseries(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.network_fill_timeseries(History.read(spark, base_dir).health)


def threshold_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.threshold_sensitivity(History.read(spark, base_dir).health)


def daily_network_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.daily_network_summary(History.read(spark, base_dir).health)


def region_fill_quartiles_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact daily quartiles of bike fill per region, a yardstick for the approximate ones."""
    return timeseries.region_fill_quartiles_daily(History.read(spark, base_dir).health_with_region)


def weather_health_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.weather_health_effect(History.read(spark, base_dir).health)


def ebike_share_region_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.ebike_share_region_daily(History.read(spark, base_dir).health_with_region)


# Diagnostics --------------------------------------------------------------

def orphan_station_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    h = History.read(spark, base_dir)
    return diagnostics.orphan_station_ids(h.staged.status_listings, h.stations)


def orphan_id_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known stations behind orphan ids that differ only in case or outer white space."""
    h = History.read(spark, base_dir)
    return diagnostics.orphan_id_matches(h.staged.status_listings, h.stations)


def out_of_bounds_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    h = History.read(spark, base_dir)
    return diagnostics.out_of_bounds_stations(h.stations, h.staged.status_listings)


def capacity_inconsistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return diagnostics.capacity_inconsistency(History.read(spark, base_dir).health)


def stale_reports(spark: SparkSession, base_dir: str, max_age_seconds: float = 3600.0) -> DataFrame:
    return diagnostics.stale_reports(History.read(spark, base_dir).status_facts, max_age_seconds)


def run_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    h = History.read(spark, base_dir)
    return diagnostics.run_freshness(h.staged.capture_runs, h.staged.status_listings)


def row_quarantine(spark: SparkSession, base_dir: str, output_dir: str | None = None) -> DataFrame:
    """Rule-breaking status rows counted per run, station and rule.

    The offending rows themselves, with the rules each breaks, are written
    as the next version of a quarantine table.
    """
    h = History.read(spark, base_dir)
    target = output_dir or scratch_dir(spark, "quarantine")
    found = diagnostics.quarantined_rows(h.staged.status_listings, h.stations)
    path = storage.write_new_version(found, f"{target}/status_quarantine")
    return diagnostics.row_quarantine(spark.read.schema(found.schema).parquet(path))


def silent_stations(spark: SparkSession, base_dir: str, quiet_days: float = 7.0) -> DataFrame:
    h = History.read(spark, base_dir)
    return diagnostics.silent_stations(h.stations, h.candidates, quiet_days * 86400.0)


# Estimates ----------------------------------------------------------------

def approx_distinct_stations_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_distinct_stations_daily(History.read(spark, base_dir).staged.status_listings)


def approx_fill_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.approx_fill_quantiles(History.read(spark, base_dir).health_with_region)


def approx_constrained_top_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return approximate.constrained_top_stations(History.read(spark, base_dir).health)


# Learned models -----------------------------------------------------------

def low_bikes_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that a station is low on bikes or offline at its next snapshot."""
    from ..operators import learning

    return learning.low_bikes_forecast(History.read(spark, base_dir).health)


def station_profile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations grouped by hourly fill profile."""
    from ..operators import learning

    return learning.station_profile_clusters(History.read(spark, base_dir).health)
