"""Analytics, diagnostics and quality jobs against independent SQL."""

import pytest

from conftest import assert_same_rows
from stationlens.plans import analytics, analytics_sql, loading

CASES = [
    (analytics.check_rows_present, analytics_sql.CHECK_ROWS_PRESENT_SQL),
    (analytics.check_duplicates, analytics_sql.CHECK_DUPLICATES_SQL),
    (analytics.check_orphans, analytics_sql.CHECK_ORPHANS_SQL),
    (analytics.check_inventory, analytics_sql.CHECK_INVENTORY_SQL),
    (analytics.check_coordinates, analytics_sql.CHECK_COORDINATES_SQL),
    (analytics.check_coverage, analytics_sql.CHECK_COVERAGE_SQL),
    (analytics.quality_report, analytics_sql.QUALITY_REPORT_SQL),
    (analytics.quality_gate, analytics_sql.QUALITY_GATE_SQL),
    (analytics.quality_trend, analytics_sql.QUALITY_TREND_SQL),
    (analytics.station_reliability_daily, analytics_sql.STATION_RELIABILITY_DAILY_SQL),
    (analytics.station_reliability_7d, analytics_sql.STATION_RELIABILITY_7D_SQL),
    (analytics.region_health_daily, analytics_sql.REGION_HEALTH_DAILY_SQL),
    (analytics.hourly_health_profile, analytics_sql.HOURLY_HEALTH_PROFILE_SQL),
    (analytics.constrained_streaks, analytics_sql.CONSTRAINED_STREAKS_SQL),
    (analytics.offline_episodes, analytics_sql.OFFLINE_EPISODES_SQL),
    (analytics.station_turnover_daily, analytics_sql.STATION_TURNOVER_DAILY_SQL),
    (analytics.latest_station_state, analytics_sql.LATEST_STATION_STATE_SQL),
    (analytics.network_fill_timeseries, analytics_sql.NETWORK_FILL_TIMESERIES_SQL),
    (analytics.threshold_sensitivity, analytics_sql.THRESHOLD_SENSITIVITY_SQL),
    (analytics.daily_network_summary, analytics_sql.DAILY_NETWORK_SUMMARY_SQL),
    (analytics.weather_health_effect, analytics_sql.WEATHER_HEALTH_EFFECT_SQL),
    (analytics.ebike_share_region_daily, analytics_sql.EBIKE_SHARE_REGION_DAILY_SQL),
    (analytics.orphan_station_ids, analytics_sql.ORPHAN_STATION_IDS_SQL),
    (analytics.orphan_id_matches, analytics_sql.ORPHAN_ID_MATCHES_SQL),
    (analytics.region_fill_quartiles_daily, analytics_sql.REGION_FILL_QUARTILES_DAILY_SQL),
    (analytics.out_of_bounds_stations,analytics_sql.OUT_OF_BOUNDS_STATIONS_SQL),
    (analytics.capacity_inconsistency, analytics_sql.CAPACITY_INCONSISTENCY_SQL),
    (analytics.stale_reports, analytics_sql.STALE_REPORTS_SQL),
    (analytics.run_freshness, analytics_sql.RUN_FRESHNESS_SQL),
    (analytics.row_quarantine, analytics_sql.ROW_QUARANTINE_SQL),
    (analytics.silent_stations, analytics_sql.SILENT_STATIONS_SQL),
    (loading.station_changes, analytics_sql.STATION_CHANGES_SQL),
    (loading.namesake_stations, analytics_sql.NAMESAKE_STATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_medium(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql)


def test_run_audit_matches_sql_apart_from_load_time(spark, odd_dir):
    df = loading.run_audit(spark, odd_dir)
    cols = ["run_id", "source_mode", "station_rows", "status_rows", "weather_rows"]
    assert_same_rows(df.select(*cols), odd_dir, analytics_sql.RUN_AUDIT_SQL, cols)
