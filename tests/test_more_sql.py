"""Further jobs against independent SQL: exports, history, restart, CSV, streams."""

import pytest

from conftest import assert_same_rows
from stationlens.plans import analytics, analytics_sql, exports, landing_sql, loading, warehouse
from stationlens.streaming import payload_landing, status_monitor


def _out(tmp_path, name):
    return str(tmp_path / name)


CASES = [
    ("approx_constrained_top_stations", lambda s, d, t: analytics.approx_constrained_top_stations(s, d),
     analytics_sql.APPROX_CONSTRAINED_TOP_STATIONS_SQL),
    ("station_dim_history", lambda s, d, t: loading.station_dim_history(s, d),
     analytics_sql.STATION_DIM_HISTORY_SQL),
    ("load_restart", lambda s, d, t: warehouse.load_restart(s, d, _out(t, "w")),
     analytics_sql.LOAD_RESTART_SQL),
    ("staging_csv_roundtrip", lambda s, d, t: exports.staging_csv_roundtrip(s, d, _out(t, "c")),
     analytics_sql.STAGING_CSV_ROUNDTRIP_SQL),
    ("streaming_status_health", lambda s, d, t: status_monitor.streaming_status_health(s, d, _out(t, "h")),
     analytics_sql.STREAMING_STATUS_HEALTH_SQL),
    ("streaming_hourly_health", lambda s, d, t: status_monitor.streaming_hourly_health(s, d, _out(t, "w")),
     analytics_sql.STREAMING_HOURLY_HEALTH_SQL),
    ("streaming_offline_alerts", lambda s, d, t: status_monitor.streaming_offline_alerts(s, d, _out(t, "a")),
     analytics_sql.STREAMING_OFFLINE_ALERTS_SQL),
    ("streaming_payload_landing",
     lambda s, d, t: payload_landing.streaming_payload_landing(s, d, _out(t, "p")),
     landing_sql.STREAMING_PAYLOAD_LANDING_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_medium(spark, sf_medium, tmp_path, name, job, sql):
    assert_same_rows(job(spark, sf_medium, tmp_path), sf_medium, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, tmp_path, name, job, sql):
    assert_same_rows(job(spark, odd_dir, tmp_path), odd_dir, sql)
