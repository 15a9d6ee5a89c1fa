"""Mart jobs against independent SQL over the same tables."""

import pytest

from conftest import assert_same_rows
from stationlens.plans import loading, marts, marts_sql

CASES = [
    (loading.load_violations, marts_sql.LOAD_VIOLATIONS_SQL),
    (loading.station_upsert, marts_sql.STATION_UPSERT_SQL),
    (loading.status_facts, marts_sql.STATUS_FACTS_SQL),
    (loading.weather_facts, marts_sql.WEATHER_FACTS_SQL),
    (marts.health_breakdown, marts_sql.HEALTH_BREAKDOWN_SQL),
    (marts.network_health, marts_sql.NETWORK_HEALTH_SQL),
    (marts.health_thresholds, marts_sql.HEALTH_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_medium(spark, sf_medium, job, sql):
    assert_same_rows(job(spark, sf_medium), sf_medium, sql)
