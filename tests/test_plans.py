"""Plan properties: pushdown, pruning, no Python in the hot path, totals."""

from pyspark.sql import functions as F

from stationlens.plans import marts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs_in_marts(spark, sf_small):
    for job in (marts.station_health, marts.attention_queue, marts.attention_top25, marts.network_health,
                marts.persistent_constraints):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_run_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(marts.health_breakdown(spark, sf_small, ["20260101T010255Z"]))
    assert "(run_id#" in plan and "= 20260101T010255Z)" in plan
    status_scan = [l for l in plan.splitlines() if "status_listings.parquet" in l][0]
    assert "20260101T010255Z" in status_scan
    assert "ReadSchema: struct<run_id:string,station_id:string,bikes_available:int" in status_scan


def test_top_k_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(marts.attention_top25(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_summary_counts_add_up(spark, sf_medium):
    s = marts.run_summary(spark, sf_medium)
    bad = s.where(F.aggregate(F.map_values("health_breakdown"), F.lit(0).cast("long"),
                              lambda a, x: a + x) != F.col("station_count"))
    assert bad.count() == 0
    total = marts.health_breakdown(spark, sf_medium).agg(F.sum("stations")).first()[0]
    assert s.agg(F.sum("station_count")).first()[0] == total


def test_results_do_not_depend_on_session_time_zone(spark, sf_medium):
    from conftest import assert_same_rows
    from stationlens.plans import analytics, analytics_sql, landing, landing_sql

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(analytics.station_reliability_daily(spark, sf_medium), sf_medium,
                         analytics_sql.STATION_RELIABILITY_DAILY_SQL)
        assert_same_rows(analytics.hourly_health_profile(spark, sf_medium), sf_medium,
                         analytics_sql.HOURLY_HEALTH_PROFILE_SQL)
        assert_same_rows(landing.flatten_weather(spark, sf_medium), sf_medium, landing_sql.FLATTEN_WEATHER_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
