"""Independent SQL statements of the mart results, for cross-checking.

They state, in plain DuckDB SQL over the input tables registered as views
under their own names, what the Spark jobs in ``loading`` and ``marts``
return.  Tests run both and compare the rows.
"""

# Shared chain: run validation, accepted runs, current dimension and facts.
# Statements about station health read it from a table named station_health.
LOADED_HISTORY_CTES = """
runs AS (
    SELECT run_id FROM capture_runs UNION SELECT run_id FROM station_listings
    UNION SELECT run_id FROM status_listings UNION SELECT run_id FROM weather_readings
),
st AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE station_id IS NULL OR station_name IS NULL
                            OR latitude IS NULL OR longitude IS NULL) AS nulls
    FROM station_listings GROUP BY run_id
),
su AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE station_id IS NULL OR snapshot_at IS NULL
                            OR bikes_available IS NULL OR ebikes_available IS NULL
                            OR bikes_disabled IS NULL OR docks_available IS NULL
                            OR docks_disabled IS NULL OR is_installed IS NULL
                            OR is_renting IS NULL OR is_returning IS NULL) AS nulls,
           count(*) FILTER (WHERE lower(trim(is_installed)) NOT IN ('true', 'false', '1', '0')
                            OR lower(trim(is_renting)) NOT IN ('true', 'false', '1', '0')
                            OR lower(trim(is_returning)) NOT IN ('true', 'false', '1', '0')) AS uncastable,
           count(station_id) - count(DISTINCT station_id) AS dups
    FROM status_listings GROUP BY run_id
),
we AS (
    SELECT run_id, count(*) AS n,
           count(*) FILTER (WHERE observed_at IS NULL OR latitude IS NULL OR longitude IS NULL) AS nulls
    FROM weather_readings GROUP BY run_id
),
load_violations AS (
    SELECT r.run_id, 'station_listings' AS table_name, 'empty_feed' AS rule, 1::BIGINT AS violations
    FROM runs r LEFT JOIN st USING (run_id) WHERE coalesce(st.n, 0) = 0
    UNION ALL SELECT run_id, 'station_listings', 'null_required', nulls FROM st WHERE nulls > 0
    UNION ALL SELECT r.run_id, 'status_listings', 'empty_feed', 1
    FROM runs r LEFT JOIN su USING (run_id) WHERE coalesce(su.n, 0) = 0
    UNION ALL SELECT run_id, 'status_listings', 'null_required', nulls FROM su WHERE nulls > 0
    UNION ALL SELECT run_id, 'status_listings', 'uncastable', uncastable FROM su WHERE uncastable > 0
    UNION ALL SELECT run_id, 'status_listings', 'duplicate_key', dups FROM su WHERE dups > 0
    UNION ALL SELECT run_id, 'weather_readings', 'duplicate_key', n - 1 FROM we WHERE n > 1
    UNION ALL SELECT run_id, 'weather_readings', 'null_required', nulls FROM we WHERE nulls > 0
),
accepted AS (
    SELECT run_id FROM runs WHERE run_id NOT IN (SELECT run_id FROM load_violations)
),
cand AS (
    SELECT * FROM station_listings
    WHERE station_id IS NOT NULL AND run_id IN (SELECT run_id FROM accepted)
),
cand_latest AS (
    SELECT *, min(captured_at) OVER (PARTITION BY station_id) AS first_candidate
    FROM cand
    QUALIFY row_number() OVER (PARTITION BY station_id
                               ORDER BY captured_at DESC, run_id DESC, position DESC) = 1
),
station_upsert AS (
    SELECT c.station_id, c.station_name, c.latitude, c.longitude, c.capacity, c.region_id,
           c.station_type, coalesce(r.first_seen_at, c.first_candidate) AS first_seen_at,
           c.captured_at AS last_seen_at
    FROM cand_latest c LEFT JOIN station_registry r USING (station_id)
    UNION ALL
    SELECT station_id, station_name, latitude, longitude, capacity, region_id, station_type,
           first_seen_at, last_seen_at
    FROM station_registry WHERE station_id NOT IN (SELECT station_id FROM cand_latest)
),
status_facts AS (
    SELECT run_id, snapshot_at, station_id, last_reported_at, bikes_available, ebikes_available,
           bikes_disabled, docks_available, docks_disabled,
           CASE WHEN lower(trim(is_installed)) IN ('true', '1') THEN true
                WHEN lower(trim(is_installed)) IN ('false', '0') THEN false END AS is_installed,
           CASE WHEN lower(trim(is_renting)) IN ('true', '1') THEN true
                WHEN lower(trim(is_renting)) IN ('false', '0') THEN false END AS is_renting,
           CASE WHEN lower(trim(is_returning)) IN ('true', '1') THEN true
                WHEN lower(trim(is_returning)) IN ('false', '0') THEN false END AS is_returning
    FROM status_listings WHERE run_id IN (SELECT run_id FROM accepted)
),
weather_facts AS (
    SELECT run_id, observed_at, latitude, longitude, temperature_c, precipitation_mm, wind_speed_kmh
    FROM weather_readings WHERE run_id IN (SELECT run_id FROM accepted)
)
"""


def over_loaded_history(select: str) -> str:
    """A full statement: the shared chain followed by one final SELECT."""
    return "WITH " + LOADED_HISTORY_CTES + select


LOAD_VIOLATIONS_SQL = over_loaded_history("SELECT * FROM load_violations")

STATION_UPSERT_SQL = over_loaded_history("SELECT * FROM station_upsert")

STATUS_FACTS_SQL = over_loaded_history("SELECT * FROM status_facts")

WEATHER_FACTS_SQL = over_loaded_history("SELECT * FROM weather_facts")

HEALTH_BREAKDOWN_SQL = over_loaded_history("""
SELECT run_id, health_status, count(*) AS stations FROM station_health GROUP BY ALL
""")

NETWORK_HEALTH_SQL = over_loaded_history("""
SELECT run_id, health_status, count(*) AS stations,
       floor(100.0::DOUBLE * count(*) / sum(count(*)) OVER (PARTITION BY run_id) * 10 + 0.5) / 10
           AS station_pct,
       row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, health_status)::INTEGER
           AS breakdown_rank
FROM station_health GROUP BY run_id, health_status
""")

HEALTH_THRESHOLDS_SQL = "SELECT * FROM station_thresholds"
