"""Independent SQL statements of the analytics, diagnostics and quality jobs.

DuckDB SQL over the input tables registered as views under their own names;
tests compare each with its Spark job.
"""

from .marts_sql import over_loaded_history

_CHECK_INPUT = """
, cr AS (SELECT DISTINCT run_id FROM capture_runs),
metrics AS (
    SELECT cr.run_id,
           count(s.run_id)::DOUBLE AS status_rows_present,
           (count(s.run_id) - count(DISTINCT s.station_id))::DOUBLE AS no_duplicate_station_status,
           count(*) FILTER (WHERE s.run_id IS NOT NULL AND d.station_id IS NULL)::DOUBLE
               AS no_orphan_station_status,
           count(*) FILTER (WHERE s.bikes_available < 0 OR s.docks_available < 0
                            OR s.bikes_disabled < 0 OR s.docks_disabled < 0)::DOUBLE
               AS nonnegative_inventory,
           count(*) FILTER (WHERE d.station_id IS NOT NULL AND NOT (
                d.latitude BETWEEN 40.0 AND 41.5 AND d.longitude BETWEEN -75.0 AND -72.5))::DOUBLE
               AS valid_station_coordinates,
           coalesce(count(d.station_id)::DOUBLE / nullif(count(s.run_id), 0), 0.0)
               AS station_metadata_coverage
    FROM cr
    LEFT JOIN status_listings s ON s.run_id = cr.run_id
    LEFT JOIN station_upsert d ON d.station_id = s.station_id
    GROUP BY cr.run_id
),
report AS (
    SELECT run_id, 1 AS check_order, 'status_rows_present' AS check_name,
           status_rows_present > 0 AS passed, status_rows_present AS observed, '> 0' AS expectation
    FROM metrics
    UNION ALL SELECT run_id, 2, 'no_duplicate_station_status', no_duplicate_station_status = 0,
           no_duplicate_station_status, '= 0 duplicates' FROM metrics
    UNION ALL SELECT run_id, 3, 'no_orphan_station_status', no_orphan_station_status = 0,
           no_orphan_station_status, '= 0 orphans' FROM metrics
    UNION ALL SELECT run_id, 4, 'nonnegative_inventory', nonnegative_inventory = 0,
           nonnegative_inventory, '= 0 invalid rows' FROM metrics
    UNION ALL SELECT run_id, 5, 'valid_station_coordinates', valid_station_coordinates = 0,
           valid_station_coordinates, '= 0 outside NYC bounds' FROM metrics
    UNION ALL SELECT run_id, 6, 'station_metadata_coverage', station_metadata_coverage >= 0.95,
           station_metadata_coverage, '>= 95%' FROM metrics
)
"""


def _over_checks(select: str) -> str:
    return over_loaded_history(_CHECK_INPUT + select)


def _single(name: str) -> str:
    return _over_checks(f"SELECT run_id, observed, passed FROM report WHERE check_name = '{name}'")


CHECK_ROWS_PRESENT_SQL = _single("status_rows_present")
CHECK_DUPLICATES_SQL = _single("no_duplicate_station_status")
CHECK_ORPHANS_SQL = _single("no_orphan_station_status")
CHECK_INVENTORY_SQL = _single("nonnegative_inventory")
CHECK_COORDINATES_SQL = _single("valid_station_coordinates")
CHECK_COVERAGE_SQL = _single("station_metadata_coverage")

QUALITY_REPORT_SQL = _over_checks("""
SELECT run_id, check_order::INTEGER AS check_order, check_name, passed, observed, expectation
FROM report
""")

QUALITY_GATE_SQL = _over_checks("""
SELECT run_id, bool_and(passed) AS passed,
       coalesce(string_agg(CASE WHEN NOT passed THEN check_name END, '; ' ORDER BY check_order), '')
           AS failed_checks
FROM report GROUP BY run_id
""")

QUALITY_TREND_SQL = _over_checks("""
SELECT (max_cap AT TIME ZONE 'UTC')::DATE AS day, check_name, count(*) AS runs,
       count(*) FILTER (WHERE NOT passed) AS failed_runs
FROM report JOIN (SELECT run_id, max(captured_at) AS max_cap FROM capture_runs GROUP BY run_id)
     USING (run_id)
GROUP BY ALL
""")

_DAY = "(snapshot_at AT TIME ZONE 'UTC')::DATE"

STATION_RELIABILITY_DAILY_SQL = over_loaded_history(f"""
SELECT station_id, {_DAY} AS day, count(*) AS snapshots,
       avg((health_status = 'offline')::INTEGER) AS offline_share,
       avg((health_status = 'low_bikes')::INTEGER) AS low_bikes_share,
       avg((health_status = 'low_docks')::INTEGER) AS low_docks_share,
       avg((health_status <> 'healthy')::INTEGER) AS constrained_share
FROM station_health GROUP BY ALL
""")

STATION_RELIABILITY_7D_SQL = over_loaded_history(f"""
, days AS (SELECT DISTINCT station_id, {_DAY} AS day FROM station_health)
SELECT d.station_id, d.day, count(*) AS snapshots,
       avg((h.health_status <> 'healthy')::INTEGER) AS constrained_share
FROM days d JOIN station_health h
  ON h.station_id = d.station_id
 AND (h.snapshot_at AT TIME ZONE 'UTC')::DATE BETWEEN d.day - 6 AND d.day
GROUP BY d.station_id, d.day
""")

REGION_HEALTH_DAILY_SQL = over_loaded_history(f"""
SELECT d.region_id, {_DAY.replace('snapshot_at', 'h.snapshot_at')} AS day, h.health_status,
       count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY d.region_id,
                                      {_DAY.replace('snapshot_at', 'h.snapshot_at')}) AS share
FROM station_health h JOIN station_upsert d USING (station_id)
GROUP BY 1, 2, 3
""")

HOURLY_HEALTH_PROFILE_SQL = over_loaded_history("""
SELECT station_id, hour(snapshot_at AT TIME ZONE 'UTC')::INTEGER AS hour_utc, count(*) AS snapshots,
       avg((health_status = 'low_bikes')::INTEGER) AS low_bikes_share,
       avg((health_status = 'low_docks')::INTEGER) AS low_docks_share,
       avg((health_status = 'offline')::INTEGER) AS offline_share
FROM station_health GROUP BY ALL
""")

CONSTRAINED_STREAKS_SQL = over_loaded_history("""
, ordered AS (
    SELECT station_id, snapshot_at, health_status <> 'healthy' AS bad,
           row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at, run_id) AS rn
    FROM station_health
),
islands AS (
    SELECT *, rn - row_number() OVER (PARTITION BY station_id, bad ORDER BY rn) AS grp
    FROM ordered
),
streaks AS (
    SELECT station_id, count(*) AS len, min(snapshot_at) AS s, max(snapshot_at) AS e
    FROM islands WHERE bad GROUP BY station_id, grp
),
best AS (
    SELECT * FROM streaks
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY len DESC, s) = 1
)
SELECT st.station_id, coalesce(best.len, 0) AS longest_streak, best.s AS streak_start,
       best.e AS streak_end
FROM (SELECT DISTINCT station_id FROM station_health) st LEFT JOIN best USING (station_id)
""")

OFFLINE_EPISODES_SQL = over_loaded_history("""
, ordered AS (
    SELECT station_id, run_id, snapshot_at, health_status = 'offline' AS off,
           row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at, run_id) AS rn,
           lead(snapshot_at) OVER (PARTITION BY station_id ORDER BY snapshot_at, run_id) AS nxt
    FROM station_health
),
islands AS (
    SELECT *, rn - row_number() OVER (PARTITION BY station_id, off ORDER BY rn) AS grp
    FROM ordered
)
SELECT station_id, arg_min(run_id, rn) AS first_run_id, min(snapshot_at) AS started_at,
       max(snapshot_at) AS last_offline_at, count(*) AS snapshots, arg_max_null(nxt, rn) AS recovered_at
FROM islands WHERE off GROUP BY station_id, grp
""")

STATION_TURNOVER_DAILY_SQL = over_loaded_history(f"""
, pairs AS (
    SELECT station_id, snapshot_at,
           abs(bikes_available - lag(bikes_available) OVER w) AS change,
           lag(snapshot_at) OVER w AS prev
    FROM station_health
    WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at, run_id)
)
SELECT station_id, {_DAY} AS day, count(*) AS pairs, sum(change)::BIGINT AS turnover
FROM pairs WHERE prev IS NOT NULL GROUP BY ALL
""")

LATEST_STATION_STATE_SQL = over_loaded_history("""
SELECT station_id, run_id, snapshot_at, health_status, bikes_available, docks_available,
       bike_fill_ratio
FROM station_health
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC, run_id DESC) = 1
""")

NETWORK_FILL_TIMESERIES_SQL = over_loaded_history("""
SELECT run_id, min(snapshot_at) AS snapshot_at, count(*) AS stations,
       sum(bikes_available)::BIGINT AS total_bikes, sum(ebikes_available)::BIGINT AS total_ebikes,
       sum(docks_available)::BIGINT AS total_docks,
       sum(bikes_available) FILTER (WHERE capacity > 0)::DOUBLE
           / nullif(sum(capacity) FILTER (WHERE capacity > 0), 0) AS fill_ratio
FROM station_health GROUP BY run_id
""")

THRESHOLD_SENSITIVITY_SQL = over_loaded_history("""
SELECT t.threshold::INTEGER AS threshold,
       CASE WHEN h.health_status = 'offline' THEN 'offline'
            WHEN h.bikes_available <= t.threshold THEN 'low_bikes'
            WHEN h.docks_available <= t.threshold THEN 'low_docks'
            ELSE 'healthy' END AS health_status,
       count(*) AS rows
FROM station_health h, range(0, 11) AS t(threshold)
GROUP BY ALL
""")

DAILY_NETWORK_SUMMARY_SQL = over_loaded_history(f"""
, dated AS (SELECT *, {_DAY} AS day FROM station_health)
SELECT day, health_status,
       (SELECT count(DISTINCT run_id) FROM dated d2 WHERE d2.day = dated.day) AS runs,
       count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM dated GROUP BY day, health_status
""")

WEATHER_HEALTH_EFFECT_SQL = over_loaded_history("""
SELECT CASE WHEN precipitation_mm > 0 THEN true WHEN precipitation_mm = 0 THEN false END AS wet,
       (floor(temperature_c / 5) * 5)::INTEGER AS temperature_band,
       count(*) AS rows,
       avg((health_status <> 'healthy')::INTEGER) AS constrained_share,
       avg((health_status = 'low_bikes')::INTEGER) AS low_bikes_share
FROM station_health GROUP BY ALL
""")

EBIKE_SHARE_REGION_DAILY_SQL = over_loaded_history(f"""
SELECT d.region_id, {_DAY.replace('snapshot_at', 'h.snapshot_at')} AS day,
       sum(h.bikes_available)::BIGINT AS bikes, sum(h.ebikes_available)::BIGINT AS ebikes,
       sum(h.ebikes_available)::DOUBLE / nullif(sum(h.bikes_available), 0) AS ebike_share
FROM station_health h JOIN station_upsert d USING (station_id)
GROUP BY 1, 2
""")

ORPHAN_STATION_IDS_SQL = over_loaded_history("""
SELECT station_id, count(DISTINCT run_id) AS runs, count(*) AS rows,
       min(snapshot_at) AS first_snapshot_at, max(snapshot_at) AS last_snapshot_at
FROM status_listings
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_upsert)
GROUP BY station_id
""")

ORPHAN_ID_MATCHES_SQL = over_loaded_history("""
, spelled AS (
    SELECT DISTINCT station_id,
           translate(trim(station_id, E' \\t\\n\\r'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (SELECT station_id FROM status_listings UNION SELECT station_id FROM station_upsert)
    WHERE station_id IS NOT NULL
),
found AS (
    SELECT o.station_id AS orphan_id, count(k.station_id) AS candidates,
           CASE WHEN count(k.station_id) = 1 THEN min(k.station_id) END AS station_id
    FROM spelled o
    LEFT JOIN (SELECT * FROM spelled WHERE station_id IN (SELECT station_id FROM station_upsert)) k USING (folded)
    WHERE o.station_id NOT IN (SELECT station_id FROM station_upsert)
    GROUP BY o.station_id
)
SELECT f.orphan_id, f.station_id, f.candidates,
       (SELECT count(DISTINCT a.run_id) FROM status_listings a JOIN status_listings b USING (run_id)
        WHERE a.station_id = f.orphan_id AND b.station_id = f.station_id) AS clashing_runs
FROM found f
""")

REGION_FILL_QUARTILES_DAILY_SQL = over_loaded_history(f"""
, numbered AS (
    SELECT d.region_id, {_DAY.replace('snapshot_at', 'h.snapshot_at')} AS day, h.bike_fill_ratio AS fill,
           row_number() OVER (PARTITION BY d.region_id, {_DAY.replace('snapshot_at', 'h.snapshot_at')}
                              ORDER BY h.bike_fill_ratio) AS place,
           count(*) OVER (PARTITION BY d.region_id, {_DAY.replace('snapshot_at', 'h.snapshot_at')}) AS rows
    FROM station_health h JOIN station_upsert d USING (station_id)
    WHERE h.bike_fill_ratio IS NOT NULL
)
SELECT region_id, day, rows, max(fill) FILTER (WHERE place = ceil(0.25 * rows)) AS q1_fill,
       max(fill) FILTER (WHERE place = ceil(0.5 * rows)) AS median_fill,
       max(fill) FILTER (WHERE place = ceil(0.75 * rows)) AS q3_fill
FROM numbered GROUP BY region_id, day, rows
""")

OUT_OF_BOUNDS_STATIONS_SQL =over_loaded_history("""
SELECT d.station_id, d.latitude, d.longitude,
       (SELECT count(*) FROM status_listings s WHERE s.station_id = d.station_id) AS status_rows
FROM station_upsert d
WHERE NOT (d.latitude BETWEEN 40.0 AND 41.5 AND d.longitude BETWEEN -75.0 AND -72.5)
""")

CAPACITY_INCONSISTENCY_SQL = over_loaded_history("""
SELECT run_id, station_id, capacity,
       bikes_available + docks_available + bikes_disabled + docks_disabled AS reported,
       bikes_available + docks_available + bikes_disabled + docks_disabled - capacity AS excess
FROM station_health
WHERE capacity > 0
  AND bikes_available + docks_available + bikes_disabled + docks_disabled > capacity
""")

STALE_REPORTS_SQL = over_loaded_history("""
SELECT run_id, count(*) AS rows,
       count(*) FILTER (WHERE last_reported_at IS NULL) AS null_reports,
       count(*) FILTER (WHERE last_reported_at < snapshot_at - INTERVAL 1 HOUR) AS stale_reports,
       max(epoch_us(snapshot_at) - epoch_us(last_reported_at)) / 1e6 AS max_age_seconds
FROM status_facts GROUP BY run_id
""")

RUN_FRESHNESS_SQL = """
SELECT c.run_id, c.captured_at, c.captures, s.snapshot_at,
       (epoch_us(c.captured_at) - epoch_us(s.snapshot_at)) / 1e6 AS capture_lag_seconds
FROM (SELECT run_id, max(captured_at) AS captured_at, count(*) AS captures
      FROM capture_runs GROUP BY run_id) c
LEFT JOIN (SELECT run_id, max(snapshot_at) AS snapshot_at FROM status_listings GROUP BY run_id) s
USING (run_id)
"""

ROW_QUARANTINE_SQL = over_loaded_history("""
, flagged AS (
    SELECT s.run_id, s.station_id,
           (s.snapshot_at IS NULL OR s.bikes_available IS NULL OR s.ebikes_available IS NULL
            OR s.bikes_disabled IS NULL OR s.docks_available IS NULL OR s.docks_disabled IS NULL
            OR s.is_installed IS NULL OR s.is_renting IS NULL OR s.is_returning IS NULL)
               AS null_required,
           coalesce(lower(trim(s.is_installed)) NOT IN ('true', 'false', '1', '0'), false)
            OR coalesce(lower(trim(s.is_renting)) NOT IN ('true', 'false', '1', '0'), false)
            OR coalesce(lower(trim(s.is_returning)) NOT IN ('true', 'false', '1', '0'), false)
               AS unreadable_flag,
           coalesce(s.bikes_available < 0, false) OR coalesce(s.docks_available < 0, false)
            OR coalesce(s.bikes_disabled < 0, false) OR coalesce(s.docks_disabled < 0, false)
               AS negative_inventory,
           d.station_id IS NULL AS orphan_station,
           s.station_id IS NOT NULL
            AND count(*) OVER (PARTITION BY s.run_id, s.station_id) > 1 AS repeated_key
    FROM status_listings s LEFT JOIN station_upsert d ON d.station_id = s.station_id
),
unpivoted AS (
    UNPIVOT flagged ON null_required, unreadable_flag, negative_inventory, orphan_station,
                       repeated_key INTO NAME rule VALUE broken
)
SELECT run_id, station_id, rule, count(*) AS rows FROM unpivoted WHERE broken GROUP BY ALL
""")

SILENT_STATIONS_SQL = over_loaded_history("""
, instant AS (SELECT max(captured_at) AS t FROM cand)
SELECT station_id, station_name, last_seen_at,
       (epoch_us(instant.t) - epoch_us(last_seen_at)) / 1e6 / 86400 AS quiet_days
FROM station_upsert, instant
WHERE last_seen_at < instant.t - INTERVAL 7 DAY
""")

STATION_CHANGES_SQL = over_loaded_history("""
SELECT r.station_id,
       r.station_name IS DISTINCT FROM d.station_name AS name_changed,
       r.latitude IS DISTINCT FROM d.latitude OR r.longitude IS DISTINCT FROM d.longitude
           AS location_changed,
       r.capacity IS DISTINCT FROM d.capacity AS capacity_changed,
       r.region_id IS DISTINCT FROM d.region_id AS region_changed,
       r.station_type IS DISTINCT FROM d.station_type AS type_changed,
       r.station_name AS old_name, d.station_name AS new_name,
       r.capacity AS old_capacity, d.capacity AS new_capacity
FROM station_registry r JOIN station_upsert d USING (station_id)
WHERE r.station_name IS DISTINCT FROM d.station_name
   OR r.latitude IS DISTINCT FROM d.latitude OR r.longitude IS DISTINCT FROM d.longitude
   OR r.capacity IS DISTINCT FROM d.capacity OR r.region_id IS DISTINCT FROM d.region_id
   OR r.station_type IS DISTINCT FROM d.station_type
""")

NAMESAKE_STATIONS_SQL = over_loaded_history("""
SELECT station_name, count(*) AS station_ids, list_sort(list(station_id)) AS ids
FROM station_upsert GROUP BY station_name HAVING count(*) >= 2
""")

RUN_AUDIT_SQL = over_loaded_history("""
SELECT a.run_id, NULL::TIMESTAMPTZ AS loaded_at,
       (SELECT arg_max(mode, captured_at) FROM capture_runs c WHERE c.run_id = a.run_id)
           AS source_mode,
       (SELECT count(*) FROM station_listings x WHERE x.run_id = a.run_id)::INTEGER AS station_rows,
       (SELECT count(*) FROM status_listings x WHERE x.run_id = a.run_id)::INTEGER AS status_rows,
       (SELECT count(*) FROM weather_readings x WHERE x.run_id = a.run_id)::INTEGER AS weather_rows
FROM accepted a
""")

APPROX_CONSTRAINED_TOP_STATIONS_SQL = over_loaded_history("""
SELECT station_id, count(*)::DOUBLE AS constrained_estimate
FROM station_health WHERE health_status <> 'healthy'
GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 20
""")

STATION_DIM_HISTORY_SQL = over_loaded_history("""
, per_run AS (
    SELECT station_id, 1 AS src, captured_at AS starts, run_id, station_name, latitude, longitude,
           capacity, region_id, station_type
    FROM cand
    QUALIFY row_number() OVER (PARTITION BY station_id, run_id ORDER BY position DESC) = 1
),
sources AS (
    SELECT station_id, 0 AS src, first_seen_at AS starts, NULL::VARCHAR AS run_id, station_name,
           latitude, longitude, capacity, region_id, station_type
    FROM station_registry
    UNION ALL SELECT * FROM per_run
),
marked AS (
    SELECT *, row_number() OVER w AS rn,
           station_name IS DISTINCT FROM lag(station_name) OVER w
           OR latitude IS DISTINCT FROM lag(latitude) OVER w
           OR longitude IS DISTINCT FROM lag(longitude) OVER w
           OR capacity IS DISTINCT FROM lag(capacity) OVER w
           OR region_id IS DISTINCT FROM lag(region_id) OVER w
           OR station_type IS DISTINCT FROM lag(station_type) OVER w AS changed
    FROM sources
    WINDOW w AS (PARTITION BY station_id ORDER BY src, starts, run_id)
)
SELECT station_id, starts AS valid_from,
       lead(starts) OVER (PARTITION BY station_id ORDER BY src, starts, run_id) AS valid_to,
       station_name, latitude, longitude, capacity, region_id, station_type
FROM marked WHERE rn = 1 OR changed
""")

LOAD_RESTART_SQL = over_loaded_history("""
SELECT 'dim_station' AS table_name, count(*) AS rows FROM station_upsert
UNION ALL SELECT 'fact_station_status', count(*) FROM status_facts
UNION ALL SELECT 'fact_weather', count(*) FROM weather_facts
UNION ALL SELECT 'run_audit', count(*) FROM accepted
""")

STAGING_CSV_ROUNDTRIP_SQL = """
SELECT run_id, captured_at, position, nullif(station_id, '') AS station_id,
       nullif(station_name, '') AS station_name, nullif(short_name, '') AS short_name,
       latitude, longitude, capacity, nullif(region_id, '') AS region_id,
       nullif(station_type, '') AS station_type
FROM station_listings
"""

# Batch statement of what the status stream monitors converge to: valid rows,
# one per (run, station), known stations only, classified with the thresholds.
_STREAM_COUNTED = """
, valid AS (
    SELECT * FROM status_listings
    WHERE station_id IS NOT NULL AND bikes_available IS NOT NULL AND docks_available IS NOT NULL
      AND lower(trim(is_installed)) IN ('true', 'false', '1', '0')
      AND lower(trim(is_renting)) IN ('true', 'false', '1', '0')
      AND lower(trim(is_returning)) IN ('true', 'false', '1', '0')
    QUALIFY row_number() OVER (PARTITION BY run_id, station_id ORDER BY position) = 1
),
counted AS (
    SELECT v.run_id, v.station_id, v.snapshot_at,
           CASE WHEN lower(trim(is_installed)) IN ('false', '0')
                  OR lower(trim(is_renting)) IN ('false', '0')
                  OR lower(trim(is_returning)) IN ('false', '0') THEN 'offline'
                WHEN v.bikes_available <= t.low_bike_threshold THEN 'low_bikes'
                WHEN v.docks_available <= t.low_dock_threshold THEN 'low_docks'
                ELSE 'healthy' END AS health_status
    FROM valid v CROSS JOIN station_thresholds t
    WHERE v.station_id IN (SELECT station_id FROM station_upsert)
)
"""

STREAMING_STATUS_HEALTH_SQL = over_loaded_history(_STREAM_COUNTED + """
SELECT run_id, health_status, count(*) AS stations FROM counted GROUP BY ALL
""")

STREAMING_HOURLY_HEALTH_SQL = over_loaded_history(_STREAM_COUNTED + """
SELECT time_bucket(INTERVAL 1 HOUR, snapshot_at, 'UTC') AS window_start, health_status, count(*) AS rows
FROM counted GROUP BY ALL
""")

STREAMING_OFFLINE_ALERTS_SQL = over_loaded_history(_STREAM_COUNTED + """
, prev AS (
    SELECT *, lag(health_status) OVER (PARTITION BY station_id ORDER BY snapshot_at, run_id)
               AS previous_status
    FROM counted
)
SELECT station_id, run_id, snapshot_at, previous_status FROM prev
WHERE health_status = 'offline' AND (previous_status IS NULL OR previous_status <> 'offline')
""")
