"""Independent SQL statements of the landing jobs, for cross-checking.

DuckDB SQL over feed_payloads and capture_runs registered as views.
"""

_DELIVERIES = """
WITH p AS (
    SELECT *, octet_length(body)::BIGINT AS bytes, sha256(body) AS sha
    FROM feed_payloads
),
first_delivery AS (
    SELECT run_id, feed, delivery_id AS first_id, sha AS first_sha
    FROM p
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY received_at, delivery_id) = 1
),
latest_manifest AS (
    SELECT run_id, unnest(sources) AS src FROM capture_runs
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY captured_at DESC) = 1
),
manifest AS (
    SELECT run_id, src.name AS feed, any_value(src.sha256) AS manifest_sha
    FROM latest_manifest GROUP BY ALL
),
classified AS (
    SELECT p.delivery_id, p.run_id, p.feed, p.bytes, p.sha AS sha256,
           CASE WHEN m.manifest_sha IS NULL AND p.delivery_id = f.first_id THEN 'new'
                WHEN p.sha = coalesce(m.manifest_sha, f.first_sha) THEN 'identical'
                ELSE 'conflict' END AS outcome
    FROM p JOIN first_delivery f USING (run_id, feed)
    LEFT JOIN manifest m USING (run_id, feed)
),
outcomes AS (
    SELECT run_id,
           CASE WHEN count(DISTINCT feed) FILTER (
                    WHERE feed IN ('station_information', 'station_status', 'weather')) < 3
                THEN 'missing_feed'
                WHEN count(*) FILTER (WHERE outcome = 'conflict') > 0 THEN 'conflict'
                ELSE 'landed' END AS outcome,
           count(DISTINCT feed) AS feeds, count(*) AS deliveries
    FROM classified GROUP BY run_id
),
landed AS (
    SELECT p.*,
           min(received_at) OVER (PARTITION BY run_id) AS captured_at,
           first_value(mode) OVER (PARTITION BY run_id ORDER BY received_at, delivery_id) AS run_mode
    FROM p WHERE run_id IN (SELECT run_id FROM outcomes WHERE outcome = 'landed')
    QUALIFY row_number() OVER (PARTITION BY run_id, feed ORDER BY received_at, delivery_id) = 1
)
"""

RAW_MISSING_FEEDS_SQL = """
SELECT r.run_id, f.feed
FROM (SELECT DISTINCT run_id FROM feed_payloads) r,
     (VALUES ('station_information'), ('station_status'), ('weather')) f(feed)
WHERE NOT EXISTS (SELECT 1 FROM feed_payloads p WHERE p.run_id = r.run_id AND p.feed = f.feed)
"""

RAW_CONFLICTS_SQL = _DELIVERIES + "SELECT * FROM classified"

SNAPSHOT_LANDING_SQL = _DELIVERIES + "SELECT * FROM outcomes"

RAW_MANIFEST_SQL = _DELIVERIES + """
SELECT run_id, feed, captured_at, run_mode AS mode, file_name, source_url, bytes, sha AS sha256
FROM landed
"""

PAYLOAD_PARSE_ERRORS_SQL = _DELIVERIES + """
, judged AS (
    SELECT delivery_id, run_id, feed,
           CASE WHEN bytes = 0 OR regexp_matches(coalesce(try(decode(body)), 'x'), '^\\s*$') THEN 'empty'
                WHEN try(decode(body)) IS NULL OR NOT json_valid(decode(body)) THEN 'not_json'
                WHEN json_type(decode(body)) <> 'OBJECT' THEN 'not_object' END AS reason
    FROM landed
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_PARSED = PAYLOAD_PARSE_ERRORS_SQL.replace("SELECT * FROM judged WHERE reason IS NOT NULL", "") + """
, good AS (
    SELECT l.*, decode(l.body)::JSON AS doc FROM landed l
    WHERE delivery_id NOT IN (SELECT delivery_id FROM judged WHERE reason IS NOT NULL)
),
elements AS (
    SELECT run_id, feed, captured_at, doc,
           json_extract(doc, '$.data.stations[*]') AS els
    FROM good WHERE feed IN ('station_information', 'station_status')
),
exploded AS (
    SELECT run_id, feed, captured_at, doc, unnest(els) AS e,
           unnest(range(len(els))) AS position
    FROM elements
)
"""


def _flag(name: str) -> str:
    return (f"CASE WHEN lower(e->>'$.{name}') IN ('true', '1') THEN true "
            f"WHEN lower(e->>'$.{name}') IN ('false', '0') THEN false END AS {name}")


FLATTEN_STATIONS_SQL = _PARSED + """
SELECT run_id, position::INTEGER AS position, captured_at,
       e->>'$.station_id' AS station_id, e->>'$.name' AS station_name,
       (e->>'$.lat')::DOUBLE AS latitude, (e->>'$.lon')::DOUBLE AS longitude,
       trunc((e->>'$.capacity')::DOUBLE)::INTEGER AS capacity,
       e->>'$.region_id' AS region_id, e->>'$.station_type' AS station_type
FROM exploded WHERE feed = 'station_information'
"""

FLATTEN_STATUS_SQL = _PARSED + f"""
SELECT run_id, position::INTEGER AS position,
       make_timestamp(round((doc->>'$.last_updated')::DOUBLE * 1000000)::BIGINT) AS snapshot_at,
       e->>'$.station_id' AS station_id,
       make_timestamp(round((e->>'$.last_reported')::DOUBLE * 1000000)::BIGINT) AS last_reported_at,
       trunc((e->>'$.num_bikes_available')::DOUBLE)::INTEGER AS bikes_available,
       trunc((e->>'$.num_ebikes_available')::DOUBLE)::INTEGER AS ebikes_available,
       trunc((e->>'$.num_bikes_disabled')::DOUBLE)::INTEGER AS bikes_disabled,
       trunc((e->>'$.num_docks_available')::DOUBLE)::INTEGER AS docks_available,
       trunc((e->>'$.num_docks_disabled')::DOUBLE)::INTEGER AS docks_disabled,
       {_flag('is_installed')}, {_flag('is_renting')}, {_flag('is_returning')}
FROM exploded WHERE feed = 'station_status'
"""

FLATTEN_WEATHER_SQL = _PARSED + """
SELECT run_id, strptime(doc->>'$.current.time', '%Y-%m-%dT%H:%M') AS observed_at,
       (doc->>'$.latitude')::DOUBLE AS latitude, (doc->>'$.longitude')::DOUBLE AS longitude,
       (doc->>'$.current.temperature_2m')::DOUBLE AS temperature_c,
       (doc->>'$.current.precipitation')::DOUBLE AS precipitation_mm,
       (doc->>'$.current.wind_speed_10m')::DOUBLE AS wind_speed_kmh
FROM good WHERE feed = 'weather'
"""

FEED_STAGING_SQL = _PARSED + """
SELECT r.run_id,
       (SELECT count(*) FROM exploded x WHERE x.run_id = r.run_id AND x.feed = 'station_information')
           AS station_rows,
       (SELECT count(*) FROM exploded x WHERE x.run_id = r.run_id AND x.feed = 'station_status')
           AS status_rows,
       (SELECT count(*) FROM good g WHERE g.run_id = r.run_id AND g.feed = 'weather') AS weather_rows,
       NOT EXISTS (SELECT 1 FROM judged j WHERE j.run_id = r.run_id AND j.reason IS NOT NULL) AS parsed
FROM (SELECT DISTINCT run_id FROM landed) r
"""

_SAMPLE = _PARSED + """
, sampled_runs AS (
    SELECT run_id FROM good WHERE feed IN ('station_information', 'station_status')
    GROUP BY run_id HAVING count(DISTINCT feed) = 2
),
sampled_ids AS (
    SELECT DISTINCT run_id, e->>'$.station_id' AS station_id FROM exploded
    WHERE feed = 'station_information' AND position < 200 AND e->>'$.station_id' IS NOT NULL
      AND run_id IN (SELECT run_id FROM sampled_runs)
),
matched AS (
    SELECT x.run_id, x.position::INTEGER AS position, x.e->>'$.station_id' AS station_id
    FROM exploded x JOIN sampled_ids s
      ON s.run_id = x.run_id AND s.station_id = x.e->>'$.station_id'
    WHERE x.feed = 'station_status'
)
"""

MATCHED_SAMPLE_SQL = _SAMPLE + "SELECT * FROM matched"

SAMPLE_REFRESH_SQL = _SAMPLE + """
SELECT r.run_id,
       least(coalesce((SELECT len(els) FROM elements e WHERE e.run_id = r.run_id
                       AND e.feed = 'station_information'), 0), 200)::BIGINT AS station_count,
       (SELECT count(*) FROM matched m WHERE m.run_id = r.run_id) AS status_count
FROM sampled_runs r
"""

# Continuous landing converges to the batch classification.
STREAMING_PAYLOAD_LANDING_SQL = RAW_CONFLICTS_SQL
