"""SQL statements of what the jobs over repeated loads return, for checking them."""

from .marts_sql import over_loaded_history

_FLAGS = ("is_installed", "is_renting", "is_returning")
_COUNTS = ("bikes_available", "ebikes_available", "bikes_disabled", "docks_available", "docks_disabled")
_VALUES = ("snapshot_at", "last_reported_at", *_COUNTS, *_FLAGS)
_SPELLED = {flag: f"lower(trim({flag}))" for flag in _FLAGS}
_TYPED = ", ".join(("run_id", "station_id", "snapshot_at", "last_reported_at", *_COUNTS, *(f"{t} IN ('1', 'true') AS {f}" for f, t in _SPELLED.items())))
_MISSING = " OR ".join(f"{c} IS NULL" for c in ("station_id", "snapshot_at", *_COUNTS, *_FLAGS))
_UNREADABLE = " OR ".join(f"{t} NOT IN ('1', 'true', '0', 'false')" for t in _SPELLED.values())

# Every load of every run, numbered, and the typed rows of the valid ones.
_LOADS = f"""
WITH each_load AS (
    SELECT run_id, loaded_at,
           count(*) FILTER (WHERE {_MISSING}) + count(*) FILTER (WHERE {_UNREADABLE}) = 0
               AND count(station_id) = count(DISTINCT station_id) AS valid
    FROM earlier_status_loads GROUP BY ALL
    UNION ALL
    SELECT DISTINCT run_id, NULL, run_id NOT IN (SELECT run_id FROM load_violations) FROM status_listings
), loads AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY loaded_at NULLS LAST)::INTEGER AS load_no FROM each_load
), typed AS (
    SELECT loaded_at, {_TYPED} FROM earlier_status_loads UNION ALL SELECT NULL, {_TYPED} FROM status_listings
), valid_rows AS (
    SELECT typed.*, load_no FROM typed JOIN loads ON loads.run_id = typed.run_id AND loads.loaded_at IS NOT DISTINCT FROM typed.loaded_at
    WHERE valid
)
"""

RELOAD_HISTORY_SQL = over_loaded_history(f"""
SELECT * FROM ({_LOADS}
    SELECT run_id, station_id, load_no, {', '.join(_VALUES)} FROM valid_rows
    QUALIFY load_no = max(load_no) OVER (PARTITION BY run_id)
)""")

_DIFFERING = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(_VALUES))

RUN_REPLAY_DIFF_SQL = over_loaded_history(f"""
SELECT * FROM ({_LOADS}
, pairs AS (
    SELECT run_id, loaded_at, load_no, lead(load_no) OVER (PARTITION BY run_id ORDER BY load_no) AS next_no FROM loads WHERE valid
), old AS (
    SELECT r.*, p.loaded_at AS pair FROM valid_rows r JOIN pairs p ON p.run_id = r.run_id AND p.load_no = r.load_no WHERE next_no IS NOT NULL
), new AS (
    SELECT r.*, p.loaded_at AS pair FROM valid_rows r JOIN pairs p ON p.run_id = r.run_id AND p.next_no = r.load_no
), both_loads AS (
    SELECT coalesce(a.run_id, b.run_id) AS run_id, coalesce(a.pair, b.pair) AS loaded_at, coalesce(a.station_id, b.station_id) AS station_id,
           CASE WHEN a.run_id IS NULL THEN 'added' WHEN b.run_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
           list_filter([{_DIFFERING}], lambda c: c IS NOT NULL) AS differing
    FROM old a FULL JOIN new b ON a.run_id = b.run_id AND a.pair = b.pair AND a.station_id = b.station_id
)
    SELECT run_id, loaded_at, station_id, change, CASE WHEN change = 'changed' THEN differing ELSE [] END AS changed_columns
    FROM both_loads WHERE len(differing) > 0
)""")

REPORT_RESTATEMENT_SQL = over_loaded_history(f"""
SELECT * FROM ({_LOADS}
, reloaded AS (
    SELECT DISTINCT run_id FROM earlier_status_loads WHERE run_id NOT IN (SELECT run_id FROM load_violations)
), states AS (
    SELECT 'after' AS state, run_id, station_id, {', '.join(_VALUES)} FROM status_facts
    UNION ALL SELECT 'before', run_id, station_id, {', '.join(_VALUES)} FROM status_facts WHERE run_id NOT IN (FROM reloaded)
    UNION ALL (
        SELECT 'before', run_id, station_id, {', '.join(_VALUES)} FROM valid_rows WHERE loaded_at IS NOT NULL AND run_id IN (FROM reloaded)
        QUALIFY load_no = max(load_no) OVER (PARTITION BY run_id))
), classified AS (
    SELECT state, run_id, (snapshot_at AT TIME ZONE 'UTC')::DATE AS day,
           NOT (is_installed AND is_renting AND is_returning AND bikes_available > low_bike_threshold AND docks_available > low_dock_threshold) AS constrained
    FROM states JOIN station_upsert USING (station_id), station_thresholds
)
    SELECT day, count(*) FILTER (WHERE state = 'before') AS rows_before, count(*) FILTER (WHERE state = 'after') AS rows_after,
           count(*) FILTER (WHERE state = 'before' AND constrained) AS constrained_before,
           count(*) FILTER (WHERE state = 'after' AND constrained) AS constrained_after
    FROM classified WHERE day IN (SELECT day FROM classified WHERE run_id IN (FROM reloaded)) GROUP BY day
)""")
