"""Run validation before loading.

A run is rejected whole when any staged table breaks a rule.  The rules
replace the NOT NULL, primary-key and cast constraints a transactional
database would enforce: every check is a per-run aggregate, so each staged
table is partially aggregated on the map side and shuffled as one or a few
small rows per run.  Status listings are scanned once more for their stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import flag_unreadable
from ..schemas import FLAG_COLUMNS, STATUS_COUNT_COLUMNS
from .distinct import count_with_stations

STATION_REQUIRED = ("station_id", "station_name", "latitude", "longitude")
STATUS_REQUIRED = ("station_id", "snapshot_at", *STATUS_COUNT_COLUMNS, *FLAG_COLUMNS)
WEATHER_REQUIRED = ("observed_at", "latitude", "longitude")


def _any_null(columns) -> F.Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def all_runs(capture_runs: DataFrame, station_listings: DataFrame,
             status_listings: DataFrame, weather_readings: DataFrame) -> DataFrame:
    """Distinct run ids found in any of the four run tables."""
    return (capture_runs.select("run_id")
            .unionByName(station_listings.select("run_id"))
            .unionByName(status_listings.select("run_id"))
            .unionByName(weather_readings.select("run_id"))
            .distinct())


def _rule(table: str, rule: str, violations: F.Column) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                    violations.cast("long").alias("violations"))


def _status_faults(status_listings: DataFrame, *keys: str) -> DataFrame:
    """Per ``keys``, the status listings and how many of them break each row rule."""
    unreadable = F.lit(False)
    for c in FLAG_COLUMNS:
        unreadable = unreadable | flag_unreadable(c)
    counts = {"su_rows": F.count(F.lit(1)), "su_nulls": F.count_if(_any_null(STATUS_REQUIRED)),
              "su_uncastable": F.count_if(unreadable), "su_ids": F.count("station_id")}
    found = count_with_stations(status_listings, list(keys), counts, "su_stations")
    return found.select(*keys, "su_rows", "su_nulls", "su_uncastable", (F.col("su_ids") - F.col("su_stations")).alias("su_duplicates"))


def status_violations(status_listings: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` and status rule that the rows of a key break, such as one load of a run."""
    rules = F.array(_rule("status_listings", "null_required", F.col("su_nulls")),
                    _rule("status_listings", "uncastable", F.col("su_uncastable")),
                    _rule("status_listings", "duplicate_key", F.col("su_duplicates")))
    return _status_faults(status_listings, *keys).select(*keys, F.inline(rules)).where("violations > 0")


def load_violations(capture_runs: DataFrame, station_listings: DataFrame,
                    status_listings: DataFrame, weather_readings: DataFrame) -> DataFrame:
    """One row per (run_id, table_name, rule) that a run breaks.

    station_listings: ``empty_feed`` (no rows), ``null_required``.
    status_listings: ``empty_feed``, ``null_required``, ``uncastable`` flags and
    ``duplicate_key`` (rows minus distinct non-NULL station ids).
    weather_readings: ``duplicate_key`` (rows beyond the first) and
    ``null_required``.  A run without weather and a station listed twice are
    allowed.
    """
    station_stats = station_listings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("st_rows"),
        F.count_if(_any_null(STATION_REQUIRED)).alias("st_nulls"),
    )
    status_stats = _status_faults(status_listings, "run_id")
    weather_stats = weather_readings.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("we_rows"),
        F.count_if(_any_null(WEATHER_REQUIRED)).alias("we_nulls"),
    )
    # One row per run from each table, merged with one small aggregation
    # instead of joins; the run list comes from the same aggregates.
    listed_runs = capture_runs.select("run_id").distinct()
    parts = [station_stats, status_stats, weather_stats, listed_runs]
    stats = parts[0]
    for part in parts[1:]:
        stats = stats.unionByName(part, allowMissingColumns=True)
    stat_cols = [c for c in stats.columns if c != "run_id"]
    per_run = stats.groupBy("run_id").agg(*[F.max(c).alias(c) for c in stat_cols])
    rules = F.array(
        _rule("station_listings", "empty_feed", F.when(F.coalesce("st_rows", F.lit(0)) == 0, 1).otherwise(0)),
        _rule("station_listings", "null_required", F.coalesce("st_nulls", F.lit(0))),
        _rule("status_listings", "empty_feed", F.when(F.coalesce("su_rows", F.lit(0)) == 0, 1).otherwise(0)),
        _rule("status_listings", "null_required", F.coalesce("su_nulls", F.lit(0))),
        _rule("status_listings", "uncastable", F.coalesce("su_uncastable", F.lit(0))),
        _rule("status_listings", "duplicate_key", F.coalesce("su_duplicates", F.lit(0))),
        _rule("weather_readings", "duplicate_key", F.greatest(F.coalesce("we_rows", F.lit(0)) - 1, F.lit(0))),
        _rule("weather_readings", "null_required", F.coalesce("we_nulls", F.lit(0))),
    )
    return (per_run.select("run_id", F.inline(rules))
            .where(F.col("violations") > 0)
            .select("run_id", "table_name", "rule", "violations"))


def rejected_runs(violations: DataFrame) -> DataFrame:
    """Run ids with at least one violation."""
    return violations.select("run_id").distinct()


def accepted_only(df: DataFrame, violations: DataFrame) -> DataFrame:
    """Rows of ``df`` whose run has no violation.

    An anti join against the rejected runs. That side holds one id per rejected
    run, where ``df`` has a row for each of its stations, so it is broadcast and
    the rows of ``df`` stay where they are.
    """
    return df.join(F.broadcast(rejected_runs(violations)), "run_id", "left_anti")
