"""Operational diagnostics: orphans, bounds, capacity, staleness, freshness,
quarantined rows and silent stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    MICROS_PER_SECOND, SERVICE_AREA, flag_unreadable, in_service_area, seconds_between,
)
from ..schemas import FLAG_COLUMNS, STATUS_COUNT_COLUMNS


def orphan_station_ids(status_listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Status station ids with no dimension row, with runs, rows and time span."""
    orphans = (status_listings.where(F.col("station_id").isNotNull())
               .join(stations.select("station_id"), "station_id", "left_anti"))
    return orphans.groupBy("station_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.count(F.lit(1)).alias("rows"),
        F.min("snapshot_at").alias("first_snapshot_at"),
        F.max("snapshot_at").alias("last_snapshot_at"),
    )


def _folded_id(c: str) -> F.Column:
    """An id without white space at its ends and with A-Z read as a-z."""
    return F.translate(F.btrim(F.col(c), F.lit(" \t\n\r")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def orphan_id_matches(status_listings: DataFrame, stations: DataFrame) -> DataFrame:
    """The known station behind each orphan id that is only spelled differently.

    ``station_id`` is named only when exactly one station matches.
    ``clashing_runs`` counts the runs that report both ids, where a repair
    would list the station twice.
    """
    orphans = orphan_station_ids(status_listings, stations).select(
        F.col("station_id").alias("orphan_id"), _folded_id("station_id").alias("folded"))
    known = stations.groupBy(_folded_id("station_id").alias("folded")).agg(
        F.count(F.lit(1)).alias("candidates"), F.min("station_id").alias("match"))
    matches = orphans.join(known, "folded", "left").select(
        "orphan_id", F.when(F.col("candidates") == 1, F.col("match")).alias("station_id"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))
    keys = status_listings.select("run_id", "station_id").distinct()
    clashes = (keys.withColumnRenamed("station_id", "orphan_id")
               .join(matches.where(F.col("station_id").isNotNull()).select("orphan_id", "station_id"), "orphan_id")
               .join(keys, ["run_id", "station_id"], "left_semi")
               .groupBy("orphan_id").agg(F.count(F.lit(1)).alias("clashing_runs")))
    return matches.join(clashes, "orphan_id", "left").select(
        "orphan_id", "station_id", "candidates", F.coalesce("clashing_runs", F.lit(0)).cast("long").alias("clashing_runs"))


def out_of_bounds_stations(stations: DataFrame, status_listings: DataFrame,
                           bounds=SERVICE_AREA) -> DataFrame:
    """Dimension stations outside the service area and their status row counts.

    Status rows are counted per id first, so only one small row per station
    meets the (few) out-of-bounds stations.
    """
    outside = stations.where(~in_service_area("latitude", "longitude", bounds)).select(
        "station_id", "latitude", "longitude")
    counts = (status_listings.where(F.col("station_id").isNotNull())
              .groupBy("station_id").agg(F.count(F.lit(1)).alias("status_rows")))
    return outside.join(counts, "station_id", "left").select(
        "station_id", "latitude", "longitude",
        F.coalesce("status_rows", F.lit(0)).cast("long").alias("status_rows"))


def capacity_inconsistency(health: DataFrame) -> DataFrame:
    """Snapshots reporting more assets than the station's positive capacity."""
    reported = (F.col("bikes_available") + F.col("docks_available")
                + F.col("bikes_disabled") + F.col("docks_disabled"))
    return (health.where(F.col("capacity") > 0)
            .select("run_id", "station_id", "capacity", reported.alias("reported"))
            .where(F.col("reported") > F.col("capacity"))
            .withColumn("excess", F.col("reported") - F.col("capacity")))


def stale_reports(status_facts: DataFrame, max_age_seconds: float = 3600.0) -> DataFrame:
    """Per run: reports missing or older than ``max_age_seconds`` at snapshot time."""
    limit_micros = int(round(max_age_seconds * MICROS_PER_SECOND))
    age = seconds_between("snapshot_at", "last_reported_at")
    stale = F.unix_micros("last_reported_at") < F.unix_micros("snapshot_at") - limit_micros
    return status_facts.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("last_reported_at").isNull()).alias("null_reports"),
        F.count_if(stale).alias("stale_reports"),
        F.max(age).alias("max_age_seconds"),
    )


def run_freshness(capture_runs: DataFrame, status_listings: DataFrame) -> DataFrame:
    """Per run: latest capture, number of captures and lag behind the feed time."""
    captures = capture_runs.groupBy("run_id").agg(
        F.max("captured_at").alias("captured_at"), F.count(F.lit(1)).alias("captures"))
    snaps = status_listings.groupBy("run_id").agg(F.max("snapshot_at").alias("snapshot_at"))
    return captures.join(snaps, "run_id", "left").select(
        "run_id", "captured_at", "captures", "snapshot_at",
        seconds_between("captured_at", "snapshot_at").alias("capture_lag_seconds"))


RULES = ("null_required", "unreadable_flag", "negative_inventory", "orphan_station", "repeated_key")


def _rule_flags(status_listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Status rows with one boolean per row rule.

    Repeated keys need the number of rows per (run_id, station_id); that
    count comes from an aggregate joined back on the key rather than a
    window, so a key held by very many rows is still counted map-side.
    """
    null_required = F.col("snapshot_at").isNull()
    for c in (*STATUS_COUNT_COLUMNS, *FLAG_COLUMNS):
        null_required = null_required | F.col(c).isNull()
    unreadable = F.lit(False)
    for c in FLAG_COLUMNS:
        unreadable = unreadable | flag_unreadable(c)
    negative = F.lit(False)
    for c in ("bikes_available", "docks_available", "bikes_disabled", "docks_disabled"):
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    known = stations.select("station_id", F.lit(True).alias("_known"))
    repeats = (status_listings.where(F.col("station_id").isNotNull())
               .groupBy("run_id", "station_id").agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
    rows = (status_listings.join(known, "station_id", "left")
            .join(repeats, ["run_id", "station_id"], "left"))
    return rows.select(
        *status_listings.columns,
        null_required.alias("null_required"),
        unreadable.alias("unreadable_flag"),
        negative.alias("negative_inventory"),
        F.col("_known").isNull().alias("orphan_station"),
        F.col("_n").isNotNull().alias("repeated_key"),
    )


def quarantined_rows(status_listings: DataFrame, stations: DataFrame) -> DataFrame:
    """The status rows that break at least one rule, with the list of rules."""
    flagged = _rule_flags(status_listings, stations)
    rules = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]), lambda x: x.isNotNull())
    return (flagged.select(*status_listings.columns, rules.alias("rules"))
            .where(F.size("rules") > 0))


def row_quarantine(quarantined: DataFrame) -> DataFrame:
    """Quarantined rows counted per run, station and rule.

    NULL station ids form their own group; a row may break several rules.
    """
    return (quarantined.select("run_id", "station_id", F.explode("rules").alias("rule"))
            .groupBy("run_id", "station_id", "rule").agg(F.count("*").alias("rows")))


def silent_stations(stations: DataFrame, candidates: DataFrame, quiet_for_seconds: float = 7 * 86400.0
                    ) -> DataFrame:
    """Dimension stations not listed by any accepted run for ``quiet_for_seconds``.

    The reference instant is the latest capture among accepted listings,
    taken as a scalar subquery so the plan stays lazy.
    """
    instant = candidates.agg(F.max("captured_at")).scalar()
    quiet_micros = int(round(quiet_for_seconds * MICROS_PER_SECOND))
    return (stations
            .where(F.unix_micros("last_seen_at") < F.unix_micros(instant) - quiet_micros)
            .select("station_id", "station_name", "last_seen_at",
                    (seconds_between(instant, "last_seen_at") / 86400.0).alias("quiet_days")))
