"""Station dimension maintenance: current state, version history, changes.

The current-state upsert reduces the (large) listings with hash aggregates
per station_id, then unions registry rows with each station's latest
listings and settles the winner with ``max`` over an ordering struct, so
NULL attributes of the winning listing replace stored values as they
should and no join touches the full listings except a semi join against
one small row per station.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import utc_date
from ..schemas import STATION_ATTRIBUTES


def _attrs() -> list[F.Column]:
    return [F.col(c) for c in STATION_ATTRIBUTES]


def upsert_stations(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Current station dimension from the stored registry and new listings.

    ``candidates`` are station listings of accepted runs.  For a station with
    candidates, every attribute comes from its candidate with the greatest
    (captured_at, run_id, position), NULLs included, and last_seen_at is that
    candidate's captured_at.  first_seen_at is kept from the registry, else
    the least candidate captured_at.  Stations without candidates keep their
    registry row.  Ids compare as exact text.

    The listings are large, so they are reduced with fixed-width hash
    aggregates first (latest and earliest capture per station) and only the
    listings at a station's latest capture, usually one, reach the struct
    comparison that settles ties by run and position.  The latest captures, one
    row per station, are broadcast, so the listings are never shuffled.
    """
    cand = (candidates.where(F.col("station_id").isNotNull())
            .withColumn("_cap", F.unix_micros("captured_at")))
    per_station = cand.groupBy("station_id").agg(
        F.max("_cap").alias("_cap"), F.min("captured_at").alias("first_candidate"))
    latest = cand.join(F.broadcast(per_station.select("station_id", "_cap")), ["station_id", "_cap"], "left_semi")
    reg = registry.select(
        "station_id",
        F.struct(F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("captured_at"),
                 F.lit(None).cast("string").alias("run_id"), F.lit(None).cast("int").alias("position"),
                 *_attrs(), F.col("last_seen_at")).alias("version"),
        F.col("first_seen_at").alias("registry_first_seen"),
    )
    newest = latest.select(
        "station_id",
        F.struct(F.lit(1).alias("src"), "captured_at", "run_id", "position",
                 *_attrs(), F.col("captured_at").alias("last_seen_at")).alias("version"),
        F.lit(None).cast("timestamp").alias("registry_first_seen"),
    )
    reduced = reg.unionByName(newest).groupBy("station_id").agg(
        F.max("version").alias("v"), F.max("registry_first_seen").alias("registry_first_seen"))
    return reduced.join(per_station.select("station_id", "first_candidate"), "station_id", "left").select(
        "station_id",
        *[F.col(f"v.{c}").alias(c) for c in STATION_ATTRIBUTES],
        F.coalesce("registry_first_seen", "first_candidate").alias("first_seen_at"),
        F.col("v.last_seen_at").alias("last_seen_at"),
    )


def _same(a: F.Column, b: F.Column) -> F.Column:
    """NULL-safe equality: NULL equals NULL, a value differs from NULL."""
    return a.eqNullSafe(b)


def _change_days(listings: DataFrame) -> DataFrame:
    """The days on which each station's attributes may differ from those of its listings before.

    The attributes of a day are compared by checksum: a day counts if it is the
    station's first, if it or the day before has more than one checksum, or if
    theirs differ. The checksums tell apart which attributes are NULL.
    """
    values = [*_attrs(), *[c.isNull() for c in _attrs()]]
    sums = {"_a": F.xxhash64(*values), "_b": F.xxhash64(F.lit(1), *values)}
    daily = listings.groupBy("station_id", "_day").agg(*[f(c).alias(n + k) for n, c in sums.items() for k, f in (("0", F.min), ("1", F.max))])
    before = Window.partitionBy("station_id").orderBy("_day")
    same = F.row_number().over(before) > 1
    for n in sums:
        same = same & (F.col(n + "0") == F.col(n + "1")) & (F.lag(n + "0").over(before) == F.col(n + "0")) & (F.lag(n + "1").over(before) == F.col(n + "1"))
    return daily.withColumn("_same", same).where("NOT _same").select("station_id", "_day")


def station_history(registry: DataFrame, candidates: DataFrame) -> DataFrame:
    """Versioned station attributes, one row per version with its validity.

    Sources per station are its registry row (at first_seen_at) and, per
    accepted run, the listing with the greatest position, ordered by
    (captured_at, run_id).  A version starts wherever the attributes differ
    from the previous source's; valid_to is the next version's start.

    Most listings repeat the one before, so only those of days with a possible
    change are shuffled and compared one by one.  The window runs per station over
    at most one source per run, so a station's group is bounded by the number of
    runs it appears in.
    """
    listings = candidates.where(F.col("station_id").isNotNull()).withColumn("_day", F.coalesce(F.unix_date(utc_date("captured_at")), F.lit(-2**31)))
    per_run = (listings.join(F.broadcast(_change_days(listings)), ["station_id", "_day"], "left_semi")
               .groupBy("station_id", "run_id")
               .agg(F.max(F.struct("position", "captured_at", *_attrs())).alias("s"))
               .select("station_id", F.lit(1).alias("src"), F.col("s.captured_at").alias("at"),
                       "run_id", *[F.col(f"s.{c}").alias(c) for c in STATION_ATTRIBUTES]))
    reg = registry.select("station_id", F.lit(0).alias("src"), F.col("first_seen_at").alias("at"),
                          F.lit(None).cast("string").alias("run_id"), *_attrs())
    sources = reg.unionByName(per_run)
    order = Window.partitionBy("station_id").orderBy("src", "at", "run_id")
    changed = F.lit(False)
    for c in STATION_ATTRIBUTES:
        changed = changed | ~_same(F.col(c), F.lag(c).over(order))
    starts = (sources.withColumn("first", F.row_number().over(order) == 1)
              .withColumn("changed", changed)
              .where(F.col("first") | F.col("changed")))
    nxt = Window.partitionBy("station_id").orderBy("src", "at", "run_id")
    return starts.select(
        "station_id",
        F.col("at").alias("valid_from"),
        F.lead("at").over(nxt).alias("valid_to"),
        *_attrs(),
    )


def station_changes(registry: DataFrame, current: DataFrame) -> DataFrame:
    """Stations whose attributes differ between the registry and the dimension."""
    r = registry.alias("r")
    c = current.alias("c")
    joined = r.join(c, "station_id")

    def differs(col: str) -> F.Column:
        return ~_same(F.col(f"r.{col}"), F.col(f"c.{col}"))

    out = joined.select(
        "station_id",
        differs("station_name").alias("name_changed"),
        (differs("latitude") | differs("longitude")).alias("location_changed"),
        differs("capacity").alias("capacity_changed"),
        differs("region_id").alias("region_changed"),
        differs("station_type").alias("type_changed"),
        F.col("r.station_name").alias("old_name"),
        F.col("c.station_name").alias("new_name"),
        F.col("r.capacity").alias("old_capacity"),
        F.col("c.capacity").alias("new_capacity"),
    )
    return out.where(F.col("name_changed") | F.col("location_changed") | F.col("capacity_changed")
                     | F.col("region_changed") | F.col("type_changed"))


def namesake_stations(current: DataFrame) -> DataFrame:
    """Names held by two or more station ids, ids sorted by byte order."""
    return (current.where(F.col("station_name").isNotNull())
            .groupBy("station_name")
            .agg(F.count(F.lit(1)).alias("station_ids"),
                 F.array_sort(F.collect_list("station_id")).alias("ids"))
            .where(F.col("station_ids") >= 2))
