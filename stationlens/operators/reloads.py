"""Loads of a run that came more than once: which were valid, and what changed between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import FLAG_COLUMNS, STATUS_COUNT_COLUMNS
from . import validation
from .facts import typed_status

COMPARED = tuple(sorted(("snapshot_at", "last_reported_at", *STATUS_COUNT_COLUMNS, *FLAG_COLUMNS)))


def numbered_loads(earlier: DataFrame, current: DataFrame, violations: DataFrame) -> DataFrame:
    """Every status load of every run: (run_id, loaded_at, load_no, valid), numbered from 1 in time order.

    ``earlier`` holds the rows of replaced loads by ``loaded_at``, ``current`` those
    of the last load, which has no ``loaded_at``. A replaced load is valid when its
    own rows break no rule, the last one when its run is not in ``violations``.
    """
    key = ["run_id", "loaded_at"]
    bad = validation.status_violations(earlier, *key).select(*key).distinct().withColumn("bad", F.lit(True))
    replaced = earlier.select(*key).distinct().join(bad, key, "left")
    rejected = validation.rejected_runs(violations).withColumn("bad", F.lit(True))
    last = current.select("run_id").distinct().join(rejected, "run_id", "left").select("run_id", F.lit(None).cast("timestamp").alias("loaded_at"), "bad")
    order = Window.partitionBy("run_id").orderBy(F.col("loaded_at").asc_nulls_last())
    return replaced.union(last).select(*key, F.row_number().over(order).alias("load_no"), F.col("bad").isNull().alias("valid"))


def all_loads(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Status rows of replaced and last loads in one table; those of the last have no ``loaded_at``."""
    return earlier.unionByName(current.withColumn("loaded_at", F.lit(None).cast("timestamp")))


def replay_differences(earlier: DataFrame, current: DataFrame, violations: DataFrame) -> DataFrame:
    """Stations whose facts changed from one valid load of a run to its next valid one.

    Columns (run_id, loaded_at, station_id, change, changed_columns): ``loaded_at``
    is the time of the earlier load; ``change`` is 'added', 'removed' or 'changed',
    and only the last names columns. Flags compare as booleans, and NULL equals
    NULL. Only runs with a replaced load are read beyond their ids.
    """
    again = earlier.select("run_id").distinct()
    current = current.join(again, "run_id", "left_semi")
    in_run = Window.partitionBy("run_id").orderBy("load_no")
    pairs = (numbered_loads(earlier, current, violations).where("valid")
             .select("*", F.lag("load_no").over(in_run).alias("previous"), F.lead("load_no").over(in_run).alias("next")).checkpoint(eager=True))
    rows = typed_status(all_loads(earlier, current), "loaded_at")

    def side(name: str, partner: str, pair: str) -> DataFrame:
        """Facts of the loads that have a ``partner``, under the number of the earlier load of the pair."""
        loads = pairs.where(F.col(partner).isNotNull()).select(F.col("run_id").alias("run"), F.col("loaded_at").alias("at"), F.col(pair).alias("pair"))
        of_load = (rows["run_id"] == loads["run"]) & rows["loaded_at"].eqNullSafe(loads["at"])
        return rows.join(loads, of_load).select("run_id", "pair", "station_id", F.struct(*COMPARED).alias(name))

    both = side("old", "next", "load_no").join(side("new", "previous", "previous"), ["run_id", "pair", "station_id"], "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = both.select("run_id", "pair", "station_id", change.alias("change"), differing.alias("changed_columns")).where(F.size("changed_columns") > 0)
    times = pairs.select("run_id", F.col("load_no").alias("pair"), "loaded_at")
    return found.join(times, ["run_id", "pair"]).select(
        "run_id", "loaded_at", "station_id", "change",
        F.when(F.col("change") == "changed", F.col("changed_columns")).otherwise(F.array().cast("array<string>")).alias("changed_columns"))
