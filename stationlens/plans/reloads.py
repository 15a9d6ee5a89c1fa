"""Runs that are loaded more than once: replaying their loads, comparing them, and restating what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expressions import HEALTHY, utc_date
from ..operators import reloads, validation
from ..session import scratch_dir
from ..sources import storage
from ..sources.tables import StagedHistory, read_table
from .history import History
from .warehouse import Warehouse, load

APPLIED = "run_id string, load_no int, valid boolean, broken_rules array<string>"
RESTATED_DAYS = "day date, rows_before long, rows_after long, constrained_before long, constrained_after long"
RUN_TABLES = ("capture_runs", "station_listings", "status_listings", "weather_readings")


class RejectedLoads(RuntimeError):
    """Raised after a replay when loads were rejected."""


def run_replay_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status facts that changed from one load of a run to the next."""
    history = History.read(spark, base_dir)
    return reloads.replay_differences(read_table(spark, base_dir, "earlier_status_loads"), history.staged.status_listings, history.violations)


def _broken_rules(violations: DataFrame, *keys: str) -> DataFrame:
    name = F.concat_ws(".", "table_name", "rule")
    return violations.groupBy(*keys).agg(F.array_sort(F.collect_set(name)).alias("broken_rules"))


def replay_loads(staged: StagedHistory, earlier: DataFrame, warehouse_dir: str, raise_on_rejected: bool = True) -> DataFrame:
    """Load every run's replaced status loads, then its last one, in time order; return its facts with their load number.

    The first loads of all runs are applied together, then the second ones and so
    on, and the last load of every run in the end. A valid load replaces the run's
    facts, a rejected one leaves them. Each load is noted with the rules it broke,
    so a stopped replay goes on where it stopped. At the end, one error names the
    rejected loads, unless ``raise_on_rejected`` is off.
    """
    spark, key = staged.capture_runs.sparkSession, ["run_id", "loaded_at"]
    final = History(staged)
    applied = Warehouse(spark, warehouse_dir).results("applied_loads", APPLIED)
    loads = (reloads.numbered_loads(earlier, staged.status_listings, final.violations)
             .join(applied, ["run_id", "load_no"], "left_anti").select(*key, "load_no", "valid").checkpoint(eager=True))
    replaced, last = loads.where("loaded_at IS NOT NULL"), loads.where("loaded_at IS NULL")
    rules = _broken_rules(validation.status_violations(earlier, *key), *key)

    def apply(now: DataFrame, violations: DataFrame, notes: DataFrame, **tables: DataFrame) -> None:
        """Load the runs of ``now``; ``notes`` tells the rules that their loads broke."""
        notes = notes.select("run_id", "load_no", "valid", F.coalesce("broken_rules", F.array().cast("array<string>")).alias("broken_rules"))
        runs = now.select("run_id")
        history = History(staged.replace(**{n: tables.get(n, getattr(staged, n)).join(F.broadcast(runs), "run_id", "left_semi").select(*getattr(staged, n).columns)
                                            for n in RUN_TABLES}))
        history.violations = violations
        load(history, warehouse_dir, check=lambda wh, _, load_id: wh.add_results(notes, "applied_loads", load_id))

    for (number,) in replaced.select("load_no").distinct().orderBy("load_no").collect():
        now = replaced.where(F.col("load_no") == number)
        apply(now, now.where("NOT valid").select("run_id"), now.join(rules, key, "left"), station_listings=staged.station_listings.limit(0),
              status_listings=earlier.join(F.broadcast(now), key, "left_semi"), weather_readings=staged.weather_readings.limit(0))
    if not last.isEmpty():
        apply(last, final.violations, last.join(_broken_rules(final.violations, "run_id"), "run_id", "left"))

    wh = Warehouse(spark, warehouse_dir)
    notes = wh.results("applied_loads", APPLIED)
    if raise_on_rejected:
        names = [f"{r.run_id} load {r.load_no}: {', '.join(r.broken_rules)}" for r in notes.where("NOT valid").orderBy("run_id", "load_no").collect()]
        if names:
            raise RejectedLoads(f"{len(names)} load(s) were rejected: {'; '.join(names)}")
    numbers = wh.loads().join(notes, ["run_id", "load_id"]).select("run_id", "load_no")
    return wh.status_facts().join(F.broadcast(numbers), "run_id")


def reload_history(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The status facts left after every load of every run; rejected loads are noted, not raised."""
    facts = replay_loads(StagedHistory.read(spark, base_dir), read_table(spark, base_dir, "earlier_status_loads"),
                         warehouse_dir or scratch_dir(spark, "replay"), raise_on_rejected=False)
    return facts.select("run_id", "station_id", "load_no", *[c for c in facts.columns if c not in ("run_id", "station_id", "load_no")])


def daily_figures(health: DataFrame) -> DataFrame:
    """Classified station rows of each day, and how many of them were not healthy."""
    return health.groupBy(utc_date("snapshot_at").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(F.col("health_status") != HEALTHY).alias("constrained"))


def publish_days(figures: DataFrame, folder: str) -> None:
    """Write one folder for each day, replacing only the days of ``figures``."""
    (figures.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def restate(reloaded: History, warehouse_dir: str, published_dir: str) -> DataFrame:
    """Load runs again and publish the days they touch anew; their figures before and after.

    A day is touched if one of the runs has a classified row on it before or after
    the reload. The restated figures are stored with the load, before it is
    committed, and are published from there; so after a stop, publishing them again
    ends with the same figures. Other days keep their files.
    """
    spark = reloaded.staged.capture_runs.sparkSession
    before = Warehouse(spark, warehouse_dir)
    runs = reloaded.accepted_runs.checkpoint(eager=True)

    def note(after: Warehouse, _: History, load_id: str) -> None:
        healths = before.health(), after.health()
        touched = [h.join(F.broadcast(runs), "run_id", "left_semi").select(utc_date("snapshot_at").alias("day")) for h in healths]
        days = touched[0].union(touched[1]).distinct().checkpoint(eager=True)
        old, new = (daily_figures(h.join(F.broadcast(days), utc_date("snapshot_at") == days["day"], "left_semi")) for h in healths)
        both = days.join(old.toDF("day", "rows_before", "constrained_before"), "day", "left").join(
            new.toDF("day", "rows_after", "constrained_after"), "day", "left").na.fill(0)
        after.add_results(both.select("day", "rows_before", "rows_after", "constrained_before", "constrained_after"), "restatements", load_id)

    load(reloaded, warehouse_dir, check=note)
    return publish_restated(Warehouse(spark, warehouse_dir), published_dir)


def publish_restated(wh: Warehouse, published_dir: str) -> DataFrame:
    """Publish the days that the last load restated, and return their figures before and after."""
    last = F.col("load_id") == wh.versions["load_ids"][-1]
    restated = wh.results("restatements", RESTATED_DAYS).where(last).drop("load_id")
    publish_days(restated.select("day", F.col("rows_after").alias("rows"), F.col("constrained_after").alias("constrained")), published_dir)
    return restated


def report_restatement(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Daily figures that changed hands when runs were loaded again.

    The warehouse first gets each reloaded run's latest valid replaced load and the
    other runs as they are, and its daily figures are published. Then the runs are
    loaded again as staged now, and the days they touch are restated.
    """
    target = warehouse_dir or scratch_dir(spark, "restatement")
    published = f"{target}/daily_figures"
    if not Warehouse(spark, target).results("restatements", RESTATED_DAYS).isEmpty():
        return publish_restated(Warehouse(spark, target), published)
    history, earlier = History.read(spark, base_dir), read_table(spark, base_dir, "earlier_status_loads")
    staged = history.staged
    runs = validation.accepted_only(earlier.select("run_id").distinct(), history.violations).checkpoint(eager=True)
    valid = reloads.numbered_loads(earlier, staged.status_listings, history.violations).where("valid AND loaded_at IS NOT NULL")
    latest = valid.groupBy("run_id").agg(F.max("loaded_at").alias("loaded_at"))
    replaced = earlier.join(F.broadcast(runs), "run_id", "left_semi").join(F.broadcast(latest), ["run_id", "loaded_at"], "left_semi").select(*staged.status_listings.columns)
    first = History(staged.replace(status_listings=staged.status_listings.join(F.broadcast(runs), "run_id", "left_anti").unionByName(replaced)))
    first.violations = history.violations
    if not Warehouse(spark, target).versions:
        load(first, target)
    if not storage.path_exists(spark, f"{published}/_SUCCESS"):
        publish_days(daily_figures(Warehouse(spark, target).health()), published)
    again = History(staged.replace(**{n: getattr(staged, n).join(F.broadcast(runs), "run_id", "left_semi").select(*getattr(staged, n).columns)
                                      for n in RUN_TABLES}))
    return restate(again, target, published)
