"""The warehouse load: validate runs, upsert stations, replace facts, audit.

Layout under ``warehouse_dir``:

* ``registry``, ``thresholds``, ``dim_station``, ``dim_station_history``: written
  whole, each load to a new version folder; their size is that of the network
* ``fact_station_status``, ``fact_weather``, ``station_listings``: added to by
  each load, partitioned by the day of the run's capture, with a load id
* ``run_audit``: added to by each load, one row for each run that it accepted
* ``commits``: one row for each finished load, with the versions that belong
  together and the ids of all finished loads in their order

The commit row is written last. Readers take the newest one, read the versions it
names, take each run's audit row of its last finished load, and join facts to it
on run and load id. So a load that stops anywhere changes nothing for them, rows
of replaced or unfinished loads stay hidden, and a rejected run, which gets no
audit row, keeps its last valid load.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.expressions import utc_date
from ..operators import dimension, health
from ..operators.facts import capture_times
from ..session import scratch_dir
from ..sources import storage
from ..sources.tables import StagedHistory
from .history import History

LOAD_STEPS = ("thresholds", "dimension", "status", "weather", "audit", "commit")
VERSIONED = ("registry", "thresholds", "dim_station", "dim_station_history")
COMMITS = ", ".join(f"{name} string" for name in VERSIONED) + ", load_ids array<string>"
_LOAD = [T.StructField("load_id", T.StringType())]
_DAY = [T.StructField("capture_day", T.DateType())]
AUDIT = T.StructType([*schemas.RUN_AUDIT.fields, *_LOAD, *_DAY])


class LoadStopped(RuntimeError):
    """Raised when a load is deliberately stopped after a step."""


@dataclass(frozen=True)
class Warehouse:
    """What readers see; with ``pending``, what they will see once that commit row is written."""

    spark: SparkSession
    root: str
    pending: dict | None = None

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    @cached_property
    def versions(self) -> dict:
        """The newest commit row; empty before the first finished load."""
        if self.pending:
            return self.pending
        row = storage.read_latest(self.spark, self.path("commits"), COMMITS)
        return {} if row is None else row.first().asDict()

    def latest(self, table: str, schema) -> DataFrame | None:
        if table not in self.versions:
            return None
        return self.spark.read.schema(schema).parquet(self.path(f"{table}/{self.versions[table]}"))

    def loads(self) -> DataFrame:
        """The audit row of each run's last finished load, with its load id and capture day."""
        if not self.versions:
            return self.spark.createDataFrame([], AUDIT)
        order = self.spark.createDataFrame(list(enumerate(self.versions["load_ids"])), "load_no int, load_id string")
        rows = self.spark.read.schema(AUDIT).parquet(self.path("run_audit")).join(order, "load_id")
        newest = F.max_by(F.struct(*AUDIT.fieldNames()), "load_no").alias("row")
        return rows.groupBy(F.col("run_id").alias("run")).agg(newest).select("row.*")

    def audit(self) -> DataFrame:
        return self.loads().select(*schemas.RUN_AUDIT.fieldNames())

    def stations(self) -> DataFrame | None:
        return self.latest("dim_station", schemas.STATION_DIM)

    def station_history(self) -> DataFrame | None:
        return self.latest("dim_station_history", schemas.STATION_DIM_HISTORY)

    def _facts(self, table: str, schema: T.StructType, run_ids: list[str] | None = None) -> DataFrame:
        """Rows of each run's last finished load; for ``run_ids``, only the days of those runs are read."""
        if not self.versions:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema.fields, *_LOAD, *_DAY])).parquet(self.path(table))
        loads = self.loads().select("run_id", "load_id", "capture_day")
        if run_ids is not None:
            chosen = loads.where(F.col("run_id").isin(run_ids)).collect()
            days = {r.capture_day for r in chosen}
            on_days = F.col("capture_day").isin([d for d in days if d]) | (F.col("capture_day").isNull() if None in days else F.lit(False))
            stored = stored.where(on_days & F.col("run_id").isin(run_ids))
            loads = self.spark.createDataFrame(chosen, loads.schema)
        return stored.join(F.broadcast(loads), ["run_id", "load_id"], "left_semi").select(*schema.fieldNames())

    def results(self, table: str, schema: str) -> DataFrame:
        """Rows that the checks of finished loads have added to a table of results, with their load id."""
        if not self.versions or not storage.path_exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], f"{schema}, load_id string")
        loads = self.spark.createDataFrame([(i,) for i in self.versions["load_ids"]], "load_id string")
        stored = self.spark.read.schema(f"{schema}, load_id string").parquet(self.path(table))
        return stored.join(loads, "load_id", "left_semi")

    def add_results(self, df: DataFrame, table: str, load_id: str) -> None:
        """Add the results of a load; readers see them once it is committed."""
        df.withColumn("load_id", F.lit(load_id)).coalesce(1).write.mode("append").parquet(self.path(table))

    def status_facts(self, run_ids: list[str] | None = None) -> DataFrame:
        return self._facts("fact_station_status", schemas.STATUS_FACTS, run_ids)

    def weather_facts(self, run_ids: list[str] | None = None) -> DataFrame:
        return self._facts("fact_weather", schemas.WEATHER_FACTS, run_ids)

    def listings(self) -> DataFrame:
        """Station listings of the loaded runs, from which station versions are made again after a reload."""
        return self._facts("station_listings", schemas.STATION_LISTINGS)

    def thresholds(self) -> health.Thresholds:
        return health.validate_thresholds(self.latest("thresholds", schemas.STATION_THRESHOLDS))

    def health(self, run_ids: list[str] | None = None) -> DataFrame:
        return health.station_health(self.status_facts(run_ids), self.stations(), self.weather_facts(run_ids),
                                     self.thresholds())


def merge_stations(wh: Warehouse, registry: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The station dimension and its versions after adding the listings of newly accepted runs.

    Stations listed later than they were last seen only continue from their
    current version. Where a run is loaded again or arrives late, the stations of
    its old and new listings are made anew from all stored listings of theirs.
    """
    if not wh.versions:
        return dimension.upsert_stations(registry, candidates), dimension.station_history(registry, candidates)
    runs = candidates.select("run_id").distinct()
    stations, versions = wh.stations(), wh.station_history()
    seen = stations.select("station_id", "last_seen_at")
    late = candidates.join(F.broadcast(seen), "station_id").where("captured_at <= last_seen_at").select("station_id")
    replaced = wh.loads().join(runs, "run_id", "left_semi").select("run_id").checkpoint(eager=True)
    if not replaced.isEmpty():
        late = late.union(wh.listings().join(F.broadcast(replaced), "run_id", "left_semi").select("station_id"))
    late = late.where("station_id IS NOT NULL").distinct().checkpoint(eager=True)
    known = stations
    current = versions.where("valid_to IS NULL").withColumnsRenamed({"valid_from": "first_seen_at"})
    past = versions.where("valid_to IS NOT NULL")
    if not late.isEmpty():
        first = registry.join(late, "station_id", "left_semi")
        known, current, past = (df.join(late, "station_id", "left_anti") for df in (known, current, past))
        known, current = known.unionByName(first), current.drop("valid_to").unionByName(first.drop("last_seen_at"))
        earlier = wh.listings().join(F.broadcast(runs), "run_id", "left_anti").join(F.broadcast(late), "station_id", "left_semi")
        candidates = candidates.unionByName(earlier.select(*candidates.columns))
    return dimension.upsert_stations(known, candidates), past.unionByName(dimension.station_history(current, candidates))


def load(staged: StagedHistory | History, warehouse_dir: str, loaded_at=None, stop_after: str | None = None,
         check: Callable[[Warehouse, History, str], None] | None = None) -> DataFrame:
    """Load a staged history (any number of runs) onto the warehouse.

    Runs apply in order of their latest capture then run id; within one
    batch that order decides the dimension (greatest candidate wins) and
    accepted replays replace earlier loads. Rejected runs change nothing. A
    ``History`` is loaded by the violations that it names.
    ``check`` is called with the warehouse as the load will leave it, the loaded
    history and the load id, before the load is committed; if it raises, nothing
    changes for readers.  ``stop_after`` names a step after which the load raises
    ``LoadStopped``, to exercise restarts.
    """
    history = staged if isinstance(staged, History) else History(staged)
    staged = history.staged
    spark = staged.capture_runs.sparkSession
    wh, load_id = Warehouse(spark, warehouse_dir), uuid.uuid4().hex
    commit: dict = {}

    def step_done(name: str) -> None:
        if stop_after == name:
            raise LoadStopped(f"load stopped after {name}")

    def write(df: DataFrame, table: str) -> None:
        commit[table] = storage.write_new_version(df, wh.path(table)).rsplit("/", 1)[1]

    history.thresholds  # validates before anything is written
    write(staged.station_thresholds, "thresholds")
    step_done("thresholds")

    days = capture_times(staged.capture_runs, staged.station_listings).select("run_id", utc_date("captured_at").alias("capture_day"))

    def add(df: DataFrame, table: str) -> None:
        """Rows of this load, a few files for each day."""
        with storage.small_scans(spark):
            (storage.gather(df.join(F.broadcast(days), "run_id", "left"), "capture_day", "run_id")
             .select(*df.columns, F.lit(load_id).alias("load_id"), "capture_day")
             .write.mode("append").partitionBy("capture_day").parquet(wh.path(table)))

    registry = wh.latest("registry", schemas.STATION_DIM)
    if registry is None:
        registry = staged.station_registry
        write(registry, "registry")
    else:
        commit["registry"] = wh.versions["registry"]
    stations, versions = merge_stations(wh, registry, history.candidates)
    write(stations, "dim_station")
    write(versions, "dim_station_history")
    add(history.candidates, "station_listings")
    step_done("dimension")

    add(history.status_facts, "fact_station_status")
    step_done("status")
    add(history.weather_facts, "fact_weather")
    step_done("weather")

    audit = history.audit(loaded_at).withColumn("load_id", F.lit(load_id)).join(days, "run_id", "left")
    audit.select(*AUDIT.fieldNames()).coalesce(1).write.mode("append").parquet(wh.path("run_audit"))
    step_done("audit")
    commit["load_ids"] = [*wh.versions.get("load_ids", []), load_id]
    if check:
        check(Warehouse(spark, warehouse_dir, commit), history, load_id)
    storage.write_new_version(spark.createDataFrame([tuple(commit[t] for t in (*VERSIONED, "load_ids"))], COMMITS), wh.path("commits"))
    step_done("commit")
    return Warehouse(spark, warehouse_dir).audit()


def warehouse_load(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the staged tables into a warehouse and return its audit table."""
    target = warehouse_dir or scratch_dir(spark, "warehouse")
    return load(StagedHistory.read(spark, base_dir), target)


def table_row_counts(wh: Warehouse) -> DataFrame:
    """Row counts of the four warehouse tables as readers see them."""
    counts = [
        ("dim_station", wh.stations().count()),
        ("fact_station_status", wh.status_facts().count()),
        ("fact_weather", wh.weather_facts().count()),
        ("run_audit", wh.audit().count()),
    ]
    return wh.spark.createDataFrame(counts, "table_name string, rows bigint")


def load_restart(spark: SparkSession, base_dir: str, warehouse_dir: str | None = None,
                 stop_after: str = "status") -> DataFrame:
    """Stop a load part-way, run it to completion, run it again; count the tables."""
    target = warehouse_dir or scratch_dir(spark, "restart")
    staged = StagedHistory.read(spark, base_dir)
    try:
        load(staged, target, stop_after=stop_after)
    except LoadStopped:
        pass
    load(staged, target)
    load(staged, target)
    return table_row_counts(Warehouse(spark, target))
