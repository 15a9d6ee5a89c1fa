"""The loaded view of a staged history, derived lazily from its tables.

``History`` composes the operators the way a load would leave the
warehouse: validate every run, keep accepted runs, upsert the station
dimension over the stored registry, type the facts and build the health
mart.  Each property is a lazy DataFrame, so a report only pays for the
parts of the chain it reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimension, facts, health, validation
from ..session import require_checkpoint_dir
from ..sources.tables import StagedHistory


class History:
    def __init__(self, staged: StagedHistory):
        self.staged = staged

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "History":
        return cls(StagedHistory.read(spark, base_dir))

    @cached_property
    def violations(self) -> DataFrame:
        """Rule violations per run, materialized once.

        Validation scans all four staged tables, and facts, dimension
        candidates, weather and audit all filter by its result, so the small
        table (one row per broken rule and run) is checkpointed to the
        session's checkpoint folder and every consumer reads that copy.
        """
        s = self.staged
        require_checkpoint_dir(s.capture_runs.sparkSession)
        return validation.load_violations(s.capture_runs, s.station_listings,
                                          s.status_listings, s.weather_readings).checkpoint(eager=True)

    @cached_property
    def runs(self) -> DataFrame:
        s = self.staged
        return validation.all_runs(s.capture_runs, s.station_listings,
                                   s.status_listings, s.weather_readings)

    @cached_property
    def accepted_runs(self) -> DataFrame:
        return validation.accepted_only(self.runs, self.violations)

    @cached_property
    def status_facts(self) -> DataFrame:
        return facts.status_facts(self.staged.status_listings, self.violations)

    @cached_property
    def weather_facts(self) -> DataFrame:
        return facts.weather_facts(self.staged.weather_readings, self.violations)

    @cached_property
    def candidates(self) -> DataFrame:
        return facts.station_candidates(self.staged.station_listings, self.violations)

    @cached_property
    def stations(self) -> DataFrame:
        return dimension.upsert_stations(self.staged.station_registry, self.candidates)

    @cached_property
    def thresholds(self) -> health.Thresholds:
        return health.validate_thresholds(self.staged.station_thresholds)

    @cached_property
    def health(self) -> DataFrame:
        return health.station_health(self.status_facts, self.stations, self.weather_facts,
                                     self.thresholds)

    @cached_property
    def health_with_region(self) -> DataFrame:
        return health.station_health(self.status_facts, self.stations, self.weather_facts,
                                     self.thresholds, ("region_id",))

    def audit(self, loaded_at=None) -> DataFrame:
        s = self.staged
        return facts.run_audit(s.capture_runs, s.station_listings, s.status_listings,
                               s.weather_readings, self.violations, loaded_at)
