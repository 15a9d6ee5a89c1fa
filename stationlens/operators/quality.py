"""Data-quality checks per run, evaluated in one pass.

All six checks read the same rows: every staged status row of a run joined
to the current station dimension.  Instead of six queries per run, the join
happens once and a single ``groupBy("run_id")`` computes every observed
value, with map-side partial aggregation.  The report, the gate and the
trend are projections of that one aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import SERVICE_AREA, in_service_area, share, utc_date
from .distinct import count_with_stations

# Check names and expectation texts, in report order.
CHECKS = (
    ("status_rows_present", "> 0"),
    ("no_duplicate_station_status", "= 0 duplicates"),
    ("no_orphan_station_status", "= 0 orphans"),
    ("nonnegative_inventory", "= 0 invalid rows"),
    ("valid_station_coordinates", "= 0 outside NYC bounds"),
    ("station_metadata_coverage", ">= 95%"),
)
COVERAGE_MIN = 0.95


class DataQualityError(RuntimeError):
    """Raised after a batch when one or more runs fail their checks."""


def with_station_match(status_listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Status rows with ``_known``, ``_lat`` and ``_lon`` from the dimension."""
    dim = stations.select("station_id", F.lit(True).alias("_known"),
                          F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    return status_listings.join(F.broadcast(dim), "station_id", "left")


def check_metrics(run_ids: DataFrame, status_listings: DataFrame, stations: DataFrame,
                  bounds=SERVICE_AREA) -> DataFrame:
    """One row per run with the six observed values as doubles.

    ``run_ids`` lists the runs to report (each once or more); runs without
    status rows get 0.0 everywhere.
    """
    return metrics_from_matched(run_ids, with_station_match(status_listings, stations), bounds)


def metrics_from_matched(run_ids: DataFrame, joined: DataFrame, bounds=SERVICE_AREA) -> DataFrame:
    """The six observed values from status rows already matched to stations."""
    known = F.coalesce(F.col("_known"), F.lit(False))
    negative = ((F.col("bikes_available") < 0) | (F.col("docks_available") < 0)
                | (F.col("bikes_disabled") < 0) | (F.col("docks_disabled") < 0))
    per_run = count_with_stations(joined, ["run_id"], {
        "rows": F.count(F.lit(1)),
        "orphans": F.count_if(~known),
        "negative": F.count_if(F.coalesce(negative, F.lit(False))),
        "outside": F.count_if(known & ~in_service_area("_lat", "_lon", bounds)),
        "matched": F.count_if(known),
    }, "ids")
    runs = run_ids.select("run_id").distinct()
    m = runs.join(per_run, "run_id", "left").na.fill(0, ["rows", "ids", "orphans", "negative",
                                                        "outside", "matched"])
    return m.select(
        "run_id",
        F.col("rows").cast("double").alias("status_rows_present"),
        (F.col("rows") - F.col("ids")).cast("double").alias("no_duplicate_station_status"),
        F.col("orphans").cast("double").alias("no_orphan_station_status"),
        F.col("negative").cast("double").alias("nonnegative_inventory"),
        F.col("outside").cast("double").alias("valid_station_coordinates"),
        F.coalesce(share(F.col("matched"), F.col("rows")), F.lit(0.0)).alias("station_metadata_coverage"),
    )


def _passed(name: str, observed: F.Column) -> F.Column:
    if name == "status_rows_present":
        return observed > 0
    if name == "station_metadata_coverage":
        return observed >= COVERAGE_MIN
    return observed == 0


def single_check(metrics: DataFrame, name: str) -> DataFrame:
    """One check's rows: run_id, observed, passed."""
    observed = F.col(name)
    return metrics.select("run_id", observed.alias("observed"), _passed(name, observed).alias("passed"))


def _results(metrics: DataFrame) -> F.Column:
    return F.array(*[
        F.struct(F.lit(i).alias("check_order"), F.lit(name).alias("check_name"),
                 _passed(name, F.col(name)).alias("passed"), F.col(name).alias("observed"),
                 F.lit(expectation).alias("expectation"))
        for i, (name, expectation) in enumerate(CHECKS, start=1)
    ])


def quality_report(metrics: DataFrame) -> DataFrame:
    """Six rows per run: order, name, passed, observed value, expectation."""
    return metrics.select("run_id", F.inline(_results(metrics)))


def quality_gate(metrics: DataFrame) -> DataFrame:
    """Per run: passed when all six pass, and the failed check names in order."""
    results = _results(metrics)
    failed = F.filter(results, lambda r: ~r["passed"])
    return metrics.select(
        "run_id",
        (F.size(failed) == 0).alias("passed"),
        F.array_join(F.transform(failed, lambda r: r["check_name"]), "; ").alias("failed_checks"),
    )


def quality_trend(report: DataFrame, capture_runs: DataFrame) -> DataFrame:
    """Runs and failed runs per UTC capture day and check."""
    day = capture_runs.groupBy("run_id").agg(utc_date(F.max("captured_at")).alias("day"))
    return (report.join(day, "run_id")
            .groupBy("day", "check_name")
            .agg(F.count(F.lit(1)).alias("runs"), F.count_if(~F.col("passed")).alias("failed_runs")))


def raise_for_failures(gate: DataFrame) -> None:
    """Raise one error naming every failing run; only failures reach the driver."""
    failures = gate.where(~F.col("passed")).select("run_id", "failed_checks").orderBy("run_id").collect()
    if failures:
        details = "; ".join(f"{r.run_id}: {r.failed_checks}" for r in failures)
        raise DataQualityError(f"{len(failures)} run(s) failed data quality checks: {details}")
