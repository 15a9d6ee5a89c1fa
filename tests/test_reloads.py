"""Runs that are loaded more than once, against SQL over the same tables and on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, normalize
from stationlens.plans import reloads, reloads_sql, warehouse
from stationlens.sources.tables import StagedHistory, read_table


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_changes_between_loads_match_sql(spark, folder, request):
    base = request.getfixturevalue(folder)
    assert_same_rows(reloads.run_replay_diff(spark, base), base, reloads_sql.RUN_REPLAY_DIFF_SQL)


def test_replayed_loads_match_sql(spark, sf_small, tmp_path):
    target = str(tmp_path / "wh")
    found = reloads.reload_history(spark, sf_small, target)
    assert_same_rows(found, sf_small, reloads_sql.RELOAD_HISTORY_SQL)
    finished = len(warehouse.Warehouse(spark, target).versions["load_ids"])
    staged, earlier = StagedHistory.read(spark, sf_small), read_table(spark, sf_small, "earlier_status_loads")
    with pytest.raises(reloads.RejectedLoads, match="status_listings"):
        reloads.replay_loads(staged, earlier, target)
    assert len(warehouse.Warehouse(spark, target).versions["load_ids"]) == finished  # nothing was left to load


def test_restated_days_match_sql_and_others_keep_their_files(spark, sf_small, tmp_path):
    target = str(tmp_path / "wh")
    found = reloads.report_restatement(spark, sf_small, target)
    assert_same_rows(found, sf_small, reloads_sql.REPORT_RESTATEMENT_SQL)
    published = spark.read.parquet(f"{target}/daily_figures")
    recount = reloads.daily_figures(warehouse.Warehouse(spark, target).health())
    assert _rows(published.select("day", "rows", "constrained")) == _rows(recount)
    days = {str(r.day) for r in found.collect()}
    written = {p.name[4:]: max(f.stat().st_mtime_ns for f in p.glob("part-*")) for p in (tmp_path / "wh/daily_figures").glob("day=*")}
    untouched = [t for d, t in written.items() if d not in days]
    assert untouched and max(untouched) < min(t for d, t in written.items() if d in days)
    assert _rows(reloads.report_restatement(spark, sf_small, target)) == _rows(found)
