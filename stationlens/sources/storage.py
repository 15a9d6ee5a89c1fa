"""Versioned Parquet tables on any Hadoop-compatible file system.

Plain Parquet has no transactions, so tables that are rewritten as a whole
(the station dimension, weather facts, the run audit) are written to a new
numbered version folder and readers take the newest folder whose write
completed (it holds the ``_SUCCESS`` marker).  A plan never overwrites the
path it reads, and a stopped write leaves an incomplete folder that readers
ignore and the next write supersedes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import scratch_dir

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[len(_PREFIX):]), done))
    return sorted(out)


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    done = [v for v, ok in _versions(spark, table_dir) if ok]
    return f"{table_dir}/{_PREFIX}{done[-1]:08d}" if done else None


def read_latest(spark: SparkSession, table_dir: str, schema: T.StructType | str) -> DataFrame | None:
    path = latest_version_path(spark, table_dir)
    return spark.read.schema(schema).parquet(path) if path else None


def write_new_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table and return its path."""
    versions = _versions(df.sparkSession, table_dir)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = f"{table_dir}/{_PREFIX}{nxt:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_and_read(df: DataFrame, table: str, out_dir: str | None = None) -> DataFrame:
    """Write ``df`` as a new table of ``out_dir`` or of a new scratch folder, and return the stored rows."""
    path = f"{out_dir or scratch_dir(df.sparkSession, 'tables')}/{table}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_scans(spark: SparkSession, size: str = "8m") -> Iterator[None]:
    """Let tasks read at most ``size`` of stored tables each, unless the session names a size itself.

    Station tables take some sixty times their stored size when a task sorts them.
    """
    key = "spark.sql.files.maxPartitionBytes"
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.unset(key)


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ranges of ``keys``, so that a write partitioned by the first makes few files.

    Each task first sorts its rows by station: rows of one station are much
    alike, so what is shuffled and stored compresses well. The optimizer would
    drop that sort if the rows were dealt out by plain columns only.
    """
    if "station_id" in df.columns:
        df = df.sortWithinPartitions("station_id")
    return df.repartitionByRange(*keys, F.spark_partition_id())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def stage_runs(tables: dict[str, DataFrame], runs: DataFrame, staging_dir: str) -> None:
    """Add the rows of newly staged ``runs`` (run_id) to tables under ``staging_dir``.

    The list of staged runs, written last, names the staging whose rows count for
    each run. So a run that is staged again shows its old rows until the new ones
    are complete, and none at all where the new staging has none.
    """
    staging = F.lit(uuid.uuid4().hex).alias("staging_id")
    for name, df in tables.items():
        df.select("*", staging).repartitionByRange("run_id").write.mode("append").partitionBy("staging_id").parquet(f"{staging_dir}/{name}")
    now, listed = runs.select("run_id", staging), read_latest(runs.sparkSession, f"{staging_dir}/staged_runs", "run_id string, staging_id string")
    if listed is not None:
        now = now.union(listed.join(now, "run_id", "left_anti"))
    write_new_version(now, f"{staging_dir}/staged_runs")


def staged_rows(spark: SparkSession, staging_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """The rows of each run's last staging."""
    listed = read_latest(spark, f"{staging_dir}/staged_runs", "run_id string, staging_id string")
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("staging_id", T.StringType())])).parquet(f"{staging_dir}/{table}")
    return stored.join(listed, ["run_id", "staging_id"], "left_semi").select(*schema.fieldNames())
