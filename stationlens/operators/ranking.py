"""Ranking inside groups that stays distributed when one group is huge.

A window partitioned by the group key sorts each group inside one task.
That is fine for small groups, but a single run or region may hold a large
share of all rows.  ``rank_within_groups`` instead sorts globally with range
partitioning, which splits a hot group across many tasks, and derives each
row's rank from its position inside its sorted partition plus the number of
rows of the same group in earlier partitions.  Only one small row per
(partition, group) segment is ever aggregated.

``top_k_within_groups`` relies on Spark's window group limit: the ``rank <=
k`` filter is pushed below the shuffle, so each map task forwards at most k
rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import require_checkpoint_dir

_LOCAL_BITS = (1 << 33) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                       rank_col: str = "rank") -> DataFrame:
    """Number each group's rows from 1 in the given order.

    ``order_cols`` must make the order total inside a group (end it with a
    key), so the numbering is deterministic.  The sorted rows are
    checkpointed to the session's checkpoint folder so that the position of
    every row is fixed before the per-segment offsets are joined back, even
    when executors are lost and tasks are retried.
    """
    require_checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + [_as_col(c) for c in order_cols]
    positioned = (df.orderBy(*keys)
                  .withColumn("_part", F.spark_partition_id())
                  .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)))
                  .checkpoint(eager=True))
    segments = positioned.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = (Window.partitionBy(*group_cols).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    renamed = [f"_g{i}" for i in range(len(group_cols))]
    offsets = segments.select(
        F.col("_part").alias("_opart"),
        *[F.col(g).alias(r) for g, r in zip(group_cols, renamed)],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # Group keys may be NULL, so join null-safely.
    cond = [F.col("_part") == F.col("_opart")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in zip(group_cols, renamed)]
    joined = positioned.join(F.broadcast(offsets), cond)
    rank = (F.col("_offset") + F.col("_local") - F.col("_first") + 1).cast("int")
    return joined.select(*df.columns, rank.alias(rank_col))


def top_k_within_groups(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                        k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their rank, 1 to k."""
    w = Window.partitionBy(*group_cols).orderBy(*[_as_col(c) for c in order_cols])
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
