"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlens.session import require_checkpoint_dir

# Most rows of a narrow table (ids, hashes) that a join may broadcast.
BROADCAST_ROWS = 1_000_000


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def broadcast_within(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    Beyond that it is returned as it is and the join shuffles both sides.
    ``df`` must be materialized, as its rows are counted, and narrow.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in the one column of ``ids``.

    Rows without a doc_id stay.
    """
    drop = materialize(ids.toDF("__drop_id").where("__drop_id IS NOT NULL").distinct())
    return docs.join(broadcast_within(drop), docs["doc_id"] == F.col("__drop_id"), "left_anti")


def one_row_per_text(docs: DataFrame) -> DataFrame:
    """Keep one row of each doc_id and text, the first by its other columns; only repeated ones are moved.

    Rows without an id all stay.
    """
    text = F.xxhash64("text")
    repeated = materialize(docs.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("__id"), text.alias("__hash"))
                           .count().where("count > 1").select("__id", "__hash"))
    if repeated.isEmpty():
        return docs
    marked = docs.join(broadcast_within(repeated), (docs["doc_id"] == F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__hash")), "left")
    single = marked.where("__id IS NULL").drop("__id", "__hash")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    kept = marked.where("__id IS NOT NULL").groupBy("__id", "__hash").agg(F.min_by(row, F.to_json(row)).alias("__row")).select("__row.*")
    return single.unionByName(kept)


def joined(parts: Column, separator: str = ",") -> Column:
    """Array elements as one string; an empty array gives an empty string."""
    return F.coalesce(F.array_join(parts, separator), F.lit(""))
