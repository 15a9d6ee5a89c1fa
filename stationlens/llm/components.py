"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlens.llm.common import materialize


def _toward_least(links: DataFrame) -> DataFrame:
    """One round: every node's larger neighbours, then its smaller ones, link to its least neighbour.

    Both steps keep what is connected and bring every group closer to a star
    around its smallest node. The least neighbour is an aggregate with map-side
    partial results, and a hub's links are spread by the skew join.
    """
    ways = links.union(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = ways.groupBy(F.col("node").alias("at")).agg(F.min("low").alias("least"))
    large = (ways.join(least, ways["node"] == least["at"]).where("low > node")
             .select(F.col("low").alias("node"), F.least("node", "least").alias("low")).distinct())
    least = large.groupBy(F.col("node").alias("at")).agg(F.min("low").alias("least"))
    return (large.join(least, large["node"] == least["at"])
            .select(F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                                      F.struct(F.col("low").alias("node"), F.col("least").alias("low"))))
                    .alias("link")).select("link.*").where("node > low").distinct())


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Columns (node, component) for every node of ``links``.

    ``links`` has two columns of one orderable type, each row an undirected
    link; rows with a NULL end or equal ends add nothing. ``component`` is the
    smallest node that can be reached. Rounds end when the links stop changing,
    which takes about the logarithm of the longest path.
    """
    a, b = links.columns
    low, high = F.least(F.col(a), F.col(b)), F.greatest(F.col(a), F.col(b))
    now = materialize(links.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("low")).distinct())

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())

    before = state(now)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        now = materialize(_toward_least(now))
        after = state(now)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("node", F.col("low").alias("component")).union(roots)
