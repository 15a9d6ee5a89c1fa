"""Distributed ranking against a plain window, including one dominant group."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from stationlens.operators.ranking import rank_within_groups, top_k_within_groups


def _data(spark):
    # Made-up rows: group "hot" holds most rows, with ties broken by id; one
    # group key is NULL.
    hot = spark.range(0, 5000).select(F.lit("hot").alias("g"), (F.col("id") % 7).alias("k"),
                                      F.col("id").cast("string").alias("id"))
    cold = spark.range(0, 300).select((F.col("id") % 5).cast("string").alias("g"),
                                      (F.col("id") % 3).alias("k"), F.col("id").cast("string").alias("id"))
    null = spark.range(0, 20).select(F.lit(None).cast("string").alias("g"), F.lit(1).alias("k"),
                                     F.col("id").cast("string").alias("id"))
    return hot.unionByName(cold).unionByName(null).repartition(16)


def test_rank_matches_window(spark):
    df = _data(spark)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = rank_within_groups(df, ["g"], order, "r")
    want = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.count() == df.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_top_k_matches_window(spark):
    df = _data(spark)
    order = [F.col("k").asc(), F.col("id").desc()]
    got = top_k_within_groups(df, ["g"], order, 3, "r")
    want = (df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
            .where("r <= 3"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert want.exceptAll(got.select(*want.columns)).count() == 0
