"""Hot-key split joins give the same rows as the plain join (made-up skewed rows)."""

from pyspark.sql import functions as F

from keepwell.functions.skew import hot_keys, split_join


def test_split_join_equals_plain_join(spark):
    # key 1 holds about a third of the rows, key 7 has no match, key None never joins
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 50 == 1, F.lit(None))
        .otherwise(F.col("id") % 40 + 2).cast("long").alias("k"), F.col("id").alias("v"))
    big = big.unionByName(spark.createDataFrame([(7, -1)], "k long, v long"))
    small = spark.range(1, 40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    assert [r.k for r in hot_keys(spark, big, "k", share=0.05).collect()] == [1]
    for how in ("left", "inner"):
        plain = big.join(small, "k", how)
        split = split_join(spark, big, small, "k", how, share=0.05)
        assert plain.exceptAll(split).isEmpty() and split.exceptAll(plain).isEmpty()
        assert plain.count() == split.count()
