"""Gapless numbers over several partitions."""

from pyspark.sql import functions as F

from dimtrail.operators.numbering import numbered


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rows = spark.range(0, 1000, numPartitions=7).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(50)).alias("v"))
    got = numbered(rows, "n", order=[F.desc("v"), F.col("id")]).collect()
    assert [r["n"] for r in sorted(got, key=lambda r: (-r["v"], r["id"]))] == list(range(1, 1001))


def test_numbers_without_order_start_where_asked(spark):
    got = numbered(spark.range(0, 100, numPartitions=9), "n", start=41)
    assert sorted(r["n"] for r in got.collect()) == list(range(41, 141))
    assert sorted(r["n"] for r in got.collect()) == list(range(41, 141))
    assert numbered(spark.range(0), "n").count() == 0
