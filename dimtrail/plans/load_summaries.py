"""Small stored results per load: counts of the dimension, and sketches of the customers it names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DateType, LongType, StructField, StructType)

from dimtrail.plans.incremental import load_tag
from dimtrail.sinks.table_log import APPEND, TableLog, part_name

COUNTS = ("versions", "current_versions", "customers", "no_address")
COUNTS_SCHEMA = StructType([StructField("load_date", DateType())]
                           + [StructField(c, LongType()) for c in COUNTS])
SKETCHES_SCHEMA = StructType([StructField("load_date", DateType()), StructField("customers", BinaryType())])
SKETCH_BITS = 14   # 2 ** 14 hashes a sketch: exact up to there, beyond it off by 0.8 % as a rule


def start_counts(counts: TableLog, dim: DataFrame) -> None:
    """Count the stored table once; its row has no load date."""
    if not counts.exists():
        current = F.col("Is_current").eqNullSafe(True)
        counts.append(dim.agg(
            F.count("*").alias("versions"), F.count_if(current).alias("current_versions"),
            F.count_distinct(F.when(current, F.col("Customer_id"))).alias("customers"),
            F.count_if(current & F.col("Address").isNull()).alias("no_address"))
            .withColumn("load_date", F.lit(None).cast("date")), "initial")


def count_loads(counts: TableLog, changes: DataFrame) -> None:
    """Bring the counts up to date with each load of ``changes`` that they lack.

    ``changes`` holds the loads' change sets (load_date, op, the table's columns).  Only one row per
    load is added up from them; the table itself is not read.  Each load is committed on its own.
    """
    new, old = F.col("op") == "insert", F.col("op") == "expire"
    opened = new & F.col("Is_current")
    no_address = F.col("Address").isNull()

    def keys(some: Column) -> Column:
        return F.count_distinct(F.when(some, F.col("Customer_id")))

    done = counts.tags()
    grown = sorted(changes.groupBy("load_date").agg(
        F.count_if(new), F.count_if(opened) - F.count_if(old), keys(opened) - keys(old),
        F.count_if(opened & no_address) - F.count_if(old & no_address)).collect())
    total = counts.read().orderBy(F.desc_nulls_last("load_date")).first()[1:]
    rows = []
    for day, *more in grown:
        if load_tag(day) not in done:
            total = [a + b for a, b in zip(total, more)]
            rows.append((day, *total))
    if rows:
        new = counts.spark.createDataFrame(rows, COUNTS_SCHEMA)
        for path in counts.stage_parts(new, F.col("load_date")):
            day = part_name(path).split("=")[1]
            counts.commit(APPEND, [path], f"load:{day}")


def sketch_loads(sketches: TableLog, feed: DataFrame) -> None:
    """Store a theta sketch of the customers of each load that has none yet."""
    done = sketches.tags()
    days = [r[0] for r in feed.select("load_date").distinct().collect()]
    days = sorted(d for d in days if load_tag(d) not in done)
    if days:
        rows = feed.where(F.col("load_date").isin(days)).groupBy("load_date").agg(
            F.theta_sketch_agg("CustomerID", SKETCH_BITS).alias("customers"))
        sketches.commit(APPEND, [sketches.stage(rows)], tags=tuple(map(load_tag, days)))


def shared_customers(sketches: TableLog) -> DataFrame:
    """Estimated number of customers that two loads share, for every two loads."""
    a = sketches.read().select(F.col("load_date").alias("load_a"), F.col("customers").alias("a"))
    b = sketches.read().select(F.col("load_date").alias("load_b"), F.col("customers").alias("b"))
    both = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return a.join(b, F.col("load_a") < F.col("load_b")).select("load_a", "load_b", both.alias("shared"))
