"""Backfills: apply every load of the change feed, in load order, in one set-based pass.

Applying loads one at a time costs one full rewrite of the table per load.  The result of
applying them in order is a function of each key's ordered deliveries, so a backfill
computes it directly: each delivery takes effect on its own ``load_date``, the version it
opens ends where the key's next delivery starts, and a stored current row closes on the
key's first load date.  ``dimtrail.plans.incremental`` runs the same loads one commit at a
time when each load must become visible on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimtrail.operators.convert import type2_to_type6
from dimtrail.operators.corrections import match_extract, merge_backdated, take_back_load
from dimtrail.operators.timeline import split_last
from dimtrail.operators.type2 import type2_parts
from dimtrail.operators.type3 import type3_parts
from dimtrail.operators.type4 import type4_parts
from dimtrail.sources.feed import feed_batch
from dimtrail.sources.tables import (TYPE2_SCHEMA, TYPE3_SCHEMA, TYPE4_CURRENT_SCHEMA,
                                     CustomerTables)

FEED_ORDER = ("load_date", "seq")
ATTRIBUTES = ("Name", "Address")
EXTRACT_DAY = dt.date(2024, 4, 1)
WRONG_LOAD = dt.date(2024, 2, 1)


def whole_feed(t: CustomerTables) -> DataFrame:
    """Every delivery once, conformed to the dimension's names, with its load date."""
    return feed_batch(t.updates, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), order_by=FEED_ORDER)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def replay_type2(dim: DataFrame, feed: DataFrame):
    """Every load applied in order; a key with several stored current rows has each closed."""
    return type2_parts(dim, feed, order_by=FEED_ORDER, effective_col="load_date", strict=False)


def replay_type3(dim: DataFrame, feed: DataFrame):
    return type3_parts(dim, feed, order_by=FEED_ORDER)


def replay_type4(current: DataFrame, feed: DataFrame):
    return type4_parts(current, feed, order_by=FEED_ORDER, effective_col="load_date")


def type2_after_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 table after applying every load in order."""
    t = CustomerTables(spark, folder)
    return replay_type2(t.scd2, whole_feed(t)).table()


def type6_after_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 table after all loads, each version with the customer's address of today."""
    return type2_to_type6(type2_after_all_loads(spark, folder))


def type2_from_feed_only(spark: SparkSession, folder: str) -> DataFrame:
    """A Type 2 table built from the feed alone into an empty target."""
    t = CustomerTables(spark, folder)
    return replay_type2(_empty(spark, TYPE2_SCHEMA), whole_feed(t)).table()


def type3_after_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 3 table after applying every load in order."""
    t = CustomerTables(spark, folder)
    return replay_type3(t.scd3, whole_feed(t)).table()


def type4_history_of_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """History rows appended by applying every load in order to the Type 4 tables."""
    t = CustomerTables(spark, folder)
    return replay_type4(t.scd4_current, whole_feed(t)).history()


def type4_current_after_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 overwrite of the current table with the whole feed (latest values per key)."""
    t = CustomerTables(spark, folder)
    return replay_type4(t.scd4_current, whole_feed(t)).current()


def type4_current_from_feed_only(spark: SparkSession, folder: str) -> DataFrame:
    """A Type 4 current table built from the feed alone into an empty target."""
    t = CustomerTables(spark, folder)
    return replay_type4(_empty(spark, TYPE4_CURRENT_SCHEMA), whole_feed(t)).current()


def type4_history_from_feed_only(spark: SparkSession, folder: str) -> DataFrame:
    """The history table a first load from the feed alone creates."""
    t = CustomerTables(spark, folder)
    return replay_type4(_empty(spark, TYPE4_CURRENT_SCHEMA), whole_feed(t)).history()


def type3_from_feed_only(spark: SparkSession, folder: str) -> DataFrame:
    """A Type 3 table built from the feed alone into an empty target."""
    t = CustomerTables(spark, folder)
    return replay_type3(_empty(spark, TYPE3_SCHEMA), whole_feed(t)).table()


def type2_change_sets_of_all_loads(spark: SparkSession, folder: str) -> DataFrame:
    """What every load changes in the Type 2 table, labelled by load date, to audit a backfill.

    Each load closes the version that its key had open before: the key's last delivery of an
    earlier load, or the stored current rows.  Its deliveries open versions as the load leaves
    them, so a later load's changes do not show.
    """
    t = CustomerTables(spark, folder)
    feed = whole_feed(t)
    last, replaced = split_last(feed.where("Customer_id IS NOT NULL"), ["Customer_id", "load_date"],
                                ["seq"])
    loads = Window.partitionBy("Customer_id").orderBy("load_date")
    last = (last.withColumn("next_load", F.lead("load_date").over(loads))
            .withColumn("first_load", F.lag("load_date").over(loads).isNull()))

    def rows(df: DataFrame, op: str, load: str, start: str, end: Column, current: bool) -> DataFrame:
        return df.select(F.col(load).alias("load_date"), F.lit(op).alias("op"), "Customer_id",
                         "Name", "Address", F.col(start).alias("Start_date"), end.alias("End_date"),
                         F.lit(current).alias("Is_current"))

    never = F.lit(None).cast("date")
    stored = t.scd2.where("Is_current").join(
        last.where("first_load").select("Customer_id", "load_date"), "Customer_id")
    return (rows(last.where("next_load IS NOT NULL"), "expire", "next_load", "load_date",
                 F.col("next_load"), False)
            .unionByName(rows(stored, "expire", "load_date", "Start_date", F.col("load_date"), False))
            .unionByName(rows(last, "insert", "load_date", "load_date", never, True))
            .unionByName(rows(replaced, "insert", "load_date", "load_date", F.col("load_date"), False))
            .unionByName(rows(feed.where("Customer_id IS NULL"), "insert", "load_date", "load_date",
                              never, True)))


# ---------------------------------------------------------------- corrections


def type2_by_change_day(spark: SparkSession, folder: str) -> DataFrame:
    """The Type 2 table with every delivery filed under the day the source changed it."""
    t = CustomerTables(spark, folder)
    feed = feed_batch(t.updates, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",),
                      order_by=("changed_at", "seq"))
    return merge_backdated(t.scd2, feed)


def type2_after_full_extract(spark: SparkSession, folder: str, day=EXTRACT_DAY) -> DataFrame:
    """The Type 2 table brought in line with all customers that the source holds on ``day``.

    The extract is each customer's last delivery.
    """
    t = CustomerTables(spark, folder)
    extract, _ = split_last(whole_feed(t).where("Customer_id IS NOT NULL"), ["Customer_id"],
                            FEED_ORDER)
    return match_extract(t.scd2, extract, day)


def type2_without_load(spark: SparkSession, folder: str, load_date=WRONG_LOAD) -> DataFrame:
    """The Type 2 table after all loads, with one of them taken back."""
    t = CustomerTables(spark, folder)
    feed = whole_feed(t)
    return take_back_load(replay_type2(t.scd2, feed).table(), t.scd2, feed, load_date)
