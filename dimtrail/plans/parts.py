"""A Type 2 table stored in parts by key: a load writes only the parts it touches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.operators.type2 import type2_merge
from dimtrail.plans.incremental import ATTRIBUTES, load_tag
from dimtrail.sinks.table_log import REPLACE, REPLACE_PARTS, TableLog, part_name
from dimtrail.sources.feed import feed_batch
from dimtrail.sources.tables import TYPE2_SCHEMA

PARTS = 256


def part_of(key: str = "Customer_id") -> Column:
    """The part that holds a key: its remainder by 256, or -1 for NULL."""
    return F.coalesce(F.pmod(F.col(key), F.lit(PARTS)).cast("int"), F.lit(-1))


def create_in_parts(table: TableLog, initial: DataFrame) -> None:
    if not table.exists():
        table.commit(REPLACE, table.stage_parts(initial, part_of()), "initial")


def merge_load_into_parts(table: TableLog, feed: DataFrame, load_date: dt.date) -> bool:
    """Merge one load and replace the parts of its keys together; False when already committed.

    The other parts are neither read nor written.  At most 257 part numbers reach the driver.
    """
    tag = load_tag(load_date)
    if tag in table.tags():
        return False
    batch = feed_batch(feed, TYPE2_SCHEMA, ATTRIBUTES, ("Customer_id",), load_date=load_date)
    touched = {f"_part={r[0]}" for r in batch.select(part_of()).distinct().collect()}
    merged = type2_merge(table.read(parts=touched), batch, load_date)
    table.commit(REPLACE_PARTS, table.stage_parts(merged, part_of()), tag)
    return True


def part_report(table: TableLog) -> DataFrame:
    """Rows and current rows per part, and whether the newest commit wrote it."""
    written = [int(part_name(p).split("=")[1]) for p in table.commits()[-1].paths]
    return (table.read().groupBy(part_of().alias("part"))
            .agg(F.count("*").alias("n_rows"), F.count_if("Is_current").alias("n_current"))
            .withColumn("written", F.col("part").isin(written)))
