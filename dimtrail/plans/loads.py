"""Jobs that apply one load of the change feed to a stored dimension.

Every function takes ``(spark, folder)``: the folder holds the stored tables and the feed as
Parquet (see ``dimtrail.sources.tables``).  The load applied is ``load_date`` (default
2024-02-01) and it takes effect on ``effective_date`` (default: the load date), passed
explicitly so a rerun never depends on the clock.

The batch of a load is its deliveries deduplicated on ``seq`` and applied in ``seq`` order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimtrail.operators.type2 import Type2Columns, apply_type2_changes, type2_parts
from dimtrail.operators.type3 import type3_parts
from dimtrail.operators.type4 import type4_parts
from dimtrail.sources.feed import (FEED_KEY_MAP, conform_batch, dedupe_deliveries, feed_batch,
                                   load_batch)
from dimtrail.sources.tables import TYPE2_SCHEMA, TYPE4_CURRENT_SCHEMA, CustomerTables

LOAD_DATE = dt.date(2024, 2, 1)
TYPE2_ATTRIBUTES = ("Name", "Address")


def _eff(load_date, effective_date):
    return effective_date if effective_date is not None else load_date


def type2_batch(t: CustomerTables, load_date=LOAD_DATE) -> DataFrame:
    return feed_batch(t.updates, TYPE2_SCHEMA, TYPE2_ATTRIBUTES, ("Customer_id",),
                      load_date=load_date)


def type3_batch(t: CustomerTables, load_date=LOAD_DATE) -> DataFrame:
    rows = dedupe_deliveries(load_batch(t.updates, load_date))
    return rows.select("seq", F.col("CustomerID").alias("Customer_id"), "Name", "Address")


def _type2(spark, folder, load_date, effective_date, **kw):
    t = CustomerTables(spark, folder)
    return type2_parts(t.scd2, type2_batch(t, load_date), _eff(load_date, effective_date), **kw)


def _type3(spark, folder, load_date):
    t = CustomerTables(spark, folder)
    return type3_parts(t.scd3, type3_batch(t, load_date))


def _type4(spark, folder, load_date, effective_date):
    t = CustomerTables(spark, folder)
    batch = feed_batch(t.updates, TYPE4_CURRENT_SCHEMA, TYPE2_ATTRIBUTES, ("Customer_id",),
                       load_date=load_date)
    return type4_parts(t.scd4_current, batch, _eff(load_date, effective_date))


# ---------------------------------------------------------------- Type 2


def next_type2_table(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                     effective_date=None) -> DataFrame:
    """The next full Type 2 table after one load."""
    return _type2(spark, folder, load_date, effective_date).table()


def next_type2_table_affected_only(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                                   effective_date=None) -> DataFrame:
    """Closed history plus the touched keys' expired rows and new versions; untouched
    current and NULL-flag rows are left out."""
    return _type2(spark, folder, load_date, effective_date, keep_untouched=False).table()


def next_type2_table_skipping_unchanged(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                                        effective_date=None) -> DataFrame:
    """Type 2 merge that ignores rows repeating the key's current values."""
    return _type2(spark, folder, load_date, effective_date, skip_unchanged=True).table()


def type2_change_set(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                     effective_date=None) -> DataFrame:
    """Only the rows one load expires and inserts, labelled by ``op``.

    Every stored current row of a batch key is expired on its own (a change set describes
    rows; the merge is what refuses keys with several current rows).
    """
    return _type2(spark, folder, load_date, effective_date, strict=False).changes()


def expired_current_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                         effective_date=None) -> DataFrame:
    """Stored current rows of batch keys, each closed on the effective date."""
    return _type2(spark, folder, load_date, effective_date, strict=False).expired


def new_versions_of_stored_keys(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                                effective_date=None) -> DataFrame:
    """Versions opened for keys that already have a stored current row."""
    return _type2(spark, folder, load_date, effective_date, strict=False).new_versions()


def first_versions_of_new_keys(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                               effective_date=None) -> DataFrame:
    """Versions opened for keys without a stored current row (and NULL keys)."""
    return _type2(spark, folder, load_date, effective_date, strict=False).first_versions()


def type2_table_from_change_set(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                                effective_date=None) -> DataFrame:
    """Build the change set, then apply it to the stored table by key."""
    t = CustomerTables(spark, folder)
    changes = type2_parts(t.scd2, type2_batch(t, load_date), _eff(load_date, effective_date),
                          strict=False).changes()
    return apply_type2_changes(t.scd2, changes)


def stored_plus_inserts(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                        effective_date=None) -> DataFrame:
    """Append the change set's inserts to the stored table without expiring anything."""
    t = CustomerTables(spark, folder)
    inserts = type2_parts(t.scd2, type2_batch(t, load_date), _eff(load_date, effective_date),
                          strict=False).all_versions()
    return t.scd2.unionByName(inserts)


def preview_next_type2_table(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                             effective_date=None, rows: int = 20) -> DataFrame:
    """The first ``rows`` rows of the next Type 2 table in a fixed order (a top-k, so Spark
    keeps only ``rows`` per partition before the final sort)."""
    c = Type2Columns()
    return (next_type2_table(spark, folder, load_date, effective_date)
            .orderBy(F.col(c.key[0]).asc_nulls_first(), F.col(c.start).asc_nulls_first(),
                     F.col(c.end).asc_nulls_last(), F.col(c.current).asc_nulls_first(),
                     F.col("Name").asc_nulls_first(), F.col("Address").asc_nulls_first())
            .limit(rows))


def classify_deliveries(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Label each delivery 'matched' (its key has a stored current row) or 'new'."""
    t = CustomerTables(spark, folder)
    b = type2_batch(t, load_date)
    cur_keys = (t.scd2.where(F.col("Is_current").eqNullSafe(True)).select("Customer_id")
                .distinct().withColumn("_m", F.lit(True)))
    return (b.join(cur_keys, on="Customer_id", how="left")
            .select("seq", "Customer_id",
                    F.when(F.col("_m"), "matched").otherwise("new").alias("kind")))


def deliveries_with_current_rows(spark: SparkSession, folder: str,
                                 load_date=LOAD_DATE) -> DataFrame:
    """Left join of one load's deliveries to the open Type 2 versions."""
    t = CustomerTables(spark, folder)
    b = dedupe_deliveries(load_batch(t.updates, load_date)).select(
        "seq", "CustomerID", "Name", "Address")
    cur = t.scd2.where(F.col("Is_current").eqNullSafe(True)).select(
        F.col("Customer_id").alias("_k"), F.col("Name").alias("stored_Name"),
        F.col("Address").alias("stored_Address"), F.col("Start_date").alias("stored_Start_date"))
    return b.join(cur, F.col("CustomerID") == F.col("_k"), "left").drop("_k")


def conformed_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed renamed and cast to the dimension's names and types, ``seq`` kept."""
    t = CustomerTables(spark, folder)
    target = TYPE2_SCHEMA
    sub = type(target)([f for f in target.fields if f.name in ("Customer_id", "Name", "Address")])
    return conform_batch(t.updates, sub, FEED_KEY_MAP, keep=["seq"])


def stamped_load(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                 effective_date=None) -> DataFrame:
    """One load's deliveries stamped with the load's single effective date."""
    from dimtrail.functions.columns import date_literal
    t = CustomerTables(spark, folder)
    return type2_batch(t, load_date).withColumn(
        "effective_date", date_literal(_eff(load_date, effective_date)))


# ---------------------------------------------------------------- Type 3


def next_type3_table(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """The next full Type 3 table after one load."""
    return _type3(spark, folder, load_date).table()


def type3_rows_of_batch_keys(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Type 3 rows of the keys one load names (plus NULL-key rows)."""
    return _type3(spark, folder, load_date).touched_table()


def type3_change_set(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Only the rows one load updates and inserts, labelled by ``op``."""
    return _type3(spark, folder, load_date).changes()


def type3_shifted_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Stored Type 3 rows of batch keys after the shift."""
    return _type3(spark, folder, load_date).shifted


def type3_inserted_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Type 3 rows for batch keys that are not stored."""
    return _type3(spark, folder, load_date).inserted


# ---------------------------------------------------------------- Type 4


def next_type4_current(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                       effective_date=None) -> DataFrame:
    """The next Type 4 current table after one load."""
    return _type4(spark, folder, load_date, effective_date).current()


def type4_history_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                       effective_date=None) -> DataFrame:
    """Rows one load's Type 4 merge appends to history."""
    return _type4(spark, folder, load_date, effective_date).history()


def type4_change_set(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                     effective_date=None) -> DataFrame:
    """Only the rows one load archives, updates and inserts, labelled by ``op``."""
    return _type4(spark, folder, load_date, effective_date).changes()


def type4_archived_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                        effective_date=None) -> DataFrame:
    """Stored current rows one load replaces, as history rows."""
    return _type4(spark, folder, load_date, effective_date).archived


def history_after_append(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                         effective_date=None) -> DataFrame:
    """The stored history plus one load's archived rows."""
    t = CustomerTables(spark, folder)
    return t.scd4_history.unionByName(
        _type4(spark, folder, load_date, effective_date).history())


def type4_publish_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                       effective_date=None) -> DataFrame:
    """The next current table and the grown history, tagged by ``target``."""
    t = CustomerTables(spark, folder)
    p = _type4(spark, folder, load_date, effective_date)
    cur = p.current().select(F.lit("current").alias("target"), "*",
                             F.lit(None).cast("date").alias("Modify_on"))
    hist = t.scd4_history.unionByName(p.history()).select(F.lit("history").alias("target"), "*")
    return cur.unionByName(hist)


def touched_current_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Stored Type 4 current rows whose key one load names (each once)."""
    t = CustomerTables(spark, folder)
    keys = type2_batch(t, load_date).select("Customer_id")
    return t.scd4_current.join(keys, on="Customer_id", how="left_semi")


def untouched_current_rows(spark: SparkSession, folder: str, load_date=LOAD_DATE) -> DataFrame:
    """Stored Type 4 current rows whose key one load does not name."""
    t = CustomerTables(spark, folder)
    keys = type2_batch(t, load_date).select("Customer_id")
    return t.scd4_current.join(keys, on="Customer_id", how="left_anti")


def deliveries_with_stored_rows(spark: SparkSession, folder: str,
                                load_date=LOAD_DATE) -> DataFrame:
    """Left join of one load's deliveries to the Type 4 current rows on differently named keys."""
    t = CustomerTables(spark, folder)
    b = dedupe_deliveries(load_batch(t.updates, load_date)).select(
        "seq", "CustomerID", "Name", "Address")
    cur = t.scd4_current.select(F.col("Customer_id").alias("stored_Customer_id"),
                                F.col("Name").alias("stored_Name"),
                                F.col("Address").alias("stored_Address"))
    return b.join(cur, F.col("CustomerID") == F.col("stored_Customer_id"), "left")


# ---------------------------------------------------------------- in-load ordering


def type3_rows_of_repeated_keys(spark: SparkSession, folder: str,
                                load_date=LOAD_DATE) -> DataFrame:
    """Type 3 rows after the load for keys it names more than once.

    The rows apply in order: the last row's address is current and the one before it is
    previous (the stored current value is overwritten twice, so it is not kept).
    """
    t = CustomerTables(spark, folder)
    b = type3_batch(t, load_date)
    repeated = (b.where(F.col("Customer_id").isNotNull()).groupBy("Customer_id")
                .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("Customer_id"))
    return (type3_parts(t.scd3, b).touched_table()
            .join(repeated, on="Customer_id", how="left_semi"))


def type4_superseded_in_load(spark: SparkSession, folder: str, load_date=LOAD_DATE,
                             effective_date=None) -> DataFrame:
    """History rows for batch states replaced within the same load (the last row wins)."""
    return _type4(spark, folder, load_date, effective_date).superseded
