"""Derive one history policy's tables from another's."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.functions.columns import date_literal, is_true
from dimtrail.operators.timeline import split_first


def type2_to_type4(dim: DataFrame, key: str = "Customer_id", current: str = "Is_current",
                   end: str = "End_date", modified: str = "Modify_on",
                   attributes=("Name", "Address")) -> DataFrame:
    """Current rows (target 'current') and closed rows as history dated by their end.

    Rows with a NULL flag are left out; repeats are kept.
    """
    cur = dim.where(is_true(current)).select(
        F.lit("current").alias("target"), key, *attributes,
        F.lit(None).cast("date").alias(modified))
    hist = dim.where(F.col(current).eqNullSafe(False)).select(
        F.lit("history").alias("target"), key, *attributes, F.col(end).alias(modified))
    return cur.unionByName(hist)


def type2_to_type3(dim: DataFrame, key: str = "Customer_id", start: str = "Start_date",
                   end: str = "End_date", current: str = "Is_current",
                   name: str = "Name", attribute: str = "Address") -> DataFrame:
    """Type 3 rows from Type 2 history, for keys with exactly one current row.

    ``Name`` comes from the key's earliest row by (start, end NULL last); the previous value
    comes from the row ordered just before the current row among rows with a non-NULL flag.
    """
    rows = dim.where(F.col(key).isNotNull())
    order = F.struct(F.col(start), F.col(end).isNull(), F.col(end))
    per_key = rows.groupBy(key).agg(
        F.count_if(is_true(current)).alias("_ncur"),
        F.min_by(F.col(name), order).alias("_name"),
        F.max_by(F.struct(order.alias("_o"), F.col(attribute).alias("_a")),
                 is_true(current)).alias("_cur"))
    per_key = per_key.where(F.col("_ncur") == 1)
    flagged = rows.where(F.col(current).isNotNull()).select(key, order.alias("_o"),
                                                            F.col(attribute).alias("_a"))
    before = (flagged.join(per_key.select(key, F.col("_cur._o").alias("_co")), on=key)
              .where(F.col("_o") < F.col("_co"))
              .groupBy(key).agg(F.max_by("_a", "_o").alias("_prev")))
    return (per_key.join(before, on=key, how="left")
            .select(key, F.col("_name").alias(name),
                    F.col("_cur._a").alias("Current_Address"),
                    F.col("_prev").alias("Previous_Address")))


def type4_to_type2(current: DataFrame, history: DataFrame, key: str = "Customer_id",
                   modified: str = "Modify_on", attributes=("Name", "Address"),
                   earliest: dt.date | str = dt.date(1900, 1, 1)) -> DataFrame:
    """Rebuild Type 2 versions from the Type 4 current and history tables.

    History rows (repeats removed) become closed versions ending on their ``Modify_on``; each
    starts where the key's previous history row ended, the first at ``earliest`` (the
    history does not record when it began).  Current rows open a version starting at the
    key's last ``Modify_on`` (or ``earliest``).  NULL-key rows are kept as they are.
    """
    hist = history.where(F.col(key).isNotNull()).distinct()
    early = date_literal(earliest)
    # All but one of the rows that a key closed on one day started on that day, too.
    first, same_day = split_first(hist.withColumn("_rk", F.struct(*attributes)), [key, modified],
                                  ["_rk"])
    before = F.lag(modified).over(Window.partitionBy(key).orderBy(modified))
    closed = (first.withColumn("Start_date", F.coalesce(before, early))
              .unionByName(same_day.withColumn("Start_date", F.col(modified)))
              .select(key, *attributes, "Start_date", F.col(modified).alias("End_date"),
                      F.lit(False).alias("Is_current")))
    last_mod = hist.groupBy(key).agg(F.max(modified).alias("_last"))
    cur = (current.join(last_mod, on=key, how="left")
           .select(key, *attributes, F.coalesce(F.col("_last"), early).alias("Start_date"),
                   F.lit(None).cast("date").alias("End_date"), F.lit(True).alias("Is_current")))
    nulls = history.where(F.col(key).isNull()).select(
        key, *attributes, early.alias("Start_date"), F.col(modified).alias("End_date"),
        F.lit(False).alias("Is_current"))
    return closed.unionByName(cur).unionByName(nulls)


def type2_to_type6(dim: DataFrame, key: str = "Customer_id", current: str = "Is_current",
                   attribute: str = "Address", out: str = "Current_Address") -> DataFrame:
    """The Type 2 table with each key's current ``attribute`` on all of its versions.

    It is NULL for keys without a current row or with several.  Rows without a key carry their own.
    """
    now = (dim.where(is_true(current) & F.col(key).isNotNull()).groupBy(key)
           .agg(F.count("*").alias("_n"), F.first(attribute).alias(out)).where("_n = 1").drop("_n"))
    keyed = dim.where(F.col(key).isNotNull()).join(now, key, "left")
    alone = dim.where(F.col(key).isNull()).withColumn(out, F.col(attribute))
    return keyed.select(*dim.columns, out).unionByName(alone)
