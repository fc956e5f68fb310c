"""Corrections to a Type 2 table: late changes, complete extracts and loads taken back.

* ``merge_backdated`` files each change under the day it happened, also in the middle of history.
* ``match_extract`` makes the open versions agree with a complete extract of the source.
* ``take_back_load`` removes one load from a table that later loads have changed since.

NULL keys match nothing: stored rows without a key stay, batch rows without one stand alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dimtrail.functions.columns import (all_not_null, any_null, check_unique, date_literal,
                                        is_true, pick, same_values, typed_null)
from dimtrail.operators.timeline import EFF, END, split_last
from dimtrail.operators.type2 import ORDER_TIE, Type2Columns, as_versions, type2_parts


def merge_backdated(dim: DataFrame, batch: DataFrame, *, cols: Type2Columns = Type2Columns(),
                    changed: str = "changed_at", order_by: Sequence[str] = ("changed_at", "seq")
                    ) -> DataFrame:
    """The next Type 2 table when each batch row takes effect on the day of its change.

    A new version lasts until the key's next change or its next stored version, whichever comes
    first.  A stored version ends at the first change on or after its start, unless it ended
    before.  The per-key window sees one row per day, so its size is bounded by the calendar.
    """
    cols = cols.resolve(dim)
    key = list(cols.key)
    batch = (pick(batch, [*key, *cols.attributes(dim), *order_by, changed])
             .withColumn(EFF, F.to_date(changed)))
    keyed = batch.where(all_not_null(key))
    last, earlier = split_last(keyed, [*key, EFF], order_by)

    starts = dim.where(all_not_null(key)).select(*key, F.col(cols.start).alias("_day"),
                                                 F.lit(False).alias("_changed"))
    days = (keyed.select(*key, F.col(EFF).alias("_day"), F.lit(True).alias("_changed"))
            .unionByName(starts).groupBy(*key, "_day").agg(F.bool_or("_changed").alias("_changed")))
    backwards = Window.partitionBy(*key).orderBy(F.desc("_day"))
    days = days.select(*key, "_day", F.lag("_day").over(backwards).alias(END),
                       F.min(F.when(F.col("_changed"), F.col("_day"))).over(backwards).alias("_cut"))

    stored = dim.join(days.select(*key, F.col("_day").alias(cols.start), "_cut"),
                      on=[*key, cols.start], how="left")
    cut = F.col("_cut").isNotNull() & (F.col(cols.end).isNull() | (F.col("_cut") < F.col(cols.end)))
    stored = stored.select(
        *[F.when(cut, F.col("_cut")).otherwise(F.col(c)).alias(c) if c == cols.end
          else F.when(cut & is_true(c), F.lit(False)).otherwise(F.col(c)).alias(c)
          if c == cols.current else F.col(c) for c in dim.columns])

    versions = (last.join(days.select(*key, F.col("_day").alias(EFF), END), on=[*key, EFF])
                .unionByName(earlier.withColumn(END, F.col(EFF)))
                .unionByName(batch.where(any_null(key)).withColumn(END, typed_null(DateType()))))
    versions = check_unique(versions, keyed, [*key, *order_by], ORDER_TIE)
    return stored.unionByName(as_versions(versions, dim, cols))


def match_extract(dim: DataFrame, extract: DataFrame, day: dt.date | str | None = None, *,
                  cols: Type2Columns = Type2Columns()) -> DataFrame:
    """The next Type 2 table after a complete extract of the source, one row per key.

    Open versions that equal their key's row stay.  The others close on ``day``, also those of
    keys that the extract lacks.  Rows that equal no open version open one.  The same extract
    applied again changes nothing.
    """
    cols = cols.resolve(dim)
    key, attrs = list(cols.key), cols.attributes(dim)
    extract = pick(extract, [*key, *attrs]).where(all_not_null(key))
    day = date_literal(day)
    held = extract.select(*key, F.struct(*attrs).alias("_held"))
    current = dim.where(is_true(cols.current) & all_not_null(key)).join(held, on=key, how="left")
    same = F.col("_held").isNotNull() & same_values([F.col(a) for a in attrs],
                                                    [F.col(f"_held.`{a}`") for a in attrs])
    kept = current.where(same).select(*dim.columns)
    closed = (current.where(~same).withColumn(cols.end, day)
              .withColumn(cols.current, F.lit(False)).select(*dim.columns))
    opened = (extract.join(kept.select(*key), on=key, how="left_anti")
              .withColumn(EFF, day).withColumn(END, typed_null(DateType())))
    return (dim.where(~is_true(cols.current) | any_null(key)).unionByName(kept).unionByName(closed)
            .unionByName(as_versions(opened, dim, cols)))


def take_back_load(table: DataFrame, base: DataFrame, feed: DataFrame, load_date: dt.date | str, *,
                   cols: Type2Columns = Type2Columns(),
                   order_by: Sequence[str] = ("load_date", "seq"), load_col: str = "load_date"
                   ) -> DataFrame:
    """``table`` as if one of the loads applied to it had never come.

    ``base`` is the table before the first load of ``feed``.  Only keys that the load names are
    rebuilt, from their rows in ``base`` and their other deliveries; the rest pass unchanged.
    """
    cols = cols.resolve(table)
    key = list(cols.key)
    in_load = F.col(load_col) == date_literal(load_date)
    named = feed.where(in_load & all_not_null(key)).select(*key).distinct()

    def affected(rows: DataFrame) -> DataFrame:
        return (rows.join(named, on=key, how="left_semi").select(*rows.columns)
                .unionByName(rows.where(any_null(key))))

    rebuilt = type2_parts(affected(base), affected(feed.where(~in_load)), cols=cols,
                          order_by=order_by, effective_col=load_col, strict=False).table()
    return (table.where(all_not_null(key)).join(named, on=key, how="left_anti")
            .select(*table.columns).unionByName(rebuilt))
