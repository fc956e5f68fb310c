"""Point-in-time reads and interval maintenance over Type 2 and Type 4 history.

A Type 2 row is valid on day ``D`` when ``Start_date <= D`` and (``End_date`` is NULL or
``End_date > D``): intervals are half-open ``[start, end)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.functions.columns import date_literal, same_values
from dimtrail.operators.timeline import running_sum, with_previous


def valid_on(day: Column, start: str = "Start_date", end: str = "End_date") -> Column:
    return (F.col(start) <= day) & (F.col(end).isNull() | (F.col(end) > day))


def type2_as_of(dim: DataFrame, day: dt.date | str, key: str = "Customer_id",
                start: str = "Start_date", end: str = "End_date",
                columns: Sequence[str] = ("Customer_id", "Name", "Address", "Start_date",
                                          "End_date")) -> DataFrame:
    """Rows valid on ``day``, each distinct stored row once; the predicate reaches the scan."""
    d = date_literal(day)
    return (dim.where(F.col(key).isNotNull() & valid_on(d, start, end))
            .distinct().select(*columns))


def as_of_join(events: DataFrame, dim: DataFrame, event_key: str, event_day: Column,
               key: str = "Customer_id", start: str = "Start_date", end: str = "End_date",
               take: Sequence[str] = ("Name", "Address", "Start_date"),
               prefix: str = "stored_") -> DataFrame:
    """Attach to each event every distinct stored version valid on the event's day.

    Events matching nothing keep one row with NULL stored columns; each distinct stored row
    counts once.  Versions are looked up once per key and day, not per event, and those that
    lasted no day are left out first, so what a hot key compares is bounded by the days its
    history spans.  The events then join on key and day.
    """
    wanted = list(dict.fromkeys([key, start, end, *take]))
    lasting = F.col(end).isNull() | (F.col(end) > F.col(start))
    versions = (dim.where(F.col(key).isNotNull() & lasting).distinct()
                .select(*[F.col(c).alias(f"_v_{c}") for c in wanted]))
    e = events.withColumn("_day", event_day)
    days = e.select(F.col(event_key).alias("_k"), F.col("_day").alias("_d")).distinct()
    found = days.join(versions, (F.col("_k") == F.col(f"_v_{key}"))
                      & valid_on(F.col("_d"), f"_v_{start}", f"_v_{end}"))
    j = e.join(found, (F.col(event_key) == F.col("_k")) & (F.col("_day") == F.col("_d")), "left")
    return j.select(*events.columns, *[F.col(f"_v_{c}").alias(prefix + c) for c in take])


def changed_between(dim: DataFrame, day1: dt.date | str, day2: dt.date | str,
                    key: str = "Customer_id", attribute: str = "Address",
                    start: str = "Start_date", end: str = "End_date") -> DataFrame:
    """Keys whose valid ``attribute`` differs between two days (or that appear/disappear).

    Keys with several distinct valid rows on either day are ambiguous and left out.
    """
    d1, d2 = date_literal(day1), date_literal(day2)
    rows = dim.where(F.col(key).isNotNull() & (valid_on(d1, start, end) | valid_on(d2, start, end)))
    rows = rows.distinct()
    agg = rows.groupBy(key).agg(
        F.count_if(valid_on(d1, start, end)).alias("_n1"),
        F.count_if(valid_on(d2, start, end)).alias("_n2"),
        F.max(F.when(valid_on(d1, start, end), F.struct(F.col(attribute).alias("a"))))
        .alias("_a1"),
        F.max(F.when(valid_on(d2, start, end), F.struct(F.col(attribute).alias("a"))))
        .alias("_a2"))
    agg = agg.where((F.col("_n1") <= 1) & (F.col("_n2") <= 1))
    out = agg.select(key, F.col("_a1.a").alias("address_before"),
                     F.col("_a2.a").alias("address_after"),
                     (F.col("_n1") == 1).alias("valid_before"),
                     (F.col("_n2") == 1).alias("valid_after"))
    differs = (~F.col("address_before").eqNullSafe(F.col("address_after"))
               | (F.col("valid_before") != F.col("valid_after")))
    return out.where(differs)


def type4_as_of(current: DataFrame, history: DataFrame, day: dt.date | str,
                key: str = "Customer_id", modified: str = "Modify_on",
                attributes: Sequence[str] = ("Name", "Address")) -> DataFrame:
    """Each key's values on ``day`` from the Type 4 tables.

    History rows stopped being current on ``Modify_on``; the value on ``day`` is carried by
    the key's history rows with the smallest ``Modify_on`` after ``day``, else by its current
    rows.  Keys whose carrying rows disagree are left out.
    """
    d = date_literal(day)
    later = history.where(F.col(key).isNotNull() & (F.col(modified) > d))
    first_after = later.groupBy(key).agg(F.min(modified).alias("_m"))
    carrying_hist = (later.join(first_after, on=key)
                     .where(F.col(modified) == F.col("_m"))
                     .select(key, *attributes, F.lit("history").alias("source")))
    carrying_cur = (current.where(F.col(key).isNotNull())
                    .join(first_after.select(key), on=key, how="left_anti")
                    .select(key, *attributes, F.lit("current").alias("source")))
    carrying = carrying_hist.unionByName(carrying_cur)
    agg = carrying.groupBy(key).agg(
        F.countDistinct(F.struct(*attributes)).alias("_nd"),
        F.first(F.struct(*attributes, "source")).alias("_v"))
    return agg.where(F.col("_nd") == 1).select(key, *[F.col(f"_v.{a}") for a in
                                                     [*attributes, "source"]])


def compact_versions(dim: DataFrame, key: str = "Customer_id",
                     attributes: Sequence[str] = ("Name", "Address"), start: str = "Start_date",
                     end: str = "End_date", current: str = "Is_current") -> DataFrame:
    """Merge consecutive versions of a key with identical values into one interval.

    Rows are made distinct first.  Per key, ordered by start then end (NULL last), a row
    continues the previous row's group when its values are equal (NULL equals NULL) and it
    starts where that row ended.  Each group yields the first start, last end and last flag.
    Grouping is a two-level running count, so a long history of one key is never sorted in
    one task.
    """
    rows = dim.distinct()
    keyed = rows.where(F.col(key).isNotNull())
    order = ["_o_start", "_o_endnull", "_o_end", *attributes, current]
    keyed = keyed.select("*", F.col(start).alias("_o_start"),
                         F.col(end).isNull().alias("_o_endnull"), F.col(end).alias("_o_end"))
    prev = with_previous(keyed, [key], order, [*attributes, end], F.col(start), prefix="_p_")
    same = same_values([F.col(a) for a in attributes], [F.col(f"_p_{a}") for a in attributes])
    cont = F.col("_has_prev") & same & (F.col(start) == F.col(f"_p_{end}"))
    flagged = prev.withColumn("_new", F.when(F.coalesce(cont, F.lit(False)), 0).otherwise(1))
    grouped = running_sum(flagged, [key], order, "_new", F.col(start), "_grp")
    o = F.struct(*order)
    out = (grouped.groupBy(key, "_grp")
           .agg(F.min_by(F.struct(*attributes, start), o).alias("_f"),
                F.max_by(F.struct(end, current), o).alias("_l"))
           .select(key, *[F.col(f"_f.`{a}`").alias(a) for a in attributes],
                   F.col(f"_f.`{start}`").alias(start), F.col(f"_l.`{end}`").alias(end),
                   F.col(f"_l.`{current}`").alias(current)))
    return out.select(*dim.columns).unionByName(rows.where(F.col(key).isNull()))


def overlapping_pairs(dim: DataFrame, key: str = "Customer_id", start: str = "Start_date",
                      end: str = "End_date") -> DataFrame:
    """Per key, the number of unordered pairs of row occurrences whose intervals overlap.

    Empty intervals (end <= start) overlap nothing; an open end is unbounded.  Two non-empty
    intervals are disjoint exactly when one ends at or before the other starts, so with ``n``
    intervals the overlapping pairs are ``n(n-1)/2`` minus the pairs (i, j) with
    ``end_i <= start_j``.  Those are counted per day: the intervals that start on a day times
    those that ended by then.  Starts and ends are first counted per key and day, so the per-key
    window holds one row per day however many intervals a key has.
    """
    rows = dim.where(F.col(key).isNotNull()
                     & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    events = rows.select(key, F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(end).alias("day"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
        .alias("_e")).where(F.col("_e.day").isNotNull())
    days = events.groupBy(key, F.col("_e.day").alias("_day")).agg(
        F.sum("_e.starts").alias("_starts"), F.sum("_e.ends").alias("_ends"))
    ended = F.sum("_ends").over(Window.partitionBy(key).orderBy("_day"))
    pairs = (days.withColumn("_disjoint", F.col("_starts") * ended).groupBy(key)
             .agg(F.sum("_starts").alias("_n"), F.sum("_disjoint").alias("_disjoint"))
             .select(key, F.expr("_n * (_n - 1) div 2 - _disjoint").alias("pairs")))
    return pairs.where(F.col("pairs") > 0)
