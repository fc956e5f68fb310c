"""Per-key ordering primitives that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key into one task.  When one customer
holds a third of the feed, that task holds a third of the data.  The primitives here avoid
that:

* ``split_last`` finds each group's last order value with an aggregation that Spark combines
  map-side before the shuffle, then marks that row with one join on (group, order) - the
  order columns identify a row, so the join hashes evenly.
* ``version_ends`` gives every row the effective date of the row after it within its key.
  Only one row per (key, effective date) reaches the per-key window, so that window holds at
  most one row per load.
* ``with_previous`` and ``running_sum`` compute ``lag`` and a running count per key in two
  levels: inside fixed buckets of the ordering, then across bucket summaries.  No task ever
  holds more than one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dimtrail.functions.columns import fail_when, typed_null

END = "_end"
EFF = "_eff"
ORDER_TIE = "batch rows of one key tie on the ordering columns"


def _edge_ids(rows: DataFrame, group: list[str], order: list[str], last: bool) -> DataFrame:
    """Group and order columns of each group's last (or first) row.

    A single numeric order column aggregates with ``max``/``min`` in a hash aggregate that is
    combined map-side; several order columns aggregate their struct (narrow rows only).
    """
    agg = F.max if last else F.min
    if len(order) == 1:
        return rows.groupBy(*group).agg(agg(order[0]).alias(order[0]))
    return (rows.groupBy(*group).agg(agg(F.struct(*order)).alias("_o"))
            .select(*group, *[F.col(f"_o.`{c}`").alias(c) for c in order]))


def mark_edge(rows: DataFrame, group: Sequence[str], order: Sequence[str], flag: str,
              last: bool = True) -> DataFrame:
    """``rows`` plus boolean ``flag``: true on each group's last (or first) row.

    One join on (group, order) - the order columns identify a row, so the join hashes
    evenly however many rows one group holds; the per-group side is broadcast by adaptive
    execution when it is small.
    """
    group, order = list(group), list(order)
    ids = _edge_ids(rows, group, order, last).withColumn(flag, F.lit(True))
    marked = rows.join(ids, on=[*group, *order], how="left")
    return marked.select(*rows.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))


def split_last(rows: DataFrame, group: Sequence[str], order: Sequence[str]
               ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (last row of each group, every other row).

    ``order`` must identify a row within its group (ties are not resolved here).  Rows whose
    group columns are NULL must be removed by the caller.
    """
    marked = mark_edge(rows, group, order, "_is_last")
    last = marked.where(F.col("_is_last")).drop("_is_last")
    earlier = marked.where(~F.col("_is_last")).drop("_is_last")
    return last, earlier


def split_first(rows: DataFrame, group: Sequence[str], order: Sequence[str]
                ) -> tuple[DataFrame, DataFrame]:
    """Split rows into (first row of each group, every other row)."""
    marked = mark_edge(rows, group, order, "_is_first", last=False)
    return (marked.where(F.col("_is_first")).drop("_is_first"),
            marked.where(~F.col("_is_first")).drop("_is_first"))


def version_ends(rows: DataFrame, key: Sequence[str], order: Sequence[str], eff: str = EFF,
                 single_load: bool = False) -> tuple[DataFrame, DataFrame]:
    """Give every row the effective date at which the key's next row takes over.

    Returns ``(versions, first_eff)``: ``versions`` is ``rows`` plus ``_end`` (NULL for each
    key's last row) and ``first_eff`` holds one row per key with the effective date of its
    first row (when the stored current version closes).  Rows within one effective date are
    ordered by ``order`` (which need not repeat the date); a row that is not the last of its
    (key, date) group ends on that same date, giving a zero-length version.  Without
    ``single_load``, rows of one key that tie on date and ``order`` fail the evaluation.
    """
    key = list(key)
    if single_load:
        last, earlier = split_last(rows, key, order)
        first_eff = last.select(*key, eff)
        versions = last.withColumn(END, typed_null(DateType()))
        return versions.unionByName(earlier.withColumn(END, F.col(eff).cast(DateType()))), first_eff
    # Only keys, dates and order values are aggregated and sorted; the rows themselves move once.
    once = (rows.groupBy(*key, eff, *order).agg(F.count(F.lit(1)).alias("_n"))
            .where(fail_when(F.col("_n") > 1, ORDER_TIE)))
    by_day = Window.partitionBy(*key).orderBy(eff)
    ends = _edge_ids(once, [*key, eff], order, last=True).select(
        "*", F.lead(eff).over(by_day).alias(END), F.first(eff).over(by_day).alias("_first_eff"))
    end = F.when(F.col("_first_eff").isNull(), F.col(eff)).otherwise(F.col(END)).cast(DateType())
    versions = (rows.join(ends, on=[*key, eff, *order], how="left")
                .select(*rows.columns, end.alias(END)))
    return versions, ends.where(F.col(eff) == F.col("_first_eff")).select(*key, eff)


def with_previous(rows: DataFrame, key: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column, prefix: str = "prev_"
                  ) -> DataFrame:
    """Add ``prefix + v`` (the key's previous row's value) and ``_has_prev`` to every row.

    ``bucket`` must be monotone in ``order`` (rows of a key in a lower bucket come first).
    One window over (key, bucket) gives every row its predecessor inside the bucket and the
    bucket's last values; the first row of each bucket then takes the previous bucket's last
    values from a window over one row per (key, bucket).
    """
    key, order, values = list(key), list(order), list(values)
    r = rows.withColumn("_bkt", bucket)
    w_in = Window.partitionBy(*key, "_bkt").orderBy(*order)
    whole = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = r.withColumn("_rn", F.row_number().over(w_in))
    for v in values:
        r = r.withColumn(prefix + v, F.lag(v).over(w_in))
    r = r.withColumn("_tail", F.last(F.struct(*values)).over(whole))
    w_b = Window.partitionBy(*key).orderBy("_bkt")
    firsts = r.where(F.col("_rn") == 1).withColumn("_ptail", F.lag("_tail").over(w_b))
    firsts = firsts.select(*rows.columns,
                           *[F.col(f"_ptail.`{v}`").alias(prefix + v) for v in values],
                           F.col("_ptail").isNotNull().alias("_has_prev"))
    rest = r.where(F.col("_rn") > 1).select(*rows.columns, *[prefix + v for v in values],
                                            F.lit(True).alias("_has_prev"))
    return firsts.unionByName(rest)


def running_sum(rows: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
                bucket: Column, out: str) -> DataFrame:
    """Running sum of ``value`` per key in ``order`` (inclusive), computed in two levels."""
    key, order = list(key), list(order)
    r = rows.withColumn("_bkt", bucket)
    w_in = Window.partitionBy(*key, "_bkt").orderBy(*order)
    upto = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w_in.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    r = (r.withColumn("_local", F.sum(value).over(upto))
         .withColumn("_tot", F.sum(value).over(whole))
         .withColumn("_rn", F.row_number().over(w_in)))
    w_b = (Window.partitionBy(*key).orderBy("_bkt")
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (r.where(F.col("_rn") == 1)
               .select(*key, "_bkt", F.coalesce(F.sum("_tot").over(w_b), F.lit(0))
                       .alias("_offset")))
    r = r.join(offsets, on=[*key, "_bkt"], how="inner")
    return r.withColumn(out, F.col("_local") + F.col("_offset")).select(*rows.columns, out)
