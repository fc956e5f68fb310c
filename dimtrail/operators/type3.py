"""Type 3 history: one row per key with the current value and the one before it.

For each batch key the batch rows apply in order.  Tracked attributes (by default ``Address``
into ``Current_Address`` and ``Previous_Address``) end as the key's last row's value, with the
previous value taken from the row before it, or from the stored current value when the batch
has a single row for the key.  Untracked columns (``Name``) keep their stored value; a new key
takes them from its first batch row.  Stored rows of keys the batch does not name pass
through.  NULL-key batch rows never match and each becomes its own row.

Of each key only its last two rows and its first one count.  Spark picks them in every task
before rows are dealt by key, so a hot key never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimtrail.functions.columns import all_not_null, any_null, check_unique, pick, resolve
from dimtrail.operators.timeline import ORDER_TIE

OP = "_op"


@dataclass(frozen=True)
class Type3Columns:
    key: tuple[str, ...] = ("Customer_id",)
    # (batch column, current column, previous column)
    tracked: tuple[tuple[str, str, str], ...] = field(
        default=(("Address", "Current_Address", "Previous_Address"),))

    def untracked(self, dim: DataFrame) -> list[str]:
        fixed = {k.lower() for k in self.key}
        for _, cur, prev in self.tracked:
            fixed |= {cur.lower(), prev.lower()}
        return [c for c in dim.columns if c.lower() not in fixed]

    def resolve(self, dim: DataFrame) -> "Type3Columns":
        """The same columns spelled as in ``dim`` (names match regardless of case)."""
        return Type3Columns(tuple(resolve(dim, k) for k in self.key),
                            tuple((src, resolve(dim, cur), resolve(dim, prev))
                                  for src, cur, prev in self.tracked))


@dataclass
class Type3Parts:
    """The next table, each row with what the merge did to it in ``op``: 'update', 'insert' or NULL."""

    rows: DataFrame
    columns: list[str]

    @property
    def untouched(self) -> DataFrame:
        return self.rows.where(F.col(OP).isNull()).select(*self.columns)

    @property
    def shifted(self) -> DataFrame:
        """Stored rows of batch keys, after the batch."""
        return self.rows.where(F.col(OP) == "update").select(*self.columns)

    @property
    def inserted(self) -> DataFrame:
        """New keys and NULL-key rows."""
        return self.rows.where(F.col(OP) == "insert").select(*self.columns)

    def table(self) -> DataFrame:
        return self.rows.select(*self.columns)

    def touched_table(self) -> DataFrame:
        return self.rows.where(F.col(OP).isNotNull()).select(*self.columns)

    def changes(self) -> DataFrame:
        return self.rows.where(F.col(OP).isNotNull()).select(F.col(OP).alias("op"), *self.columns)


def _per_key(keyed: DataFrame, key: list[str], order: list[str], tracked: list[str],
             untracked: list[str]) -> DataFrame:
    """One row per key: values of its last row, of the one before it and of its first row."""
    backwards = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order])
    nth = F.col("_nth")
    ends = (keyed.select(*key, *order, F.struct(*tracked).alias("_now"))
            .withColumn("_nth", F.row_number().over(backwards)).where(nth <= 2)
            .groupBy(*key).agg(F.max(F.when(nth == 1, F.col("_now"))).alias("_last"),
                               F.max(F.when(nth == 2, F.col("_now"))).alias("_prev")))
    if not untracked:
        return ends
    first = keyed.groupBy(*key).agg(F.min(F.struct(*order, F.struct(*untracked).alias("_first"))).alias("_o"))
    return ends.join(first.select(*key, F.col("_o._first").alias("_first")), on=key)


def type3_parts(dim: DataFrame, batch: DataFrame, *, cols: Type3Columns = Type3Columns(),
                order_by: Sequence[str] = ("seq",)) -> Type3Parts:
    cols = cols.resolve(dim)
    key, order = list(cols.key), list(order_by)
    columns = list(dim.columns)
    types = {f.name: f.dataType for f in dim.schema.fields}
    untracked = cols.untracked(dim)
    tracked_in = [t[0] for t in cols.tracked]
    batch = pick(batch, [*key, *order, *tracked_in, *untracked])
    keyed = batch.where(all_not_null(key))

    # Stored rows and batch keys meet once: a row of one side only stays or is new.
    met = (dim.withColumn("_stored", F.lit(True))
           .join(_per_key(keyed, key, order, tracked_in, untracked), on=key, how="full"))
    stored, hit = F.col("_stored").isNotNull(), F.col("_last").isNotNull()
    values = {c: F.when(stored, F.col(c)).otherwise(F.col(f"_first.`{c}`")) for c in untracked}
    for src, cur, prev in cols.tracked:
        values[cur] = F.when(hit, F.col(f"_last.`{src}`")).otherwise(F.col(cur))
        values[prev] = (F.when(~hit, F.col(prev)).when(F.col("_prev").isNotNull(), F.col(f"_prev.`{src}`"))
                        .otherwise(F.col(cur)))
    rows = met.select(*[values.get(c, F.col(c)).cast(types[c]).alias(c) for c in columns],
                      F.when(hit & stored, "update").when(hit, "insert").alias(OP))

    unkeyed = {c: F.col(c) for c in [*key, *untracked]}
    for src, cur, prev in cols.tracked:
        unkeyed[cur], unkeyed[prev] = F.col(src), F.lit(None)
    rows = rows.unionByName(batch.where(any_null(key)).select(
        *[unkeyed[c].cast(types[c]).alias(c) for c in columns], F.lit("insert").alias(OP)))
    return Type3Parts(check_unique(rows, keyed, [*key, *order], ORDER_TIE), columns)


def type3_merge(dim: DataFrame, batch: DataFrame, **kw) -> DataFrame:
    """The next full Type 3 table."""
    return type3_parts(dim, batch, **kw).table()


def type3_changes(dim: DataFrame, batch: DataFrame, **kw) -> DataFrame:
    """Only the rows a merge changes: ``op`` is 'update' or 'insert'."""
    return type3_parts(dim, batch, **kw).changes()


def apply_type3_changes(dim: DataFrame, changes: DataFrame, key: Sequence[str] = ("Customer_id",)
                        ) -> DataFrame:
    """Apply a Type 3 change set by key: its updates replace the stored rows of their keys.

    A change set has one update per stored row, so a key stored twice keeps two rows.
    """
    updated = changes.where(F.col("op") == "update").select(*key).distinct()
    return (dim.join(updated, on=list(key), how="left_anti").select(*dim.columns)
            .unionByName(changes.select(*dim.columns)))
