"""Type 4 history: a current table overwritten by key plus an append-only history table.

Each batch key's stored current rows are replaced by one row carrying the key's last batch
values; the old stored values, and every batch state superseded within the batch, are copied
to history dated when they stopped being current.  New keys are added; stored keys the batch
does not name pass through.  NULL-key batch rows never match and each is added as its own row.

The same plan replays many loads: each row takes effect on its own effective date, a
superseded batch row is dated with the effective date of the row that replaced it, and a
stored row with the key's first effective date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from dimtrail.functions.columns import (all_not_null, any_null, check_unique, date_literal,
                                        pick, resolve)
from dimtrail.operators.timeline import END, EFF, ORDER_TIE, version_ends


@dataclass(frozen=True)
class Type4Columns:
    key: tuple[str, ...] = ("Customer_id",)
    modified: str = "Modify_on"


@dataclass
class Type4Parts:
    untouched: DataFrame   # stored current rows the batch does not name
    archived: DataFrame    # stored current rows of batch keys, as history rows
    superseded: DataFrame  # batch rows replaced within the batch, as history rows
    last: DataFrame        # each batch key's last row
    unkeyed: DataFrame     # NULL-key batch rows, each its own row
    touched_keys: DataFrame  # batch keys that were stored
    rows: DataFrame        # both tables' rows from one look at each; those of history have their day
    columns: list[str]
    key: list[str]
    modified: str

    @property
    def updated(self) -> DataFrame:
        """Last batch rows of keys that were stored."""
        return self.last.join(self.touched_keys, on=self.key, how="left_semi")

    @property
    def inserted(self) -> DataFrame:
        """Last batch rows of new keys, and NULL-key rows."""
        return (self.last.join(self.touched_keys, on=self.key, how="left_anti")
                .unionByName(self.unkeyed))

    def current(self) -> DataFrame:
        """The next current table (no need to tell updates from inserts here)."""
        return self.untouched.unionByName(self.last).unionByName(self.unkeyed)

    def history(self) -> DataFrame:
        return self.archived.unionByName(self.superseded)

    def changes(self) -> DataFrame:
        m = self.modified
        nul = F.lit(None).cast(DateType()).alias(m)
        return (self.history().select(F.lit("archive").alias("op"), *self.columns, m)
                .unionByName(self.updated.select(F.lit("update").alias("op"), *self.columns, nul))
                .unionByName(self.inserted.select(F.lit("insert").alias("op"), *self.columns,
                                                  nul)))


def _within_load(order_by: Sequence[str], effective_col: str | None) -> list[str]:
    """Order columns within one effective date (the date itself is constant there)."""
    within = [c for c in order_by if c != effective_col]
    return within or list(order_by)


def type4_parts(current: DataFrame, batch: DataFrame, effective_date: dt.date | str | None = None,
                *, cols: Type4Columns = Type4Columns(), order_by: Sequence[str] = ("seq",),
                effective_col: str | None = None) -> Type4Parts:
    key = [resolve(current, k) for k in cols.key]
    columns = list(current.columns)
    extra = [effective_col] if effective_col and effective_col not in order_by else []
    b = pick(batch, [*columns, *[c for c in order_by if c not in columns], *extra])
    b = b.withColumn(EFF, F.col(effective_col).cast(DateType()) if effective_col
                     else date_literal(effective_date))
    keyed = b.where(all_not_null(key))

    within = _within_load(order_by, effective_col)
    versions, first_eff = version_ends(keyed, key, within, single_load=effective_col is None)
    unkeyed = b.where(any_null(key)).withColumn(END, F.lit(None).cast(DateType()))
    parts = parts_of_versions(current, versions.unionByName(unkeyed), first_eff, cols)
    if effective_col is None:
        parts.last, parts.superseded, parts.rows = (
            check_unique(rows, keyed, [*key, EFF, *within], ORDER_TIE)
            for rows in (parts.last, parts.superseded, parts.rows))
    return parts


def parts_of_versions(current: DataFrame, versions: DataFrame, first_eff: DataFrame,
                      cols: Type4Columns = Type4Columns()) -> Type4Parts:
    """The parts of a merge whose batch rows already know the day that ends them.

    ``versions`` holds the batch rows with their end days, ``first_eff`` one row per batch key with
    the day on which its stored row is archived.
    """
    key = [resolve(current, k) for k in cols.key]
    columns = list(current.columns)
    types = {f.name: f.dataType for f in current.schema.fields}
    superseded = versions.where(F.col(END).isNotNull()).select(
        *columns, F.col(END).alias(cols.modified))
    staying = versions.where(F.col(END).isNull()).select(
        *[F.col(c).cast(types[c]).alias(c) for c in columns])

    hits = first_eff.select(*key, F.col(EFF).alias("_hit_eff"))
    marked = current.join(hits, on=key, how="left")
    hit = F.col("_hit_eff").isNotNull()
    untouched = marked.where(~hit).select(*columns)
    archived = marked.where(hit).select(*columns, F.col("_hit_eff").alias(cols.modified))
    rows = (marked.select(*columns, F.col("_hit_eff").alias(cols.modified))
            .unionByName(versions.select(*[F.col(c).cast(types[c]).alias(c) for c in columns],
                                         F.col(END).alias(cols.modified))))
    return Type4Parts(untouched, archived, superseded, staying.where(all_not_null(key)),
                      staying.where(any_null(key)), marked.where(hit).select(*key), rows, columns, key,
                      cols.modified)


def type4_merge(current: DataFrame, batch: DataFrame, effective_date=None, **kw
                ) -> tuple[DataFrame, DataFrame]:
    """(next current table, rows to append to history)."""
    p = type4_parts(current, batch, effective_date, **kw)
    return p.current(), p.history()


def type4_changes(current: DataFrame, batch: DataFrame, effective_date=None, **kw) -> DataFrame:
    """Only the rows a merge changes: ``op`` is 'archive', 'update' or 'insert'."""
    return type4_parts(current, batch, effective_date, **kw).changes()


def apply_type4_changes(current: DataFrame, changes: DataFrame, cols: Type4Columns = Type4Columns()
                        ) -> tuple[DataFrame, DataFrame]:
    """Apply a Type 4 change set by key: (next current table, rows to append to history)."""
    key = [resolve(current, k) for k in cols.key]
    updated = changes.where(F.col("op") == "update").select(*key).distinct()
    new = changes.where(F.col("op").isin("update", "insert")).select(*current.columns)
    kept = current.join(updated, on=key, how="left_anti").select(*current.columns)
    archived = changes.where(F.col("op") == "archive").select(*current.columns, cols.modified)
    return kept.unionByName(new), archived
