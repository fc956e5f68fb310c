"""Type 2 history: every change closes the key's open version and opens a new one.

Inputs are a stored table (any schema holding the key, the validity columns and attribute
columns) and a conformed batch holding the key, the attributes and ordering columns.  One
plan serves a single load (one effective date) and a replay of many loads (the effective date
of each row is a column).

Rules:

* Stored rows whose key the batch does not name pass through unchanged, as do closed rows and
  rows whose current flag is NULL.
* For each batch key, its stored current row is kept with ``End_date`` set to the key's first
  effective date and the flag false.  A batch key with several stored current rows fails the
  merge (``strict``, the default) or has each of them closed.
* Every batch row opens a version starting on its effective date.  It ends where the key's
  next batch row starts (a zero-length version when both share a date); the key's last row
  stays open.  There is no change detection unless ``skip_unchanged`` is set.
* A batch row with a NULL key never matches anything and opens its own version.

Plan shape: closed and NULL-flag rows never change, so they pass straight from the scan to
the output.  Only current rows meet the batch, and only through the batch's per-key aggregate
in one left join that marks touched rows; when the aggregate is small adaptive execution
broadcasts it after measuring it, and the stored table is never shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from dimtrail.functions.columns import (all_not_null, any_null, check_unique, date_literal,
                                        is_true, pick, resolve, same_values)
from dimtrail.operators.timeline import END, EFF, ORDER_TIE, version_ends, with_previous

SEVERAL_CURRENT = "batch touches a key with several current rows"


@dataclass(frozen=True)
class Type2Columns:
    key: tuple[str, ...] = ("Customer_id",)
    start: str = "Start_date"
    end: str = "End_date"
    current: str = "Is_current"

    def attributes(self, dim: DataFrame) -> list[str]:
        fixed = {c.lower() for c in (*self.key, self.start, self.end, self.current)}
        return [c for c in dim.columns if c.lower() not in fixed]

    def resolve(self, dim: DataFrame) -> "Type2Columns":
        """The same columns spelled as in ``dim`` (names match regardless of case)."""
        return Type2Columns(tuple(resolve(dim, k) for k in self.key), resolve(dim, self.start),
                            resolve(dim, self.end), resolve(dim, self.current))


@dataclass
class Type2Parts:
    """The pieces of one Type 2 merge; every frame has the stored table's columns."""

    untouched: DataFrame   # stored rows passed through unchanged
    expired: DataFrame     # stored current rows of batch keys, now closed
    versions: DataFrame    # one new version per batch row
    stored: DataFrame      # stored rows after the merge, from one look at each: what the first two hold
    columns: list[str]
    key: list[str]

    def new_versions(self) -> DataFrame:
        """Versions of keys that had a stored current row."""
        return self.versions.join(self.expired.select(*self.key), on=self.key, how="left_semi")

    def first_versions(self) -> DataFrame:
        """Versions of new keys, keys with only closed rows, and NULL keys."""
        return self.versions.join(self.expired.select(*self.key), on=self.key, how="left_anti")

    def all_versions(self) -> DataFrame:
        return self.versions

    def table(self) -> DataFrame:
        return (self.untouched.unionByName(self.expired)
                .unionByName(self.all_versions()))

    def changes(self) -> DataFrame:
        return (self.expired.select(F.lit("expire").alias("op"), *self.columns)
                .unionByName(self.all_versions().select(F.lit("insert").alias("op"),
                                                        *self.columns)))


def _with_eff(batch: DataFrame, effective_date, effective_col: str | None) -> DataFrame:
    if effective_col is not None:
        return batch.withColumn(EFF, F.col(effective_col).cast(DateType()))
    return batch.withColumn(EFF, date_literal(effective_date))


def skip_unchanged_rows(dim: DataFrame, batch: DataFrame, cols: Type2Columns,
                        attributes: Sequence[str], order_by: Sequence[str],
                        bucket: Column) -> DataFrame:
    """Drop batch rows that repeat the key's state before them.

    The state before a row is the key's previous batch row, or for its first row the key's
    single stored current row.  Keys without exactly one current row keep their first row, and
    NULL keys keep all rows.  Values compare exactly with NULL equal to NULL.
    """
    key = list(cols.key)
    keyed = batch.where(all_not_null(key))
    prev = with_previous(keyed, key, order_by, attributes, bucket, prefix="_p_")
    batch_keys = keyed.select(*key).distinct()
    cur = (dim.where(is_true(cols.current)).join(batch_keys, on=key, how="left_semi")
           .groupBy(*key)
           .agg(F.count(F.lit(1)).alias("_ncur"),
                *[F.first(a).alias(f"_s_{a}") for a in attributes]))
    j = prev.join(cur, on=key, how="left")
    same_prev = same_values([F.col(a) for a in attributes], [F.col(f"_p_{a}") for a in attributes])
    same_stored = same_values([F.col(a) for a in attributes],
                              [F.col(f"_s_{a}") for a in attributes])
    skip = F.when(F.col("_has_prev"), same_prev).otherwise((F.col("_ncur") == 1) & same_stored)
    kept = j.where(~F.coalesce(skip, F.lit(False))).select(*batch.columns)
    return kept.unionByName(batch.where(any_null(key)))


def as_versions(rows: DataFrame, dim: DataFrame, cols: Type2Columns) -> DataFrame:
    """Rows with the days they start and end on, as rows of ``dim``; those without an end are open."""
    types = {f.name: f.dataType for f in dim.schema.fields}
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in [*cols.key, *cols.attributes(dim)]],
                       F.col(EFF).cast(types[cols.start]).alias(cols.start),
                       F.col(END).cast(types[cols.end]).alias(cols.end),
                       F.col(END).isNull().cast(BooleanType()).alias(cols.current)
                       ).select(*dim.columns)


def _within_load(order_by: Sequence[str], effective_col: str | None) -> list[str]:
    """Order columns within one effective date (the date itself is constant there)."""
    within = [c for c in order_by if c != effective_col]
    return within or list(order_by)


def type2_parts(dim: DataFrame, batch: DataFrame, effective_date: dt.date | str | None = None,
                *, cols: Type2Columns = Type2Columns(), order_by: Sequence[str] = ("seq",),
                effective_col: str | None = None, keep_untouched: bool = True,
                skip_unchanged: bool = False, bucket: Column | None = None,
                strict: bool = True) -> Type2Parts:
    """Build the parts of a Type 2 merge.

    ``batch`` holds the key, every attribute column of ``dim`` and the ``order_by`` columns
    (plus ``effective_col`` for a multi-load replay, where each row takes effect on its own
    date).  ``order_by`` must identify a row within its key.  With ``strict`` the merge fails
    when the batch touches a key with several current rows; otherwise each such row is
    closed on its own.
    """
    cols = cols.resolve(dim)
    key = list(cols.key)
    attrs = cols.attributes(dim)
    extra = [effective_col] if effective_col else []
    batch = pick(batch, [*key, *attrs, *order_by, *extra])
    if skip_unchanged:
        b = bucket if bucket is not None else F.struct(
            *order_by[:-1], F.floor(F.col(order_by[-1]) / F.lit(1 << 16)).alias("_block"))
        batch = skip_unchanged_rows(dim, batch, cols, attrs, order_by, b)
    b = _with_eff(batch.select(*key, *attrs, *[c for c in order_by if c not in key],
                               *([effective_col] if effective_col and
                                 effective_col not in order_by else [])),
                  effective_date, effective_col)
    keyed = b.where(all_not_null(key))
    unkeyed = b.where(any_null(key))

    within = _within_load(order_by, effective_col)
    versions, first_eff = version_ends(keyed, key, within, single_load=effective_col is None)
    if effective_col is None:
        versions = check_unique(versions, keyed, [*key, EFF, *within], ORDER_TIE)

    v = versions.unionByName(unkeyed.withColumn(END, F.lit(None).cast(DateType())))
    return parts_of_versions(dim, v, first_eff, cols, keep_untouched, strict)


def parts_of_versions(dim: DataFrame, versions: DataFrame, first_eff: DataFrame,
                      cols: Type2Columns = Type2Columns(), keep_untouched: bool = True,
                      strict: bool = True) -> Type2Parts:
    """The parts of a merge whose batch rows already know the day that ends them.

    ``versions`` holds the batch rows with their effective and end days, ``first_eff`` one row per
    batch key with the day on which its stored current row closes.
    """
    cols = cols.resolve(dim)
    key, columns = list(cols.key), list(dim.columns)
    types = {f.name: f.dataType for f in dim.schema.fields}
    hits = first_eff.select(*key, F.col(EFF).alias("_hit_eff"))
    # Only current rows can change: closed history and NULL-flag rows bypass the join, so
    # the join (and any shuffle it needs) sees one row per key, not the whole history.
    settled = dim.where(~is_true(cols.current))
    marked = dim.where(is_true(cols.current)).join(hits, on=key, how="left")
    expire = F.col("_hit_eff").isNotNull()
    if keep_untouched:
        untouched = settled.unionByName(marked.where(~expire).select(*columns))
    else:
        untouched = settled.where(F.col(cols.current).eqNullSafe(F.lit(False)))

    expired = (marked.where(expire)
               .withColumn(cols.end, F.col("_hit_eff").cast(types[cols.end]))
               .withColumn(cols.current, F.lit(False))
               .select(*columns))
    changed = {cols.end: F.when(expire, F.col("_hit_eff").cast(types[cols.end])).otherwise(F.col(cols.end)),
               cols.current: ~expire}
    stored = settled.unionByName(marked.select(*[changed.get(c, F.col(c)).alias(c) for c in columns]))
    if strict:
        touched = expired.select(*key)
        expired, stored = (check_unique(rows, touched, key, SEVERAL_CURRENT) for rows in (expired, stored))

    return Type2Parts(untouched, expired, as_versions(versions, dim, cols), stored, columns, key)


def type2_merge(dim: DataFrame, batch: DataFrame, effective_date=None, **kw) -> DataFrame:
    """The next full Type 2 table."""
    return type2_parts(dim, batch, effective_date, **kw).table()


def type2_changes(dim: DataFrame, batch: DataFrame, effective_date=None, **kw) -> DataFrame:
    """Only the rows a merge changes: ``op`` is 'expire' or 'insert'."""
    return type2_parts(dim, batch, effective_date, **kw).changes()


def apply_type2_changes(dim: DataFrame, changes: DataFrame,
                        cols: Type2Columns = Type2Columns()) -> DataFrame:
    """Apply a Type 2 change set by key: drop the current rows of expired keys, add all rows.

    Expiry is applied before inserts, so the new open versions are never closed by it.
    """
    key = list(cols.key)
    expired_keys = (changes.where(F.col("op") == "expire").select(*key).distinct()
                    .withColumn("_exp", F.lit(True)))
    settled = dim.where(~is_true(cols.current))
    marked = dim.where(is_true(cols.current)).join(expired_keys, on=key, how="left")
    kept = settled.unionByName(marked.where(F.col("_exp").isNull()).select(*dim.columns))
    return kept.unionByName(changes.select(*dim.columns))
