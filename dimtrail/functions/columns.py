"""Column expressions shared by the operators.

Everything here builds JVM-side expressions, so plans stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType


def typed_null(data_type: DataType) -> Column:
    """A NULL literal carrying an explicit type, so unions never widen to NullType."""
    return F.lit(None).cast(data_type)


def date_literal(value: dt.date | str | Column | None) -> Column:
    """One effective date for a whole run.

    A ``date`` or ISO string becomes a literal; ``None`` is today in the session's time zone,
    resolved when this is called, so several writes of one merge carry the same date.
    """
    if value is None:
        zone = SparkSession.active().conf.get("spark.sql.session.timeZone")
        value = dt.datetime.now(ZoneInfo(zone)).date()
    if isinstance(value, Column):
        return value.cast(DateType())
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast(DateType())


def any_null(cols: Iterable[str]) -> Column:
    """True when any of the columns is NULL (a NULL business key never matches)."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def all_not_null(cols: Iterable[str]) -> Column:
    return ~any_null(cols)


def is_true(c: str | Column) -> Column:
    """NULL-safe truth test: NULL counts as not true."""
    c = F.col(c) if isinstance(c, str) else c
    return c.eqNullSafe(F.lit(True))


def same_values(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """Exact, NULL-equals-NULL comparison of two lists of values."""
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def resolve(df: DataFrame, name: str) -> str:
    """The column of ``df`` whose name equals ``name`` ignoring case."""
    matches = [c for c in df.columns if c.lower() == name.lower()]
    if not matches:
        raise ValueError(f"column {name!r} not found among {df.columns}")
    if len(matches) > 1:
        exact = [c for c in matches if c == name]
        if exact:
            return exact[0]
        raise ValueError(f"column {name!r} is ambiguous among {matches}")
    return matches[0]


def fail_when(condition: Column, message: str) -> Column:
    """A filter predicate that keeps every row and raises when ``condition`` holds.

    Used as ``df.where(fail_when(...))`` so that column pruning cannot drop the check.
    """
    return F.when(condition, F.raise_error(F.lit(message))).otherwise(F.lit(True)).cast("boolean")


def check_unique(out: DataFrame, rows: DataFrame, cols: Sequence[str], message: str
                 ) -> DataFrame:
    """``out`` unchanged, but evaluating it fails when ``rows`` repeat a value of ``cols``.

    The check is a grouped count on ``cols`` (balanced when ``cols`` identify rows) unioned
    into ``out`` as a branch that never yields rows, so it runs in the same job as ``out``.
    """
    cols = list(cols)
    dup = (rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_dup_n"))
           .where(fail_when(F.col("_dup_n") > 1, message))
           .where(F.col("_dup_n") < 0))
    empty = dup.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in out.schema.fields])
    return out.unionByName(empty)


def pick(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``names`` from ``df`` matching case-insensitively, renamed to the given spelling."""
    names = list(dict.fromkeys(names))
    return df.select(*[F.col(f"`{resolve(df, n)}`").alias(n) for n in names])
