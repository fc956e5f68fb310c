"""The change feed: full-row upserts keyed by customer, delivered in numbered loads.

A delivery is identified by ``seq``; a retried delivery repeats the same row, so the feed is
deduplicated on ``seq`` before anything is applied.  ``conform_batch`` renames and casts batch
columns to the target's names and types, matching names without regard to case.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimtrail.functions.columns import date_literal, resolve

# How the feed's batch spelling maps onto the dimension's key column.
FEED_KEY_MAP = {"CustomerID": "Customer_id"}
DELIVERY_ID = "seq"
LOAD_DATE = "load_date"


def dedupe_deliveries(feed: DataFrame, delivery_id: str = DELIVERY_ID) -> DataFrame:
    """One row per delivery.

    Rows sharing a delivery id are copies (equal in every column), so removing repeated rows
    keeps exactly one row per delivery.  Grouping on the whole row lets Spark use a hash
    aggregate combined map-side; rows hash by their content, so no customer is hot here even
    when one dominates the feed.
    """
    return feed.distinct()


def one_row_per_delivery(rows: DataFrame, delivery: Sequence[str]) -> DataFrame:
    """Like ``dedupe_deliveries``, but rows are dealt by the columns that identify a delivery.

    A later join on these columns finds the rows where they are: names and addresses are shuffled
    once, not twice.
    """
    rest = [F.first(c).alias(c) for c in rows.columns if c not in delivery]
    return rows.groupBy(*delivery).agg(*rest).select(*rows.columns)


def load_batch(feed: DataFrame, load_date: dt.date | str, load_col: str = LOAD_DATE) -> DataFrame:
    """The deliveries of one load (the filter is pushed down to the Parquet scan)."""
    return feed.where(F.col(load_col) == date_literal(load_date))


def conform_batch(batch: DataFrame, target: StructType,
                  column_map: Mapping[str, str] | None = None,
                  keep: Sequence[str] = (), required: Sequence[str] | None = None) -> DataFrame:
    """Rename and cast batch columns to the target's names and types.

    ``column_map`` maps batch names to target names (e.g. ``CustomerID`` to ``Customer_id``);
    other batch columns whose names match a target column (ignoring case) are taken as they
    are.  Columns listed in ``keep`` (ordering columns such as ``seq``) are passed through
    unchanged; everything else is dropped.  ``required`` lists target columns the batch must
    supply; a missing one raises.
    """
    column_map = {k.lower(): v for k, v in (column_map or {}).items()}
    by_target = {}
    for c in batch.columns:
        t = column_map.get(c.lower(), c)
        for f in target.fields:
            if f.name.lower() == t.lower():
                by_target.setdefault(f.name, c)
    needed = list(required) if required is not None else [f.name for f in target.fields]
    missing = [n for n in needed if n not in by_target]
    if missing:
        raise ValueError(f"batch lacks target columns {missing}")
    cols = [F.col(resolve(batch, k)).alias(k) for k in keep]
    for f in target.fields:
        if f.name in by_target:
            cols.append(F.col(f"`{by_target[f.name]}`").cast(f.dataType).alias(f.name))
    return batch.select(*cols)


def feed_batch(feed: DataFrame, target: StructType, attributes: Sequence[str],
               key: Sequence[str], order_by: Sequence[str] = (DELIVERY_ID,),
               load_date: dt.date | str | None = None,
               keep: Sequence[str] = (), delivery_id: str = DELIVERY_ID) -> DataFrame:
    """Deliveries (deduplicated) of the feed, optionally one load, conformed to ``target``.

    Output columns: ``order_by`` columns, any ``keep`` columns, then key and attribute columns
    with the target's names and types.
    """
    rows = feed if load_date is None else load_batch(feed, load_date)
    wanted = [*key, *attributes]
    sub = StructType([f for f in target.fields if f.name in wanted])
    extra = [c for c in keep if c not in order_by]
    if delivery_id not in order_by and delivery_id not in extra:
        extra.append(delivery_id)
    # Project first, then deduplicate: copies share ``seq``, so the projected rows still hold
    # one row per delivery, and the scan reads only the columns the merge needs.
    conformed = conform_batch(rows, sub, FEED_KEY_MAP, keep=[*order_by, *extra], required=wanted)
    if LOAD_DATE in order_by:   # deliveries of several loads, which meet their end days by these columns
        return one_row_per_delivery(conformed, [*key, *dict.fromkeys([*order_by, delivery_id])])
    return dedupe_deliveries(conformed)
