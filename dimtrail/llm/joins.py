"""Joins whose small side is sent to every executor only after it was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimtrail.session import checkpointed

BROADCAST_ROWS = 100_000


def measured(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` written once; marked for broadcast if it has at most ``rows`` rows."""
    df = checkpointed(df)
    return F.broadcast(df) if df.count() <= rows else df
