"""Number the rows of a table from 1 without gaps, without bringing them into one task.

The first pass writes every row with its place in its partition; the second adds the number of
rows in all partitions before it.  Only one count per partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimtrail.session import checkpointed

_PLACE_BITS = (1 << 33) - 1   # monotonically_increasing_id keeps the place in these bits


def numbered(rows: DataFrame, out: str, start: int = 1, order: Sequence[Column] = ()) -> DataFrame:
    """``rows`` with the numbers ``start``, ``start`` + 1, ... in column ``out``.

    With ``order`` the numbers follow it over the whole table: rows are dealt to partitions by
    range and sorted there.  Without it, any row may get any number and nothing is shuffled.
    The result is written once, so numbers stay the same however often it is read.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = checkpointed(rows.select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_PLACE_BITS)).alias("_place")))
    sizes = sorted((r[0], r[1]) for r in placed.groupBy("_part").count().collect())
    before = accumulate((n for _, n in sizes), initial=start)
    offsets = rows.sparkSession.createDataFrame(
        [(part, offset) for (part, _), offset in zip(sizes, before)], "_part int, _offset long")
    return (placed.join(F.broadcast(offsets), "_part")
            .select(*rows.columns, (F.col("_place") + F.col("_offset")).alias(out)))
